"""Render conversations as training text that is verified to parse back into the original turns.

Grammar for the default template::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

Roles and texts cannot contain control tokens, and roles cannot contain newlines. The parser unescapes ``&#60;``,
``&#10;`` and ``&#38;`` to ``<``, newline and ``&``. Each turn is first rendered unescaped, then parsed and compared with
its source; the escape level increases until the round trip succeeds. Ordinary text is therefore never modified.

All logic is implemented as native Spark expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import stage
from touchline.operators.sequences import number_runs

# Maximum turns per output row, so a whole conversation never has to fit in one task's memory.
MAX_TURNS_PER_PART = 512


def _sql_string_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal that is unaffected by SQL parser settings."""
    return f"string(X'{text.encode().hex()}')"


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _apply_replacements(expr: str, replacements: list[tuple[str, str]]) -> str:
    for old, new in replacements:
        expr = (
            f"replace({expr}, {_sql_string_literal(old)}, {_sql_string_literal(new)})"
        )
    return expr


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end delimiters of a turn, plus any other strings a tokenizer would treat as control tokens.

    Methods take and return SQL expression strings.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        for control in self.controls:
            if not re.fullmatch(r"[^&#;\d\n][^&\n]*", control) or self.openers & set(
                control[1:]
            ):
                raise ValueError(
                    f"{control!r} could overlap another control string or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @property
    def openers(self) -> set[str]:
        return {control[:1] for control in self.controls}

    def render(self, role: str, text: str, escape_level: int) -> str:
        """Render a turn unescaped (level 0), escaping control tokens (1), or also escaping existing entities (2)."""
        control_escapes = [
            (control, _to_html_entity(control[0]) + control[1:])
            for control in self.controls
        ]
        text_escapes = [
            [],
            control_escapes,
            [("&#", _to_html_entity("&") + "#"), *control_escapes],
        ][escape_level]
        role_escapes = (
            [*text_escapes, ("\n", _to_html_entity("\n"))] if escape_level else []
        )
        parts = (
            _sql_string_literal(self.start),
            _apply_replacements(role, role_escapes),
            _sql_string_literal("\n"),
            _apply_replacements(text, text_escapes),
            _sql_string_literal(self.end + "\n"),
        )
        return f"concat({', '.join(parts)})"

    def unescape(self, content: str) -> str:
        return _apply_replacements(
            content,
            [
                (_to_html_entity(character), character)
                for character in [*sorted(self.openers), "\n", "&"]
            ],
        )

    def parse(self, rendered: str) -> str:
        """Parse rendered text into an array of (role, text) structs, or null if it does not match the grammar."""
        newline = _sql_string_literal("\n")
        terminator = self.end + "\n"
        has_control = " OR ".join(
            f"contains(body, {_sql_string_literal(control)})"
            for control in self.controls
        )
        chunks = f"filter(split({rendered}, {_sql_string_literal(re.escape(self.start))}), (chunk, place) -> place > 0)"
        bodies = f"""transform({chunks}, chunk ->
            if(endswith(chunk, {_sql_string_literal(terminator)}), left(chunk, length(chunk) - {len(terminator)}), NULL))"""
        parsed_turns = f"""transform({bodies}, body -> if(contains(body, {newline}) AND NOT ({has_control}), named_struct(
            'role', {self.unescape(f"substring_index(body, {newline}, 1)")},
            'text', {self.unescape(f"substring(body, instr(body, {newline}) + 1)")}), NULL))"""
        has_valid_start = f"({rendered} = '' OR startswith({rendered}, {_sql_string_literal(self.start)}))"
        return f"get(filter(array({parsed_turns}), read -> {has_valid_start} AND forall(read, one -> one IS NOT NULL)), 0)"


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each turn's ``conv_id``, ``turn``, ``role`` and ``text``, plus its ``rendered`` text at the lowest
    ``escaping`` level (0 to 2) that round-trips. A null role or text is treated as an empty string.
    """
    return _with_rendered_text(_fill_null_turns(turns), template)


def _fill_null_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )


def _with_rendered_text(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    expected = "array(struct(role, text))"
    candidates = [template.render("role", "text", level) for level in range(3)]
    round_trip_cases = [
        f"WHEN {template.parse(candidate)} = {expected} THEN {level}"
        for level, candidate in enumerate(candidates)
    ]
    render_cases = [
        f"WHEN {level} THEN {candidate}" for level, candidate in enumerate(candidates)
    ]
    escape_level = F.expr(
        f"CASE {' '.join(round_trip_cases)} ELSE raise_error('A turn does not parse back') END"
    )
    return turns.withColumn("escaping", escape_level).withColumn(
        "rendered", F.expr(f"CASE escaping {' '.join(render_cases)} END")
    )


def _with_part_and_section(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``, derived from the turn number, and ``section``, which splits oversized parts by row position."""
    # Use floor division; truncation would make part 0 span both negative and positive turn numbers.
    part = F.expr(f"turn div {part_turns} - int(turn % {part_turns} < 0)")
    keyed_df = turns.withColumn("part", part).withColumn(
        "group", F.struct("conv_id", "part")
    )
    oversized_parts = stage(
        keyed_df.groupBy("group").count().filter(F.col("count") > part_turns)
    )
    if oversized_parts.isEmpty():
        # Spark would optimize a literal 0 out of the grouping keys and then reshuffle already partitioned rows.
        return keyed_df.withColumn("section", F.expr("coalesce(0L * part, 0L)"))
    oversized_turns = stage(
        keyed_df.join(oversized_parts, "group", "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    numbered_df = number_runs(
        oversized_turns,
        ["group"],
        ["turn", "role", "text", "copy"],
        {"position": "copy"},
    )
    sectioned_df = numbered_df.selectExpr(
        *keyed_df.columns, f"(position - 1) div {part_turns} AS section"
    )
    return sectioned_df.union(
        keyed_df.join(oversized_parts, "group", "anti").select(
            *keyed_df.columns, F.lit(0)
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` text with a ``loss_mask``.

    The mask lists the zero-based ``start`` and the ``length``, in code points, of each text from a trained role. A
    conversation has one ``part`` per ``part_turns`` turn numbers. If null or duplicate turn numbers make a part too
    large, it is split into one ``section`` per ``part_turns`` turns. Concatenating by part and section, nulls last,
    gives the full conversation. ``escaped_turns`` counts the turns that needed escaping. The job fails if a section
    does not parse back into its turns.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are preserved. Rows with a null
    ``conv_id`` form one conversation. Texts may be empty or of any length, provided each section fits in task memory.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    section_keys = ["conv_id", "part", "section"]
    rendered_df = _with_rendered_text(
        _with_part_and_section(_fill_null_turns(turns), part_turns), template
    ).select(
        *section_keys,
        "turn",
        "role",
        # Unescaped text can be recovered from the rendered turn, so only escaped text is shuffled in both forms.
        F.when(F.col("escaping") > 0, F.col("text")).alias("original"),
        "rendered",
    )
    header_length = F.instr("rendered", "\n")
    text_length = F.length("rendered") - header_length - len(template.end + "\n")
    turn_window = Window.partitionBy(*section_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_offset = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length("rendered")
    sections_df = (
        rendered_df.repartition(*section_keys)
        .withColumn(
            "text",
            F.coalesce(
                "original", F.col("rendered").substr(header_length + 1, text_length)
            ),
        )
        .withColumns(
            {"start": turn_offset + header_length, "length": text_length.cast("long")}
        )
        .groupBy(*section_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "length", "role", "text", "rendered"))
            ).alias("turns"),
            F.count("original").alias("escaped_turns"),
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    round_trips = F.expr(
        f"{template.parse('formatted')} = transform(turns, one -> struct(one.role, one.text))"
    )
    verified_text = F.when(round_trips, F.col("formatted")).otherwise(
        F.raise_error("A section does not parse back")
    )
    trained_turns = F.filter("turns", lambda turn: turn.role.isin(*trained_roles))
    return sections_df.select(
        *section_keys,
        verified_text.alias("formatted"),
        F.transform(
            trained_turns, lambda turn: turn.dropFields("role", "text", "rendered")
        ).alias("loss_mask"),
        "escaped_turns",
    )


def parse_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``formatted`` column into an array of turns."""
    return F.expr(template.parse("formatted"))


def extract_masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Unescape and concatenate the spans of the ``formatted`` column selected by ``loss_mask``."""
    # UTF-32 is fixed-width, so a span is located without scanning the text before it. Decoding strips the prepended BOM.
    span_bytes = "concat(X'0000FEFF', substring(wide, 4 * int(span.start) + 1, 4 * int(span.length)))"
    span_texts = f"""transform(loss_mask, span -> {template.unescape(f"decode({span_bytes}, 'UTF-32')")})"""
    return F.expr(
        f"transform(array(encode(formatted, 'UTF-32')), wide -> array_join({span_texts}, ''))[0]"
    )
