"""Season bonus allowances, parsed from rules files of the form ``{"<size>_players": {"<bonus>": <count>}}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import BUDGETED_BONUSES, ACTIVE_RULE_SET
from touchline.errors import InputError
from touchline.functions.calendar import is_valid_league_size

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_SIZE_KEY_PATTERN = r"\A~(0|[1-9][0-9]{0,8})_players\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"

_PROBLEM_SQL = """CASE
    WHEN rules IS NULL THEN 'unreadable_file'
    WHEN size_key IS NULL THEN 'empty_file'
    WHEN nb_players IS NULL THEN 'bad_size'
    WHEN bonus IS NULL THEN 'no_bonuses'
    WHEN allowance IS NULL THEN 'bad_count'
END"""


def _parse_json_object_sql(json_expr: str) -> str:
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({json_expr}, 'map<string, string>', {strict_options})"


def _explode_last_entries_sql(map_expr: str) -> str:
    """Build SQL that explodes a map into its entries, keeping the last entry for each duplicate key."""
    is_last = f"array_position(reverse(map_keys({map_expr})), member.key) = size({map_expr}) - place"
    return (
        f"explode_outer(filter(map_entries({map_expr}), (member, place) -> {is_last}))"
    )


def parse_rule_entries(bonus_rules: DataFrame) -> DataFrame:
    """Parse the rules files into one row per entry, with its allowance or the ``problem`` that makes it invalid."""
    # Spark returns every JSON value as a string, so "1" and 1 would look the same. Prefixing every JSON string with
    # "~" distinguishes them. Spark also ignores trailing content after a complete value, so the file is parsed inside
    # a wrapper object whose unprefixed last key is only reached if there is no trailing content.
    prefixed_json = (
        f"""regexp_replace(rules_json, r'{_JSON_STRING_PATTERN}', '"~$1"')"""
    )
    wrapper = _parse_json_object_sql(
        f"""concat('{{"rules":', {prefixed_json}, ',"end":0}}')"""
    )
    is_object = (
        "map_keys(wrapper) = array('rules', 'end') AND startswith(wrapper.rules, '{')"
    )
    return (
        bonus_rules.selectExpr("rule_set", f"{wrapper} AS wrapper")
        .selectExpr(
            "rule_set",
            f"if({is_object}, {_parse_json_object_sql('wrapper.rules')}, NULL) AS rules",
        )
        .selectExpr("*", f"{_explode_last_entries_sql('rules')} AS section")
        .selectExpr("*", f"{_parse_json_object_sql('section.value')} AS counts")
        .selectExpr("*", f"{_explode_last_entries_sql('counts')} AS entry")
        .selectExpr(
            "*",
            "substr(section.key, 2) AS size_key",
            f"try_cast(regexp_extract(section.key, r'{_SIZE_KEY_PATTERN}', 1) AS BIGINT) AS nb_players",
            "substr(entry.key, 2) AS bonus",
            f"try_cast(regexp_extract(entry.value, r'{_INTEGER_PATTERN}', 0) AS BIGINT) AS allowance",
        )
        .selectExpr(
            "rule_set",
            "size_key",
            "nb_players",
            "bonus",
            "allowance",
            f"{_PROBLEM_SQL} AS problem",
        )
    )


def parse_allowances(bonus_rules: DataFrame) -> DataFrame:
    """Return the valid allowances, one row per rule set, league size and bonus."""
    return (
        parse_rule_entries(bonus_rules)
        .filter("problem IS NULL")
        .drop("size_key", "problem")
    )


def with_allowances(
    df: DataFrame, bonus_rules: DataFrame, rule_set: str = ACTIVE_RULE_SET
) -> DataFrame:
    """Add ``allowed_<bonus>`` for each budgeted bonus, joining on ``nb_players`` and defaulting to 0.

    Raises ``InputError`` if a rule set other than the active one is requested and does not exist.
    """
    if (
        rule_set != ACTIVE_RULE_SET
        and bonus_rules.filter(F.col("rule_set") == rule_set).isEmpty()
    ):
        raise InputError(f"There is no rule set {rule_set!r}")
    pivot_sql = ", ".join(
        f"max(if(bonus = '{bonus}', allowance, NULL)) AS {bonus}"
        for bonus in BUDGETED_BONUSES
    )
    allowances_by_size = (
        parse_allowances(bonus_rules.filter(F.col("rule_set") == rule_set))
        .filter(is_valid_league_size())
        .groupBy("nb_players")
        .agg(F.expr(f"struct({pivot_sql}) AS allowed"))
    )
    # Safe to broadcast: there is one row per valid league size, so at most four.
    joined = df.join(F.broadcast(allowances_by_size), "nb_players", "left")
    return joined.selectExpr(
        "* EXCEPT (allowed)",
        *[f"coalesce(allowed.{b}, 0) AS allowed_{b}" for b in BUDGETED_BONUSES],
    )
