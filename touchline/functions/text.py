"""Parse text extracted from pages. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.domain import KNOWN_BONUSES, LABEL_ALIASES


def parse_number(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as a bigint."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))


def score(text: Column | str) -> dict[str, Column]:
    """Parse a score such as ``2 - 1`` or ``02 : 1 (fin)`` into ``h_score`` and ``v_score``.

    These are the first and third space-separated tokens. Both are null if either is not numeric.
    """
    pattern = r"\A([0-9]{1,9}) [^ ]* ([0-9]{1,9})(?: |\z)"
    return {
        "h_score": F.regexp_extract(text, pattern, 1).try_cast("bigint"),
        "v_score": F.regexp_extract(text, pattern, 2).try_cast("bigint"),
    }


def parse_heading_week(heading: Column | str) -> Column:
    """Extract the week number from a results heading, e.g. 3 from ``Résultat J.3 /10``."""
    return F.regexp_extract(
        heading, r"\A[^.]*\. *([0-9]{1,9}) *(?:[./]|\z)", 1
    ).try_cast("bigint")


def normalize_bonus_label(label: Column | str) -> Column:
    """Normalize a card label to its bonus name by lowercasing, removing spaces and applying ``LABEL_ALIASES``."""
    normalized = F.replace(F.lower(label), F.lit(" "), F.lit(""))
    for alias, bonus in LABEL_ALIASES.items():
        normalized = F.replace(normalized, F.lit(alias), F.lit(bonus))
    return normalized


def is_known_bonus(bonus: Column) -> Column:
    """Check whether a normalized label is in ``KNOWN_BONUSES``. Returns false for null."""
    return F.coalesce(bonus.isin(*KNOWN_BONUSES), F.lit(False))


def parse_goal_minutes(text: Column | str) -> Column:
    """Parse a list of goal minutes, including added time, e.g. ``12', 90'+3`` into ``[12, 93]``."""

    def parse_minute(token: Column) -> Column:
        parts = F.split(token, r"\+", 2)
        return parse_number(parts[0]) + parse_number(
            F.coalesce(F.get(parts, 1), F.lit("0"))
        )

    return F.array_compact(
        F.transform(F.split(F.translate(text, " '", ""), ","), parse_minute)
    )
