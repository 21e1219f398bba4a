"""Date and season expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SIZES

MICROS_PER_MINUTE = 60_000_000


def time_slot(timestamp_col: str, minutes: int) -> Column:
    """Return the index, counted from the epoch, of the ``minutes``-long tumbling window containing a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    slot_micros = minutes * MICROS_PER_MINUTE
    return F.expr(f"({micros} - pmod({micros}, {slot_micros})) div {slot_micros}")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp_col, 24 * 60).cast("int"))


def is_valid_league_size() -> Column:
    """Return whether ``nb_players`` is an allowed league size; false for null."""
    return F.col("nb_players").isNotNull() & F.col("nb_players").isin(*LEAGUE_SIZES)


def season_weeks() -> Column:
    """Return the number of weeks in a double round-robin season of ``nb_players`` teams."""
    return F.expr("2 * (nb_players - 1)")


def matches_per_week() -> Column:
    """Return the number of matches per week for ``nb_players`` teams; with an odd count, one team has a bye."""
    return F.expr("nb_players div 2")
