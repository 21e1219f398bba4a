"""Column expressions for team, club and match IDs.

Ingestion and queries share these expressions, so a name entered with spaces resolves to the stored team ID.
They read ``league_id``, ``season_nb`` and ``division`` from the row; a null name produces a null ID.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_ID_NAME_LENGTH = 4


def replace_spaces(name: Column | str) -> Column:
    """Replace each space in a team or manager name with an underscore."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def season_prefix() -> Column:
    """Return the ``{league_id}_{season_nb}_`` prefix shared by a season's IDs."""
    return F.expr("concat(league_id, '_', season_nb, '_')")


def team_id(name: Column | str) -> Column:
    """Build ``{league_id}_{season_nb}_{name}``. The division is omitted, so same-named teams share an ID."""
    return F.concat(season_prefix(), replace_spaces(name))


def match_id(home: Column | str, visitor: Column | str) -> Column:
    """Build ``{league_id}_{season_nb}_{division}_{home}_{visitor}`` with both names truncated.

    IDs can collide across matches, since they include neither the week nor the full names.
    """
    home_part, visitor_part = (
        F.regexp_replace(
            F.substring(replace_spaces(name), 1, MATCH_ID_NAME_LENGTH),
            r"(?U)\A\s+|\s+\z",
            "",
        )
        for name in (home, visitor)
    )
    return F.concat(
        season_prefix(), "division", F.lit("_"), home_part, F.lit("_"), visitor_part
    )


def extract_club_id(team_id_col: str) -> Column:
    """Strip the league and season prefix from ``team_id_col`` to get an ID that is stable across seasons."""
    full_id = F.col(team_id_col)
    prefix = season_prefix()
    return F.when(
        full_id.startswith(prefix), F.substr(full_id, F.length(prefix) + 1)
    ).otherwise(full_id)


def surrogate_key(*columns: str) -> Column:
    """Build a fixed-width SHA-256 key from the given columns.

    The values are hashed as a JSON array, so a delimiter inside a value cannot cause a key collision.
    """
    return F.sha2(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns])), 256
    )
