"""Analyze managers across leagues and seasons: career records, PageRank, connected components and team lineages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import SEASON_KEY
from touchline.functions import ids, results
from touchline.functions.columns import sums
from touchline.operators import boards
from touchline.operators.components import connected_components
from touchline.operators.equations import solve
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join
from touchline.sources.storage import materialize

# Fraction of a manager's PageRank that is distributed to the managers who beat them.
DAMPING_FACTOR = 0.85


def _get_manager_appearances(scoreboards: DataFrame, *columns: str) -> DataFrame:
    """Return the sides with a manager from each match's latest scoreboard, if its score can be parsed."""
    latest_boards = boards.get_latest_boards(
        scoreboards, "score_text", "h_player", "v_player", *columns
    )
    return unpivot_sides(boards.with_managers(boards.with_score(latest_boards))).filter(
        F.isnotnull("manager")
    )


def summarize_careers(scoreboards: DataFrame) -> DataFrame:
    """Summarize each manager's record from displayed scores, with league and team counts and capture time range."""
    return (
        _get_manager_appearances(scoreboards, *SEASON_KEY, "h_team", "v_team")
        .groupBy("manager")
        .agg(
            *results.result_aggregates(),
            F.count_distinct("league_id").alias("leagues"),
            F.count_distinct(ids.team_id("team_name")).alias("teams"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )


def compute_win_pagerank(scoreboards: DataFrame) -> DataFrame:
    """Run PageRank on loser-to-winner edges and return each manager's wins, losses and ``strength`` (mean 1).

    Unbeaten managers are dangling nodes whose rank is distributed uniformly. That only scales the solution,
    so it is omitted from the equations and accounted for by normalizing the result.
    """
    head_to_head = materialize(
        _get_manager_appearances(scoreboards)
        .filter("manager != opponent_manager")
        .groupBy("manager", "opponent_manager")
        .agg(
            F.count_if(results.is_win()).alias("wins"),
            F.count_if(results.is_loss()).alias("losses"),
        )
    )
    managers = head_to_head.groupBy("manager").agg(*sums(["wins", "losses"]))
    defeats = skew_join(
        head_to_head.filter("losses > 0"),
        managers.selectExpr("manager", "losses AS total"),
        ["manager"],
    )
    raw_ranks = solve(
        managers.selectExpr("manager AS node", "1 AS constant"),
        defeats.selectExpr(
            "opponent_manager AS node",
            "manager AS source",
            f"{DAMPING_FACTOR}D * losses / total AS weight",
        ),
    )
    strength = F.col("value") / raw_ranks.agg(F.avg("value")).scalar()
    return managers.join(
        raw_ranks.select(F.col("node").alias("manager"), strength.alias("strength")),
        "manager",
    )


def find_manager_components(scoreboards: DataFrame) -> DataFrame:
    """Find each manager's connected component (``circle``, labeled by its minimum member) and its member and league counts."""
    matchups = boards.with_managers(scoreboards).select(
        "league_id", "h_manager", "v_manager"
    )
    edges = matchups.filter("h_manager != v_manager").selectExpr(
        "least(h_manager, v_manager) AS a", "greatest(h_manager, v_manager) AS b"
    )
    components = connected_components(edges.distinct()).toDF("manager", "component")
    memberships = (
        unpivot_sides(matchups)
        .filter(F.isnotnull("manager"))
        .select("manager", "league_id")
        .distinct()
    )
    memberships = skew_join(memberships, components, ["manager"], "left").withColumn(
        "circle", F.coalesce("component", "manager")
    )
    sizes = memberships.groupBy("circle").agg(
        F.count_distinct("manager").alias("members"),
        F.count_distinct("league_id").alias("leagues"),
    )
    members = memberships.select("manager", "circle").distinct()
    return skew_join(members, sizes, ["circle"], "left").select(
        "manager", "circle", "members", "leagues"
    )


def build_team_lineages(scoreboards: DataFrame) -> DataFrame:
    """Return each team with its lineage's first team, team count and distinct name count.

    Teams in consecutive seasons are linked by a shared name or manager. All teams that share one across a
    season boundary are connected, so each gets one edge to the minimum node instead of pairwise edges.
    """
    team_key = [*SEASON_KEY, "team_name"]
    team_managers = materialize(
        unpivot_sides(boards.with_managers(scoreboards))
        .filter(F.isnotnull("team_name"))
        .select(
            *SEASON_KEY, ids.replace_spaces("team_name").alias("team_name"), "manager"
        )
        .distinct()
        .withColumn(
            "node",
            F.to_json(F.array(*[F.col(name).cast("string") for name in team_key])),
        )
    )
    join_keys = ["league_id", "turn", "trait", "value"]
    team_attributes = (
        team_managers.selectExpr(
            "node",
            *SEASON_KEY,
            "stack(2, 'name', team_name, 'manager', manager) AS (trait, value)",
        )
        .filter(F.isnotnull("value"))
        .withColumn("turn", F.explode(F.array(F.col("season_nb") - 1, "season_nb")))
    )
    cross_season_hubs = (
        team_attributes.groupBy(*join_keys)
        .agg(
            F.min("node").alias("hub"),
            (F.min("season_nb") < F.max("season_nb")).alias("spans"),
        )
        .filter("spans")
    )
    edges = (
        skew_join(team_attributes, cross_season_hubs, join_keys)
        .filter("node != hub")
        .selectExpr("node AS a", "hub AS b")
        .distinct()
    )

    teams = (
        team_managers.select("node", *team_key)
        .distinct()
        .join(connected_components(edges), "node", "left")
        .withColumn("lineage", F.coalesce("component", "node"))
    )
    first_team = F.min(F.struct("season_nb", "team_name"))
    summaries = teams.groupBy("lineage").agg(
        first_team["season_nb"].alias("first_season"),
        first_team["team_name"].alias("first_name"),
        F.count("*").alias("teams"),
        F.count_distinct("team_name").alias("names"),
    )
    return skew_join(teams, summaries, ["lineage"], "left").select(
        *team_key, *summaries.columns[1:]
    )
