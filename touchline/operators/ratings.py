"""Club and team ratings computed from final fixture results (see ``history.get_final_results``).

Both are distributed sums over matches, so no league, division or club has to fit in a single task.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, SEASON_KEY, WEEK_COLUMN
from touchline.operators.equations import NODES_PER_BLOCK, solve_in_groups
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import skew_join
from touchline.operators.standings import with_clubs
from touchline.session import register_pickle_by_value
from touchline.sources.storage import materialize, release

register_pickle_by_value(__name__)

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20.0
ELO_SCALE = 400.0

# Target number of matches per batch (within one league) and per task (across all leagues).
MATCHES_PER_BATCH = 4_096
TASK_MATCHES = 250_000

# After this many steps, materialize the clubs that finished in them and release the intermediate tables.
STEPS_KEPT = 8

_CLUB_KEY = ["league_id", "club"]


def elo(matches: DataFrame, stretch_matches: int = MATCHES_PER_BATCH) -> DataFrame:
    """Compute each club's matches ``played``, final Elo ``rating`` and ``peak`` over all seasons of its league.

    All matches in a week use the ratings from before that week. Each league's calendar is split into batches of about
    ``stretch_matches`` matches; the batch size does not affect the result. Each step joins the current ratings to every
    league's next batch, computes rating deltas in parallel and sums them. Clubs with no matches left are not read again.
    """
    home_result = "(sign(h_total_goals - v_total_goals) + 1) / 2 AS result"
    results = materialize(
        with_clubs(matches).selectExpr(
            *DIVISION_KEY, WEEK_COLUMN, "h_club", "v_club", home_result
        )
    )
    batched = materialize(
        _assign_match_batches(results, stretch_matches).hint("rebalance", "step"),
        partition_by="step",
    )
    release(results)
    clubs = (
        unpivot_sides(batched)
        .groupBy(*_CLUB_KEY)
        .agg(F.count("*").alias("played"), F.max("step").alias("last_step"))
    )
    ratings = clubs.withColumns(
        {"rating": F.lit(ELO_INITIAL_RATING), "peak": F.lit(ELO_INITIAL_RATING)}
    )

    final_ratings = [ratings.limit(0)]
    pending_ratings = {}
    for step, match_count in sorted(batched.groupBy("step").count().collect()):
        batch = batched.filter(F.col("step") == step)
        ratings = ratings.filter(F.col("last_step") >= step)
        for side in "hv":
            side_ratings = ratings.selectExpr(
                "league_id", f"club AS {side}_club", f"rating AS {side}_rating"
            )
            # Force a sort-merge join: broadcasting each small step would send the whole history through the driver.
            batch = skew_join(
                batch, side_ratings.hint("merge"), ["league_id", f"{side}_club"]
            )
        buckets = batch.groupBy(
            F.pmod(
                F.xxhash64("league_id", "shard"),
                F.lit(math.ceil(match_count / TASK_MATCHES)),
            )
        )
        updates = buckets.applyInArrow(
            _compute_elo_updates,
            "league_id string, club string, rating double, peak double",
        )
        by_club = ratings.unionByName(updates, allowMissingColumns=True).groupBy(
            *_CLUB_KEY
        )
        passthrough_cols = [F.max(name).alias(name) for name in ("played", "last_step")]
        peak = F.greatest(F.max("peak"), F.sum("rating")).alias("peak")
        ratings = materialize(
            by_club.agg(*passthrough_cols, F.sum("rating").alias("rating"), peak)
        )
        if len(pending_ratings) == STEPS_KEPT:
            final_ratings.append(
                materialize(reduce(DataFrame.union, pending_ratings.values()))
            )
            release(*pending_ratings)
            pending_ratings.clear()
        pending_ratings[ratings] = ratings.filter(F.col("last_step") == step)
    release(batched)
    return reduce(DataFrame.union, [*final_ratings, *pending_ratings.values()]).drop(
        "last_step"
    )


def _assign_match_batches(results: DataFrame, size: int) -> DataFrame:
    """Assign each match its league's ``matchday``, a processing ``step`` and a ``shard`` within that step.

    Batches contain whole weeks. A week with more than ``size`` matches gets its own batch, split into several shards.
    """
    league_window = Window.partitionBy("league_id").orderBy("season_nb", WEEK_COLUMN)
    weekly_counts = results.groupBy(*SEASON_KEY, WEEK_COLUMN).count()
    calendar = weekly_counts.withColumns(
        {
            "matchday": F.row_number().over(league_window),
            "stretch": F.floor(
                (F.sum("count").over(league_window) - F.col("count")) / size
            ),
            "shards": F.ceil(F.col("count") / size),
        }
    ).withColumn(
        "step",
        F.dense_rank().over(
            Window.partitionBy("league_id").orderBy("stretch", "shards")
        ),
    )
    shard = F.pmod(F.xxhash64("division", "h_club", "v_club"), F.col("shards")).alias(
        "shard"
    )
    joined = skew_join(results, calendar, [*SEASON_KEY, WEEK_COLUMN])
    return joined.select(
        "league_id", "h_club", "v_club", "result", "matchday", shard, "step"
    )


def _compute_elo_updates(due: pa.Table) -> pa.Table:
    """Return each club's rating delta (``rating``) and highest pre-match rating (``peak``) over the given matches."""
    due = due.sort_by("matchday")
    sides = pa.concat_tables(
        due.select(["league_id", f"{side}_club", f"{side}_rating"]).rename_columns(
            [*_CLUB_KEY, "rating"]
        )
        for side in "hv"
    )
    league_codes, club_codes = (
        pc.index_in(sides[key], pc.unique(sides[key])).to_numpy().astype(np.int64)
        for key in _CLUB_KEY
    )
    _, first_idx, club_idx = np.unique(
        (league_codes << 32) + club_codes, return_index=True, return_inverse=True
    )
    initial_ratings = sides["rating"].to_numpy()[first_idx]
    club_idx = club_idx.reshape(2, -1)
    results = due["result"].to_numpy()

    deltas = np.zeros(len(first_idx))
    peak = initial_ratings.copy()
    for week_rows in np.split(
        np.arange(due.num_rows), np.flatnonzero(np.diff(due["matchday"].to_numpy())) + 1
    ):
        week_clubs = club_idx[:, week_rows]
        home, visitor = prior_ratings = initial_ratings[week_clubs] + deltas[week_clubs]
        peak[week_clubs] = np.maximum(peak[week_clubs], prior_ratings)
        with np.errstate(over="ignore"):
            home_delta = ELO_K_FACTOR * (
                results[week_rows] - 1 / (1 + 10 ** ((visitor - home) / ELO_SCALE))
            )
        np.add.at(deltas, week_clubs, [home_delta, -home_delta])
    return (
        sides.select(_CLUB_KEY)
        .take(first_idx)
        .append_column("rating", [deltas])
        .append_column("peak", [peak])
    )


def schedule_adjusted(
    matches: DataFrame, block_teams: int = NODES_PER_BLOCK
) -> DataFrame:
    """Compute each team's Colley ``rating`` within its division, and its opponents' mean rating.

    Solves (2 + played) x rating - sum of opponents' ratings = 1 + (wins - losses) / 2 in blocks of about ``block_teams``
    teams. The block size does not affect the result. Only divisions larger than one block require iteration.
    """

    def team_key(id_col: str) -> Column:
        return F.struct(*DIVISION_KEY, F.col(id_col).alias("team_id"))

    pairings = materialize(
        unpivot_sides(matches)
        .groupBy(
            team_key("team_id").alias("team"), team_key("opponent_id").alias("opponent")
        )
        .agg(
            F.count("*").alias("times"),
            F.expr("sum(sign(goals_for - goals_against)) AS lead"),
        )
    )
    teams = pairings.groupBy("team").agg(
        F.sum("times").alias("played"), F.sum("lead").alias("net_wins")
    )
    # Hash collisions are harmless: the colliding divisions are just solved together.
    division_hash = F.xxhash64(*[f"team.{name}" for name in DIVISION_KEY])
    teams = materialize(
        teams.withColumns(
            {"node": F.monotonically_increasing_id(), "group": division_hash}
        )
    )
    opponents = teams.selectExpr("team AS opponent", "node AS source")
    edges = skew_join(skew_join(pairings, teams, ["team"]), opponents, ["opponent"])
    edges = materialize(edges.select("group", "node", "source", "times", "played"))
    release(pairings)
    ratings = solve_in_groups(
        teams.selectExpr(
            "group", "node", "(1 + net_wins / 2) / (2 + played) AS constant"
        ),
        edges.selectExpr("group", "node", "source", "times / (2 + played) AS weight"),
        tolerance=1e-11,
        block_nodes=block_teams,
    )
    opponent_ratings = (
        edges.join(ratings.withColumnRenamed("node", "source"), "source")
        .groupBy("node")
        .agg(F.expr("sum(times * value) / sum(times) AS opponent_rating"))
    )
    team_ratings = teams.join(ratings, "node").join(opponent_ratings, "node")
    return team_ratings.selectExpr(
        "team.*", "played", "value AS rating", "opponent_rating"
    )
