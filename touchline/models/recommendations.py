"""Recommend footballers to teams based on who scores for similar teams.

Each team belongs to several peer groups: the same club or manager across seasons, the same league, and teams with
similar squads, found by MinHash. A footballer's score is the highest fraction of teams they score for in any of
these groups. All counts are aggregated per group, with no pairwise comparison of teams.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import SEASON_KEY
from touchline.functions import ids
from touchline.models.fitting import hold_out_latest
from touchline.operators.skew import skew_join
from touchline.session import changed_settings
from touchline.sources.storage import materialize

NUM_SQUAD_HASHES = 3

# Added to each group's team count in the score denominator to down-weight very small groups.
SCORE_SMOOTHING = 2


def _build_peer_groups(team_scorers: DataFrame) -> DataFrame:
    """Return each team's peer groups, keyed by ``reason`` and ``peers``, along with its ``squad`` size."""
    minhashes = [
        F.expr(
            f"min(xxhash64({seed}, name)) FILTER (WHERE name IS NOT NULL) AS anchor_{seed}"
        )
        for seed in range(NUM_SQUAD_HASHES)
    ]
    teams = team_scorers.groupBy(*SEASON_KEY, "team_id").agg(
        F.count_distinct("name").alias("squad"),
        F.min("manager").alias("manager"),
        *minhashes,
    )
    groups = [
        ("club", F.xxhash64("league_id", ids.extract_club_id("team_id"))),
        ("manager", F.when(F.isnotnull("manager"), F.xxhash64("league_id", "manager"))),
        ("league", F.xxhash64("league_id")),
        *[("squad", F.col(f"anchor_{seed}")) for seed in range(NUM_SQUAD_HASHES)],
    ]
    group_structs = F.array(
        *[
            F.struct(F.lit(reason).alias("reason"), group_id.alias("peers"))
            for reason, group_id in groups
        ]
    )
    return teams.select("team_id", "squad", F.inline(group_structs)).filter(
        F.isnotnull("peers")
    )


def recommend_footballers(team_scorers: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend up to ``top_k`` footballers per team who have not scored for it, with ``rank``, ``score`` and ``reason``.

    ``team_scorers`` has ``league_id``, ``season_nb``, ``team_id``, ``manager`` and a scorer's ``name``. A row with a null
    name is a placeholder, so that a team without goals still gets recommendations from its club, manager or league.
    """
    return _rank_group_candidates(
        team_scorers.select("team_id", "name").distinct(),
        materialize(_build_peer_groups(team_scorers)),
        top_k,
    )


def _rank_group_candidates(
    squad_members: DataFrame, groups: DataFrame, top_k: int
) -> DataFrame:
    group_key = ["reason", "peers"]
    squad_members = squad_members.dropna()
    group_sizes = groups.groupBy(*group_key).agg(F.count("*").alias("teams"))
    scorer_counts = (
        squad_members.join(groups, "team_id").groupBy(*group_key, "name").count()
    )

    # A team excludes at most its own squad from a group's candidates, so top_k plus the largest squad size is enough.
    candidate_limit = top_k + (groups.agg(F.max("squad")).first()[0] or 0)
    group_rank = F.row_number().over(
        Window.partitionBy(*group_key).orderBy(F.desc("count"), "name")
    )
    # Spark applies the per-group limit before the shuffle only if the limit is within this threshold.
    with changed_settings(
        squad_members.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(candidate_limit)},
    ):
        top_candidates = materialize(
            scorer_counts.withColumn("place", group_rank).filter(
                F.col("place") <= candidate_limit
            )
        )
    score = (F.col("count") / (F.col("teams") + SCORE_SMOOTHING)).alias("score")
    group_candidates = top_candidates.join(group_sizes, group_key).select(
        *group_key, "place", "name", score
    )
    requested_ranks = groups.withColumn(
        "place", F.explode(F.sequence(F.lit(1), (F.col("squad") + top_k).cast("int")))
    )
    team_candidates = (
        skew_join(requested_ranks, group_candidates, [*group_key, "place"])
        .groupBy("team_id", "name")
        .agg(F.max(F.struct("score", "reason")).alias("best"))
        .join(squad_members, ["team_id", "name"], "anti")
    )
    rank = F.row_number().over(
        Window.partitionBy("team_id").orderBy(F.desc("best.score"), "name")
    )
    return team_candidates.select(
        "team_id", rank.alias("rank"), "name", "best.*"
    ).filter(F.col("rank") <= top_k)


def evaluate_hit_rates(team_scorers: DataFrame, top_k: int = 5) -> DataFrame:
    """Compute the hit rate at ``top_k`` for held-out scorers, alongside a global popularity baseline.

    One scorer is held out from each team in a league's latest season that has at least three distinct scorers.
    """
    latest_season = hold_out_latest(team_scorers, ["league_id"], "season_nb").filter(
        "is_test"
    )
    holdout_df = materialize(
        latest_season.groupBy("team_id")
        .agg(
            F.min_by("name", F.xxhash64("team_id", "name")).alias("name"),
            F.count_distinct("name").alias("squad"),
        )
        .filter("squad >= 3")
    )
    train_df = materialize(team_scorers.join(holdout_df, ["team_id", "name"], "anti"))
    squad_members = train_df.select("team_id", "name").distinct()
    peer_groups = materialize(_build_peer_groups(train_df))
    global_group = peer_groups.filter("reason = 'league'").withColumn("peers", F.lit(0))

    hits = holdout_df
    for metric, groups in (
        ("hit_rate", peer_groups),
        ("popularity_hit_rate", global_group),
    ):
        recommendations = _rank_group_candidates(squad_members, groups, top_k).select(
            "team_id", "name", F.lit(1).alias(metric)
        )
        hits = hits.join(recommendations, ["team_id", "name"], "left").fillna(
            0, [metric]
        )
    return hits.selectExpr(
        "count(*) AS teams",
        *[f"avg({metric}) AS {metric}" for metric in hits.columns[-2:]],
    )
