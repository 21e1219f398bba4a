"""Approximate nearest-neighbour search over squads by Jaccard similarity.

A few players score for a large share of all teams, so a self-join on name would compare nearly every pair of squads.
MinHash LSH is used instead: each band holds a squad's first few names under a fixed random permutation, so similar
squads are likely to collide in some band. A squad is compared only with the smallest squad in each of its buckets, the
most likely best match, so there are at most squads times bands comparisons, regardless of squad or bucket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import skew_join
from touchline.sources.storage import materialize

# Maps band width (names per band) to number of bands. Squads with 60% similarity share a narrow band with 99%
# probability, and the wider bands identify the closest match among many candidates.
LSH_BANDS = {4: 64, 6: 24, 9: 8}


def find_most_similar_teams(
    members: DataFrame, min_size: int = 5, min_similarity_pct: int = 60
) -> DataFrame:
    """Return ``twin_id``, ``shared`` name count and ``similarity`` for teams matched at ``min_similarity_pct`` or more.

    ``members`` holds ``(team_id, name)``. Squads with fewer than ``min_size`` names are excluded. Metrics are exact
    for the reported pair, but the search is approximate: a few teams get their second-best match, or none.
    """
    squads = members.groupBy("team_id").agg(
        F.array_sort(F.collect_set("name")).alias("names")
    )
    squads = materialize(squads.filter(F.size("names") >= min_size))
    similar_pairs = (
        skew_join(
            generate_candidate_pairs(squads).join(squads, "team_id"),
            squads.toDF("twin_id", "theirs"),
            ["twin_id"],
        )
        .withColumn(
            "shared", F.size(F.array_intersect("names", "theirs")).cast("bigint")
        )
        .withColumn("either", F.expr("size(names) + size(theirs) - shared"))
        .filter(f"100 * shared >= {min_similarity_pct} * either")
        .selectExpr(
            "stack(2, team_id, twin_id, twin_id, team_id) AS (team_id, twin_id)",
            "shared",
            "either",
        )
    )
    best_pairs = similar_pairs.groupBy("team_id").agg(
        F.expr("max(struct(shared / either AS similarity, twin_id, shared)) AS best")
    )
    return best_pairs.select(
        "team_id", "best.twin_id", "best.shared", "best.similarity"
    )


def generate_candidate_pairs(squads: DataFrame) -> DataFrame:
    """Pair each ``team_id`` with the representative (``twin_id``) of every LSH bucket its sorted ``names`` hash to.

    The full squad is hashed as an extra band, so identical squads always share a bucket.
    """
    widths_sql = ", ".join(
        f"array_repeat({width}, {n_bands})" for width, n_bands in LSH_BANDS.items()
    )
    minhash_tokens_sql = "slice(sort_array(transform(tokens, token -> struct(xxhash64(token, band), token))), 1, width).token"
    band_hashes_sql = f"transform(concat({widths_sql}), (width, band) -> xxhash64(sort_array({minhash_tokens_sql})))"
    squad_bands = materialize(
        squads.hint("rebalance")
        .selectExpr(
            "team_id",
            "size(names) AS size",
            "transform(names, name -> xxhash64(name)) AS tokens",
        )
        .selectExpr(
            "team_id",
            "size",
            f"explode(array_distinct(array_append({band_hashes_sql}, xxhash64(tokens)))) AS band",
        )
    )
    smallest_squad = F.expr(
        "min(struct(size, xxhash64(team_id, band), team_id)).team_id AS twin_id"
    )
    shared_bands = (
        squad_bands.groupBy("band")
        .agg(smallest_squad, F.count("*").alias("squads"))
        .filter("squads > 1")
    )
    return (
        skew_join(squad_bands, shared_bands, ["band"])
        .filter("team_id != twin_id")
        .select("team_id", "twin_id")
        .distinct()
    )
