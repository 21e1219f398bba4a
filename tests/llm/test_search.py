import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    sorted_rows,
)
from tests.llm.corpora import create_df, with_conflicting_columns
from touchline.llm import search
from touchline.llm.definitions import NEAREST_EMBEDDINGS_SQL
from touchline.llm.queries import nearest_embeddings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def search_all(
    spark, embeddings: list[tuple], scale: int, shard_numbers: int = 2**20, **options
) -> list[tuple]:
    vectors_df = search.quantize(
        with_conflicting_columns(create_df(spark, embeddings, EMBEDDINGS_SCHEMA)), scale
    )
    index = search.PivotTable.build(vectors_df, shard_numbers=shard_numbers)
    return sorted_rows(
        index.search(vectors_df.withColumnRenamed("vec_id", "query_id"), **options)
    )


def brute_force_top_k(
    vectors: list[list[int]], query_ids: range, k: int
) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = [
            sum(x * y for x, y in zip(vectors[query_id], vector)) for vector in vectors
        ]
        top_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def test_sample_matches_reference_sql(spark, samples):
    assert_rows_equal(
        nearest_embeddings(spark, str(samples / "sf0.1")),
        run_duckdb_query(samples / "sf0.1", NEAREST_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize("options", [{}, {"shard_numbers": 400, "query_numbers": 600}])
def test_matches_brute_force_with_ties_duplicates_and_varying_norms(spark, options):
    vectors = (
        np.random.default_rng(1).integers(-4, 5, (300, 3)).tolist() + [[3, 3, 3]] * 150
    )
    assert search_all(
        spark, list(enumerate(vectors)), 1, k=4, **options
    ) == brute_force_top_k(vectors, range(450), 4)


def test_clustered_queries_prune_most_shards_and_use_bucketed_scan(spark):
    rng = np.random.default_rng(3)
    vectors = (
        np.repeat(rng.integers(-500, 500, (25, 24)), 120, axis=0)
        + rng.integers(-30, 30, (3_000, 24))
    ).tolist()
    vectors_df = search.quantize(
        create_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 1
    )
    index = search.PivotTable.build(vectors_df, shard_numbers=4_000)
    queries_df = vectors_df.filter("vec_id % 50 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    result_df = index.search(queries_df)
    visits = sorted_rows(index.visits(queries_df), "scored")
    assert sorted_rows(result_df) == brute_force_top_k(vectors, range(0, 3_000, 50), 10)
    assert (
        len(visits) < 0.1 * 60 * index.shards.count()
        and sum(n for (n,) in visits) < 0.1 * 60 * 3_000
    )
    assert "Bucketed: true" in get_executed_plan(result_df)


def test_pruning_is_effective_with_more_clusters_than_pivots(spark):
    rng = np.random.default_rng(4)
    vectors = (
        np.repeat(rng.integers(-500, 500, (50, 32)), 60, axis=0)
        + rng.integers(-30, 30, (3_000, 32))
    ).tolist()
    vectors_df = search.quantize(
        create_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 1
    )
    index = search.PivotTable.build(vectors_df, n_pivots=4)
    queries_df = vectors_df.filter("vec_id % 100 = 0").toDF("query_id", "vector")
    assert sorted_rows(index.search(queries_df)) == brute_force_top_k(
        vectors, range(0, 3_000, 100), 10
    )
    assert (
        sum(n for (n,) in sorted_rows(index.visits(queries_df), "scored"))
        < 0.04 * 30 * 3_000
    )


def test_unclustered_data_adds_no_centroids_and_oversized_cell_is_sharded(spark):
    vectors = np.random.default_rng(5).integers(-500, 500, (2_500, 64)).tolist()
    index = search.PivotTable.build(
        search.quantize(
            create_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 1
        ),
        n_pivots=4,
    )
    shard_sizes = [
        size
        for (size,) in sorted_rows(index.shards.selectExpr("length(vec_ids) div 8"))
    ]
    assert index.directory.count() == 4 and sum(shard_sizes) == 2_500
    assert max(shard_sizes) < 2_500 / spark.sparkContext.defaultParallelism


def test_identical_queries_are_deduplicated_and_each_excludes_its_own_id(spark):
    vectors = [[900, -700, 800]] * 200 + np.random.default_rng(7).integers(
        -900, 900, (400, 3)
    ).tolist()
    vectors_df = search.quantize(
        create_df(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 1
    )
    index = search.PivotTable.build(vectors_df, n_pivots=4)
    queries_df = vectors_df.filter("vec_id % 2 = 0").toDF("query_id", "vector")
    assert sorted_rows(index.search(queries_df, k=3)) == brute_force_top_k(
        vectors, range(0, 600, 2), 3
    )
    assert {
        query_id for (query_id,) in sorted_rows(index.visits(queries_df), "query_id")
    } == {0, *range(200, 600, 2)}
    assert sorted_rows(
        index.search(queries_df.filter("query_id < 4"), k=1, skip_own_id=False),
        "query_id",
        "vec_id",
    ) == [(0, 0), (2, 0)]
    # Shards store 2 bytes per vector component and 4 bytes per distance.
    assert index.shards.selectExpr("sum(length(vectors) + length(distances))").first()[
        0
    ] == 600 * (3 * 2 + 4 * 4)


@pytest.mark.parametrize("offset", [0, 10**4, 2**24 + 1, 10**15, 10**39])
def test_score_bounds_hold_in_float32_for_collinear_points(offset):
    # The triangle inequality is tight for points collinear with the pivots, leaving no margin for rounding error.
    points = [
        int(float(offset + delta))
        for delta in np.random.default_rng(8).integers(-999, 999, 200).tolist()
    ]
    distances = np.abs(
        np.subtract.outer(
            np.array([0, *points[:5], -(10**12)], float), np.array(points, float)
        )
    )
    with np.errstate(over="ignore"):
        float32_distances = distances.astype(np.float32)
    for i, query in enumerate(points):
        bounds = search.compute_score_bounds(
            distances[:, i], float32_distances
        ).tolist()
        assert all(bound >= query * point for bound, point in zip(bounds, points))


def test_query_returns_results_when_first_shard_is_empty(spark):
    vectors = np.random.default_rng(6).integers(-9, 9, (12, 3)).tolist()
    assert search_all(
        spark, list(enumerate(vectors)), 1, shard_numbers=2, k=3
    ) == brute_force_top_k(vectors, range(12), 3)


def test_includes_vectors_with_very_large_norms(spark, tmp_path):
    embeddings = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [2e6, 0.0]),
        (100, [1.5e6, 0.0]),
    ]
    create_df(spark, embeddings, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert [
        (*row[:3], row[3] // 2**19)
        for row in sorted_rows(nearest_embeddings(spark, str(tmp_path)))
    ] == [
        (0, 1, 2, 4_000_000),
        (0, 2, 100, 3_000_000),
        (0, 3, 1, 1),
        (100, 1, 2, 6 * 10**12),
        (100, 2, 0, 3_000_000),
        (100, 3, 1, 1_500_000),
    ]


def test_raises_only_when_returned_score_overflows_long(spark):
    vectors = [
        [2**100, 2**100, 3],
        [2**100, -(2**100), 5],
        [-(2**120), 0, 1],
        [0, 0, 2],
    ]
    embeddings = [
        (vec_id, list(map(float, vector))) for vec_id, vector in enumerate(vectors)
    ]
    assert search_all(spark, embeddings, 1, k=1) == brute_force_top_k(
        vectors, range(4), 1
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        search_all(spark, embeddings, 1, k=2)


def test_mixed_high_and_low_dimensional_vectors(spark):
    vectors = [[1] * 300_000, [2] * 200_000, *[[i % 7 - 3, 1] for i in range(40)]]
    assert search_all(spark, list(enumerate(vectors)), 1, k=2) == brute_force_top_k(
        vectors, range(42), 2
    )


def test_score_bounds_hold_and_prune_most_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-500, 500, (20, 32)), 100, axis=0) + rng.integers(
        -9, 9, (2_000, 32)
    )
    pivots = np.vstack([np.zeros(32), vectors[::100]])
    distances = np.linalg.norm(vectors[None] - pivots[:, None], axis=2)
    bounds = search.compute_score_bounds(distances[:, 7], distances)
    _, scores, n_scored = search.top_k_with_pruning(
        vectors[7], bounds, np.arange(2_000), vectors, 10
    )
    assert (bounds >= vectors @ vectors[7]).all()
    assert (
        scores.tolist() == sorted(vectors @ vectors[7], reverse=True)[:10]
        and n_scored <= 200
    )


def test_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [math.inf]),
        (14, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [(1, [0.75, -0.25]), (2, [1.0]), (2, [1.0]), (2, [5.0]), (3, [])]
    assert search_all(spark, invalid_rows + valid_rows, 2) == [
        (1, 1, 2, 2),
        (1, 2, 3, 0),
        (2, 1, 1, 2),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


@pytest.mark.parametrize("embeddings", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_results(spark, embeddings):
    assert search_all(spark, embeddings, 1024) == []
