import hashlib
import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_duckdb_query, sorted_rows
from tests.llm.corpora import create_df, with_conflicting_columns
from touchline.llm import clustering
from touchline.llm.definitions import EMBEDDING_CLUSTERS_SQL
from touchline.llm.queries import embedding_clusters

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def reference_kmeans(
    vectors: list[list[int]], centroids: list[list[int]], num_iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(num_iterations):
        assignments = [find_nearest_centroid(vector)[0] for vector in vectors]
        clusters = [
            [
                vector
                for vector, cluster_id in zip(vectors, assignments)
                if cluster_id == i
            ]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(x) // len(members) for x in zip(*members)] or old_centroid
            for members, old_centroid in zip(clusters, centroids)
        ]
    return list(map(find_nearest_centroid, vectors)), centroids


def create_vectors_df(spark, vectors: list[list[int]]):
    embeddings_df = create_df(
        spark,
        [(i, list(map(float, vector))) for i, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    return clustering.quantize_embeddings(
        with_conflicting_columns(embeddings_df), len(vectors[0]), 1
    )


def test_sample_matches_sql_definition(spark, samples):
    assert_rows_equal(
        embedding_clusters(spark, str(samples / "sf0.1")),
        run_duckdb_query(samples / "sf0.1", EMBEDDING_CLUSTERS_SQL),
    )


def test_ties_duplicates_and_empty_clusters_match_reference_kmeans(spark):
    vectors = [[1, 1]] * 150 + np.random.default_rng(1).integers(
        -6, 7, (300, 2)
    ).tolist()
    initial_centroids = [[1, 1], [1, 1], [99, 99], *vectors[-4:]]
    result, (expected, centroids) = clustering.fit_kmeans(
        create_vectors_df(spark, vectors), initial_centroids, 4, 200
    ), reference_kmeans(vectors, initial_centroids, 4)
    assert [
        row[1:] for row in sorted_rows(result.assignments)
    ] == expected and result.centroids == centroids


def test_vectors_with_stable_assignments_are_not_rescanned(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.integers(-900, 900, (6, 4)), 200, axis=0)
        + rng.integers(-40, 40, (1_200, 4))
    ).tolist()
    initial_centroids = [*vectors[::200], vectors[1]]
    result, (expected, centroids) = clustering.fit_kmeans(
        create_vectors_df(spark, vectors), initial_centroids, 5
    ), reference_kmeans(vectors, initial_centroids, 5)
    assert [
        row[1:] for row in sorted_rows(result.assignments)
    ] == expected and result.centroids == centroids
    assert result.scanned[0] == 1_200 and 0 < max(result.scanned[1:]) <= 250


def test_values_exceeding_int64_remain_exact(spark):
    vectors = [
        [2**100, 1],
        [2**100, 4],
        [2**30, 0],
        [-(2**30), 3],
        [-(2**70), 0],
        [-(2**71), 0],
    ]
    result, (expected, centroids) = clustering.fit_kmeans(
        create_vectors_df(spark, vectors), vectors[::2], 2
    ), reference_kmeans(vectors, vectors[::2], 2)
    assert result.centroids == centroids and [
        cluster_id for cluster_id, _ in expected
    ] == [0, 0, 1, 1, 2, 2]
    assert [
        row[2:] for row in sorted_rows(clustering.with_inertia(result.assignments))
    ] == [
        (1, 5, None),
        (4, 5, None),
        (2**60 + 1, 2**61 + 5, None),
        (2**60 + 4, 2**61 + 5, None),
        *[(None, None, None)] * 2,
    ]


def test_handles_edge_case_rows_and_fewer_vectors_than_clusters(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 0.0]),
        (13, [math.inf, 0.0]),
        (14, [1.0]),
        (15, []),
    ]
    valid_rows = [
        (None, [9.0, 9.0]),
        (1, [0.75, -0.25]),
        (2, [3.0, 0.0]),
        (2, [3.0, 0.0]),
    ]
    vectors_df = clustering.quantize_embeddings(
        create_df(spark, invalid_rows + valid_rows, EMBEDDINGS_SCHEMA), 2, 2
    )
    initial_centroids = clustering.select_initial_centroids(vectors_df, 16)
    assert hashlib.sha256(b"1:2").digest() < hashlib.sha256(b"1:1").digest()
    assert initial_centroids == [[6, 0], [6, 0], [1, -1], [18, 18]]
    assert sorted_rows(
        clustering.fit_kmeans(vectors_df, initial_centroids, 3).assignments
    ) == [(1, 2, 0), (2, 0, 0), (2, 0, 0), (None, 3, 0)]
    assert clustering.fit_kmeans(vectors_df, initial_centroids[:1], 1).centroids == [
        [7, 4]
    ]


@pytest.mark.parametrize("embeddings", [[], [(1, [1.0])]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, embeddings):
    create_df(spark, embeddings, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted_rows(embedding_clusters(spark, str(tmp_path))) == []
