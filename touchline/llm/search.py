"""Exact maximum inner product search (MIPS) using a table of pivot distances.

By the triangle inequality, the distance between a query and a vector is at least the difference of their distances to
any pivot. The maximum difference over all pivots gives a lower bound on their distance, and hence an upper bound on their
inner product. Vectors are scored in descending order of that bound until no remaining bound reaches the k-th score.

The index is partitioned into *cells* by nearest centre, and each cell into *shards* that fit in a task. A cell's min/max
distances bound all of its vectors at once. Each query first probes its most promising shard to get a k-th score, and is
then routed only to cells whose bound reaches that threshold. Shards are never shuffled during a search, and identical
queries are deduplicated.

Pruning depends on the data: it works well for clustered vectors and poorly for high-dimensional noise.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from touchline.llm.staging import shuffle_partitions, stage, stage_bucketed
from touchline.llm.vectors import (
    LONG_RANGE,
    exact_matmul,
    quantize_embedding,
    max_abs_value,
    to_padded_matrix,
    downcast_integers,
)
from touchline.operators.skew import skew_join, with_group_aggregates
from touchline.sources.storage import release

# Vector components plus distances per shard, and components per batch of queries run against a shard.
ELEMENTS_PER_SHARD = 2**21
ELEMENTS_PER_QUERY_BATCH = 2**18

# Any point is a valid centre or pivot, so candidates can be truncated in dimension and filtered by magnitude.
MAX_CENTRE_DIMENSIONS = 2_048
_MAX_CENTRE_MAGNITUDE = 1e100

# Several times the relative rounding error of a distance, which shards store in single precision.
_ROUNDING_TOLERANCE = 1e-6

# Vectors share a cell only if their dimensions have the same bit length, so padding at most doubles a vector's size.
_WIDTH_CLASSES = 32

_SHARDS_SCHEMA = """shard int, cell int, vec_ids binary, vectors binary, distances binary, number_type string,
    low array<double>, high array<double>"""
_SHARD_RESULTS_SCHEMA = "query_id long, shard int, scored long, best array<struct<vec_id long, score long, overflow int>>"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x), without clipping.

    Rows with a null id, a null vector, or a null or non-finite quantized component are dropped. Duplicate ids keep the
    smallest vector. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    quantized = embeddings.select(
        F.col("vec_id").cast("long"),
        quantize_embedding("embedding", scale).alias("vector"),
    )
    return quantized.groupBy("vec_id").agg(F.min("vector").alias("vector")).dropna()


class _CellStats(NamedTuple):
    """Per-cell id, size and min/max distances to each pivot (the leading centres) and, last, to the cell's own centre."""

    centres: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def pivots(self) -> np.ndarray:
        return self.centres[: self.low.shape[1] - 1]

    def most_promising(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the cell with the highest-scoring centre, preferring cells with more than ``k`` vectors."""
        return self.numbers[
            np.lexsort([self._centre_scores(query), self.sizes > k])[-1:]
        ]

    def reaching(self, query: np.ndarray, min_score: int | None) -> np.ndarray:
        """Return the cells whose pivot and bounding-ball bounds both allow a score of at least ``min_score``."""
        dists = _squared_distances(query[None], self.pivots)[:, 0]
        max_norms = self.high[:, 0]
        radii = self.high[:, -1]
        min_dists = (
            np.maximum(self.low[:, :-1] - dists, dists - self.high[:, :-1])
            - 2 * _ROUNDING_TOLERANCE * dists
        ).max(1, initial=0)
        ball_bounds = self._centre_scores(query) + dists[0] * (
            radii + 2 * _ROUNDING_TOLERANCE * (max_norms + radii)
        )
        bounds = np.minimum(
            _inner_product_upper_bound(dists[0], max_norms, min_dists),
            np.where(np.isfinite(ball_bounds), ball_bounds, np.inf),
        )
        return self.numbers if min_score is None else self.numbers[bounds >= min_score]

    def _centre_scores(self, query: np.ndarray) -> np.ndarray:
        dim = min(len(query), self.centres.shape[1])
        return (self.centres[:, :dim] @ query[:dim])[self.numbers // _WIDTH_CLASSES]


@dataclass(frozen=True)
class PivotTable:
    """An index of integer vectors and their pivot distances. Shorter vectors are treated as zero-padded.

    ``directory`` maps cells to shards, and ``cells`` holds the cell statistics. The sample size bounds the size of both.
    """

    shards: DataFrame
    directory: DataFrame
    cells: Broadcast

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 32,
        sample_size: int = 2_048,
        shard_numbers: int = ELEMENTS_PER_SHARD,
    ) -> "PivotTable":
        """Build an index from the output of :func:`quantize`. Empty input produces an empty index.

        The centres are the origin plus vectors chosen by farthest-point sampling from at most ``sample_size`` rows: the
        pivots first, then more up to the square root of the vector count. A cell's bound is only tight within a single
        cluster, so the sample should cover every cluster. A skewed cell, even one of duplicates, just gets more shards.
        Shard size is capped at ``shard_numbers`` elements or half the per-core share of the total, whichever is smaller.
        """
        spark = vectors.sparkSession
        element_count = F.sum(F.size("vector") + n_pivots)
        n_vectors, total_elements = vectors.agg(F.count("*"), element_count).first()
        shard_numbers = min(
            shard_numbers,
            (total_elements or 1) / (2 * spark.sparkContext.defaultParallelism),
        )
        sample = vectors.select(
            "vec_id", F.slice("vector", 1, MAX_CENTRE_DIMENSIONS)
        ).orderBy(F.xxhash64("vec_id"))
        centres = _farthest_point_sample(
            to_padded_matrix(sample.limit(sample_size).toArrow()[1]),
            n_pivots,
            math.isqrt(n_vectors),
        )
        centres_bc, n_pivots = spark.sparkContext.broadcast(centres), min(
            max(1, n_pivots), len(centres)
        )

        assigned = stage(
            vectors.select(
                "vec_id", "vector", _assign_cell("vector", centres_bc).alias("cell")
            )
        )
        cell_sizes = assigned.groupBy("cell").agg(
            F.count("*").alias("size"),
            F.ceil(element_count / shard_numbers).alias("n_shards"),
        )
        cell_sizes = cell_sizes.toArrow().sort_by("cell")
        first_shards = pc.subtract(
            pc.cumulative_sum(cell_sizes["n_shards"]), cell_sizes["n_shards"]
        )
        directory = F.broadcast(
            spark.createDataFrame(cell_sizes.append_column("first_shard", first_shards))
        )

        sharded = assigned.join(directory, "cell").select(
            _assign_shard("vec_id").alias("shard"), *assigned.columns
        )
        packed = (
            _repartition_by_shard(sharded)
            .groupBy("shard")
            .applyInArrow(
                lambda rows: _pack_shard(rows, centres_bc.value, n_pivots),
                _SHARDS_SCHEMA,
            )
        )
        shards = stage_bucketed(packed, ["shard"], shuffle=False)
        release(assigned)

        bounds = shards.selectExpr("cell", "posexplode(arrays_zip(low, high))").groupBy(
            "cell", "pos"
        )
        bounds = (
            bounds.agg(F.min("col.low"), F.max("col.high"))
            .toArrow()
            .sort_by([("cell", "ascending"), ("pos", "ascending")])
        )
        low, high = (
            column.to_numpy().reshape(-1, n_pivots + 1) for column in bounds.columns[2:]
        )
        cell_stats = (
            centres,
            cell_sizes["cell"].to_numpy(),
            cell_sizes["size"].to_numpy(),
            low,
            high,
        )
        return cls(shards, directory, spark.sparkContext.broadcast(cell_stats))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        skip_own_id: bool = True,
        query_numbers: int = ELEMENTS_PER_QUERY_BATCH,
    ) -> DataFrame:
        """Return the top ``k`` matches (``vec_id``, ``rank``, ``score``) for each ``query_id`` and its integer ``vector``.

        Ties go to the lower id, and a query with fewer than ``k`` candidates returns them all. Queries with nulls or
        non-finite components return nothing, and duplicate ids keep the smallest vector. Vectors may have any norm and
        dimension: scores are exact, and the job fails only if a returned score overflows a long. Other columns are
        ignored, and empty input returns an empty DataFrame.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        # Identical queries share one search. Fetching one extra result lets each exclude its own id afterwards.
        valid_queries = _with_canonical_query_id(queries)
        fetch_k = k + skip_own_id
        candidates = self._visits(valid_queries, fetch_k, query_numbers).selectExpr(
            "query_id AS leader", "inline(best)"
        )
        rank = F.row_number().over(
            Window.partitionBy("leader").orderBy(
                F.desc("overflow"), F.desc("score"), "vec_id"
            )
        )
        ranked = (
            candidates.withColumn("place", rank)
            .where(F.col("place") <= fetch_k)
            .groupBy("leader")
        )
        top_matches = ranked.agg(
            F.expr(
                "sort_array(collect_list(struct(place, vec_id, score, overflow))) AS best"
            )
        )

        matches_expr = (
            "filter(best, found -> found.vec_id != query_id)" if skip_own_id else "best"
        )
        results = skew_join(
            valid_queries.drop("vector"), top_matches, ["leader"]
        ).selectExpr("query_id", f"posexplode(slice({matches_expr}, 1, {k}))")
        error_message = F.format_string(
            "The score of vector %d for query %d does not fit a long",
            "col.vec_id",
            "query_id",
        )
        score = F.when(F.col("col.overflow") == 0, F.col("col.score")).otherwise(
            F.raise_error(error_message)
        )
        return results.select(
            "query_id",
            (F.col("pos") + 1).alias("rank"),
            "col.vec_id",
            score.alias("score"),
        )

    def visits(
        self,
        queries: DataFrame,
        k: int = 10,
        query_numbers: int = ELEMENTS_PER_QUERY_BATCH,
    ) -> DataFrame:
        """Return one row per query and probed ``shard``, with the number of vectors ``scored`` and the ``best`` matches.

        Identical queries are deduplicated, keeping the lowest id.
        """
        return self._visits(_with_canonical_query_id(queries), k, query_numbers)

    def _visits(self, queries: DataFrame, k: int, query_numbers: int) -> DataFrame:
        unique_queries = queries.where("query_id = leader").drop("leader")
        cells = self.cells
        n_batches = math.ceil(
            (unique_queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 1)
            / query_numbers
        )
        search_fn = partial(
            _search_shards,
            cells=cells,
            k=k,
            schema=to_arrow_schema(DataType.fromDDL(_SHARD_RESULTS_SCHEMA)),
        )

        def route_queries(
            df: DataFrame, select_cells: Callable, shard_expr: Column
        ) -> DataFrame:
            @F.arrow_udf("array<int>")
            def select_cells_udf(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
                stats = _CellStats(*cells.value)
                pairs = zip(vectors, min_scores.to_pylist())
                return pa.array(
                    [
                        select_cells(stats, vector.values.to_numpy(), min_score)
                        for vector, min_score in pairs
                    ],
                    pa.list_(pa.int32()),
                )

            routed = df.withColumn(
                "cell", F.explode(select_cells_udf("vector", "floor"))
            )
            return routed.join(self.directory, "cell").withColumn("shard", shard_expr)

        def probe_shards(routed: DataFrame) -> DataFrame:
            grouped = _repartition_by_shard(routed).groupBy(
                "shard", F.pmod(F.xxhash64("query_id"), F.lit(n_batches)).alias("block")
            )
            query_batches = grouped.agg(
                F.collect_list(F.struct("query_id", "vector", "floor")).alias("queries")
            )
            return self.shards.join(query_batches.hint("merge"), "shard").mapInArrow(
                search_fn, _SHARD_RESULTS_SCHEMA
            )

        initial_queries = unique_queries.withColumn("floor", F.lit(None).cast("long"))
        first_pass = stage(
            probe_shards(
                route_queries(
                    initial_queries,
                    lambda stats, query, _: stats.most_promising(query, k),
                    _assign_shard("query_id"),
                )
            )
        )
        kth_match = f"get(best, {k - 1})"
        thresholds = first_pass.selectExpr(
            "query_id",
            "shard AS visited",
            f"if({kth_match}.overflow >= 0, {kth_match}.score, NULL) AS floor",
        )
        all_shards = F.expr(
            "explode(sequence(int(first_shard), int(first_shard + n_shards - 1)))"
        )
        # The first shard probed may be empty. The left join keeps such queries, with no score threshold.
        candidate_probes = route_queries(
            unique_queries.join(thresholds, "query_id", "left"),
            _CellStats.reaching,
            all_shards,
        )
        return first_pass.union(
            probe_shards(candidate_probes.where("shard IS DISTINCT FROM visited"))
        )


def compute_score_bounds(
    query_distances: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the query's inner product with each vector. ``distances`` has one row per pivot.

    The first pivot is the origin, so its distances are the vector norms.
    """
    # A distance that overflows its dtype becomes infinite, and so does the bound.
    with np.errstate(over="ignore", invalid="ignore"):
        query_column = query_distances.astype(distances.dtype)[:, None]
        diffs = distances - query_column
        np.abs(diffs, out=diffs)
        diffs -= 2 * _ROUNDING_TOLERANCE * query_column
        return _inner_product_upper_bound(
            query_distances[0],
            distances[0].astype(float),
            diffs.max(axis=0, initial=0).astype(float),
        )


def top_k_with_pruning(
    query: np.ndarray,
    bounds: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_score: int | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top k vectors scoring at least ``min_score``, and the number of vectors scored."""
    threshold = -math.inf if min_score is None else min_score
    order = np.flatnonzero(bounds >= threshold)
    order = order[np.argsort(-bounds[order])]
    top_rows = order[:0]
    scores = np.empty(0, np.int64)
    n_scored = 0
    query_l1_bound = max_abs_value(query) * max(1, len(query))
    while n_scored < len(order) and float(bounds[order[n_scored]]) >= threshold:
        rows = order[n_scored : n_scored + max(4 * k, n_scored)]
        batch = vectors[rows]
        n_scored = n_scored + len(rows)
        batch_scores = exact_matmul(batch, query, max_abs_value(batch) * query_l1_bound)
        if (is_candidate := batch_scores >= threshold).any():
            top_rows = np.append(top_rows, rows[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_idx = np.lexsort([ids[top_rows], -scores])[:k]
            top_rows = top_rows[top_idx]
            scores = scores[top_idx]
            threshold = int(scores[-1]) if len(top_rows) == k else threshold
    return ids[top_rows], scores, n_scored


def _inner_product_upper_bound(
    query_norm: float, norms: np.ndarray, min_dists: np.ndarray
) -> np.ndarray:
    """Bound the inner product given maximum norms and minimum distances. Non-finite bounds become infinity."""
    bounds = (
        np.minimum((query_norm**2 + norms**2 - min_dists**2) / 2, query_norm * norms)
        + _ROUNDING_TOLERANCE * (query_norm + norms) ** 2
    )
    return np.where(np.isfinite(bounds), bounds, np.inf)


def _with_canonical_query_id(queries: DataFrame) -> DataFrame:
    """Return the valid queries with a ``leader`` column: the lowest id among queries with the same vector."""
    valid_queries = quantize(
        queries.selectExpr("query_id AS vec_id", "vector AS embedding"), 1
    ).toDF("query_id", "vector")
    return stage(
        with_group_aggregates(valid_queries, ["vector"], {"leader": "min(query_id)"})
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, k: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pivots, (long_min, long_max) = _CellStats(*cells.value).pivots, LONG_RANGE
    for batch in batches:
        shard_batch = batch.select(
            ["shard", "vec_ids", "vectors", "number_type", "distances", "queries"]
        )
        for shard, ids, vectors, dtype, distances, queries in zip(*shard_batch):
            ids = np.frombuffer(ids.as_py(), np.int64)
            results = []
            vectors = np.frombuffer(vectors.as_py(), dtype.as_py()).reshape(
                len(ids), -1
            )
            distances = np.frombuffer(distances.as_py(), np.float32).reshape(
                -1, len(ids)
            )
            for query_row in queries.values:
                query_id = query_row["query_id"].as_py()
                query = query_row["vector"].values.to_numpy()
                bounds = compute_score_bounds(
                    _squared_distances(query[None], pivots)[:, 0], distances
                )
                dim = vectors.shape[1]
                top_ids, scores, n_scored = top_k_with_pruning(
                    query[:dim],
                    bounds,
                    ids,
                    vectors[:, : len(query)],
                    k,
                    query_row["floor"].as_py(),
                )
                matches = [
                    (
                        vec_id,
                        min(max(score, long_min), long_max),
                        (score > long_max) - (score < long_min),
                    )
                    for vec_id, score in zip(top_ids.tolist(), scores.tolist())
                ]
                results.append(
                    {
                        "query_id": query_id,
                        "shard": shard.as_py(),
                        "scored": n_scored,
                        "best": matches,
                    }
                )
            yield pa.RecordBatch.from_pylist(results, schema)


def _squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return Euclidean (not squared) distances, one row per point. Squares the differences to avoid cancellation error."""
    dim = min(vectors.shape[1], points.shape[1])
    sum_squares = np.add.outer(
        (points[:, dim:] ** 2).sum(axis=1), (vectors[:, dim:] ** 2).sum(axis=1)
    )
    chunk_size = max(1, ELEMENTS_PER_QUERY_BATCH // max(1, len(vectors) * dim))
    for start in range(0, len(points), chunk_size):
        differences = points[start : start + chunk_size, None, :dim] - vectors[:, :dim]
        sum_squares[start : start + chunk_size] += np.einsum(
            "pvc,pvc->pv", differences, differences
        )
    return np.sqrt(sum_squares)


def _farthest_point_sample(
    sample: np.ndarray, min_centres: int, max_centres: int
) -> np.ndarray:
    """Select centres by starting at the origin and repeatedly adding the vector farthest from those already selected.

    Centres beyond ``min_centres`` are kept only if they reduce the sample's distance to the nearest centre by over 25%.
    On noise they do not, and all of their cells would have to be probed.
    """
    sample = sample[np.abs(sample).max(axis=1, initial=0) < _MAX_CENTRE_MAGNITUDE]
    # Leave half of the sample to evaluate the centres against.
    centres = [np.zeros(sample.shape[1])]
    max_centres = min(max_centres, len(sample) // 2)
    min_dists = _squared_distances(sample, centres[-1][None])[0]
    costs = [min_dists.sum()]
    min_centres = max(1, min_centres)
    while len(centres) < max(min_centres, max_centres) and min_dists.any():
        centres.append(sample[min_dists.argmax()])
        min_dists = np.minimum(
            min_dists, _squared_distances(sample, centres[-1][None])[0]
        )
        costs.append(
            min_dists.sum() * len(sample) / max(1, len(sample) - len(centres) + 1)
        )
    return np.array(
        centres if costs[-1] < 0.75 * costs[:min_centres][-1] else centres[:min_centres]
    )


def _assign_cell(vector_col: str, sent: Broadcast) -> Column:
    """Assign each vector to a cell by nearest centre. Rounding may pick another centre, which only weakens pruning a little."""

    @F.arrow_udf("int")
    def nearest_cell_udf(vectors: pa.Array) -> pa.Array:
        centres = sent.value
        half_sq_norms = (centres**2).sum(axis=1) / 2
        chunk_size = ELEMENTS_PER_SHARD // max(centres.shape)
        chunks = (
            to_padded_matrix(vectors[start : start + chunk_size], centres.shape[1])
            for start in range(0, len(vectors), chunk_size)
        )
        nearest = np.concatenate(
            [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
        )
        return pa.array(
            nearest * _WIDTH_CLASSES
            + np.frexp(pc.list_value_length(vectors).to_numpy())[1],
            pa.int32(),
        )

    return nearest_cell_udf(vector_col)


def _assign_shard(key: str) -> Column:
    """Assign each row to one of its cell's shards by hashing ``key``."""
    return F.expr(f"int(first_shard + pmod(hash({key}), n_shards))")


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df.sparkSession), "shard")


def _pack_shard(rows: pa.Table, centres: np.ndarray, n_pivots: int) -> pa.Table:
    vectors = to_padded_matrix(rows["vector"])
    centre_idx = rows["cell"][0].as_py() // _WIDTH_CLASSES
    distances = _squared_distances(vectors, centres[[*range(n_pivots), centre_idx]])
    with np.errstate(over="ignore"):
        pivot_distances = distances[:-1].astype(np.float32)
    arrays = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "vectors": downcast_integers(vectors),
        "distances": pivot_distances,
    }
    return pa.table(
        {name: rows[name][:1] for name in ("shard", "cell")}
        | {name: [array.tobytes()] for name, array in arrays.items()}
        | {
            "number_type": [arrays["vectors"].dtype.str],
            "low": [distances.min(axis=1)],
            "high": [distances.max(axis=1)],
        }
    )
