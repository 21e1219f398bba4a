"""Exact k-means with a per-cluster heap of candidates for reassignment (Hamerly and Drake, 2015).

Scanning a vector gives an upper bound (distance to the nearest centroid) and a lower bound (distance to the second
nearest). In one round, the *gap* between them shrinks by at most the shift of the assigned centroid plus the largest
shift of any other. Each cluster accumulates this amount as its *drift* and keys its heap by gap plus drift at insertion.
Only vectors whose key the drift has reached are popped and rescanned; no other vector's bounds need updating.

Vectors are packed into blocks within their input partitions, and each block stores its own shard of every heap. A round
shuffles only the deltas that reassigned vectors make to the cluster sums, so skewed cluster sizes add no cost.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import stage
from touchline.llm.vectors import (
    LONG_RANGE,
    to_exact_integers,
    exact_matmul,
    quantize_embedding,
    max_abs_value,
    to_padded_matrix,
    downcast_integers,
)
from touchline.sources.storage import release

# Vector elements per block, and the number of distances a task computes at a time.
ELEMENTS_PER_BLOCK = 2**20

# Maximum total elements across all centroids, because they are broadcast to every task.
MAX_CENTROID_ELEMENTS = 2**24

# A heap entry is the bit pattern of its key (a non-negative double), with the low bits replaced by the row index.
_ROW_MASK = 2**20 - 1

# Well above the relative rounding error of a distance.
_ROUNDING_TOLERANCE = 1e-12

# Sums are split into limbs of this base, so Spark can aggregate arbitrarily large integers without overflow.
_LIMB_BASE = 2**24

_DELTA_TYPE = pa.struct(
    [("cell", pa.int64()), ("power", pa.int64()), ("amount", pa.int64())]
)
_BLOCKS_SCHEMA = """vec_ids array<long>, vectors binary, number_type string, heaps array<binary>, scanned long,
    changes array<struct<cell long, power long, amount long>>"""


@dataclass(frozen=True)
class KMeansResult:
    """Assignments (``vec_id``, ``cluster``, squared ``distance``), final centroids, and the rows scanned per pass."""

    assignments: DataFrame
    centroids: list[list[int]]
    scanned: list[int]


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return each row's ``vec_id`` and its ``embedding`` quantized to an integer ``vector`` as floor(scale * x).

    Rows are dropped if the embedding is null, does not have exactly ``dimensions`` elements, or contains a null or
    non-finite element. Null and duplicate ids are preserved.
    """
    valid_size_df = embeddings.select("vec_id", "embedding").filter(
        F.size("embedding") == dimensions
    )
    return valid_size_df.select(
        F.col("vec_id").cast("long"),
        quantize_embedding("embedding", scale).alias("vector"),
    ).dropna(subset="vector")


def select_initial_centroids(
    vectors: DataFrame, k: int, seed: int = 1
) -> list[list[int]]:
    """Return the first ``k`` vectors (all of them if there are fewer), ordered by the SHA-256 of ``<seed>:<vec_id>``.

    Null ids sort last, and duplicate ids are ordered by vector.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled_rows = (
        vectors.orderBy(id_hash.asc_nulls_last(), "vector")
        .limit(k)
        .select("vector")
        .collect()
    )
    return [list(map(int, row.vector)) for row in sampled_rows]


def fit_kmeans(
    vectors: DataFrame,
    centroids: list[list[int]],
    rounds: int,
    block_elements: int = ELEMENTS_PER_BLOCK,
) -> KMeansResult:
    """Refine ``centroids`` on the output of :func:`quantize_embeddings` for up to ``rounds`` rounds, then assign rows.

    Each round assigns every vector to its nearest centroid (ties go to the lowest index) and replaces each centroid
    with the floored mean of its vectors. Empty clusters keep their centroid. Iteration stops early on convergence.

    Arithmetic is exact regardless of vector magnitude, and a final distance that overflows a long is null. Every row
    contributes and is returned, including those with null or duplicate ids, and other columns are ignored. Empty input
    or an empty centroid list yields no assignments.
    """
    spark = vectors.sparkSession
    result_schema = "vec_id long, cluster int, distance long"
    if not centroids:
        return KMeansResult(spark.createDataFrame([], result_schema), [], [])
    centers = np.array(centroids, object)
    if centers.size > MAX_CENTROID_ELEMENTS:
        raise ValueError(
            f"The centroids may have {MAX_CENTROID_ELEMENTS} components in all"
        )

    # The last column of totals holds each cluster's vector count.
    totals = np.zeros((len(centers), centers.shape[1] + 1), object)
    drift = np.zeros(len(centers))
    blocks_df = vectors.select("vec_id", "vector")
    scan_counts = []
    run_pass = partial(
        _run_first_pass,
        block_rows=min(max(1, block_elements // totals.shape[1]), _ROW_MASK),
    )
    while True:
        broadcast_state = spark.sparkContext.broadcast(
            (to_exact_integers(centers, max_abs_value(centers)), drift)
        )
        previous_df = blocks_df
        blocks_df = stage(
            blocks_df.drop("changes").mapInArrow(
                partial(run_pass, sent=broadcast_state), _BLOCKS_SCHEMA
            )
        )
        release(previous_df)
        scan_counts.append(_apply_cluster_deltas(totals, blocks_df))
        counts = totals[:, -1:]
        means = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centers)
        if len(scan_counts) > rounds or (means == centers).all():
            assignments = blocks_df.drop("changes").mapInArrow(
                partial(_emit_assignments, sent=broadcast_state), result_schema
            )
            return KMeansResult(assignments, centers.tolist(), scan_counts)
        broadcast_state.destroy()
        centers, drift, run_pass = (
            means,
            _update_drift(drift, means - centers),
            _run_incremental_pass,
        )


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``).

    A sum is null if it overflows a long or includes a distance that overflowed.
    """
    overflow_threshold = LONG_RANGE[1] + 1
    exact_sum = F.expr(
        f"sum(coalesce(cast(distance AS decimal(20)), {overflow_threshold}BD))"
    )
    staged_df = stage(assignments)
    inertia_by_cluster = {
        cluster_id: int(total)
        for cluster_id, total in staged_df.groupBy("cluster").agg(exact_sum).collect()
    }
    total_inertia = sum(inertia_by_cluster.values())
    inertia_rows = [
        (
            cluster_id,
            *[x if x < overflow_threshold else None for x in (inertia, total_inertia)],
        )
        for cluster_id, inertia in inertia_by_cluster.items()
    ]
    # At most one row per centroid, so this is small enough to broadcast.
    inertia_df = staged_df.sparkSession.createDataFrame(
        inertia_rows, "cluster int, cluster_inertia long, inertia long"
    )
    return staged_df.join(F.broadcast(inertia_df), "cluster").select(
        *staged_df.columns, "cluster_inertia", "inertia"
    )


def _update_drift(drift: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Return each cluster's drift increased by its own centroid's shift plus the largest shift of any other centroid."""
    shift_norms = np.sqrt((shifts**2).sum(axis=1).astype(float))
    second_largest, largest = np.sort(np.append(shift_norms, 0))[-2:]
    return (
        drift + shift_norms + np.where(shift_norms == largest, second_largest, largest)
    ) * (1 + _ROUNDING_TOLERANCE)


def _apply_cluster_deltas(totals: np.ndarray, blocks_df: DataFrame) -> int:
    """Apply a pass's deltas to the cluster ``totals`` in place and return the number of vectors scanned."""
    scan_count_entry = "named_struct('cell', -1L, 'power', 0L, 'amount', scanned)"
    deltas_df = (
        blocks_df.selectExpr(f"inline(array_append(changes, {scan_count_entry}))")
        .groupBy("cell", "power")
        .sum("amount")
    )
    scan_count = 0
    for cell, power, amount in zip(*deltas_df.toArrow().to_pydict().values()):
        if cell < 0:
            scan_count = amount
        else:
            totals.flat[cell] += amount * _LIMB_BASE**power
    return scan_count


@dataclass
class _Block:
    """A block of vectors, with one min-heap per cluster of the vectors assigned to it."""

    vec_ids: pa.Array
    vectors: np.ndarray
    heaps: list[list[int]]

    @classmethod
    def each_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for batch in batches:
            for ids, vectors, dtype, heaps in zip(
                *batch.select(["vec_ids", "vectors", "number_type", "heaps"]).columns
            ):
                matrix = np.frombuffer(vectors.as_py(), dtype.as_py()).reshape(
                    len(ids), -1
                )
                yield cls(
                    ids.values,
                    matrix,
                    [np.frombuffer(heap, np.int64).tolist() for heap in heaps.as_py()],
                )

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the vectors whose gap may have closed, and return their row indices and previous clusters."""
        expired_by_cluster = [[] for _ in self.heaps]
        for heap, threshold, expired in zip(
            self.heaps, (drift.view(np.int64) | _ROW_MASK).tolist(), expired_by_cluster
        ):
            while heap and heap[0] <= threshold:
                expired.append(heapq.heappop(heap))
        return _flatten_heap_entries(expired_by_cluster)

    def scan_and_push(
        self, rows: np.ndarray, centers: np.ndarray, drift: np.ndarray
    ) -> np.ndarray:
        """Find each vector's nearest centroid, push the vector onto that cluster's heap, and return the assignments."""
        magnitude_bound = self.reach(centers)
        nearest = np.empty(len(rows), np.int64)
        squared_norms = (to_exact_integers(centers, magnitude_bound) ** 2).sum(axis=1)
        chunk_size = max(1, ELEMENTS_PER_BLOCK // len(centers))
        for start in range(0, len(rows), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            vectors = to_exact_integers(self.vectors[chunk_rows], magnitude_bound)
            distances = (
                (vectors**2).sum(axis=1)[:, None]
                - 2 * exact_matmul(vectors, centers.T, magnitude_bound)
                + squared_norms
            )
            nearest[start : start + chunk_size] = clusters = distances.argmin(axis=1)
            padded = np.column_stack(
                [distances.astype(float), np.full(len(chunk_rows), np.inf)]
            )
            upper, lower = np.sqrt(np.partition(padded, 1, axis=1)[:, :2]).T
            keys = (
                np.maximum(lower * (1 - _ROUNDING_TOLERANCE) - upper, 0)
                + drift[clusters]
            )
            for cluster_id, entry in zip(
                clusters.tolist(),
                (keys.view(np.int64) & ~_ROW_MASK | chunk_rows).tolist(),
            ):
                heapq.heappush(self.heaps[cluster_id], entry)
        return nearest

    def reach(self, centers: np.ndarray) -> float:
        """Return an upper bound on any squared distance to the centroids and on its intermediate values."""
        max_difference = max_abs_value(self.vectors) + max_abs_value(centers)
        return max_difference * max_difference * centers.shape[1]

    def sums(self, rows: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Sum the given vectors by cluster, with the vector count in the last column."""
        vectors = self.vectors[rows]
        augmented = to_exact_integers(
            np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)]),
            max_abs_value(vectors) * len(vectors),
        )
        sums = np.zeros((len(self.heaps), augmented.shape[1]), augmented.dtype)
        np.add.at(sums, clusters, augmented)
        return sums

    def as_row(self, scan_count: int, deltas: np.ndarray) -> pa.RecordBatch:
        limbs = [pa.array([], _DELTA_TYPE)]
        remaining = deltas.ravel()
        power = 0
        while len(cells := np.flatnonzero(remaining)):
            carry = (remaining + _LIMB_BASE // 2) // _LIMB_BASE
            amounts = (remaining - carry * _LIMB_BASE)[cells].astype(np.int64)
            limbs.append(
                pa.StructArray.from_arrays(
                    [cells, np.full(len(cells), power), amounts], type=_DELTA_TYPE
                )
            )
            remaining, power = carry, power + 1
        return pa.record_batch(
            {
                "vec_ids": _to_single_list_array(self.vec_ids),
                "vectors": [self.vectors.tobytes()],
                "number_type": [self.vectors.dtype.str],
                "heaps": [[np.array(heap, np.int64).tobytes() for heap in self.heaps]],
                "scanned": [scan_count],
                "changes": _to_single_list_array(pa.concat_arrays(limbs)),
            }
        )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _flatten_heap_entries(
    entries_by_cluster: list[list[int]],
) -> tuple[np.ndarray, np.ndarray]:
    rows = (
        np.concatenate([np.array(entries, np.int64) for entries in entries_by_cluster])
        & _ROW_MASK
    )
    return rows, np.repeat(
        np.arange(len(entries_by_cluster)),
        [len(entries) for entries in entries_by_cluster],
    )


def _run_first_pass(
    batches: Iterator[pa.RecordBatch], sent: Broadcast, block_rows: int
) -> Iterator[pa.RecordBatch]:
    centers, drift = sent.value
    for chunk in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, batch.num_rows, block_rows)
    ):
        block = _Block(
            chunk["vec_id"],
            downcast_integers(to_padded_matrix(chunk["vector"], centers.shape[1])),
            [[] for _ in centers],
        )
        rows = np.arange(chunk.num_rows)
        yield block.as_row(
            len(rows), block.sums(rows, block.scan_and_push(rows, centers, drift))
        )


def _run_incremental_pass(
    batches: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    centers, drift = sent.value
    for block in _Block.each_of(batches):
        rows, old_clusters = block.pop_expired(drift)
        new_clusters = block.scan_and_push(rows, centers, drift)
        reassigned = new_clusters != old_clusters
        yield block.as_row(
            len(rows),
            block.sums(rows[reassigned], new_clusters[reassigned])
            - block.sums(rows[reassigned], old_clusters[reassigned]),
        )


def _emit_assignments(
    batches: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    centers, _ = sent.value
    for block in _Block.each_of(batches):
        (rows, clusters), magnitude_bound = _flatten_heap_entries(
            block.heaps
        ), block.reach(centers)
        distances = (
            (
                to_exact_integers(block.vectors[rows], magnitude_bound)
                - to_exact_integers(centers[clusters], magnitude_bound)
            )
            ** 2
        ).sum(axis=1)
        nullable_distances = pa.array(
            np.minimum(distances, LONG_RANGE[1]).astype(np.int64),
            mask=distances > LONG_RANGE[1],
        )
        yield pa.record_batch(
            {
                "vec_id": block.vec_ids.take(rows),
                "cluster": clusters.astype("i4"),
                "distance": nullable_distances,
            }
        )
