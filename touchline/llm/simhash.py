"""Near-duplicate detection with SimHash, using a self-join on a binary trie of document fingerprints.

The join traverses pairs of trie nodes, starting with the root paired with itself. Descending to children with different
bits adds one to the Hamming distance, and a pair is pruned once it exceeds the maximum distance. Spark expands the top
levels until a subtree pair fits in a task, which then finishes the traversal locally. Identical fingerprints share a
leaf, so duplicates cost no more than one document, and skewed subtrees are split further before being assigned to tasks.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm.batches import to_utf8_bytes, words
from touchline.llm.staging import stage
from touchline.operators.components import connected_components
from touchline.operators.skew import skew_join

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Minimum number of trie levels Spark expands per step. The first four give about a hundred independent subtree pairs.
MIN_LEVELS = 4

# Number of shingles or node pairs processed per vectorized operation.
_VECTOR_BATCH_SIZE = 2**16

_NODE_PAIR_KEY = ["node", "flips"]


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words is a single shingle. Null texts
    and texts with no words have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.lower(), shingle_size)
                for text in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return fingerprint_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, including those of null and empty
    texts. Duplicate rows are preserved, and rows with a null id have no links and a null component. Long texts are not
    truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = stage(
        docs.select(
            F.col("doc_id").cast("long"),
            simhash("text", shingle_size).alias("fingerprint"),
        )
    )
    leaves = stage(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("leaf"))
    )
    components = connected_components(stage(find_hamming_links(leaves, max_distance)))
    labels = leaves.join(components, F.col("leaf") == F.col("node"), "left")
    labels = labels.select(
        "fingerprint", F.coalesce("component", "leaf").alias("component_id")
    )
    return skew_join(fingerprints, labels, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept. Null and
    empty texts form one group, and long texts are not truncated. All columns pass through, regardless of name. Empty
    input returns an empty DataFrame.
    """
    groups = near_duplicate_groups(docs, shingle_size, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS leads"), F.count("*").alias("n")
    )
    affected_ids = stage(
        id_stats.filter("NOT leads OR n > 1").select("doc_id", "leads")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_id_rows = rows.join(stage(affected_ids.filter("leads")), "doc_id", "semi")
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        F.expr("min_by(row, struct(row.text)) AS row")
    )
    return rows.join(affected_ids, "doc_id", "anti").union(deduplicated).select("row.*")


def find_hamming_links(
    leaves: DataFrame, max_distance: int = 2, max_task_leaves: int = 250_000
) -> DataFrame:
    """Return each link ``(a, b, distance)`` once, given rows with a unique ``fingerprint`` and a ``leaf`` id.

    No task receives a subtree pair with more than ``max_task_leaves`` leaves. At depth d a leaf is replicated once for
    each way to flip up to ``max_distance`` of d bits, so this method is best suited to small distances.
    """
    if max_task_leaves < 2 or max_distance < 0:
        raise ValueError(
            "A task must hold at least two leaves, and the distance cannot be negative"
        )
    members = leaves.withColumn("flips", F.lit(0).cast("long"))
    depth = 0
    max_pair_size = max(1, leaves.count())
    links = []
    while max_pair_size:
        levels = min(
            FINGERPRINT_BITS - depth,
            max(MIN_LEVELS, math.ceil(math.log2(4 * max_pair_size / max_task_leaves))),
        )
        members = _expand_node_pairs(members, depth, levels, max_distance)
        depth = depth + levels
        pair_stats = members.groupBy(*_NODE_PAIR_KEY).agg(
            F.count("*").alias("size"),
            F.expr("flips = 0 OR min(path) != max(path) AS both_exist"),
        )
        oversized_pairs = stage(pair_stats.filter(F.col("size") > max_task_leaves))
        if oversized_pairs.isEmpty():
            links.append(_find_links_locally(members, depth, max_distance))
            break
        links.append(
            _find_links_locally(
                skew_join(members, oversized_pairs, _NODE_PAIR_KEY, "anti"),
                depth,
                max_distance,
            )
        )
        members = stage(
            skew_join(
                members, oversized_pairs.filter("both_exist"), _NODE_PAIR_KEY, "semi"
            )
        )
        max_pair_size = (
            oversized_pairs.filter("both_exist").agg(F.max("size")).first()[0]
        )
    return reduce(DataFrame.union, links)


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    lookahead, *word_iters = tee(words(text), shingle_size + 1)
    shifted = [
        islice(word_iter, offset, None)
        for offset, (word_iter, _) in enumerate(zip(word_iters, lookahead))
    ]
    del lookahead
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _VECTOR_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _expand_node_pairs(
    members: DataFrame, depth: int, levels: int, max_distance: int
) -> DataFrame:
    """Explode each leaf into the descendant node pairs, ``levels`` deeper, that stay within ``max_distance``.

    A pair is keyed by ``node``, the smaller of its two paths, and ``flips``, the XOR of the paths.
    """
    bit_combinations = (
        combinations(range(levels), n_flips)
        for n_flips in range(min(levels, max_distance) + 1)
    )
    masks = ", ".join(
        f"{sum(1 << bit for bit in bits)}L"
        for choices in bit_combinations
        for bits in choices
    )
    return (
        members.selectExpr("*", f"explode(array({masks})) AS mask")
        .selectExpr(
            "fingerprint",
            "leaf",
            f"shiftrightunsigned(fingerprint, {FINGERPRINT_BITS - depth - levels}) AS path",
            f"shiftleft(flips, {levels}) | mask AS flips",
        )
        .filter(F.bit_count("flips") <= max_distance)
        .withColumn("node", F.expr("least(path, path ^ flips)"))
    )


def _find_links_locally(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        keys = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        ids = rows["leaf"].to_numpy()[order]
        paths = keys >> np.uint64(FINGERPRINT_BITS - depth)
        split = np.count_nonzero(paths == paths[0])
        prefix_distance = (rows["flips"][0].as_py() % 2**FINGERPRINT_BITS).bit_count()
        initial_pairs = np.array(
            [
                [0],
                [split],
                [split if prefix_distance else 0],
                [len(keys)],
                [prefix_distance],
            ],
            np.int32,
        )
        for a, b, distance in _traverse_trie(keys, initial_pairs, depth, max_distance):
            yield pa.record_batch(
                {"a": ids[a], "b": ids[b], "distance": distance.astype(np.int32)}
            )

    pairs = members.select(*_NODE_PAIR_KEY, "fingerprint", "leaf").groupBy(
        *_NODE_PAIR_KEY
    )
    return pairs.applyInArrow(find_links, "a long, b long, distance int")


def _traverse_trie(
    keys: np.ndarray, initial_pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the leaf pairs within ``max_distance``, as indices into the sorted ``keys``, with their Hamming distance.

    A node is an index range. Each column of ``initial_pairs``, and of the arrays on the stack, holds two nodes and the
    Hamming distance between their paths. Depth-first traversal keeps the stack small.
    """

    @cache
    def cumulative_zero_counts(level: int) -> np.ndarray:
        bits = keys >> np.uint64(FINGERPRINT_BITS - 1 - level) & np.uint64(1)
        return np.concatenate([[0], np.cumsum(bits == 0)]).astype(np.int32)

    stack = [(depth, initial_pairs[:, initial_pairs[2] < initial_pairs[3]])]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0][is_leaf_pair]
        b = pairs[2][is_leaf_pair]
        distance = np.bitwise_count(keys[a] ^ keys[b])
        if (is_match := (a != b) & (distance <= max_distance)).any():
            yield a[is_match], b[is_match], distance[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_stop, b_start, b_stop, prefix_distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        zero_counts = cumulative_zero_counts(level)
        a_bounds = a_start, a_start + zero_counts[a_stop] - zero_counts[a_start], a_stop
        b_bounds = b_start, b_start + zero_counts[b_stop] - zero_counts[b_start], b_stop
        children = []
        for a_bit, b_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = np.stack(
                [
                    *a_bounds[a_bit : a_bit + 2],
                    *b_bounds[b_bit : b_bit + 2],
                    prefix_distance + (a_bit != b_bit),
                ]
            )
            exists = (child[0] < child[1]) & (child[2] < child[3])
            children.append(
                child.compress(
                    exists & (child[0] <= child[2]) & (child[4] <= max_distance), axis=1
                )
            )
        pairs = np.concatenate(children, axis=1)
        stack += [
            (level + 1, pairs[:, i : i + _VECTOR_BATCH_SIZE])
            for i in range(0, pairs.shape[1], _VECTOR_BATCH_SIZE)
        ]
