"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import skew_join
from touchline.session import register_pickle_by_value
from touchline.sources.storage import materialize

register_pickle_by_value(__name__)

# Number of edges a task buffers before processing them as one chunk.
LINKS_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, chunk_links: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` (string or integer) of the undirected edges ``(a, b)`` with its ``component``.

    The label is the component's minimum node. Each pass range-partitions the edges by node, which co-locates neighbours
    while spreading high-degree nodes over many tasks, and each task computes its local components. Nodes assigned
    different roots by different tasks connect those roots in a much smaller graph, which is solved recursively.
    """
    symmetric_edges = links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    node_type = dict(links.dtypes)["a"]
    local_roots = (
        symmetric_edges.repartitionByRange("a", "b")
        .sortWithinPartitions("a")
        .mapInArrow(
            lambda batches: map(
                _label_local_components, _iter_chunks(batches, chunk_links)
            ),
            f"node {node_type}, root {node_type}",
        )
    )
    local_roots = materialize(local_roots)
    labels = local_roots.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("greatest")
    )
    conflicts = labels.filter("component != greatest")
    labels = labels.drop("greatest")
    if conflicts.isEmpty():
        return labels

    root_edges = skew_join(local_roots, conflicts, ["node"]).filter("root != component")
    root_labels = connected_components(
        materialize(root_edges.selectExpr("root AS a", "component AS b").distinct()),
        chunk_links,
    )
    relabelled = skew_join(
        labels, root_labels.toDF("component", "merged_into"), ["component"], "left"
    )
    return materialize(
        relabelled.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _label_local_components(links: pa.Table) -> pa.RecordBatch:
    """Label each node with the minimum node of its component within this chunk, using vectorized union-find."""
    nodes = pc.unique(pa.chunked_array(links["a"].chunks + links["b"].chunks)).sort()
    a, b = (pc.index_in(links[column], nodes).to_numpy() for column in ("a", "b"))
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
