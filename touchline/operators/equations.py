"""Join-based solvers for large sparse systems of linear equations."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import skew_join
from touchline.session import register_pickle_by_value
from touchline.sources.storage import compute_with_cleanup, materialize, release

register_pickle_by_value(__name__)

STEPS_PER_CYCLE = 10

# Approximate number of unknowns per directly solved block, and of terms and constants a task processes at a time.
NODES_PER_BLOCK = 128
TASK_TERMS = 100_000

# The residual of each equation before a cycle, and after each of its steps.
_ERROR_COLUMNS = [f"error_{step}" for step in range(STEPS_PER_CYCLE + 1)]
_ERROR_REDUCTION_EXPRS = [
    f"({before} - {after})" for before, after in zip(_ERROR_COLUMNS, _ERROR_COLUMNS[1:])
]


def solve(constants: DataFrame, terms: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Solve for the ``value`` of each ``node``, where value = constant + sum(weight * value of source).

    ``constants`` has one row ``(node, constant)`` per unknown and ``terms`` has ``(node, source, weight)``. Repeated
    multiplication by the weight matrix must shrink any residual (spectral radius below 1).

    Each cycle multiplies the residual by the weight matrix several times, one join per step, then takes the linear
    combination of steps that minimizes the residual (restarted GMRES; Saad and Schultz, 1986). This needs about half
    the joins of fixed-point iteration. If progress stalls, it falls back to fixed-point iteration, which always
    converges. Only a few aggregates per cycle are collected to the driver.
    """
    # A zero-weight self-loop carries each node's earlier steps through the joins.
    self_loops = constants.selectExpr(
        "node", "node AS source", "0D AS weight", "true AS own"
    )
    links = materialize(terms.withColumn("own", F.lit(False)).unionByName(self_loops))
    state = constants.selectExpr("node", "0D AS value", "double(constant) AS error_0")

    steps, best_residual = state, np.inf
    while True:
        previous_steps = steps
        steps = materialize(
            links.sparkSession.sql(_build_cycle_sql(), links=links, state=state)
        )
        release(previous_steps)
        coefs, max_residual = _fit_step_weights(steps)
        if not np.isfinite(max_residual):
            raise ArithmeticError("The weights make errors grow")
        if max_residual < best_residual / 2:
            best_residual = max_residual
        else:
            coefs = [0.0] * len(coefs)
        update_sql = " + ".join(
            f"{1 + coef!r}D * {column}" for coef, column in zip(coefs, _ERROR_COLUMNS)
        )
        reduction_sql = " + ".join(
            f"{coef!r}D * {expr}" for coef, expr in zip(coefs, _ERROR_REDUCTION_EXPRS)
        )
        state = steps.selectExpr(
            "node",
            f"value + {update_sql} AS value",
            f"{_ERROR_COLUMNS[-1]} - ({reduction_sql}) AS error_0",
        )
        if max_residual <= tolerance:
            release(links)
            return state.drop("error_0")


def solve_in_groups(
    constants: DataFrame,
    terms: DataFrame,
    tolerance: float = 1e-9,
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Like :func:`solve`, for integer nodes with a ``group`` column. Terms must not cross groups.

    Each group is hash-partitioned into blocks of about ``block_nodes`` unknowns, each solved by Gaussian elimination.
    Only cross-block terms leave a residual, which :func:`solve` then corrects. Single-block groups have no such terms,
    so the many small groups are not rescanned while a few large ones converge.
    """

    def compute_solution() -> DataFrame:
        block_counts = constants.groupBy("group").agg(
            F.ceil(F.count("*") / block_nodes).alias("blocks")
        )
        # Encode each constant as a term with a null source.
        entries = terms.unionByName(
            constants.selectExpr("group", "node", "double(constant) AS weight"), True
        )
        entries = materialize(skew_join(entries, block_counts, ["group"]))
        num_entries, num_multi_block_entries = entries.selectExpr(
            "count(*)", "count_if(blocks > 1)"
        ).first()

        is_intra_block = F.expr(
            "source IS NULL OR pmod(hash(source), blocks) = pmod(hash(node), blocks)"
        )
        block_entries = entries.filter(is_intra_block).selectExpr(
            "xxhash64(group, pmod(hash(node), blocks)) AS block",
            "node",
            "source",
            "weight",
        )
        block_batches = block_entries.groupBy(
            F.pmod("block", F.lit(max(1, math.ceil(num_entries / TASK_TERMS))))
        )
        values = materialize(
            block_batches.applyInArrow(_solve_blocks, "node long, value double")
        )
        if not num_multi_block_entries:
            return values

        multi_block_entries = entries.filter("blocks > 1")
        cross_block_terms = skew_join(
            multi_block_entries.filter(~is_intra_block),
            values.toDF("source", "value"),
            ["source"],
        )
        unknowns = multi_block_entries.filter("source IS NULL").selectExpr(
            "node", "0D AS error"
        )
        residuals = unknowns.union(
            cross_block_terms.selectExpr("node", "weight * value")
        ).groupBy("node")
        corrections = solve(
            materialize(residuals.agg(F.sum("error").alias("constant"))),
            multi_block_entries.filter("source IS NOT NULL").select(
                "node", "source", "weight"
            ),
            tolerance,
        )
        return materialize(
            values.union(corrections).groupBy("node").agg(F.sum("value").alias("value"))
        )

    return compute_with_cleanup(compute_solution)


def _solve_blocks(entries: pa.Table) -> pa.Table:
    """Solve complete blocks for the ``value`` of each ``node``. Blocks of equal size are solved in one batch."""
    unknowns = entries.filter(pc.is_null(entries["source"])).sort_by("block")
    terms = entries.drop_null()
    starts, sizes = np.unique(
        unknowns["block"].to_numpy(), return_index=True, return_counts=True
    )[1:]
    local_index = np.arange(unknowns.num_rows) - np.repeat(starts, sizes)
    block_size = np.repeat(sizes, sizes)
    nodes, sources = (
        pc.index_in(terms[column], unknowns["node"]).to_numpy()
        for column in ("node", "source")
    )
    values = unknowns["weight"].to_numpy().copy()
    weights = terms["weight"].to_numpy()
    for n in np.unique(sizes):
        indices = np.flatnonzero(block_size == n)
        term_mask = block_size[nodes] == n
        matrices = np.eye(n)[local_index[indices]]
        np.subtract.at(
            matrices,
            (
                np.searchsorted(indices, nodes[term_mask]),
                local_index[sources[term_mask]],
            ),
            weights[term_mask],
        )
        values[indices] = np.linalg.solve(
            matrices.reshape(-1, n, n), values[indices].reshape(-1, n, 1)
        ).ravel()
    return pa.table({"node": unknowns["node"], "value": values})


def _build_cycle_sql() -> str:
    """Build one cycle as a single SQL statement, so that ``links`` is shuffled once for all steps.

    Adding the hash to the join key lets Spark split a skewed source key, as in ``skew.skew_join``.
    """
    sql = "SELECT * FROM {state}"
    for step in range(STEPS_PER_CYCLE):
        passthrough = ", ".join(
            f"sum({name}) FILTER (WHERE own) AS {name}"
            for name in ["value", *_ERROR_COLUMNS[: step + 1]]
        )
        sql = f"""
            SELECT /*+ SHUFFLE_HASH(state) */ link.node, {passthrough}, sum(weight * error_{step}) AS error_{step + 1}
            FROM {{links}} link JOIN ({sql}) state ON hash(link.source) = hash(state.node) AND link.source = state.node
            GROUP BY link.node"""
    return sql


def _fit_step_weights(steps: DataFrame) -> tuple[list[float], float]:
    """Return the least-squares step coefficients that best cancel the last residual, and that residual's max norm."""
    vectors = [*_ERROR_REDUCTION_EXPRS, _ERROR_COLUMNS[-1]]
    upper = np.triu_indices(len(vectors))
    products_sql = ", ".join(
        f"coalesce(sum({vectors[i]} * {vectors[j]}), 0)" for i, j in zip(*upper)
    )
    dot_products, max_residual = steps.selectExpr(
        f"array({products_sql})", f"coalesce(max(abs({_ERROR_COLUMNS[-1]})), 0)"
    ).first()

    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper] = gram.T[upper] = dot_products
    scale = np.sqrt(np.diag(gram)[:-1])
    scale[scale == 0] = 1
    coefs = np.linalg.lstsq(
        gram[:-1, :-1] / scale / scale[:, None], gram[:-1, -1] / scale, rcond=1e-13
    )[0]
    return (coefs / scale).tolist(), max_residual
