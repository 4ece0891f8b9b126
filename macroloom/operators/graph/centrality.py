"""Weighted PageRank on the reversed links, so that rank accrues to leading indicators.

Uniformly redistributing the scores of dangling nodes (series without incoming links) only scales
the result. It is therefore enough to solve x = 1 + A x, where A is the damped transition matrix,
and normalize at the end. The residual 1 + A x - x is propagated along the links for several steps,
and then the linear combination of those steps that minimizes the residual is applied (restarted
GMRES; Saad and Schultz, 1986). On link graphs with few cycles this saves almost half the shuffles
of plain power iteration.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from macroloom.functions.numbers import is_finite
from macroloom.operators.graph.model import filter_valid_links
from macroloom.operators.graph.routes import SaltedEdges
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.scratch import ScratchSpace, materialize

_STEPS_PER_CYCLE = 10
# Restarted GMRES can stall, so later cycles fall back to power iteration, which always converges.
_ACCELERATED_CYCLES = 12


def pagerank(
    links: DataFrame, series: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each series' `centrality`, normalized to sum to 1, and the number of series it drives.

    Iteration stops when another step would change no score by more than the relative `tolerance`.
    """
    weighted_links = links.filter(
        "link_type IN ('INFLUENCES', 'LEADS') AND strength > 0"
    ).filter(is_finite("strength"))
    nodes = series.selectExpr("series_id AS node")
    with ScratchSpace(links.sparkSession, "centrality") as scratch:
        reversed_edges = scratch.table(
            filter_valid_links(weighted_links, series)
            .groupBy(
                col("dst_series_id").alias("node"), col("src_series_id").alias("target")
            )
            .agg(F.sum("strength").alias("strength"))
        )
        strength_totals = reversed_edges.groupBy("node").agg(
            F.sum("strength").alias("total")
        )
        edges_with_totals = SaltedRows(
            reversed_edges, ["node"], spread_by=["target"]
        ).join(strength_totals)
        weight = col("strength") / col("total") * damping
        salted_edges = SaltedEdges(
            scratch, edges_with_totals.withColumn("weight", weight), nodes
        )

        state = nodes.selectExpr("node", "0D AS x", "1D AS r0")
        for cycle in count():
            state = _run_cycle(
                scratch, salted_edges, state, accelerate=cycle < _ACCELERATED_CYCLES
            )
            max_change, total_score = state.selectExpr(
                "max(abs(r0) / greatest(x, 1))", "sum(x + r0)"
            ).first()
            if max_change is None or max_change <= tolerance:
                break

        driven_counts = reversed_edges.groupBy(col("target").alias("node")).count()
        scores = state.join(driven_counts, "node", "left").select(
            col("node").alias("series_id"),
            (expr("x + r0") / lit(total_score)).alias("centrality"),
            coalesce("count", lit(0)).alias("driven_count"),
        )
        return materialize(scores, "scores")


def _run_cycle(
    scratch: ScratchSpace, salted_edges: SaltedEdges, state: DataFrame, accelerate: bool
) -> DataFrame:
    """Refine the estimate `x` and reduce its residual `r0`. Column rk holds A^k times r0."""
    steps = range(_STEPS_PER_CYCLE)
    for step in steps:
        passthrough_aggs = [
            f"sum(if(stays, {name}, 0)) AS {name}" for name in state.columns[1:]
        ]
        residual_agg = f"coalesce(sum(weight * r{step}), 0) AS r{step + 1}"
        state = salted_edges.step(state, [*passthrough_aggs, residual_agg])
    state = scratch.table(state)

    # Adding rk to x reduces the residual by rk - r(k+1). Power iteration adds each rk once.
    residual_deltas = [f"(r{step} - r{step + 1})" for step in steps]
    coefficients = np.ones(len(steps))
    if accelerate:
        coefficients += _solve_least_squares(state, residual_deltas, f"r{len(steps)}")

    def build_weighted_sum(columns: list[str]) -> str:
        return " + ".join(
            f"{coefficient:.17e} * {name}"
            for coefficient, name in zip(coefficients, columns)
        )

    return state.selectExpr(
        "node",
        f"x + {build_weighted_sum([f'r{step}' for step in steps])} AS x",
        f"r0 - ({build_weighted_sum(residual_deltas)}) AS r0",
    )


def _solve_least_squares(df: DataFrame, columns: list[str], target: str) -> np.ndarray:
    """Return the coefficients of the linear combination of `columns` that best fits `target`.

    Each row is divided by its score so that a hub node does not dominate the fit.
    """
    names = [f"c{index}" for index in range(len(columns) + 1)]
    df = df.selectExpr(
        *(f"{c} / greatest(x + r1, 1)" for c in [*columns, target])
    ).toDF(*names)
    dot_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2)
    )
    gram = np.zeros((len(names), len(names)))
    gram[np.triu_indices(len(names))] = df.selectExpr(f"array({dot_products})").first()[
        0
    ]
    gram = np.nan_to_num(gram + np.triu(gram, 1).T)
    scale = np.sqrt(gram.diagonal()[:-1])
    scale[scale == 0] = 1
    scaled_gram = gram[:-1, :-1] / np.outer(scale, scale)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / scale, rcond=1e-12)[0] / scale
