"""Edge table for message passing in iterative graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.scratch import ScratchSpace

_MIN_ROUTES_PER_TASK = 20_000
_MAX_ROUTES_PER_TASK = 2_000_000


class SaltedEdges:
    """(node, target, weight) edges materialized for repeated joins on `node`, with hot keys salted.

    Each node also gets an unweighted self-loop, flagged `stays`. This carries the node's own state
    along with its incoming messages, so each step needs only one join and one shuffle.
    """

    def __init__(
        self, scratch: ScratchSpace, edges: DataFrame, nodes: DataFrame
    ) -> None:
        all_edges = edges.selectExpr(
            "node", "target", "weight", "false AS stays"
        ).union(nodes.selectExpr("node", "node", "NULL", "true"))
        session = _create_non_adaptive_session(edges.sparkSession)
        stored, metrics = scratch.for_session(session).measured_table(
            all_edges, rows=count("*")
        )
        session.conf.set(
            "spark.sql.shuffle.partitions", _task_count(session, metrics["rows"])
        )
        self._routes = SaltedRows(stored, ["node"], spread_by=["target"])

    def step(
        self, state: DataFrame, aggregates: Sequence[str], sends: str = "true"
    ) -> DataFrame:
        """Compute the next state by applying SQL `aggregates` to each node's state and messages.

        Only nodes that satisfy the `sends` predicate send messages.
        """
        messages = self._routes.join(state.hint("shuffle_hash")).filter(
            f"stays OR {sends}"
        )
        return messages.groupBy(expr("target AS node")).agg(*map(expr, aggregates))


def _create_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Copy the session with AQE disabled so that a chain of steps runs as one job.

    Adaptive query execution would re-plan the chain after each step, with no benefit here.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings are already shared and cannot be set on a session.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", False)
    # Omit the codegen stage id so that otherwise identical steps reuse their generated code.
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    return session


def _task_count(spark: SparkSession, edge_count: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count / _MIN_ROUTES_PER_TASK
    )
    return math.ceil(max(1, parallelism, edge_count / _MAX_ROUTES_PER_TASK))
