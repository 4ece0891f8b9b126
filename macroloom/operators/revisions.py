"""Observation version history (SCD Type 2) and point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from macroloom.operators.merge import OBSERVATION_KEY
from macroloom.operators.scaling.ranking import SortedGroups

_DELIVERY_ORDER = ("fetched_at", "feed_id")


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Collapse an observation's consecutive deliveries of the same value into one version row.

    Values are compared null-safely, and reverting to an earlier value creates a new version. A
    version is valid from its first fetch (inclusive) to the next version's first fetch (exclusive).
    `deliveries` must be deduplicated and have a non-null series and date.
    """
    projected = deliveries.select(*OBSERVATION_KEY, *_DELIVERY_ORDER, "value")
    ordered = SortedGroups(projected, OBSERVATION_KEY, _DELIVERY_ORDER)
    version_starts = (
        ordered.with_neighbors(ordered.rows, ["value"])
        .filter("position = 1 OR value IS DISTINCT FROM previous.value")
        .withColumn("revision", expr("value - previous.value"))
        .withColumnsRenamed({"position": "delivery_no", "group_size": "deliveries"})
    )
    return ordered.with_neighbors(
        version_starts, ["delivery_no", "fetched_at"]
    ).selectExpr(
        *OBSERVATION_KEY,
        "int(position) AS version_no",
        "value",
        "feed_id",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.delivery_no, deliveries + 1) - delivery_no AS delivery_count",
        "revision",
    )


def known_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each observation that was valid at `as_of`, if any."""
    superseded = coalesce(col("valid_to") <= as_of, lit(False))
    return history.filter((col("valid_from") <= as_of) & ~superseded)
