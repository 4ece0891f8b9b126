"""Jobs that populate missing attributes in the series table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from macroloom.errors import ConstraintError
from macroloom.functions.codes import TYPE_PREFIXES, infer_type
from macroloom.operators.constraints import Unique, enforce_constraints
from macroloom.operators.geo.locations import with_publisher_locations
from macroloom.operators.ingestion import NATURAL_KEY, resolve_source_ids
from macroloom.operators.search.encoders import (
    Encoder,
    default_encoder,
    fill_embeddings,
)
from macroloom.schemas import SERIES
from macroloom.sources.scratch import ScratchSpace, checkpoint_rows
from macroloom.sources.warehouse import Warehouse


def embed_missing(warehouse: Warehouse, encoder: Encoder | None = None) -> DataFrame:
    """Backfill missing description embeddings and return the series with their `action`."""
    encoder = encoder or default_encoder()
    return _update_series(warehouse, fill_embeddings(warehouse.series, encoder))


def assign_locations(warehouse: Warehouse) -> DataFrame:
    """Default missing locations to the publisher's and return the series with their `origin`."""
    return _update_series(
        warehouse, with_publisher_locations(warehouse.series, warehouse.sources)
    )


def amend_series(
    warehouse: Warehouse, source_name: str, amendments: DataFrame
) -> DataFrame:
    """Update a source's registered series with attributes providers omit, such as `series_type`.

    `amendments` has one row per source_series_id, plus any descriptive columns. Null values and
    unknown codes are ignored. Returns the series with an `amended` flag.
    """
    fields = [name for name in amendments.columns if name != "source_series_id"]
    if invalid_fields := set(fields) - (
        SERIES.columns.keys() - {"series_id", *NATURAL_KEY}
    ):
        raise ValueError(
            f"these columns cannot be amended: {', '.join(sorted(invalid_fields))}"
        )
    enforce_constraints(
        {"amendments": amendments}, [Unique("amendments", "source_series_id")]
    )
    source_id = lit(
        resolve_source_ids(warehouse.sources, [source_name])[source_name]
    ).alias("source_id")
    updates = amendments.select(
        source_id, "source_series_id", struct(*fields).alias("new")
    )
    values = {name: coalesce(col("new")[name], col(name)) for name in fields}
    joined = warehouse.series.join(updates, NATURAL_KEY, "left").withColumns(values)
    return _update_series(
        warehouse, joined.withColumn("amended", isnotnull("new")).drop("new")
    )


def assign_series_types(
    warehouse: Warehouse,
    rules: Mapping[str, Sequence[str]] = TYPE_PREFIXES,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Infer missing series types from `rules`, which map each type to its code prefixes.

    `overrides` has source_name, source_series_id and series_type columns and takes precedence over
    stored types. Returns the stored series with their `action`: overridden, kept, assigned or
    untyped. The table is rewritten only if a type changes.
    """
    override_type = col("chosen_type")
    stored_type = col("series_type")
    inferred_type = infer_type("source_series_id", rules)
    action = (
        when(
            override_type.isNotNull() & ~override_type.eqNullSafe(stored_type),
            "overridden",
        )
        .when(stored_type.isNotNull(), "kept")
        .when(inferred_type.isNotNull(), "assigned")
        .otherwise("untyped")
    )
    typed_series = _join_type_overrides(warehouse, overrides).withColumns(
        {
            "action": action,
            "series_type": coalesce(override_type, stored_type, inferred_type),
        }
    )
    actions, counts = ScratchSpace(warehouse.spark, "series-types").measured_table(
        typed_series.select("series_id", "action"),
        changed=expr("count_if(action IN ('overridden', 'assigned'))"),
    )
    if counts["changed"]:
        warehouse.replace(SERIES, typed_series)
    return warehouse.series.join(actions, "series_id")


def _join_type_overrides(
    warehouse: Warehouse, overrides: DataFrame | None
) -> DataFrame:
    if overrides is None:
        return warehouse.series.withColumn("chosen_type", lit(None).cast("string"))
    override_types = (
        overrides.join(
            warehouse.sources.select("source_name", "source_id"), "source_name"
        )
        .groupBy(NATURAL_KEY)
        .agg(
            F.min("series_type").alias("chosen_type"),
            F.max("series_type").alias("rival"),
        )
    )
    if conflict := override_types.filter("chosen_type != rival").first():
        raise ConstraintError(
            f"{conflict.source_series_id} is given more than one type"
        )
    return warehouse.series.join(override_types.drop("rival"), NATURAL_KEY, "left")


def _update_series(warehouse: Warehouse, updated: DataFrame) -> DataFrame:
    """Overwrite the series table, checkpointing first because `updated` reads from that table."""
    updated = checkpoint_rows(updated)
    warehouse.replace(SERIES, updated)
    return updated
