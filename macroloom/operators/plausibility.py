"""Data quality checks for implausible values and series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lag, when

from macroloom.functions.dates import age_in_days
from macroloom.operators.scaling.joins import broadcast_if_small


@dataclass(frozen=True)
class RangeRule:
    """A named range check defined by two SQL predicates.

    `covers` selects series by source_name, source_series_id or series_type. `broken_by` matches
    out-of-range values.
    """

    name: str
    covers: str
    broken_by: str


RANGE_RULES = (
    RangeRule(
        "yield_below_floor",
        covers="source_name = 'FRED' AND source_series_id LIKE 'DGS%'",
        broken_by="value < -5",
    ),
    RangeRule(
        "fx_not_positive",
        covers="source_series_id LIKE 'DEX%' OR source_series_id LIKE 'FX%'",
        broken_by="value <= 0",
    ),
    RangeRule(
        "usd_cad_out_of_range",
        covers="source_series_id = 'FXUSDCAD'",
        broken_by="value <= 0.5 OR value >= 2",
    ),
)


@dataclass(frozen=True)
class RedFlagLimits:
    """Thresholds for flagging a series. All comparisons are strict and exact."""

    fx_floor: Decimal = Decimal("0.1")
    fx_ceiling: Decimal = Decimal(10)
    jump_share: Decimal = Decimal("0.5")
    null_share: Decimal = Decimal("0.05")
    silent_days: int = 7


def find_range_violations(
    observations: DataFrame,
    series: DataFrame,
    sources: DataFrame,
    rules: Sequence[RangeRule] = RANGE_RULES,
) -> DataFrame:
    """Return one row per observation and violated rule."""
    series_in_scope = (
        series.join(sources.select("source_id", "source_name"), "source_id", "left")
        .select("series_id", "source_name", "source_series_id", "series_type")
        .filter(" OR ".join(f"({rule.covers})" for rule in rules))
    )
    violations = [
        when(expr(rule.covers) & expr(rule.broken_by), rule.name) for rule in rules
    ]
    return (
        observations.join(broadcast_if_small(series_in_scope), "series_id")
        .select(
            "series_id",
            "source_series_id",
            "observation_date",
            explode(array(*violations)).alias("rule"),
            "value",
        )
        .filter("rule IS NOT NULL")
    )


def find_red_flags(
    observations: DataFrame,
    series: DataFrame,
    as_of: date,
    limits: RedFlagLimits = RedFlagLimits(),
) -> DataFrame:
    """Flag series with out-of-range FX rates, sudden jumps, a high null rate or stale daily data.

    `flag_count` is the number of offending values or, for 'silent', days since the latest row.
    """
    value = col("value")
    previous = col("previous")
    is_jump = F.abs(value - previous) > F.abs(previous) * limits.jump_share
    # Sort nulls last so that lag() returns the previous non-null value.
    date_window = Window.partitionBy("series_id").orderBy(
        value.isNull(), "observation_date"
    )
    series_stats = (
        observations.withColumn("previous", lag("value").over(date_window))
        .groupBy("series_id")
        .agg(
            count_if(~value.between(limits.fx_floor, limits.fx_ceiling)).alias(
                "odd_levels"
            ),
            count_if(is_jump).alias("jumps"),
            count_if(value.isNull()).alias("nulls"),
            count("*").alias("rows"),
            age_in_days(F.max("observation_date"), as_of).alias("age"),
        )
    )
    null_count, age = col("nulls"), col("age")
    flag_counts = {
        "fx_level": when(col("series_type") == "FX", col("odd_levels")),
        "jump": col("jumps"),
        "null_share": when(null_count > col("rows") * limits.null_share, null_count),
        "silent": when(
            col("frequency").isin("D", "B") & (age > limits.silent_days), age
        ),
    }
    return (
        series_stats.join(series, "series_id")
        .withColumns(flag_counts)
        .unpivot(
            ["series_id", "source_series_id"], list(flag_counts), "flag", "flag_count"
        )
        .filter("flag_count > 0")
    )
