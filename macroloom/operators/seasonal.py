"""Classical additive seasonal adjustment of monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from macroloom.functions.dates import month_number
from macroloom.operators.rollups import summarize_by_period


def filter_unadjusted_monthly(series: DataFrame) -> DataFrame:
    """Return the monthly series that are not seasonally adjusted by their provider."""
    return series.filter(
        "frequency = 'M' AND coalesce(seasonal_adjustment, 'NSA') = 'NSA'"
    )


def seasonally_adjust(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Decompose monthly means into trend and seasonal components and subtract the seasonality.

    The trend is a centred 2x12 moving average and requires all 13 months. Series with no trend
    estimate for some calendar month are excluded. All windows share one shuffle on `series_id`.
    """
    series_window = Window.partitionBy("series_id")
    month_window = series_window.orderBy("month_no")
    centred_window = month_window.rowsBetween(-6, 6)
    is_complete = (
        lead("month_no", 6).over(month_window) - lag("month_no", 6).over(month_window)
        == 12
    )
    endpoint_sum = lag("value", 6).over(month_window) + lead("value", 6).over(
        month_window
    )
    trend = when(
        is_complete, (F.sum("value").over(centred_window) - endpoint_sum / 2) / 12
    )
    monthly_effects_sql = ", ".join(
        f"avg(if(month(month) = {month}, value - trend, NULL)) OVER (PARTITION BY series_id)"
        for month in range(1, 13)
    )
    mean_effect_sql = f"({' + '.join(f'effects[{index}]' for index in range(12))}) / 12"
    return (
        summarize_by_period(
            observations.join(series, "series_id", "left_semi"), "month"
        )
        .select("series_id", "month", col("avg_value").alias("value"))
        .withColumn("month_no", month_number("month"))
        .withColumn("trend", trend)
        .withColumn("effects", expr(f"array({monthly_effects_sql})"))
        .withColumn(
            "seasonal", expr(f"element_at(effects, month(month)) - {mean_effect_sql}")
        )
        .filter("seasonal IS NOT NULL")
        .selectExpr(
            "series_id",
            "month",
            "value",
            "trend",
            "seasonal",
            "value - seasonal AS adjusted_value",
        )
    )
