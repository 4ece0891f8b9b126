"""Trade-weighted indices of the Canadian dollar."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lag,
    lit,
    log,
    unix_date,
)

from macroloom.operators.selection import filter_observations_by_series
from macroloom.sources.tables import constant_rows

# Trade shares by exchange-rate code, for each named basket. These are the weights that the Bank of
# Canada published in 2006 for its effective exchange rate index.
BASKETS = {
    "major_partners": {
        "FXUSDCAD": 0.7618,
        "FXEURCAD": 0.0931,
        "FXJPYCAD": 0.0527,
        "FXCNYCAD": 0.0329,
        "FXMXNCAD": 0.0324,
        "FXGBPCAD": 0.0271,
    },
    "excluding_usd": {
        "FXEURCAD": 0.0931,
        "FXJPYCAD": 0.0527,
        "FXCNYCAD": 0.0329,
        "FXMXNCAD": 0.0324,
        "FXGBPCAD": 0.0271,
    },
}


def compute_trade_weighted_index(
    observations: DataFrame,
    series: DataFrame,
    baskets: Mapping[str, Mapping[str, float]] = BASKETS,
    window_days: int = 30,
    outlier_ratio: float = 1.5,
) -> DataFrame:
    """Compute the geometric CAD index (starting at 100) and its rolling mean per basket and date.

    The index chains each currency's log return since its own previous quote, so holidays and gaps
    cause no jumps. Weights are normalized over the currencies quoted so far. Outliers are not
    excluded; `suspect_moves` counts each day's rate changes beyond a factor of `outlier_ratio`,
    which may be data entry errors or unit changes. `series` must include `source_name`.
    """
    weights = constant_rows(
        series.sparkSession,
        [
            {"basket": name, "source_series_id": code, "weight": weight}
            for name, shares in baskets.items()
            for code, weight in shares.items()
        ],
        "basket string, source_series_id string, weight double",
    )
    codes = {code for shares in baskets.values() for code in shares}
    fx_series = series.filter("source_name = 'VALET'").filter(
        col("source_series_id").isin(*codes)
    )

    # Rates are quoted in CAD per unit of foreign currency, so CAD appreciates when a rate falls.
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    log_return = log(lag("value").over(series_window)) - log("value")
    is_outlier = F.abs("gain") > log(lit(outlier_ratio))
    daily_returns = (
        filter_observations_by_series(observations, fx_series)
        .filter("value > 0")
        .withColumn("gain", log_return)
        .join(fx_series.join(weights, "source_series_id"), "series_id")
        .groupBy("basket", "observation_date")
        .agg(
            count("*").alias("partner_count"),
            count_if(is_outlier).alias("suspect_moves"),
            expr("sum(coalesce(gain, 0) * weight) AS weighted_gain"),
            expr("sum(if(gain IS NULL, weight, 0)) AS new_weight"),
        )
    )
    basket_window = Window.partitionBy("basket").orderBy(unix_date("observation_date"))
    rolling_window = basket_window.rangeBetween(1 - window_days, 0)
    return (
        daily_returns.withColumn(
            "step", col("weighted_gain") / F.sum("new_weight").over(basket_window)
        )
        .withColumn("index_value", 100 * exp(F.sum("step").over(basket_window)))
        .select(
            "basket",
            "observation_date",
            "partner_count",
            "index_value",
            avg("index_value").over(rolling_window).alias("rolling_index"),
            "suspect_moves",
        )
    )
