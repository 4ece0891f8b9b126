"""Housing affordability: the ratio of county house prices to household income."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, expr, regexp_extract

from macroloom.functions.numbers import safe_divide
from macroloom.operators.scaling.joins import broadcast_if_small

# FRED's codes for a county's house price index and median household income.
PRICE_CODE_PATTERN = r"\AATNHPIUS(\d+)A\z"
INCOME_CODE_PATTERN = r"\AMHI[A-Z]{2}(\d+)A052NCEN\z"
# Cook County, Illinois.
PILOT_COUNTY = "17031"


def compute_affordability(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Divide the price index by median income for each county and date where both are observed.

    Rows with a null price or zero income are kept with a null ratio. `series` must include
    `source_name`.
    """
    code = col("source_series_id")
    county = concat(
        regexp_extract(code, PRICE_CODE_PATTERN, 1),
        regexp_extract(code, INCOME_CODE_PATTERN, 1),
    )
    county_series = (
        series.filter("source_name = 'FRED'")
        .select(
            "series_id",
            county.alias("county_code"),
            code.rlike(PRICE_CODE_PATTERN).alias("is_price"),
        )
        .filter("county_code != ''")
    )
    # Each county has one price series, so a window pairs price with income in one scan and shuffle.
    price = expr(
        "max(if(is_price, struct(value), NULL)) OVER (PARTITION BY county_code, observation_date)"
    )
    return (
        observations.join(broadcast_if_small(county_series), "series_id")
        .withColumn("price", price)
        .filter("price IS NOT NULL AND NOT is_price AND value IS NOT NULL")
        .select(
            "county_code",
            col("series_id").alias("income_series_id"),
            "observation_date",
            col("price.value").alias("price_index"),
            col("value").alias("median_income"),
            safe_divide("price.value", "value").alias("affordability_ratio"),
        )
    )


def pilot_county(ratios: DataFrame, county_code: str = PILOT_COUNTY) -> DataFrame:
    """Filter the output of `compute_affordability` to one county, sorted by date descending."""
    return (
        ratios.filter(col("county_code") == county_code)
        .select(
            "observation_date", "price_index", "median_income", "affordability_ratio"
        )
        .orderBy(desc("observation_date"))
    )
