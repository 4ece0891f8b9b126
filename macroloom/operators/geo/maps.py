"""Map layers that combine boundaries with economic data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    expr,
    flatten,
    isnotnull,
    max_by,
    size,
    struct,
    trunc,
    year,
)

from macroloom.functions.columns import map_lookup
from macroloom.functions.numbers import percent_change
from macroloom.operators.geo.measures import with_area_and_centroid
from macroloom.operators.geo.overlay import (
    find_intersecting_regions,
    join_series_to_regions,
)
from macroloom.operators.geo.simplify import simplify_geometry
from macroloom.operators.growth import with_year_ago
from macroloom.operators.scaling.ranking import with_group_row_number
from macroloom.schemas import BOUNDARIES
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import materialize

STATES = "us_states"
PROVINCES = "ca_provinces"
COUNTIES = "us_counties"
TRACTS = "us_tracts"
RIVERS = "rivers"
COUNTRY_BY_LAYER = {STATES: "USA", PROVINCES: "CAN"}
# FIPS codes above this one belong to territories.
MAX_STATE_FIPS = "56"


def layers(boundaries: DataFrame, *names: str) -> DataFrame:
    """Filter boundaries to the named layers."""
    return boundaries.filter(col("layer").isin(*names))


def build_admin1_layer(boundaries: DataFrame) -> DataFrame:
    """Combine US states and Canadian provinces into one layer with a common schema."""
    return layers(boundaries, STATES, PROVINCES).select(
        "region_id",
        map_lookup("layer", COUNTRY_BY_LAYER).alias("country_code"),
        expr(f"if(layer = '{STATES}', name, prname) AS admin_1_name"),
        expr(f"if(layer = '{STATES}', statefp, pruid) AS admin_1_code"),
        "geom",
    )


def build_county_layer(boundaries: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Build a county web map layer: no territories, minimal attributes and simplified geometries."""
    point_count = size(flatten(flatten("geom")))
    return (
        ensure_parallelism(layers(boundaries, COUNTIES))
        .filter(isnotnull("geom") & (col("statefp") <= MAX_STATE_FIPS))
        .select(
            "region_id",
            "geoid",
            "name",
            "namelsad",
            "statefp",
            simplify_geometry("geom", tolerance).alias("geom"),
            point_count.alias("points_before"),
        )
        .withColumn("points_after", point_count)
    )


def build_inflation_map(
    observations: DataFrame, series: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute monthly year-over-year inflation per state or province from the series located there."""
    price_series = series.filter("series_type = 'Inflation' AND frequency = 'M'")
    series_regions = join_series_to_regions(
        price_series, layers(boundaries, STATES, PROVINCES)
    )
    per_series = (
        with_year_ago(observations.join(price_series, "series_id", "left_semi"))
        .withColumn("rate", percent_change("value", "value_year_ago"))
        .filter("rate IS NOT NULL")
        .groupBy("series_id", trunc("observation_date", "month").alias("month"))
        .agg(
            *(
                expr(f"{stat}(rate) AS {stat}")
                for stat in ("count", "sum", "min", "max")
            )
        )
    )
    return (
        per_series.join(series_regions, "series_id")
        .groupBy(
            "region_id",
            map_lookup("layer", COUNTRY_BY_LAYER).alias("country_code"),
            "month",
        )
        .agg(
            count("*").alias("series_count"),
            (F.sum("sum") / F.sum("count")).alias("avg_yoy_pct"),
            F.min("min").alias("min_yoy_pct"),
            F.max("max").alias("max_yoy_pct"),
        )
    )


def compare_cross_border_inflation(
    inflation: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compare inflation for each adjacent state and province, using `build_inflation_map` output.

    The comparison covers the months in which both have a rate.
    """
    adjacent_pairs = find_intersecting_regions(
        layers(boundaries, STATES), layers(boundaries, PROVINCES)
    )
    rates = materialize(
        inflation.select("region_id", "month", "avg_yoy_pct"), "inflation"
    )
    return (
        adjacent_pairs.toDF("state_id", "province_id")
        .join(rates.toDF("state_id", "month", "state_rate"), "state_id")
        .join(
            rates.toDF("province_id", "month", "province_rate"),
            ["province_id", "month"],
        )
        .groupBy("state_id", "province_id")
        .agg(
            count("*").alias("month_count"),
            expr("avg(state_rate - province_rate) AS mean_gap_pct"),
            expr("avg(abs(state_rate - province_rate)) AS mean_absolute_gap_pct"),
        )
    )


def build_housing_stress_map(
    affordability: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return each county's centroid, latest price-to-income ratio and dense rank within its state.

    Rank 1 is the least affordable. Counties without a ratio are kept with a null rank.
    """
    latest_ratio_expr = max_by(
        struct("observation_date", "affordability_ratio"),
        struct("observation_date", bitwise_not("income_series_id")),
    )
    latest_ratios = (
        affordability.filter("affordability_ratio IS NOT NULL")
        .groupBy(col("county_code").alias("geoid"))
        .agg(latest_ratio_expr.alias("newest"))
    )
    counties = materialize(
        with_area_and_centroid(layers(boundaries, COUNTIES))
        .filter("longitude IS NOT NULL")
        .join(latest_ratios, "geoid", "left")
        .select(
            "region_id", "geoid", "name", "statefp", "longitude", "latitude", "newest.*"
        ),
        "housing-map",
    )
    ratios = counties.select("statefp", "affordability_ratio").dropna(
        subset="affordability_ratio"
    )
    ranked = with_group_row_number(
        ratios.distinct(), ["statefp"], [desc("affordability_ratio")], "state_rank"
    )
    # A struct key makes the join null-safe, so counties with a null state still match.
    join_key = struct("statefp", "affordability_ratio").alias("tier")
    ranks = ranked.select(join_key, col("state_rank").cast("int"))
    return counties.select("*", join_key).join(ranks, "tier", "left").drop("tier")


def compute_yearly_density(
    observations: DataFrame, series: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the series count, total value and value per km² for each `region_id` and year.

    Only series with values are counted. A region without any value has one row, with a count of 0
    and a null year.
    """
    series_totals = (
        observations.filter("value IS NOT NULL")
        .groupBy("series_id", year("observation_date").alias("year"))
        .agg(F.sum("value").alias("total"))
    )
    region_totals = (
        join_series_to_regions(series, BOUNDARIES.conform(regions))
        .join(series_totals, "series_id")
        .groupBy("region_id", "year")
        .agg(count("*").alias("series_count"), F.sum("total").alias("total"))
    )
    return (
        with_area_and_centroid(regions.select("region_id", "geom"))
        .join(region_totals, "region_id", "left")
        .selectExpr(
            "region_id",
            "year",
            "coalesce(series_count, 0) AS series_count",
            "CAST(total AS decimal(30,6)) AS total_value",
            "area_sq_km",
            "try_divide(total, area_sq_km) AS value_per_sq_km",
        )
    )
