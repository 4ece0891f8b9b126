"""Exchange rates: one quoting convention for all of them, and the analytics built on it.

In this module `series` must carry `source_name`, except in `rates_by_name`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    stddev_samp,
    substr,
    when,
)

from macroloom.functions.columns import map_lookup
from macroloom.functions.numbers import safe_divide
from macroloom.operators.scaling.joins import broadcast_if_small
from macroloom.operators.selection import (
    SeriesName,
    filter_date_range,
    filter_observations_by_series,
)
from macroloom.sources.tables import constant_rows

# Canadian dollars per US dollar. Used to derive cross rates from quotes in Canadian dollars.
ANCHOR_SERIES = SeriesName("VALET", "FXUSDCAD")

# Codes quoted as US dollars per unit of the currency.
DIRECT_CODES = ("DEXUSEU", "DEXUSUK", "DEXUSAL", "DEXUSNZ")
# Codes quoted as units of the currency per US dollar.
INVERTED_CODES = ("DEXCAUS", "DEXJPUS", "DEXCHUS", "DEXMXUS", "FXUSDCAD")
# These are inverted too, but their audit label is 'unknown'.
UNLABELLED_INVERTED_CODES = (
    "DEXINUS",
    "DEXKOUS",
    "DEXSZUS",
    "DEXTHUS",
    "DEXBZUS",
    "DEXSFUS",
    "DEXVZUS",
    "DEXMAUS",
)
# Descriptions shown in reports. JPY rates are per 1 JPY, although the text says 100.
RATE_DESCRIPTIONS = {
    "DEXUSEU": "USD per EUR",
    "DEXUSUK": "USD per GBP",
    "DEXUSAL": "USD per AUD",
    "DEXUSNZ": "USD per NZD",
    "DEXCAUS": "USD per CAD (FRED)",
    "DEXJPUS": "USD per 100 JPY (FRED)",
    "DEXCHUS": "USD per CHF (FRED)",
    "DEXMXUS": "USD per MXN (FRED)",
    "FXUSDCAD": "USD per CAD (Bank of Canada)",
    "FXEURCAD": "USD per EUR (via CAD cross-rate)",
    "FXGBPCAD": "USD per GBP (via CAD cross-rate)",
    "FXJPYCAD": "USD per 100 JPY (via CAD cross-rate)",
    "FXCHFCAD": "USD per CHF (via CAD cross-rate)",
    "FXAUDCAD": "USD per AUD (via CAD cross-rate)",
}


@dataclass(frozen=True)
class QuoteConventions:
    """Quote conventions and labels by code. Unlisted FX codes are cross rates, unlisted DEX codes direct."""

    direct: Sequence[str] = DIRECT_CODES
    inverted: Sequence[str] = INVERTED_CODES
    unlabelled_inverted: Sequence[str] = UNLABELLED_INVERTED_CODES
    descriptions: Mapping[str, str] = field(default_factory=RATE_DESCRIPTIONS.copy)


MAIN_CURRENCIES = ("FXEURCAD", "FXGBPCAD", "FXJPYCAD", "FXUSDCAD")
BASKET = ("FXEURCAD", "FXGBPCAD", "FXJPYCAD")
# Maps each FRED code to the VALET code for the same currency.
EQUIVALENT_CODES = {
    "DEXCAUS": "FXUSDCAD",
    "DEXUSEU": "FXEURCAD",
    "DEXUSUK": "FXGBPCAD",
    "DEXJPUS": "FXJPYCAD",
}
STRENGTHENING = "📈 Strengthening"
WEAKENING = "📉 Weakening"
STABLE = "➡️ Stable"


def has_fx_code() -> Column:
    """Return a predicate matching series whose code has an exchange rate prefix."""
    code = col("source_series_id")
    return code.startswith("DEX") | code.startswith("FX")


def _resolve_quote_conventions(
    series: DataFrame, conventions: QuoteConventions
) -> DataFrame:
    code = col("source_series_id")
    transformation = (
        when(code.isin(*conventions.direct), "none")
        .when(code.isin(*conventions.inverted), "inverted")
        .when(code.startswith("FX"), "cross_rate")
        .otherwise("unknown")
    )
    default_description = concat(lit("USD per "), substr(code, lit(3)))
    return series.filter(has_fx_code()).select(
        "series_id",
        "source_series_id",
        "source_name",
        "geography",
        code.isin(*conventions.inverted, *conventions.unlabelled_inverted).alias(
            "per_usd"
        ),
        transformation.alias("transformation_type"),
        coalesce(map_lookup(code, conventions.descriptions), default_description).alias(
            "rate_description"
        ),
    )


def normalize_rates(
    observations: DataFrame,
    series: DataFrame,
    conventions: QuoteConventions = QuoteConventions(),
) -> DataFrame:
    """Convert every quote to US dollars per unit (`usd_per_fx`) and add audit columns.

    Each quote is used as is, inverted, or converted with the same day's anchor rate. Null and zero
    quotes are dropped, as are cross rates on days without an anchor rate.
    """
    quotes = observations.filter("value != 0").select(
        "series_id", "observation_date", "value"
    )
    # One row per calendar day regardless of warehouse size, so it is safe to broadcast.
    anchor_rates = (
        filter_observations_by_series(quotes, series.filter(ANCHOR_SERIES.matches()))
        .groupBy("observation_date")
        .agg(min_by("value", "series_id").alias("cad_per_usd"))
    )
    usd_per_fx = (
        when(col("per_usd"), safe_divide(lit(1), "value"))
        .when(
            col("transformation_type") == "cross_rate",
            safe_divide("value", "cad_per_usd"),
        )
        .otherwise(col("value").cast("double"))
    )
    return (
        quotes.join(
            broadcast_if_small(_resolve_quote_conventions(series, conventions)),
            "series_id",
        )
        .join(broadcast(anchor_rates), "observation_date", "left")
        .filter("transformation_type != 'cross_rate' OR cad_per_usd IS NOT NULL")
        .select(
            "observation_date",
            "source_series_id",
            "series_id",
            "source_name",
            col("value").alias("raw_value"),
            "geography",
            usd_per_fx.alias("usd_per_fx"),
            "transformation_type",
            "rate_description",
            safe_divide(lit(1), "cad_per_usd").alias("usd_cad_rate_used"),
            col("value").alias("original_raw_value"),
        )
    )


def get_normalized_rates(
    observations: DataFrame, series: DataFrame, codes: Iterable[str]
) -> DataFrame:
    """Return normalized rates for `codes`, reading only those series and the anchor series."""
    is_requested = col("source_series_id").isin(*codes)
    input_series = series.filter(is_requested | ANCHOR_SERIES.matches())
    return normalize_rates(
        filter_observations_by_series(observations, input_series), input_series
    ).filter(is_requested)


def normalize_rates_by_name(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Apply the legacy normalization, which inverts quotes of non-USD series named `FX...CAD`."""
    name = col("series_name")
    usd_rate = when(
        name.like("FX%CAD") & ~name.contains("USD"), safe_divide(lit(1), "value")
    ).otherwise(col("value").cast("double"))
    fx_series = series.filter("series_type = 'FX'").select(
        "series_id", name, "source_series_id"
    )
    return (
        observations.filter("value IS NOT NULL")
        .join(broadcast_if_small(fx_series), "series_id")
        .select(
            "series_id",
            "observation_date",
            "series_name",
            "source_series_id",
            col("value").alias("original_rate"),
            usd_rate.alias("usd_rate"),
        )
    )


def _lagged_rate(quotes_back: int) -> Column:
    window = Window.partitionBy("series_id").orderBy("observation_date")
    return lag("usd_per_fx", quotes_back).over(window)


def compute_strength_index(
    observations: DataFrame,
    series: DataFrame,
    codes: Sequence[str] = MAIN_CURRENCIES,
    quotes_back: int = 30,
) -> DataFrame:
    """Compare each rate with the one `quotes_back` quotes (not days) earlier and label the trend."""
    current_rate = col("usd_per_fx")
    lagged_rate = col("value_30d_ago")
    trend = (
        when(current_rate > lagged_rate, STRENGTHENING)
        .when(current_rate < lagged_rate, WEAKENING)
        .otherwise(STABLE)
    )
    return (
        get_normalized_rates(observations, series, codes)
        .withColumn("value_30d_ago", _lagged_rate(quotes_back))
        .filter(lagged_rate.isNotNull())
        .select(
            "series_id",
            "observation_date",
            "source_series_id",
            current_rate.alias("current_rate"),
            lagged_rate,
            F.round(100 * (current_rate - lagged_rate) / lagged_rate, 2).alias(
                "pct_change_30d"
            ),
            trend.alias("trend"),
        )
    )


def compute_daily_moves(rates: DataFrame) -> DataFrame:
    """Compute the absolute percentage change of each normalized rate from the previous rate."""
    return (
        rates.withColumn("previous_rate", _lagged_rate(1))
        .filter("previous_rate IS NOT NULL")
        .selectExpr(
            "series_id",
            "source_series_id",
            "observation_date",
            "usd_per_fx",
            "previous_rate",
            "100 * abs(usd_per_fx - previous_rate) / previous_rate AS move_pct",
        )
    )


def volatility(rates: DataFrame, as_of: date, lookback_days: int = 90) -> DataFrame:
    """Compute the mean, standard deviation and maximum of each series' recent daily moves.

    The first move may be measured from a rate before the lookback window. Only the latest such
    rate is needed, so earlier rates are aggregated to one row before the shuffle.
    """
    cutoff_date = lit(as_of - timedelta(lookback_days + 1))
    recent_rates = rates.groupBy(
        "series_id", "source_series_id", greatest("observation_date", cutoff_date)
    ).agg(
        F.max("observation_date").alias("observation_date"),
        max_by("usd_per_fx", "observation_date").alias("usd_per_fx"),
    )
    return (
        compute_daily_moves(recent_rates)
        .groupBy("series_id", "source_series_id")
        .agg(
            count("*").alias("trading_days"),
            F.round(avg("move_pct"), 4).alias("avg_daily_move_pct"),
            F.round(stddev_samp("move_pct"), 4).alias("volatility_stddev"),
            F.round(F.max("move_pct"), 4).alias("max_daily_move_pct"),
            F.min("observation_date").alias("period_start"),
            F.max("observation_date").alias("period_end"),
        )
    )


def reconcile_cross_rates(
    observations: DataFrame,
    series: DataFrame,
    start: date | None = None,
    direct: SeriesName = SeriesName("FRED", "DEXUSEU"),
    cross: SeriesName = SeriesName("VALET", "FXEURCAD"),
    prefix: str = "eur_usd",
) -> DataFrame:
    """Compare a directly quoted rate with the same currency's cross rate via CAD, by date."""
    rates = get_normalized_rates(
        filter_date_range(observations, start, None), series, [direct.code, cross.code]
    )
    direct_rate = F.max(when(direct.matches(), col("usd_per_fx")))
    cross_rate = F.max(when(cross.matches(), col("usd_per_fx")))
    return (
        rates.filter(direct.matches() | cross.matches())
        .groupBy("observation_date")
        .agg(
            direct_rate.alias(f"{prefix}_direct"),
            cross_rate.alias(f"{prefix}_via_cad"),
            F.abs(direct_rate - cross_rate).alias("difference"),
        )
    )


def basket(
    observations: DataFrame,
    series: DataFrame,
    start: date | None = None,
    codes: Sequence[str] = BASKET,
) -> DataFrame:
    """Compute the unweighted mean and standard deviation of a currency basket's USD rates by date."""
    return (
        get_normalized_rates(
            filter_date_range(observations, start, None), series, codes
        )
        .groupBy("observation_date")
        .agg(
            count("*").alias("currency_count"),
            avg("usd_per_fx").alias("avg_usd_per_fx"),
            stddev_samp("usd_per_fx").alias("volatility"),
        )
    )


def compare_rates_across_sources(
    observations: DataFrame,
    series: DataFrame,
    code_pairs: Mapping[str, str] = EQUIVALENT_CODES,
    tolerance_pct: float = 2.0,
) -> DataFrame:
    """Check whether each currency's latest FRED and VALET rates agree. Their dates may differ."""
    code_lookup = constant_rows(
        observations.sparkSession,
        [
            {
                "fred_code": fred,
                "valet_code": valet,
                "source_name": name,
                "source_series_id": code,
            }
            for fred, valet in code_pairs.items()
            for name, code in (("FRED", fred), ("VALET", valet))
        ],
        "fred_code string, valet_code string, source_name string, source_series_id string",
    )
    fred_date = when(col("source_name") == "FRED", col("observation_date"))
    valet_date = when(col("source_name") == "VALET", col("observation_date"))
    return (
        get_normalized_rates(observations, series, [*code_pairs, *code_pairs.values()])
        .join(code_lookup, ["source_name", "source_series_id"])
        .groupBy("fred_code", "valet_code")
        .agg(
            F.max(fred_date).alias("fred_date"),
            F.max(valet_date).alias("valet_date"),
            max_by("usd_per_fx", fred_date).alias("fred_rate"),
            max_by("usd_per_fx", valet_date).alias("valet_rate"),
        )
        .dropna()
        .withColumn("diff_pct", expr("100 * abs(fred_rate - valet_rate) / fred_rate"))
        .withColumn("consistent", col("diff_pct") < tolerance_pct)
    )
