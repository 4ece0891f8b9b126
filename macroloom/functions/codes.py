"""Infer or normalize series metadata that providers omit or report in a non-standard form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    startswith,
    substring,
    upper,
    when,
)

from macroloom.functions.columns import ColumnOrName, map_lookup

# Maps frequency names to warehouse frequency codes.
FREQUENCY_CODES = {
    "daily": "D",
    "business": "B",
    "weekly": "W",
    "monthly": "M",
    "quarterly": "Q",
    "annual": "A",
}
# Prefix of the Bank of Canada's interest rate series codes.
INTEREST_RATE_PREFIX = "V12253"
# Maps each series type to its series code prefixes.
TYPE_PREFIXES = {
    "FX": ("DEX", "FX"),
    "Interest Rate": ("DGS", "DFF", "FEDFUNDS", "MORTGAGE", INTEREST_RATE_PREFIX),
    "Inflation": ("CPI", "PCEPI"),
    "Macro": ("GDP",),
    "Housing": ("ATNHPIUS", "MHI"),
}


def normalize_frequency(word: ColumnOrName) -> Column:
    """Map a frequency name to its code, ignoring case. Unknown and null names default to daily."""
    return coalesce(map_lookup(lower(word), FREQUENCY_CODES), lit("D"))


def infer_units(code: ColumnOrName) -> Column:
    """Infer units from a series code, such as 'CAD per USD' for FXUSDCAD; null if unknown."""
    upper_code = upper(code)
    pair_units = concat(substring(code, 6, 3), lit(" per "), substring(code, 3, 3))
    fx_units = when(length(code) >= 8, pair_units).otherwise("Exchange rate")
    is_interest_rate = upper_code.startswith(
        INTEREST_RATE_PREFIX
    ) | upper_code.contains("RATE")
    return when(upper_code.startswith("FX"), fx_units).when(is_interest_rate, "Percent")


def infer_type(
    code: ColumnOrName, rules: Mapping[str, Sequence[str]] = TYPE_PREFIXES
) -> Column:
    """Return the first series type with a case-sensitive prefix match on `code`, or null."""
    matches = [
        when(startswith(code, lit(prefix)), series_type)
        for series_type, prefixes in rules.items()
        for prefix in prefixes
    ]
    return coalesce(*matches, lit(None).cast("string"))
