"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, try_element_at

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sql_string(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_lookup(
    key: ColumnOrName, mapping: Mapping, value_type: str = "string"
) -> Column:
    """Look up a string `key` in `mapping`; null if missing. The map is constant-folded."""
    map_col = from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return try_element_at(map_col, as_column(key))
