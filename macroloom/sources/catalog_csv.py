"""Read and write the manually maintained catalog and ontology as spreadsheet CSV (RFC 4180)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    input_file_name,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
)

from macroloom.errors import HeaderError
from macroloom.operators.scaling.ranking import with_row_number
from macroloom.schemas import Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
# Matches any number of complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files whose header matches the table's columns, ignoring order and case.

    Without a `line_no` column, records are numbered from 1 in file order, and an empty line counts
    as a blank record, as it does in a spreadsheet. Any other missing or unknown column raises
    `HeaderError`. Multiline fields are supported; malformed values become null.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="PERMISSIVE", enforceSchema=False
    )
    header = reader.csv(path).columns
    names = [name.strip().lower() for name in header]
    if mismatched := (set(names) ^ table.columns.keys()) - {"line_no"}:
        raise HeaderError(
            f"{path}: missing or unknown columns {', '.join(sorted(mismatched))}"
        )
    ddl = ", ".join(
        f"`{raw_name}` {table.columns[name]}" for raw_name, name in zip(header, names)
    )
    df = reader.csv(path, ddl).toDF(*names)
    if "line_no" not in names:
        # Multiline CSV files are not splittable, so a single task reads each file in order.
        sort_columns = {
            "file": input_file_name(),
            "record": monotonically_increasing_id(),
        }
        record_number = row_number().over(Window.partitionBy("file").orderBy("record"))
        df = df.withColumns(sort_columns).withColumn("record", record_number)
        df = df.unionByName(_find_empty_lines(spark, path), allowMissingColumns=True)
        df = with_row_number(df, [*sort_columns, "line"], "line_no")
    return table.conform(df)


def write_csv(df: DataFrame, path: str, table: Table) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trip through `read_csv`."""
    table.conform(df).write.options(**_CSV_OPTIONS).csv(path, quoteAll=True)


def _find_empty_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file`, preceding `record` and `line` of each empty line outside quotes.

    Spark's CSV reader skips such lines. The header is record 0.
    """
    lines_df = spark.read.text(path).select(
        input_file_name().alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (col("value") == "").alias("empty"),
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    window = Window.partitionBy("file").orderBy("split", "line")
    # Each line resets the quote state (regardless of its prior value), toggles it, or preserves it.
    reset_state = expr("if(opens = stays_open, int(opens) + flips, NULL)")
    return (
        lines_df.withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(window)
        )
        .withColumn("settled", last(reset_state, ignorenulls=True).over(window))
        .filter("(coalesce(settled, 0) + flips) % 2 = 0")
        .withColumn("record", count_if(~col("empty")).over(window) - 1)
        .filter("empty AND record >= 0")
        .select("file", "record", "line")
    )
