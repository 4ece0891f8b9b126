"""Table constraints. Parquet enforces none, so this module reports and validates before writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from macroloom.errors import ConstraintError
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.schemas import FEED, OBSERVATIONS, RUN_LOG, SERIES, SOURCES

TablesByName = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Constraint(ABC):
    """A table constraint on a single column or a comma-separated composite key."""

    rule: ClassVar[str]
    table: str
    column: str

    @property
    def key(self) -> list[str]:
        """The columns that the constraint applies to."""
        return self.column.split(",")

    @property
    def tables(self) -> set[str]:
        """The tables required to check the constraint."""
        return {self.table}

    @abstractmethod
    def offenders(self, tables: TablesByName) -> DataFrame:
        """Return the rows that violate the constraint."""


@dataclass(frozen=True)
class RowConstraint(Constraint):
    """A constraint evaluated independently for each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the constraint."""

    def offenders(self, tables: TablesByName) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowConstraint):
    """The column must not be null. All other constraints ignore nulls."""

    rule = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class MaxLength(RowConstraint):
    """The column must contain at most `limit` characters."""

    rule = "length"
    limit: int

    def is_broken(self) -> Column:
        return length(self.column) > self.limit


@dataclass(frozen=True)
class AllowedValues(RowConstraint):
    """The column must contain one of `values`."""

    rule = "allowed_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """The column's values must exist in the column of the same name in `parent`."""

    rule = "reference"
    parent: str

    @property
    def tables(self) -> set[str]:
        return {self.table, self.parent}

    def offenders(self, tables: TablesByName) -> DataFrame:
        df = tables[self.table]
        parent_keys = tables[self.parent].select(self.column)
        return df.filter(isnotnull(self.column)).join(
            parent_keys, self.column, "left_anti"
        )


@dataclass(frozen=True)
class Unique(Constraint):
    """The key must be unique.

    A key with n rows counts as n - 1 violations. Rows are unordered, so `offenders` returns all
    rows with a duplicate key.
    """

    rule = "unique"

    def offenders(self, tables: TablesByName) -> DataFrame:
        df, key = tables[self.table], self.key
        duplicate_keys = df.dropna(subset=key).groupBy(key).count().filter("count > 1")
        return SaltedRows(df, key, df.columns).join(duplicate_keys.select(key))


WAREHOUSE_CONSTRAINTS = (
    NotNull(FEED.name, "series_id"),
    NotNull(FEED.name, "observation_date"),
    Unique(FEED.name, "series_id,observation_date"),
    Unique(OBSERVATIONS.name, "series_id,observation_date"),
    Unique(SERIES.name, "source_id,source_series_id"),
    ForeignKey(FEED.name, "series_id", SERIES.name),
    ForeignKey(OBSERVATIONS.name, "series_id", SERIES.name),
    ForeignKey(RUN_LOG.name, "series_id", SERIES.name),
    ForeignKey(SERIES.name, "source_id", SOURCES.name),
    ForeignKey(RUN_LOG.name, "source_id", SOURCES.name),
    MaxLength(SERIES.name, "source_series_id", 100),
    MaxLength(SERIES.name, "series_name", 255),
    MaxLength(SERIES.name, "frequency", 20),
    MaxLength(SERIES.name, "units", 100),
    MaxLength(OBSERVATIONS.name, "quality_flag", 10),
    AllowedValues(RUN_LOG.name, "status", ("running", "success", "failed", "partial")),
)


def _get_applicable_constraints(
    tables: TablesByName, constraints: Sequence[Constraint]
) -> list[Constraint]:
    applicable = [
        constraint for constraint in constraints if constraint.tables <= tables.keys()
    ]
    if not applicable:
        raise ValueError(f"no constraint applies to the tables {sorted(tables)}")
    return applicable


def _label_columns(constraint: Constraint) -> list[Column]:
    return [
        lit(constraint.table).alias("table_name"),
        lit(constraint.column).alias("column_name"),
        lit(constraint.rule).alias("rule"),
    ]


def build_violation_report(
    tables: TablesByName, constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS
) -> DataFrame:
    """Return the violation count, possibly 0, for each constraint on the given tables.

    Each table is scanned once for all its constraints, plus once per unique key after the first.
    """
    checks_by_table = defaultdict(list)
    extra_scans = []
    for check in _get_applicable_constraints(tables, constraints):
        if isinstance(check, Unique) and _filter_checks_by_type(
            Unique, checks_by_table[check.table]
        ):
            extra_scans.append([check])
        else:
            checks_by_table[check.table].append(check)
    reports = (
        _count_violations(tables, checks)
        for checks in [*checks_by_table.values(), *extra_scans]
    )
    return reduce(DataFrame.union, reports)


def _filter_checks_by_type(
    check_type: type, checks: Sequence[Constraint]
) -> dict[str, Constraint]:
    """Return the checks of the given type, keyed by the name of their violation count column."""
    return {
        f"_broken_{n}": check
        for n, check in enumerate(checks)
        if isinstance(check, check_type)
    }


def _count_violations(tables: TablesByName, checks: Sequence[Constraint]) -> DataFrame:
    """Count violations by aggregating on the unique key, then on foreign keys, then globally."""
    foreign_keys = _filter_checks_by_type(ForeignKey, checks)
    fk_columns = sorted({check.column for check in foreign_keys.values()})
    count_exprs = {
        name: rule.is_broken().cast("bigint")
        for name, rule in _filter_checks_by_type(RowConstraint, checks).items()
    }
    count_exprs["_rows"] = lit(1)
    df = tables[checks[0].table].withColumns(count_exprs)

    def sum_counts(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    for name, unique in _filter_checks_by_type(Unique, checks).items():
        extra_columns = [column for column in fk_columns if column not in unique.key]
        df, allowed_rows = sum_counts(df, *unique.key, *extra_columns), lit(1)
        if extra_columns:
            row_num = row_number().over(
                Window.partitionBy(*unique.key).orderBy(*extra_columns)
            )
            allowed_rows = (row_num == 1).cast("int")
        count_exprs[name] = when(
            reduce(and_, map(isnotnull, unique.key)), col("_rows") - allowed_rows
        )
        df = df.withColumn(name, count_exprs[name])

    df = sum_counts(df, *fk_columns)
    for name, check in foreign_keys.items():
        parent_keys = (
            tables[check.parent].select(check.column, lit(0).alias(name)).distinct()
        )
        count_exprs[name] = when(isnotnull(check.column), coalesce(name, "_rows"))
        df = df.join(parent_keys, check.column, "left").withColumn(
            name, count_exprs[name]
        )

    report_rows = [
        struct(*_label_columns(check), coalesce(name, lit(0)).alias("violations"))
        for name, check in _filter_checks_by_type(Constraint, checks).items()
    ]
    return sum_counts(df).select(inline(array(*report_rows)))


def find_invalid_rows(
    tables: TablesByName, constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS
) -> DataFrame:
    """Return each invalid row as JSON in `record`, along with the constraint it violates."""
    record = to_json(struct("*")).alias("record")
    return reduce(
        DataFrame.union,
        (
            constraint.offenders(tables).select(*_label_columns(constraint), record)
            for constraint in _get_applicable_constraints(tables, constraints)
        ),
    )


def enforce_constraints(
    tables: TablesByName, constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS
) -> None:
    """Raise `ConstraintError` if any constraint is violated. Call this before writing."""
    violations = (
        build_violation_report(tables, constraints).filter("violations > 0").collect()
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{count} rows of {table} break the rule '{rule}' on {column}"
                for table, column, rule, count in sorted(violations)
            )
        )
