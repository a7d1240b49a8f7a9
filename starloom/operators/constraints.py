"""Key and constraint checks as distributed data-quality queries.

A database enforces constraints row by row while loading.  Here each check is
a query returning the violating rows, and a checked load writes only when the
checks come back empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import code_points, text_key


@dataclass
class TableSpec:
    """Declared constraints of one warehouse table, and how its generated columns follow from others."""

    name: str
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    max_lengths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    generated: dict[str, Callable[[], Column]] = field(default_factory=dict)


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are NULL or on several rows, with their row counts."""
    any_null = None
    for k in key:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(any_null | (F.col("row_count") > 1))


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated values; any number of NULLs is allowed."""
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows missing a required value, with the names of the missing columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent; NULL references pass."""
    parent_key = parent_key or on
    keys = parent.select(F.col(parent_key).alias(on)).where(F.col(on).isNotNull()).distinct()
    return child.where(F.col(on).isNotNull()).join(keys, on, "left_anti")


def too_long(c: str, limit: int):
    return code_points(c) > limit


def check_domain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with a string longer than its column allows or a number too large for it.

    Returns ``(key..., column_name)`` per offending value.
    """
    parts = []
    for c, limit in spec.max_lengths.items():
        parts.append(df.where(too_long(c, limit)).select(*spec.key, F.lit(c).alias("column_name")))
    for c, (p, s) in spec.decimals.items():
        parts.append(df.where(F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull())
                     .select(*spec.key, F.lit(c).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_defaults(df: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """Fill *omitted* columns with their defaults; an explicit NULL stays NULL."""
    out = df
    for c in columns:
        if c not in df.columns:
            out = out.withColumn(c, F.lit(spec.defaults.get(c)))
    return out


def missing_references(child: DataFrame, parent: DataFrame, on: str, flag: str,
                       parent_key: str | None = None) -> DataFrame:
    """Distinct non-NULL ``on`` values of ``child`` absent from ``parent``, flagged.

    Reduces the child to its distinct references first (map-side, so a hot key
    such as a walk-in customer collapses to one value per task) and anti-joins
    those to the parent.  The result is usually tiny, so joining it back to the
    child plans as a broadcast and the large child is never shuffled by ``on``.
    """
    parent_key = parent_key or on
    refs = child.select(on).where(F.col(on).isNotNull()).distinct()
    keys = parent.select(F.col(parent_key).alias(on), F.lit(True).alias("__present"))
    # A left join plus a NULL test (not an anti-join, which the optimizer would
    # push below the distinct) keeps the reduction ahead of the join.
    return (refs.join(keys, on, "left").where(F.col("__present").isNull())
            .select(on, F.lit(True).alias(flag)))


def repeated_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Non-NULL ``key`` values on more than one row of ``df``, flagged.

    A hash aggregate with map-side partial counts: a key repeated millions of
    times becomes one partial count per task, so no task has to hold all its
    rows (a window partitioned by the key would).
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > 1).select(key, F.lit(True).alias(flag))


def repeated_values(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Non-NULL values of ``column`` that more than one row has, flagged; text is compared loosely.

    Every spelling is counted first, so a value that very many rows share is one row here.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    if isinstance(df.schema[column].dataType, T.StringType):
        counts = counts.withColumn("__n", F.sum("__n").over(Window.partitionBy(text_key(column))))
    return counts.where(F.col("__n") > 1).select(column, F.lit(True).alias(flag))


def declared_rules(spec: TableSpec) -> list[tuple[str, str]]:
    """The rules (column, rule) that rows can break; of unique ones only those over a single column."""
    return ([(c, "required") for c in spec.not_null] + [(c, "unique") for (c,) in spec.unique]
            + [(c, "length") for c in spec.max_lengths])


def with_broken_rules(df: DataFrame, spec: TableSpec, name: str = "broken_rules") -> DataFrame:
    """Add an array of the rules a row breaks, each as ``column:rule``."""
    flags = []
    for column, rule in declared_rules(spec):
        if rule == "required":
            broken = F.col(column).isNull()
        elif rule == "length":
            broken = code_points(F.rtrim(column)) > spec.max_lengths[column]
        else:
            df = df.join(repeated_values(df, column, f"__{column}"), column, "left")
            broken = F.col(f"__{column}")
        flags.append(F.when(broken, F.lit(f"{column}:{rule}")))
    columns = [c for c in df.columns if not c.startswith("__")]
    return df.withColumn(name, F.array_compact(F.array(*flags))).select(*columns, name)
