"""Cleaning staged rows into dimension rows.

A staged dimension has no constraints: ids may be NULL or repeat, names may be
missing, and the same value may be spelled with other case, accents or
trailing spaces.  Cleaning fills placeholders, merges rows that are equal once
text is compared loosely, and diverts ids that still conflict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import text_key, trim_spaces


@dataclass
class CleanResult:
    """A cleaned dimension and the ids rejected as key conflicts."""

    dimension: DataFrame
    rejects: DataFrame


def fill_nulls(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a per-column placeholder; empty strings stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates compared exactly (NULL equals NULL)."""
    return df.distinct()


def merge_loose_duplicates(df: DataFrame, key: str, text_cols: list[str]) -> DataFrame:
    """Merge rows equal in every column, text compared loosely, NULL equal to NULL.

    The surviving spelling of each text column is the smallest in code-point
    order within the merged rows.  Rows are first hash-partitioned by ``key`` so
    that this merge and the per-key conflict count that usually follows share
    one shuffle.
    """
    other = [c for c in df.columns if c != key and c not in text_cols]
    keyed = {f"__k_{c}": text_key(c) for c in text_cols}
    grouped = (df.repartition(key)
               .groupBy(F.col(key), *[v.alias(k) for k, v in keyed.items()], *other)
               .agg(*[F.min(c).alias(c) for c in text_cols]))
    return grouped.select(*df.columns)


def split_key_conflicts(df: DataFrame, key: str, reason: str = "key_conflict") -> CleanResult:
    """Keep ids on exactly one row; ids on several rows go to rejects whole."""
    counted = df.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    good = counted.where(F.col("__rows") == 1).drop("__rows")
    bad = (counted.where(F.col("__rows") > 1)
           .groupBy(key).agg(F.first("__rows").alias("row_count"))
           .withColumn("reason", F.lit(reason)))
    return CleanResult(good, bad)


def clean_dimension(df: DataFrame, key: str, text_cols: list[str],
                    placeholders: dict[str, str], merge: bool = True) -> CleanResult:
    """Drop NULL ids, fill placeholders, merge loose duplicates, reject conflicts.

    Running it on its own output gives the same output.
    """
    rows = fill_nulls(df.where(F.col(key).isNotNull()), placeholders)
    if merge:
        rows = merge_loose_duplicates(rows, key, text_cols)
    return split_key_conflicts(rows, key)


def normalize_text(df: DataFrame, trim: list[str], lower: list[str] = ()) -> DataFrame:
    """Trim U+0020 from ``trim`` columns; trim and lower-case ``lower`` columns."""
    out = {c: trim_spaces(c) for c in trim}
    out.update({c: F.lower(trim_spaces(c)) for c in lower})
    return df.withColumns(out)


def map_categories(c: Column, groups: list[tuple[str, list[str]]], default: str) -> Column:
    """Map value lists to labels, comparing loosely; first match wins, NULL takes the default."""
    key = text_key(c)
    expr = None
    for label, values in groups:
        cond = key.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
