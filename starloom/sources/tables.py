"""Writing and reading warehouse tables as Parquet.

Spark Parquet tables have no UPDATE, MERGE or transactions, so each write
replaces a table (or one partition of it) wholesale, and updates are written
as new versions that replace the old one only once complete.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, name)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` under ``root``; a rerun replaces it."""
    path = table_path(root, name)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there yet.

    Only a missing or an empty folder counts as that.  A table that can't be read for
    another reason raises, so that no job mistakes it for a fresh start.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


# Versioned tables: each rewrite lands in a new ``v=<n>`` folder; a small
# pointer table names the complete versions.  Readers never see a half-written
# version, and the previous version stays intact if a rewrite fails.

def _pointer_path(root: str, name: str) -> str:
    return posixpath.join(root, name, "_current")


def current_version(spark: SparkSession, root: str, name: str) -> int | None:
    complete = read_if_stored(spark, _pointer_path(root, name))
    return None if complete is None else complete.agg(F.max("version")).first()[0]


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write a new complete version of ``name`` and then point readers at it."""
    spark = df.sparkSession
    version = (current_version(spark, root, name) or 0) + 1
    path = posixpath.join(root, name, f"v={version}")
    df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version,)], "version int").coalesce(1) \
        .write.mode("append").parquet(_pointer_path(root, name))
    return path


def read_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(posixpath.join(root, name, f"v={version}"))


def rewrite_table(spark: SparkSession, root: str, name: str, fn) -> DataFrame:
    """Replace a versioned table with a function of itself (no self-overwrite)."""
    new = fn(read_version(spark, root, name))
    write_version(new, root, name)
    return read_version(spark, root, name)


def insert_ignore(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Idempotent append: add ``rows`` whose key is not yet in ``target``.

    One row per new key is kept (the smallest row), so re-inserting the same
    rows changes nothing.  Rows with a NULL key part are skipped: a key cannot
    be NULL, and such rows would never match and be added again on every run.
    """
    cols = target.columns
    keyed = rows.select(*cols).dropna(subset=key)
    fresh = keyed.join(target.select(*key), key, "left_anti")
    others = [c for c in cols if c not in key]
    if others:
        first = fresh.groupBy(*key).agg(F.min(F.struct(*others)).alias("_r"))
        fresh = first.select(*key, *[F.col("_r")[c].alias(c) for c in others])
    return target.unionByName(fresh.select(*cols))


def insert_partial_columns(rows: DataFrame, schema) -> DataFrame:
    """Load a subset of a table's columns; the columns not given are NULL.

    ``schema`` is the target ``StructType``; given columns are cast to their
    declared types and the result has the target's column order.
    """
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append a query result to a table, binding columns by name."""
    return target.unionByName(rows.select(*target.columns))
