"""Declared schemas of the raw staging tables, and readers that apply them.

Staging tables arrive without constraints: every sales column may be NULL and
rows may repeat.  Reading with a declared schema (instead of inferring one)
fixes the column types the rest of the warehouse relies on: 64-bit ids, exact
decimals for money and timestamps without a time zone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stg_customers": _schema(("customer_id", _L), ("name", _S), ("city", _S), ("age", _I)),
    "stg_products": _schema(("product_id", _L), ("product", _S), ("category", _S),
                            ("price", T.DecimalType(10, 2))),
    "stg_sellers": _schema(("seller_id", _L), ("name", _S), ("department", _S)),
    "stg_transactions": _schema(("sale_id", _L), ("customer_id", _L), ("product_id", _L),
                                ("seller_id", _L), ("quantity", _I), ("sold_at", _TS),
                                ("loaded_at", _TS)),
    "stg_employees": _schema(("employee_id", _L), ("first_name", _S), ("last_name", _S),
                             ("email", _S), ("hire_date", _D), ("department", _S),
                             ("title", _S), ("salary", T.DecimalType(12, 2)), ("site", _S),
                             ("active", T.ByteType())),
    "stg_department_changes": _schema(("change_id", _L), ("employee_id", _L),
                                      ("old_department", _S), ("new_department", _S),
                                      ("change_date", _D), ("reason", _S)),
    "stg_salary_history": _schema(("history_id", _L), ("employee_id", _L),
                                  ("new_salary", T.DecimalType(12, 2)), ("change_date", _D),
                                  ("adjustment_type", _S)),
    "site_updates": _schema(("update_id", _L), ("employee_id", _L), ("new_site", _S),
                            ("updated_at", _TS)),
}

SALES_TABLES = ("stg_customers", "stg_products", "stg_sellers", "stg_transactions")
HR_TABLES = ("stg_employees", "stg_department_changes", "stg_salary_history", "site_updates")


def staging_path(staging_dir: str, name: str) -> str:
    return posixpath.join(staging_dir, f"{name}.parquet")


def read_staging(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    """Read one staging table from ``staging_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(staging_path(staging_dir, name))


def read_sales_staging(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return {n: read_staging(spark, staging_dir, n) for n in SALES_TABLES}


def read_hr_staging(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return {n: read_staging(spark, staging_dir, n) for n in HR_TABLES}


def stream_staging(spark: SparkSession, staging_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a staging table as a stream of newly landed files.

    The landing folder may hold the table as one file or as many files, one per
    landing batch; every file whose name starts with the table name is read.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("basePath", staging_dir))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(staging_dir, f"{name}*.parquet"))


def stage_rows(spark: SparkSession, rows: list, name: str) -> DataFrame:
    """Land literal rows as a typed staging table, keeping NULLs and repeats."""
    return spark.createDataFrame(rows, SCHEMAS[name])
