"""Dimensional modelling: calendars, sub-dimensions and fact pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import as_date, full_day_name, full_month_name
from starloom.functions.text import text_key
from starloom.operators.keys import next_key, surrogate_keys


def date_dimension(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when start > end.

    Columns: date_sk (yyyymmdd), full_date, year, quarter, month, month_name,
    iso_week (ISO week number beside the calendar year), day_of_week
    (Sunday = 1), day_name, is_weekend.  Generated with ``spark.range``.
    """
    start, end = as_date(start), as_date(end)
    n = max((end - start).days + 1, 0)
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_sk"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.month(d).cast("tinyint").alias("month"),
        full_month_name(d).alias("month_name"),
        F.weekofyear(d).cast("tinyint").alias("iso_week"),
        F.dayofweek(d).cast("tinyint").alias("day_of_week"),
        full_day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).cast("tinyint").alias("is_weekend"),
    )


def distinct_values(df: DataFrame, attr: str, include_null: bool = True) -> DataFrame:
    """Each distinct value of ``attr`` (compared loosely) once, by its smallest spelling in code-point order.

    Works on the distinct spellings, so its cost follows the number of values, not rows.
    """
    spellings = df.select(F.col(attr)).distinct()
    values = (spellings.where(F.col(attr).isNotNull())
              .groupBy(text_key(attr).alias("__k")).agg(F.min(attr).alias(attr))
              .select(attr))
    if include_null:
        has_null = spellings.where(F.col(attr).isNull()).limit(1)
        values = values.unionByName(has_null)
    return values


def extract_subdimension(df: DataFrame, attr: str, key: str, include_null: bool = True) -> DataFrame:
    """Each distinct value of ``attr`` once, with a dense key by spelling, NULL last."""
    return surrogate_keys(distinct_values(df, attr, include_null), key, [F.col(attr).asc_nulls_last()])


def extend_subdimension(stored: DataFrame | None, df: DataFrame, attr: str, key: str, load: int) -> DataFrame:
    """``stored`` with the values of ``df`` that it lacks, numbered after its highest key.

    Stored rows keep their keys and spellings; NULL is one value.  ``first_load`` tells
    which load added a value.
    """
    values, start = distinct_values(df, attr), 1
    if stored is not None:
        known = stored.select(F.col(attr).alias("__known"))
        values = values.join(known, text_key(attr).eqNullSafe(text_key("__known")), "left_anti")
        start = next_key(stored, key)
    added = surrogate_keys(values, key, [F.col(attr).asc_nulls_last()], start).withColumn("first_load", F.lit(load))
    return added if stored is None else stored.unionByName(added)


def normalize_dimension(df: DataFrame, subdim: DataFrame, attr: str, key: str,
                        null_safe: bool = False) -> DataFrame:
    """Replace ``attr`` by the sub-dimension key it matches (loosely).

    With ``null_safe=False`` a NULL attribute finds no match and its row is
    dropped, as an ``=`` join does.
    """
    s = subdim.select(F.col(key), F.col(attr).alias("__sub_attr"))
    if null_safe:
        cond = text_key(df[attr]).eqNullSafe(text_key(s["__sub_attr"]))
    else:
        cond = text_key(df[attr]) == text_key(s["__sub_attr"])
    return df.join(s, cond, "inner").drop(attr, "__sub_attr")


def single_price_per_product(products: DataFrame, key: str = "product_id",
                             price: str = "price", rule: str = "one_row") -> DataFrame:
    """Price lookup with one row per product id.

    ``rule='one_row'``: the price when the id is on exactly one row, else NULL.
    ``rule='one_price'``: the price when exactly one distinct non-NULL price
    exists for the id, else NULL.
    """
    if rule == "one_row":
        agg = products.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.first(price).alias("__p"))
        value = F.when(F.col("__n") == 1, F.col("__p"))
    else:
        agg = products.groupBy(key).agg(F.count_distinct(price).alias("__n"), F.max(price).alias("__p"))
        value = F.when(F.col("__n") == 1, F.col("__p"))
    return agg.where(F.col(key).isNotNull()).select(key, value.alias(price))
