"""Ranks over a whole table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize


def rows_below(df: DataFrame, column: str, name: str = "below") -> DataFrame:
    """Every distinct value of ``column`` and how many rows of ``df`` have a strictly smaller one.

    Rows are counted per value, values are sorted in range partitions, and counts are
    summed inside each partition and over one total per partition.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n")).orderBy(column)
    placed = materialize(counts.select(column, "__n", F.spark_partition_id().alias("__part")))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("__part").agg(F.sum("__n").alias("__n")).select("__part", F.sum("__n").over(before).alias("__before"))
    inside = Window.partitionBy("__part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("__inside", F.sum("__n").over(inside)).join(F.broadcast(totals), "__part")
    return summed.select(column, (F.coalesce("__before", F.lit(0)) + F.coalesce("__inside", F.lit(0))).alias(name))
