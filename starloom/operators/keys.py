"""Dense, ordered surrogate keys without a single-partition window.

A global ``row_number`` moves every row to one task.  Instead rows are range
partitioned by the order (a global sort), each row gets its position inside its
partition, and partition offsets come from per-partition counts - a table with
one row per partition.  The sorted result is checkpointed first so the sampled
range bounds, and hence the numbering, cannot change between evaluations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize


def surrogate_keys(df: DataFrame, name: str, order_by: list[Column | str],
                   start: int = 1) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` should be a total order for the numbering to be reproducible.
    Incremental loads pass ``start = max(existing) + 1`` and never renumber.
    """
    ordered = df.orderBy(*order_by)
    tagged = materialize(ordered.select(
        "*", F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__pos")))
    sizes = (tagged.groupBy("__part")
             .agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")))
    # One row per partition: a single-partition window here is bounded by the
    # partition count, not by the data.
    offsets = sizes.select(
        "__part", "__first",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("__before"))
    keyed = tagged.join(F.broadcast(offsets), "__part")
    key = (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__pos") - F.col("__first")
           + F.lit(start)).cast("bigint")
    return keyed.select(key.alias(name), *df.columns)


def next_key(existing: DataFrame, name: str) -> int:
    """First key after the existing maximum (1 for an empty table)."""
    row = existing.agg(F.max(name).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1
