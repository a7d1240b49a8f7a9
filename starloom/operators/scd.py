"""Slowly changing dimension operators (types 1, 2 and 3).

All per-key work runs in windows partitioned by the entity key, so each task
sees whole entities and no step collects an entity's history to the driver.
Per-entity histories are small; the number of entities is what grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END
from starloom.functions.text import text_key


def latest_value(updates: DataFrame, key: str, value: Column, order: list[str],
                 out: str = "value") -> DataFrame:
    """Type 1: one row per key with the value of its latest update by ``order``.

    ``max_by`` is a plain aggregate, so each task pre-reduces its rows per key
    before the shuffle.
    """
    return updates.groupBy(key).agg(F.max_by(value, F.struct(*order)).alias(out))


def scd2_versions_from_events(events: DataFrame, key: str, date: str, order: list[Column],
                              value: str, extra: list[str] = ()) -> DataFrame:
    """Type 2 history from dated events: each event closes the version before it.

    ``events`` holds ``key, date, value`` plus ordering columns.  Per key and
    date only the last event (by ``order``) counts; an event whose value equals
    (loosely) the value in force before it starts no version.  Each remaining
    event starts a version ``[valid_from, next valid_from - 1]``; the last one
    is open (``valid_to`` NULL) and current.
    """
    w = Window.partitionBy(key).orderBy(F.col(date), *order)
    last_of_day = events.withColumn("__next_date", F.lead(date).over(w)).where(
        F.col("__next_date").isNull() | (F.col("__next_date") != F.col(date)))
    w2 = Window.partitionBy(key).orderBy(date)
    changed = last_of_day.withColumn("__prev", F.lag(value).over(w2)).where(
        F.col("__prev").isNull() | ~text_key(F.col(value)).eqNullSafe(text_key(F.col("__prev"))))
    w3 = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(date).over(w3)
    return changed.select(
        key, value, *extra, F.col(date).alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        F.when(nxt.isNull(), 1).otherwise(0).cast("tinyint").alias("is_current"))


def top_two(log: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """Type 3 helper: per key, the latest and the second-latest row by ``order``.

    Returns ``key``, ``latest`` and ``previous`` structs of ``cols`` (previous is
    NULL with one row).  The rank filter runs as a per-partition group limit
    before the shuffle, so at most two rows per key and task are moved.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    row = F.struct(*cols)
    grouped = ranked.groupBy(key).agg(
        F.min_by(row, "__rn").alias("latest"), F.max_by(row, "__rn").alias("__last"),
        F.count(F.lit(1)).alias("steps"))
    return grouped.select(key, "latest", F.when(F.col("steps") == 2, F.col("__last")).alias("previous"),
                          "steps")


def integrity_issues(versions: DataFrame, key: str, valid_from: str = "valid_from",
                     valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Per key: current versions, overlapping version pairs and gaps.

    Overlaps are counted with a sweep over start and end events instead of a
    self-join: a version overlaps every earlier-starting version that has not
    ended before it starts.  Gaps compare each version with the one before it
    in start order.  Open versions end on 9999-12-31.
    """
    v = versions.select(key, valid_from, F.coalesce(valid_to, F.lit(OPEN_END)).alias("__end"),
                        current)
    order = Window.partitionBy(key).orderBy(valid_from, "__end")
    v = v.withColumn("__prev_end", F.lag("__end").over(order))
    # Sweep: at equal dates a start sorts before an end, since a version that
    # ends on the day another starts still overlaps it.
    # A version that ends before it starts covers no day and is left out.
    spans = v.where(F.col(valid_from) <= F.col("__end")).withColumn("__rank", F.row_number().over(order))
    starts = spans.select(key, F.col(valid_from).alias("__t"), F.lit(0).alias("__kind"), "__rank")
    ends = spans.select(key, F.col("__end").alias("__t"), F.lit(1).alias("__kind"),
                    F.lit(None).cast("int").alias("__rank"))
    sweep = Window.partitionBy(key).orderBy("__t", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = starts.unionByName(ends).withColumn("__ended_before", F.sum("__kind").over(sweep))
    per_start = events.where(F.col("__kind") == 0).select(
        key, (F.col("__rank") - 1 - F.col("__ended_before")).alias("__overlaps"))
    overlaps = per_start.groupBy(key).agg(F.sum("__overlaps").alias("overlaps"))
    summary = v.groupBy(key).agg(
        F.sum(F.when(F.col(current) == 1, 1).otherwise(0)).cast("bigint").alias("current_versions"),
        F.sum(F.when(F.col(valid_from) > F.date_add("__prev_end", 1), 1).otherwise(0))
        .cast("bigint").alias("gaps"))
    out = summary.join(overlaps, key, "left").select(
        key, "current_versions", F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"), "gaps")
    return out.where((F.col("current_versions") != 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0))


def audit_timestamps(before: DataFrame, after: DataFrame, key: str, compared: list[str],
                     first_load, second_load) -> DataFrame:
    """Stamp creation at the first load; restamp rows whose compared values changed.

    NULL equals NULL when comparing.
    """
    b = before.select(key, *[F.col(c).alias(f"__b_{c}") for c in compared])
    j = after.select(key, *compared).join(b, key, "left")
    same = None
    for c in compared:
        eq = F.col(c).eqNullSafe(F.col(f"__b_{c}"))
        same = eq if same is None else same & eq
    first = F.lit(first_load).cast("timestamp_ntz")
    second = F.lit(second_load).cast("timestamp_ntz")
    return j.select(key, first.alias("created_at"),
                    F.when(same, first).otherwise(second).alias("updated_at"))
