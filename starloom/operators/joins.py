"""Join helpers: top-1 per key, as-of lookups and joined updates.

Join strategies are left to adaptive execution, which broadcasts a side only
after measuring it at runtime; explicit broadcasts are kept for tables whose
size is bounded by construction (a calendar of a fixed date range) or was counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

BROADCAST_ROWS = 2_000_000      # sent to every task (about 80 MB) instead of shuffling a fact, at most


def broadcast_small(keys: DataFrame) -> DataFrame:
    """``keys``, stored, and marked for broadcast if there are few enough of them.

    Without the mark a join shuffles the other side before the number of keys is known.
    """
    keys = materialize(keys)
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


def join_flag(df: DataFrame, flagged: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with the column ``flag`` of ``flagged`` (one row per non-NULL ``key``), NULL for other rows.

    Few keys are sent to every task.  Of many, a bit set of their hashes is sent, 8 bits
    per key: it clears most rows without a flag, so that only the rest is shuffled.
    """
    flagged = materialize(flagged.select(key, flag))
    count = flagged.count()
    words = count // 8 + 1
    if count <= BROADCAST_ROWS or words > BROADCAST_ROWS:
        return df.join(F.broadcast(flagged) if count <= BROADCAST_ROWS else flagged, key, "left")
    place = F.pmod(F.xxhash64(key), F.lit(words * 64))
    hashed = {"__word": F.shiftright(place, 6), "__bit": (place % 64).cast("int")}
    bits = (flagged.withColumns(hashed).groupBy("__word")
            .agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits")))
    tested = df.withColumns(hashed).join(F.broadcast(bits), "__word", "left")
    found = F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False))
    flag_type = flagged.schema[flag].dataType
    return (tested.where(~found).select(*df.columns, F.lit(None).cast(flag_type).alias(flag))
            .unionByName(tested.where(found).select(*df.columns).join(flagged, key, "left")))


def latest_per_key(log: DataFrame, key: list[str] | str, order_by: list[str]) -> DataFrame:
    """The row with the largest ``order_by`` per key (top-1 window per key).

    Catalyst plans this as a partial per-partition top-1 before the shuffle,
    so each task sends at most one row per key.
    """
    key = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order_by])
    return log.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def join_as_of(df: DataFrame, versions: DataFrame, key: str, at: Column | str,
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach the version of ``key`` in force at ``at`` (inclusive bounds, NULL end open).

    The key stays an equi-condition, so this is a hash or sort-merge join with
    a range filter, never a nested loop.
    """
    at = F.col(at) if isinstance(at, str) else at
    v = versions.alias("__v")
    cond = ((F.col(f"__d.{key}") == F.col(f"__v.{key}"))
            & (F.col(f"__v.{valid_from}") <= at)
            & (F.col(f"__v.{valid_to}").isNull() | (F.col(f"__v.{valid_to}") >= at)))
    return df.alias("__d").join(v, cond, "inner")


def beside_versions(events: DataFrame, versions: DataFrame, key: str, at: str, order: str,
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Each event with the version of ``key`` in force at ``at`` and with the event before it.

    Events and versions are dealt by ``key`` together and sorted once by date; the last
    version seen is carried on to the events after it.  Unlike an equi-join with a range
    filter, no event meets versions other than its own, so the work is linear in both.
    Versions of one key must not overlap.

    Returns the structs ``event``, ``version`` (NULL where none covers the date) and
    ``earlier`` (the event just before in order of ``at``, then ``order``; NULL for the first).
    A version that starts on the day of an event is in force; a NULL key or date has none.
    """
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    version = F.struct(*[F.col(f"`{c}`") for c in versions.columns])
    starts = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
    both = (events.select(F.col(key).alias("k"), F.col(at).alias("at"), F.col(order).alias("place"),
                          event.alias("event"))
            .unionByName(starts.select(F.col(key).alias("k"), F.col(valid_from).alias("at"),
                                       version.alias("version")), allowMissingColumns=True))
    sorted_events = Window.partitionBy("k").orderBy("at", F.col("event").isNotNull(), "place")
    up_to_here = sorted_events.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = sorted_events.rowsBetween(Window.unboundedPreceding, -1)
    found = both.select("event", "at", F.last("version", True).over(up_to_here).alias("version"),
                        F.last("event", True).over(before).alias("earlier")).where(F.col("event").isNotNull())
    covers = F.col(f"version.{valid_to}").isNull() | (F.col(f"version.{valid_to}") >= F.col("at"))
    return found.select("event", F.when(covers & F.col("at").isNotNull(), F.col("version")).alias("version"),
                        "earlier")


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Change matching rows and pass the others through unchanged."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from_join(target: DataFrame, source: DataFrame, on: list[str],
                     assignments: dict[str, str]) -> DataFrame:
    """Set target columns from the matching source row; keep unmatched rows.

    ``source`` must have one row per key (use :func:`latest_per_key` first).
    A match marker, not ``coalesce``, decides, so an update may set NULL.
    The row count never changes.
    """
    src = source.select(*on, *[F.col(s).alias(f"__src_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("__matched"))
    joined = target.join(src, on, "left")
    out = joined.withColumns({t: F.when(F.col("__matched"), F.col(f"__src_{t}")).otherwise(F.col(t))
                              for t in assignments})
    return out.select(*target.columns)
