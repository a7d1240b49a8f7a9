"""Updates of stored rows that keep generated columns and update times in step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.constraints import TableSpec


def with_generated(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with the generated columns of ``spec`` computed from the others."""
    return rows.withColumns({name: value() for name, value in spec.generated.items()})


def update_rows(stored: DataFrame, changes: DataFrame, spec: TableSpec, at: dt.datetime,
                stamp: str = "updated_at") -> DataFrame:
    """``stored`` with the columns of ``changes`` replaced where the keys match.

    ``changes`` has at most one row per key; a NULL in it is a value like any other.
    Generated columns are computed anew, and only rows in which a value changed
    (compared exactly) get ``at`` as their update time, so the same changes applied
    again alter nothing.
    """
    given = [c for c in changes.columns if c not in spec.key]
    joined = stored.join(changes.select(*spec.key, F.struct(*given).alias("__new")), spec.key, "left")
    changed = F.col("__new").isNotNull() & ~F.col("__new").eqNullSafe(F.struct(*given))
    updated = joined.withColumn("__changed", changed).withColumns(
        {c: F.when(F.col("__changed"), F.col("__new")[c]).otherwise(F.col(c)) for c in given}
        | {stamp: F.when(F.col("__changed"), F.lit(at).cast("timestamp_ntz")).otherwise(F.col(stamp))})
    return with_generated(updated, spec).select(*stored.columns)
