"""Resumable workforce jobs: a month-by-month snapshot backfill and monthly SCD2 batches.

Both record finished steps in a small progress table next to their output,
written only after the step's data is complete, so a restart resumes at the
first unrecorded step and replaces whatever that step had half-written.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import as_date, month_end_of
from starloom.operators.snapshots import snapshot_spans, span_rows
from starloom.plans import hr
from starloom.plans.hr_reports import SNAPSHOT_FIRST_MONTH, SNAPSHOT_LAST_MONTH
from starloom.session import materialize, scratch_dir, source_job_dir
from starloom.sources.staging import read_hr_staging
from starloom.sources.tables import read_if_stored, read_table, write_table

SNAPSHOT_COLUMNS = ["employee_id", "snapshot_date", "department", "division", "valid_from", "salary",
                    "salary_change_pct", "days_in_department", "is_new_hire",
                    "is_department_change", "is_raise"]


def _done(spark: SparkSession, progress: str, col: str) -> set:
    done = read_if_stored(spark, progress)
    return set() if done is None else {r[0] for r in done.select(col).distinct().collect()}


def _record(spark: SparkSession, progress: str, col: str, value) -> None:
    spark.createDataFrame([(value,)], f"{col} date").write.mode("append").parquet(progress)


def month_ends(first_month, last_month) -> list[dt.date]:
    out, d = [], as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    while d <= last:
        out.append(month_end_of(d))
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_rows(spans: DataFrame, month_end: dt.date) -> DataFrame:
    """Snapshot rows of one month end, from the spans that cover it."""
    m = F.lit(month_end)
    return span_rows(spans.where((F.col("first_end") <= m) & (F.col("last_end") >= m)).withColumn("snapshot_date", m))


def backfill_snapshots(spark: SparkSession, staging: dict, root: str, first_month=SNAPSHOT_FIRST_MONTH,
                       last_month=SNAPSHOT_LAST_MONTH, stop_after: int | None = None) -> DataFrame:
    """Write one snapshot partition per month, oldest first, resuming after a stop.

    Each month uses only the staging tables: the spans in which an employee's version and
    salary stay the same are derived once per run, and a month picks those that cover its end.
    """
    table = posixpath.join(root, "fact_monthly_snapshot")
    progress = posixpath.join(root, "_months_done")
    emp = staging["stg_employees"]
    versions = hr.assignments_corrected(emp, staging["stg_department_changes"])
    scratch = scratch_dir(spark, "snapshot-backfill")
    write_table(snapshot_spans(emp, versions, staging["stg_salary_history"], first_month, last_month), scratch, "spans")
    spans = read_table(spark, scratch, "spans")
    done = _done(spark, progress, "month_end")
    months = month_ends(first_month, last_month)
    written = 0
    for m in months:
        if m in done:
            continue
        if stop_after is not None and written >= stop_after:
            break
        rows = month_rows(spans, m).drop("snapshot_date")
        rows.write.mode("overwrite").parquet(posixpath.join(table, f"snapshot_date={m}"))
        _record(spark, progress, "month_end", m)
        written += 1
    stored = read_if_stored(spark, table)
    if stored is None:
        return spark.createDataFrame([], "employee_id long")
    return stored.select(*[F.col(c).cast("date") if c == "snapshot_date" else F.col(c)
                           for c in SNAPSHOT_COLUMNS])


def hr_snapshot_monthly_backfill(spark: SparkSession, staging_dir: str) -> DataFrame:
    root = source_job_dir(spark, "hr_snapshot_backfill", staging_dir)
    return backfill_snapshots(spark, read_hr_staging(spark, staging_dir), root)


# -- Monthly SCD2 batches -------------------------------------------------------------

def apply_department_batch(open_versions: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Apply one batch of dated changes to the open versions (batch rules of the history).

    Open versions take part as events at their start (ordered before any change
    that day), so a change on that day replaces them; earlier closed versions
    are never touched.
    """
    opened = open_versions.select(
        "employee_id", F.col("valid_from").alias("event_date"), "department", "location",
        F.lit(0).alias("__kind"), F.lit(None).cast("bigint").alias("change_id"))
    touched = batch_events.select("employee_id").distinct()
    events = opened.join(touched, "employee_id", "left_semi").unionByName(batch_events)
    return hr.chain_department_events(events)


def incremental_history(spark: SparkSession, staging: dict, root: str, months_per_commit: int = 12,
                        stop_after: int | None = None) -> DataFrame:
    """Apply department changes in monthly batches of change_date, oldest first.

    Consecutive monthly batches compose exactly, so up to ``months_per_commit``
    of them are applied by one Spark job and committed together; every month
    of the commit is then recorded as applied.  Each commit writes one folder
    holding the versions it closed and the new open versions of the employees
    it touched; closed versions are never rewritten, and an employee's open
    version is the one from its latest commit.  Only recorded commits are read:
    one that a stop left unrecorded is written again.
    """
    emp, changes = staging["stg_employees"], staging["stg_department_changes"]
    progress = posixpath.join(root, "_batches_done")
    seed_open = materialize(hr.chain_department_events(hr.department_events(emp, changes.limit(0))))
    events = materialize(hr.department_events(emp, changes).where(F.col("__kind") == 1)
                         .withColumn("batch_month", F.trunc("event_date", "month")))
    # Months that hold changes: one small value per month.
    months = sorted(r[0] for r in events.select("batch_month").distinct().collect())
    done = _done(spark, progress, "batch_month")
    recorded = read_if_stored(spark, progress)
    last = 0 if recorded is None else recorded.agg(F.max("commit")).first()[0]
    pending = [m for m in months if m not in done]
    commits = 0
    for i in range(0, len(pending), months_per_commit):
        if stop_after is not None and commits >= stop_after:
            break
        group = pending[i:i + months_per_commit]
        current = _current_open(seed_open, _history_log(spark, root, last))
        batch = events.where(F.col("batch_month").isin(group)).drop("batch_month")
        last += 1
        apply_department_batch(current, batch).withColumn("commit", F.lit(last)).write.mode("overwrite").parquet(
            _commit_path(root, last))
        spark.createDataFrame([(m, last) for m in group], "batch_month date, commit int").coalesce(1) \
            .write.mode("append").parquet(progress)
        commits += 1
    return stored_history(seed_open, _history_log(spark, root, last))


def _commit_path(root: str, commit: int) -> str:
    return posixpath.join(root, "history_log", f"commit-{commit}")


def _history_log(spark: SparkSession, root: str, last: int) -> DataFrame | None:
    return spark.read.parquet(*[_commit_path(root, i) for i in range(1, last + 1)]) if last else None


def _current_open(seed_open: DataFrame, stored: DataFrame | None) -> DataFrame:
    cols = ["employee_id", "department", "division", "location", "valid_from", "valid_to",
            "is_current"]
    rows = seed_open.select(*cols, F.lit(0).alias("commit"))
    if stored is not None:
        rows = rows.unionByName(stored.where("is_current = 1").select(*cols, "commit"))
    last = rows.groupBy("employee_id").agg(
        F.max_by(F.struct(*cols[1:]), "commit").alias("r"))
    return last.select("employee_id", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def stored_history(seed_open: DataFrame, stored: DataFrame | None) -> DataFrame:
    cols = ["employee_id", "department", "division", "location", "valid_from", "valid_to", "is_current"]
    out = _current_open(seed_open, stored).select(*cols)
    if stored is not None:
        out = stored.where("is_current = 0").select(*cols).unionByName(out)
    return out


def scd2_incremental_batches(spark: SparkSession, staging_dir: str) -> DataFrame:
    root = source_job_dir(spark, "scd2_incremental_batches", staging_dir)
    return incremental_history(spark, read_hr_staging(spark, staging_dir), root)
