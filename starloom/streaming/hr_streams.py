"""Streaming maintenance of the workforce dimensions (types 1, 2 and 3).

* Sites (type 1): a streaming aggregation keeps, per employee, the latest
  usable update by (updated_at, update_id); late or re-delivered updates
  cannot override a newer one.  Each micro-batch upserts the employee
  dimension's site.
* Salary (type 3): each micro-batch stores the two highest-id adjustments of
  each of its employees; the two highest of those are the employee's.
* Department history (type 2): each micro-batch's change rows are appended to
  an event log, and the history of every employee touched by the batch is
  recomputed from that employee's events, so a change dated before existing
  versions splits or replaces them exactly as a batch load would.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import text_key, trim_spaces
from starloom.plans import hr
from starloom.session import source_job_dir
from starloom.sources.staging import read_staging, stream_staging
from starloom.sources.tables import read_version, write_version
from starloom.streaming.common import batch_path, read_batches, run_until_drained


# -- Type 1: sites ---------------------------------------------------------------------

def latest_site_state(updates: DataFrame, employees: DataFrame) -> DataFrame:
    usable = (updates.join(employees.select("employee_id"), "employee_id", "left_semi")
              .where(F.col("new_site").isNotNull() & (trim_spaces("new_site") != "")))
    return usable.groupBy("employee_id").agg(
        F.max(F.struct("updated_at", "update_id", trim_spaces("new_site").alias("site")))
        .alias("latest"))


def sites_from_latest(employees: DataFrame, latest: DataFrame | None) -> DataFrame:
    staged = employees.select("employee_id", trim_spaces("site").alias("__staged"))
    if latest is None:
        return staged.select("employee_id", F.col("__staged").alias("site"),
                             F.lit(False).alias("site_changed"))
    best = latest.groupBy("employee_id").agg(F.max("latest").alias("latest"))
    j = staged.join(best, "employee_id", "left")
    new = F.col("latest.site")
    changed = new.isNotNull() & ~(text_key(new) == text_key("__staged"))
    return j.select("employee_id", F.coalesce(new, F.col("__staged")).alias("site"),
                    F.coalesce(changed, F.lit(False)).alias("site_changed"))


def run_site_stream(spark: SparkSession, updates: DataFrame, employees: DataFrame, root: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(root, "latest_site", batch_id))
        write_version(sites_from_latest(employees, read_batches(spark, root, "latest_site")),
                      root, "employee_site")

    writer = latest_site_state(updates, employees).writeStream.outputMode("update").foreachBatch(sink)
    run_until_drained(writer, posixpath.join(root, "_checkpoint"))


def site_updates_stream_scd1(spark: SparkSession, staging_dir: str) -> DataFrame:
    root = source_job_dir(spark, "site_updates_stream", staging_dir)
    employees = read_staging(spark, staging_dir, "stg_employees")
    run_site_stream(spark, stream_staging(spark, staging_dir, "site_updates"), employees, root)
    try:
        return read_version(spark, root, "employee_site")
    except FileNotFoundError:
        return sites_from_latest(employees, None)


# -- Type 3: salary ------------------------------------------------------------------------

def last_two_adjustments(history: DataFrame) -> DataFrame:
    """The two highest-id adjustments per employee; one delivered again counts once."""
    latest = Window.partitionBy("employee_id").orderBy(F.col("history_id").desc())
    return (history.select("employee_id", "history_id", "new_salary", "change_date", "adjustment_type")
            .dropDuplicates(["employee_id", "history_id"])
            .withColumn("__rank", F.row_number().over(latest)).where("__rank <= 2").drop("__rank"))


def salaries_from_top_two(employees: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Current and previous salary per employee from the adjustments that micro-batches stored."""
    if stored is None:
        stored = employees.limit(0).selectExpr(
            "employee_id", "0L as history_id", "salary as new_salary", "hire_date as change_date",
            "'' as adjustment_type")
    return hr.salary_corrected(employees, last_two_adjustments(stored))


def run_salary_stream(spark: SparkSession, history: DataFrame, root: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        last_two_adjustments(batch).write.mode("overwrite").parquet(batch_path(root, "top_two", batch_id))

    run_until_drained(history.writeStream.foreachBatch(sink), posixpath.join(root, "_checkpoint"))


def salary_stream_scd3(spark: SparkSession, staging_dir: str) -> DataFrame:
    root = source_job_dir(spark, "salary_stream", staging_dir)
    employees = read_staging(spark, staging_dir, "stg_employees")
    run_salary_stream(spark, stream_staging(spark, staging_dir, "stg_salary_history"), root)
    return salaries_from_top_two(employees, read_batches(spark, root, "top_two"))


# -- Type 2: department history --------------------------------------------------------

def history_for(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Corrected history of the given employees from their logged change rows."""
    return hr.assignments_corrected(employees, events)


def run_department_stream(spark: SparkSession, changes: DataFrame, employees: DataFrame,
                          root: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(root, "change_log", batch_id))
        log = read_batches(spark, root, "change_log").drop("batch_id")
        touched = batch.select("employee_id").distinct()
        emp = employees.join(touched, "employee_id", "left_semi")
        mine = log.join(touched, "employee_id", "left_semi")
        history_for(emp, mine).write.mode("overwrite").parquet(
            batch_path(root, "history", batch_id))

    run_until_drained(changes.writeStream.foreachBatch(sink), posixpath.join(root, "_checkpoint"))


def current_history(spark: SparkSession, employees: DataFrame, root: str) -> DataFrame:
    """Latest recomputed history per employee; untouched employees keep their hire version."""
    stored = read_batches(spark, root, "history")
    seeds = hr.assignments_corrected(employees, employees.limit(0).select(
        "employee_id", F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("new_department"), F.lit(None).cast("date").alias("change_date")))
    if stored is None:
        return seeds
    last = stored.groupBy("employee_id").agg(F.max("batch_id").alias("batch_id"))
    latest = stored.join(last, ["employee_id", "batch_id"]).drop("batch_id")
    return latest.unionByName(seeds.join(last.select("employee_id"), "employee_id", "left_anti"))


def department_changes_stream_scd2(spark: SparkSession, staging_dir: str) -> DataFrame:
    root = source_job_dir(spark, "department_changes_stream", staging_dir)
    employees = read_staging(spark, staging_dir, "stg_employees")
    run_department_stream(spark, stream_staging(spark, staging_dir, "stg_department_changes"),
                          employees, root)
    return current_history(spark, employees, root)
