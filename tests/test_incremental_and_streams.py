"""Incremental, resumable and streaming jobs must equal their one-shot batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import hr_incremental, hr_reports
from starloom.sources.staging import read_hr_staging, read_staging, stream_staging
from starloom.streaming import hr_streams
from tests.conftest import TABLES, assert_same_rows, duck_rows


def _split_staging(src: str, table: str, order: list[str], parts: int) -> str:
    """Copy the staging folder, landing ``table`` as ``parts`` files in ``order``."""
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        if t != table:
            pq.write_table(pq.read_table(f"{src}/{t}.parquet"), f"{dst}/{t}.parquet")
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by([(c, "ascending") for c in order])
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        path = f"{dst}/{table}_{i:03d}.parquet"
        pq.write_table(rows.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return dst


def test_department_stream_places_late_changes(spark, small_dir):
    folder = _split_staging(small_dir, "stg_department_changes", ["change_id"], 5)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    employees = read_staging(spark, folder, "stg_employees")
    stream = stream_staging(spark, folder, "stg_department_changes", max_files_per_trigger=1)
    hr_streams.run_department_stream(spark, stream, employees, root)
    got = hr_streams.current_history(spark, employees, root)
    assert_same_rows(got.collect(), duck_rows(small_dir, hr_reports.SCD2_ASSIGNMENT_HISTORY_SQL))


def test_salary_stream_keeps_top_two(spark, small_dir):
    folder = _split_staging(small_dir, "stg_salary_history", ["history_id"], 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    employees = read_staging(spark, folder, "stg_employees")
    stream = stream_staging(spark, folder, "stg_salary_history", max_files_per_trigger=1)
    hr_streams.run_salary_stream(spark, stream, root)
    got = hr_streams.salaries_from_top_two(
        employees, hr_streams.read_batches(spark, root, "top_two"))
    assert_same_rows(got.collect(), duck_rows(small_dir, hr_reports.SCD3_SALARY_PREVIOUS_SQL))


def test_site_stream_ignores_older_updates(spark, small_dir):
    # Land newest updates first so older ones arrive later and must not win.
    folder = _split_staging(small_dir, "site_updates", ["update_id"], 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    employees = read_staging(spark, folder, "stg_employees")
    stream = stream_staging(spark, folder, "site_updates", max_files_per_trigger=1)
    hr_streams.run_site_stream(spark, stream, employees, root)
    got = hr_streams.read_version(spark, root, "employee_site")
    assert_same_rows(got.collect(), duck_rows(small_dir, hr_reports.SCD1_SITE_OVERWRITE_SQL))


def test_incremental_batches_resume_and_compose(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = read_hr_staging(spark, small_dir)
    hr_incremental.incremental_history(spark, staging, root, months_per_commit=1, stop_after=3)
    # A commit that was written but never recorded must not count.
    stored = spark.read.parquet(f"{root}/history_log/commit-3")
    stored.withColumns({"is_current": F.lit(0), "commit": F.lit(4)}).write.parquet(f"{root}/history_log/commit-4")
    got = hr_incremental.incremental_history(spark, staging, root, months_per_commit=40)
    assert_same_rows(got.collect(), duck_rows(small_dir, hr_reports.SCD2_ASSIGNMENT_HISTORY_SQL))


MONTHLY_SNAPSHOT_BRUTE_SQL = hr_reports.monthly_snapshot_sql("2023-01-01", "2024-07-01")


def test_monthly_snapshot_matches_brute_force(spark, small_dir):
    rows = hr_reports.periodic_snapshot(spark, read_hr_staging(spark, small_dir),
                                        "2023-01-01", "2024-06-01")
    assert_same_rows(rows.collect(), duck_rows(small_dir, MONTHLY_SNAPSHOT_BRUTE_SQL))


def test_backfill_resumes_to_the_same_snapshot(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = read_hr_staging(spark, small_dir)
    hr_incremental.backfill_snapshots(spark, staging, root, "2023-01-01", "2023-06-01", stop_after=2)
    got = hr_incremental.backfill_snapshots(spark, staging, root, "2023-01-01", "2023-06-01")
    want = hr_reports.periodic_snapshot(spark, staging, "2023-01-01", "2023-06-01")
    assert_same_rows(got.collect(), want.collect())


def test_backfill_replaces_a_half_written_month(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = read_hr_staging(spark, small_dir)
    hr_incremental.backfill_snapshots(spark, staging, root, "2023-01-01", "2023-04-01", stop_after=2)
    # A stop in the middle of the third month leaves rows without a progress record.
    partial = hr_reports.periodic_snapshot(spark, staging, "2023-03-01", "2023-03-01").limit(3)
    partial.drop("snapshot_date").withColumn("salary", F.lit(None).cast("decimal(12,2)")) \
        .write.mode("overwrite").parquet(os.path.join(root, "fact_monthly_snapshot", "snapshot_date=2023-03-31"))
    got = hr_incremental.backfill_snapshots(spark, staging, root, "2023-01-01", "2023-04-01")
    want = hr_reports.periodic_snapshot(spark, staging, "2023-01-01", "2023-04-01")
    assert_same_rows(got.collect(), want.collect())
