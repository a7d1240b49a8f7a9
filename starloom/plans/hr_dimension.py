"""The stored employee dimension, kept over successive loads.

Each load merges what staging shows up to its time with the dimension as stored:
unseen employees get surrogate keys after the highest one, known employees keep
theirs, and only rows whose values changed get a new update time.  A load is
published as one record together with its time, so a stopped load leaves the earlier
dimension as it was, and one that was done before is not done again.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import trim_spaces
from starloom.operators.constraints import TableSpec
from starloom.operators.keys import next_key, surrogate_keys
from starloom.operators.updates import update_rows, with_generated
from starloom.plans import hr
from starloom.session import source_job_dir
from starloom.sources.models import latest_load, new_part, publish
from starloom.sources.staging import read_hr_staging

YEARLY_LOADS = [dt.datetime(year, 1, 1) for year in range(2019, 2026)]

DIMENSION_COLUMNS = ["employee_sk", "employee_id", "first_name", "last_name", "full_name", "email", "hire_date",
                     "title", "site", "salary", "previous_salary", "last_adjustment_date",
                     "last_adjustment_type", "active", "created_at", "updated_at"]


def merge_dimension(stored: DataFrame | None, incoming: DataFrame, key: str, surrogate: str,
                    at: dt.datetime) -> DataFrame:
    """``stored`` brought up to date with ``incoming``, one row per ``key`` each.

    Members only stored stay as they are.  Values are compared exactly, NULL equal to
    NULL; merging the same rows again changes neither keys nor stamps.
    """
    stamp = F.lit(at).cast("timestamp_ntz")
    stamps = {"created_at": stamp, "updated_at": stamp}
    if stored is None:
        return surrogate_keys(incoming, surrogate, [key]).withColumns(stamps)
    unseen = incoming.join(stored.select(key), key, "left_anti")
    added = surrogate_keys(unseen, surrogate, [key], start=next_key(stored, surrogate)).withColumns(stamps)
    values = [c for c in incoming.columns if c != key]
    joined = (stored.select(surrogate, key, "created_at", "updated_at", F.struct(*values).alias("__before"))
              .join(incoming.select(key, F.struct(*values).alias("__now")), key, "left"))
    changed = F.col("__now").isNotNull() & ~F.col("__now").eqNullSafe(F.col("__before"))
    kept = joined.select(
        surrogate, key, *[F.coalesce("__now", "__before")[c].alias(c) for c in values], "created_at",
        F.when(changed, stamp).otherwise(F.col("updated_at")).alias("updated_at"))
    return kept.unionByName(added)


def visible_before(staging: dict[str, DataFrame], at: dt.datetime) -> dict[str, DataFrame]:
    """Employees, salary adjustments and site updates dated before ``at``."""
    dates = {"stg_employees": "hire_date", "stg_salary_history": "change_date", "site_updates": "updated_at"}
    return {name: staging[name].where(F.col(column).cast("timestamp_ntz") < F.lit(at).cast("timestamp_ntz"))
            for name, column in dates.items()}


def refresh_employees(spark: SparkSession, staging: dict[str, DataFrame], root: str, at: dt.datetime) -> DataFrame:
    """Bring the dimension stored under ``root`` up to ``at``; an earlier load is not repeated."""
    stored = latest_load(spark, root)
    if stored is not None and stored.loaded_for > at:
        return stored.table("dim_employee")
    seen = visible_before(staging, at)
    employees = seen["stg_employees"]
    incoming = hr.employee_dimension(employees, seen["site_updates"],
                                     hr.salary_as_written(employees, seen["stg_salary_history"]))
    merged = merge_dimension(stored and stored.table("dim_employee"), incoming, "employee_id", "employee_sk", at)
    part = posixpath.join(new_part(), "dim_employee")
    merged.select(*DIMENSION_COLUMNS).write.parquet(posixpath.join(root, part))
    return publish(spark, root, {"dim_employee": [part]}, loaded_for=at).table("dim_employee")


def employee_dimension_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Run the yearly loads that are still due and return the stored dimension."""
    root = source_job_dir(spark, "employee_dimension", staging_dir)
    staging = read_hr_staging(spark, staging_dir)
    for at in YEARLY_LOADS:
        stored = refresh_employees(spark, staging, root, at)
    return stored


# Reference SQL (DuckDB): every load computed on its own, then stamps from the
# loads whose values differ from the load before.
EMPLOYEE_DIMENSION_REFRESH_SQL = """
WITH loads AS (SELECT unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2025-01-02', INTERVAL 1 YEAR)) AS due),
seen AS (SELECT l.due, e.* FROM loads l JOIN stg_employees e ON e.hire_date < l.due),
sal AS (SELECT l.due, h.* FROM loads l JOIN stg_salary_history h ON h.change_date < l.due
        QUALIFY row_number() OVER (PARTITION BY l.due, h.employee_id ORDER BY h.history_id DESC) = 1),
site AS (SELECT l.due, u.employee_id, trim(u.new_site, ' ') AS site FROM loads l JOIN site_updates u ON u.updated_at < l.due
         WHERE trim(u.new_site, ' ') <> ''
         QUALIFY row_number() OVER (PARTITION BY l.due, u.employee_id ORDER BY u.updated_at DESC, u.update_id DESC) = 1),
v AS (SELECT s.due, s.employee_id, trim(s.first_name, ' ') AS first_name, trim(s.last_name, ' ') AS last_name,
             trim(s.first_name, ' ') || ' ' || trim(s.last_name, ' ') AS full_name,
             lower(trim(s.email, ' ')) AS email, s.hire_date, trim(s.title, ' ') AS title,
             coalesce(site.site, trim(s.site, ' ')) AS site, coalesce(sal.new_salary, s.salary) AS salary,
             CASE WHEN sal.employee_id IS NOT NULL THEN s.salary END AS previous_salary,
             sal.change_date AS last_adjustment_date, sal.adjustment_type AS last_adjustment_type, s.active
      FROM seen s LEFT JOIN sal ON sal.due = s.due AND sal.employee_id = s.employee_id
      LEFT JOIN site ON site.due = s.due AND site.employee_id = s.employee_id),
c AS (SELECT *, lag(row(site, salary, previous_salary, last_adjustment_date, last_adjustment_type))
                  OVER (PARTITION BY employee_id ORDER BY due) IS DISTINCT FROM
                row(site, salary, previous_salary, last_adjustment_date, last_adjustment_type) AS changed FROM v),
t AS (SELECT employee_id, min(due) AS created_at, max(due) FILTER (changed) AS updated_at FROM c GROUP BY employee_id)
SELECT row_number() OVER (ORDER BY t.created_at, t.employee_id) AS employee_sk, v.* EXCLUDE (due), t.created_at, t.updated_at
FROM v JOIN t ON t.employee_id = v.employee_id WHERE v.due = TIMESTAMP '2025-01-01'"""


# -- Corrections of names --------------------------------------------------------------

EMPLOYEE_NAMES = TableSpec("dim_employee_names", key=["employee_id"], generated={"full_name": hr.full_name})
NAMES_LOADED_AT = dt.datetime(2024, 1, 1)
NAMES_CORRECTED_AT = dt.datetime(2025, 1, 1)


def store_names(spark: SparkSession, employees: DataFrame, root: str, at: dt.datetime) -> DataFrame:
    """Store the names of all employees as of ``at``, unless a load is there already."""
    if latest_load(spark, root) is None:
        stamp = F.lit(at).cast("timestamp_ntz")
        names = with_generated(hr.normalize_employees(employees).select("employee_id", "first_name", "last_name"), EMPLOYEE_NAMES)
        _publish_names(names.withColumns({"created_at": stamp, "updated_at": stamp}), root, at)
    return latest_load(spark, root).table(EMPLOYEE_NAMES.name)


def correct_names(spark: SparkSession, corrections: DataFrame, root: str, at: dt.datetime) -> DataFrame:
    """Apply corrected name parts (employee_id and the parts) to the stored names."""
    stored = latest_load(spark, root).table(EMPLOYEE_NAMES.name)
    return _publish_names(update_rows(stored, corrections, EMPLOYEE_NAMES, at), root, at)


def _publish_names(names: DataFrame, root: str, at: dt.datetime) -> DataFrame:
    part = posixpath.join(new_part(), EMPLOYEE_NAMES.name)
    names.write.parquet(posixpath.join(root, part))
    return publish(names.sparkSession, root, {EMPLOYEE_NAMES.name: [part]}, loaded_for=at).table(EMPLOYEE_NAMES.name)


def first_surnames(stored: DataFrame) -> DataFrame:
    """Corrections that keep only the part of a double surname before the hyphen."""
    first = trim_spaces(F.substring_index("last_name", "-", 1))
    return stored.select("employee_id", F.when(first == "", F.col("last_name")).otherwise(first).alias("last_name"))


def employee_name_corrections(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Store the employees' names, then shorten double surnames to their first part."""
    root = source_job_dir(spark, "employee_names", staging_dir)
    stored = store_names(spark, read_hr_staging(spark, staging_dir)["stg_employees"], root, NAMES_LOADED_AT)
    return correct_names(spark, first_surnames(stored), root, NAMES_CORRECTED_AT)


EMPLOYEE_NAME_CORRECTIONS_SQL = """
WITH e AS (SELECT employee_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS old_name FROM stg_employees),
n AS (SELECT *, CASE WHEN trim(split_part(old_name, '-', 1), ' ') = '' THEN old_name
                     ELSE trim(split_part(old_name, '-', 1), ' ') END AS last_name FROM e)
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       TIMESTAMP '2024-01-01' AS created_at,
       CASE WHEN last_name IS DISTINCT FROM old_name THEN TIMESTAMP '2025-01-01' ELSE TIMESTAMP '2024-01-01' END AS updated_at
FROM n"""
