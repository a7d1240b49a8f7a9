"""The stored monthly workforce history, restated as late log entries arrive.

Every month is written once, from what the logs held at its end.  An entry that comes
later but takes effect earlier changes months already stored.  Only the partitions of
those months are written again; a new record then names them together with the untouched
ones, so readers never see a month half restated.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import text_equal
from starloom.operators.joins import BROADCAST_ROWS, broadcast_small
from starloom.operators.snapshots import entry_dates, late_months, monthly_snapshot, snapshot_as_known
from starloom.plans import hr
from starloom.plans.hr_reports import SNAPSHOT_FIRST_MONTH, SNAPSHOT_LAST_MONTH
from starloom.session import job_dir, materialize
from starloom.sources.models import StoredModel, new_part, open_model, publish
from starloom.sources.staging import read_hr_staging

HISTORY = "fact_monthly_snapshot"
RESTATED = "restated_rows"
PAIR = ["employee_id", "snapshot_date"]
MONTHS_AT_ONCE = 8          # small jobs, each writing one month


def write_months(rows: DataFrame, root: str) -> list[str]:
    """Write monthly rows with a folder per month; returns the folders."""
    part = posixpath.join(new_part("months"), HISTORY)
    path, parts = posixpath.join(root, part), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.withColumn("month", F.date_format("snapshot_date", "yyyy-MM"))
     .repartitionByRange(parts, "snapshot_date", "employee_id").write.partitionBy("month").parquet(path))
    months = rows.sparkSession.read.parquet(path).select("month").distinct().collect()      # one value per month
    return [posixpath.join(part, f"month={row.month}") for row in months]


def write_first_history(staging: dict[str, DataFrame], late: DataFrame, root: str, first_month=SNAPSHOT_FIRST_MONTH,
                        last_month=SNAPSHOT_LAST_MONTH) -> StoredModel:
    """Write every month as its end saw it; ``late`` are the (employee_id, snapshot_date) that later entries touch.

    All other rows equal those of the full logs, so only ``late`` ones are worked out by what was known.
    """
    employees, changes, history = (staging[t] for t in ("stg_employees", "stg_department_changes", "stg_salary_history"))
    known = snapshot_as_known(late, employees, entry_dates(changes, "employee_id", "change_id"),
                              entry_dates(history, "employee_id", "history_id"), first_month, hr.assignments_corrected)
    full = monthly_snapshot(employees, hr.assignments_corrected(employees, changes), history, first_month, last_month)
    spark = employees.sparkSession
    return publish(spark, root, {HISTORY: write_months(full.join(late, PAIR, "left_anti").unionByName(known), root)})


def rows_near(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored rows of the employees in ``rows``, from the first to the last month that each has there.

    No other row can match one of ``rows``, so the rest of the history needs no shuffle.
    """
    times = rows.groupBy("employee_id").agg(F.min("snapshot_date").alias("__from"), F.max("snapshot_date").alias("__to"))
    near = history.join(broadcast_small(times), "employee_id").where("snapshot_date between __from and __to")
    return near.select(*history.columns)


def restate_months(stored: StoredModel, rows: DataFrame) -> StoredModel:
    """Replace those stored rows that differ from ``rows``, writing only the months they lie in.

    The replaced rows are published as a table of their own, each as the structs
    ``first`` and ``final``.
    """
    history, rows = stored.table(HISTORY), materialize(rows)
    values = [c for c in history.columns if c not in PAIR]
    both = (rows_near(history, rows).select(*PAIR, F.struct(*values).alias("first"))
            .join(rows.select(*PAIR, F.struct(*values).alias("final")), PAIR))
    report = posixpath.join(new_part("restated"), RESTATED)
    both.where(~F.col("first").eqNullSafe(F.col("final"))).write.parquet(posixpath.join(stored.root, report))
    changed = stored.spark.read.parquet(posixpath.join(stored.root, report))
    counts = {f"month={month}": (end, n) for month, end, n in changed.groupBy(
        F.date_format("snapshot_date", "yyyy-MM"), "snapshot_date").count().collect()}      # one row per month
    touched: dict[str, list[str]] = {}
    for part in stored.parts[HISTORY]:
        if posixpath.basename(part) in counts:
            touched.setdefault(posixpath.basename(part), []).append(part)
    folder = posixpath.join(new_part("months"), HISTORY)

    def restate(month: str) -> str:
        end, n = counts[month]
        new = changed.where(F.col("snapshot_date") == F.lit(end)).select(*PAIR, "final.*")
        replaced = F.broadcast(new.select(*PAIR)) if n <= BROADCAST_ROWS else new.select(*PAIR)
        old = stored.spark.read.parquet(*[posixpath.join(stored.root, part) for part in touched[month]])
        part = posixpath.join(folder, month)
        old.join(replaced, PAIR, "left_anti").unionByName(new).write.parquet(posixpath.join(stored.root, part))
        return part

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        written = list(pool.map(restate, sorted(touched)))
    parts = [part for part in stored.parts[HISTORY] if posixpath.basename(part) not in touched] + written
    return publish(stored.spark, stored.root, {HISTORY: parts, RESTATED: [report]})


def restated_values(stored: StoredModel) -> DataFrame:
    """Employees and months whose department or salary was restated, with the first and the final values."""
    rows = stored.table(RESTATED)
    differ = ~text_equal("first.department", "final.department") | (F.col("first.salary") != F.col("final.salary"))
    return rows.where(differ).select(
        *PAIR, F.col("first.department").alias("first_department"), F.col("final.department").alias("department"),
        F.col("first.salary").alias("first_salary"), F.col("final.salary").alias("salary"))


def keep_history(staging: dict[str, DataFrame], root: str, first_month=SNAPSHOT_FIRST_MONTH,
                 last_month=SNAPSHOT_LAST_MONTH) -> StoredModel:
    """Write the history as it was first known, then restate it from the entries that came late."""
    employees, changes, history = (staging[t] for t in ("stg_employees", "stg_department_changes", "stg_salary_history"))
    late = [late_months(entry_dates(log, "employee_id", order), first_month, last_month)
            for log, order in ((changes, "change_id"), (history, "history_id"))]
    late = materialize(late[0].unionByName(late[1]).distinct())
    write_first_history(staging, late, root, first_month, last_month)
    # Only employees with late entries are worked out again.
    some = [t.join(late.select("employee_id").distinct(), "employee_id", "left_semi") for t in (employees, changes, history)]
    final = monthly_snapshot(some[0], hr.assignments_corrected(some[0], some[1]), some[2], first_month, last_month)
    return restate_months(open_model(employees.sparkSession, root), final.join(late, PAIR, "left_semi"))


def hr_history_late_entries(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Keep the monthly history over late log entries and list the values restated."""
    return restated_values(keep_history(read_hr_staging(spark, staging_dir), job_dir(spark, "hr_history_late_entries")))


# Reference SQL (DuckDB): every month worked out twice, from the logs at its end and from the full logs.
HR_HISTORY_LATE_ENTRIES_SQL = """
WITH months AS (SELECT last_day(m::DATE) AS snapshot_date FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2024-12-02', INTERVAL 1 MONTH) r(m)),
pairs AS (SELECT employee_id, hire_date, department, salary, snapshot_date FROM stg_employees JOIN months ON hire_date <= snapshot_date),
moves AS (SELECT *, max(change_date) OVER (PARTITION BY employee_id ORDER BY change_id ROWS UNBOUNDED PRECEDING) AS entered_on
          FROM stg_department_changes),
raises AS (SELECT *, max(change_date) OVER (PARTITION BY employee_id ORDER BY history_id ROWS UNBOUNDED PRECEDING) AS entered_on
           FROM stg_salary_history),
events AS (
  SELECT known, employee_id, snapshot_date, hire_date AS day, 0 AS id, department FROM pairs, (VALUES ('first'), ('final')) k(known)
  UNION ALL
  SELECT known, p.employee_id, snapshot_date, change_date, change_id, new_department
  FROM pairs p JOIN moves m ON m.employee_id = p.employee_id AND change_date BETWEEN hire_date AND snapshot_date,
       (VALUES ('first'), ('final')) k(known)
  WHERE known = 'final' OR entered_on <= snapshot_date),
last_of_day AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY known, employee_id, snapshot_date, day ORDER BY id DESC) = 1),
versions AS (SELECT * FROM last_of_day QUALIFY lower(strip_accents(rtrim(department, ' '))) IS DISTINCT FROM
             lag(lower(strip_accents(rtrim(department, ' ')))) OVER (PARTITION BY known, employee_id, snapshot_date ORDER BY day)),
dept AS (SELECT known, employee_id, snapshot_date, arg_max(department, day) AS department FROM versions GROUP BY ALL),
pay AS (SELECT employee_id, snapshot_date,
               arg_max(new_salary, (change_date, history_id)) AS final,
               arg_max(new_salary, (change_date, history_id)) FILTER (entered_on <= snapshot_date) AS first
        FROM pairs JOIN raises USING (employee_id) WHERE change_date <= snapshot_date GROUP BY ALL)
SELECT p.employee_id, p.snapshot_date, a.department AS first_department, b.department,
       coalesce(pay.first, p.salary) AS first_salary, coalesce(pay.final, p.salary) AS salary
FROM pairs p
JOIN dept a ON a.known = 'first' AND a.employee_id = p.employee_id AND a.snapshot_date = p.snapshot_date
JOIN dept b ON b.known = 'final' AND b.employee_id = p.employee_id AND b.snapshot_date = p.snapshot_date
LEFT JOIN pay ON pay.employee_id = p.employee_id AND pay.snapshot_date = p.snapshot_date
WHERE lower(strip_accents(rtrim(a.department, ' '))) <> lower(strip_accents(rtrim(b.department, ' ')))
   OR coalesce(pay.first, p.salary) <> coalesce(pay.final, p.salary)"""
