"""Workforce history by day and by month: all changes in one table, and what moved the payroll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_end_of
from starloom.functions.text import text_equal_null_safe, trim_spaces
from starloom.plans import hr
from starloom.plans.hr_reports import (PERIODIC_SNAPSHOT_MONTHLY_SQL, SCD2_ASSIGNMENT_HISTORY_SQL, SNAPSHOT_FIRST_MONTH,
                                       SNAPSHOT_LAST_MONTH, periodic_snapshot)
from starloom.session import job_dir
from starloom.sources.staging import read_hr_staging
from starloom.sources.tables import read_table, write_table


# -- One history of department, salary and site ------------------------------------------

def _dated(rows: DataFrame, employees: DataFrame, date: Column, value: Column, name: str, order: list) -> DataFrame:
    """The last ``value`` of each employee and day as a struct; what came before the hire counts from that day on."""
    known = rows.join(employees.select("employee_id", "hire_date"), "employee_id")
    return known.groupBy("employee_id", F.greatest(date, "hire_date").alias("day")).agg(
        F.max_by(F.struct(value.alias("value")), F.struct(*order)).alias(name))


def combined_history(employees: DataFrame, changes: DataFrame, salaries: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per employee and longest run of days without a change of department, salary or site.

    The three logs meet as dated values; each day carries on the latest value of every
    attribute, and days on which nothing differs from the row before are dropped.
    """
    versions = hr.assignments_corrected(employees, changes)
    site = trim_spaces("new_site")
    parts = [
        versions.select("employee_id", F.col("valid_from").alias("day"), F.struct("department", "division").alias("department")),
        _dated(salaries, employees, F.col("change_date"), F.col("new_salary"), "salary", ["change_date", "history_id"]),
        _dated(hr.usable_site_updates(employees, updates), employees, F.col("updated_at").cast("date"), site, "site",
               ["updated_at", "update_id"])]
    events = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    days = events.groupBy("employee_id", "day").agg(*[F.max(c).alias(c) for c in ("department", "salary", "site")])
    so_far = Window.partitionBy("employee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    staged = employees.select("employee_id", F.col("salary").alias("__salary"), trim_spaces("site").alias("__site"))
    filled = days.select("employee_id", "day", *[F.last(c, ignorenulls=True).over(so_far).alias(c)
                                                 for c in ("department", "salary", "site")]).join(staged, "employee_id")
    rows = filled.select("employee_id", F.col("day").alias("valid_from"), "department.department", "department.division",
                         F.when(F.col("salary").isNotNull(), F.col("salary.value")).otherwise(F.col("__salary")).alias("salary"),
                         F.coalesce("site.value", "__site").alias("site"))
    by_day = Window.partitionBy("employee_id").orderBy("valid_from")
    before = lambda c: F.lag(c).over(by_day)
    same = (text_equal_null_safe("department", before("department")) & F.col("salary").eqNullSafe(before("salary"))
            & text_equal_null_safe("site", before("site")))
    kept = rows.withColumn("__same", (F.row_number().over(by_day) > 1) & same).where("not __same")
    following = F.lead("valid_from").over(by_day)
    return kept.select("employee_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "department", "division",
                       "salary", "site", following.isNull().cast("tinyint").alias("is_current"))


def employee_combined_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Store the combined history and return it."""
    tables = read_hr_staging(spark, staging_dir)
    root = job_dir(spark, "employee_combined_history")
    write_table(combined_history(tables["stg_employees"], tables["stg_department_changes"], tables["stg_salary_history"],
                                 tables["site_updates"]), root, "employee_history")
    return read_table(spark, root, "employee_history")


# -- Monthly change of the payroll --------------------------------------------------------

BRIDGE = ["opening_payroll", "hires", "transfers_in", "transfers_out", "raises", "cuts", "closing_payroll"]


def payroll_bridge(snapshots: DataFrame, first_month, last_month) -> DataFrame:
    """Per month end and division: payroll before and now, and what hires, transfers, raises and cuts did to it.

    Each monthly row stands beside its employee's row of the month before, and gives at most
    a row for the old and one for the new division.  The last row before a gap is also the
    past of the month that follows it.
    """
    by_month = Window.partitionBy("employee_id").orderBy("snapshot_date")
    row, following = F.struct("division", "salary"), F.last_day(F.add_months("snapshot_date", 1))
    rows = snapshots.select("snapshot_date", row.alias("row"), following.alias("following"),
                            F.lag(F.struct("snapshot_date", "division", "salary")).over(by_month).alias("before"),
                            F.lead("snapshot_date").over(by_month).alias("next"))
    earlier = F.when(F.last_day(F.add_months("before.snapshot_date", 1)) == F.col("snapshot_date"),
                     F.struct("before.division", "before.salary"))
    pair = lambda day, past, now: F.struct(F.col(day).alias("snapshot_date"), past.alias("past"), now.alias("now"))
    gone = F.when(~F.col("next").eqNullSafe(F.col("following")), pair("following", F.col("row"), F.lit(None)))
    both = F.array_compact(F.array(pair("snapshot_date", earlier, F.col("row")), gone))
    pairs = rows.select(F.explode(both).alias("p")).select("p.*").where(
        (F.col("snapshot_date") > F.lit(month_end_of(first_month))) & (F.col("snapshot_date") <= F.lit(month_end_of(last_month))))
    old, new = F.col("past.salary"), F.col("now.salary")
    moved = F.col("past.division") != F.col("now.division")

    def side(division: str, **amounts: Column) -> Column:
        return F.struct(F.col(division).alias("division"), *[
            F.coalesce(amounts.get(name, F.lit(None)), F.lit(0)).cast("decimal(22,2)").alias(name) for name in BRIDGE])

    sides = F.array(
        side("past.division", opening_payroll=old, transfers_out=F.when(moved, old)),
        side("now.division", closing_payroll=new, hires=F.when(F.col("past").isNull(), new), transfers_in=F.when(moved, old),
             raises=F.greatest(new - old, F.lit(0)) * F.col("past").isNotNull().cast("int"),
             cuts=F.greatest(old - new, F.lit(0)) * F.col("past").isNotNull().cast("int")))
    return (pairs.select("snapshot_date", F.explode(sides).alias("s")).select("snapshot_date", "s.*").where("division is not null")
            .groupBy("snapshot_date", "division").agg(*[F.sum(c).cast("decimal(22,2)").alias(c) for c in BRIDGE]))


def payroll_bridge_by_division(spark: SparkSession, staging_dir: str) -> DataFrame:
    rows = periodic_snapshot(spark, read_hr_staging(spark, staging_dir))
    return payroll_bridge(rows, SNAPSHOT_FIRST_MONTH, SNAPSHOT_LAST_MONTH)


# Reference SQL (DuckDB).  The history is worked out for every single day.
EMPLOYEE_COMBINED_HISTORY_SQL = f"""
WITH v AS ({SCD2_ASSIGNMENT_HISTORY_SQL}),
u AS (SELECT employee_id, CAST(updated_at AS DATE) AS d, arg_max(trim(new_site, ' '), (updated_at, update_id)) AS site
      FROM site_updates WHERE trim(new_site, ' ') <> '' GROUP BY ALL),
r AS (SELECT employee_id, change_date AS d, arg_max(new_salary, history_id) AS salary FROM stg_salary_history GROUP BY ALL),
last_day AS (SELECT greatest((SELECT max(d) FROM u), (SELECT max(d) FROM r), (SELECT max(valid_from) FROM v)) AS d),
days AS (SELECT employee_id, e.salary, trim(e.site, ' ') AS site, CAST(unnest(range(hire_date::TIMESTAMP,
         greatest(hire_date, last_day.d)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM stg_employees e, last_day),
f AS (SELECT days.employee_id, day, v.department, v.division, coalesce(r.salary, days.salary) AS salary, coalesce(u.site, days.site) AS site
      FROM days JOIN v ON v.employee_id = days.employee_id AND day BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
      ASOF LEFT JOIN r ON r.employee_id = days.employee_id AND days.day >= r.d
      ASOF LEFT JOIN u ON u.employee_id = days.employee_id AND days.day >= u.d),
k AS (SELECT *, row(lower(strip_accents(rtrim(department, ' '))), salary, lower(strip_accents(rtrim(site, ' ')))) AS state FROM f),
s AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY day) = 1
      OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY day))
SELECT employee_id, day AS valid_from, lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS valid_to, department, division,
       salary, site, CAST(lead(day) OVER (PARTITION BY employee_id ORDER BY day) IS NULL AS TINYINT) AS is_current FROM s"""

PAYROLL_BRIDGE_BY_DIVISION_SQL = f"""
WITH p AS ({PERIODIC_SNAPSHOT_MONTHLY_SQL}),
b AS (SELECT employee_id, last_day(snapshot_date + INTERVAL 1 DAY) AS snapshot_date, division, salary FROM p
      WHERE snapshot_date < DATE '2024-12-31'),
n AS (SELECT snapshot_date, p.division, sum(p.salary) FILTER (b.employee_id IS NULL) AS hires,
             sum(b.salary) FILTER (b.division <> p.division) AS moved_in,
             sum(p.salary - b.salary) FILTER (p.salary > b.salary) AS raises, sum(b.salary - p.salary) FILTER (p.salary < b.salary) AS cuts,
             sum(p.salary) AS closing
      FROM p LEFT JOIN b USING (employee_id, snapshot_date) WHERE snapshot_date > DATE '2018-01-31'
      GROUP BY snapshot_date, p.division),
o AS (SELECT b.snapshot_date, b.division, sum(b.salary) AS opening, sum(b.salary) FILTER (p.division <> b.division) AS moved_out
      FROM b JOIN p ON p.employee_id = b.employee_id AND p.snapshot_date = b.snapshot_date GROUP BY ALL)
SELECT snapshot_date, division, coalesce(o.opening, 0) AS opening_payroll, coalesce(hires, 0) AS hires, coalesce(moved_in, 0) AS transfers_in,
       coalesce(moved_out, 0) AS transfers_out, coalesce(raises, 0) AS raises, coalesce(cuts, 0) AS cuts, coalesce(closing, 0) AS closing_payroll
FROM n FULL JOIN o USING (snapshot_date, division)"""
