"""Workforce reports and jobs over a folder of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END, as_date, days_between, full_month_name
from starloom.functions.money import percent_change, percent_label, rounded_mean
from starloom.functions.text import text_key, with_shown_spelling
from starloom.operators.joins import beside_versions, latest_per_key
from starloom.operators.modelling import date_dimension
from starloom.operators.scd import audit_timestamps, integrity_issues
from starloom.operators.snapshots import monthly_snapshot
from starloom.plans import hr
from starloom.session import job_dir
from starloom.sources.staging import read_hr_staging
from starloom.sources.tables import write_table

# Months covered by the monthly workforce history.
SNAPSHOT_FIRST_MONTH = "2018-01-01"
SNAPSHOT_LAST_MONTH = "2024-12-01"
DEFAULT_AS_OF_DATE = "2023-06-30"


def _staging(spark, staging_dir):
    return read_hr_staging(spark, staging_dir)


# -- Building blocks exposed as jobs -----------------------------------------------

def employee_text_normalize(spark: SparkSession, staging_dir: str) -> DataFrame:
    return hr.normalize_employees(_staging(spark, staging_dir)["stg_employees"])


def department_division_map(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.department_spellings(s["stg_employees"], s["stg_department_changes"]).select(
        "department", hr.division_of("department").alias("division"))


def scd2_assignment_as_written(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.assignments_as_written(s["stg_employees"], s["stg_department_changes"],
                                     with_keys=True)


def scd2_assignment_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.assignments_corrected(s["stg_employees"], s["stg_department_changes"])


def scd3_salary_as_written(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.salary_as_written(s["stg_employees"], s["stg_salary_history"])


def scd3_salary_previous(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.salary_corrected(s["stg_employees"], s["stg_salary_history"])


def scd1_site_overwrite(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    return hr.site_overwrite(s["stg_employees"], s["site_updates"])


def latest_salary_per_employee(spark: SparkSession, staging_dir: str) -> DataFrame:
    log = _staging(spark, staging_dir)["stg_salary_history"]
    return latest_per_key(log, "employee_id", ["history_id"]).select(
        "employee_id", "history_id", "new_salary", "change_date", "adjustment_type")


def salary_id_date_disagreement(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Employees whose highest-id salary row is not their most recent by date."""
    log = _staging(spark, staging_dir)["stg_salary_history"]
    per = log.groupBy("employee_id").agg(
        F.max("history_id").alias("highest_id"),
        F.max_by("change_date", "history_id").alias("highest_id_date"),
        F.max("change_date").alias("latest_date"))
    return per.where(F.col("latest_date") > F.col("highest_id_date"))


def check_employee_email_unique(spark: SparkSession, staging_dir: str) -> DataFrame:
    return hr.employee_email_conflicts(_staging(spark, staging_dir)["stg_employees"])


def scd2_integrity_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    versions = hr.assignments_as_written(s["stg_employees"], s["stg_department_changes"])
    return integrity_issues(versions, "employee_id")


# -- Whole jobs ---------------------------------------------------------------------

def hr_warehouse_load(spark: SparkSession, staging_dir: str, as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    return hr.load_hr_warehouse(spark, _staging(spark, staging_dir), job_dir(spark, "hr_warehouse"),
                                as_of=as_of, corrected=False)


def hr_warehouse_load_corrected(spark: SparkSession, staging_dir: str,
                                as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    return hr.load_hr_warehouse(spark, _staging(spark, staging_dir),
                                job_dir(spark, "hr_warehouse_corrected"), as_of=as_of, corrected=True)


def snapshot_facts(spark: SparkSession, staging: dict, as_of=hr.DEFAULT_AS_OF,
                   corrected: bool = False) -> DataFrame:
    """Snapshot fact rows computed lazily (no tables written)."""
    emp, changes = staging["stg_employees"], staging["stg_department_changes"]
    if corrected:
        versions = hr.assignments_corrected(emp, changes)
        salaries = hr.salary_corrected(emp, staging["stg_salary_history"])
    else:
        versions = hr.assignments_as_written(emp, changes)
        salaries = hr.salary_as_written(emp, staging["stg_salary_history"])
    calendar = date_dimension(spark, hr.CALENDAR_START, hr.CALENDAR_END)
    return hr.snapshot_rows(emp, versions, salaries, as_of, calendar, require_started=corrected)


# -- Reports --------------------------------------------------------------------------

def hr_department_history(spark: SparkSession, staging_dir: str,
                          as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    s = _staging(spark, staging_dir)
    emp = s["stg_employees"]
    versions = hr.assignments_as_written(emp, s["stg_department_changes"])
    j = versions.join(emp.select("employee_id", hr.full_name().alias("full_name")), "employee_id")
    return j.select(
        "employee_id", "full_name", "department", "division", "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END)).alias("valid_to_reported"), "is_current",
        days_between(F.coalesce(F.col("valid_to"), F.lit(as_date(as_of))), F.col("valid_from"))
        .alias("days_in_department")).orderBy("employee_id", "valid_from")


def hr_division_movements(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    v = hr.assignments_as_written(s["stg_employees"], s["stg_department_changes"])
    return (v.groupBy("division").agg(
        F.count(F.lit(1)).alias("total_versions"),
        F.sum("is_current").cast("bigint").alias("current_versions"))
        .withColumn("historical_versions", F.col("total_versions") - F.col("current_versions"))
        .orderBy(F.col("total_versions").desc()))


def hr_salary_by_department(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = _staging(spark, staging_dir)
    emp = s["stg_employees"]
    current = hr.assignments_as_written(emp, s["stg_department_changes"]).where("is_current = 1")
    salaries = hr.salary_as_written(emp, s["stg_salary_history"]).select("employee_id", "salary")
    j = current.join(salaries, "employee_id")
    return (j.groupBy(text_key("department").alias("__k"))
            .agg(F.min("department").alias("department"),
                 F.count(F.lit(1)).alias("headcount"),
                 rounded_mean(F.col("salary")).cast("decimal(16,2)").alias("average_salary"),
                 F.min("salary").alias("minimum_salary"), F.max("salary").alias("maximum_salary"))
            .select("department", hr.division_of("department").alias("division"), "headcount",
                    "average_salary", "minimum_salary", "maximum_salary")
            .orderBy(F.col("average_salary").desc()))


def _employee_view(staging: dict, corrected: bool = False) -> DataFrame:
    emp = staging["stg_employees"]
    text = hr.normalize_employees(emp).select("employee_id", "full_name", "title")
    site = hr.site_overwrite(emp, staging["site_updates"]).select("employee_id", "site")
    sal = (hr.salary_corrected if corrected else hr.salary_as_written)(
        emp, staging["stg_salary_history"])
    return text.join(site, "employee_id").join(sal, "employee_id")


def hr_salary_evolution(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Previous and current salary with a percent label, sorted by the label as text."""
    view = _employee_view(_staging(spark, staging_dir))
    label = (F.when(F.col("previous_salary").isNull(), F.lit(hr.NO_CHANGE_LABEL))
             .otherwise(percent_label(F.col("salary"), F.col("previous_salary"))))
    return view.select("employee_id", "full_name", "title", "site", "previous_salary", "salary",
                       label.alias("change_label"), "last_adjustment_date",
                       "last_adjustment_type").orderBy(F.col("change_label").desc_nulls_last())


def hr_monthly_snapshot_report(spark: SparkSession, staging_dir: str,
                               as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    staging = _staging(spark, staging_dir)
    fact = snapshot_facts(spark, staging, as_of)
    view = _employee_view(staging).select("employee_id", "full_name", "title", "site")

    def yes_no(c):
        return F.when(F.col(c) == 1, F.lit(hr.YES)).otherwise(F.lit(hr.NO))

    return (fact.join(view, "employee_id").select(
        "employee_id", F.year("snapshot_date").cast("smallint").alias("year"),
        full_month_name(F.col("snapshot_date")).alias("month_name"), "full_name", "title", "site",
        "department", "division", "salary", "salary_change_pct", "days_in_department",
        yes_no("is_new_hire").alias("new_hire"), yes_no("is_department_change").alias("department_change"),
        yes_no("is_raise").alias("raise"), "snapshot_date")
        .orderBy("snapshot_date", "full_name").drop("snapshot_date"))


def hr_scd_summary(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Counts per type: employees with a site, closed versions, employees with a previous salary."""
    s = _staging(spark, staging_dir)
    emp = s["stg_employees"]
    site = hr.site_overwrite(emp, s["site_updates"])
    versions = hr.assignments_as_written(emp, s["stg_department_changes"])
    salaries = hr.salary_as_written(emp, s["stg_salary_history"])
    t1 = site.agg(F.count_if(F.col("site").isNotNull()).alias("affected_rows")).select(
        F.lit("SCD Tipo 1").alias("scd_type"), "affected_rows")
    t2 = versions.agg(F.count_if(F.col("is_current") == 0).alias("affected_rows")).select(
        F.lit("SCD Tipo 2").alias("scd_type"), "affected_rows")
    t3 = salaries.agg(F.count_if(F.col("previous_salary").isNotNull()).alias("affected_rows")).select(
        F.lit("SCD Tipo 3").alias("scd_type"), "affected_rows")
    return t1.unionByName(t2).unionByName(t3)


def assignment_as_of(spark: SparkSession, staging_dir: str, at=DEFAULT_AS_OF_DATE) -> DataFrame:
    s = _staging(spark, staging_dir)
    versions = hr.assignments_corrected(s["stg_employees"], s["stg_department_changes"])
    at = F.lit(as_date(at))
    return versions.where((F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))).select(
        "employee_id", "department", "division", "valid_from", "is_current")


def salary_changes_with_department(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each salary change beside the salary before it and the department in force on its date.

    The salary before the first change is the staged one.
    """
    s = _staging(spark, staging_dir)
    emp = s["stg_employees"]
    versions = hr.assignments_corrected(emp, s["stg_department_changes"])
    found = beside_versions(s["stg_salary_history"], versions, "employee_id", "change_date", "history_id")
    hired = emp.select("employee_id", F.col("salary").alias("__staged"))
    rows = (found.withColumn("employee_id", F.col("event.employee_id")).join(hired, "employee_id", "left")
            .withColumn("previous_salary", F.when(F.col("earlier").isNull(), F.col("__staged"))
                        .otherwise(F.col("earlier.new_salary"))))
    return rows.select(
        "event.history_id", "employee_id", "event.change_date", "previous_salary", "event.new_salary",
        percent_change(F.col("event.new_salary"), F.col("previous_salary"), 4).cast("decimal(20,4)")
        .alias("salary_change_pct"),
        "version.department", "version.division", "version.valid_from")


def current_tenure_by_division(spark: SparkSession, staging_dir: str,
                               as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    s = _staging(spark, staging_dir)
    as_of = F.lit(as_date(as_of))
    v = (hr.assignments_corrected(s["stg_employees"], s["stg_department_changes"])
         .where((F.col("is_current") == 1) & (F.col("valid_from") <= as_of))
         .withColumn("days", days_between(as_of, F.col("valid_from"))))
    return v.groupBy("division").agg(
        F.count(F.lit(1)).alias("employees"),
        rounded_mean(F.col("days")).cast("decimal(14,2)").alias("average_days"),
        F.max("days").alias("max_days"))


def department_transfer_matrix(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Moves per year between departments, each shown by its smallest spelling in the history."""
    s = _staging(spark, staging_dir)
    v = with_shown_spelling(
        hr.assignments_corrected(s["stg_employees"], s["stg_department_changes"]), "department")
    w = Window.partitionBy("employee_id").orderBy("valid_from")
    moves = v.withColumn("from_department", F.lag("department").over(w)).where(
        F.col("from_department").isNotNull())
    return (moves.groupBy(F.year("valid_from").cast("int").alias("year"), "from_department",
                          F.col("department").alias("to_department"))
            .agg(F.count(F.lit(1)).alias("moves")))


def periodic_snapshot(spark: SparkSession, staging: dict, first_month=SNAPSHOT_FIRST_MONTH,
                      last_month=SNAPSHOT_LAST_MONTH) -> DataFrame:
    emp = staging["stg_employees"]
    versions = hr.assignments_corrected(emp, staging["stg_department_changes"])
    return monthly_snapshot(emp, versions, staging["stg_salary_history"], first_month, last_month)


def periodic_snapshot_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly workforce history, written with one partition per snapshot month."""
    rows = periodic_snapshot(spark, _staging(spark, staging_dir))
    root = job_dir(spark, "periodic_snapshot")
    # Range partitioning by (month, employee) writes a few files per month and
    # still splits a large month across tasks (hashing by month would not).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "snapshot_date", "employee_id")
    write_table(rows, root, "fact_monthly_snapshot", partition_by=["snapshot_date"])
    stored = spark.read.parquet(f"{root}/fact_monthly_snapshot")
    return stored.select("employee_id", F.col("snapshot_date").cast("date"), "department", "division",
                         "valid_from", "salary", "salary_change_pct", "days_in_department",
                         "is_new_hire", "is_department_change", "is_raise")


def headcount_by_division_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    rows = periodic_snapshot(spark, _staging(spark, staging_dir))
    return rows.groupBy("snapshot_date", "division").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").cast("decimal(22,2)").alias("payroll"),
        F.sum("is_new_hire").cast("bigint").alias("new_hires"),
        F.sum("is_department_change").cast("bigint").alias("transfers_in"))


def employee_dimension_audit(spark: SparkSession, staging_dir: str,
                             first_load="2024-01-01 00:00:00",
                             second_load="2025-01-01 00:00:00") -> DataFrame:
    """Created and updated stamps between two loads of the employee dimension."""
    s = _staging(spark, staging_dir)
    emp = s["stg_employees"]
    cut = F.lit(first_load).cast("timestamp_ntz")
    compared = ["site", "salary", "previous_salary", "last_adjustment_date", "last_adjustment_type"]

    def load(history, updates):
        site = hr.site_overwrite(emp, updates).select("employee_id", "site")
        return site.join(hr.salary_as_written(emp, history), "employee_id")

    before = load(s["stg_salary_history"].where(F.col("change_date") < F.to_date(cut)),
                  s["site_updates"].where(F.col("updated_at") < cut))
    after = load(s["stg_salary_history"], s["site_updates"])
    return audit_timestamps(before, after, "employee_id", compared, first_load, second_load)


# Reference SQL (DuckDB) for workforce queries, used to test the jobs above.
_LOOSE = "lower(strip_accents(rtrim({}, ' ')))"
_DIVISION_SQL = """CASE
  WHEN lower(strip_accents(rtrim({0}, ' '))) IN ('tecnologia', 'arquitectura', 'cto office')
    THEN 'Tecnología y Sistemas'
  WHEN lower(strip_accents(rtrim({0}, ' '))) IN ('ventas', 'marketing') THEN 'Comercial'
  WHEN lower(strip_accents(rtrim({0}, ' '))) IN ('finanzas', 'contraloria') THEN 'Administración'
  ELSE 'Corporativo' END"""

LATEST_SALARY_PER_EMPLOYEE_SQL = """
SELECT employee_id, history_id, new_salary, change_date, adjustment_type FROM stg_salary_history
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY history_id DESC) = 1"""

SALARY_ID_DATE_DISAGREEMENT_SQL = """
SELECT employee_id, max(history_id) AS highest_id, arg_max(change_date, history_id) AS highest_id_date,
       max(change_date) AS latest_date
FROM stg_salary_history GROUP BY employee_id
HAVING max(change_date) > arg_max(change_date, history_id)"""

SCD3_SALARY_AS_WRITTEN_SQL = """
WITH l AS (SELECT * FROM stg_salary_history
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY history_id DESC) = 1)
SELECT e.employee_id, coalesce(l.new_salary, e.salary) AS salary,
       CASE WHEN l.employee_id IS NOT NULL THEN e.salary END AS previous_salary,
       l.change_date AS last_adjustment_date, l.adjustment_type AS last_adjustment_type
FROM stg_employees e LEFT JOIN l ON l.employee_id = e.employee_id"""

SCD3_SALARY_PREVIOUS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY history_id DESC) AS rn
           FROM stg_salary_history),
l AS (SELECT * FROM r WHERE rn = 1), p AS (SELECT * FROM r WHERE rn = 2)
SELECT e.employee_id, coalesce(l.new_salary, e.salary) AS salary,
       CASE WHEN p.employee_id IS NOT NULL THEN p.new_salary
            WHEN l.employee_id IS NOT NULL THEN e.salary END AS previous_salary,
       l.change_date AS last_adjustment_date, l.adjustment_type AS last_adjustment_type
FROM stg_employees e LEFT JOIN l ON l.employee_id = e.employee_id
LEFT JOIN p ON p.employee_id = e.employee_id"""

SCD1_SITE_OVERWRITE_SQL = """
WITH u AS (SELECT employee_id, arg_max(trim(new_site, ' '), (updated_at, update_id)) AS s
           FROM site_updates
           WHERE new_site IS NOT NULL AND trim(new_site, ' ') <> ''
             AND employee_id IN (SELECT employee_id FROM stg_employees)
           GROUP BY employee_id)
SELECT e.employee_id, coalesce(u.s, trim(e.site, ' ')) AS site,
       coalesce(u.s IS NOT NULL AND lower(strip_accents(rtrim(u.s, ' ')))
                <> lower(strip_accents(rtrim(trim(e.site, ' '), ' '))), false) AS site_changed
FROM stg_employees e LEFT JOIN u ON u.employee_id = e.employee_id"""

EMPLOYEE_TEXT_NORMALIZE_SQL = """
SELECT employee_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       lower(trim(email, ' ')) AS email, trim(title, ' ') AS title, trim(site, ' ') AS site,
       length(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) > 200 AS full_name_too_long
FROM stg_employees"""

DEPARTMENT_DIVISION_MAP_SQL = """
SELECT department, """ + _DIVISION_SQL.format("department") + """ AS division FROM (
  SELECT department FROM stg_employees UNION SELECT old_department FROM stg_department_changes
  UNION SELECT new_department FROM stg_department_changes) d WHERE department IS NOT NULL"""

SCD2_AS_WRITTEN_SQL = """
WITH closing AS (
  SELECT e.employee_id, arg_min(c.change_date, c.change_id) AS close_date
  FROM stg_employees e JOIN stg_department_changes c ON c.employee_id = e.employee_id
   AND lower(strip_accents(rtrim(c.old_department, ' '))) = lower(strip_accents(rtrim(e.department, ' ')))
  GROUP BY e.employee_id),
v AS (
  SELECT e.employee_id, e.department, e.site AS location, e.hire_date AS valid_from,
         CAST(cl.close_date - 1 AS DATE) AS valid_to
  FROM stg_employees e LEFT JOIN closing cl ON cl.employee_id = e.employee_id
  UNION ALL
  SELECT c.employee_id, c.new_department, e.site, c.change_date, CAST(NULL AS DATE)
  FROM stg_department_changes c JOIN stg_employees e ON e.employee_id = c.employee_id)
SELECT employee_id, department, """ + _DIVISION_SQL.format("department") + """ AS division, location,
       valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS TINYINT) AS is_current
FROM v"""

HR_DIVISION_MOVEMENTS_SQL = "WITH a AS (" + SCD2_AS_WRITTEN_SQL + """)
SELECT division, count(*) AS total_versions, CAST(sum(is_current) AS BIGINT) AS current_versions,
       count(*) - CAST(sum(is_current) AS BIGINT) AS historical_versions FROM a GROUP BY division"""

SCD2_ASSIGNMENT_HISTORY_SQL = """
WITH ev AS (
  SELECT employee_id, hire_date AS d, department, site AS location, 0 AS kind,
         CAST(NULL AS BIGINT) AS change_id FROM stg_employees
  UNION ALL
  SELECT c.employee_id, c.change_date, c.new_department, e.site, 1, c.change_id
  FROM stg_department_changes c JOIN stg_employees e ON e.employee_id = c.employee_id
  WHERE c.change_date >= e.hire_date),
last_of_day AS (SELECT * FROM ev QUALIFY row_number() OVER (
  PARTITION BY employee_id, d ORDER BY kind DESC, change_id DESC NULLS LAST) = 1),
kept AS (SELECT * FROM last_of_day QUALIFY coalesce(
  lower(strip_accents(rtrim(department, ' '))) IS DISTINCT FROM
  lower(strip_accents(rtrim(lag(department) OVER (PARTITION BY employee_id ORDER BY d), ' '))),
  true) OR lag(d) OVER (PARTITION BY employee_id ORDER BY d) IS NULL)
SELECT employee_id, department, """ + _DIVISION_SQL.format("department") + """ AS division, location,
       d AS valid_from, CAST(lead(d) OVER (PARTITION BY employee_id ORDER BY d) - 1 AS DATE) AS valid_to,
       CAST(CASE WHEN lead(d) OVER (PARTITION BY employee_id ORDER BY d) IS NULL THEN 1 ELSE 0 END
            AS TINYINT) AS is_current
FROM kept"""


def _exact_round_sql(numerator: str, denominator: str, scale: int) -> str:
    """numerator / denominator (integers) rounded half away from zero to ``scale`` places."""
    factor = 10 ** scale
    q = (f"sign({numerator}) * ((abs(CAST({numerator} AS HUGEINT)) * {factor} * 2 + {denominator})"
         f" // (2 * CAST({denominator} AS HUGEINT)))")
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST(1 / {factor} AS DECIMAL(10,{scale})) AS DECIMAL(18,{scale}))"


def _pct_sql(new: str, old: str, scale: int) -> str:
    """Exact percent change of two decimal(12,2) values; NULL unless old > 0."""
    num = f"(CAST(({new} - {old}) * 100 AS HUGEINT) * 100)"
    den = f"CAST({old} * 100 AS HUGEINT)"
    return f"CASE WHEN {old} > 0 THEN {_exact_round_sql(num, den, scale)} END"


def _label_sql(new: str, old: str) -> str:
    """Percent label with two decimals and '%'; NULL when old is 0."""
    num = f"(CAST(({new} - {old}) * 100 AS HUGEINT) * 100)"
    den = f"CAST({old} * 100 AS HUGEINT)"
    cents = (f"sign({num}) * sign({den}) * ((abs({num}) * 100 * 2 + abs({den})) // (2 * abs({den})))")
    return (f"CASE WHEN {old} = 0 THEN NULL ELSE (CASE WHEN {cents} < 0 THEN '-' ELSE '' END) || "
            f"CAST(abs({cents}) // 100 AS VARCHAR) || '.' || lpad(CAST(abs({cents}) % 100 AS VARCHAR), 2, '0')"
            f" || '%' END")


_SITE_CTE = "site AS (" + SCD1_SITE_OVERWRITE_SQL + ")"
_SALARY_CTE = "sal AS (" + SCD3_SALARY_AS_WRITTEN_SQL + ")"
_VERSIONS_CTE = "v AS (" + SCD2_AS_WRITTEN_SQL + ")"
_HISTORY_CTE = "h AS (" + SCD2_ASSIGNMENT_HISTORY_SQL + ")"

HR_DEPARTMENT_HISTORY_SQL = "WITH " + _VERSIONS_CTE + """
SELECT v.employee_id, trim(e.first_name, ' ') || ' ' || trim(e.last_name, ' ') AS full_name,
       v.department, v.division, v.valid_from, coalesce(v.valid_to, DATE '9999-12-31') AS valid_to_reported,
       v.is_current, CAST(coalesce(v.valid_to, DATE '2024-12-31') - v.valid_from AS INTEGER) AS days_in_department
FROM v JOIN stg_employees e ON e.employee_id = v.employee_id"""

HR_SALARY_EVOLUTION_SQL = "WITH " + _SITE_CTE + ", " + _SALARY_CTE + """
SELECT e.employee_id, trim(e.first_name, ' ') || ' ' || trim(e.last_name, ' ') AS full_name,
       trim(e.title, ' ') AS title, site.site, sal.previous_salary, sal.salary,
       CASE WHEN sal.previous_salary IS NULL THEN 'Sin cambio registrado'
            ELSE """ + _label_sql("sal.salary", "sal.previous_salary") + """ END AS change_label,
       sal.last_adjustment_date, sal.last_adjustment_type
FROM stg_employees e JOIN site ON site.employee_id = e.employee_id
JOIN sal ON sal.employee_id = e.employee_id"""

HR_SALARY_BY_DEPARTMENT_SQL = "WITH " + _VERSIONS_CTE + ", " + _SALARY_CTE + """
, j AS (SELECT v.department, sal.salary FROM v JOIN sal ON sal.employee_id = v.employee_id
        WHERE v.is_current = 1)
SELECT min(department) AS department, """ + _DIVISION_SQL.format("min(department)") + """ AS division,
       count(*) AS headcount,
       """ + _exact_round_sql("sum(CAST(salary * 100 AS HUGEINT))", "(count(*) * 100)", 2) + """ AS average_salary,
       min(salary) AS minimum_salary, max(salary) AS maximum_salary
FROM j GROUP BY lower(strip_accents(rtrim(department, ' ')))"""

HR_SCD_SUMMARY_SQL = "WITH " + _SITE_CTE + ", " + _SALARY_CTE + ", " + _VERSIONS_CTE + """
SELECT 'SCD Tipo 1' AS scd_type, count(*) FILTER (WHERE site IS NOT NULL) AS affected_rows FROM site
UNION ALL SELECT 'SCD Tipo 2', count(*) FILTER (WHERE is_current = 0) FROM v
UNION ALL SELECT 'SCD Tipo 3', count(*) FILTER (WHERE previous_salary IS NOT NULL) FROM sal"""

SCD2_INTEGRITY_CHECK_SQL = "WITH " + _VERSIONS_CTE + """
, s AS (SELECT employee_id, valid_from AS f, coalesce(valid_to, DATE '9999-12-31') AS t, is_current,
               row_number() OVER (PARTITION BY employee_id ORDER BY valid_from,
                                  coalesce(valid_to, DATE '9999-12-31')) AS r FROM v),
per AS (SELECT employee_id, CAST(sum(is_current) AS BIGINT) AS current_versions FROM s GROUP BY 1),
ov AS (SELECT a.employee_id, count(*) AS overlaps FROM s a JOIN s b
       ON a.employee_id = b.employee_id AND a.r < b.r AND a.f <= b.t AND b.f <= a.t
       AND a.f <= a.t AND b.f <= b.t GROUP BY 1),
gp AS (SELECT a.employee_id, count(*) AS gaps FROM s a JOIN s b
       ON a.employee_id = b.employee_id AND b.r = a.r + 1 AND b.f > a.t + 1 GROUP BY 1)
SELECT per.employee_id, per.current_versions, coalesce(ov.overlaps, 0) AS overlaps,
       coalesce(gp.gaps, 0) AS gaps
FROM per LEFT JOIN ov USING (employee_id) LEFT JOIN gp USING (employee_id)
WHERE per.current_versions <> 1 OR coalesce(ov.overlaps, 0) > 0 OR coalesce(gp.gaps, 0) > 0"""

SALARY_CHANGES_WITH_DEPARTMENT_SQL = """
WITH versions AS (""" + SCD2_ASSIGNMENT_HISTORY_SQL + """),
h AS (SELECT h.*, coalesce(lag(h.new_salary) OVER (PARTITION BY h.employee_id ORDER BY h.change_date, h.history_id),
                           e.salary) AS previous_salary
      FROM stg_salary_history h LEFT JOIN stg_employees e ON e.employee_id = h.employee_id)
SELECT h.history_id, h.employee_id, h.change_date, h.previous_salary, h.new_salary,
       CASE WHEN h.previous_salary > 0 THEN
         CAST(round(CAST((h.new_salary - h.previous_salary) * 100000000 AS HUGEINT)
                    / CAST(h.previous_salary AS DOUBLE) / 1000000, 4) AS DECIMAL(20,4)) END AS salary_change_pct,
       v.department, v.division, v.valid_from
FROM h LEFT JOIN versions v ON v.employee_id = h.employee_id AND v.valid_from <= h.change_date
  AND (v.valid_to IS NULL OR v.valid_to >= h.change_date)"""

ASSIGNMENT_AS_OF_SQL = "WITH " + _HISTORY_CTE + """
SELECT employee_id, department, division, valid_from, is_current FROM h
WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR valid_to >= DATE '2023-06-30')"""

CURRENT_TENURE_BY_DIVISION_SQL = "WITH " + _HISTORY_CTE + """
, c AS (SELECT division, CAST(DATE '2024-12-31' - valid_from AS BIGINT) AS days FROM h
        WHERE is_current = 1 AND valid_from <= DATE '2024-12-31')
SELECT division, count(*) AS employees,
       """ + _exact_round_sql("sum(days)", "count(*)", 2) + """ AS average_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM c GROUP BY division"""

DEPARTMENT_TRANSFER_MATRIX_SQL = "WITH " + _HISTORY_CTE + """
, d AS (SELECT employee_id, valid_from,
               min(department) OVER (PARTITION BY lower(strip_accents(rtrim(department, ' ')))) AS department
        FROM h),
m AS (SELECT year(valid_from) AS year, department AS to_department,
             lag(department) OVER (PARTITION BY employee_id ORDER BY valid_from) AS from_department
      FROM d)
SELECT CAST(year AS INTEGER) AS year, from_department, to_department, count(*) AS moves
FROM m WHERE from_department IS NOT NULL GROUP BY ALL"""

CHECK_EMPLOYEE_EMAIL_UNIQUE_SQL = """
SELECT lower(trim(email, ' ')) AS email, count(*) AS employee_count,
       list_sort(list(employee_id)) AS employee_ids
FROM stg_employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def _snapshot_sql(versions_cte: str, salary_cte: str, require_started: bool) -> str:
    started = " AND v.valid_from <= DATE '2024-12-31'" if require_started else ""
    return "WITH " + versions_cte + ", " + salary_cte + """
SELECT v.employee_id, v.department, v.valid_from, DATE '2024-12-31' AS snapshot_date, sal.salary,
       """ + _pct_sql("sal.salary", "sal.previous_salary", 4) + """ AS salary_change_pct,
       CAST(coalesce(v.valid_to, DATE '2024-12-31') - v.valid_from AS INTEGER) AS days_in_department,
       CAST(date_trunc('month', v.valid_from) = date_trunc('month', e.hire_date) AS TINYINT) AS is_new_hire,
       CAST(v.valid_from > e.hire_date AS TINYINT) AS is_department_change,
       CAST(sal.previous_salary IS NOT NULL AS TINYINT) AS is_raise
FROM v JOIN stg_employees e ON e.employee_id = v.employee_id
JOIN sal ON sal.employee_id = v.employee_id WHERE v.is_current = 1""" + started


HR_WAREHOUSE_LOAD_SQL = _snapshot_sql(_VERSIONS_CTE, _SALARY_CTE, False)
HR_WAREHOUSE_LOAD_CORRECTED_SQL = _snapshot_sql(
    "v AS (" + SCD2_ASSIGNMENT_HISTORY_SQL + ")", "sal AS (" + SCD3_SALARY_PREVIOUS_SQL + ")", True)

HR_MONTHLY_SNAPSHOT_REPORT_SQL = "WITH f AS (" + HR_WAREHOUSE_LOAD_SQL + "), " + _SITE_CTE + """
SELECT f.employee_id, CAST(2024 AS SMALLINT) AS year, 'December' AS month_name,
       trim(e.first_name, ' ') || ' ' || trim(e.last_name, ' ') AS full_name, trim(e.title, ' ') AS title,
       site.site, f.department, """ + _DIVISION_SQL.format("f.department") + """ AS division, f.salary,
       f.salary_change_pct, f.days_in_department,
       CASE WHEN f.is_new_hire = 1 THEN 'SÍ' ELSE 'NO' END AS new_hire,
       CASE WHEN f.is_department_change = 1 THEN 'SÍ' ELSE 'NO' END AS department_change,
       CASE WHEN f.is_raise = 1 THEN 'SÍ' ELSE 'NO' END AS raise
FROM f JOIN stg_employees e ON e.employee_id = f.employee_id
JOIN site ON site.employee_id = f.employee_id"""


def monthly_snapshot_sql(first_month: str, end_exclusive: str) -> str:
    """Brute-force monthly history: every employee and month end, salary by correlated lookup."""
    return "WITH " + _HISTORY_CTE + """,
months AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS m
           FROM range(TIMESTAMP '""" + first_month + "', TIMESTAMP '" + end_exclusive + """',
                      INTERVAL 1 MONTH) t(d)),
base AS (
  SELECT e.employee_id, months.m, e.hire_date, e.salary AS staged,
         (SELECT arg_max(s.new_salary, (s.change_date, s.history_id)) FROM stg_salary_history s
          WHERE s.employee_id = e.employee_id AND s.change_date <= months.m) AS adj
  FROM stg_employees e JOIN months ON e.hire_date <= months.m),
sal AS (SELECT *, coalesce(adj, staged) AS salary,
               lag(coalesce(adj, staged)) OVER (PARTITION BY employee_id ORDER BY m) AS prior
        FROM base)
SELECT s.employee_id, s.m AS snapshot_date, h.department, h.division, h.valid_from, s.salary,
       """ + _pct_sql("s.salary", "s.prior", 4) + """ AS salary_change_pct,
       CAST(s.m - h.valid_from AS INTEGER) AS days_in_department,
       CAST(date_trunc('month', s.m) = date_trunc('month', s.hire_date) AS TINYINT) AS is_new_hire,
       CAST(date_trunc('month', h.valid_from) = date_trunc('month', s.m) AND h.valid_from > s.hire_date
            AS TINYINT) AS is_department_change,
       CAST(coalesce(s.salary > s.prior, false) AS TINYINT) AS is_raise
FROM sal s JOIN h ON h.employee_id = s.employee_id AND h.valid_from <= s.m
 AND (h.valid_to IS NULL OR h.valid_to >= s.m)"""


PERIODIC_SNAPSHOT_MONTHLY_SQL = monthly_snapshot_sql("2018-01-01", "2025-01-01")

HEADCOUNT_BY_DIVISION_MONTH_SQL = "WITH p AS (" + PERIODIC_SNAPSHOT_MONTHLY_SQL + """)
SELECT snapshot_date, division, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(22,2)) AS payroll,
       CAST(sum(is_new_hire) AS BIGINT) AS new_hires, CAST(sum(is_department_change) AS BIGINT) AS transfers_in
FROM p GROUP BY 1, 2"""

EMPLOYEE_DIMENSION_AUDIT_SQL = """
WITH before_sal AS (SELECT * FROM stg_salary_history WHERE change_date < DATE '2024-01-01'),
b_latest AS (SELECT * FROM before_sal QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY history_id DESC) = 1),
a_latest AS (SELECT * FROM stg_salary_history QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY history_id DESC) = 1),
b_site AS (SELECT employee_id, arg_max(trim(new_site, ' '), (updated_at, update_id)) AS s FROM site_updates
           WHERE new_site IS NOT NULL AND trim(new_site, ' ') <> '' AND updated_at < TIMESTAMP '2024-01-01 00:00:00'
           GROUP BY 1),
a_site AS (SELECT employee_id, arg_max(trim(new_site, ' '), (updated_at, update_id)) AS s FROM site_updates
           WHERE new_site IS NOT NULL AND trim(new_site, ' ') <> '' GROUP BY 1),
cmp AS (
  SELECT e.employee_id,
    coalesce(bs.s, trim(e.site, ' ')) AS b1, coalesce(asite.s, trim(e.site, ' ')) AS a1,
    coalesce(b.new_salary, e.salary) AS b2, coalesce(a.new_salary, e.salary) AS a2,
    CASE WHEN b.employee_id IS NOT NULL THEN e.salary END AS b3,
    CASE WHEN a.employee_id IS NOT NULL THEN e.salary END AS a3,
    b.change_date AS b4, a.change_date AS a4, b.adjustment_type AS b5, a.adjustment_type AS a5
  FROM stg_employees e LEFT JOIN b_latest b ON b.employee_id = e.employee_id
  LEFT JOIN a_latest a ON a.employee_id = e.employee_id
  LEFT JOIN b_site bs ON bs.employee_id = e.employee_id
  LEFT JOIN a_site asite ON asite.employee_id = e.employee_id)
SELECT employee_id, TIMESTAMP '2024-01-01 00:00:00' AS created_at,
       CASE WHEN b1 IS NOT DISTINCT FROM a1 AND b2 IS NOT DISTINCT FROM a2 AND b3 IS NOT DISTINCT FROM a3
                 AND b4 IS NOT DISTINCT FROM a4 AND b5 IS NOT DISTINCT FROM a5
            THEN TIMESTAMP '2024-01-01 00:00:00' ELSE TIMESTAMP '2025-01-01 00:00:00' END AS updated_at
FROM cmp"""


def division_headcount_written_vs_corrected(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current versions per division in the as-written and the corrected history.

    The as-written history can keep several current versions per employee; the
    difference sizes how much reports built on it over-count each division.
    """
    s = _staging(spark, staging_dir)
    emp, changes = s["stg_employees"], s["stg_department_changes"]

    def current(versions, name):
        return versions.where(F.col("is_current") == 1).groupBy("division").agg(
            F.count(F.lit(1)).alias(name))

    j = current(hr.assignments_as_written(emp, changes), "written_current").join(
        current(hr.assignments_corrected(emp, changes), "corrected_current"), "division", "full_outer")
    w = F.coalesce("written_current", F.lit(0))
    c = F.coalesce("corrected_current", F.lit(0))
    return j.select("division", w.alias("written_current"), c.alias("corrected_current"),
                    (w - c).alias("over_count"))


DIVISION_HEADCOUNT_WRITTEN_VS_CORRECTED_SQL = "WITH " + _VERSIONS_CTE + ", " + _HISTORY_CTE + """
, w AS (SELECT division, count(*) AS n FROM v WHERE is_current = 1 GROUP BY 1),
c AS (SELECT division, count(*) AS n FROM h WHERE is_current = 1 GROUP BY 1)
SELECT coalesce(w.division, c.division) AS division, coalesce(w.n, 0) AS written_current,
       coalesce(c.n, 0) AS corrected_current, coalesce(w.n, 0) - coalesce(c.n, 0) AS over_count
FROM w FULL OUTER JOIN c ON w.division = c.division"""
