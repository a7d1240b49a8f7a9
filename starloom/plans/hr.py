"""Workforce (HR) warehouse: calendar, department history, employee dimension, snapshots.

Two modes are offered.  *As written* is the compatibility mode whose results
existing reports were built on: the type 2 history is seeded from staging,
closed once by the first change naming the old department, then every change
is appended as current (so an employee can end up with several current
versions), and the type 3 "previous salary" is the hiring salary.  *Corrected* chains the history so each change closes the
version before it, and takes the salary immediately before the latest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import as_date, days_between
from starloom.functions.money import percent_change
from starloom.functions.text import code_points, text_key, trim_spaces
from starloom.operators.cleaning import map_categories
from starloom.operators.constraints import (check_foreign_key, check_not_null,
                                            check_primary_key)
from starloom.operators.keys import surrogate_keys
from starloom.operators.modelling import date_dimension
from starloom.operators.scd import latest_value, scd2_versions_from_events, top_two
from starloom.sources.tables import write_table

# Departments grouped into divisions (compared ignoring case, accents and
# trailing spaces); any other department belongs to the default division.
DIVISION_GROUPS = [
    ("Tecnología y Sistemas", ["Tecnología", "Arquitectura", "CTO Office"]),
    ("Comercial", ["Ventas", "Marketing"]),
    ("Administración", ["Finanzas", "Contraloría"]),
]
DEFAULT_DIVISION = "Corporativo"

# Calendar span of the workforce warehouse and the default reporting date.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Labels of the yes/no flags in the readable snapshot report.
YES, NO = "SÍ", "NO"
# Label shown when an employee has no salary adjustment.
NO_CHANGE_LABEL = "Sin cambio registrado"

EMPLOYEE_REQUIRED = ["employee_id", "first_name", "last_name", "hire_date", "department", "title",
                     "salary", "site"]


def division_of(department) -> Column:
    return map_categories(F.col(department) if isinstance(department, str) else department,
                          DIVISION_GROUPS, DEFAULT_DIVISION)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.concat(trim_spaces(first), F.lit(" "), trim_spaces(last))


def normalize_employees(employees: DataFrame) -> DataFrame:
    """Trimmed names, title and site; trimmed lower-case email; derived full name."""
    fn = full_name()
    return employees.select(
        "employee_id", trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"), fn.alias("full_name"),
        F.lower(trim_spaces("email")).alias("email"), trim_spaces("title").alias("title"),
        trim_spaces("site").alias("site"), (code_points(fn) > 200).alias("full_name_too_long"))


def department_spellings(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct non-NULL department spelling in the workforce data."""
    names = (employees.select(F.col("department"))
             .unionByName(changes.select(F.col("old_department").alias("department")))
             .unionByName(changes.select(F.col("new_department").alias("department"))))
    return names.where(F.col("department").isNotNull()).distinct()


# -- Type 2: department history ----------------------------------------------------

def assignments_as_written(employees: DataFrame, changes: DataFrame,
                           with_keys: bool = False) -> DataFrame:
    """Seed one version per employee, close it once, append every change as current."""
    seed = employees.select("employee_id", "department", F.col("site").alias("location"),
                            F.col("hire_date").alias("valid_from"))
    c = changes.select("employee_id", "old_department", "change_date", "change_id")
    closing = (seed.select("employee_id", "department").join(c, "employee_id")
               .where(text_key("old_department") == text_key("department"))
               .groupBy("employee_id")
               .agg(F.min_by("change_date", "change_id").alias("__close_date")))
    seeded = (seed.join(closing, "employee_id", "left")
              .withColumn("valid_to", F.date_sub("__close_date", 1))
              .withColumn("__order", F.lit(None).cast("bigint"))
              .drop("__close_date"))
    appended = (changes.join(employees.select("employee_id", F.col("site").alias("location")),
                             "employee_id")
                .select("employee_id", F.col("new_department").alias("department"), "location",
                        F.col("change_date").alias("valid_from"),
                        F.lit(None).cast("date").alias("valid_to"),
                        F.col("change_id").alias("__order")))
    versions = seeded.unionByName(appended).withColumns({
        "division": division_of("department"),
        "is_current": F.when(F.col("valid_to").isNull(), 1).otherwise(0).cast("tinyint")})
    cols = ["employee_id", "department", "division", "location", "valid_from", "valid_to",
            "is_current"]
    if not with_keys:
        return versions.select(*cols)
    keyed = surrogate_keys(versions, "assignment_sk",
                           ["employee_id", "valid_from", F.col("__order").asc_nulls_first()])
    return keyed.select("assignment_sk", *cols)


def department_events(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Hire and change events per staged employee; changes before the hire are ignored."""
    hires = employees.select("employee_id", F.col("hire_date").alias("event_date"),
                             "department", F.col("site").alias("location"),
                             F.lit(0).alias("__kind"), F.lit(None).cast("bigint").alias("change_id"))
    moves = (changes.join(employees.select("employee_id", "hire_date",
                                           F.col("site").alias("location")), "employee_id")
             .where(F.col("change_date") >= F.col("hire_date"))
             .select("employee_id", F.col("change_date").alias("event_date"),
                     F.col("new_department").alias("department"), "location",
                     F.lit(1).alias("__kind"), "change_id"))
    return hires.unionByName(moves)


def chain_department_events(events: DataFrame) -> DataFrame:
    """Corrected history from hire and change events (see ``scd2_versions_from_events``)."""
    versions = scd2_versions_from_events(
        events, "employee_id", "event_date", [F.col("__kind"), F.col("change_id")], "department",
        extra=["location"])
    return versions.select("employee_id", "department", division_of("department").alias("division"),
                           "location", "valid_from", "valid_to", "is_current")


def assignments_corrected(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change closes the version before it: one current version, no gaps or overlaps."""
    return chain_department_events(department_events(employees, changes))


# -- Type 3: salary ---------------------------------------------------------------

def _known(log: DataFrame, employees: DataFrame) -> DataFrame:
    return log.join(employees.select("employee_id"), "employee_id", "left_semi")


def salary_as_written(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Salary from the highest-id adjustment; previous is the staged (hiring) salary."""
    latest = (_known(history, employees).groupBy("employee_id")
              .agg(F.max_by(F.struct("new_salary", "change_date", "adjustment_type"), "history_id")
                   .alias("l")))
    j = employees.select("employee_id", "salary").join(latest, "employee_id", "left")
    return j.select("employee_id", F.coalesce("l.new_salary", "salary").alias("salary"),
                    F.when(F.col("l").isNotNull(), F.col("salary")).alias("previous_salary"),
                    F.col("l.change_date").alias("last_adjustment_date"),
                    F.col("l.adjustment_type").alias("last_adjustment_type"))


def salary_corrected(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Salary from the highest id; previous from the second-highest id, else the staged salary."""
    top = top_two(_known(history, employees), "employee_id", "history_id",
                  ["new_salary", "change_date", "adjustment_type"])
    j = employees.select("employee_id", "salary").join(top, "employee_id", "left")
    previous = (F.when(F.col("previous").isNotNull(), F.col("previous.new_salary"))
                .when(F.col("latest").isNotNull(), F.col("salary")))
    return j.select("employee_id", F.coalesce("latest.new_salary", "salary").alias("salary"),
                    previous.alias("previous_salary"),
                    F.col("latest.change_date").alias("last_adjustment_date"),
                    F.col("latest.adjustment_type").alias("last_adjustment_type"))


# -- Type 1: site ---------------------------------------------------------------------

def usable_site_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    return (_known(updates, employees)
            .where(F.col("new_site").isNotNull() & (trim_spaces("new_site") != "")))


def site_overwrite(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Trimmed site of the latest usable update (by time, then id), else the staged site."""
    latest = latest_value(usable_site_updates(employees, updates), "employee_id",
                          trim_spaces("new_site"), ["updated_at", "update_id"], "__new_site")
    j = employees.select("employee_id", trim_spaces("site").alias("__staged")).join(
        latest, "employee_id", "left")
    changed = F.col("__new_site").isNotNull() & ~(text_key("__new_site") == text_key("__staged"))
    return j.select("employee_id", F.coalesce("__new_site", "__staged").alias("site"),
                    F.coalesce(changed, F.lit(False)).alias("site_changed"))


# -- Snapshot fact ----------------------------------------------------------------------

def snapshot_rows(employees: DataFrame, versions: DataFrame, salaries: DataFrame, as_of,
                  calendar: DataFrame, require_started: bool = False) -> DataFrame:
    """One row per current version for the month end of ``as_of``.

    The calendar has a size fixed by its date range, so it is broadcast; a
    month end outside it yields no rows.
    """
    as_of = as_of_date = as_date(as_of)
    current = versions.where(F.col("is_current") == 1)
    if require_started:
        current = current.where(F.col("valid_from") <= F.lit(as_of_date))
    snap = F.last_day(F.lit(as_of))
    cal = F.broadcast(calendar.select(F.col("full_date").alias("snapshot_date"), "date_sk"))
    rows = (current.join(employees.select("employee_id", "hire_date"), "employee_id")
            .join(salaries.select("employee_id", "salary", "previous_salary"), "employee_id")
            .withColumn("snapshot_date", snap)
            .join(cal, "snapshot_date"))
    return rows.select(
        "*",
        percent_change(F.col("salary"), F.col("previous_salary"), 4)
        .try_cast("decimal(8,4)").alias("salary_change_pct"),
        days_between(F.coalesce(F.col("valid_to"), F.lit(as_of)), F.col("valid_from"))
        .alias("days_in_department"),
        (F.trunc("valid_from", "month") == F.trunc("hire_date", "month")).cast("tinyint")
        .alias("is_new_hire"),
        (F.col("valid_from") > F.col("hire_date")).cast("tinyint").alias("is_department_change"),
        F.col("previous_salary").isNotNull().cast("tinyint").alias("is_raise"))


SNAPSHOT_COLUMNS = ["employee_id", "department", "valid_from", "snapshot_date", "salary",
                    "salary_change_pct", "days_in_department", "is_new_hire",
                    "is_department_change", "is_raise"]


def employee_dimension(employees: DataFrame, updates: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employee rows with normalised text, type 1 site and type 3 salary columns."""
    text = normalize_employees(employees).drop("site", "full_name_too_long")
    site = site_overwrite(employees, updates).select("employee_id", "site")
    return (text.join(employees.select("employee_id", "hire_date", "active"), "employee_id")
            .join(site, "employee_id").join(salaries, "employee_id"))


def load_hr_warehouse(spark: SparkSession, staging: dict[str, DataFrame], root: str,
                      as_of=DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """Build and write the workforce warehouse; returns the snapshot fact rows.

    Writes staging violations, dim_date, dim_assignment and dim_employee (with
    surrogate keys) and fact_snapshot referencing all three by surrogate key.
    Keys and references of the fact are checked before it is written.  A rerun
    for the same ``as_of`` replaces every table.
    """
    emp, changes = staging["stg_employees"], staging["stg_department_changes"]
    history, updates = staging["stg_salary_history"], staging["site_updates"]
    violations = (check_primary_key(emp, ["employee_id"])
                  .select(F.col("employee_id").alias("row_id"), F.lit("primary_key").alias("rule"))
                  .unionByName(check_not_null(emp, EMPLOYEE_REQUIRED)
                               .select(F.col("employee_id").alias("row_id"),
                                       F.lit("not_null").alias("rule")))
                  .unionByName(employee_email_conflicts(emp)
                               .select(F.explode("employee_ids").alias("row_id"),
                                       F.lit("unique_email").alias("rule"))))
    write_table(violations, root, "staging_violations")
    calendar = date_dimension(spark, CALENDAR_START, CALENDAR_END)
    write_table(calendar, root, "dim_date")
    if corrected:
        versions = surrogate_keys(assignments_corrected(emp, changes), "assignment_sk",
                                  ["employee_id", "valid_from"])
        salaries = salary_corrected(emp, history)
    else:
        versions = assignments_as_written(emp, changes, with_keys=True)
        salaries = salary_as_written(emp, history)
    write_table(versions, root, "dim_assignment")
    employees = surrogate_keys(employee_dimension(emp, updates, salaries), "employee_sk",
                               ["employee_id"])
    write_table(employees, root, "dim_employee")
    read = spark.read.parquet
    dim_date, dim_assignment, dim_employee = (read(f"{root}/dim_date"), read(f"{root}/dim_assignment"),
                                              read(f"{root}/dim_employee"))
    rows = snapshot_rows(dim_employee, dim_assignment, dim_employee, as_of, dim_date,
                         require_started=corrected)
    fact = surrogate_keys(
        rows.join(dim_employee.select("employee_id", "employee_sk"), "employee_id"),
        "snapshot_sk", ["employee_id", "assignment_sk"])
    # Every violated rule contributes rows; one union is counted in one job.
    violations = (check_primary_key(fact, ["snapshot_sk"]).select(F.lit("primary_key").alias("rule"))
                  .unionByName(check_foreign_key(fact, dim_employee, "employee_sk")
                               .select(F.lit("employee_sk").alias("rule")))
                  .unionByName(check_foreign_key(fact, dim_assignment, "assignment_sk")
                               .select(F.lit("assignment_sk").alias("rule")))
                  .unionByName(check_foreign_key(fact, dim_date, "date_sk")
                               .select(F.lit("date_sk").alias("rule"))))
    problems = violations.count()
    if problems:
        raise ValueError(f"snapshot fact breaks {problems} key or reference constraints")
    write_table(fact.select("snapshot_sk", "employee_sk", "assignment_sk", "date_sk",
                            *SNAPSHOT_COLUMNS), root, "fact_snapshot")
    return read(f"{root}/fact_snapshot").select(*SNAPSHOT_COLUMNS)


def employee_email_conflicts(employees: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more employees; NULLs never conflict."""
    holders = (employees.where(F.col("email").isNotNull())
               .select(F.lower(trim_spaces("email")).alias("email"), "employee_id"))
    # Partial counts find the shared emails first; id lists are built only for those.
    shared = (holders.groupBy("email").agg(F.count(F.lit(1)).alias("employee_count"))
              .where(F.col("employee_count") > 1))
    ids = (holders.join(shared.select("email"), "email", "left_semi")
           .groupBy("email").agg(F.sort_array(F.collect_list("employee_id")).alias("employee_ids")))
    return shared.join(ids, "email").select("email", "employee_count", "employee_ids")
