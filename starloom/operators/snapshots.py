"""Periodic (monthly) snapshot facts.

Instead of crossing every entity with every month, the spans in which an entity's
version and salary stay the same are expanded into the month ends they cover (a
generator, linear in the output).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import days_between, month_end_of, month_ends_between
from starloom.functions.money import percent_change


def last_month_end_on_or_before(d: Column) -> Column:
    return F.date_sub(F.trunc(F.date_add(d, 1), "month"), 1)


def covered_month_ends(first: Column, last_inclusive: Column, lo, hi) -> Column:
    """Month ends M with first <= M <= last_inclusive, clipped to [lo, hi]."""
    start = F.greatest(F.last_day(first), F.lit(lo))
    end = F.least(last_month_end_on_or_before(last_inclusive), F.lit(hi))
    return month_ends_between(start, end)


def salary_segments(employees: DataFrame, history: DataFrame, key: str = "employee_id") -> DataFrame:
    """Salary in force per employee as segments ``[seg_from, seg_until)``.

    The staged salary holds until the first adjustment; each adjustment (the
    highest id on its date) holds until the next adjustment date.
    """
    known = history.join(employees.select(key), key, "left_semi")
    w = Window.partitionBy(key).orderBy("change_date", "history_id")
    last_of_day = known.withColumn("__next", F.lead("change_date").over(w)).where(
        F.col("__next").isNull() | (F.col("__next") != F.col("change_date")))
    w2 = Window.partitionBy(key).orderBy("change_date")
    adjusted = last_of_day.select(key, F.col("new_salary").alias("salary"),
                                  F.col("change_date").alias("seg_from"),
                                  F.lead("change_date").over(w2).alias("seg_until"))
    first = known.groupBy(key).agg(F.min("change_date").alias("seg_until"))
    base = (employees.select(key, "salary").join(first, key, "left")
            .select(key, "salary", F.lit(None).cast("date").alias("seg_from"), "seg_until"))
    return base.unionByName(adjusted)


def snapshot_spans(employees: DataFrame, versions: DataFrame, history: DataFrame,
                   first_month, last_month) -> DataFrame:
    """The month ends ``first_end`` to ``last_end`` at which an employee's version and salary stay the same.

    ``versions`` must have no gaps or overlaps and start at the hire date (the
    corrected history).  ``earlier`` is the salary of the month end before the span,
    NULL in the hire month or the first month.

    Versions and salaries meet as dated events of their employee, each carried on to the
    next event, so that only events are shuffled, not monthly rows.
    """
    lo, hi = F.lit(month_end_of(first_month)), F.lit(month_end_of(last_month))
    version = F.struct("department", "division", "valid_from")
    parts = [employees.select("employee_id", F.lit(None).cast("date").alias("day"), "hire_date", "salary"),
             versions.select("employee_id", F.col("valid_from").alias("day"), version.alias("version")),
             history.select("employee_id", F.col("change_date").alias("day"), F.col("history_id").alias("place"),
                            F.col("new_salary").alias("salary"))]
    events = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    in_order = Window.partitionBy("employee_id").orderBy("day", "place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), hi)
    spans = events.select("employee_id", "day", "place", until.alias("until"), *[
        F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("hire_date", "version", "salary")])
    spans = spans.where("day is not null and hire_date is not null and version is not null").withColumns({
        "first_end": F.greatest(F.last_day("day"), lo), "last_end": F.least(last_month_end_on_or_before(F.col("until")), hi)})
    # Events replaced before a month ends are in no monthly row.
    return spans.where("first_end <= last_end").select(
        "employee_id", "hire_date", "version.*", "salary", F.lag("salary").over(in_order).alias("earlier"), "first_end", "last_end")


def span_rows(spans: DataFrame) -> DataFrame:
    """The monthly history from spans that have a ``snapshot_date``."""
    prior = F.when(F.col("snapshot_date") == F.col("first_end"), F.col("earlier")).otherwise(F.col("salary"))
    return snapshot_columns(spans.withColumn("__prior", prior))


def monthly_snapshot(employees: DataFrame, versions: DataFrame, history: DataFrame,
                     first_month, last_month) -> DataFrame:
    """One row per employee and month end with the version and salary then in force (see ``snapshot_spans``)."""
    spans = snapshot_spans(employees, versions, history, first_month, last_month)
    return span_rows(spans.withColumn("snapshot_date", F.explode(month_ends_between(F.col("first_end"), F.col("last_end")))))


def snapshot_columns(rows: DataFrame) -> DataFrame:
    """The columns of the monthly history from version, salary, hire_date and the prior salary ``__prior``."""
    month = F.trunc("snapshot_date", "month")
    return rows.select(
        "employee_id", "snapshot_date", "department", "division", "valid_from", "salary",
        percent_change(F.col("salary"), F.col("__prior"), 4).try_cast("decimal(8,4)")
        .alias("salary_change_pct"),
        days_between(F.col("snapshot_date"), F.col("valid_from")).alias("days_in_department"),
        (month == F.trunc("hire_date", "month")).cast("tinyint").alias("is_new_hire"),
        ((F.trunc("valid_from", "month") == month) & (F.col("valid_from") > F.col("hire_date")))
        .cast("tinyint").alias("is_department_change"),
        F.coalesce(F.col("salary") > F.col("__prior"), F.lit(False)).cast("tinyint").alias("is_raise"))


def entry_dates(log: DataFrame, key: str, order: str, date: str = "change_date") -> DataFrame:
    """Add ``entered_on``: a log grows in ``order``, so a row came no earlier than any date before it."""
    before = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return log.withColumn("entered_on", F.max(date).over(before))


def late_months(log: DataFrame, first_month, last_month, key: str = "employee_id", date: str = "change_date") -> DataFrame:
    """Keys and month ends at which a row of ``log`` was in force but not yet entered."""
    late = covered_month_ends(F.col(date), F.date_sub("entered_on", 1), month_end_of(first_month), month_end_of(last_month))
    return log.where(F.col("entered_on") > F.col(date)).select(key, F.explode(late).alias("snapshot_date"))


def snapshot_as_known(months: DataFrame, employees: DataFrame, changes: DataFrame, history: DataFrame, first_month,
                      chain: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The monthly history of some (employee_id, snapshot_date) from log rows entered by that month end.

    Each pair is treated as an employee of its own with the logs then known; ``chain``
    makes department versions from employees and changes.
    """
    def as_then(rows: DataFrame) -> DataFrame:
        joined = rows.join(months, "employee_id")
        if "entered_on" in rows.columns:
            joined = joined.where("entered_on <= snapshot_date").drop("entered_on")
        pair = F.struct("employee_id", "snapshot_date")
        return joined.withColumn("employee_id", pair).drop("snapshot_date")

    people, at = as_then(employees), F.col("employee_id.snapshot_date")
    versions = chain(people, as_then(changes)).where((F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") >= at, F.lit(True)))
    segments = salary_segments(people, as_then(history))

    def salary_at(day: Column, name: str) -> DataFrame:
        return segments.where(F.coalesce(F.col("seg_from") <= day, F.lit(True)) & F.coalesce(F.col("seg_until") > day, F.lit(True))) \
            .select("employee_id", F.col("salary").alias(name))

    before = F.last_day(F.add_months(at, -1))
    rows = (people.select("employee_id", "hire_date").join(versions, "employee_id").join(salary_at(at, "salary"), "employee_id")
            .join(salary_at(before, "__earlier"), "employee_id")
            .withColumn("__prior", F.when((F.col("hire_date") <= before) & (before >= F.lit(month_end_of(first_month))), F.col("__earlier")))
            .withColumn("snapshot_date", at).withColumn("employee_id", F.col("employee_id.employee_id")))
    return snapshot_columns(rows)
