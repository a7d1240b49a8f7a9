"""Stored tables over several loads, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import hr_dimension, hr_restatement, hr_source_load, sales_refresh
from starloom.session import scratch_dir
from starloom.sources.models import open_model
from starloom.sources.staging import SCHEMAS
from tests.conftest import as_bag
from tests.test_stored_models import moment, sale, staged


def employee(number, last="Paz", email=None, hired=dt.date(2020, 1, 10), department="Ventas"):
    return number, "Ana", last, email or f"e{number}@x.org", hired, department, "Analyst", None, "Lima", 1


def workforce(spark, employees, moves=(), raises=()):
    rows = {"stg_employees": list(employees), "stg_department_changes": list(moves), "stg_salary_history": list(raises)}
    tables = {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}
    tables["stg_employees"] = tables["stg_employees"].withColumn("salary", F.lit(1000).cast("decimal(12,2)"))
    return tables


def test_full_names_follow_corrected_parts_and_other_rows_keep_their_stamps(spark):
    root = scratch_dir(spark, "names-test")
    people = workforce(spark, [employee(1, " Paz-Rey "), employee(2, "Sol"), employee(3, "-Luz")])["stg_employees"]
    stored = hr_dimension.store_names(spark, people, root, moment(1, 1))
    once = hr_dimension.correct_names(spark, hr_dimension.first_surnames(stored), root, moment(2, 1))
    assert {r.employee_id: (r.full_name, r.updated_at) for r in once.collect()} == {
        1: ("Ana Paz", moment(2, 1)), 2: ("Ana Sol", moment(1, 1)), 3: ("Ana -Luz", moment(1, 1))}
    rows = as_bag(once.collect())
    twice = hr_dimension.correct_names(spark, hr_dimension.first_surnames(once), root, moment(3, 1))
    assert as_bag(twice.collect()) == rows


def test_a_load_that_breaks_a_rule_leaves_the_stored_table(spark):
    root = scratch_dir(spark, "checked-test")
    good = workforce(spark, [employee(1), employee(2)])
    assert hr_source_load.load_checked(spark, good, hr_source_load.SOURCE_TABLES, root).where("not stored").isEmpty()
    bad = workforce(spark, [employee(1, email="Á@x.org"), employee(2, email="a@x.org "), employee(3, "x" * 101), employee(4)],
                    [(1, 1, None, "Marketing", dt.date(2021, 1, 1), None)])
    found = hr_source_load.load_checked(spark, bad, hr_source_load.SOURCE_TABLES, root)
    broken = {(r.table_name, r.column_name, r.rule): r.violations for r in found.collect() if r.violations}
    assert broken == {("stg_employees", "email", "unique"): 2, ("stg_employees", "last_name", "length"): 1}
    stored = open_model(spark, root)
    assert stored.table("stg_employees").count() == 2 and stored.table("stg_department_changes").count() == 1
    kept = {r.employee_id: r.broken_rules for r in stored.table("stg_employees_violations").collect()}
    assert kept == {1: ["email:unique"], 2: ["email:unique"], 3: ["last_name:length"]}


def test_late_entries_restate_only_the_months_they_change(spark):
    root = scratch_dir(spark, "late-test")
    # The move of 5 March and the raise of 20 February were entered after later rows, in May and in April.
    tables = workforce(spark, [employee(1), employee(2)],
                       [(1, 1, None, "Marketing", dt.date(2020, 5, 2), None), (2, 1, None, "Finanzas", dt.date(2020, 3, 5), None)],
                       [(1, 2, None, dt.date(2020, 4, 9), None), (2, 2, None, dt.date(2020, 2, 20), None)])
    pay = F.when(F.col("history_id") == 1, 1500).otherwise(1200).cast("decimal(12,2)")
    tables["stg_salary_history"] = tables["stg_salary_history"].withColumn("new_salary", pay)
    stored = hr_restatement.keep_history(tables, root, "2020-01-01", "2020-08-01")
    found = {(r.employee_id, r.snapshot_date.month): r[2:] for r in hr_restatement.restated_values(stored).collect()}
    assert {key: (a, b, int(c), int(d)) for key, (a, b, c, d) in found.items()} == {
        (1, 3): ("Ventas", "Finanzas", 1000, 1000), (1, 4): ("Ventas", "Finanzas", 1000, 1000),
        (2, 2): ("Ventas", "Ventas", 1000, 1200), (2, 3): ("Ventas", "Ventas", 1000, 1200)}
    loads = {part.split("/")[0] for part in stored.parts[hr_restatement.HISTORY]}
    by_load = [{part[-7:] for part in stored.parts[hr_restatement.HISTORY] if part.startswith(load)} for load in loads]
    assert sorted(map(sorted, by_load)) == [["2020-01", "2020-05", "2020-06", "2020-07", "2020-08"], ["2020-02", "2020-03", "2020-04"]]
    full = hr_restatement.monthly_snapshot(
        tables["stg_employees"], hr_restatement.hr.assignments_corrected(tables["stg_employees"], tables["stg_department_changes"]),
        tables["stg_salary_history"], "2020-01-01", "2020-08-01")
    assert as_bag(stored.table(hr_restatement.HISTORY).select(*full.columns).collect()) == as_bag(full.collect())


def test_the_stored_history_is_compared_without_shuffling_it(spark):
    history = spark.range(1, 31).selectExpr("id % 3 AS employee_id", "last_day(add_months(date'2020-01-01', int(id / 3))) AS snapshot_date")
    late = history.where("employee_id = 1 AND month(snapshot_date) IN (3, 5)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = hr_restatement.rows_near(history, late)
        plan = near._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.employee_id, r.snapshot_date.month) for r in near.collect()) == [(1, 3), (1, 4), (1, 5)]
    assert "Exchange hashpartitioning" not in plan


def test_cities_keep_their_keys_when_others_arrive(spark):
    root = scratch_dir(spark, "keys-test")
    people = [(1, "Ana", "Lima", 30), (2, "Luis", "Cusco", 40), (3, "Eva", "LIMA ", 50), (4, "Leo", None, 20)]
    tables = staged(spark, stg_customers=people, stg_transactions=[
        sale(1, landed=moment(1, 5)), sale(2, 2, landed=moment(2, 5)), sale(3, 3, landed=moment(2, 6)), sale(4, 4, landed=moment(2, 6))])
    first = sales_refresh.refresh_snowflake(spark, tables, root, moment(2, 1))
    assert [(r.city_id, r.city) for r in first.table("dim_city").collect()] == [(1, "Lima")]
    second = sales_refresh.refresh_snowflake(spark, tables, root, moment(3, 1))
    assert {(r.city_id, r.city, r.first_load) for r in second.table("dim_city").collect()} == {
        (1, "Lima", 1), (2, "Cusco", 2), (3, None, 2)}
    assert sales_refresh.refresh_snowflake(spark, tables, root, moment(3, 1)).load == second.load
