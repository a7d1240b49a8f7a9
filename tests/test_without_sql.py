"""Queries with no exact SQL: approximation bounds, keys, the model, and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starloom.plans import attrition, hr_incremental, hr_reports, sales_analytics, sales_reports, sales_snowflake, sales_star
from starloom.sources.staging import SCHEMAS, read_staging
from tests.conftest import assert_same_rows, duck_rows


def test_distinct_customers_within_five_percent(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {r["sale_month"]: r["customers"]
               for r in sales_analytics.approx_distinct_customers_by_month(spark, folder).collect()}
        exact = {r[0]: r[1] for r in duck_rows(folder, """
            SELECT CAST(date_trunc('month', sold_at) AS DATE), count(DISTINCT customer_id)
            FROM stg_transactions GROUP BY 1""")}
        assert got.keys() == exact.keys()
        for month, n in exact.items():
            assert abs(got[month] - n) <= 0.05 * n


def test_total_quantiles_within_rank_bound(spark, small_dir):
    got = {r["quantile"]: r["total_value"]
           for r in sales_reports.star_sale_total_quantiles(spark, small_dir).collect()}
    totals = sorted(r[0] for r in duck_rows(small_dir, sales_star.STAR_MODEL_SQL +
                                            "SELECT total FROM fact WHERE total IS NOT NULL"))
    n = len(totals)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_products_bounds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {r["product_id"]: r["units"] for r in sales_analytics.approx_top_products(spark, folder).collect()}
        exact = {r[0]: int(r[1]) for r in duck_rows(folder, """
            SELECT product_id, sum(quantity) FROM stg_transactions
            WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1""")}
        total = sum(exact.values())
        assert {p for p, u in exact.items() if u >= 0.01 * total} <= set(got)
        for p, units in got.items():
            assert exact[p] >= 0.009 * total and abs(units - exact[p]) <= 0.001 * total


def test_as_written_history_has_unique_keys(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        df = hr_reports.scd2_assignment_as_written(spark, folder)
        assert df.select("assignment_sk").distinct().count() == df.count()
        keys = sorted(r[0] for r in df.select("assignment_sk").collect())
        assert keys == list(range(1, len(keys) + 1))
        assert_same_rows(df.drop("assignment_sk").collect(), duck_rows(folder, hr_reports.SCD2_AS_WRITTEN_SQL))


def test_attrition_model_learns_a_planted_signal(spark):
    # Made-up employees: those who left had several pay cuts and many moves.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    employees, changes, salaries = [], [], []
    hid = cid = 0
    for i in range(1, 401):
        left = i % 3 == 0
        employees.append((i, f"N{i}", f"A{i}", None, dt.date(2015 + i % 8, 1 + i % 12, 1),
                          "Ventas" if i % 2 else "Finanzas", "T", Decimal("50000.00"), "S",
                          0 if left else (None if i % 50 == 1 else 1)))
        for k in range(4 if left else 1):
            cid += 1
            changes.append((cid, i, None, f"D{k}", dt.date(2023, 1 + k, 1), None))
        for k in range(3):
            hid += 1
            delta = -1000 if left else 1000
            salaries.append((hid, i, Decimal(50000 + delta * (k + 1)), dt.date(2022, 1 + k, 1), "MERIT"))
    for name, rows in (("stg_employees", employees), ("stg_department_changes", changes),
                       ("stg_salary_history", salaries)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    scored = attrition.employee_attrition_model(spark, folder)
    assert scored.count() == 400
    row = scored.agg(F.min("attrition_score"), F.max("attrition_score"), F.first("holdout_auc")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0
    assert row[2] is not None and row[2] > 0.9


def test_attrition_model_in_a_session_that_observed_a_query(spark, small_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = attrition.employee_attrition_model(spark, small_dir)
    assert scored.count() == read_staging(spark, small_dir, "stg_employees").count()


REPORTS = [sales_reports.star_sales_by_city, sales_reports.star_top_customers,
           sales_reports.kpi_sales_summary, hr_reports.hr_salary_evolution,
           hr_reports.hr_department_history, hr_reports.headcount_by_division_month]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plans_stay_in_the_jvm_and_prune_columns(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Staging scans read only the columns they need.
    assert "ReadSchema: struct<sale_id:bigint,customer_id:bigint,product_id:bigint,seller_id:bigint," \
           "quantity:int,sold_at:timestamp_ntz,loaded_at" not in plan


def test_monthly_rows_are_made_after_the_last_exchange(spark, small_dir):
    staging = {t: read_staging(spark, small_dir, t) for t in ("stg_employees", "stg_department_changes", "stg_salary_history")}
    plan = hr_reports.periodic_snapshot(spark, staging)._jdf.queryExecution().executedPlan().toString()
    above, months, _ = plan.partition("Generate explode")
    assert months and "Exchange" not in above and "Join" not in above


def test_a_month_is_picked_from_the_spans_without_a_join(spark, tmp_path):
    # Made-up spans: a raise after January, and a hire in February.
    spark.createDataFrame(
        [(1, dt.date(2020, 1, 5), "A", "B", dt.date(2020, 1, 5), Decimal(100), None, dt.date(2023, 1, 31), dt.date(2023, 1, 31)),
         (1, dt.date(2020, 1, 5), "A", "B", dt.date(2020, 1, 5), Decimal(150), Decimal(100), dt.date(2023, 2, 28), dt.date(2023, 4, 30)),
         (2, dt.date(2023, 2, 3), "A", "B", dt.date(2023, 2, 3), Decimal(70), None, dt.date(2023, 2, 28), dt.date(2023, 4, 30))],
        "employee_id long, hire_date date, department string, division string, valid_from date, salary decimal(12,2), "
        "earlier decimal(12,2), first_end date, last_end date").write.parquet(f"{tmp_path}/spans")
    spans = spark.read.parquet(f"{tmp_path}/spans")
    found = hr_incremental.month_rows(spans, dt.date(2023, 2, 28))
    assert sorted((r.employee_id, r.salary_change_pct, r.is_new_hire, r.is_raise) for r in found.collect()) == [
        (1, Decimal(50), 0, 1), (2, None, 1, 0)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_sales_are_not_shuffled_by_their_few_missing_references(spark, small_dir):
    sales = read_staging(spark, small_dir, "stg_transactions").withColumns(
        {c: F.lit(None).cast("decimal(10,2)") for c in ("price", "total", "__total_exact")})
    members = [read_staging(spark, small_dir, t) for t in ("stg_customers", "stg_products", "stg_sellers")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        classified = sales_snowflake.classify_snowflake_sales(sales, *members)
        plan = classified._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in plan


def test_star_sales_are_classified_without_a_shuffle(spark, small_dir):
    sales, *members = [read_staging(spark, small_dir, t) for t in ("stg_transactions", "stg_customers", "stg_products", "stg_sellers")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        classified = sales_star.classify_star_sales(sales, members[0], members[1], members[1].select("product_id").limit(0), members[2])
        plan = classified._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in plan
