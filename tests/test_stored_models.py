"""Stored sales models and the stored employee dimension, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import beside_versions
from starloom.plans import hr_dimension, sales_store
from starloom.plans.sales_reports import average_sale
from starloom.plans.sales_trends import rejects_trend, retention_by_cohort
from starloom.session import scratch_dir
from starloom.sources import models
from starloom.sources.staging import SCHEMAS, read_hr_staging
from starloom.sources.tables import read_if_stored
from tests.conftest import as_bag


def moment(month: int, day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def staged(spark, **rows):
    tables = {
        "stg_customers": [(1, "Ana", "Lima", 30), (2, "Luis", None, 40)],
        "stg_products": [(1, "Pen", "Office", None), (2, "Cup", "Kitchen", None)],
        "stg_sellers": [(1, "Luz", "North"), (2, "Sol", None)],
    } | rows
    made = {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in tables.items()}
    made["stg_products"] = made["stg_products"].withColumn(
        "price", F.when(F.col("product_id") == 1, 2.5).otherwise(4).cast("decimal(10,2)"))
    return made


def sale(number, customer=1, product=1, seller=1, quantity=1, sold=moment(1, 1), landed=None):
    return number, customer, product, seller, quantity, sold, landed or sold


def test_reports_come_from_the_stored_tables_alone(spark):
    root = scratch_dir(spark, "store-test")
    tables = staged(spark, stg_transactions=[sale(1), sale(2, product=2), sale(3, customer=2)])
    sales_store.store_star(spark, tables, f"{root}/star")
    sales_store.store_snowflake(spark, tables, f"{root}/snowflake")
    found = sales_store.report_from_store(spark, f"{root}/star", f"{root}/snowflake")
    assert all(root in name for name in found.inputFiles())
    rows = as_bag(found.collect())
    # A load that stops before it is published leaves the reports as they were.
    tables["stg_transactions"] = spark.createDataFrame([sale(9)], SCHEMAS["stg_transactions"])
    sales_store.load_star(spark, tables, f"{root}/star/{models.new_part()}")
    again = sales_store.report_from_store(spark, f"{root}/star", f"{root}/snowflake")
    assert as_bag(again.collect()) == rows
    count = {r.model: int(r.value) for r in again.where("item = 'sale_count'").collect()}
    assert count == {"star": 3, "snowflake": 2}     # the snowflake has no customer without a city


def test_sub_dimensions_of_a_stored_snowflake_have_a_row_for_null(spark):
    root = scratch_dir(spark, "null-test")
    stored = sales_store.store_snowflake(spark, staged(spark, stg_transactions=[sale(1)]), root)
    assert [tuple(r) for r in stored.table("dim_department").orderBy("department_id").collect()] == [(1, "North"), (2, None)]
    assert stored.table("dim_city").where("city IS NULL").count() == 1
    assert [r.seller_id for r in stored.table("dim_seller").collect()] == [1]


def test_recovered_sales_move_from_the_rejects_to_the_fact(spark):
    root = scratch_dir(spark, "recovery-test")
    sales = [sale(1),
             sale(2, quantity=1), sale(2, quantity=5, landed=moment(1, 9)),         # corrected
             sale(3), sale(3),                                                      # sent twice
             sale(4), sale(4, customer=99, landed=moment(1, 9)),                    # the last version fails
             sale(5), sale(5, product=None, landed=moment(1, 9)),                   # the last version has no product
             sale(6, customer=99), sale(None)]
    tables = staged(spark, stg_transactions=sales)
    first = sales_store.store_star(spark, tables, root)
    before = first.table("fact_sales").count()
    after = sales_store.recover_rejects(spark, root, tables["stg_transactions"])
    fact = {r.sale_id: r.quantity for r in after.table("fact_sales").collect()}
    assert (before, fact) == (1, {1: 1, 2: 5, 3: 1})
    left = after.table("sale_rejects").groupBy("sale_id").count().collect()
    assert {r.sale_id: r["count"] for r in left} == {4: 2, 5: 1, 6: 1, None: 1}
    again = sales_store.recover_rejects(spark, root, tables["stg_transactions"])
    assert again.load == after.load and again.table("fact_sales").count() == 3


def counted(spark, df):
    """``df`` and a counter of its rows that were read."""
    rows_read = spark.sparkContext.accumulator(0)

    def note(row):
        rows_read.add(1)
        return row
    return spark.createDataFrame(df.rdd.map(note), df.schema), rows_read


def test_a_recovery_reads_the_landed_sales_once(spark):
    root = scratch_dir(spark, "one-pass-test")
    rows = [sale(1), sale(2), sale(2, quantity=5, landed=moment(1, 9)), sale(3, customer=None), sale(3, customer=None),
            sale(4, product=9), sale(4, landed=moment(1, 9)), sale(None), sale(None)]
    tables = staged(spark, stg_transactions=rows)
    sales_store.store_star(spark, tables, root)
    landed, rows_read = counted(spark, tables["stg_transactions"])
    after = sales_store.recover_rejects(spark, root, landed)
    assert {r.sale_id: (r.customer_id, r.quantity) for r in after.table("fact_sales").collect()} == {
        1: (1, 1), 2: (1, 5), 3: (None, 1), 4: (1, 1)}
    assert rows_read.value == len(rows)


def test_a_recovery_that_stops_halfway_changes_nothing(spark, monkeypatch):
    root = scratch_dir(spark, "stop-test")
    tables = staged(spark, stg_transactions=[sale(1), sale(2), sale(2)])
    sales_store.store_star(spark, tables, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(sales_store, "publish", stop)
        sales_store.recover_rejects(spark, root, tables["stg_transactions"])
    stored = models.open_model(spark, root)
    assert (stored.table("fact_sales").count(), stored.table("sale_rejects").count()) == (1, 2)
    stored = sales_store.recover_rejects(spark, root, tables["stg_transactions"])
    assert (stored.table("fact_sales").count(), stored.table("sale_rejects").count()) == (2, 0)


def test_repeated_loads_change_neither_keys_nor_stamps(spark, small_dir):
    root = scratch_dir(spark, "employee-test")
    staging = read_hr_staging(spark, small_dir)
    loads = hr_dimension.YEARLY_LOADS[:3]
    for at in loads:
        stored = hr_dimension.refresh_employees(spark, staging, root, at)
    rows = as_bag(stored.collect())
    for at in loads:
        assert as_bag(hr_dimension.refresh_employees(spark, staging, root, at).collect()) == rows


def test_merging_numbers_new_members_only(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    schema = "id int, a string, b string"
    stored = hr_dimension.merge_dimension(None, spark.createDataFrame([(5, "x", None), (7, "y", "z"), (8, None, None)], schema),
                                          "id", "sk", first)
    merged = hr_dimension.merge_dimension(stored, spark.createDataFrame([(5, "x", None), (7, "y", None), (1, "n", "n")], schema),
                                          "id", "sk", second)
    found = {r.id: (r.sk, r.a, r.b, r.created_at.year, r.updated_at.year) for r in merged.collect()}
    assert found == {5: (1, "x", None, 2024, 2024), 7: (2, "y", None, 2024, 2025),
                     8: (3, None, None, 2024, 2024), 1: (4, "n", "n", 2025, 2025)}


def test_a_damaged_record_is_not_taken_for_a_fresh_start(spark):
    root = scratch_dir(spark, "damage-test")
    assert read_if_stored(spark, root) is None
    spark.range(1).selectExpr("string(id)").write.text(root)
    with pytest.raises(Exception):
        read_if_stored(spark, root)


def test_events_stand_beside_the_version_in_force(spark):
    day = dt.date
    versions = spark.createDataFrame([(1, "A", day(2020, 1, 1), day(2020, 5, 31)), (1, "B", day(2020, 6, 1), None),
                                      (2, "C", day(2020, 1, 1), day(2020, 2, 1))],
                                     "id int, name string, valid_from date, valid_to date")
    events = spark.createDataFrame([(10, 1, day(2019, 12, 31)), (11, 1, day(2020, 5, 31)), (12, 1, day(2020, 6, 1)),
                                    (13, 1, day(2020, 6, 1)), (14, 2, day(2020, 3, 1)), (15, 3, day(2020, 1, 1))],
                                   "n int, id int, at date")
    found = beside_versions(events, versions, "id", "at", "n").select("event.n", "version.name", "earlier.n")
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        10: (None, None), 11: ("A", 10), 12: ("B", 11), 13: ("B", 12), 14: (None, None), 15: (None, None)}


def test_a_month_without_sales_counts_as_a_trailing_month(spark):
    rows = [(moment(m, 1), outcome) for m, outcomes in
            {1: "lllr", 2: "lllr", 5: "llrr", 6: "rrr", 11: "r"}.items() for outcome in outcomes]
    sales = spark.createDataFrame(rows + [(None, "r")], "sold_at timestamp_ntz, outcome string").withColumn(
        "outcome", F.when(F.col("outcome") == "r", "rejected").otherwise("loaded"))
    found = {r.sale_month.month: (r.trailing_share, r.alert) for r in rejects_trend(sales).collect()}
    # May looks back to February only; June to March, so to May alone.
    assert found == {1: (None, False), 2: (0.25, False), 5: (0.25, True), 6: (0.5, True), 11: (None, False)}


def test_retention_adds_up(spark):
    rows = [(1, moment(1, 1), 5), (1, moment(1, 2), 5), (1, moment(3, 1), None), (2, moment(1, 9), 1),
            (3, moment(3, 3), 2), (None, moment(1, 1), 9), (4, None, 9)]
    fact = spark.createDataFrame(rows, "customer_id long, sold_at timestamp_ntz, total int").withColumn(
        "total", F.col("total").cast("decimal(10,2)"))
    found = {(r.cohort_month.month, r.months_since): (r.cohort_size, r.customers, r.revenue and int(r.revenue))
             for r in retention_by_cohort(fact).collect()}
    assert found == {(1, 0): (2, 2, 11), (1, 2): (2, 1, None), (3, 0): (1, 1, 2)}


def test_the_average_is_rounded_half_away_from_zero(spark):
    fact = spark.range(20_000).select(F.when(F.col("id") == 0, -0.01).otherwise(0).cast("decimal(10,2)").alias("total"))
    assert str(average_sale(fact).first()[0]) == "-0.000001"
