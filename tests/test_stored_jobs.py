"""Restarts, reruns and exact rounding, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from starloom.functions.money import rounded_mean
from starloom.operators.scd import integrity_issues
from starloom.plans import sales_star
from starloom.session import scratch_dir
from starloom.sources.tables import read_version, write_table, write_version

SCHEMA = ("sale_id long, customer_id long, product_id long, seller_id long, quantity int, "
          "sold_at timestamp_ntz, loaded_at timestamp_ntz")


def sale(number: int, day: int):
    when = dt.datetime(2024, 1, day, 9, number)
    return number, 1, 1, 1, 1, when, when


def test_a_rerun_replaces_all_partitions(spark):
    root = scratch_dir(spark, "rerun-test")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(rows, root, "t", ["part"])
        path = write_table(rows.where("id = 1"), root, "t", ["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.id for r in spark.read.parquet(path).collect()] == [1]


def test_an_unfinished_version_is_not_read(spark):
    root = os.path.join(scratch_dir(spark, "version-test"), uuid.uuid4().hex)
    for value in (1, 2):
        write_version(spark.range(value), root, "t")
    spark.range(9).write.parquet(f"{root}/t/v=3")
    assert read_version(spark, root, "t").count() == 2
    write_version(spark.range(5), root, "t")
    assert read_version(spark, root, "t").count() == 5


def test_means_are_rounded_once(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 498, 11).otherwise(10).alias("days"))
    assert str(rows.agg(rounded_mean(F.col("days"))).first()[0]) == "10.00"
    half = spark.createDataFrame([(-1, "0.01"), (-1, "0.00")], "s int, v string").select((F.col("s") * F.col("v").cast("decimal(12,2)")).alias("v"))
    assert str(half.agg(rounded_mean(F.col("v"))).first()[0]) == "-0.01"


def test_versions_that_cover_no_day_do_not_overlap(spark):
    day = dt.date
    rows = [(1, day(2020, 1, 1), day(2019, 1, 1), 0), (1, day(2020, 1, 1), day(2020, 6, 1), 0),
            (1, day(2020, 3, 1), None, 1)]
    found = integrity_issues(spark.createDataFrame(rows, "employee_id int, valid_from date, valid_to date, is_current int"),
                             "employee_id").collect()
    assert [(r.overlaps, r.current_versions) for r in found] == [(1, 1)]


def test_a_checked_load_that_fails_leaves_the_earlier_fact(spark, monkeypatch):
    root = scratch_dir(spark, "checked-test")
    monkeypatch.setattr(sales_star, "job_dir", lambda spark, job: root)
    tables = {
        "stg_customers": spark.createDataFrame([(1, "Ana", "Lima", 30)], "customer_id long, name string, city string, age int"),
        "stg_products": spark.createDataFrame([(1, "Pen", "Office", "2.50")], "product_id long, product string, category string, price string")
        .withColumn("price", F.col("price").cast("decimal(10,2)")),
        "stg_sellers": spark.createDataFrame([(1, "Luz", "North")], "seller_id long, name string, department string"),
        "stg_transactions": spark.createDataFrame([sale(1, 1)], SCHEMA)}
    monkeypatch.setattr(sales_star, "read_sales_staging", lambda spark, folder: tables)
    assert tuple(sales_star.fact_load_checked(spark, "").first()) == (True, 0)
    unknown_customer = (2, 9, *sale(2, 2)[2:])
    tables["stg_transactions"] = spark.createDataFrame([sale(1, 1), unknown_customer], SCHEMA)
    assert tuple(sales_star.fact_load_checked(spark, "").first()) == (False, 1)
    assert [r.sale_id for r in read_version(spark, root, "fact_sales").collect()] == [1]
    # A plain load stores the facts and the rejects apart.
    sales_star.load_star(spark, tables, root + "/star")
    assert [r.sale_id for r in spark.read.parquet(root + "/star/fact_sales").collect()] == [1]
    assert [r.sale_id for r in spark.read.parquet(root + "/star/sale_rejects").collect()] == [2]
