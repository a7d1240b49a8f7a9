"""Operator properties on rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from starloom.functions.text import spelling_map
from starloom.operators.cleaning import clean_dimension
from starloom.operators.keys import surrogate_keys
from starloom.operators.modelling import date_dimension, extract_subdimension
from starloom.operators.scd import integrity_issues

D = dt.date


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    one = surrogate_keys(df.repartition(1), "k", ["v"]).collect()
    many = surrogate_keys(df.repartition(7), "k", ["v"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    keys = sorted(r["k"] for r in one)
    assert keys == list(range(1, 5001))
    assert [r["v"] for r in sorted(one, key=lambda r: r["k"])] == sorted(r["v"] for r in one)


def test_loose_text_groups(spark):
    df = spark.createDataFrame([("Río Ka",), ("RÍO KA",), ("Rio Ka  ",), (" Río Ka",), (None,)], "city string")
    shown = {r["spelling"]: r["shown"] for r in spelling_map(df, "city").collect()}
    assert shown["Río Ka"] == shown["RÍO KA"] == shown["Rio Ka  "] == "Rio Ka  "
    assert shown[" Río Ka"] == " Río Ka"   # leading spaces count
    sub = extract_subdimension(df, "city", "city_id").orderBy("city_id").collect()
    assert [(r["city_id"], r["city"]) for r in sub] == [(1, " Río Ka"), (2, "Rio Ka  "), (3, None)]


def test_clean_dimension_is_idempotent_and_rejects_conflicts(spark):
    rows = [(1, None, "A", 30), (1, "Sin Nombre", "a ", 30), (2, "Ana", "B", 20), (2, "Ana", "B", 21),
            (None, "x", "C", 1), (3, "Luis", None, None), (3, "LUIS", None, None)]
    df = spark.createDataFrame(rows, "customer_id long, name string, city string, age int")
    res = clean_dimension(df, "customer_id", ["name", "city"], {"name": "Sin Nombre"})
    dim = sorted(map(tuple, res.dimension.collect()))
    assert dim == [(1, "Sin Nombre", "A", 30), (3, "LUIS", None, None)]
    assert [r["customer_id"] for r in res.rejects.collect()] == [2]
    again = clean_dimension(res.dimension, "customer_id", ["name", "city"], {"name": "Sin Nombre"})
    assert sorted(map(tuple, again.dimension.collect())) == dim


def test_calendar_matches_known_days(spark):
    cal = {r["full_date"]: r for r in date_dimension(spark, "2018-01-01", "2024-12-31").collect()}
    assert len(cal) == 2557 and sum(r["is_weekend"] for r in cal.values()) == 730
    r = cal[D(2021, 1, 3)]
    assert (r["iso_week"], r["day_of_week"], r["day_name"], r["is_weekend"]) == (53, 1, "Sunday", 1)
    r = cal[D(2024, 12, 31)]
    assert (r["quarter"], r["month_name"], r["iso_week"], r["day_of_week"]) == (4, "December", 1, 3)
    assert date_dimension(spark, "2024-01-02", "2024-01-01").count() == 0


def _brute_integrity(versions):
    out = {}
    for key, group in itertools.groupby(sorted(versions, key=lambda v: (v[0], v[1])), key=lambda v: v[0]):
        vs = [(f, t or D(9999, 12, 31), c) for _, f, t, c in group]
        cur = sum(c for _, _, c in vs)
        overlaps = sum(1 for a, b in itertools.combinations(vs, 2) if a[0] <= b[1] and b[0] <= a[1])
        ordered = sorted(vs)
        gaps = sum(1 for a, b in zip(ordered, ordered[1:]) if (b[0] - a[1]).days > 1)
        if cur != 1 or overlaps or gaps:
            out[key] = (cur, overlaps, gaps)
    return out


def test_integrity_sweep_matches_pairwise_count(spark):
    versions = [
        (1, D(2020, 1, 1), D(2020, 5, 31), 0), (1, D(2020, 6, 1), None, 1),          # clean
        (2, D(2020, 1, 1), None, 1), (2, D(2021, 1, 1), None, 1), (2, D(2022, 1, 1), None, 1),
        (3, D(2020, 1, 1), D(2020, 1, 31), 0), (3, D(2020, 3, 1), None, 1),           # gap
        (4, D(2020, 1, 1), D(2020, 2, 1), 0), (4, D(2020, 2, 1), D(2020, 2, 1), 0),   # touching
        (4, D(2020, 2, 1), None, 1), (5, D(2020, 1, 1), D(2020, 1, 1), 0),            # no current
    ]
    df = spark.createDataFrame(versions, "employee_id long, valid_from date, valid_to date, is_current int")
    got = {r["employee_id"]: (r["current_versions"], r["overlaps"], r["gaps"])
           for r in integrity_issues(df, "employee_id").collect()}
    assert got == _brute_integrity(versions)
