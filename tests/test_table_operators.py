"""Generic table operators on small rows built here (NULLs and repeats included)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import joins
from starloom.operators.constraints import (TableSpec, apply_defaults, check_domain,
                                            check_foreign_key, check_not_null, check_primary_key,
                                            check_unique, missing_references, repeated_keys)
from starloom.operators.joins import join_as_of, latest_per_key, update_from_join, update_where
from starloom.sources.tables import (insert_ignore, insert_partial_columns, insert_select,
                                     read_version, rewrite_table, write_version)

D = dt.date


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_update_from_join_sets_null_and_keeps_row_count(spark):
    target = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (3, "C")], "k int, site string")
    source = spark.createDataFrame([(1, "X"), (2, None), (9, "Z")], "k int, site string")
    out = update_from_join(target, source, ["k"], {"site": "site"})
    assert out.count() == 4
    assert _rows(out, "k", "site") == _rows(
        spark.createDataFrame([(1, "X"), (2, None), (3, "C"), (3, "C")], "k int, site string"), "k", "site")


def test_update_where(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = update_where(df, F.col("v").isNull(), {"v": F.lit("filled")})
    assert _rows(out, "k", "v") == [(1, "a"), (2, "filled")]


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    rows = spark.createDataFrame([(1, "z"), (2, "b"), (2, "a"), (None, "n")], "k int, v string")
    once = insert_ignore(target, rows, ["k"])
    twice = insert_ignore(once, rows, ["k"])
    assert _rows(once, "k", "v") == _rows(twice, "k", "v")
    assert (1, "a") in _rows(once, "k", "v") and (2, "a") in _rows(once, "k", "v")


def test_partial_columns_and_insert_select(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DecimalType(10, 2)),
                           T.StructField("total", T.DecimalType(10, 2))])
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    landed = insert_partial_columns(rows, schema)
    assert landed.schema == schema and _rows(landed, "id", "price", "total") == [(1, None, None), (2, None, None)]
    more = spark.createDataFrame([(Decimal("1.00"), Decimal("2.00"), 3)], "total decimal(10,2), price decimal(10,2), id long")
    assert insert_select(landed, more).count() == 3


def test_versioned_rewrite_keeps_old_version_until_complete(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_version(spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string"), root, "t")
    rewritten = rewrite_table(spark, root, "t", lambda df: df.distinct())
    assert rewritten.count() == 1 and read_version(spark, root, "t").count() == 1
    assert os.path.isdir(os.path.join(root, "t", "v=1"))    # the earlier version is kept


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1, "a@x", "n"), (1, "b@x", None), (None, None, "m"), (2, None, "o")],
                               "id int, email string, name string")
    assert sorted(map(tuple, check_primary_key(df, ["id"]).collect()), key=repr) == [(1, 2), (None, 1)]
    assert check_unique(df, ["email"]).count() == 0
    assert [r["missing_columns"] for r in check_not_null(df, ["id", "name"]).collect()] == [["name"], ["id"]]
    parent = spark.createDataFrame([(1,)], "id int")
    assert _rows(check_foreign_key(df, parent, "id"), "id") == [(2,)]
    assert _rows(missing_references(df, parent, "id", "missing"), "id", "missing") == [(2, True)]
    assert _rows(repeated_keys(df, "id", "rep"), "id", "rep") == [(1, True)]


def test_check_domain_and_defaults(spark):
    spec = TableSpec("t", key=["id"], max_lengths={"name": 3}, decimals={"total": (4, 2)},
                     defaults={"active": 1})
    df = spark.createDataFrame([(1, "abcd", Decimal("1.00")), (2, "ab", Decimal("123.45")), (3, None, None)],
                               "id int, name string, total decimal(10,2)")
    assert _rows(check_domain(df, spec), "id", "column_name") == [(1, "name"), (2, "total")]
    withdef = apply_defaults(df.withColumn("explicit", F.lit(None)), spec, ["active", "explicit"])
    assert {r["active"] for r in withdef.collect()} == {1}
    assert {r["explicit"] for r in withdef.collect()} == {None}


def test_as_of_join_and_latest_per_key(spark):
    versions = spark.createDataFrame(
        [(1, "A", D(2020, 1, 1), D(2020, 6, 30)), (1, "B", D(2020, 7, 1), None), (2, "C", D(2021, 1, 1), None)],
        "id int, dept string, valid_from date, valid_to date")
    facts = spark.createDataFrame([(1, D(2020, 6, 30)), (1, D(2020, 7, 1)), (2, D(2020, 12, 31))],
                                  "id int, at date")
    out = join_as_of(facts, versions, "id", F.col("__d.at"))
    assert _rows(out, "at", "dept") == [(D(2020, 6, 30), "A"), (D(2020, 7, 1), "B")]
    log = spark.createDataFrame([(1, 10, "x"), (1, 12, "y"), (2, 5, "z")], "id int, seq int, v string")
    assert _rows(latest_per_key(log, "id", ["seq"]), "id", "v") == [(1, "y"), (2, "z")]


def test_many_flagged_keys_reach_their_rows_through_a_bit_set(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    df = spark.range(400).selectExpr("if(id < 5, null, id % 300) AS id", "id AS place")
    flagged = spark.range(0, 300, 3).selectExpr("id", "true AS odd_one")
    found = joins.join_flag(df, flagged, "id", "odd_one")
    expected = [(None if i < 5 else i % 300, i, True if i >= 5 and i % 300 % 3 == 0 else None) for i in range(400)]
    assert sorted(found.select("place", "id", "odd_one").collect()) == [(i, k, f) for k, i, f in expected]
    shuffled = joins.join_flag(df, flagged, "id", "odd_one")._jdf.queryExecution().optimizedPlan().toString()
    assert "__bits" in shuffled
