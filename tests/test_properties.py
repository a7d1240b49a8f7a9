"""Property tests over random small inputs (Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.cleaning import clean_dimension
from starloom.operators.scd import integrity_issues
from starloom.plans import hr

DEPTS = ["Ventas", "VENTAS ", "ventas", "Finanzas", "Tecnología", "Tecnologia", " Ventas"]
BASE = dt.date(2020, 1, 1)


def _loose(s):
    import unicodedata
    s = s.rstrip(" ").lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def expected_history(employees, changes):
    """The corrected history rules, stated directly in Python."""
    out = []
    for emp_id, hire, dept in employees:
        events = [(hire, 0, 0, dept)] + sorted(
            (d, 1, cid, new) for cid, e, new, d in changes if e == emp_id and d >= hire)
        events.sort()
        last_of_day = [ev for i, ev in enumerate(events) if i + 1 == len(events) or events[i + 1][0] != ev[0]]
        kept = []
        for ev in last_of_day:
            if not kept or _loose(ev[3]) != _loose(kept[-1][3]):
                kept.append(ev)
        for i, ev in enumerate(kept):
            end = kept[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(kept) else None
            out.append((emp_id, ev[3], ev[0], end, 1 if end is None else 0))
    return sorted(out, key=repr)


employee_st = st.lists(st.tuples(st.integers(0, 40), st.sampled_from(DEPTS)), min_size=1, max_size=4)
change_st = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 60), st.sampled_from(DEPTS)),
                     max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(employee_st, change_st)
def test_corrected_history_follows_the_rules(spark, emps, chs):
    employees = [(i + 1, BASE + dt.timedelta(days=d), dept) for i, (d, dept) in enumerate(emps)]
    changes = [(cid + 1, e, new, BASE + dt.timedelta(days=d)) for cid, (e, d, new) in enumerate(chs)]
    emp_df = spark.createDataFrame(
        [(e, "F", "L", None, h, d, "T", 1, "S", 1) for e, h, d in employees],
        "employee_id long, first_name string, last_name string, email string, hire_date date, "
        "department string, title string, salary int, site string, active int")
    ch_df = spark.createDataFrame([(c, e, None, n, d, None) for c, e, n, d in changes],
                                  "change_id long, employee_id long, old_department string, "
                                  "new_department string, change_date date, reason string")
    got = hr.assignments_corrected(emp_df, ch_df)
    rows = sorted(((r["employee_id"], r["department"], r["valid_from"], r["valid_to"], r["is_current"])
                   for r in got.collect()), key=repr)
    assert rows == expected_history(employees, changes)
    assert integrity_issues(got, "employee_id").count() == 0


dim_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)),
                            st.one_of(st.none(), st.sampled_from(["Ana", "ANA", "ana ", "Luis"])),
                            st.one_of(st.none(), st.sampled_from(DEPTS)),
                            st.one_of(st.none(), st.integers(0, 2))), max_size=10)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dim_st)
def test_cleaning_is_idempotent_and_keyed(spark, rows):
    df = spark.createDataFrame(rows, "customer_id long, name string, city string, age int")
    first = clean_dimension(df, "customer_id", ["name", "city"], {"name": "Sin Nombre"}).dimension
    again = clean_dimension(first, "customer_id", ["name", "city"], {"name": "Sin Nombre"}).dimension
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, again.collect()), key=repr)
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids)) and None not in ids
