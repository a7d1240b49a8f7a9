"""Golden results on the small seed rows of both warehouses.

The rows below are the small seed data the warehouses were first built on;
the emails and timestamps are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from starloom.plans import hr_reports, sales_reports, sales_snowflake, sales_star
from starloom.sources.staging import SCHEMAS

D, T = dt.date, dt.datetime


def _ts(day):
    return T(2024, 1, day, 10, 0, 0)


SALES = {
    "stg_customers": [(1, "Carlos", "San Salvador", 25), (2, "Ana", "Santa Ana", 30),
                      (3, None, "San Miguel", 22), (4, "Pedro", "La Libertad", 40),
                      (4, "Pedro", "La Libertad", 40)],
    "stg_products": [(1, "Laptop", "Tecnologia", Decimal("1200.00")),
                     (2, "Mouse", "Tecnologia", Decimal("25.00")),
                     (3, "Silla", "Muebles", Decimal("150.00")),
                     (4, None, "Tecnologia", Decimal("75.00"))],
    "stg_sellers": [(1, "Maria", "Ventas"), (2, "Jose", "Ventas"), (3, None, "Marketing")],
    "stg_transactions": [(1, 1, 1, 1, 2, _ts(1), _ts(1)), (2, 2, 2, 1, 5, _ts(2), _ts(2)),
                         (3, 3, 3, 2, 1, _ts(3), _ts(3)), (4, 4, 1, 2, 1, _ts(4), _ts(4)),
                         (5, 1, 2, 1, 3, _ts(5), _ts(5))],
}

HR = {
    "stg_employees": [
        (1, "Carlos", "Mendoza", "e1@example.com", D(2020, 1, 15), "Tecnología", "Dev Senior",
         Decimal("75000.00"), "Ciudad de México", 1),
        (2, "Ana", "García", "e2@example.com", D(2019, 3, 10), "Ventas", "Ejecutiva Sr",
         Decimal("65000.00"), "Guadalajara", 1),
        (3, "Roberto", "López", "e3@example.com", D(2021, 6, 1), "Finanzas", "Analista",
         Decimal("55000.00"), "Ciudad de México", 1),
        (4, "María", "Sánchez", "e4@example.com", D(2018, 9, 20), "RRHH", "Coordinadora",
         Decimal("60000.00"), "Monterrey", 1),
        (5, "Javier", "Torres", "e5@example.com", D(2022, 2, 14), "Tecnología", "Dev Junior",
         Decimal("45000.00"), "Guadalajara", 1)],
    "stg_department_changes": [
        (1, 1, "Tecnología", "Arquitectura", D(2022, 6, 1), "Promoción interna"),
        (2, 2, "Ventas", "Marketing", D(2023, 1, 15), "Reestructuración"),
        (3, 1, "Arquitectura", "CTO Office", D(2023, 9, 1), "Proyecto estratégico"),
        (4, 3, "Finanzas", "Contraloría", D(2023, 4, 1), "Reestructuración")],
    "stg_salary_history": [
        (1, 1, Decimal("82000.00"), D(2022, 6, 1), "PROMOCION"),
        (2, 1, Decimal("90000.00"), D(2023, 9, 1), "MERITO"),
        (3, 2, Decimal("70000.00"), D(2023, 1, 15), "PROMOCION"),
        (4, 3, Decimal("60000.00"), D(2023, 6, 1), "INFLACION"),
        (5, 4, Decimal("67000.00"), D(2022, 12, 1), "MERITO"),
        (6, 5, Decimal("50000.00"), D(2023, 3, 1), "MERITO")],
    "site_updates": [(1, 1, "Monterrey", T(2024, 1, 1, 9, 0, 0))],
}


@pytest.fixture(scope="module")
def seed_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in {**SALES, **HR}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sales_audit_and_fact(spark, seed_dir):
    audit = {r["table_name"]: r["row_count"] for r in sales_reports.sales_staging_audit(spark, seed_dir).collect()}
    assert audit == {"stg_customers": 5, "stg_products": 4, "stg_sellers": 3, "stg_transactions": 5}
    fact = sales_star.sales_star_load(spark, seed_dir)
    assert rows(fact, "sale_id", "total") == [(1, Decimal("2400.00")), (2, Decimal("125.00")),
                                              (3, Decimal("150.00")), (4, Decimal("1200.00")),
                                              (5, Decimal("75.00"))]
    summary = sales_reports.kpi_sales_summary(spark, seed_dir).first()
    assert tuple(summary) == (5, Decimal("3950.00"), Decimal("790.000000"))


def test_star_reports(spark, seed_dir):
    assert rows(sales_reports.star_sales_by_city(spark, seed_dir), "city", "revenue") == sorted([
        ("San Salvador", Decimal("2475.00")), ("La Libertad", Decimal("1200.00")),
        ("San Miguel", Decimal("150.00")), ("Santa Ana", Decimal("125.00"))])
    top = sales_reports.star_top_customers(spark, seed_dir).collect()
    assert [(r[0], r[1]) for r in top] == [("Carlos", Decimal("2475.00")), ("Pedro", Decimal("1200.00")),
                                           ("Sin Nombre", Decimal("150.00")), ("Ana", Decimal("125.00"))]
    assert rows(sales_reports.star_revenue_by_category(spark, seed_dir), "category", "revenue") == [
        ("Muebles", Decimal("150.00")), ("Tecnologia", Decimal("3800.00"))]
    assert [tuple(r) for r in sales_reports.star_seller_performance(spark, seed_dir).collect()] == [
        ("Maria", Decimal("2600.00")), ("Jose", Decimal("1350.00"))]


def test_snowflake_reports_agree(spark, seed_dir):
    assert rows(sales_snowflake.sales_snowflake_load(spark, seed_dir), "sale_id", "total") == [
        (1, Decimal("2400.00")), (2, Decimal("125.00")), (3, Decimal("150.00")),
        (4, Decimal("1200.00")), (5, Decimal("75.00"))]
    top = sales_snowflake.snowflake_top_customers(spark, seed_dir).collect()
    assert [tuple(r) for r in top] == [
        ("Carlos", "San Salvador", Decimal("2475.00")), ("Pedro", "La Libertad", Decimal("1200.00")),
        ("Sin Nombre", "San Miguel", Decimal("150.00")), ("Ana", "Santa Ana", Decimal("125.00"))]
    assert [tuple(r) for r in sales_snowflake.snowflake_seller_performance(spark, seed_dir).collect()] == [
        ("Maria", "Ventas", Decimal("2600.00")), ("Jose", "Ventas", Decimal("1350.00"))]
    assert sales_snowflake.city_subdimension(spark, seed_dir).count() == 4
    assert sales_snowflake.category_subdimension(spark, seed_dir).count() == 2
    recon = sales_snowflake.star_snowflake_reconcile(spark, seed_dir).collect()
    assert all(r["difference"] == 0 for r in recon) and len(recon) == 4


OPEN = D(9999, 12, 31)


def test_department_history_as_written(spark, seed_dir):
    got = rows(hr_reports.hr_department_history(spark, seed_dir), "employee_id", "department",
               "valid_from", "valid_to_reported", "is_current", "days_in_department")
    assert got == sorted([
        (1, "Tecnología", D(2020, 1, 15), D(2022, 5, 31), 0, 867),
        (1, "Arquitectura", D(2022, 6, 1), OPEN, 1, 944),
        (1, "CTO Office", D(2023, 9, 1), OPEN, 1, 487),
        (2, "Ventas", D(2019, 3, 10), D(2023, 1, 14), 0, 1406),
        (2, "Marketing", D(2023, 1, 15), OPEN, 1, 716),
        (3, "Finanzas", D(2021, 6, 1), D(2023, 3, 31), 0, 668),
        (3, "Contraloría", D(2023, 4, 1), OPEN, 1, 640),
        (4, "RRHH", D(2018, 9, 20), OPEN, 1, 2294),
        (5, "Tecnología", D(2022, 2, 14), OPEN, 1, 1051)])


def test_department_history_corrected(spark, seed_dir):
    got = {(r["employee_id"], r["department"]): r
           for r in hr_reports.scd2_assignment_history(spark, seed_dir).collect()}
    arch = got[(1, "Arquitectura")]
    assert (arch["valid_to"], arch["is_current"]) == (D(2023, 8, 31), 0)
    assert len(got) == 9
    assert hr_reports.scd2_integrity_check(spark, seed_dir).count() == 1   # employee 1 as written


def test_salary_evolution_in_text_order(spark, seed_dir):
    got = [(r["full_name"], r["site"], r["previous_salary"], r["salary"], r["change_label"])
           for r in hr_reports.hr_salary_evolution(spark, seed_dir).collect()]
    assert got == [
        ("Roberto López", "Ciudad de México", Decimal("55000.00"), Decimal("60000.00"), "9.09%"),
        ("Ana García", "Guadalajara", Decimal("65000.00"), Decimal("70000.00"), "7.69%"),
        ("Carlos Mendoza", "Monterrey", Decimal("75000.00"), Decimal("90000.00"), "20.00%"),
        ("María Sánchez", "Monterrey", Decimal("60000.00"), Decimal("67000.00"), "11.67%"),
        ("Javier Torres", "Guadalajara", Decimal("45000.00"), Decimal("50000.00"), "11.11%")]
    corrected = {r["employee_id"]: r for r in hr_reports.scd3_salary_previous(spark, seed_dir).collect()}
    assert corrected[1]["previous_salary"] == Decimal("82000.00")


def test_snapshot_as_written_and_corrected(spark, seed_dir):
    fact = hr_reports.hr_warehouse_load(spark, seed_dir)
    flags = rows(fact, "employee_id", "is_new_hire", "is_department_change", "is_raise")
    assert flags == [(1, 0, 1, 1), (1, 0, 1, 1), (2, 0, 1, 1), (3, 0, 1, 1), (4, 1, 0, 1), (5, 1, 0, 1)]
    pct = {r["employee_id"]: r["salary_change_pct"] for r in fact.collect()}
    assert pct == {1: Decimal("20.0000"), 2: Decimal("7.6923"), 3: Decimal("9.0909"),
                   4: Decimal("11.6667"), 5: Decimal("11.1111")}
    corrected = hr_reports.hr_warehouse_load_corrected(spark, seed_dir)
    assert corrected.count() == 5
    assert {r["employee_id"]: r["salary_change_pct"] for r in corrected.collect()}[1] == Decimal("9.7561")
    assert hr_reports.hr_warehouse_load(spark, seed_dir, as_of="2025-01-01").count() == 0


def test_hr_summaries(spark, seed_dir):
    assert rows(hr_reports.hr_division_movements(spark, seed_dir), "division", "total_versions",
                "current_versions", "historical_versions") == sorted([
        ("Tecnología y Sistemas", 4, 3, 1), ("Comercial", 2, 1, 1), ("Administración", 2, 1, 1),
        ("Corporativo", 1, 1, 0)])
    assert rows(hr_reports.hr_salary_by_department(spark, seed_dir), "department", "average_salary") == sorted([
        ("Arquitectura", Decimal("90000.00")), ("CTO Office", Decimal("90000.00")),
        ("Marketing", Decimal("70000.00")), ("RRHH", Decimal("67000.00")),
        ("Contraloría", Decimal("60000.00")), ("Tecnología", Decimal("50000.00"))])
    assert rows(hr_reports.hr_scd_summary(spark, seed_dir), "scd_type", "affected_rows") == [
        ("SCD Tipo 1", 5), ("SCD Tipo 2", 3), ("SCD Tipo 3", 5)]


def test_monthly_history_counts(spark, seed_dir):
    snap = hr_reports.periodic_snapshot_monthly(spark, seed_dir)
    per = {r["employee_id"]: r["count"] for r in snap.groupBy("employee_id").count().collect()}
    assert per == {1: 60, 2: 70, 3: 43, 4: 76, 5: 35}
