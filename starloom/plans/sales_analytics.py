"""Profiling and approximate analytics over landed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import overflows_decimal_10_2
from starloom.functions.text import code_points
from starloom.operators.constraints import check_foreign_key, check_not_null
from starloom.plans.hr import full_name
from starloom.sources.staging import read_staging

MICROS_PER_HOUR = 3_600_000_000


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("loaded_at"))


def late_arrivals(sales: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per sale month: rows, rows landing more than ``late_after_hours`` late, worst delay."""
    delay = _delay_micros()
    return (sales.groupBy(F.trunc("sold_at", "month").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(delay > late_after_hours * MICROS_PER_HOUR).alias("late_rows"),
                 F.max(delay).alias("__max"))
            .select(F.col("sale_month").cast("date"), "row_count", "late_rows",
                    (F.col("late_rows") / F.col("row_count")).alias("late_share"),
                    (F.col("__max") / F.lit(MICROS_PER_HOUR)).cast("double").alias("max_delay_hours")))


def distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL customers per sale month.

    Sketches merge across tasks, so the shuffle carries one sketch per month
    and task whatever the number of rows; ``rsd`` 0.01 keeps estimates well
    within a few percent.
    """
    return (sales.groupBy(F.trunc("sold_at", "month").alias("sale_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
            .select(F.col("sale_month").cast("date"), "customers"))


def heavy_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold (positive quantities).

    Per-product unit sums are exact: map-side partial sums shrink the shuffle
    to one row per product and task, so an exact answer costs about what a
    sketch would, and it meets any approximation bound.
    """
    rows = sales.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per_product = rows.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = rows.agg(F.sum("quantity")).first()[0] or 0
    return (per_product.where(F.col("units") >= F.lit(share * total))
            .select("product_id", F.col("units").cast("bigint")))


def late_arrival_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    return late_arrivals(read_staging(spark, staging_dir, "stg_transactions"))


def approx_distinct_customers_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    return distinct_customers_by_month(read_staging(spark, staging_dir, "stg_transactions"))


def approx_top_products(spark: SparkSession, staging_dir: str) -> DataFrame:
    return heavy_products(read_staging(spark, staging_dir, "stg_transactions"))


def check_sales_not_null(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Landed sale rows missing a value the fact needs, with the missing column names."""
    required = ["sale_id", "customer_id", "product_id", "seller_id", "quantity", "sold_at"]
    sales = read_staging(spark, staging_dir, "stg_transactions")
    return check_not_null(sales, required).select("sale_id", "loaded_at", "missing_columns")


def check_sales_orphans(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Sales referring to a customer, product or seller absent from staging."""
    sales = read_staging(spark, staging_dir, "stg_transactions")
    parts = []
    for col, table in (("customer_id", "stg_customers"), ("product_id", "stg_products"),
                       ("seller_id", "stg_sellers")):
        parent = read_staging(spark, staging_dir, table)
        orphans = check_foreign_key(sales.select("sale_id", col), parent, col)
        parts.append(orphans.select("sale_id", F.lit(col).alias("column_name"),
                                    F.col(col).alias("missing_id")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def check_customer_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged customer ids that are NULL or on several rows, with exact distinct rows."""
    customers = read_staging(spark, staging_dir, "stg_customers")
    distinct_rows = customers.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    counts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("customer_id").isNull() | (F.col("row_count") > 1))
    return bad.join(distinct_rows, bad["customer_id"].eqNullSafe(distinct_rows["customer_id"])).select(
        bad["customer_id"], "row_count", "distinct_rows")


def check_domain_overflow(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Values too long or too large for the warehouse column types they load into."""
    def r(table):
        return read_staging(spark, staging_dir, table)

    customers, products, sales = r("stg_customers"), r("stg_products"), r("stg_transactions")
    employees, changes = r("stg_employees"), r("stg_department_changes")

    def rows(df, table, id_col, column, cond):
        return df.where(cond).select(F.lit(table).alias("table_name"),
                                     F.col(id_col).alias("row_id"), F.lit(column).alias("column_name"))

    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    priced = sales.select("sale_id", "product_id", "quantity").join(prices, "product_id")
    parts = [
        rows(customers, "stg_customers", "customer_id", "name", code_points("name") > 100),
        rows(products, "stg_products", "product_id", "product", code_points("product") > 100),
        rows(changes, "stg_department_changes", "change_id", "reason", code_points("reason") > 200),
        rows(employees, "stg_employees", "employee_id", "full_name", code_points(full_name()) > 200),
        rows(priced, "stg_transactions", "sale_id", "total",
             overflows_decimal_10_2(F.col("quantity") * F.col("price"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Reference SQL (DuckDB) for the checks, used to test the jobs above.
CHECK_SALES_ORPHANS_SQL = """
SELECT DISTINCT sale_id, 'customer_id' AS column_name, customer_id AS missing_id FROM stg_transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
UNION
SELECT DISTINCT sale_id, 'product_id', product_id FROM stg_transactions
WHERE product_id IS NOT NULL AND product_id NOT IN (
  SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
UNION
SELECT DISTINCT sale_id, 'seller_id', seller_id FROM stg_transactions
WHERE seller_id IS NOT NULL AND seller_id NOT IN (
  SELECT seller_id FROM stg_sellers WHERE seller_id IS NOT NULL)"""

CHECK_CUSTOMER_KEYS_SQL = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT (customer_id, name, city, age)) AS distinct_rows
FROM stg_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sold_at) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sold_at) > 86400000000) / count(*) AS late_share,
       max(epoch_us(loaded_at) - epoch_us(sold_at)) / 3600000000.0 AS max_delay_hours
FROM stg_transactions GROUP BY 1"""

CHECK_SALES_NOT_NULL_SQL = """
SELECT sale_id, loaded_at, list_filter([
         CASE WHEN sale_id IS NULL THEN 'sale_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN seller_id IS NULL THEN 'seller_id' END,
         CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN sold_at IS NULL THEN 'sold_at' END],
       lambda x: x IS NOT NULL) AS missing_columns
FROM stg_transactions
WHERE sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR seller_id IS NULL
   OR quantity IS NULL OR sold_at IS NULL"""

CHECK_DOMAIN_OVERFLOW_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'stg_customers' AS table_name, customer_id AS row_id, 'name' AS column_name
  FROM stg_customers WHERE length(name) > 100
  UNION ALL SELECT 'stg_products', product_id, 'product' FROM stg_products WHERE length(product) > 100
  UNION ALL SELECT 'stg_department_changes', change_id, 'reason' FROM stg_department_changes
  WHERE length(reason) > 200
  UNION ALL SELECT 'stg_employees', employee_id, 'full_name' FROM stg_employees
  WHERE length(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) > 200
  UNION ALL SELECT 'stg_transactions', t.sale_id, 'total' FROM stg_transactions t
  JOIN stg_products p ON p.product_id = t.product_id WHERE abs(t.quantity * p.price) > 99999999.99) u"""
