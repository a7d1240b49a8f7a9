"""Reports over the sales star.

Facts are summed by integer key first (hash aggregation with map-side
partial sums, so the walk-in customer's many rows become one partial per
task); only the reduced rows meet the dimension and the loose text grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import text_key, with_shown_spelling
from starloom.operators.modelling import date_dimension
from starloom.plans.sales_star import STAR_MODEL_SQL, star_from_staging
from starloom.sources.staging import read_sales_staging

# Type of a sum of decimal(10,2) line totals; sums of partial sums are cast
# back to it so reports keep one type however they were reduced.
MONEY_SUM = "decimal(20,2)"


def _sum_by(fact: DataFrame, key: str, out: str) -> DataFrame:
    return (fact.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum("total").alias(out)))


def _by_loose_name(rows: DataFrame, name: str, value: str, out_name: str) -> DataFrame:
    """Group reduced rows by a loosely compared name, shown by its smallest spelling."""
    return (rows.groupBy(text_key(name).alias("__k"))
            .agg(F.min(name).alias(out_name), F.sum(value).cast(MONEY_SUM).alias(value))
            .select(out_name, value))


# -- KPIs ------------------------------------------------------------------

def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("total").alias("total_revenue"))


def average_sale(fact: DataFrame) -> DataFrame:
    return fact.agg(F.avg("total").alias("average_sale"))


def sales_summary(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("total_revenue"),
                    F.avg("total").alias("average_sale"))


# -- Grouped reports ---------------------------------------------------------

def sales_by_city(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer city (loose groups, shown by the dimension's smallest spelling)."""
    per_customer = _sum_by(fact, "customer_id", "revenue")
    cities = with_shown_spelling(customers.select("customer_id", "city"), "city")
    return (per_customer.join(cities, "customer_id")
            .groupBy("city").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def top_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Amount bought per customer name (namesakes merge), highest first, no limit."""
    per_customer = _sum_by(fact, "customer_id", "total_purchased")
    named = per_customer.join(customers.select("customer_id", "name"), "customer_id")
    return (_by_loose_name(named, "name", "total_purchased", "customer")
            .orderBy(F.col("total_purchased").desc_nulls_last()))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category (loose groups; NULL category is one group)."""
    per_product = _sum_by(fact, "product_id", "revenue")
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    grouped = (joined.groupBy(text_key("category").alias("__k"))
               .agg(F.min("category").alias("category"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    return grouped.select("category", "revenue").orderBy(F.col("revenue").desc_nulls_last())


def seller_performance(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales generated per seller name; sellers without sales are omitted."""
    per_seller = _sum_by(fact, "seller_id", "sales_generated")
    named = per_seller.join(sellers.select("seller_id", "name"), "seller_id")
    return (_by_loose_name(named, "name", "sales_generated", "seller")
            .orderBy(F.col("sales_generated").desc_nulls_last()))


def monthly_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and revenue per sale month and category."""
    per_month_product = (fact.groupBy(F.trunc("sold_at", "month").alias("sale_month"), "product_id")
                         .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
                              F.sum("total").alias("revenue")))
    joined = per_month_product.join(products.select("product_id", "category"), "product_id")
    grouped = (with_shown_spelling(joined, "category").groupBy("sale_month", "category")
               .agg(F.sum("sales").alias("sales"),
                    F.sum("units").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    return grouped.select(F.col("sale_month").cast("date"), "category", "sales",
                          F.col("units").cast("bigint"), "revenue")


def revenue_by_weekday(spark: SparkSession, fact: DataFrame, start="2023-01-01",
                       end="2024-12-31") -> DataFrame:
    """Sales and revenue per day of week via the calendar dimension.

    Facts are reduced to one row per sale date before meeting the calendar,
    whose size is fixed by its date range, so broadcasting it is safe.
    """
    per_day = (fact.groupBy(F.to_date("sold_at").alias("full_date"))
               .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue")))
    calendar = date_dimension(spark, start, end).select("full_date", "day_of_week", "day_name",
                                                        "is_weekend")
    return (per_day.join(F.broadcast(calendar), "full_date")
            .groupBy("day_of_week", "day_name", "is_weekend")
            .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .orderBy("day_of_week"))


def top_customers_per_city(fact: DataFrame, customers: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` biggest customers of each city; ties broken by customer_id.

    The rank filter plans as a per-partition group limit before the shuffle,
    so a city holding many customers does not send them all to one task.
    """
    per_customer = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("total").alias("total_purchased"))
                    .where(F.col("total_purchased").isNotNull()))
    named = with_shown_spelling(customers.select("customer_id", "name", "city"), "city")
    ranked = per_customer.join(named, "customer_id").withColumn(
        "city_rank", F.row_number().over(Window.partitionBy("city").orderBy(
            F.col("total_purchased").desc(), F.col("customer_id").asc())))
    return ranked.where(F.col("city_rank") <= top).select(
        "city", F.col("city_rank").cast("int"), "customer_id", "name", "total_purchased")


def sale_total_quantiles(fact: DataFrame, quantiles=(0.5, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-NULL line totals (rank error about 1/accuracy)."""
    values = fact.where(F.col("total").isNotNull()).agg(
        F.percentile_approx("total", list(quantiles), accuracy).alias("v"))
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    return (values.where(F.col("v").isNotNull())
            .select(F.explode(F.arrays_zip(q.alias("quantile"), F.col("v").alias("total_value")))
                    .alias("z"))
            .select(F.col("z.quantile").alias("quantile"),
                    F.col("z.total_value").cast("decimal(10,2)").alias("total_value")))


# -- Jobs over a staging folder ----------------------------------------------

def kpi_total_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return total_revenue(star_from_staging(spark, staging_dir).fact)


def kpi_average_sale(spark: SparkSession, staging_dir: str) -> DataFrame:
    return average_sale(star_from_staging(spark, staging_dir).fact)


def kpi_sales_summary(spark: SparkSession, staging_dir: str) -> DataFrame:
    return sales_summary(star_from_staging(spark, staging_dir).fact)


def star_sales_by_city(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return sales_by_city(star.fact, star.customers)


def star_top_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return top_customers(star.fact, star.customers)


def star_revenue_by_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return revenue_by_category(star.fact, star.products)


def star_seller_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return seller_performance(star.fact, star.sellers)


def star_monthly_revenue_by_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return monthly_revenue_by_category(star.fact, star.products)


def star_revenue_by_weekday(spark: SparkSession, staging_dir: str) -> DataFrame:
    return revenue_by_weekday(spark, star_from_staging(spark, staging_dir).fact)


def star_top_customers_per_city(spark: SparkSession, staging_dir: str) -> DataFrame:
    star = star_from_staging(spark, staging_dir)
    return top_customers_per_city(star.fact, star.customers)


def star_sale_total_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    return sale_total_quantiles(star_from_staging(spark, staging_dir).fact)


def sales_staging_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Row count of each sales staging table, repeats and NULL rows included."""
    staging = read_sales_staging(spark, staging_dir)
    counts = None
    for name, df in staging.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Reference SQL (DuckDB) for the star reports, over the star model CTEs.
def _over_star(select: str) -> str:
    return STAR_MODEL_SQL + select


KPI_TOTAL_REVENUE_SQL = _over_star("SELECT CAST(sum(total) AS DECIMAL(20,2)) AS total_revenue FROM fact")
KPI_SALES_SUMMARY_SQL = _over_star("""
SELECT count(*) AS sale_count, CAST(sum(total) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(sum(total) / count(total), 6) AS DECIMAL(14,6)) AS average_sale FROM fact""")
KPI_AVERAGE_SALE_SQL = _over_star("""
SELECT CAST(round(sum(total) / count(total), 6) AS DECIMAL(14,6)) AS average_sale FROM fact""")
STAR_SALES_BY_CITY_SQL = _over_star("""
, shown AS (SELECT city, min(city) OVER (PARTITION BY lower(strip_accents(rtrim(city, ' ')))) AS s
            FROM (SELECT DISTINCT city FROM dim_customer WHERE city IS NOT NULL))
SELECT shown.s AS city, CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN shown ON shown.city = c.city
GROUP BY shown.s""")
STAR_TOP_CUSTOMERS_SQL = _over_star("""
SELECT min(c.name) AS customer, CAST(sum(f.total) AS DECIMAL(20,2)) AS total_purchased
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY lower(strip_accents(rtrim(c.name, ' ')))""")
STAR_REVENUE_BY_CATEGORY_SQL = _over_star("""
SELECT min(p.category) AS category, CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY lower(strip_accents(rtrim(p.category, ' ')))""")
STAR_SELLER_PERFORMANCE_SQL = _over_star("""
SELECT min(s.name) AS seller, CAST(sum(f.total) AS DECIMAL(20,2)) AS sales_generated
FROM fact f JOIN dim_seller s ON s.seller_id = f.seller_id
GROUP BY lower(strip_accents(rtrim(s.name, ' ')))""")
MONTHLY_REVENUE_BY_CATEGORY_SQL = _over_star("""
, j AS (SELECT f.*, min(p.category) OVER (PARTITION BY lower(strip_accents(rtrim(p.category, ' ')))) AS category
        FROM fact f JOIN dim_product p ON p.product_id = f.product_id)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, category,
       count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY 1, 2""")
REVENUE_BY_WEEKDAY_SQL = _over_star("""
SELECT CAST(dayofweek(CAST(sold_at AS DATE)) + 1 AS TINYINT) AS day_of_week,
       dayname(CAST(sold_at AS DATE)) AS day_name,
       CAST(dayofweek(CAST(sold_at AS DATE)) IN (0, 6) AS TINYINT) AS is_weekend,
       count(*) AS sales, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM fact WHERE CAST(sold_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3""")
TOP_CUSTOMERS_PER_CITY_SQL = _over_star("""
, shown AS (SELECT city, min(city) OVER (PARTITION BY lower(strip_accents(rtrim(city, ' ')))) AS s
            FROM (SELECT DISTINCT city FROM dim_customer WHERE city IS NOT NULL)),
per AS (SELECT customer_id, sum(total) AS t FROM fact WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING sum(total) IS NOT NULL),
ranked AS (SELECT shown.s AS city, per.customer_id, c.name, per.t,
                  row_number() OVER (PARTITION BY shown.s ORDER BY per.t DESC, per.customer_id) AS r
           FROM per JOIN dim_customer c ON c.customer_id = per.customer_id
           LEFT JOIN shown ON shown.city = c.city)
SELECT city, CAST(r AS INTEGER) AS city_rank, customer_id, name,
       CAST(t AS DECIMAL(20,2)) AS total_purchased FROM ranked WHERE r <= 3""")
SALES_STAGING_AUDIT_SQL = """
SELECT 'stg_customers' AS table_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
UNION ALL SELECT 'stg_transactions', count(*) FROM stg_transactions"""


def rejects_by_reason(sales: DataFrame) -> DataFrame:
    """Rejected landed sales per sale month and violated rule (a row can break several)."""
    rejected = sales.where(F.col("outcome") == "rejected").select(
        F.trunc("sold_at", "month").cast("date").alias("sale_month"), F.explode("reasons").alias("reason"))
    return rejected.groupBy("sale_month", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def star_rejects_by_reason(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Source-quality trend: how many landed sales the star load rejects, by month and rule."""
    return rejects_by_reason(star_from_staging(spark, staging_dir).sales)


STAR_REJECTS_BY_REASON_SQL = _over_star("""
, reasons AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, unnest(list_filter([
           CASE WHEN sale_id IS NULL THEN 'null_sale_id' END,
           CASE WHEN n > 1 AND sale_id IS NOT NULL THEN 'repeated_sale_id' END,
           CASE WHEN rejected_p THEN 'rejected_product' END,
           CASE WHEN coalesce(abs(total_exact) > 99999999.99, false) THEN 'total_overflow' END,
           CASE WHEN customer_id IS NOT NULL AND NOT c_ok THEN 'unknown_customer' END,
           CASE WHEN seller_id IS NOT NULL AND NOT s_ok THEN 'unknown_seller' END],
         lambda x: x IS NOT NULL)) AS reason
  FROM rejected)
SELECT sale_month, reason, count(*) AS rejected_rows FROM reasons GROUP BY 1, 2""")
