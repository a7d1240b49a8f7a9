"""The stored sales snowflake, kept over successive loads.

Each load builds dimensions and fact from the sales landed so far, but takes over the
stored cities, categories and departments with their keys and only adds new values.
Facts, reports and extracts that hold such a key therefore stay right after every load.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.modelling import extend_subdimension
from starloom.plans.sales_snowflake import SALES_SNOWFLAKE_LOAD_SQL, SnowflakeModel, load_snowflake
from starloom.plans.sales_store import SALES_TABLES, SUBDIMENSIONS, open_snowflake
from starloom.session import source_job_dir
from starloom.sources.models import StoredModel, latest_load, new_part, publish
from starloom.sources.staging import read_sales_staging

# Loads see the sales landed before these times; the last one sees all.
LOADS = [dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 1), dt.datetime(2023, 4, 1), dt.datetime(2024, 1, 1),
         dt.datetime(9999, 12, 31)]
ATTRIBUTES = {"dim_city": ("city", "city_id"), "dim_category": ("category", "category_id"),
              "dim_department": ("department", "department_id")}


def landed_before(staging: dict[str, DataFrame], at: dt.datetime) -> dict[str, DataFrame]:
    """Sales landed before ``at``, and the customers, products and sellers they name."""
    sales = staging["stg_transactions"].where(F.col("loaded_at") < F.lit(at).cast("timestamp_ntz"))
    members = {"stg_customers": "customer_id", "stg_products": "product_id", "stg_sellers": "seller_id"}
    return {"stg_transactions": sales} | {
        name: staging[name].join(sales.select(key).distinct(), key, "left_semi") for name, key in members.items()}


def refresh_snowflake(spark: SparkSession, staging: dict[str, DataFrame], root: str, at: dt.datetime) -> StoredModel:
    """Bring the snowflake stored under ``root`` up to ``at``; a load that was done is not done again."""
    before = latest_load(spark, root)
    if before is not None and before.loaded_for >= at:
        return before
    load, part = 1 if before is None else before.load + 1, new_part()

    def subdimension(name: str, members: DataFrame) -> DataFrame:
        return extend_subdimension(before and before.table(name), members, *ATTRIBUTES[name], load)

    load_snowflake(spark, landed_before(staging, at), posixpath.join(root, part), subdimension)
    return publish(spark, root, {name: [posixpath.join(part, name)] for name in SUBDIMENSIONS + SALES_TABLES}, loaded_for=at)


def revenue_by_attribute(model: SnowflakeModel) -> DataFrame:
    """Every stored city, category and department with its key, first load and revenue."""
    out = None
    for name, members, member in (("dim_city", model.customers, "customer_id"), ("dim_category", model.products, "product_id"),
                                  ("dim_department", model.sellers, "seller_id")):
        attr, key = ATTRIBUTES[name]
        values = {"dim_city": model.cities, "dim_category": model.categories, "dim_department": model.departments}[name]
        sold = (model.fact.where(F.col(member).isNotNull()).groupBy(member).agg(F.sum("total").alias("revenue"))
                .join(members.select(member, key), member).groupBy(key).agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
        rows = values.join(sold, key, "left").select(
            F.lit(attr).alias("attribute"), F.col(key).alias("value_id"), F.col(attr).alias("value"), "first_load", "revenue")
        out = rows if out is None else out.unionByName(rows)
    return out


def sales_snowflake_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Run the loads that are still due and report every sub-dimension value with its revenue."""
    root = source_job_dir(spark, "sales_snowflake_refresh", staging_dir)
    staging = read_sales_staging(spark, staging_dir)
    for at in LOADS:
        stored = refresh_snowflake(spark, staging, root, at)
    return revenue_by_attribute(open_snowflake(stored))


# Reference SQL (DuckDB): the first load that sees each value, then numbers in that order.
SALES_SNOWFLAKE_REFRESH_SQL = f"""
WITH final_fact AS ({SALES_SNOWFLAKE_LOAD_SQL}),
loads AS (SELECT * FROM (VALUES (1, TIMESTAMP '2023-01-02'), (2, TIMESTAMP '2023-02-01'), (3, TIMESTAMP '2023-04-01'),
                                (4, TIMESTAMP '2024-01-01'), (5, TIMESTAMP '9999-12-31')) l(load, due)),
members AS (
  SELECT 'city' AS attribute, customer_id AS id, city AS value FROM stg_customers
  UNION ALL SELECT 'category', product_id, category FROM stg_products
  UNION ALL SELECT 'department', seller_id, department FROM stg_sellers),
named AS (
  SELECT 'city' AS attribute, customer_id AS id, min(loaded_at) AS landed FROM stg_transactions GROUP BY customer_id
  UNION ALL SELECT 'category', product_id, min(loaded_at) FROM stg_transactions GROUP BY product_id
  UNION ALL SELECT 'department', seller_id, min(loaded_at) FROM stg_transactions GROUP BY seller_id),
seen AS (SELECT load, m.attribute, lower(strip_accents(rtrim(value, ' '))) AS k, min(value) AS value
         FROM members m JOIN named n ON n.attribute = m.attribute AND n.id = m.id JOIN loads ON landed < due GROUP BY ALL),
first AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY attribute, k ORDER BY load) = 1),
revenue AS (
  SELECT m.attribute, m.k, sum(f.total) AS revenue
  FROM (SELECT attribute, id, min(lower(strip_accents(rtrim(value, ' ')))) AS k FROM members GROUP BY ALL) m
  JOIN final_fact f ON m.id = CASE m.attribute WHEN 'city' THEN f.customer_id WHEN 'category' THEN f.product_id ELSE f.seller_id END
  GROUP BY ALL)
SELECT f.attribute, row_number() OVER (PARTITION BY f.attribute ORDER BY load, value NULLS LAST) AS value_id, value,
       load AS first_load, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM first f LEFT JOIN revenue r ON r.attribute = f.attribute AND r.k = f.k"""
