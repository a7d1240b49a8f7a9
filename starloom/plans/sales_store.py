"""Jobs over stored sales models: reports without staging, and recovery of rejected sales.

``store_star`` and ``store_snowflake`` load a model and publish all of its tables
together; ``open_star`` and ``open_snowflake`` give any later session the same model
back.  Everything after the load reads stored tables alone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import join_flag
from starloom.plans import sales_reports, sales_snowflake
from starloom.plans.sales_incremental import latest_per_sale
from starloom.plans.sales_snowflake import SnowflakeModel, load_snowflake
from starloom.plans.sales_star import (FACT_COLUMNS, STAR_MODEL_SQL, StarModel, classify_star_sales,
                                       load_star)
from starloom.session import job_dir, materialize
from starloom.sources.models import StoredModel, new_part, open_model, publish
from starloom.sources.staging import read_sales_staging

SALES_TABLES = ["dim_customer", "dim_product", "dim_seller", "dimension_rejects", "fact_sales", "sale_rejects"]
SUBDIMENSIONS = ["dim_city", "dim_category", "dim_department"]


def _store(spark: SparkSession, root: str, load, names: list[str]) -> StoredModel:
    part = new_part()
    load(posixpath.join(root, part))
    return publish(spark, root, {name: [posixpath.join(part, name)] for name in names})


def store_star(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> StoredModel:
    """Load the star from staging and publish its tables under ``root``."""
    return _store(spark, root, lambda folder: load_star(spark, staging, folder), SALES_TABLES)


def store_snowflake(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> StoredModel:
    """Load the snowflake from staging and publish its tables under ``root``."""
    return _store(spark, root, lambda folder: load_snowflake(spark, staging, folder),
                  SUBDIMENSIONS + SALES_TABLES)


def _stored_sales(stored: StoredModel) -> DataFrame:
    fact = stored.table("fact_sales").withColumn("outcome", F.lit("loaded"))
    return fact.unionByName(stored.table("sale_rejects").withColumn("outcome", F.lit("rejected")))


def open_star(stored: StoredModel) -> StarModel:
    return StarModel(stored.table("dim_customer"), stored.table("dim_product"), stored.table("dim_seller"),
                     stored.table("dimension_rejects"), _stored_sales(stored))


def open_snowflake(stored: StoredModel) -> SnowflakeModel:
    return SnowflakeModel(
        cities=stored.table("dim_city"), categories=stored.table("dim_category"),
        departments=stored.table("dim_department"), dim_customer=(stored.table("dim_customer"), None),
        dim_product=(stored.table("dim_product"), None), dim_seller=(stored.table("dim_seller"), None),
        dimension_rejects=stored.table("dimension_rejects"), sales=_stored_sales(stored))


# -- Reports ---------------------------------------------------------------------

def _summary(fact: DataFrame) -> DataFrame:
    """The three figures of the fact, one row each."""
    value = "decimal(26,6)"
    figures = [F.struct(F.lit(name).alias("item"), F.col(name).cast(value).alias("value"))
               for name in ("sale_count", "total_revenue", "average_sale")]
    return sales_reports.sales_summary(fact).select(F.explode(F.array(*figures)).alias("f")).select("f.*")


def all_reports(star: StarModel, snowflake: SnowflakeModel) -> DataFrame:
    """Every report of both models in one table: model, report, item, detail, value.

    ``item`` is what a report is about (a city, customer, category, seller or figure) and
    ``detail`` its second label: the city of a snowflake customer, the department of a
    snowflake seller, else NULL.  Rows keep the order of their report, highest value first.
    """
    reports = [
        ("star", "sales_by_city", sales_reports.sales_by_city(star.fact, star.customers)),
        ("star", "top_customers", sales_reports.top_customers(star.fact, star.customers)),
        ("star", "revenue_by_category", sales_reports.revenue_by_category(star.fact, star.products)),
        ("star", "seller_performance", sales_reports.seller_performance(star.fact, star.sellers)),
        ("star", "summary", _summary(star.fact)),
        ("snowflake", "sales_by_city", sales_snowflake.snowflake_city_revenue(snowflake)),
        ("snowflake", "top_customers", sales_snowflake.snowflake_customer_ranking(snowflake)),
        ("snowflake", "revenue_by_category", sales_snowflake.snowflake_category_revenue(snowflake)),
        ("snowflake", "seller_performance", sales_snowflake.snowflake_seller_revenue(snowflake)),
        ("snowflake", "summary", _summary(snowflake.fact)),
    ]
    out = None
    for model, report, rows in reports:
        item, *detail, value = rows.columns
        part = rows.select(F.lit(model).alias("model"), F.lit(report).alias("report"), F.col(item).alias("item"),
                           (F.col(detail[0]) if detail else F.lit(None).cast("string")).alias("detail"),
                           F.col(value).cast("decimal(26,6)").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def report_from_store(spark: SparkSession, star_root: str, snowflake_root: str) -> DataFrame:
    """All reports over the models last published under the two folders."""
    return all_reports(open_star(open_model(spark, star_root)), open_snowflake(open_model(spark, snowflake_root)))


def sales_reports_from_store(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Load and store both sales models once, then report from the stored tables."""
    staging = read_sales_staging(spark, staging_dir)
    root = job_dir(spark, "sales_store")
    roots = posixpath.join(root, "star"), posixpath.join(root, "snowflake")
    store_star(spark, staging, roots[0])
    store_snowflake(spark, staging, roots[1])
    return report_from_store(spark, *roots)


# -- Recovery of rejected sales ------------------------------------------------------

def recover_rejects(spark: SparkSession, root: str, landed: DataFrame) -> StoredModel:
    """Check the latest version of each re-sent sale again and append those that pass.

    The rejects of the star under ``root`` are a queue: sales rejected because their id
    was sent more than once are looked up in ``landed``, and only the row that landed
    last is checked against the stored dimensions.  Passing sales become one more part of
    the fact and leave the queue with all their rows; the others stay with their reasons.
    Both changes are published as one record, so a stop before it changes nothing, and a
    second run finds nothing more to add.
    """
    stored = open_model(spark, root)
    star = open_star(stored)
    rejects = stored.table("sale_rejects")
    resent = (rejects.where(F.array_contains("reasons", "repeated_sale_id"))
              .select("sale_id", F.lit(True).alias("__resent")).distinct())
    versions = join_flag(landed, resent, "sale_id", "__resent").where("__resent").drop("__resent")
    # Stored, as every check below reads them again.
    winners = materialize(latest_per_sale(versions))
    rejected_products = star.dimension_rejects.where("table_name = 'dim_product'").select(
        F.col("id").alias("product_id"))
    checked = classify_star_sales(winners, star.customers, star.products, rejected_products, star.sellers)
    part = new_part("recovery")
    (checked.where("outcome = 'loaded'").drop("outcome")
     .write.parquet(posixpath.join(root, part, "fact_sales")))
    recovered = spark.read.parquet(posixpath.join(root, part, "fact_sales"))
    if recovered.isEmpty():
        return stored
    (rejects.join(recovered.select("sale_id"), "sale_id", "left_anti").select(*rejects.columns)
     .write.parquet(posixpath.join(root, part, "sale_rejects")))
    return publish(spark, root, stored.parts | {
        "fact_sales": stored.parts["fact_sales"] + [posixpath.join(part, "fact_sales")],
        "sale_rejects": [posixpath.join(part, "sale_rejects")]})


def sales_rejects_recovery(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Load the star, recover re-sent sales from its rejects, and return the recovered ones."""
    staging = read_sales_staging(spark, staging_dir)
    root = job_dir(spark, "sales_recovery")
    loaded = store_star(spark, staging, root)
    after = recover_rejects(spark, root, staging["stg_transactions"])
    known = set(loaded.parts["fact_sales"])
    added = [part for part in after.parts["fact_sales"] if part not in known]
    if not added:
        return loaded.table("fact_sales").select(*FACT_COLUMNS).limit(0)
    return spark.read.parquet(*[posixpath.join(root, part) for part in added]).select(*FACT_COLUMNS)


# Reference SQL (DuckDB) for the jobs above, used to test them.
def _report_sql(model: str, report: str, query: str, item: str, detail: str, value: str) -> str:
    return (f"SELECT '{model}' AS model, '{report}' AS report, {item} AS item, {detail} AS detail, "
            f"CAST({value} AS DECIMAL(26,6)) AS value FROM ({query})")


def _summary_sql(model: str, query: str) -> str:
    return " UNION ALL ".join(_report_sql(model, "summary", query, f"'{name}'", "NULL", name)
                              for name in ("sale_count", "total_revenue", "average_sale"))


SALES_REPORTS_FROM_STORE_SQL = " UNION ALL ".join([
    _report_sql("star", "sales_by_city", sales_reports.STAR_SALES_BY_CITY_SQL, "city", "NULL", "revenue"),
    _report_sql("star", "top_customers", sales_reports.STAR_TOP_CUSTOMERS_SQL, "customer", "NULL",
                "total_purchased"),
    _report_sql("star", "revenue_by_category", sales_reports.STAR_REVENUE_BY_CATEGORY_SQL, "category", "NULL",
                "revenue"),
    _report_sql("star", "seller_performance", sales_reports.STAR_SELLER_PERFORMANCE_SQL, "seller", "NULL",
                "sales_generated"),
    _summary_sql("star", sales_reports.KPI_SALES_SUMMARY_SQL),
    _report_sql("snowflake", "sales_by_city", sales_snowflake.SNOWFLAKE_SALES_BY_CITY_SQL, "city", "NULL",
                "revenue"),
    _report_sql("snowflake", "top_customers", sales_snowflake.SNOWFLAKE_TOP_CUSTOMERS_SQL, "customer", "city",
                "total_purchased"),
    _report_sql("snowflake", "revenue_by_category", sales_snowflake.SNOWFLAKE_REVENUE_BY_CATEGORY_SQL,
                "category", "NULL", "revenue"),
    _report_sql("snowflake", "seller_performance", sales_snowflake.SNOWFLAKE_SELLER_PERFORMANCE_SQL, "seller",
                "department", "sales_generated"),
    _summary_sql("snowflake", sales_snowflake.SNOWFLAKE_KPI_SUMMARY_SQL),
])

SALES_REJECTS_RECOVERY_SQL = STAR_MODEL_SQL + """
SELECT sale_id, customer_id, product_id, seller_id, quantity, price, CAST(total_exact AS DECIMAL(10,2)) AS total
FROM (SELECT * FROM classified WHERE sale_id IS NOT NULL AND n > 1
      QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, customer_id NULLS FIRST,
        product_id NULLS FIRST, seller_id NULLS FIRST, quantity NULLS FIRST, sold_at NULLS FIRST) = 1)
WHERE in_dim AND NOT coalesce(abs(total_exact) > 99999999.99, false)
  AND (customer_id IS NULL OR c_ok) AND (seller_id IS NULL OR s_ok)"""
