"""Spelling variants the warehouse treats as one value.

Cities, product categories, sales departments and workforce departments are
compared ignoring case, accents and trailing spaces.  This report lists every
group with two or more distinct spellings, so that data owners can see which
variants are being merged.  Work is on distinct spellings only, so a group
holds at most its number of variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import text_key
from starloom.sources.staging import read_staging


def variant_groups(spellings: DataFrame) -> DataFrame:
    """``(domain, spelling)`` rows to one row per domain and group with several spellings."""
    distinct = spellings.where(F.col("spelling").isNotNull()).distinct()
    grouped = distinct.groupBy("domain", text_key("spelling").alias("__k")).agg(
        F.min("spelling").alias("shown"), F.sort_array(F.collect_list("spelling")).alias("spellings"))
    return grouped.where(F.size("spellings") > 1).select("domain", "shown", "spellings")


def text_variant_groups(spark: SparkSession, staging_dir: str) -> DataFrame:
    def col(table, column, domain):
        return read_staging(spark, staging_dir, table).select(
            F.lit(domain).alias("domain"), F.col(column).alias("spelling"))

    spellings = (col("stg_customers", "city", "city")
                 .unionByName(col("stg_products", "category", "category"))
                 .unionByName(col("stg_sellers", "department", "sales_department"))
                 .unionByName(col("stg_employees", "department", "hr_department"))
                 .unionByName(col("stg_department_changes", "old_department", "hr_department"))
                 .unionByName(col("stg_department_changes", "new_department", "hr_department")))
    return variant_groups(spellings)


# Reference SQL (DuckDB).
TEXT_VARIANT_GROUPS_SQL = """
WITH s AS (
  SELECT DISTINCT domain, spelling FROM (
    SELECT 'city' AS domain, city AS spelling FROM stg_customers
    UNION ALL SELECT 'category', category FROM stg_products
    UNION ALL SELECT 'sales_department', department FROM stg_sellers
    UNION ALL SELECT 'hr_department', department FROM stg_employees
    UNION ALL SELECT 'hr_department', old_department FROM stg_department_changes
    UNION ALL SELECT 'hr_department', new_department FROM stg_department_changes) u
  WHERE spelling IS NOT NULL)
SELECT domain, min(spelling) AS shown, list_sort(list(spelling)) AS spellings
FROM s GROUP BY domain, lower(strip_accents(rtrim(spelling, ' '))) HAVING count(*) > 1"""
