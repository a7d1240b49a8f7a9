"""Transform-then-load sales star: clean staging, price sales, load dimensions and fact.

Dimensions (customer, product, seller) are cleaned before loading: NULL ids are
dropped, missing names get placeholders, rows equal in every column (text
compared ignoring case, accents and trailing spaces) merge, and ids still on
several rows are rejected whole.  Each landed sale is then classified:

* ``loaded`` - its sale_id is on exactly one staging row, its product is in the
  dimension, and it breaks no rule below; it becomes a fact row.
* ``rejected`` - it breaks a rule: NULL or repeated sale_id, a rejected product,
  a line total too large for decimal(10,2), or a non-NULL customer or seller
  missing from its dimension.  Reasons are kept per row.
* ``dropped`` - its product is NULL or unknown (the pricing join finds nothing).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import line_total, overflows_decimal_10_2
from starloom.functions.text import PERSON_PLACEHOLDER, PRODUCT_PLACEHOLDER
from starloom.operators.cleaning import CleanResult, clean_dimension
from starloom.operators.constraints import missing_references, repeated_keys
from starloom.operators.joins import broadcast_small, join_flag
from starloom.session import job_dir
from starloom.sources.staging import read_sales_staging
from starloom.sources.tables import write_table, write_version

FACT_COLUMNS = ["sale_id", "customer_id", "product_id", "seller_id", "quantity", "price", "total"]


def clean_customers(stg_customers: DataFrame) -> CleanResult:
    return clean_dimension(stg_customers, "customer_id", ["name", "city"], {"name": PERSON_PLACEHOLDER})


def clean_products(stg_products: DataFrame) -> CleanResult:
    return clean_dimension(stg_products, "product_id", ["product", "category"],
                           {"product": PRODUCT_PLACEHOLDER})


def clean_sellers(stg_sellers: DataFrame) -> CleanResult:
    return clean_dimension(stg_sellers, "seller_id", ["name", "department"], {"name": PERSON_PLACEHOLDER})


def classify_star_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
                        product_rejects: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every landed sale with its price, total, violated rules and outcome.

    The dimension sides are one row per id, so no join multiplies sales.  The
    price lookup is sent to every task unless the catalogue is very large.
    Customer and seller references are checked through their distinct missing
    ids, so the sales are never shuffled by customer (where the walk-in customer
    would be one hot key).
    """
    lookup = (products.select("product_id", "price", F.lit("ok").alias("__product"))
              .unionByName(product_rejects.select(
                  "product_id", F.lit(None).cast("decimal(10,2)").alias("price"),
                  F.lit("rejected").alias("__product"))))
    s = join_flag(sales, repeated_keys(sales, "sale_id", "__repeated"), "sale_id", "__repeated")
    s = s.join(broadcast_small(lookup), "product_id", "left")
    for key, members, flag in (("customer_id", customers, "__customer_missing"), ("seller_id", sellers, "__seller_missing")):
        s = join_flag(s, missing_references(sales, members, key, flag), key, flag)
    total = line_total(F.col("quantity"), F.col("price"))
    reasons = F.array_compact(F.array(
        F.when(F.col("sale_id").isNull(), F.lit("null_sale_id")),
        F.when(F.col("__repeated"), F.lit("repeated_sale_id")),
        F.when(F.col("__product") == "rejected", F.lit("rejected_product")),
        F.when(overflows_decimal_10_2(total), F.lit("total_overflow")),
        F.when(F.col("__customer_missing"), F.lit("unknown_customer")),
        F.when(F.col("__seller_missing"), F.lit("unknown_seller")),
    ))
    outcome = (F.when(F.col("__product").isNull(), F.lit("dropped"))
               .when(F.size("reasons") > 0, F.lit("rejected"))
               .otherwise(F.lit("loaded")))
    return (s.withColumn("total", total.try_cast("decimal(10,2)"))
            .withColumn("reasons", reasons)
            .withColumn("outcome", outcome)
            .select("sale_id", "customer_id", "product_id", "seller_id", "quantity", "price",
                    "total", "sold_at", "loaded_at", "reasons", "outcome"))


@dataclass
class StarModel:
    """The sales star as DataFrames (lazy or read back from storage)."""

    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    dimension_rejects: DataFrame
    sales: DataFrame  # classified sales: fact rows plus rejects and drops

    @property
    def fact(self) -> DataFrame:
        """Fact rows, with the sale's ``sold_at`` kept for dating."""
        return self.sales.where(F.col("outcome") == "loaded").drop("reasons", "outcome", "loaded_at")

    @property
    def rejects(self) -> DataFrame:
        return self.sales.where(F.col("outcome") == "rejected")


def clean_dimensions(staging: dict[str, DataFrame]) -> tuple[CleanResult, CleanResult, CleanResult, DataFrame]:
    """Customers, products and sellers, and the rejected ids of all three in one table."""
    c = clean_customers(staging["stg_customers"])
    p = clean_products(staging["stg_products"])
    s = clean_sellers(staging["stg_sellers"])
    rejects = (c.rejects.select(F.lit("dim_customer").alias("table_name"),
                                F.col("customer_id").alias("id"), "row_count", "reason")
               .unionByName(p.rejects.select(F.lit("dim_product").alias("table_name"),
                                             F.col("product_id").alias("id"), "row_count", "reason"))
               .unionByName(s.rejects.select(F.lit("dim_seller").alias("table_name"),
                                             F.col("seller_id").alias("id"), "row_count", "reason")))
    return c, p, s, rejects


def build_star(staging: dict[str, DataFrame]) -> StarModel:
    """Star model over the four sales staging tables, not stored."""
    c, p, s, rejects = clean_dimensions(staging)
    sales = classify_star_sales(staging["stg_transactions"], c.dimension, p.dimension, p.rejects,
                                s.dimension)
    return StarModel(c.dimension, p.dimension, s.dimension, rejects, sales)


def load_star(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> StarModel:
    """Write the star under ``root`` (replacing any earlier load) and read it back.

    Dimensions are cleaned and written first; sales are then classified against
    the stored dimensions.  ``fact_sales`` holds the loaded sales, ``sale_rejects``
    the rejected ones with their reasons.
    """
    c, p, s, dimension_rejects = clean_dimensions(staging)
    write_table(c.dimension, root, "dim_customer")
    write_table(p.dimension, root, "dim_product")
    write_table(s.dimension, root, "dim_seller")
    write_table(dimension_rejects, root, "dimension_rejects")
    read = spark.read.parquet
    customers, products, sellers = (read(f"{root}/dim_customer"), read(f"{root}/dim_product"),
                                    read(f"{root}/dim_seller"))
    rejects = read(f"{root}/dimension_rejects")
    product_rejects = rejects.where(F.col("table_name") == "dim_product").select(
        F.col("id").alias("product_id"))
    sales = classify_star_sales(staging["stg_transactions"], customers, products, product_rejects,
                                sellers)
    return StarModel(customers, products, sellers, rejects, store_sales(sales, root))


def store_sales(classified: DataFrame, root: str) -> DataFrame:
    """Write loaded and rejected sales to tables of their own; returns both, read back.

    Sales are classified by joins that don't shuffle them, so doing that for each table
    costs less than keeping a copy of all sales in between.
    """
    stored = []
    for outcome, name in (("loaded", "fact_sales"), ("rejected", "sale_rejects")):
        path = write_table(classified.where(F.col("outcome") == outcome).drop("outcome"), root, name)
        stored.append(classified.sparkSession.read.parquet(path).withColumn("outcome", F.lit(outcome)))
    return stored[0].unionByName(stored[1])


def star_from_staging(spark: SparkSession, staging_dir: str) -> StarModel:
    return build_star(read_sales_staging(spark, staging_dir))


def sales_star_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Run the star load job and return the loaded fact rows."""
    star = load_star(spark, read_sales_staging(spark, staging_dir), job_dir(spark, "sales_star"))
    return star.fact.select(*FACT_COLUMNS)


def clean_customer_dimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clean staged customers into the customer dimension, writing conflicting ids aside."""
    c = clean_customers(read_sales_staging(spark, staging_dir)["stg_customers"])
    write_table(c.rejects, job_dir(spark, "clean_customer_dimension"), "rejects")
    return c.dimension.select("customer_id", "name", "city", "age")


def clean_product_dimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clean staged products into the product dimension, writing conflicting ids aside."""
    p = clean_products(read_sales_staging(spark, staging_dir)["stg_products"])
    write_table(p.rejects, job_dir(spark, "clean_product_dimension"), "rejects")
    return p.dimension.select("product_id", "product", "category", "price")


def clean_seller_dimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clean staged sellers into the seller dimension, writing conflicting ids aside."""
    s = clean_sellers(read_sales_staging(spark, staging_dir)["stg_sellers"])
    write_table(s.rejects, job_dir(spark, "clean_seller_dimension"), "rejects")
    return s.dimension.select("seller_id", "name", "department")


def fact_load_checked(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All-or-nothing fact load: write the fact only when no sale is rejected.

    Rejects are counted first.  The fact is written as a new version, which readers
    see once it is complete, so a failure or a stop leaves the earlier fact as it was.
    """
    star = star_from_staging(spark, staging_dir)
    violations = star.rejects.count()
    passed = violations == 0
    if passed:
        write_version(star.fact.select(*FACT_COLUMNS, "sold_at"), job_dir(spark, "fact_load_checked"), "fact_sales")
    return spark.createDataFrame([(passed, violations)], "passed boolean, violations bigint")


# Reference SQL (DuckDB) for the star model, used to test the jobs above.  The
# loose text key is written lower(strip_accents(rtrim(x, ' '))).
STAR_MODEL_SQL = """
WITH cust AS (
  SELECT customer_id, min(name) AS name, min(city) AS city, age
  FROM (SELECT customer_id, coalesce(name, 'Sin Nombre') AS name, city, age
        FROM stg_customers WHERE customer_id IS NOT NULL)
  GROUP BY customer_id, lower(strip_accents(rtrim(name, ' '))),
           lower(strip_accents(rtrim(city, ' '))), age),
dim_customer AS (SELECT * FROM cust QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
prod AS (
  SELECT product_id, min(product) AS product, min(category) AS category, price
  FROM (SELECT product_id, coalesce(product, 'Producto Desconocido') AS product, category, price
        FROM stg_products WHERE product_id IS NOT NULL)
  GROUP BY product_id, lower(strip_accents(rtrim(product, ' '))),
           lower(strip_accents(rtrim(category, ' '))), price),
dim_product AS (SELECT * FROM prod QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
rejected_product AS (SELECT DISTINCT product_id FROM prod
                     QUALIFY count(*) OVER (PARTITION BY product_id) > 1),
sell AS (
  SELECT seller_id, min(name) AS name, min(department) AS department
  FROM (SELECT seller_id, coalesce(name, 'Sin Nombre') AS name, department
        FROM stg_sellers WHERE seller_id IS NOT NULL)
  GROUP BY seller_id, lower(strip_accents(rtrim(name, ' '))),
           lower(strip_accents(rtrim(department, ' ')))),
dim_seller AS (SELECT * FROM sell QUALIFY count(*) OVER (PARTITION BY seller_id) = 1),
classified AS (
  SELECT t.*, count(*) OVER (PARTITION BY t.sale_id) AS n, p.price,
         p.product_id IS NOT NULL AS in_dim, r.product_id IS NOT NULL AS rejected_p,
         t.quantity * p.price AS total_exact,
         c.customer_id IS NOT NULL AS c_ok, s.seller_id IS NOT NULL AS s_ok
  FROM stg_transactions t
  LEFT JOIN dim_product p ON p.product_id = t.product_id
  LEFT JOIN rejected_product r ON r.product_id = t.product_id
  LEFT JOIN dim_customer c ON c.customer_id = t.customer_id
  LEFT JOIN dim_seller s ON s.seller_id = t.seller_id),
fact AS (
  SELECT sale_id, customer_id, product_id, seller_id, quantity, price,
         CAST(total_exact AS DECIMAL(10,2)) AS total, sold_at
  FROM classified
  WHERE in_dim AND sale_id IS NOT NULL AND n = 1
    AND NOT coalesce(abs(total_exact) > 99999999.99, false)
    AND (customer_id IS NULL OR c_ok) AND (seller_id IS NULL OR s_ok)),
rejected AS (
  SELECT * FROM classified
  WHERE (in_dim OR rejected_p)
    AND (sale_id IS NULL OR n > 1 OR rejected_p OR coalesce(abs(total_exact) > 99999999.99, false)
         OR (customer_id IS NOT NULL AND NOT c_ok) OR (seller_id IS NOT NULL AND NOT s_ok)))
"""

SALES_STAR_LOAD_SQL = STAR_MODEL_SQL + """
SELECT sale_id, customer_id, product_id, seller_id, quantity, price, total FROM fact
"""

FACT_LOAD_CHECKED_SQL = STAR_MODEL_SQL + """
SELECT count(*) = 0 AS passed, count(*) AS violations FROM rejected
"""

CLEAN_CUSTOMER_DIMENSION_SQL = STAR_MODEL_SQL + "SELECT customer_id, name, city, age FROM dim_customer"
CLEAN_PRODUCT_DIMENSION_SQL = STAR_MODEL_SQL + "SELECT product_id, product, category, price FROM dim_product"
CLEAN_SELLER_DIMENSION_SQL = STAR_MODEL_SQL + "SELECT seller_id, name, department FROM dim_seller"
