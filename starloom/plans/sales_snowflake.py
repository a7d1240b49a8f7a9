"""Load-then-transform sales snowflake.

Raw staging rows are landed first (sales with price and total still NULL),
then cleaned in place, priced by lookup, and normalised: customer cities,
product categories and seller departments move to sub-dimensions with dense
surrogate keys, and dimensions refer to them by key.  Unlike the star, only
customers are merged; a member whose attribute is NULL finds no sub-dimension
row and is left out of its dimension; an id still on several rows is rejected.
Every landed sale ends up either loaded or rejected with its reasons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import line_total, overflows_decimal_10_2
from starloom.functions.text import PERSON_PLACEHOLDER, PRODUCT_PLACEHOLDER, text_key
from starloom.operators.cleaning import fill_nulls, merge_loose_duplicates, split_key_conflicts
from starloom.operators.constraints import missing_references, repeated_keys
from starloom.operators.joins import broadcast_small, join_flag
from starloom.operators.modelling import (extract_subdimension, normalize_dimension,
                                          single_price_per_product)
from starloom.plans.sales_reports import (MONEY_SUM, STAR_SALES_BY_CITY_SQL, rejects_by_reason,
                                          sales_by_city, sales_summary)
from starloom.plans.sales_star import FACT_COLUMNS, star_from_staging, store_sales
from starloom.session import job_dir
from starloom.sources.staging import read_sales_staging
from starloom.sources.tables import write_table, write_version


def land_raw(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw landed copies; sales get NULL price and total to be filled later."""
    sales = staging["stg_transactions"].withColumns({
        "price": F.lit(None).cast("decimal(10,2)"),
        "total": F.lit(None).cast("decimal(10,2)")})
    return {"elt_customers": staging["stg_customers"], "elt_products": staging["stg_products"],
            "elt_sellers": staging["stg_sellers"], "elt_sales": sales}


def clean_in_place(landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fill placeholder names; merge customers equal in every column (loosely)."""
    customers = fill_nulls(landed["elt_customers"], {"name": PERSON_PLACEHOLDER})
    customers = merge_loose_duplicates(customers, "customer_id", ["name", "city"])
    return {
        "elt_customers": customers,
        "elt_products": fill_nulls(landed["elt_products"], {"product": PRODUCT_PLACEHOLDER}),
        "elt_sellers": fill_nulls(landed["elt_sellers"], {"name": PERSON_PLACEHOLDER}),
        "elt_sales": landed["elt_sales"],
    }


def price_in_place(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Set price (one landed product row per id, else NULL) and total; row count unchanged."""
    prices = single_price_per_product(products, rule="one_row").withColumnRenamed("price", "__price")
    priced = sales.join(broadcast_small(prices), "product_id", "left")
    total = line_total(F.col("quantity"), F.col("__price"))
    return (priced.withColumn("price", F.col("__price"))
            .withColumn("__total_exact", total)
            .withColumn("total", total.try_cast("decimal(10,2)"))
            .drop("__price"))


def city_dimension(customers: DataFrame) -> DataFrame:
    return extract_subdimension(customers, "city", "city_id", include_null=True)


def category_dimension(products: DataFrame) -> DataFrame:
    return extract_subdimension(products, "category", "category_id", include_null=True)


def department_dimension(sellers: DataFrame) -> DataFrame:
    return extract_subdimension(sellers, "department", "department_id", include_null=True)


def _keyed_dimension(members: DataFrame, sub: DataFrame, attr: str, sub_key: str,
                     key: str, table: str):
    joined = normalize_dimension(members.where(F.col(key).isNotNull()), sub, attr, sub_key)
    result = split_key_conflicts(joined, key)
    rejects = result.rejects.select(F.lit(table).alias("table_name"), F.col(key).alias("id"),
                                    "row_count", "reason")
    return result.dimension, rejects


class SnowflakeModel:
    """The sales snowflake, built on first use of each part.

    Sub-dimension keys are assigned with an action (a checkpointed sort), so
    parts are computed only when a report needs them.
    """

    def __init__(self, staging: dict[str, DataFrame] | None = None, **parts: DataFrame):
        self._staging = staging
        self._parts = dict(parts)

    def _part(self, name: str, build):
        if name not in self._parts:
            self._parts[name] = build()
        return self._parts[name]

    def _cleaned(self) -> dict[str, DataFrame]:
        return self._part("cleaned", lambda: clean_in_place(land_raw(self._staging)))

    @property
    def cities(self) -> DataFrame:
        return self._part("cities", lambda: city_dimension(self._staging["stg_customers"]))

    @property
    def categories(self) -> DataFrame:
        return self._part("categories", lambda: category_dimension(self._staging["stg_products"]))

    @property
    def departments(self) -> DataFrame:
        return self._part("departments", lambda: department_dimension(self._staging["stg_sellers"]))

    def _dimension(self, name: str, members: str, sub, attr: str, sub_key: str, key: str):
        def build():
            return _keyed_dimension(self._cleaned()[members], sub(), attr, sub_key, key, name)
        return self._part(name, build)

    @property
    def customers(self) -> DataFrame:
        return self._dimension("dim_customer", "elt_customers", lambda: self.cities, "city",
                               "city_id", "customer_id")[0]

    @property
    def products(self) -> DataFrame:
        return self._dimension("dim_product", "elt_products", lambda: self.categories, "category",
                               "category_id", "product_id")[0]

    @property
    def sellers(self) -> DataFrame:
        return self._dimension("dim_seller", "elt_sellers", lambda: self.departments, "department",
                               "department_id", "seller_id")[0]

    @property
    def dimension_rejects(self) -> DataFrame:
        def build():
            parts = [self._dimension("dim_customer", "elt_customers", lambda: self.cities, "city",
                                     "city_id", "customer_id")[1],
                     self._dimension("dim_product", "elt_products", lambda: self.categories,
                                     "category", "category_id", "product_id")[1],
                     self._dimension("dim_seller", "elt_sellers", lambda: self.departments,
                                     "department", "department_id", "seller_id")[1]]
            return parts[0].unionByName(parts[1]).unionByName(parts[2])
        return self._part("dimension_rejects", build)

    @property
    def sales(self) -> DataFrame:
        def build():
            priced = price_in_place(self._cleaned()["elt_sales"], self._staging["stg_products"])
            return classify_snowflake_sales(priced, self.customers, self.products, self.sellers)
        return self._part("sales", build)

    @property
    def fact(self) -> DataFrame:
        return self.sales.where(F.col("outcome") == "loaded").drop("reasons", "outcome", "loaded_at")


def classify_snowflake_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
                             sellers: DataFrame) -> DataFrame:
    s = join_flag(sales, repeated_keys(sales, "sale_id", "__repeated"), "sale_id", "__repeated")
    for key, members, flag in (("customer_id", customers, "__c"), ("product_id", products, "__p"), ("seller_id", sellers, "__s")):
        s = join_flag(s, missing_references(sales, members, key, flag), key, flag)
    reasons = F.array_compact(F.array(
        F.when(F.col("sale_id").isNull(), F.lit("null_sale_id")),
        F.when(F.col("__repeated"), F.lit("repeated_sale_id")),
        F.when(overflows_decimal_10_2(F.col("__total_exact")), F.lit("total_overflow")),
        F.when(F.col("__c"), F.lit("unknown_customer")),
        F.when(F.col("__p"), F.lit("unknown_product")),
        F.when(F.col("__s"), F.lit("unknown_seller")),
    ))
    return (s.withColumn("reasons", reasons)
            .withColumn("outcome", F.when(F.size("reasons") > 0, "rejected").otherwise("loaded"))
            .select("sale_id", "customer_id", "product_id", "seller_id", "quantity", "price",
                    "total", "sold_at", "loaded_at", "reasons", "outcome"))


def build_snowflake(staging: dict[str, DataFrame]) -> SnowflakeModel:
    """Lazy snowflake model over the four sales staging tables."""
    return SnowflakeModel(staging)


def snowflake_from_staging(spark: SparkSession, staging_dir: str) -> SnowflakeModel:
    return build_snowflake(read_sales_staging(spark, staging_dir))


def load_snowflake(spark: SparkSession, staging: dict[str, DataFrame], root: str,
                   subdimension: Callable[[str, DataFrame], DataFrame] | None = None) -> SnowflakeModel:
    """Land, clean in place, price, normalise and load; returns the stored model.

    Landed tables are versioned: each in-place step writes a complete new
    version before readers are pointed at it.  ``subdimension`` may make the
    sub-dimensions from their names and members, to keep keys of earlier loads.
    """
    read = spark.read.parquet
    landed = {name: read(write_version(df, root, name)) for name, df in land_raw(staging).items()}
    cleaned = clean_in_place(landed)
    for name in ("elt_customers", "elt_products", "elt_sellers"):
        landed[name] = read(write_version(cleaned[name], root, name))
    priced = price_in_place(landed["elt_sales"], landed["elt_products"])
    sales_path = write_version(priced.drop("__total_exact"), root, "elt_sales")

    if subdimension is None:
        cities = city_dimension(landed["elt_customers"])
        categories = category_dimension(landed["elt_products"])
        departments = department_dimension(landed["elt_sellers"])
    else:
        cities, categories, departments = (subdimension(name, landed[members]) for name, members in (
            ("dim_city", "elt_customers"), ("dim_category", "elt_products"), ("dim_department", "elt_sellers")))
    write_table(cities, root, "dim_city")
    write_table(categories, root, "dim_category")
    write_table(departments, root, "dim_department")
    cities, categories, departments = (read(f"{root}/dim_city"), read(f"{root}/dim_category"),
                                       read(f"{root}/dim_department"))
    customers, cr = _keyed_dimension(landed["elt_customers"], cities, "city", "city_id",
                                     "customer_id", "dim_customer")
    products, pr = _keyed_dimension(landed["elt_products"], categories, "category", "category_id",
                                    "product_id", "dim_product")
    sellers, sr = _keyed_dimension(landed["elt_sellers"], departments, "department",
                                   "department_id", "seller_id", "dim_seller")
    write_table(customers, root, "dim_customer")
    write_table(products, root, "dim_product")
    write_table(sellers, root, "dim_seller")
    write_table(cr.unionByName(pr).unionByName(sr), root, "dimension_rejects")
    customers, products, sellers = (read(f"{root}/dim_customer"), read(f"{root}/dim_product"),
                                    read(f"{root}/dim_seller"))
    # Recompute the exact total from the stored price for the overflow rule.
    sales = read(sales_path).withColumn(
        "__total_exact", line_total(F.col("quantity"), F.col("price")))
    classified = classify_snowflake_sales(sales, customers, products, sellers)
    return SnowflakeModel(cities=cities, categories=categories, departments=departments,
                          dim_customer=(customers, None), dim_product=(products, None),
                          dim_seller=(sellers, None),
                          dimension_rejects=read(f"{root}/dimension_rejects"),
                          sales=store_sales(classified, root))


# -- Reports -------------------------------------------------------------------

def snowflake_city_revenue(model: SnowflakeModel) -> DataFrame:
    per_customer = (model.fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("total").alias("revenue")))
    return (per_customer.join(model.customers.select("customer_id", "city_id"), "customer_id")
            .join(model.cities, "city_id")
            .groupBy("city_id", "city").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select("city", "revenue").orderBy(F.col("revenue").desc_nulls_last()))


def snowflake_category_revenue(model: SnowflakeModel) -> DataFrame:
    per_product = (model.fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("total").alias("revenue")))
    return (per_product.join(model.products.select("product_id", "category_id"), "product_id")
            .join(model.categories, "category_id")
            .groupBy("category_id", "category").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select("category", "revenue").orderBy(F.col("revenue").desc_nulls_last()))


def snowflake_seller_revenue(model: SnowflakeModel) -> DataFrame:
    per_seller = (model.fact.where(F.col("seller_id").isNotNull())
                  .groupBy("seller_id").agg(F.sum("total").alias("sales_generated")))
    joined = (per_seller.join(model.sellers.select("seller_id", "name", "department_id"), "seller_id")
              .join(model.departments, "department_id"))
    return (joined.groupBy(text_key("name").alias("__k"), "department_id", "department")
            .agg(F.min("name").alias("seller"), F.sum("sales_generated").cast(MONEY_SUM)
                 .alias("sales_generated"))
            .select("seller", "department", "sales_generated")
            .orderBy(F.col("sales_generated").desc_nulls_last()))


def snowflake_customer_ranking(model: SnowflakeModel) -> DataFrame:
    per_customer = (model.fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("total").alias("total_purchased")))
    joined = (per_customer.join(model.customers.select("customer_id", "name", "city_id"), "customer_id")
              .join(model.cities, "city_id"))
    return (joined.groupBy(text_key("name").alias("__k"), "city_id", "city")
            .agg(F.min("name").alias("customer"), F.sum("total_purchased").cast(MONEY_SUM)
                 .alias("total_purchased"))
            .select("customer", "city", "total_purchased")
            .orderBy(F.col("total_purchased").desc_nulls_last()))


def department_quarterly_revenue(model: SnowflakeModel) -> DataFrame:
    per_seller = (model.fact.where(F.col("seller_id").isNotNull())
                  .groupBy(F.year("sold_at").alias("year"), F.quarter("sold_at").alias("quarter"),
                           "seller_id")
                  .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue")))
    joined = (per_seller.join(model.sellers.select("seller_id", "department_id"), "seller_id")
              .join(model.departments, "department_id"))
    return (joined.groupBy("year", "quarter", "department_id", "department")
            .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select(F.col("year").cast("int"), F.col("quarter").cast("int"), "department",
                    "sales", "revenue"))


def reconcile_city_revenue(star_cities: DataFrame, flake_cities: DataFrame) -> DataFrame:
    """Revenue per city on both models, matched loosely; NULL star city matches nothing."""
    s = star_cities.where(F.col("city").isNotNull()).select(
        F.col("city").alias("__s_city"), F.col("revenue").alias("star_revenue"))
    f = flake_cities.select(F.col("city").alias("__f_city"), F.col("revenue").alias("snowflake_revenue"))
    j = s.join(f, text_key("__s_city") == text_key("__f_city"), "full_outer")
    city = F.when(F.col("__s_city").isNull(), F.col("__f_city")).when(
        F.col("__f_city").isNull(), F.col("__s_city")).otherwise(F.least("__s_city", "__f_city"))
    diff = (F.coalesce("star_revenue", F.lit(0).cast("decimal(20,2)"))
            - F.coalesce("snowflake_revenue", F.lit(0).cast("decimal(20,2)")))
    out = j.select(city.alias("city"), "star_revenue", "snowflake_revenue",
                   diff.cast("decimal(21,2)").alias("difference"))
    # The star NULL city has no counterpart; it is reported on its own row.
    null_row = star_cities.where(F.col("city").isNull()).select(
        "city", F.col("revenue").alias("star_revenue"),
        F.lit(None).cast("decimal(20,2)").alias("snowflake_revenue"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(21,2)").alias("difference"))
    return out.unionByName(null_row)


# -- Jobs over a staging folder ---------------------------------------------------

def sales_snowflake_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    model = load_snowflake(spark, read_sales_staging(spark, staging_dir),
                           job_dir(spark, "sales_snowflake"))
    return model.fact.select(*FACT_COLUMNS)


def snowflake_sales_by_city(spark: SparkSession, staging_dir: str) -> DataFrame:
    return snowflake_city_revenue(snowflake_from_staging(spark, staging_dir))


def snowflake_revenue_by_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    return snowflake_category_revenue(snowflake_from_staging(spark, staging_dir))


def snowflake_seller_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    return snowflake_seller_revenue(snowflake_from_staging(spark, staging_dir))


def snowflake_top_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    return snowflake_customer_ranking(snowflake_from_staging(spark, staging_dir))


def snowflake_department_quarterly(spark: SparkSession, staging_dir: str) -> DataFrame:
    return department_quarterly_revenue(snowflake_from_staging(spark, staging_dir))


def snowflake_kpi_summary(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Sale count, total revenue and average sale of the snowflake fact, in one row."""
    return sales_summary(snowflake_from_staging(spark, staging_dir).fact)


def star_snowflake_reconcile(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging = read_sales_staging(spark, staging_dir)
    star = star_from_staging(spark, staging_dir)
    return reconcile_city_revenue(sales_by_city(star.fact, star.customers),
                                  snowflake_city_revenue(build_snowflake(staging)))


def city_subdimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    return city_dimension(read_sales_staging(spark, staging_dir)["stg_customers"])


def category_subdimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    return category_dimension(read_sales_staging(spark, staging_dir)["stg_products"])


def seller_department_subdimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Department sub-dimension and sellers re-keyed to it (distinct seller rows)."""
    sellers = fill_nulls(read_sales_staging(spark, staging_dir)["stg_sellers"],
                         {"name": PERSON_PLACEHOLDER}).distinct()
    d = department_dimension(sellers).select("department_id", F.col("department").alias("__shown"))
    joined = sellers.join(d, text_key(sellers["department"]) == text_key(d["__shown"]))
    return joined.select("seller_id", "name", "department_id", F.col("__shown").alias("department"))


def price_sales_lookup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Price every landed sale; keep unmatched sales with NULL price; row count unchanged."""
    staging = read_sales_staging(spark, staging_dir)
    products = staging["stg_products"].where(F.col("product_id").isNotNull())
    prices = (single_price_per_product(products, rule="one_price")
              .withColumn("matched", F.lit(True)))
    priced = staging["stg_transactions"].join(prices, "product_id", "left")
    return priced.select(
        "sale_id", "customer_id", "product_id", "seller_id", "quantity", "price",
        line_total(F.col("quantity"), F.col("price")).cast("decimal(21,2)").alias("total"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))


# Reference SQL (DuckDB) for the sub-dimensions and the price lookup.
def _subdimension_sql(table: str, col: str, key: str, with_null: bool) -> str:
    null_row = f" UNION ALL SELECT NULL FROM {table} WHERE {col} IS NULL" if with_null else ""
    return f"""
WITH v AS (SELECT min({col}) AS {col} FROM {table} WHERE {col} IS NOT NULL
           GROUP BY lower(strip_accents(rtrim({col}, ' '))){null_row})
SELECT CAST(row_number() OVER (ORDER BY {col} NULLS LAST) AS BIGINT) AS {key}, {col}
FROM (SELECT DISTINCT {col} FROM v) d"""


CITY_SUBDIMENSION_SQL = _subdimension_sql("stg_customers", "city", "city_id", True)
CATEGORY_SUBDIMENSION_SQL = _subdimension_sql("stg_products", "category", "category_id", True)

PRICE_SALES_LOOKUP_SQL = """
WITH p AS (SELECT product_id, CASE WHEN count(DISTINCT price) = 1 THEN max(price) END AS price
           FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.sale_id, t.customer_id, t.product_id, t.seller_id, t.quantity, p.price,
       CAST(t.quantity * p.price AS DECIMAL(21,2)) AS total, p.product_id IS NOT NULL AS matched
FROM stg_transactions t LEFT JOIN p ON p.product_id = t.product_id"""

DEPARTMENT_SUBDIMENSION_SQL = _subdimension_sql("stg_sellers", "department", "department_id", False)

SNOWFLAKE_MODEL_SQL = """
WITH dim_city AS (""" + CITY_SUBDIMENSION_SQL + """),
dim_category AS (""" + CATEGORY_SUBDIMENSION_SQL + """),
dim_department AS (""" + DEPARTMENT_SUBDIMENSION_SQL + """),
cust AS (
  SELECT customer_id, min(name) AS name, min(city) AS city, age
  FROM (SELECT customer_id, coalesce(name, 'Sin Nombre') AS name, city, age
        FROM stg_customers WHERE customer_id IS NOT NULL)
  GROUP BY customer_id, lower(strip_accents(rtrim(name, ' '))),
           lower(strip_accents(rtrim(city, ' '))), age),
cust_keyed AS (
  SELECT c.customer_id, c.name, c.age, d.city_id FROM cust c JOIN dim_city d
    ON lower(strip_accents(rtrim(c.city, ' '))) = lower(strip_accents(rtrim(d.city, ' ')))),
dim_customer AS (SELECT * FROM cust_keyed QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
prod_keyed AS (
  SELECT p.product_id, coalesce(p.product, 'Producto Desconocido') AS product, p.price, d.category_id
  FROM stg_products p JOIN dim_category d
    ON lower(strip_accents(rtrim(p.category, ' '))) = lower(strip_accents(rtrim(d.category, ' ')))
  WHERE p.product_id IS NOT NULL),
dim_product AS (SELECT * FROM prod_keyed QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
sell_keyed AS (
  SELECT s.seller_id, coalesce(s.name, 'Sin Nombre') AS name, d.department_id
  FROM stg_sellers s JOIN dim_department d
    ON lower(strip_accents(rtrim(s.department, ' '))) = lower(strip_accents(rtrim(d.department, ' ')))
  WHERE s.seller_id IS NOT NULL),
dim_seller AS (SELECT * FROM sell_keyed QUALIFY count(*) OVER (PARTITION BY seller_id) = 1),
prices AS (SELECT product_id, CASE WHEN count(*) = 1 THEN max(price) END AS price
           FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id),
classified AS (
  SELECT t.*, count(*) OVER (PARTITION BY t.sale_id) AS n, pr.price,
         t.quantity * pr.price AS total_exact,
         t.customer_id IS NOT NULL AND c.customer_id IS NULL AS c_missing,
         t.product_id IS NOT NULL AND p.product_id IS NULL AS p_missing,
         t.seller_id IS NOT NULL AND s.seller_id IS NULL AS s_missing
  FROM stg_transactions t
  LEFT JOIN prices pr ON pr.product_id = t.product_id
  LEFT JOIN dim_customer c ON c.customer_id = t.customer_id
  LEFT JOIN dim_product p ON p.product_id = t.product_id
  LEFT JOIN dim_seller s ON s.seller_id = t.seller_id),
fact AS (
  SELECT sale_id, customer_id, product_id, seller_id, quantity, price,
         CAST(total_exact AS DECIMAL(10,2)) AS total, sold_at
  FROM classified
  WHERE sale_id IS NOT NULL AND n = 1 AND NOT coalesce(abs(total_exact) > 99999999.99, false)
    AND NOT c_missing AND NOT p_missing AND NOT s_missing)
"""

SALES_SNOWFLAKE_LOAD_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT sale_id, customer_id, product_id, seller_id, quantity, price, total FROM fact"""

SNOWFLAKE_KPI_SUMMARY_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT count(*) AS sale_count, CAST(sum(total) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(sum(total) / count(total), 6) AS DECIMAL(14,6)) AS average_sale FROM fact"""

SNOWFLAKE_SALES_BY_CITY_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT d.city, CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id JOIN dim_city d ON d.city_id = c.city_id
GROUP BY d.city_id, d.city"""

SNOWFLAKE_REVENUE_BY_CATEGORY_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT d.category, CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category d ON d.category_id = p.category_id
GROUP BY d.category_id, d.category"""

SNOWFLAKE_SELLER_PERFORMANCE_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT min(s.name) AS seller, d.department, CAST(sum(f.total) AS DECIMAL(20,2)) AS sales_generated
FROM fact f JOIN dim_seller s ON s.seller_id = f.seller_id
JOIN dim_department d ON d.department_id = s.department_id
GROUP BY lower(strip_accents(rtrim(s.name, ' '))), d.department_id, d.department"""

SNOWFLAKE_TOP_CUSTOMERS_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT min(c.name) AS customer, d.city, CAST(sum(f.total) AS DECIMAL(20,2)) AS total_purchased
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id JOIN dim_city d ON d.city_id = c.city_id
GROUP BY lower(strip_accents(rtrim(c.name, ' '))), d.city_id, d.city"""

SELLER_DEPARTMENT_QUARTERLY_SQL = SNOWFLAKE_MODEL_SQL + """
SELECT CAST(year(f.sold_at) AS INTEGER) AS year, CAST(quarter(f.sold_at) AS INTEGER) AS quarter,
       d.department, count(*) AS sales, CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_seller s ON s.seller_id = f.seller_id
JOIN dim_department d ON d.department_id = s.department_id
GROUP BY 1, 2, d.department_id, d.department"""

SELLER_DEPARTMENT_SUBDIMENSION_SQL = "WITH d AS (" + DEPARTMENT_SUBDIMENSION_SQL + """),
s AS (SELECT DISTINCT seller_id, coalesce(name, 'Sin Nombre') AS name, department FROM stg_sellers)
SELECT s.seller_id, s.name, d.department_id, d.department FROM s JOIN d
  ON lower(strip_accents(rtrim(s.department, ' '))) = lower(strip_accents(rtrim(d.department, ' ')))"""


def _reconcile_sql() -> str:
    return "WITH star AS (" + STAR_SALES_BY_CITY_SQL + "), flake AS (" + SNOWFLAKE_SALES_BY_CITY_SQL + """)
SELECT CASE WHEN s.city IS NULL THEN f.city WHEN f.city IS NULL THEN s.city ELSE least(s.city, f.city) END
         AS city,
       s.revenue AS star_revenue, f.revenue AS snowflake_revenue,
       CAST(coalesce(s.revenue, 0) - coalesce(f.revenue, 0) AS DECIMAL(21,2)) AS difference
FROM (SELECT * FROM star WHERE city IS NOT NULL) s FULL OUTER JOIN flake f
  ON lower(strip_accents(rtrim(s.city, ' '))) = lower(strip_accents(rtrim(f.city, ' ')))
UNION ALL
SELECT city, revenue, NULL, CAST(coalesce(revenue, 0) AS DECIMAL(21,2)) FROM star WHERE city IS NULL"""


STAR_SNOWFLAKE_RECONCILE_SQL = _reconcile_sql()


def snowflake_rejects_by_reason(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rejected landed sales of the snowflake load per sale month and violated rule."""
    return rejects_by_reason(snowflake_from_staging(spark, staging_dir).sales)


SNOWFLAKE_REJECTS_BY_REASON_SQL = SNOWFLAKE_MODEL_SQL + """
, reasons AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, unnest(list_filter([
           CASE WHEN sale_id IS NULL THEN 'null_sale_id' END,
           CASE WHEN n > 1 AND sale_id IS NOT NULL THEN 'repeated_sale_id' END,
           CASE WHEN coalesce(abs(total_exact) > 99999999.99, false) THEN 'total_overflow' END,
           CASE WHEN c_missing THEN 'unknown_customer' END,
           CASE WHEN p_missing THEN 'unknown_product' END,
           CASE WHEN s_missing THEN 'unknown_seller' END],
         lambda x: x IS NOT NULL)) AS reason
  FROM classified)
SELECT sale_month, reason, count(*) AS rejected_rows FROM reasons GROUP BY 1, 2"""
