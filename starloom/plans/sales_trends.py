"""Trends of the sales star: source quality, customer retention and scores, restated revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import line_total
from starloom.operators.ranks import rows_below
from starloom.plans.sales_incremental import TIE_BREAK
from starloom.plans.sales_star import STAR_MODEL_SQL, clean_products, star_from_staging
from starloom.session import materialize
from starloom.sources.staging import read_sales_staging

COUNT = "decimal(15,0)"     # exact products of two row counts fit 38 digits


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def rejects_trend(sales: DataFrame, trailing_months: int = 3, factor: str = "1.5") -> DataFrame:
    """Per month of sale: landed and rejected rows, their share, and whether it jumped.

    ``sales`` are classified sales, every landed row once.  The trailing share pools the
    ``trailing_months`` calendar months before, by a range over month numbers, so a month
    without rows counts as one of them and brings nothing.  A month alerts when its share is
    more than ``factor`` times the trailing one; the comparison multiplies whole counts, so
    no rounding decides it.  The window runs over one row per month.
    """
    monthly = (sales.where(F.col("sold_at").isNotNull())
               .groupBy(F.trunc("sold_at", "month").cast("date").alias("sale_month"))
               .agg(F.count(F.lit(1)).alias("landed_rows"),
                    F.count_if(F.col("outcome") == "rejected").alias("rejected_rows")))
    before = (Window.orderBy(_month_number("sale_month"))
              .rangeBetween(-trailing_months, -1))
    rows = monthly.withColumns({"__landed": F.sum("landed_rows").over(before),
                                "__rejected": F.sum("rejected_rows").over(before)})
    left = F.col("rejected_rows").cast(COUNT) * F.col("__landed").cast(COUNT)
    right = F.col("__rejected").cast(COUNT) * F.col("landed_rows").cast(COUNT) * F.lit(Decimal(factor))
    return rows.select(
        "sale_month", "landed_rows", "rejected_rows",
        (F.col("rejected_rows") / F.col("landed_rows")).alias("rejected_share"),
        F.try_divide(F.col("__rejected"), F.col("__landed")).alias("trailing_share"),
        F.coalesce(left > right, F.lit(False)).alias("alert"))


def retention_by_cohort(fact: DataFrame) -> DataFrame:
    """Buying customers and revenue per month of first purchase and months since then.

    Sales are reduced to one row per customer and month before anything else, so a
    customer with very many sales (the walk-in customer) is at most one row per month.
    """
    monthly = (fact.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
               .groupBy("customer_id", F.trunc("sold_at", "month").cast("date").alias("__month"))
               .agg(F.sum("total").alias("__revenue")))
    placed = monthly.withColumn("cohort_month", F.min("__month").over(Window.partitionBy("customer_id")))
    since = (_month_number("__month") - _month_number("cohort_month")).cast("int")
    grouped = (placed.groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("__revenue").cast("decimal(20,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return grouped.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "revenue")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Scores from 1 to 5 per customer for how recently, how often and for how much they bought.

    A score tells in which fifth of all customers one is, counting those strictly below,
    so equal values get equal scores.
    """
    customers = materialize(
        fact.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull()).groupBy("customer_id")
        .agg(F.max("sold_at").cast("date").alias("last_sale"), F.count(F.lit(1)).alias("sales"),
             F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("spent")))
    count, scored = customers.count(), customers
    for measure, score in (("last_sale", "recency_score"), ("sales", "frequency_score"), ("spent", "monetary_score")):
        scored = scored.join(rows_below(customers, measure, "__below"), measure) \
            .withColumn(score, (1 + F.floor(5 * F.col("__below") / F.lit(count))).cast("int")).drop("__below")
    return scored.select("customer_id", "last_sale", "sales", "spent", "recency_score", "frequency_score", "monetary_score")


def restated_revenue(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each month as known when it closed and as known now, and why they differ.

    Every state of a sale holds from its landing until the next one of the same sale, so
    one pass over the states tells which one was in force when the month of sale closed.
    """
    states = (landed.where(F.col("sale_id").isNotNull()).groupBy("sale_id", "loaded_at")
              .agg(F.min(F.struct(*TIE_BREAK)).alias("s")).select("sale_id", "loaded_at", "s.*"))
    sale = Window.partitionBy("sale_id")
    states = states.withColumns({"__next": F.lead("loaded_at").over(sale.orderBy("loaded_at")),
                                 "__first": F.min("loaded_at").over(sale)})
    month = F.trunc("sold_at", "month").cast("date")
    closing = F.add_months("sale_month", 1).cast("timestamp_ntz")
    sold = states.where(F.col("sold_at").isNotNull()).withColumn("sale_month", month).withColumns({
        "final": F.col("__next").isNull(),
        "closed": (F.col("loaded_at") < closing) & F.coalesce(F.col("__next") >= closing, F.lit(True)),
        "late": F.col("__first") >= closing}).where("final OR closed")
    priced = sold.join(products.select("product_id", "price"), "product_id", "left")
    amount = F.coalesce(line_total(F.col("quantity"), F.col("price")).try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))
    revenue = lambda which: F.coalesce(F.sum(F.when(which, F.col("__amount"))), F.lit(0)).cast("decimal(20,2)")
    monthly = priced.withColumn("__amount", amount).groupBy("sale_month").agg(
        F.count_if("closed").alias("closed_sales"), F.count_if("final").alias("final_sales"),
        revenue(F.col("closed")).alias("closed_revenue"), revenue(F.col("final")).alias("final_revenue"),
        revenue(F.col("final") & F.col("late")).alias("late_revenue"))
    return monthly.withColumn("corrected_revenue", (
        F.col("final_revenue") - F.col("closed_revenue") - F.col("late_revenue")).cast("decimal(22,2)"))


def customer_rfm_scores(spark: SparkSession, staging_dir: str) -> DataFrame:
    return rfm_scores(star_from_staging(spark, staging_dir).fact)


def revenue_restatement_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging = read_sales_staging(spark, staging_dir)
    return restated_revenue(staging["stg_transactions"], clean_products(staging["stg_products"]).dimension)


def star_rejects_trend_alert(spark: SparkSession, staging_dir: str) -> DataFrame:
    return rejects_trend(star_from_staging(spark, staging_dir).sales)


def customer_retention_by_cohort(spark: SparkSession, staging_dir: str) -> DataFrame:
    return retention_by_cohort(star_from_staging(spark, staging_dir).fact)


# Reference SQL (DuckDB) for the jobs above, used to test them.
STAR_REJECTS_TREND_ALERT_SQL = STAR_MODEL_SQL + """
, landed AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS m, count(*) AS n
             FROM stg_transactions WHERE sold_at IS NOT NULL GROUP BY 1),
bad AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS m, count(*) AS n FROM rejected GROUP BY 1),
months AS (SELECT l.m, l.n AS landed_rows, coalesce(b.n, 0) AS rejected_rows FROM landed l LEFT JOIN bad b ON b.m = l.m),
trailing_ AS (SELECT a.m, sum(b.landed_rows) AS tl, sum(b.rejected_rows) AS tr FROM months a LEFT JOIN months b
              ON b.m < a.m AND b.m >= a.m - INTERVAL 3 MONTH GROUP BY a.m)
SELECT months.m AS sale_month, landed_rows, rejected_rows, rejected_rows / landed_rows AS rejected_share,
       CAST(tr AS DOUBLE) / CAST(tl AS DOUBLE) AS trailing_share,
       coalesce(2 * rejected_rows * tl > 3 * tr * landed_rows, false) AS alert
FROM months JOIN trailing_ ON trailing_.m = months.m"""

CUSTOMER_RETENTION_BY_COHORT_SQL = STAR_MODEL_SQL + """
, f AS (SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS m, total FROM fact
        WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM f GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, f.m) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.total) AS DECIMAL(20,2)) AS revenue
FROM f JOIN c ON c.customer_id = f.customer_id JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2"""


CUSTOMER_RFM_SCORES_SQL = STAR_MODEL_SQL + """
, c AS (SELECT customer_id, CAST(max(sold_at) AS DATE) AS last_sale, count(*) AS sales,
               CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS spent
        FROM fact WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score FROM c"""

REVENUE_RESTATEMENT_BY_MONTH_SQL = STAR_MODEL_SQL + """
, months AS (SELECT DISTINCT date_trunc('month', sold_at) AS m FROM stg_transactions WHERE sold_at IS NOT NULL),
known AS (
  SELECT m, t.* FROM months JOIN stg_transactions t ON loaded_at < m + INTERVAL 1 MONTH WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, sale_id ORDER BY loaded_at DESC, customer_id NULLS FIRST,
    product_id NULLS FIRST, seller_id NULLS FIRST, quantity NULLS FIRST, sold_at NULLS FIRST) = 1),
latest AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY sale_id) AS first_landed FROM stg_transactions WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, customer_id NULLS FIRST,
    product_id NULLS FIRST, seller_id NULLS FIRST, quantity NULLS FIRST, sold_at NULLS FIRST) = 1),
sales AS (
  SELECT m, 'closed' AS state, product_id, quantity, false AS late FROM known WHERE date_trunc('month', sold_at) = m
  UNION ALL SELECT date_trunc('month', sold_at), 'final', product_id, quantity,
         first_landed >= date_trunc('month', sold_at) + INTERVAL 1 MONTH FROM latest WHERE sold_at IS NOT NULL),
priced AS (SELECT s.*, coalesce(TRY_CAST(quantity * price AS DECIMAL(10,2)), 0) AS amount
           FROM sales s LEFT JOIN dim_product p ON p.product_id = s.product_id),
r AS (SELECT CAST(m AS DATE) AS sale_month, count(*) FILTER (state = 'closed') AS closed_sales,
             count(*) FILTER (state = 'final') AS final_sales,
             CAST(coalesce(sum(amount) FILTER (state = 'closed'), 0) AS DECIMAL(20,2)) AS closed_revenue,
             CAST(coalesce(sum(amount) FILTER (state = 'final'), 0) AS DECIMAL(20,2)) AS final_revenue,
             CAST(coalesce(sum(amount) FILTER (state = 'final' AND late), 0) AS DECIMAL(20,2)) AS late_revenue
      FROM priced GROUP BY m)
SELECT *, CAST(final_revenue - closed_revenue - late_revenue AS DECIMAL(22,2)) AS corrected_revenue FROM r"""
