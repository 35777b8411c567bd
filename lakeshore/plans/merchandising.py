"""What buyers and category managers ask: returns, stock, price changes, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.running import total_before
from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.silver import valid_orders, valid_products
from lakeshore.session import materialize
from lakeshore.sources.extracts import Extracts

#: The account that takes all walk-in sales: its orders of one day are no basket.
GUEST_ACCOUNT = "C000000001"
#: Products of a basket that one task pairs with each other at a time.
BASKET_PART = 500


def return_rate_by_product(orders: DataFrame) -> DataFrame:
    """Share of each product's order rows in status exactly 'Returned', per month of the order."""
    return (orders.groupBy("product_id", "order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(F.col("order_status") == "Returned").alias("returned_orders"))
            .withColumn("return_rate", F.col("returned_orders") / F.col("total_orders")))


def stock_cover(products: DataFrame, orders: DataFrame, days: int = 28) -> DataFrame:
    """Days each product's stock lasts at the pace of the last ``days`` days before the latest order.

    A relisted product has the stock of its latest listing.  Products that did not sell, or without
    a stock figure, have no cover.
    """
    stock = (products.groupBy("product_id").agg(F.max(F.struct("created_date", "stock_quantity")).alias("latest"))
             .select("product_id", "latest.stock_quantity"))
    last_day = orders.select(F.max("order_date_only")).scalar()
    units = (orders.filter(F.col("order_date_only") > F.date_sub(last_day, days))
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    sold = F.coalesce("units", F.lit(0)).cast("bigint")
    return (stock.join(units, "product_id", "left")
            .select("product_id", "stock_quantity", sold.alias(f"units_{days}d"),
                    F.when(sold > 0, F.col("stock_quantity") * days / sold).alias("days_of_cover")))


def price_change_impact(orders: DataFrame, price_changes: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and after each price change of a product.

    An order counts in every span it lies in.  Of several prices at one time the greatest counts.
    """
    prices = (price_changes.filter(F.col("unit_price").isNotNull()).groupBy("product_id", "effective_from")
              .agg(F.max("unit_price").alias("new_price")))
    history = Window.partitionBy("product_id").orderBy("effective_from")  # prices only: a short list per product
    prices = materialize(prices.withColumn("previous_price", F.lag("new_price").over(history)))
    span = F.expr(f"INTERVAL {days} DAYS")
    start = F.col("effective_from")
    points = prices.select("product_id", "effective_from",
                           F.explode(F.array(start - span, start, start + span)).alias("order_date"))
    totals = total_before(points, orders, "product_id", "order_date", "quantity", "units")

    def until(time):
        return F.max(F.when(F.col("order_date") == time, F.col("units")))

    sums = totals.groupBy("product_id", "effective_from").agg(
        (until(start) - until(start - span)).alias("units_before"),
        (until(start + span) - until(start)).alias("units_after"))
    return prices.join(sums, ["product_id", "effective_from"]).select(
        "product_id", "effective_from", "previous_price", "new_price", "units_before", "units_after")


def frequently_bought_together(orders: DataFrame, guest_account: str = GUEST_ACCOUNT,
                               part: int = BASKET_PART) -> DataFrame:
    """Pairs of products in one customer's basket of a day, with their lift.

    ``lift`` compares the baskets that hold both with what chance would give.  A basket of more than
    ``part`` products is split: each share of its products meets the whole basket in a task of its own.
    """
    basket = ["customer_id", "order_date_only"]
    items = materialize(orders.filter(F.col("customer_id") != guest_account).select(*basket, "product_id").distinct())
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size"))
    shares = sizes.filter("size > 1").select(*basket, F.ceil(F.col("size") / part).cast("int").alias("shares"))
    shared = items.join(shares, basket)
    one = shared.select(*basket, F.pmod(F.xxhash64("product_id"), "shares").cast("int").alias("share"),
                        F.col("product_id").alias("product_a"))
    other = shared.select(*basket, F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                          F.col("product_id").alias("product_b"))
    pairs = (one.join(other, [*basket, "share"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_baskets = sizes.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(sold.toDF("product_a", "baskets_a"), "product_a")
            .join(sold.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets") * all_baskets / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))


# -- jobs ---------------------------------------------------------------------------

def return_rate_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_rate_by_product(valid_orders(Extracts(spark, source_dir).orders))


def stock_cover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return stock_cover(valid_products(src.products), valid_orders(src.orders))


def price_change_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return price_change_impact(valid_orders(src.orders), src.price_changes)


def frequently_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequently_bought_together(valid_orders(Extracts(spark, source_dir).orders))


RETURN_RATE_BY_PRODUCT_SQL = _CTE + """
SELECT product_id, order_year, order_month, count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
       count(*) FILTER (WHERE order_status = 'Returned') / count(*) AS return_rate
FROM v GROUP BY 1, 2, 3"""

STOCK_COVER_SQL = _CTE + """,
s AS (SELECT product_id, stock_quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_date DESC NULLS LAST,
               stock_quantity DESC NULLS LAST) AS rn FROM p) WHERE rn = 1),
u AS (SELECT product_id, sum(quantity) AS units FROM v
      WHERE order_date_only >= (SELECT max(order_date_only) FROM v) - 27 GROUP BY 1)
SELECT s.product_id, stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS units_28d,
       stock_quantity * 28 / units AS days_of_cover
FROM s LEFT JOIN u ON s.product_id = u.product_id"""

PRICE_CHANGE_IMPACT_SQL = _CTE + """,
c1 AS (SELECT product_id, effective_from, max(unit_price) AS new_price FROM price_changes
       WHERE unit_price IS NOT NULL GROUP BY 1, 2),
c2 AS (SELECT *, lag(new_price) OVER (PARTITION BY product_id ORDER BY effective_from) AS previous_price FROM c1)
SELECT c2.product_id, effective_from, previous_price, new_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date < effective_from), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date >= effective_from), 0) AS BIGINT) AS units_after
FROM c2 LEFT JOIN v ON v.product_id = c2.product_id AND order_date >= effective_from - INTERVAL 28 DAY
                   AND order_date < effective_from + INTERVAL 28 DAY
GROUP BY ALL"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = _CTE + """,
i AS (SELECT DISTINCT customer_id, order_date_only, product_id FROM v WHERE customer_id <> 'C000000001'),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
b AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date_only FROM i)),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
      FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.order_date_only = b.order_date_only
                       AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, na.n AS baskets_a, nb.n AS baskets_b, baskets * b.n / (na.n * nb.n) AS lift
FROM t JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b, b"""
