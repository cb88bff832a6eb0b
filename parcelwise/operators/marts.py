"""Intermediate relations and the five marts.

Lineage::

    stg_orders  -> orders_with_delivery_delay -> orders_with_reviews (x stg_reviews)
    stg_order_items x stg_sellers x stg_products -> fct_order_items
    fct_order_items -> order_item_summary, fct_seller_performance
    orders_with_reviews x dim_customers x order_item_summary x stg_payments
        -> fct_delivery_performance

Every join is an equi-join on one key and is left to Spark's adaptive
planner: small sides are broadcast once their measured size allows it, and
skewed keys (one very large seller, one very active account) are split by
the skew-join rule instead of landing in one task.  Item rows are summarised
per order *before* they meet the orders, which fixes the grain and shrinks the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.functions import days_between, delay_bucket, is_late, weekday_sunday_zero


def _cents(c):
    """Exact integer cents of a two-decimal amount."""
    return (c * 100).cast("bigint")


def exact_money_mean(c) -> F.Column:
    """Mean of a two-decimal amount as a double, from an exact integer sum."""
    return F.try_divide(F.sum(_cents(c)).cast("double"), F.count(c) * F.lit(100.0))


def orders_with_delivery_delay(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time, their durations in days and delay class."""
    delivered = stg_orders.filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    delay = days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    return delivered.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        delay.alias("delay_days"),
        days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
        .alias("total_delivery_days"),
        days_between(F.col("order_estimated_delivery_date"), F.col("order_purchase_timestamp"))
        .alias("estimated_delivery_days"),
        F.month("order_purchase_timestamp").cast("int").alias("purchase_month"),
        weekday_sunday_zero(F.col("order_purchase_timestamp")).alias("purchase_day_of_week"),
    ).select(
        "*",
        is_late(F.col("delay_days")).alias("is_delayed"),
        delay_bucket(F.col("delay_days")).alias("delay_bucket"),
    )


def orders_with_reviews(delays: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Delivered orders once per review row; orders without a review drop out."""
    reviews = stg_reviews.select("order_id", "review_score", "review_creation_date")
    return delays.join(reviews, "order_id", "inner").select(*delays.columns, "review_score",
                                                            "review_creation_date")


def fct_order_items(stg_items: DataFrame, stg_sellers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every item with its seller and product attributes and ``price + freight``."""
    sellers = stg_sellers.select("seller_id", "seller_name", "seller_state", "seller_city")
    products = stg_products.select("product_id", "product_category_name")
    joined = stg_items.join(sellers, "seller_id", "left").join(products, "product_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        "seller_id",
        "seller_name",
        "seller_state",
        "seller_city",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(19,2)").alias("item_total_value"),
    )


def order_item_summary(items: DataFrame) -> DataFrame:
    """Per order: item rows, total value, mean freight, first seller state and category."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("item_total_value").cast("decimal(28,2)").alias("order_total_value"),
        exact_money_mean(F.col("freight_value")).alias("avg_freight_value"),
        F.min("seller_state").alias("primary_seller_state"),
        F.min("product_category_name").alias("primary_product_category"),
    )


def fct_seller_performance(items: DataFrame) -> DataFrame:
    """Per seller identity: distinct orders, revenue with freight, mean item price."""
    return items.groupBy("seller_id", "seller_name", "seller_state", "seller_city").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("item_total_value").cast("decimal(29,2)").alias("total_revenue"),
        exact_money_mean(F.col("price")).alias("avg_item_price"),
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension (repeats of the extract are kept)."""
    return stg_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller dimension."""
    return stg_sellers.select("seller_id", "seller_name", "seller_city", "seller_state")


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*S.FACT_COLUMNS)


def fct_delivery_performance(reviewed: DataFrame, customers: DataFrame, summary: DataFrame,
                             stg_payments: DataFrame) -> DataFrame:
    """The delivery fact at the source grain: order x review x customer row x payment.

    The two ``order_id`` joins come first so they share one partitioning; the
    customer join follows on its own key.
    """
    payments = stg_payments.select("order_id", "payment_type", "payment_installments", "payment_value")
    cust = customers.select("customer_id", "customer_state", "customer_city")
    joined = (
        reviewed.join(summary, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(cust, "customer_id", "left")
    )
    return _fact_columns(joined)


def review_place() -> Column:
    """Orders the reviews of one order: the greatest is the latest (NULL dates first; ties: greatest id, then score)."""
    return F.struct(
        F.col("review_creation_date").isNotNull().alias("dated"),
        F.col("review_creation_date").alias("created"),
        F.col("review_id").alias("rid"),
        F.col("review_score").alias("score"),
    )


def latest_review_per_order(stg_reviews: DataFrame) -> DataFrame:
    """The latest review of each order."""
    return stg_reviews.groupBy("order_id").agg(F.max(review_place()).alias("best")).select(
        "order_id",
        F.col("best.score").alias("review_score"),
        F.col("best.created").alias("review_creation_date"),
    )


def payment_per_order(stg_payments: DataFrame) -> DataFrame:
    """One payment row per order: type and instalments of the largest payment, summed value.

    Ties on the largest value go to the smallest type, then the fewest instalments.
    """
    pick = F.min(F.struct(
        (-F.col("payment_value")).alias("neg_value"),
        F.col("payment_type").alias("ptype"),
        F.col("payment_installments").alias("inst"),
    )).alias("pick")
    return stg_payments.groupBy("order_id").agg(
        pick, F.sum("payment_value").cast("decimal(18,2)").alias("payment_value")
    ).select(
        "order_id",
        F.col("pick.ptype").alias("payment_type"),
        F.col("pick.inst").alias("payment_installments"),
        "payment_value",
    )


def one_row_per_customer(customers: DataFrame) -> DataFrame:
    """One row per account; repeated extract rows of an account are identical."""
    first = F.min(F.struct("customer_state", "customer_city")).alias("c")
    return customers.groupBy("customer_id").agg(first, F.min("customer_unique_id").alias("customer_unique_id")).select(
        "customer_id", "customer_unique_id", "c.*")


def fct_delivery_performance_order_grain(delays: DataFrame, stg_reviews: DataFrame,
                                         accounts: DataFrame, summary: DataFrame,
                                         stg_payments: DataFrame) -> DataFrame:
    """The delivery fact at one row per delivered, reviewed order."""
    reviewed = delays.join(latest_review_per_order(stg_reviews), "order_id", "inner")
    return _fact_columns(with_order_details(reviewed, accounts, summary, stg_payments))


def with_order_details(orders: DataFrame, accounts: DataFrame, summary: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders, one row each, with their items, payment and customer.

    ``accounts`` has one row per account.  Read from a stored table it leaves Spark
    free to split the orders of one very active account over several tasks.
    """
    return (orders.join(summary, "order_id", "left")
            .join(payment_per_order(stg_payments), "order_id", "left")
            .join(accounts.drop("customer_unique_id"), "customer_id", "left"))


def build_relations(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Intermediate relations and marts from the staged relations, all lazy."""
    delays = orders_with_delivery_delay(staged["stg_orders"])
    reviewed = orders_with_reviews(delays, staged["stg_order_reviews"])
    items = fct_order_items(staged["stg_order_items"], staged["stg_sellers"], staged["stg_products"])
    customers = dim_customers(staged["stg_customers"])
    summary = order_item_summary(items)
    return {
        "int_orders_with_delivery_delay": delays,
        "int_order_reviews_joined": reviewed,
        "int_order_items_enriched": items,
        "order_item_summary": summary,
        "dim_customers": customers,
        "accounts": one_row_per_customer(customers),
        "dim_sellers": dim_sellers(staged["stg_sellers"]),
        "fct_order_items": items,
        "fct_seller_performance": fct_seller_performance(items),
        "fct_delivery_performance": fct_delivery_performance(
            reviewed, customers, summary, staged["stg_order_payments"]),
    }
