"""Staging: one cleaned, typed relation per raw table.

Staging never filters or deduplicates; it trims spaces, fixes case, casts
numbers and parses wall-clock times; columns named in ``keep`` pass unchanged.  Money and product measures become
``decimal(18,2)`` (rounded half up), times become zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import parse_wall_clock, spaces_trimmed

MONEY = "decimal(18,2)"


def _time(df: DataFrame, name: str):
    return parse_wall_clock(F.col(name), df.schema[name].dataType).alias(name)


def _money(name: str):
    return F.col(name).cast(MONEY).alias(name)


def stage_customers(shoppers: DataFrame, *keep: str) -> DataFrame:
    """Customer accounts with a typed zip prefix, lower-case city and upper-case state."""
    return shoppers.select(
        *keep,
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("int").alias("customer_zip_code_prefix"),
        F.lower(spaces_trimmed(F.col("customer_city"))).alias("customer_city"),
        F.upper(spaces_trimmed(F.col("customer_state"))).alias("customer_state"),
    )


def stage_sellers(merchants: DataFrame, *keep: str) -> DataFrame:
    """Sellers; ``seller_name`` is optional in the input and passed through."""
    name = F.col("seller_name") if "seller_name" in merchants.columns else F.lit(None).cast("string")
    return merchants.select(
        *keep,
        "seller_id",
        name.alias("seller_name"),
        F.col("seller_zip_code_prefix").cast("int").alias("seller_zip_code_prefix"),
        F.lower(spaces_trimmed(F.col("seller_city"))).alias("seller_city"),
        F.upper(spaces_trimmed(F.col("seller_state"))).alias("seller_state"),
    )


def stage_products(products: DataFrame, *keep: str) -> DataFrame:
    """Products with a cleaned category and two-decimal weight and dimensions."""
    return products.select(
        *keep,
        "product_id",
        F.lower(spaces_trimmed(F.col("product_category_name"))).alias("product_category_name"),
        _money("product_weight_g"),
        _money("product_length_cm"),
        _money("product_height_cm"),
        _money("product_width_cm"),
    )


def stage_orders(orders: DataFrame, *keep: str) -> DataFrame:
    """Orders with a cleaned status and the five life-cycle times parsed."""
    return orders.select(
        *keep,
        "order_id",
        "customer_id",
        F.lower(spaces_trimmed(F.col("order_status"))).alias("order_status"),
        _time(orders, "order_purchase_timestamp"),
        _time(orders, "order_approved_at"),
        _time(orders, "order_delivered_carrier_date"),
        _time(orders, "order_delivered_customer_date"),
        _time(orders, "order_estimated_delivery_date"),
    )


def stage_order_items(lines: DataFrame, *keep: str) -> DataFrame:
    """Order items with an int item number and two-decimal price and freight."""
    return lines.select(
        *keep,
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        _money("price"),
        _money("freight_value"),
    )


def stage_payments(payments: DataFrame, *keep: str) -> DataFrame:
    """Payments with a cleaned type, int instalments and a two-decimal value."""
    return payments.select(
        *keep,
        "order_id",
        F.lower(spaces_trimmed(F.col("payment_type"))).alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        _money("payment_value"),
    )


def stage_reviews(reviews: DataFrame, *keep: str) -> DataFrame:
    """Reviews with an int score and the creation date parsed."""
    return reviews.select(
        *keep,
        "order_id",
        "review_id",
        F.col("review_score").cast("int").alias("review_score"),
        _time(reviews, "review_creation_date"),
    )


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven staged relations, keyed by their conventional names."""
    return {
        "stg_customers": stage_customers(raw["shoppers"]),
        "stg_sellers": stage_sellers(raw["merchants"]),
        "stg_products": stage_products(raw["catalog_products"]),
        "stg_orders": stage_orders(raw["order_headers"]),
        "stg_order_items": stage_order_items(raw["order_lines"]),
        "stg_order_payments": stage_payments(raw["order_payments"]),
        "stg_order_reviews": stage_reviews(raw["order_reviews"]),
    }
