"""Jobs that answer questions about deliveries from one raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions import parse_wall_clock
from parcelwise.operators import deliveries as D
from parcelwise.operators import staging
from parcelwise.plans.catalog import OrderData


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per route: are orders late because sellers hand them over late, or because carriers are slow?"""
    data = OrderData(spark, raw_dir)
    lines = data.raw("order_lines")
    limit = parse_wall_clock(lines["shipping_limit_date"], lines.schema["shipping_limit_date"].dataType)
    return D.late_delivery_causes(data["int_orders_with_delivery_delay"],
                                  staging.stage_order_items(lines, limit.alias("shipping_limit_date")),
                                  data["stg_sellers"], data.accounts)


def sellers_later_than_expected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers whose orders arrive late more often than their routes explain."""
    data = OrderData(spark, raw_dir)
    return D.sellers_later_than_expected(data["int_orders_with_delivery_delay"], data["stg_order_items"], data["stg_sellers"],
                                         data.accounts)


def repeat_purchase_after_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Do customers whose first order came late come back less often?"""
    data = OrderData(spark, raw_dir)
    return D.repeat_purchase_after_delay(data["stg_orders"], data.accounts, data["order_item_summary"])


def late_effect_on_comparable_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Do late orders score lower than on-time orders of the same kind?"""
    return D.late_effect_on_comparable_orders(OrderData(spark, raw_dir).fact_order_grain)


def orders_out_of_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders paid more or less than their items cost."""
    data = OrderData(spark, raw_dir)
    payments = staging.stage_payments(data.raw("order_payments"), "payment_sequential")
    return D.orders_out_of_balance(data["stg_orders"], data["stg_order_items"], payments)
