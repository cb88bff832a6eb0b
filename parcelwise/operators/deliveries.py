"""Questions about deliveries: who causes delays, what they cost, and whether orders were paid right.

Joins on accounts expect ``accounts``, one stored row per account, so that both
sides of a join are plain shuffles and Spark can split the orders of a very
active account over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.functions import days_between, delay_bucket, safe_ratio
from parcelwise.functions.columns import micros_between

DAY_MICROS = 86_400_000_000


def _mean_days(later: str, earlier: str, where: Column) -> Column:
    """Mean fractional days between two times, from an exact sum of microseconds."""
    micros = F.when(where, micros_between(F.col(later), F.col(earlier)))
    return safe_ratio(F.sum(micros.cast("decimal(38,0)")), F.count(micros) * F.lit(DAY_MICROS))


def late_delivery_causes(delays: DataFrame, items: DataFrame, sellers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Late orders per route, split by who was late: the seller or the carrier.

    A late order handed to the carrier after its last shipping limit is the
    seller's; one handed over in time is the carrier's; without either time the
    cause is unknown.  ``items`` are staged order lines with ``shipping_limit_date``.
    """
    per_order = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("order_id")
                 .agg(F.min("seller_state").alias("seller_state"), F.max("shipping_limit_date").alias("deadline")))
    routed = (delays.join(per_order, "order_id", "left")
              .join(accounts.select("customer_id", "customer_state"), "customer_id", "left"))
    purchase, carrier, customer = "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"
    late, by_seller = F.col("is_delayed") == 1, F.col(carrier) > F.col("deadline")
    timed = F.col(purchase).isNotNull() & F.col(carrier).isNotNull() & F.col(customer).isNotNull()
    return routed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.count_if(late & by_seller).alias("late_by_seller"),
        F.count_if(late & ~by_seller).alias("late_by_carrier"),
        F.count_if(late & by_seller.isNull()).alias("late_unknown"),
        _mean_days(carrier, purchase, timed).alias("avg_handling_days"),
        _mean_days(customer, carrier, timed).alias("avg_transit_days"),
    )


def sellers_later_than_expected(delays: DataFrame, items: DataFrame, sellers: DataFrame, accounts: DataFrame,
                                min_orders: int = 20) -> DataFrame:
    """Late deliveries per seller against what the late rates of its routes explain.

    An order counts once for each of its sellers.  Sellers with fewer than
    ``min_orders`` deliveries count in the rates of routes but are not listed.
    """
    shipped = (items.select("order_id", "seller_id").distinct()
               .join(delays.select("order_id", "customer_id", "is_delayed"), "order_id")
               .join(accounts.select("customer_id", "customer_state"), "customer_id", "left"))
    # Sums per seller and destination come before all further joins, as one seller may hold much of the rows.
    lots = (shipped.groupBy("seller_id", "customer_state")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("late"))
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    routes = lots.groupBy("seller_state", "customer_state").agg((F.sum("late") / F.sum("n")).alias("rate")).select(
        F.struct("seller_state", "customer_state").alias("route"), "rate")
    found = (lots.withColumn("route", F.struct("seller_state", "customer_state")).join(routes, "route")
             .groupBy("seller_id", "seller_state")
             .agg(F.sum("n").alias("orders"), F.sum("late").alias("late_orders"),
                  F.sum(F.col("n") * F.col("rate")).alias("expected_late")))
    return found.where(F.col("orders") >= min_orders).withColumn("late_ratio", safe_ratio(F.col("late_orders"), F.col("expected_late")))


def repeat_purchase_after_delay(orders: DataFrame, accounts: DataFrame, summary: DataFrame, days: int = 180) -> DataFrame:
    """Customers who buy again within ``days`` of their first delivery, by how late that was.

    Only customers whose first order arrived at least ``days`` before the latest
    purchase count, so all had the same time to return.  Persons with several
    accounts are one customer.
    """
    span = days * DAY_MICROS
    arrival = F.when(F.col("order_status") == "delivered", F.col("order_delivered_customer_date"))
    late = days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    bought = orders.where("order_purchase_timestamp IS NOT NULL").join(
        accounts.select("customer_id", "customer_unique_id"), "customer_id").select(
        F.col("customer_unique_id").alias("person"), F.col("order_purchase_timestamp").alias("bought_at"), "order_id",
        arrival.alias("arrived_at"), delay_bucket(late).alias("delay_bucket"))
    latest = bought.agg(F.max("bought_at")).scalar()
    first = (bought.groupBy("person").agg(F.min(F.struct("bought_at", "order_id", "arrived_at", "delay_bucket")).alias("first"))
             .where(micros_between(latest, F.col("first.arrived_at")) >= span)
             .select("person", F.col("first.order_id").alias("first_id"), F.col("first.arrived_at").alias("first_arrival"),
                     F.col("first.delay_bucket").alias("delay_bucket")).checkpoint())
    since = micros_between(F.col("bought_at"), F.col("first_arrival"))
    returns = (bought.drop("delay_bucket").join(first, "person")
               .where((F.col("order_id") != F.col("first_id")) & (since > 0) & (since <= span))
               .join(summary.select("order_id", "order_total_value"), "order_id", "left")
               .groupBy("delay_bucket", "person").agg(F.sum("order_total_value").alias("revenue")))
    again = returns.groupBy("delay_bucket").agg(F.count(F.lit(1)).alias("returned"), F.sum("revenue").alias("revenue"))
    return (first.groupBy("delay_bucket").agg(F.count(F.lit(1)).alias("customers")).join(again, "delay_bucket", "left")
            .select("delay_bucket", "customers", F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
                    (F.coalesce("returned", F.lit(0)) / F.col("customers")).alias("return_rate"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("return_revenue")))


def late_effect_on_comparable_orders(fact: DataFrame) -> DataFrame:
    """How much lower late orders score than on-time orders, in all and among orders of the same kind.

    Orders are of one kind if they agree in customer and seller state, category
    and payment type.  Kinds are summed first, so no pairs of orders are formed.
    ``fact`` has one row per order.
    """
    late = (S.BUCKET_SLIGHT, S.BUCKET_SEVERE)
    score, on_time = F.col("review_score"), F.col("is_delayed") == 0
    kinds = (fact.where("review_score IS NOT NULL AND delay_days IS NOT NULL")
             .groupBy("customer_state", "primary_seller_state", "primary_product_category", "payment_type")
             .agg(F.count_if(on_time).alias("on_time"), F.sum(F.when(on_time, score)).alias("on_time_score"),
                  F.array(*[F.struct(F.lit(b).alias("delay_bucket"), F.count_if(F.col("delay_bucket") == b).alias("n"),
                                     F.sum(F.when(F.col("delay_bucket") == b, score)).alias("score"))
                            for b in late]).alias("late")))
    each = kinds.select("on_time", "on_time_score", F.inline("late"))
    matched = F.col("on_time") > 0
    gap = F.col("score") - F.col("n") * F.col("on_time_score") / F.col("on_time")
    totals = each.groupBy("delay_bucket").agg(
        F.sum("n").alias("late_orders"), F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched_orders"),
        (safe_ratio(F.sum("score"), F.sum("n")) - safe_ratio(F.sum("on_time_score"), F.sum("on_time"))).alias("raw_gap"),
        F.sum(F.when(matched, gap)).alias("_gap"))
    found = totals.withColumn("matched_gap", safe_ratio(F.col("_gap"), F.col("matched_orders"))).drop("_gap")
    both = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, late))).alias("delay_bucket"))
    return both.join(found, "delay_bucket", "left").fillna(0, ["late_orders", "matched_orders"])


def orders_out_of_balance(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their items by more than a cent per payment.

    ``payments`` carry ``payment_sequential``.  Repeated lines and payments count
    once.  An order with an unknown amount has no difference and is listed too.
    """
    def total(rows: DataFrame, key: str, amount: Column, name: str) -> DataFrame:
        once = rows.groupBy("order_id", key).agg(F.min(F.struct(amount.isNull().alias("gone"), amount.alias("amount"))).alias("a"))
        return once.groupBy("order_id").agg(
            F.when(~F.bool_or("a.gone"), F.sum("a.amount")).cast("decimal(38,2)").alias(name), F.count(F.lit(1)).alias(f"{name}_rows"))

    nothing = F.lit(0).cast("decimal(38,2)")
    both = (total(items, "order_item_id", F.col("price") + F.col("freight_value"), "items_value")
            .join(total(payments, "payment_sequential", F.col("payment_value"), "paid_value"), "order_id", "full")
            .withColumns({n: F.when(F.col(f"{n}_rows").isNull(), nothing).otherwise(F.col(n)) for n in ("items_value", "paid_value")})
            .withColumn("difference", (F.col("paid_value") - F.col("items_value")).cast("decimal(38,2)")))
    cents = F.abs(F.col("difference")) * 100
    issue = (F.when(F.col("difference").isNull(), "amount_missing").when(F.col("paid_value_rows").isNull(), "no_payment")
             .when(F.col("items_value_rows").isNull(), "no_items").when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return (both.where(F.col("difference").isNull() | (cents > F.coalesce("paid_value_rows", F.lit(0))))
            .join(orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", "items_value", "paid_value", "difference", issue.alias("issue")))
