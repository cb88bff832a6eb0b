"""Analytical answers over the marts: review impact, KPIs, rates, rankings, cohorts.

All aggregations are declarative ``groupBy``/``agg`` calls, so Spark combines
partial aggregates on the map side before shuffling.  Rankings over a whole
result use small aggregated inputs (one row per state or per seller) and
top-k cuts that Spark applies per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.functions import bucket_ordinal, month_start, months_between_starts
from parcelwise.functions.columns import micros_between
from parcelwise.functions.exact import rounded_ratio, whole_ratio



def _score() -> F.Column:
    return F.col("review_score")


def _late() -> F.Column:
    return F.col("is_delayed")


def _delay_micros() -> F.Column:
    return micros_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))


def _mean(c: F.Column) -> F.Column:
    """Mean of whole numbers as exact sum over count (NULL for no values)."""
    return whole_ratio(F.sum(c), F.count(c))


def review_impact_by_bucket(df: DataFrame) -> DataFrame:
    """Per delay bucket: rows, mean score, mean delay, shares of bad and five-star reviews.

    Means and shares are rounded half away from zero on their exact values.
    Rows without a score count only in the denominators of the shares.
    Works on any relation with delivery dates, delay bucket and score.
    """
    micros = _delay_micros()
    agg = df.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(_score()).alias("_score_sum"),
        F.count(_score()).alias("_score_n"),
        F.sum(micros.cast("decimal(38,0)")).alias("_micros_sum"),
        F.count(micros).alias("_micros_n"),
        F.count_if(_score() <= 2).alias("_bad"),
        F.count_if(_score() == 5).alias("_five"),
    )
    return agg.select(
        "delay_bucket",
        "total_orders",
        rounded_ratio(F.col("_score_sum"), F.col("_score_n"), 2).alias("avg_review_score"),
        rounded_ratio(F.col("_micros_sum"), F.col("_micros_n") * F.lit(86_400_000_000), 1)
        .alias("avg_delay_days"),
        rounded_ratio(F.col("_bad"), F.col("total_orders"), 1, scale=100).alias("pct_bad_reviews"),
        rounded_ratio(F.col("_five"), F.col("total_orders"), 1, scale=100).alias("pct_five_star"),
    ).orderBy(bucket_ordinal(F.col("delay_bucket")).asc_nulls_last())


def delivery_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures; the gap is late minus on-time mean score."""
    late_score = F.when(_late() == 1, _score())
    on_time_score = F.when(_late() == 0, _score())
    out = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _mean(_late()).alias("delay_rate"),
        _mean(_score()).alias("avg_review_score"),
        _mean(late_score).alias("avg_score_late"),
        _mean(on_time_score).alias("avg_score_on_time"),
    )
    return out.withColumn("score_gap", F.col("avg_score_late") - F.col("avg_score_on_time"))


def review_by_bucket(fact: DataFrame) -> DataFrame:
    """Mean score and score count for each of the four buckets, in fixed order."""
    spark = fact.sparkSession
    buckets = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(b) for b in S.BUCKET_ORDER])).alias("pos", "delay_bucket")
    ).select((F.col("pos") + 1).cast("int").alias("bucket_order"), "delay_bucket")
    stats = fact.groupBy("delay_bucket").agg(
        _mean(_score()).alias("avg_review_score"),
        F.count(_score()).alias("n_scores"),
    )
    # At most one row per bucket label reaches the join.
    return (
        buckets.join(stats, "delay_bucket", "left")
        .select("bucket_order", "delay_bucket", "avg_review_score", "n_scores")
        .orderBy("bucket_order")
    )


def delay_rate_by(fact: DataFrame, key: str = "customer_state", min_orders: int = 20,
                  k: int | None = None) -> DataFrame:
    """Delay rate per non-null key, small groups removed, worst first, with a rank.

    Groups are one row per key value, so ranking them is a small sort.
    """
    groups = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_mean(_late()).alias("delay_rate"), F.count(F.lit(1)).alias("total_orders"))
        .filter(F.col("total_orders") >= min_orders)
    )
    order = [F.col("delay_rate").desc_nulls_last(), F.col(key).asc()]
    if k is not None:
        groups = groups.orderBy(*order).limit(k)
    ranked = groups.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(key, "delay_rate", "total_orders", "rank").orderBy("rank")


def delay_by_origin(fact: DataFrame, key: str = "primary_seller_state", min_orders: int = 20) -> DataFrame:
    """Rows, delay rate and mean delay (1 decimal, exact) per non-null origin, worst rate first."""
    micros = _delay_micros()
    groups = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_orders"), _mean(_late()).alias("delay_rate"),
             F.sum(micros.cast("decimal(38,0)")).alias("_micros"), F.count(micros).alias("_n"))
        .filter(F.col("total_orders") >= min_orders)
    )
    return groups.select(
        key, "total_orders", "delay_rate",
        rounded_ratio(F.col("_micros"), F.col("_n") * F.lit(86_400_000_000), 1).alias("avg_delay_days"),
    ).orderBy(F.col("delay_rate").desc(), F.col(key).asc())


def _measures() -> list[F.Column]:
    late, score = _late(), _score()
    return [
        whole_ratio(F.sum(late), F.count(F.lit(1))).alias("delay_rate"),
        _mean(score).alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_orders"),
        (_mean(F.when(late == 0, score)) - _mean(F.when(late == 1, score))).alias("score_impact"),
    ]


SLICE_COLUMNS = ("customer_state", "delay_bucket", "primary_product_category")


def sliced_measures(fact: DataFrame, slices=SLICE_COLUMNS) -> DataFrame:
    """Report measures overall and per value of each slice column, in one pass.

    One grouping-sets aggregation computes every slice from a single scan;
    ``grouping_id`` tells which slice a row belongs to, so a NULL value of a
    column stays a slice value of its own.  ``score_impact`` is on-time minus
    late mean score.
    """
    sets = [()] + [(c,) for c in slices]
    grouped = fact.groupingSets(sets, *slices).agg(
        *_measures(), F.grouping_id(*slices).alias("_gid")
    )
    n = len(slices)
    slice_type = F.when(F.col("_gid") == (1 << n) - 1, F.lit("all"))
    slice_value = F.lit(None).cast("string")
    for i, c in enumerate(slices):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        slice_type = slice_type.when(F.col("_gid") == gid, F.lit(c))
        slice_value = F.when(F.col("_gid") == gid, F.col(c).cast("string")).otherwise(slice_value)
    return grouped.select(
        slice_type.alias("slice_type"), slice_value.alias("slice_value"),
        "delay_rate", "avg_review_score", "total_orders", "score_impact",
    )


def measures_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Report measures per distinct combination of ``keys`` (NULL a value of its own)."""
    return fact.groupBy(*keys).agg(*_measures())


def delay_rate_alert(fact: DataFrame, max_rate: float = 0.15) -> DataFrame:
    """Delay rate (0 for an empty input) and whether it exceeds ``max_rate``."""
    rate = F.coalesce(_mean(_late()), F.lit(0.0))
    return fact.agg(rate.alias("delay_rate")).withColumn("alert", F.col("delay_rate") > max_rate)


def top_sellers(sellers: DataFrame, k: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` highest revenues (NULL last, ties by id) with a display label.

    The label is decided after the cut: if none of the kept sellers has a
    name, every label is ``Vendedor <first 6 of id>``; otherwise a missing
    name becomes the bare six characters.  A missing state shows as ``N/D``.
    Columns named in ``keep`` follow.
    """
    order = [F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    top = sellers.orderBy(*order).limit(k)
    w_all = Window.partitionBy(F.lit(0))
    short = F.substring("seller_id", 1, 6)
    any_name = F.max(F.col("seller_name").isNotNull().cast("int")).over(w_all)
    label = F.when(any_name == 0, F.concat(F.lit("Vendedor "), short)).otherwise(
        F.coalesce(F.col("seller_name"), short))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "seller_id",
        label.alias("seller_label"),
        F.coalesce(F.col("seller_state"), F.lit("N/D")).alias("seller_state"),
        "total_revenue", *keep,
    ).orderBy("position")


def value_counts(df: DataFrame, column: str, k: int | None = None,
                 count_name: str = "rows", with_position: bool = False) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc()]
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    if with_position:
        counts = counts.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                               .alias("position"), column, count_name)
    return counts.orderBy(*order)


def top_sellers_by_state(sellers: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` sellers by revenue per seller state, ties kept, with the state share.

    The share divides by all the state's sellers, before the cut.  The rank
    window holds nothing but the rank, so Spark cuts each partition to the
    top ``n`` per state before the shuffle; state totals come from a separate
    aggregate of one row per state joined back null-safely.
    """
    w = Window.partitionBy("seller_state").orderBy(F.col("total_revenue").desc_nulls_last())
    ranked = sellers.select(
        "seller_id", "seller_state", "total_revenue", "total_orders",
        F.rank().over(w).cast("int").alias("rank_in_state"),
    ).filter(F.col("rank_in_state") <= n)
    totals = sellers.groupBy("seller_state").agg(
        F.sum("total_revenue").alias("_state_total"))
    joined = ranked.join(totals.withColumnRenamed("seller_state", "_st"),
                         ranked["seller_state"].eqNullSafe(F.col("_st")), "left")
    cents = (F.col("total_revenue") * 100).cast("decimal(38,0)")
    total_cents = (F.col("_state_total") * 100).cast("decimal(38,0)")
    share = F.when(total_cents != 0, rounded_ratio(cents, total_cents, 2, scale=100))
    return joined.select(
        "seller_id", "seller_state", "total_revenue", "total_orders", "rank_in_state",
        share.alias("pct_of_state_revenue"),
    ).orderBy(F.col("seller_state").asc_nulls_last(), "rank_in_state", "seller_id")


def cohort_ltv(fact: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Monthly cohorts by first purchase: active keys, revenue and running revenue.

    Purchases are first summed per key and month, so even a very active key has
    only a few dozen rows when its first month is looked up.  Running sums are
    per cohort, over as many months.  Rows without a key drop out.
    """
    rows = fact.select(F.col(customer_key).alias("_key"), "order_total_value",
                       month_start(F.col("order_purchase_timestamp")).alias("order_month"))
    per_key = rows.filter("_key IS NOT NULL").groupBy("_key", "order_month").agg(
        F.sum("order_total_value").alias("_revenue"))
    monthly = (
        per_key.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("_key")))
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("_revenue").cast("decimal(38,2)").alias("revenue"),
        )
        .withColumn("month_number", months_between_starts(F.col("order_month"), F.col("cohort_month")))
    )
    running = Window.partitionBy("cohort_month").orderBy(F.col("month_number").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "cohort_month", "month_number", "active_customers", "revenue",
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
    ).orderBy(F.col("cohort_month").asc_nulls_last(), F.col("month_number").asc_nulls_last())


def with_person_key(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows with the account's person id; ``accounts`` has one row each, and rows of unknown ones drop out."""
    return fact.join(accounts.select("customer_id", "customer_unique_id"), "customer_id", "inner")
