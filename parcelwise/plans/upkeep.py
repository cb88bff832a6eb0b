"""Keeping the delivery mart current, repairing dirty extracts, and ranking the orders still on their way."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.functions import days_between, parse_wall_clock, weekday_sunday_zero
from parcelwise.operators import marts, sampling, staging
from parcelwise.operators import quality as V
from parcelwise.operators import training as T
from parcelwise.operators.ordered import gapless_rank
from parcelwise.operators.scoring import score_features
from parcelwise.plans import modeling
from parcelwise.plans.catalog import OrderData
from parcelwise.plans.jobs import warehouse_for
from parcelwise.session import work_dir
from parcelwise.sources import raw as raw_io
from parcelwise.sources.versions import new_version


# ------------------------------------------------------- mart upkeep

# Delivered orders in one bucket of the mart.
BUCKET_ORDERS = 100_000


def append_by_order(rows: DataFrame, path: str, buckets: int, *partitions: str) -> DataFrame:
    """Add rows to the table stored at ``path``, dealt into buckets by order, and return the whole table.

    Joins and groupings by order read such a table in place: only what they meet it with is shuffled.
    """
    # The version folder makes the name unique.
    table = "_".join(path.rstrip("/").replace("-", "_").split("/")[-2:])
    writer = rows.write.mode("append").format("parquet").option("path", path).bucketBy(buckets, "order_id")
    (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(table)
    return rows.sparkSession.table(table)


class DeliveryMart:
    """The order-grain delivery mart as a stored table that grows by batches of reviews.

    ``orders`` holds every delivered order with all columns of the mart but the score.
    A batch appends the rows that it adds or changes, and both tables lie in buckets by
    order, so what it shuffles and writes follows the orders that it touches; readers take
    the newest row of each order.  A row remembers which review it shows, and only a later
    review replaces it: applying a batch again appends nothing.
    """

    def __init__(self, orders: DataFrame, root: str, buckets: int):
        self.orders = orders
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.stored: DataFrame | None = None
        self.batches = 0

    def changes(self, reviews: DataFrame) -> DataFrame:
        """The rows that staged reviews add to the mart or replace in it."""
        touched = reviews.repartition(self.buckets, "order_id").groupBy("order_id").agg(F.max(marts.review_place()).alias("best"))
        if self.stored is None:
            later = touched.withColumn("shown", F.lit(None).cast(touched.schema["best"].dataType))
        else:
            known = self.stored.join(touched.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.max("best").alias("shown"))
            later = touched.join(known, "order_id", "left").where("shown IS NULL OR best > shown")
        later = later.select(
            "order_id", "best", F.col("best.score").alias("review_score"), F.col("shown").isNull().alias("is_new"),
            (F.col("shown").isNotNull() & ~F.col("best.score").eqNullSafe(F.col("shown.score"))).alias("is_changed"))
        return self.orders.join(later, "order_id").select(*S.FACT_COLUMNS, "best", "is_new", "is_changed")

    def apply(self, reviews: DataFrame) -> tuple[int, int]:
        """Take up staged reviews; returns how many orders are new to the mart and how many rows changed."""
        self.batches += 1
        self.stored = append_by_order(self.changes(reviews).withColumn("batch", F.lit(self.batches)), self.root, self.buckets, "batch")
        found = self.stored.where(F.col("batch") == self.batches).agg(F.count_if("is_new").alias("new"), F.count_if("is_changed").alias("changed")).first()
        return found["new"], found["changed"]

    def rows(self) -> DataFrame:
        """The mart as it is now, one row per delivered and reviewed order."""
        if self.stored is None:
            return self.orders.withColumn("review_score", F.lit(None).cast("int")).select(*S.FACT_COLUMNS).limit(0)
        return self.stored.groupBy("order_id").agg(F.max_by(F.struct(*S.FACT_COLUMNS), "best").alias("row")).select("row.*")


def delivery_mart(data: OrderData, root: str) -> DeliveryMart:
    """An empty mart over the delivered orders of an extract, which are joined once and stored."""
    delivered = data.relations["int_orders_with_delivery_delay"]
    buckets = max(data.spark.sparkContext.defaultParallelism, math.ceil(delivered.count() / BUCKET_ORDERS))
    orders = marts.with_order_details(delivered, data.accounts, data.relations["order_item_summary"], data.staged["stg_order_payments"])
    # Dealt out first, so that each bucket is one file.
    orders = orders.select(*(c for c in S.FACT_COLUMNS if c != "review_score")).repartition(buckets, "order_id")
    return DeliveryMart(append_by_order(orders, new_version(f"{root}/orders"), buckets), new_version(f"{root}/mart"), buckets)


def update_delivery_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring an empty delivery mart up to date with one batch of reviews per month of their answer, oldest first.

    Reviews without a valid answer time are the last batch.  Returns one row per batch with its
    reviews, the orders that are new, those whose row changed, and the rows of the mart afterwards.
    """
    data = OrderData(spark, raw_dir)
    root = f"{warehouse_for(spark, raw_dir).root}/delivery-mart"
    mart = delivery_mart(data, root)
    raw = data.raw("order_reviews")
    answered = parse_wall_clock(F.col("review_answer_timestamp"), raw.schema["review_answer_timestamp"].dataType)
    landed = new_version(f"{root}/reviews")
    (staging.stage_reviews(raw.withColumn("batch_month", F.trunc(answered, "month")), "batch_month")
     .repartition("batch_month").write.partitionBy("batch_month").parquet(landed))
    reviews = spark.read.schema("order_id string, review_id string, review_score int, review_creation_date timestamp_ntz, "
                                "batch_month date").parquet(landed)
    batches = reviews.groupBy("batch_month").count().orderBy(F.asc_nulls_last("batch_month")).collect()
    done, size = [], 0
    for month, count in batches:
        new, changed = mart.apply(reviews.where(F.col("batch_month").eqNullSafe(F.lit(month))))
        size += new
        done.append((month, count, new, changed, size))
    return spark.createDataFrame(done, "batch_month date, review_rows bigint, inserted bigint, updated bigint, mart_rows bigint")


# ------------------------------------------------------------ repair

STAGES = {
    "shoppers": ("stg_customers", staging.stage_customers),
    "merchants": ("stg_sellers", staging.stage_sellers),
    "catalog_products": ("stg_products", staging.stage_products),
    "order_headers": ("stg_orders", staging.stage_orders),
    "order_lines": ("stg_order_items", staging.stage_order_items),
    "order_payments": ("stg_order_payments", staging.stage_payments),
    "order_reviews": ("stg_order_reviews", staging.stage_reviews),
}
# Parents that rows need besides the declared ones: the seller mart only takes items of known sellers.
NEEDED_PARENTS = {"stg_order_items": (("seller_id", "stg_sellers"),)}


def _broken(check: V.Check) -> Column:
    """The name of a check where a staged row breaks it by itself, else null."""
    column = F.col(check.column)
    wrong = column.isNull() if check.kind == V.NOT_NULL else ~column.isin(list(check.values))
    return F.when(wrong, F.lit(f"{check.kind}: {check.column}"))


def quarantine(raw: dict[str, DataFrame], root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split raw tables into rows that pass the declared checks and rows that don't.

    Rows equal in every column count once.  Parents come before their children, and only
    kept parents count.  Both kinds of row are stored below ``root``, the quarantined ones with
    ``broken_checks``.  Returns the kept raw tables and the counts per table.
    """
    kept, parents, counts = {}, {}, []
    for name, (stage_name, stage) in STAGES.items():
        source = F.struct(*map("`{}`".format, raw[name].columns))
        rows = stage(raw[name].groupBy(*raw[name].columns).count().withColumn("source", source), "source", "count")
        checks = [c for c in V.DECLARED_CHECKS if c.table == stage_name]
        broken = [_broken(c) for c in checks if c.kind in (V.NOT_NULL, V.ACCEPTED)]
        needed = [(c.column, c.parent, True) for c in checks if c.kind == V.RELATIONSHIPS]
        needed += [(column, parent, False) for column, parent in NEEDED_PARENTS.get(stage_name, ())]
        for column, parent, null_passes in needed:
            rows = rows.join(parents[parent].withColumnRenamed("key", f"_{column}"), F.col(column) == F.col(f"_{column}"), "left")
            orphan = F.col(f"_{column}").isNull() & (F.col(column).isNotNull() if null_passes else F.lit(True))
            broken.append(F.when(orphan, F.lit(f"{V.RELATIONSHIPS}: {column}")))
        path = new_version(f"{root}/checked/{name}")
        broken_checks = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        key = next((c.column for c in checks if c.kind == V.UNIQUE), None)
        rows.select("source", "count", broken_checks.alias("broken_checks"), (F.col(key) if key else F.lit(None)).alias("key"),
                    (F.size(broken_checks) == 0).alias("is_kept")).write.partitionBy("is_kept").parquet(path)
        # The schema is given, as a table may lack rows of either kind.
        stored = raw[name].sparkSession.read.schema(
            rows.select("source", "count", broken_checks.alias("broken_checks"), (F.col(key) if key else F.lit(None).cast("string"))
                        .alias("key"), F.lit(True).alias("is_kept")).schema).parquet(path)
        kept[name] = stored.where("is_kept").select("source.*")
        parents[stage_name] = stored.where("is_kept AND key IS NOT NULL").select("key").distinct()
        counts.append(stored.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("count"), F.lit(0)).alias("input_rows"),
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(~F.col("is_kept")).alias("quarantined_rows"), F.count_if("is_kept").alias("kept_rows")))
    return kept, reduce(DataFrame.unionByName, counts)


def refresh_repaired_tables(spark: SparkSession, raw_dir: str, trees: int = modeling.TREES) -> DataFrame:
    """Refresh from a dirty extract: drop repeats, quarantine rows that break checks, build and check the marts, train.

    The delivery mart has one row per order.  A failed check stops the job before training.  The
    model is trained on the stored marts and kept apart from that of ``train_delay_model``.
    """
    warehouse = warehouse_for(spark, f"{raw_dir.rstrip('/')}/repaired")
    raw = {name: raw_io.with_optional_columns(raw_io.read_table(spark, raw_dir, name), name) for name in S.RAW_TABLES}
    kept, counts = quarantine(raw, warehouse.root)
    staged = staging.stage_all(kept)
    relations = marts.build_relations(staged)
    relations["fct_delivery_performance"] = marts.fct_delivery_performance_order_grain(
        relations["int_orders_with_delivery_delay"], staged["stg_order_reviews"], relations["dim_customers"],
        relations["order_item_summary"], staged["stg_order_payments"])
    tables = dict(staged)
    for name in S.MARTS:
        warehouse.save(relations[name], "repaired_marts", name)
        tables[name] = warehouse.load("repaired_marts", name)
    failed = V.run_checks(tables).where("NOT passed").collect()
    if failed:
        raise RuntimeError("data checks failed: " + ", ".join(f"{r.check_name} {r.table_name}.{r.column_name}" for r in failed))
    store = modeling.ModelStore(spark, raw_dir, f"{work_dir(spark)}/repaired")
    path = store.fresh("split")
    sampling.stratified_split(T.training_frame(tables["fct_delivery_performance"]), S.LABEL, modeling.TEST_SIZE, modeling.SEED) \
        .write.mode("errorifexists").parquet(path)
    modeling.train_on_split(spark.read.parquet(path), store, trees)
    return counts


# ------------------------------------------------------- open orders

CLOSED = ("delivered", "canceled", "unavailable")


def open_order_features(data: OrderData) -> DataFrame:
    """Every order still on its way, once, with the model's features as far as they are known."""
    orders = data.staged["stg_orders"].where(~F.coalesce(F.col("order_status").isin(*CLOSED), F.lit(False))).dropDuplicates()
    purchase = F.col("order_purchase_timestamp")
    timed = orders.select(
        "order_id", "customer_id", "order_estimated_delivery_date",
        days_between(F.col("order_estimated_delivery_date"), purchase).alias("estimated_delivery_days"),
        F.month(purchase).cast("int").alias("purchase_month"), weekday_sunday_zero(purchase).alias("purchase_day_of_week"))
    return (marts.with_order_details(timed, data.accounts, data.relations["order_item_summary"],
                                     data.staged["stg_order_payments"])
            .withColumn("order_total_value", F.col("order_total_value").cast("double"))
            .select("order_id", "order_estimated_delivery_date", *S.FEATURES))


def prioritise_open_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank all orders still on their way by the saved model's probability that they arrive late.

    Orders that lack a feature are not scored and come last, with the names of what is missing.
    """
    model = modeling.saved_model(spark, raw_dir)
    missing = F.array_sort(F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in S.FEATURES))))
    path = new_version(f"{work_dir(spark)}/open-orders")
    open_order_features(OrderData(spark, raw_dir)).withColumn("missing", missing).write.parquet(path)
    orders = spark.read.parquet(path)
    kept = ("order_id", "customer_state", "order_estimated_delivery_date", "missing", "order_total_value")
    scored = score_features(orders.where(F.size("missing") == 0), model, keep=(*kept, "_p"))
    every = scored.unionByName(orders.where(F.size("missing") > 0).select(*kept), allowMissingColumns=True)
    value = F.when(F.col("_p").isNotNull(), F.col("order_total_value"))
    ranked = gapless_rank(every, [F.desc_nulls_last("_p"), value.desc(), F.asc("order_id")], "priority")
    return ranked.select("priority", "order_id", "customer_state", "order_estimated_delivery_date", "delay_probability",
                         "is_delayed_prediction", "risk_level", "missing")
