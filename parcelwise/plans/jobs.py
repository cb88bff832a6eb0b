"""Batch jobs: load the raw extract, build and store the marts, write snapshots, refresh.

The warehouse for one raw extract lives in the shared work folder, with a
``raw`` namespace for loaded tables and a ``marts`` namespace for the five
marts.  Marts are written whole and read back, so downstream readers get a
stored table, not a recomputation of the whole lineage.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.functions import round_half_even, title_case
from parcelwise.operators import marts, staging
from parcelwise.operators import quality as V
from parcelwise.operators import training as T
from parcelwise.operators.marts import exact_money_mean
from parcelwise.plans.catalog import OrderData
from parcelwise.session import qualified, work_dir
from parcelwise.sources import raw as raw_io
from parcelwise.sources.versions import new_version
from parcelwise.sources.warehouse import Warehouse


def warehouse_for(spark: SparkSession, raw_dir: str) -> Warehouse:
    key = hashlib.md5(qualified(spark, raw_dir).encode()).hexdigest()[:16]
    return Warehouse(spark, f"{work_dir(spark)}/parcelwise-warehouse/{key}")


# ------------------------------------------------------------------ ingest

def ingest_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the seven raw tables into the ``raw`` namespace and report row counts."""
    return raw_io.ingest_raw_tables(spark, raw_dir, warehouse_for(spark, raw_dir), "raw")


# ------------------------------------------------------------------- marts

def materialize_marts(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse,
                      namespace: str = "marts") -> DataFrame:
    """Expose staged and intermediate relations as views, store the marts, count them back."""
    staged = staging.stage_all(raw)
    relations = marts.build_relations(staged)
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    for name in ("int_orders_with_delivery_delay", "int_order_reviews_joined", "int_order_items_enriched"):
        relations[name].createOrReplaceTempView(name)
    counts = []
    for name in S.MARTS:
        warehouse.save(relations[name], namespace, name)
        counts.append(warehouse.load(namespace, name).groupBy().count().select(
            F.lit(name).alias("mart"), F.col("count").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    return materialize_marts(spark, data.raw_tables, warehouse_for(spark, raw_dir))


# --------------------------------------------------------------- snapshots

def delivery_snapshot_frame(data: OrderData) -> DataFrame:
    """Order x review rows with the customer's state: the dashboard's delivery extract."""
    reviewed = data["int_order_reviews_joined"]
    customers = data["dim_customers"].select("customer_id", "customer_state")
    return reviewed.join(customers, "customer_id", "left").select(
        "order_id", "customer_state",
        round_half_even(F.col("delay_days"), 2).alias("delay_days"),
        "is_delayed", "delay_bucket", "review_score",
    )


def seller_label(seller_id, city):
    """``Vendedor <first 6 of id> (<City In Title Case>)``; NULL when the city is."""
    return F.when(city.isNotNull(), F.concat(F.lit("Vendedor "), F.substring(seller_id, 1, 6),
                                             F.lit(" ("), title_case(city), F.lit(")")))


def seller_snapshot_frame(data: OrderData) -> DataFrame:
    """Seller totals by id, state and city (NULL keys kept) with a generated label."""
    items = data["stg_order_items"]
    sellers = data["stg_sellers"].select("seller_id", "seller_state", "seller_city")
    grouped = items.join(sellers, "seller_id", "left").groupBy(
        "seller_id", "seller_state", "seller_city").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"),
        exact_money_mean(F.col("price")).alias("_avg_price"),
    )
    return grouped.select(
        "seller_id", "seller_state", "seller_city", "total_orders",
        round_half_even(F.col("_revenue"), 2).alias("total_revenue"),
        round_half_even(F.col("_avg_price"), 2).alias("avg_item_price"),
        seller_label(F.col("seller_id"), F.col("seller_city")).alias("seller_name"),
    )


def training_snapshot_frame(data: OrderData) -> DataFrame:
    """The training frame without ids, money and durations rounded to 2 decimals."""
    frame = T.training_frame(data.fact, keep_id=False)
    rounded = {c: round_half_even(F.col(c), 2) for c in
               ("estimated_delivery_days", "order_total_value", "avg_freight_value")}
    return frame.select(*[rounded[c].alias(c) if c in rounded else c for c in frame.columns])


def write_snapshot(df: DataFrame, path: str) -> None:
    """Gzip-compressed CSV with a header, into a folder that must not exist yet.

    White space at the ends of a text is kept, and quotes are doubled as the reader expects.
    """
    df.write.mode("errorifexists").options(header=True, compression="gzip", escape='"', ignoreLeadingWhiteSpace=False,
                                           ignoreTrailingWhiteSpace=False).csv(path)


def snapshot_dir(spark: SparkSession, raw_dir: str) -> str:
    return f"{warehouse_for(spark, raw_dir).root}/snapshots"


def delivery_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = delivery_snapshot_frame(OrderData(spark, raw_dir))
    write_snapshot(df, new_version(f"{snapshot_dir(spark, raw_dir)}/delivery_snapshot"))
    return df


def seller_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = seller_snapshot_frame(OrderData(spark, raw_dir))
    write_snapshot(df, new_version(f"{snapshot_dir(spark, raw_dir)}/seller_snapshot"))
    return df


def training_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    df = training_snapshot_frame(OrderData(spark, raw_dir))
    write_snapshot(df, new_version(f"{snapshot_dir(spark, raw_dir)}/training_snapshot"))
    return df


def snapshot_summary(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per bucket of the delivery snapshot: counts, mean score and share of bad scores.

    The dataset totals (distinct raw orders, rows, delay rate) repeat on each row.
    """
    raw_orders = orders.agg(F.countDistinct("order_id")).scalar()
    rows = delivery.agg(F.count(F.lit(1))).scalar()
    rate = delivery.agg(F.try_divide(F.sum("is_delayed").cast("double"), F.count(F.lit(1)))).scalar()
    score = F.col("review_score")
    per_bucket = delivery.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.sum(score).cast("double"), F.count(score)).alias("_mean"),
        F.try_divide(F.count_if(score <= 2).cast("double"), F.count(score)).alias("_bad"),
    )
    return per_bucket.select(
        "delay_bucket",
        raw_orders.alias("raw_orders"),
        rows.alias("delivery_rows"),
        round_half_even(rate, 3).alias("delay_rate"),
        "n",
        round_half_even(F.col("_mean"), 3).alias("mean_score"),
        round_half_even(F.col("_bad"), 3).alias("share_bad"),
    )


def build_dashboard_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the three snapshots and summarise the delivery snapshot per bucket."""
    data = OrderData(spark, raw_dir)
    folder = snapshot_dir(spark, raw_dir)
    write_snapshot(delivery_snapshot_frame(data), new_version(f"{folder}/delivery_snapshot"))
    write_snapshot(seller_snapshot_frame(data), new_version(f"{folder}/seller_snapshot"))
    write_snapshot(training_snapshot_frame(data), new_version(f"{folder}/training_snapshot"))
    delivery = delivery_snapshot_frame(data)
    return snapshot_summary(data.raw("order_headers"), delivery)


# ----------------------------------------------------------------- refresh

def refresh_all(spark: SparkSession, raw_dir: str, train=None) -> DataFrame:
    """Ingest, build marts, run the checks, then retrain; a failed step stops the rest.

    ``train`` is the retraining job ``(spark, raw_dir) -> DataFrame``; by default
    the delay-model training job.
    """
    if train is None:
        from parcelwise.plans.modeling import train_delay_model as train
    warehouse = warehouse_for(spark, raw_dir)
    status: dict[str, str] = {}

    def ingest():
        raw_io.ingest_raw_tables(spark, raw_dir, warehouse, "raw").collect()

    def build():
        raw = {n: raw_io.with_optional_columns(warehouse.load("raw", n), n) for n in S.RAW_TABLES}
        materialize_marts(spark, raw, warehouse).collect()

    def check():
        raw = {n: raw_io.with_optional_columns(warehouse.load("raw", n), n) for n in S.RAW_TABLES}
        tables = dict(staging.stage_all(raw))
        for name in S.MARTS:
            tables[name] = warehouse.load("marts", name)
        failing = V.run_checks(tables).filter(~F.col("passed")).count()
        if failing:
            raise RuntimeError(f"{failing} data checks failed")

    def retrain():
        train(spark, raw_dir).collect()

    steps = (("ingest", ingest), ("build", build), ("check", check), ("train", retrain))
    failed = False
    for name, step in steps:
        if failed:
            status[name] = "skipped"
            continue
        try:
            step()
            status[name] = "ok"
        except Exception:
            logging.getLogger(__name__).exception("refresh step %s failed", name)
            status[name] = "failed"
            failed = True
    return spark.createDataFrame([(n, status[n]) for n, _ in steps], "step string, status string")
