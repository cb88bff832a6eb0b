"""All figures of the delivery dashboard, from snapshot files or from the marts.

The Spark setting ``spark.parcelwise.dashboard.source`` picks the source:
``snapshots`` (default) reads the newest snapshot files, ``marts`` the marts.
Without a delivery snapshot the marts are read in either case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators import analytics as A
from parcelwise.plans import jobs
from parcelwise.plans.catalog import OrderData
from parcelwise.sources.marts import read_snapshot
from parcelwise.sources.versions import latest_version, new_version

SOURCE = "spark.parcelwise.dashboard.source"


def dashboard_tables(data: OrderData, folder: str) -> tuple[DataFrame, DataFrame]:
    """Delivery rows and seller totals from the snapshots below ``folder``, or from the marts."""
    source = data.spark.conf.get(SOURCE, "snapshots")
    if source not in ("snapshots", "marts"):
        raise ValueError(f"{SOURCE} must be snapshots or marts, not {source!r}")
    delivery, sellers = (latest_version(data.spark, f"{folder}/{name}") for name in ("delivery_snapshot", "seller_snapshot"))
    if source == "marts" or delivery is None:
        return data.fact, data["fct_seller_performance"]
    return (read_snapshot(data.spark, delivery, jobs.delivery_snapshot_frame(data).schema),
            read_snapshot(data.spark, sellers, jobs.seller_snapshot_frame(data).schema) if sellers else data["fct_seller_performance"])


def dashboard_panels(delivery: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per figure: panel, position in it, label, detail, value and number of rows behind it."""
    kpis = A.delivery_kpis(delivery)

    def panel(name: str, rows: DataFrame, position, label, value, n, detail: Column | None = None) -> DataFrame:
        detail = F.lit(None) if detail is None else detail
        return rows.select(F.lit(name).alias("panel"), F.col(position).cast("int").alias("position"), F.col(label).alias("label"),
                           detail.cast("string").alias("detail"), F.col(value).cast("double").alias("value"),
                           F.col(n).cast("bigint").alias("n"))

    names = ("delay_rate", "avg_review_score", "avg_score_late", "avg_score_on_time", "score_gap")
    figures = kpis.select("total_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("label"), F.col(name).alias("value"))
        for i, name in enumerate(names, 1)])))
    alert = A.delay_rate_alert(delivery).select(
        "*", F.lit(1).alias("position"), F.lit("delay_rate").alias("label"), kpis.select("total_rows").scalar().alias("n"))
    parts = (
        panel("kpi", figures, "position", "label", "value", "total_rows"),
        panel("bucket", A.review_by_bucket(delivery), "bucket_order", "delay_bucket", "avg_review_score", "n_scores"),
        panel("state", A.delay_rate_by(delivery), "rank", "customer_state", "delay_rate", "total_orders"),
        panel("seller", A.top_sellers(sellers, keep=("total_orders",)), "position", "seller_label", "total_revenue", "total_orders",
              F.col("seller_state")),
        panel("alert", alert, "position", "label", "delay_rate", "n", F.col("alert")),
    )
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def dashboard_figures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the dashboard's snapshots anew, unless marts are its source, and return all its figures."""
    data = OrderData(spark, raw_dir)
    folder = jobs.snapshot_dir(spark, raw_dir)
    if spark.conf.get(SOURCE, "snapshots") == "snapshots":
        jobs.write_snapshot(jobs.seller_snapshot_frame(data), new_version(f"{folder}/seller_snapshot"))
        jobs.write_snapshot(jobs.delivery_snapshot_frame(data), new_version(f"{folder}/delivery_snapshot"))
    return dashboard_panels(*dashboard_tables(data, folder))
