"""Monitoring jobs: feature drift between purchase periods and of live requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.operators import drift as D
from parcelwise.operators import requests as R
from parcelwise.operators import training as T
from parcelwise.plans.catalog import OrderData
from parcelwise.plans.modeling import ModelStore
from parcelwise.plans.upkeep import open_order_features
from parcelwise.sources.raw import read_table

# Purchase times have no zone, and neither has the cut.
PERIOD_START = "2023-01-01 00:00:00"


def _periods(data: OrderData) -> tuple[DataFrame, DataFrame]:
    fact = data.fact
    start = F.lit(PERIOD_START).cast("timestamp_ntz")
    before = fact.filter(F.col("order_purchase_timestamp") < start)
    after = fact.filter(~(F.col("order_purchase_timestamp") < start))
    return (T.training_frame(before, keep_id=False), T.training_frame(after, keep_id=False))


def drift_by_purchase_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per training column: did its distribution move between purchases before 2023 and in 2023?"""
    base, cur = _periods(OrderData(spark, raw_dir))
    return D.column_drift(base, cur, [*S.FEATURES, S.LABEL])


def dataset_drift_by_purchase_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.dataset_drift(drift_by_purchase_period(spark, raw_dir))


def drift_requests_vs_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feature: have valid scoring requests drifted from the training frame?"""
    base = T.training_frame(OrderData(spark, raw_dir).fact, keep_id=False)
    cur = R.validate_requests(read_table(spark, raw_dir, S.SCORE_REQUESTS)).filter("valid")
    cols = D.column_drift(base, cur, list(S.FEATURES))
    verdict = D.dataset_drift(cols).select("dataset_drift").scalar()
    return cols.select("*", verdict.alias("dataset_drift"))


def saved_baseline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The training rows saved with the newest model of this extract; an error if there are none."""
    path = ModelStore(spark, raw_dir).latest("baseline")
    if path is None:
        raise FileNotFoundError(f"no baseline has been saved for {raw_dir}; run train_delay_model first")
    return spark.read.parquet(path)


def score_drift_by_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per week in which requests arrived and per feature: do the valid ones still look like the training rows?"""
    base = saved_baseline(spark, raw_dir)
    week = F.to_date(F.date_trunc("week", "received_at")).alias("week_start")
    valid = R.validate_requests(read_table(spark, raw_dir, S.SCORE_REQUESTS)).filter("valid").select(week, *S.FEATURES)
    found = D.column_drift(base, valid, list(S.FEATURES), by="week_start")
    share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy("week_start"))
    sizes = valid.groupBy("week_start").agg(F.count("*").alias("n_requests"))
    return found.join(F.broadcast(sizes), "week_start").select(
        "week_start", "column_name", "n_requests", "method", "score", "threshold", "drifted", (share >= 0.5).alias("dataset_drift"))


def drift_open_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feature: do the orders still on their way look like the rows that the model was trained on?"""
    base = saved_baseline(spark, raw_dir)
    orders = open_order_features(OrderData(spark, raw_dir)).dropna(subset=list(S.FEATURES))
    found = D.column_drift(base, orders, list(S.FEATURES))
    rows = lambda df, name: df.agg(F.count("*")).scalar().alias(name)
    return found.select("column_name", rows(base, "n_baseline"), rows(orders, "n_current"), "method", "score", "threshold",
                        "drifted", D.dataset_drift(found).select("dataset_drift").scalar().alias("dataset_drift"))
