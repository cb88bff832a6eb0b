"""Columns without values, empty tables, busy accounts and missing models."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from parcelwise import schemas as S
from parcelwise.operators.analytics import cohort_ltv
from parcelwise.operators.drift import column_drift, dataset_drift
from parcelwise.operators.metrics import roc_auc
from parcelwise.operators.profiling import box_stats, describe_numeric, tail_quantiles
from parcelwise.plans import modeling
from parcelwise.plans.catalog import OrderData
from parcelwise.plans.queries import delivery_kpis


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r.column_name: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert (rows["a"]["count"], rows["a"].p50) == (2, 2.0)
    assert (rows["b"]["count"], rows["b"].p50, rows["b"].max) == (0, None, None)
    assert [tuple(r) for r in tail_quantiles(df.limit(0), ["a", "b"]).collect()] == [("a", None), ("b", None)]


def test_empty_tables_have_no_auc_and_no_box(spark):
    empty = spark.createDataFrame([], "score double, is_delayed int")
    assert tuple(roc_auc(empty).first()) == (0, 0, None)
    assert all(r.median is None for r in box_stats(empty, "score").collect())


def test_an_empty_side_has_not_drifted(spark):
    base = spark.createDataFrame([(float(i), "x") for i in range(8)], "a double, t string")
    found = column_drift(base, base.limit(0))
    assert [(r.column_name, r.score, r.drifted) for r in found.collect()] == [("a", None, False), ("t", None, False)]
    assert not dataset_drift(found).first().dataset_drift
    assert not dataset_drift(found.limit(0)).first().dataset_drift


def test_cohorts_with_one_busy_account(spark):
    january, march = dt.datetime(2023, 1, 5), dt.datetime(2023, 3, 9)
    rows = [("busy", january, 1)] * 50 + [("busy", march, 2)] * 30 + [("b", march, 5), ("c", january, 7), (None, march, 9)]
    fact = spark.createDataFrame(rows, "customer_id string, order_purchase_timestamp timestamp_ntz, v int").selectExpr(
        "customer_id", "order_purchase_timestamp", "cast(v as decimal(12,2)) order_total_value")
    got = [(r.cohort_month.month, r.month_number, r.active_customers, int(r.revenue), int(r.cumulative_revenue))
           for r in cohort_ltv(fact).collect()]
    assert got == [(1, 0, 2, 57, 57), (1, 2, 1, 60, 117), (3, 0, 1, 5, 5)]


def test_model_jobs(spark, sf0001, tmp_path):
    # Models are kept per folder, and other tests may have trained one for the extract itself.
    sf0001 = shutil.copytree(sf0001, f"{tmp_path}/extract")
    with pytest.raises(FileNotFoundError, match="train_delay_model"):
        modeling.score_delivered_orders(spark, f"{sf0001}/")
    board = modeling.train_delay_model(spark, sf0001, trees=2).collect()
    best = max(r.f1 for r in board)
    assert [r.model for r in board if r.selected] == [next(r.model for r in board if r.f1 == best)]
    store = modeling.ModelStore(spark, sf0001)
    assert spark.read.parquet(store.runs_path).count() == 2
    train = spark.read.parquet(store.latest("split")).where("split = 'train'").drop("split")
    baseline = spark.read.parquet(store.latest("baseline"))
    assert baseline.exceptAll(train).isEmpty() and train.exceptAll(baseline).isEmpty()
    scored = modeling.score_delivered_orders(spark, sf0001)
    assert scored.count() == modeling.training_frame_query(spark, sf0001).count()
    assert scored.where("is_delayed_prediction and risk_level = 'baixo'").isEmpty()
    fair = modeling.fairness_by_state(spark, sf0001, min_rows=5).collect()
    assert all(r.flagged == (r.recall < 0.7 * r.overall_recall) for r in fair if r.recall is not None)


def test_marts_are_tables_that_follow_the_raw_files(spark, sf0001, tmp_path):
    for name in S.RAW_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    data = OrderData(spark, str(tmp_path))
    kpis = delivery_kpis(spark, str(tmp_path))
    plan = kpis._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_score:int,is_delayed:int>" in plan or \
        "ReadSchema: struct<is_delayed:int,review_score:int>" in plan
    assert OrderData(spark, str(tmp_path)) is data
    spark.read.parquet(f"{sf0001}/merchants.parquet").limit(1).write.mode("append").parquet(f"{tmp_path}/merchants.parquet")
    assert OrderData(spark, str(tmp_path)) is not data
