"""Metrics against brute force; the logistic fit against a direct solve; model round trips."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.operators import metrics as M
from parcelwise.operators import training as T
from parcelwise.operators.scoring import score_features

STATES = ["SP", "RJ", "MG"]
CATS = ["a", "b", "c", "d"]


def _train_rows(n=400, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        est = rng.uniform(5, 30)
        late = int(rng.random() < 1 / (1 + math.exp(-(est - 20) / 3)))
        rows.append((f"o{i}", est, rng.uniform(10, 500), rng.uniform(0, 40), rng.randint(1, 4),
                     rng.randint(1, 10), rng.randint(1, 12), rng.randint(0, 6), rng.choice(STATES),
                     rng.choice(STATES), rng.choice(CATS), rng.choice(["credit_card", "boleto"]), late))
    return rows


SCHEMA = ("order_id string, estimated_delivery_days double, order_total_value double, "
          "avg_freight_value double, n_items bigint, payment_installments int, purchase_month int, "
          "purchase_day_of_week int, customer_state string, primary_seller_state string, "
          "primary_product_category string, payment_type string, is_delayed int")


def test_confusion_metrics_and_exact_auc(spark):
    rng = random.Random(5)
    rows = [(int(rng.random() < 0.3), round(rng.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "is_delayed int, score double").withColumn(
        "prediction", (F.col("score") >= 0.5).cast("int"))
    m = M.classification_metrics(df).first()
    tp = sum(1 for y, s in rows if y == 1 and s >= 0.5)
    fp = sum(1 for y, s in rows if y == 0 and s >= 0.5)
    fn = sum(1 for y, s in rows if y == 1 and s < 0.5)
    assert (m.tp, m.fp, m.fn) == (tp, fp, fn)
    assert math.isclose(m.f1, 2 * tp / (2 * tp + fp + fn))
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    auc = M.roc_auc(df.repartition(4), "is_delayed", "score").first()
    assert math.isclose(auc.roc_auc, brute, rel_tol=1e-12)
    one_class = M.roc_auc(df.filter("is_delayed = 0"), "is_delayed", "score").first()
    assert one_class.roc_auc is None and one_class.positives == 0


def test_segments_flag_states_without_late_rows(spark):
    rows = [("SP", 1, 1)] * 20 + [("SP", 1, 0)] * 10 + [("RJ", 0, 0)] * 30 + [("MG", 1, 1)] * 29
    df = spark.createDataFrame(rows, "customer_state string, is_delayed int, prediction int")
    seg = {(r.customer_state, r.is_overall): r for r in M.segment_metrics(df, min_rows=30).collect()}
    assert set(seg) == {(None, True), ("SP", False), ("RJ", False)}  # MG has 29 rows
    flagged = {r.customer_state: r.flagged for r in M.underserved_segments(df, min_rows=30).collect()}
    assert flagged == {"SP": False, "RJ": True}


def _newton(X, y, w, iters=50):
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    beta = np.zeros(Xb.shape[1])
    penal = np.eye(Xb.shape[1])
    penal[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + penal @ beta
        hess = Xb.T @ (Xb * (w * p * (1 - p))[:, None]) + penal
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_direct_solve(spark):
    train = spark.createDataFrame(_train_rows(), SCHEMA)
    weights = T.class_weights(train)
    rows = {r.is_delayed: r for r in weights.collect()}
    assert math.isclose(rows[0].rows * rows[0].weight, rows[1].rows * rows[1].weight)
    encoder, enc = T.fit_encoding(train)
    weighted = T.with_weights(train, weights)
    total = weighted.agg(F.sum("weight")).first()[0]
    model = T.fit_pipeline(encoder, T.logistic_candidate(total), weighted)
    encoded = encoder.transform(weighted).select("features", "is_delayed", "weight").collect()
    X = np.array([r.features.toArray() for r in encoded])
    y = np.array([r.is_delayed for r in encoded], dtype=float)
    w = np.array([r.weight for r in encoded])
    direct = _newton(X, y, w)
    lr = model.stages[-1]
    fitted = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.allclose(fitted, direct, rtol=1e-3, atol=1e-5)
    assert len(enc.terms()) == X.shape[1]
    # Numeric features are centred and scaled by the population deviation.
    assert np.allclose(X[:, :7].mean(axis=0), 0, atol=1e-9)
    assert np.allclose(X[:, :7].std(axis=0), 1, atol=1e-9)


def test_large_training_tables_are_read_in_even_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = 2 * cores * T.TASK_ROWS + 1
    spread = T.spread_evenly(spark.range(0, rows, 1, 2), rows)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows and len(sizes) == 3 * cores and max(sizes) <= T.TASK_ROWS
    small = spark.range(10)
    assert T.spread_evenly(small, 10) is small


def test_large_fits_run_one_at_a_time(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [T.fits_at_once(spark, rows, 5) for rows in (0, 1_000, cores * T.CORE_ROWS // 2, cores * T.CORE_ROWS + 1)] == [5, 5, 2, 1]


def test_scores_reload_and_unseen_categories(spark, tmp_path):
    train = spark.createDataFrame(_train_rows(), SCHEMA)
    encoder, _ = T.fit_encoding(train)
    weighted = T.with_weights(train, T.class_weights(train))
    model = T.fit_pipeline(encoder, T.boosted_candidate(trees=10), weighted)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    unseen = spark.createDataFrame([("new", 12.0, 100.0, 10.0, 1, 2, 3, 4, "XX", "SP", "never_seen",
                                     "credit_card", 0)], SCHEMA)
    probe = train.limit(50).unionByName(unseen)
    first = {r.order_id: r for r in score_features(probe, model).collect()}
    again = {r.order_id: r for r in score_features(probe, PipelineModel.load(path)).collect()}
    assert first == again and "new" in first
    for r in first.values():
        assert 0.0 <= r.delay_probability <= 1.0
        if r.risk_level == "alto":
            assert r.is_delayed_prediction
        if r.risk_level == "baixo":
            assert not r.is_delayed_prediction
    encoded = encoder.transform(unseen).select("features").first().features.toArray()
    assert encoded[7:].sum() == 2.0  # only the seller state and payment type are known levels


def test_logistic_model_beats_chance_on_the_extract(spark, sf001):
    from parcelwise.plans import modeling

    quality = modeling.fit_logistic_model(spark, sf001).first()
    assert quality.roc_auc > 0.6
    assert 0.0 <= quality.precision <= 1.0 and 0.0 <= quality.recall <= 1.0
