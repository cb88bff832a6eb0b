"""Distributed running totals, exact quantiles, splits, samples and folds against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parcelwise.operators.ordered import exact_quantiles, expand_counts, value_prefix_sums
from parcelwise.operators.sampling import fold_assignment, stratified_sample, stratified_split


def _values(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", None])
        # Heavy repeats: a third of the rows share one value.
        v = 5.0 if i % 3 == 0 else round(rng.gauss(0, 10), 1)
        rows.append((g, v if i % 97 else None))
    return rows


def test_prefix_sums_match_brute_force(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = value_prefix_sums(df, "v", {"c": F.lit(1)}, by=["g"], buckets=16, with_next=True).collect()
    for r in got:
        same = [v for g, v in rows if g == r.g and v is not None]
        assert r.c == sum(1 for v in same if v == r.v)
        assert r.c_before == sum(1 for v in same if v < r.v)
        assert r.c_total == len(same)
        larger = sorted(v for v in set(same) if v > r.v)
        assert r.next_value == (larger[0] if larger else None)


def test_exact_quantiles_match_numpy_and_ignore_partitioning(spark):
    rows = _values()
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    for parts in (1, 9):
        df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
        got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], buckets=8).collect()}
        for g in ("a", "b", None):
            vals = np.array([v for gg, v in rows if gg == g and v is not None])
            for name, q in probs.items():
                assert math.isclose(getattr(got[g], name), float(np.percentile(vals, 100 * q)),
                                    rel_tol=1e-12, abs_tol=1e-12)
            assert got[g].n == len(vals)


def test_expand_counts_restores_every_copy(spark):
    df = spark.createDataFrame([("x", 250_001), ("y", 3), ("z", 0)], "k string, n long")
    counts = {r.k: r["count"] for r in expand_counts(df, "n", chunk=100_000).groupBy("k").count().collect()}
    assert counts == {"x": 250_001, "y": 3}


def _frame(spark, n=2003, parts=5):
    rng = random.Random(3)
    rows = [(f"id{i % 1500}", rng.randint(0, 3), int(rng.random() < 0.12)) for i in range(n)]
    rows += [("copy", 1, 0)] * 400  # a large group of identical rows
    return rows, spark.createDataFrame(rows, "id string, x int, label int").repartition(parts)


def test_split_is_exact_complete_and_repeatable(spark):
    rows, df = _frame(spark)
    a = stratified_split(df, "label", 0.2, 42).collect()
    _, df2 = _frame(spark, parts=11)
    b = stratified_split(df2.orderBy(F.rand(5)), "label", 0.2, 42).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert Counter((r.id, r.x, r.label) for r in a) == Counter(rows)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r[2] == c)
        assert sum(1 for r in a if r.label == c and r.split == "test") == math.ceil(0.2 * n_c)


def test_sample_quotas_and_folds(spark):
    rows, df = _frame(spark)
    sample = stratified_sample(df, "label", n=1000, seed=42).collect()
    assert len(sample) == 1000
    n = len(rows)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r[2] == c)
        got = sum(1 for r in sample if r.label == c)
        assert math.floor(1000 * n_c / n) <= got <= math.ceil(1000 * n_c / n)
    assert not Counter(tuple(r) for r in sample) - Counter(rows)  # a sub-bag of the input
    assert len(stratified_sample(df, "label", n=10_000).collect()) == n

    folds = fold_assignment(df, "label", 5, 42).collect()
    assert Counter((r.id, r.x, r.label) for r in folds) == Counter(rows)
    for c in (0, 1):
        sizes = Counter(r.fold for r in folds if r.label == c)
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_approximate_quantiles_stay_within_their_rank_tolerance(spark, sf001):
    from parcelwise.plans import queries as Q

    fact = Q.fct_delivery_performance(spark, sf001)
    values = {c: sorted(float(r[0]) for r in fact.select(c).collect() if r[0] is not None)
              for c in ("order_total_value", "avg_freight_value")}
    for row in Q.tail_quantiles_approx(spark, sf001).collect():
        vals = values[row.column_name]
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.p99]
        # Ranks are whole numbers, so a tolerance below one rank cannot always be met.
        assert ranks and any(abs(r - 0.99 * n) <= max(0.001 * n, 1) for r in ranks)
    states = {}
    for r in fact.select("customer_state", "delay_days").collect():
        if r.delay_days is not None:
            states.setdefault(r.customer_state, []).append(r.delay_days)
    for row in Q.delay_quantiles_by_state_approx(spark, sf001).collect():
        vals = sorted(states[row.customer_state])
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(r - q * len(vals)) <= max(0.01 * len(vals), 1) for r in ranks)
