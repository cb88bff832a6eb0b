"""Drift statistics: identical data does not drift, a shifted column does, p-values are right."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.operators.drift import _ks_sf, _upper_gamma_regularized, column_drift, dataset_drift
from parcelwise.plans import modeling, monitoring


def _table(spark, n, shift=0.0, seed=1, cats=("a", "b", "c")):
    rng = random.Random(seed)
    rows = [(rng.gauss(10 + shift, 2), rng.choice(cats), rng.randint(0, 1), rng.randint(0, 9)) for _ in range(n)]
    return spark.createDataFrame(rows, "x double, c string, flag int, k int")


def test_tail_probabilities():
    assert math.isclose(_ks_sf(1.36), 0.0494, abs_tol=5e-4)  # the 5% critical value
    assert math.isclose(_ks_sf(0.5), 0.9639, abs_tol=5e-4)
    # Chi-square with 2 degrees of freedom: P(X > x) = exp(-x / 2).
    assert math.isclose(_upper_gamma_regularized(1.0, 3.0), math.exp(-3.0), rel_tol=1e-12)
    # Five degrees of freedom at x = 2 has a closed form in erfc.
    x = 1.0
    closed = math.erfc(math.sqrt(x)) + math.exp(-x) * 2 * math.sqrt(x / math.pi) * (1 + 2 * x / 3)
    assert math.isclose(_upper_gamma_regularized(2.5, x), closed, rel_tol=1e-10)
    # Integer shape: Q(k, x) is a Poisson tail, sum of exp(-x) x^i / i! for i < k.
    poisson = sum(math.exp(-30.0) * 30.0**i / math.factorial(i) for i in range(10))
    assert math.isclose(_upper_gamma_regularized(10.0, 30.0), poisson, rel_tol=1e-10)


def test_large_baseline_distances(spark):
    base = _table(spark, 3000, seed=1)
    same = column_drift(base, base).collect()
    assert [r.column_name for r in same] == ["x", "c", "flag", "k"]
    assert all(not r.drifted and r.score < 1e-9 for r in same)
    methods = {r.column_name: r.method for r in same}
    assert methods == {"x": "wasserstein", "c": "jensen_shannon", "flag": "jensen_shannon", "k": "wasserstein"}
    shifted = {r.column_name: r for r in column_drift(base, _table(spark, 3000, shift=2.0, seed=2)).collect()}
    assert shifted["x"].drifted and math.isclose(shifted["x"].score, 1.0, rel_tol=0.15)
    assert not shifted["c"].drifted
    verdict = dataset_drift(column_drift(base, _table(spark, 3000, shift=2.0, seed=2))).first()
    assert (verdict.n_columns, verdict.n_drifted, verdict.dataset_drift) == (4, 1, False)


def test_small_baseline_tests(spark):
    base = _table(spark, 400, seed=3)
    cur = _table(spark, 400, seed=4)
    calm = {r.column_name: r for r in column_drift(base, cur).collect()}
    assert {r.method for r in calm.values()} == {"ks", "chi_square", "z_test"}
    assert calm["flag"].method == "z_test" and calm["c"].method == "chi_square"
    assert all(r.threshold == 0.05 for r in calm.values())
    moved = {r.column_name: r for r in column_drift(base, _table(spark, 400, shift=1.5, seed=5,
                                                                  cats=("a", "b", "z"))).collect()}
    assert moved["x"].drifted and moved["x"].score < 1e-6
    assert moved["c"].drifted and moved["c"].score == 0.0  # a value unseen in the baseline


def test_groups_are_each_compared_alone(spark):
    for size in (300, 1500):
        base = _table(spark, size, seed=6)
        weeks = [_table(spark, 200, seed=7), _table(spark, 90, shift=3.0, seed=8, cats=("a", "z")), base]
        every = weeks[0].withColumn("week", F.lit(0))
        for i in (1, 2):
            every = every.union(weeks[i].withColumn("week", F.lit(i)))
        together = column_drift(base, every, ["x", "c", "flag", "k"], by="week").collect()
        alone = [(i, *r) for i, week in enumerate(weeks) for r in column_drift(base, week).collect()]
        assert [(r[0], r[1], r[2], r[5]) for r in together] == [(a[0], a[1], a[2], a[5]) for a in alone]
        assert all(math.isclose(r[3], a[3], rel_tol=1e-9, abs_tol=1e-12) for r, a in zip(together, alone))
    assert column_drift(base, every.limit(0), ["x", "c"], by="week").collect() == []


def test_drift_against_the_saved_baseline(spark, sf0001):
    if not modeling.ModelStore(spark, sf0001).has_model():
        modeling.train_delay_model(spark, sf0001, trees=2)
    weeks = monitoring.score_drift_by_week(spark, sf0001).collect()
    valid = modeling.validate_score_requests(spark, sf0001).where("valid")
    sizes = {r["week_start"]: r["n_requests"] for r in weeks}
    assert sum(sizes.values()) == valid.count() and len(weeks) == 11 * len(sizes)
    assert all(day.weekday() == 0 for day in sizes)
    for day in sizes:
        own = [r for r in weeks if r["week_start"] == day]
        assert {r["dataset_drift"] for r in own} == {2 * sum(r["drifted"] for r in own) >= 11}
    orders = monitoring.drift_open_orders(spark, sf0001).collect()
    assert [r["column_name"] for r in orders] == list(S.FEATURES) and orders[0]["n_current"] > 0
    base = monitoring.saved_baseline(spark, sf0001)
    assert column_drift(base, base, list(S.FEATURES)).where("drifted").isEmpty()
