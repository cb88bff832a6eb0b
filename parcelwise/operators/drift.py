"""Per-column distribution drift between a baseline and a current table.

Method per column (thresholds are parameters):

====================  ===========  ====================================  ==============
baseline rows         column       statistic                             drifted when
====================  ===========  ====================================  ==============
> 1,000               continuous   Wasserstein-1 / max(baseline sd, eps)  score >= 0.1
> 1,000               discrete     Jensen-Shannon distance (natural log)  score >= 0.1
<= 1,000              continuous   two-sample Kolmogorov-Smirnov p-value  p < 0.05
<= 1,000              discrete 3+  chi-square p-value vs baseline shares  p < 0.05
<= 1,000              discrete <=2 pooled two-proportion z-test p-value   p < 0.05
====================  ===========  ====================================  ==============

A column is discrete when it holds text or at most 5 distinct values over
both sides.  NULLs are dropped per column.  Every statistic is computed by
Spark from per-value counts: value counts per side for discrete columns,
and exact running counts over the sorted distinct values for continuous
ones (:func:`parcelwise.operators.ordered.value_prefix_sums`), so the CDF
gap and its integral never need a single-task sort.  Only the final tail
probabilities, one row per column, go through a small vectorised helper.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, NumericType

from parcelwise.operators.ordered import value_prefix_sums

LARGE_BASELINE = 1000
MAX_DISCRETE_VALUES = 5
DISTANCE_THRESHOLD = 0.1
P_THRESHOLD = 0.05
SD_FLOOR = 0.001


# ----------------------------------------------------------- tail probabilities

def _ks_sf(lam: float) -> float:
    """Kolmogorov distribution survival function Q(lambda)."""
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 50))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return max(0.0, min(1.0, 2 * s))


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(log_front) * h)


def p_value(method: str, stat: float, dof: float) -> float | None:
    if stat is None or (isinstance(stat, float) and math.isnan(stat)):
        return None
    if method == "ks":
        return _ks_sf(stat)
    if method == "chi_square":
        if math.isinf(stat):
            return 0.0
        return _upper_gamma_regularized(dof / 2.0, stat / 2.0) if dof >= 1 else 1.0
    if method == "z_test":
        return math.erfc(abs(stat) / math.sqrt(2.0))
    return None


@pandas_udf(DoubleType())
def _p_values(method: pd.Series, stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([p_value(m, s, d) for m, s, d in zip(method, stat, dof)], dtype="float64")


# ----------------------------------------------------------------- statistics

def _long(df: DataFrame, columns, side: int, by=()) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        numeric = isinstance(fields[c], NumericType)
        parts += [F.lit(c), F.col(c).cast("string"),
                  F.col(c).cast("double") if numeric else F.lit(None).cast("double")]
    return df.select(*by, F.stack(F.lit(len(columns)), *parts).alias("column_name", "value", "num")) \
        .filter(F.col("value").isNotNull()).withColumn("side", F.lit(side))


def column_drift(baseline: DataFrame, current: DataFrame, columns=None,
                 large_baseline: int = LARGE_BASELINE, max_discrete: int = MAX_DISCRETE_VALUES,
                 distance_threshold: float = DISTANCE_THRESHOLD, p_threshold: float = P_THRESHOLD,
                 by: str | None = None) -> DataFrame:
    """``(column_name, method, score, threshold, drifted)`` per shared column, in baseline order.

    With ``by``, a column of ``current``, the rows of each of its values (a few, such as weeks) are
    compared with the baseline by themselves, and the result starts with that column.  All are
    computed together; of the baseline only the distinct values with their counts meet each one.

    Where a side has no values of a column, the score is NULL and the column has not drifted.
    """
    if columns is None:
        columns = [c for c in baseline.columns if c in set(current.columns)]
    columns = list(columns)
    text_cols = [f.name for f in baseline.schema.fields
                 if f.name in columns and not isinstance(f.dataType, NumericType)]
    keys = [*([by] if by else []), "column_name"]
    if by:
        known = _long(baseline.select(*columns), columns, 0)
        live = _long(current.select(by, *columns).where(F.col(by).isNotNull()), columns, 1, [by])
        parts = current.agg(F.collect_set(by)).scalar()
        value = F.first("num", ignorenulls=True).alias("num")
        base = known.groupBy("column_name", "value").agg(F.count("*").alias("c0"), value)
        counts = (base.select(F.explode(parts).alias(by), "*", F.lit(0).alias("c1"))
                  .unionByName(live.groupBy(*keys, "value").agg(F.count("*").alias("c1"), value).withColumn("c0", F.lit(0)))
                  .groupBy(*keys, "value").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"), value))
    else:
        known = _long(baseline.select(*columns), columns, 0)
        long = known.unionByName(_long(current.select(*columns), columns, 1))
        counts = long.groupBy("column_name", "value").agg(
            F.count_if(F.col("side") == 0).alias("c0"), F.count_if(F.col("side") == 1).alias("c1"),
            F.first("num", ignorenulls=True).alias("num"))
    sizes = counts.groupBy(*keys).agg(
        F.sum("c0").alias("n0"), F.sum("c1").alias("n1"), F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("c0") > 0).alias("base_values"),
        F.count_if((F.col("c0") == 0) & (F.col("c1") > 0)).alias("unseen"))

    # Discrete statistics from the per-value counts.
    shared = counts.join(sizes, keys)
    p = F.try_divide("c0", "n0")
    q = F.try_divide("c1", "n1")
    m = (p + q) / 2
    expected = F.col("n1") * p
    # The z-test compares the share of one value (the largest) between the sides.
    top = F.max(F.struct("value", "c0", "c1"))
    discrete = shared.groupBy(*keys).agg(
        F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.sum(_kl_term(p, m)) + 0.5 * F.sum(_kl_term(q, m)))).alias("js"),
        F.sum(F.when(F.col("c0") > 0, F.try_divide((F.col("c1") - expected) ** 2, expected))).alias("chi2"),
        top.alias("_top"),
    ).select(*keys, "js", "chi2", F.col("_top.c0").alias("x0"), F.col("_top.c1").alias("x1"))

    # Continuous statistics from running counts over sorted distinct values.
    numeric = counts.filter(F.col("num").isNotNull()).select(*keys, "num", "c0", "c1")
    ranks = value_prefix_sums(numeric, "num", {"a": F.col("c0"), "b": F.col("c1")}, by=keys,
                              with_next=True)
    fa = F.try_divide(F.col("a_before") + F.col("a"), F.col("a_total"))
    fb = F.try_divide(F.col("b_before") + F.col("b"), F.col("b_total"))
    gap = F.abs(fa - fb)
    continuous = ranks.groupBy(*keys).agg(
        F.max(gap).alias("ks_d"),
        F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("num")))).alias("w1"),
    )
    spread = known.filter(F.col("num").isNotNull()).groupBy("column_name").agg(
        F.stddev_pop("num").alias("sd0"))

    stats = (sizes.join(discrete, keys, "left").join(continuous, keys, "left")
             .join(spread, "column_name", "left"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    is_discrete = is_text | (F.col("n_values") <= max_discrete)
    large = F.col("n0") > large_baseline
    method = (F.when(large & ~is_discrete, F.lit("wasserstein"))
              .when(large, F.lit("jensen_shannon"))
              .when(~is_discrete, F.lit("ks"))
              .when(F.col("n_values") >= 3, F.lit("chi_square"))
              .otherwise(F.lit("z_test")))
    n0, n1 = F.col("n0"), F.col("n1")
    pooled = (F.col("x0") + F.col("x1")) / (n0 + n1)
    z_den = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n0) + F.try_divide(F.lit(1), n1)))
    z = F.when(z_den > 0, (F.try_divide("x0", n0) - F.try_divide("x1", n1)) / z_den).otherwise(F.lit(0.0))
    ks_lambda = F.sqrt(n0 * n1 / (n0 + n1)) * F.col("ks_d")
    chi2 = F.when(F.col("unseen") > 0, F.lit(float("inf"))).otherwise(F.coalesce("chi2", F.lit(0.0)))
    stat = (F.when(method == "ks", ks_lambda).when(method == "chi_square", chi2)
            .when(method == "z_test", z))
    dof = (F.col("base_values") - 1).cast("double")
    with_method = stats.select("*", method.alias("method"), stat.alias("_stat"), dof.alias("_dof"))
    tested = with_method.withColumn("_p", F.when(F.col("method").isin("ks", "chi_square", "z_test"),
                                                 _p_values("method", "_stat", "_dof")))
    w_score = F.col("w1") / F.greatest(F.coalesce(F.col("sd0"), F.lit(0.0)), F.lit(SD_FLOOR))
    score = (F.when(F.col("method") == "wasserstein", F.coalesce(w_score, F.lit(0.0)))
             .when(F.col("method") == "jensen_shannon", F.col("js"))
             .otherwise(F.col("_p")))
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    score = F.when(both, score)
    distance = F.col("method").isin("wasserstein", "jensen_shannon")
    threshold = F.when(distance, F.lit(distance_threshold)).otherwise(F.lit(p_threshold))
    drifted = both & F.when(distance, score >= threshold).otherwise(score < threshold)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return tested.select(*keys, "method", score.alias("score"), threshold.alias("threshold"),
                         drifted.alias("drifted"), order.alias("_pos")).orderBy(*keys[:-1], "_pos").drop("_pos")


def _kl_term(a, m):
    """``a ln(a / m)`` with ``0 ln 0 = 0``."""
    return F.when(a > 0, a * F.log(a / m)).otherwise(F.lit(0.0))


def dataset_drift(columns: DataFrame, share: float = 0.5) -> DataFrame:
    """One verdict: drifted when at least ``share`` of the columns drifted; not without columns."""
    return columns.agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if("drifted").alias("n_drifted"),
    ).withColumn("share_drifted", F.try_divide("n_drifted", "n_columns")).select(
        "n_columns", "n_drifted", "share_drifted",
        F.coalesce(F.col("share_drifted") >= share, F.lit(False)).alias("dataset_drift"))
