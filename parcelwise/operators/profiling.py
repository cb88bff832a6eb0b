"""Exploratory profile of a table, returned as tables rather than plots.

Missing values, summary statistics, class balance, histograms, box-plot
statistics, correlations and tail quantiles.  Exact quantiles go through
:mod:`parcelwise.operators.ordered` (distinct values and running counts),
so no task ever holds a whole column; approximate ones use Spark's
mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions import clip, round_half_even
from parcelwise.functions.exact import rounded_ratio
from parcelwise.operators.ordered import exact_quantiles


def null_profile(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Per column: type, NULL count and NULL percentage (2 decimals), most missing first."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    stack = F.stack(
        F.lit(len(fields)),
        *[x for i, f in enumerate(fields)
          for x in (F.lit(i), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_n{i}"))],
    ).alias("_pos", "column_name", "data_type", "null_count")
    long = counts.select(stack, F.col("_rows").alias("total_rows"))
    if only_missing:
        long = long.filter(F.col("null_count") > 0)
    return long.select(
        "column_name", "data_type", "null_count",
        rounded_ratio(F.col("null_count"), F.col("total_rows"), 2, scale=100).alias("null_pct"),
        "total_rows", "_pos",
    ).orderBy(F.col("null_count").desc(), "_pos").drop("_pos")


def _long(df: DataFrame, columns) -> DataFrame:
    """``(column_name, value)`` with every listed column as a double."""
    stack = F.stack(F.lit(len(columns)),
                    *[x for c in columns for x in (F.lit(c), F.col(c).cast("double"))])
    return df.select(stack.alias("column_name", "value"))


def _one_per_column(df: DataFrame, columns) -> DataFrame:
    """The column names as rows, so that a column without values keeps its row."""
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    A column without values has the count 0 and NULL elsewhere.
    """
    long = _long(df, columns).filter(F.col("value").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column_name"])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    every = _one_per_column(df, columns)
    return every.join(basic, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "p25", "p50", "p75", "max"
    ).orderBy(order)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per class in class order and each class's share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(label, "rows", (F.col("rows") / total).alias("share")).orderBy(label)


def histogram(df: DataFrame, column: str, bins: int = 45, lo_clip: float = -15.0,
              hi_clip: float = 30.0) -> DataFrame:
    """Equal-width histogram of the clipped values, empty bins included.

    Edges span the clipped data (widened by 0.5 each way when constant);
    bin ``i`` is ``[lo + i w, lo + (i + 1) w)`` and the last bin also holds
    the maximum.
    """
    values = df.select(clip(F.col(column).cast("double"), lo_clip, hi_clip).alias("v")).filter(
        F.col("v").isNotNull())
    span = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    # The edges are one scalar subquery over a one-row aggregate, evaluated once.
    edges = span.select(F.struct(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )).scalar()
    lo, hi = edges.getField("lo"), edges.getField("hi")
    w = (hi - lo) / F.lit(float(bins))
    guess = F.floor((F.col("v") - lo) / w).cast("int")
    fixed = (F.when(F.col("v") < lo + guess * w, guess - 1)
             .when(F.col("v") >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    counted = values.select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).filter(
        lo.isNotNull())
    return all_bins.join(counted, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * w).alias("bin_start"),
        (lo + (F.col("bin") + 1) * w).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    ).orderBy("bin")


def box_stats(df: DataFrame, column: str, by: str | None = None, upper: float | None = None,
              whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier count.

    With ``upper`` values above it are replaced by it first.
    """
    v = F.col(column).cast("double")
    if upper is not None:
        v = F.when(v > upper, F.lit(float(upper))).otherwise(v)
    keys = [by] if by else []
    values = df.select(*keys, v.alias("v")).filter(F.col("v").isNotNull())
    quart = exact_quantiles(values, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    fences = quart.select(
        *keys, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
    ).withColumn("_lo", F.col("q1") - whisker * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + whisker * F.col("iqr"))
    # One row per group: the fence table is tiny next to the values.
    if keys:
        joined = values.join(fences.select(F.col(by).alias("_g"), "_lo", "_hi"),
                             values[by].eqNullSafe(F.col("_g")), "inner")
    else:
        joined = values.select("v", fences.select("_lo").scalar().alias("_lo"),
                               fences.select("_hi").scalar().alias("_hi"))
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    if keys:
        out = fences.join(whiskers.withColumnRenamed(by, "_g2"), fences[by].eqNullSafe(F.col("_g2")), "left")
    else:
        out = fences.select("*", *[whiskers.select(c).scalar().alias(c)
                                   for c in ("lower_whisker", "upper_whisker", "outliers")])
    return out.select(*keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      "outliers")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered column pair over its complete rows.

    NULL when fewer than two complete rows or a column is constant on them.
    All pairs come from one aggregation pass.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x = F.col(a).cast("double")
            y = F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xm, ym = F.when(both, x), F.when(both, y)
            r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"{a}|{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            pairs += [F.lit(a), F.lit(b), F.col(f"`{key}`")]
    return wide.select(F.stack(F.lit(len(cols) ** 2), *pairs).alias("col_a", "col_b", "corr"))


def tail_quantiles(df: DataFrame, columns, q: float = 0.99, digits: int = 2) -> DataFrame:
    """Exact interpolated ``q`` quantile per column, rounded as NumPy rounds a double; NULL without values."""
    long = _long(df, columns).filter(F.col("value").isNotNull())
    qs = exact_quantiles(long, "value", {"p": q}, by=["column_name"])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return _one_per_column(df, columns).join(qs, "column_name", "left").select("column_name", round_half_even(F.col("p"), digits).alias("p99")).orderBy(order)


def tail_quantiles_approx(df: DataFrame, columns, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``q`` quantile per column from a mergeable sketch (rank error n/accuracy)."""
    long = _long(df, columns).filter(F.col("value").isNotNull())
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return long.groupBy("column_name").agg(
        F.percentile_approx("value", q, accuracy).alias("p99")).orderBy(order)


def approx_quantiles_by(df: DataFrame, column: str, by: str, probs: dict[str, float],
                        accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``column`` per group (NULL a group)."""
    v = F.col(column).cast("double")
    q = F.percentile_approx(v, list(probs.values()), accuracy)
    grouped = df.filter(v.isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
