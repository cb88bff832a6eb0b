"""Exact running totals over a global order, without a single-task window.

Ranks, cumulative distributions, exact quantiles and ROC curves all need
"how much lies strictly before this value".  A plain ``Window.orderBy``
over a whole column would move every row into one task.  Instead:

1. aggregate to one row per distinct value (map-side combined, so a value
   repeated a billion times is still one row);
2. cut the value range into ordered buckets (approximate quantiles of the
   values, or the top bits of a uniform hash);
3. total each bucket (a small table: groups x buckets), turn the totals
   into offsets with a window over that small table, and join them back;
4. finish with a window *within* each bucket.

Every task then holds one bucket of distinct values, whatever the skew of
the input.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import work_dir

MIN_BUCKETS = 256
MAX_BUCKETS = 65_536


def bucket_count(spark) -> int:
    """Ordered buckets to use: twice the shuffle partitions, within [256, 65536].

    The shuffle-partition setting is sized to the cluster and the data, so each
    bucket stays a fraction of a shuffle partition.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, min(MAX_BUCKETS, 2 * parts))


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"_r_{c}"])
    return cond


def value_prefix_sums(df: DataFrame, value: str, weights: dict[str, Column], by=(),
                      buckets: int | None = None, with_next: bool = False) -> DataFrame:
    """One row per distinct ``(by..., value)`` with weight sums and their running totals.

    For every weight ``w`` the result has ``w`` (sum at this value), ``w_before``
    (sum over strictly smaller values of the same group) and ``w_total`` (the
    group's total).  NULL values are dropped.  With ``with_next`` the next
    larger distinct value of the group is added as ``next_value``.
    """
    by = list(by)
    names = list(weights)
    buckets = buckets or bucket_count(df.sparkSession)
    present = df.filter(F.col(value).isNotNull())
    distinct = present.groupBy(*by, value).agg(
        *[F.sum(expr.cast("bigint")).alias(n) for n, expr in weights.items()])
    # Cuts from a mergeable quantile sketch of the input rows: each bucket then
    # spans at most about 1/buckets of the rows, and so of the distinct values.
    probs = [i / buckets for i in range(1, buckets)]
    cuts = present.select(F.col(value).cast("double").alias("_v")).approxQuantile(
        "_v", probs, 1.0 / (2 * buckets)) if buckets > 1 else []
    # Without any value there are no cuts; one is needed for two buckets, the fewest there can be.
    splits = [float("-inf")] + (sorted({c for c in cuts if c == c}) or [0.0]) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_vd", outputCol="_bk").transform(
        distinct.withColumn("_vd", F.col(value).cast("double"))
    ).drop("_vd")

    per_bucket = bucketed.groupBy(*by, "_bk").agg(
        *[F.sum(n).alias(f"_bt_{n}") for n in names],
        *([F.min(value).alias("_bmin")] if with_next else []),
    )
    w_groups = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w_prev = w_groups.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(c).alias(f"_r_{c}") for c in by],
        F.col("_bk").alias("_r_bk"),
        *[F.coalesce(F.sum(f"_bt_{n}").over(w_prev), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_bt_{n}").over(w_groups).alias(f"{n}_total") for n in names],
        *([F.lead("_bmin").over(w_groups.orderBy("_bk")).alias("_next_bucket_min")] if with_next else []),
    )
    joined = bucketed.join(
        offsets, _null_safe_on(bucketed, offsets, by) & (bucketed["_bk"] == offsets["_r_bk"]), "inner")
    w_local = Window.partitionBy(*by, "_bk").orderBy(value)
    w_local_prev = w_local.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*by, value, *names]
    cols += [(F.col(f"_off_{n}") + F.coalesce(F.sum(n).over(w_local_prev), F.lit(0))).alias(f"{n}_before")
             for n in names]
    cols += [f"{n}_total" for n in names]
    if with_next:
        cols.append(F.coalesce(F.lead(value).over(w_local), F.col("_next_bucket_min")).alias("next_value"))
    return joined.select(*cols)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by=(),
                    buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q x (n - 1)``.

    Returns one row per group with ``n`` and one double column per entry of
    ``probs`` (name -> q).  Only distinct values and running counts are
    shuffled, so no task holds a whole group.
    """
    ranks = value_prefix_sums(df, value, {"_c": F.lit(1)}, by=by, buckets=buckets)
    v = F.col(value).cast("double")
    end = F.col("_c_before") + F.col("_c")
    n = F.col("_c_total")
    aggs = [F.max(n).alias("n")]
    for name, q in probs.items():
        pos = F.lit(q) * (n - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs += [
            F.min(F.when(end > lo, v)).alias(f"_{name}_lo"),
            F.min(F.when(end > hi, v)).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    grouped = ranks.groupBy(*by).agg(*aggs)
    out = [*by, "n"]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo + (hi - lo) * frac).alias(name))
    return grouped.select(*out)


def hash_positions(distinct_rows: DataFrame, hash_col: str, count_col: str, by=(),
                   tiebreak=(), bits: int | None = None) -> DataFrame:
    """Position of each distinct row in the order ``(hash, tiebreak...)`` within ``by``.

    ``distinct_rows`` holds one row per distinct content with its multiplicity
    in ``count_col``.  Adds ``pos_before`` (rows strictly before) and
    ``group_rows``.  Buckets are the top ``bits`` bits of the hash, which is
    uniform, so no sampling pass is needed.
    """
    by = list(by)
    bits = bits or (bucket_count(distinct_rows.sparkSession) - 1).bit_length()
    bucket = F.shiftrightunsigned(F.col(hash_col), 64 - bits)
    rows = distinct_rows.withColumn("_bk", bucket)
    totals = rows.groupBy(*by, "_bk").agg(F.sum(count_col).alias("_bt"))
    w_groups = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        *[F.col(c).alias(f"_r_{c}") for c in by], F.col("_bk").alias("_r_bk"),
        F.coalesce(F.sum("_bt").over(w_groups.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bt").over(w_groups).alias("group_rows"),
    )
    joined = rows.join(offsets, _null_safe_on(rows, offsets, by) & (rows["_bk"] == offsets["_r_bk"]), "inner")
    w_local = Window.partitionBy(*by, "_bk").orderBy(hash_col, *tiebreak).rowsBetween(
        Window.unboundedPreceding, -1)
    keep = [c for c in distinct_rows.columns]
    return joined.select(
        *keep,
        (F.col("_off") + F.coalesce(F.sum(count_col).over(w_local), F.lit(0))).alias("pos_before"),
        "group_rows",
    )


def gapless_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``, each row's place from 1 in the given order of all rows.

    Rows are range-partitioned by the order; every partition numbers its own and adds
    what the partitions before it hold, so no task sees more than its range.
    """
    work_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition.
    counts = ranged.groupBy("_part").count()
    before = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.withColumn("_place", place).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_part", "_place", "_before"))


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over many tasks.

    A row with a huge count is first cut into chunks of at most ``chunk``
    copies; the chunks are spread round-robin before being expanded.
    """
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col(count_col) / F.lit(chunk)).cast("int"))
    chunked = df.filter(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    sizes = F.least(F.lit(chunk).cast("bigint"), F.col(count_col) - F.col("_chunk") * chunk)
    big = chunked.filter(F.col(count_col) > chunk)
    small = chunked.filter(F.col(count_col) <= chunk)
    spread = big.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism)).unionByName(small)
    expanded = spread.withColumn("_rep", F.explode(F.sequence(F.lit(1), sizes.cast("int"))))
    return expanded.drop("_chunk", "_rep")
