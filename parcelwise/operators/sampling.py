"""Repeatable stratified splits, samples and folds.

Rows are ordered within their class by a seeded hash of their content, and
each class gives its first ``quota`` rows to the chosen side.  The result
depends only on the rows and the seed, never on partitioning or row order.
Identical repeated rows are first folded into one row with a count (so a
group of copies as large as a third of the table is still one row), their
positions come from :func:`parcelwise.operators.ordered.hash_positions`, and
copies are expanded again at the end, chunked across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.ordered import expand_counts, hash_positions

_COPIES = "_copies"


def _positions(df: DataFrame, label: str, seed: int) -> DataFrame:
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    hashed = distinct.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols]))
    tiebreak = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
    return hashed_positions(hashed, label, tiebreak)


def hashed_positions(hashed: DataFrame, label: str, tiebreak) -> DataFrame:
    return hash_positions(hashed, "_h", _COPIES, by=[label], tiebreak=tiebreak)


def _take(positions: DataFrame, quota: F.Column) -> F.Column:
    """Copies of a distinct row that fall before the class quota."""
    return F.least(F.col(_COPIES), F.greatest(F.lit(0), quota - F.col("pos_before")))


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Every row with ``split`` = 'test' or 'train'; each class has ceil(test_size x n_c) tests."""
    cols = df.columns
    pos = _positions(df, label, seed)
    quota = F.ceil(F.col("group_rows") * F.lit(test_size)).cast("bigint")
    test = _take(pos, quota)
    sides = F.array(F.struct(F.lit("test").alias("s"), test.alias("n")),
                    F.struct(F.lit("train").alias("s"), (F.col(_COPIES) - test).alias("n")))
    return _expand_sides(pos, cols, sides, split_col)


def stratified_sample(df: DataFrame, label: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A sub-bag of ``n`` rows whose class counts are floor or ceil of ``n x n_c / N``.

    With ``N <= n`` every row is returned.  Class quotas use largest remainders
    so they add up to exactly ``n``; they are computed lazily from the class
    counts (one row per class).
    """
    cols = df.columns
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    w_all = Window.partitionBy(F.lit(0))
    total = F.sum("_nc").over(w_all)
    exact = F.col("_nc") * F.lit(n) / total
    shares = classes.select(label, "_nc", total.alias("_N"), F.floor(exact).alias("_fl"),
                            (exact - F.floor(exact)).alias("_frac"))
    short = F.lit(n) - F.sum("_fl").over(w_all)
    rank = F.row_number().over(w_all.orderBy(F.col("_frac").desc(), F.col(label).asc_nulls_first()))
    quotas = shares.select(
        F.col(label).alias("_lbl"),
        F.when(F.col("_N") <= n, F.col("_nc"))
        .otherwise(F.col("_fl") + F.when(rank <= short, 1).otherwise(0)).cast("bigint").alias("_quota"),
    )
    pos = _positions(df, label, seed)
    # One quota row per class value.
    joined = pos.join(F.broadcast(quotas), pos[label].eqNullSafe(F.col("_lbl")), "inner")
    picked = joined.select(*cols, _take(joined, F.col("_quota")).alias("_n"))
    return expand_counts(picked, "_n").select(*cols)


def fold_assignment(df: DataFrame, label: str, k: int = 5, seed: int = 42,
                    fold_col: str = "fold") -> DataFrame:
    """Every row with a fold in ``0..k-1``: position within its class modulo ``k``.

    Positions follow the seeded content hash, so folds are shuffled and
    stratified, and each class splits as evenly as possible over the folds.
    """
    cols = df.columns
    pos = _positions(df, label, seed)
    start, copies = F.col("pos_before"), F.col(_COPIES)
    folds = []
    for f in range(k):
        first = start + F.pmod(F.lit(f) - start, F.lit(k))
        cnt = F.when(first < start + copies, F.floor((start + copies - 1 - first) / k) + 1).otherwise(0)
        folds.append(F.struct(F.lit(f).alias("s"), cnt.cast("bigint").alias("n")))
    return _expand_sides(pos, cols, F.array(*folds), fold_col)


def _expand_sides(pos: DataFrame, cols, sides: F.Column, side_col: str) -> DataFrame:
    """Expand each distinct row into its per-side copy counts (one pass over ``pos``)."""
    per_side = pos.select(*[F.col(f"`{c}`") for c in cols], F.explode(sides).alias("_side")).select(
        *[F.col(f"`{c}`") for c in cols], F.col("_side.s").alias(side_col),
        F.col("_side.n").cast("bigint").alias("_n"))
    return expand_counts(per_side, "_n").select(*[F.col(f"`{c}`") for c in cols], side_col)
