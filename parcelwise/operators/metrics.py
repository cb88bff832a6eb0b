"""Classification quality of scored rows: confusion counts, rates and ROC AUC.

All metrics are aggregations over the scored rows; segment metrics use one
grouping-sets aggregation for the overall row and every segment.  The ROC
AUC is exact: scores are reduced to one row per distinct score with its
positive and negative counts, and the negatives below each score come from
distributed running sums (ties count half).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import risk_level
from parcelwise.operators.ordered import value_prefix_sums


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: str, prediction: str) -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    ]


def rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    accuracy = _ratio(tp + tn, tp + fp + tn + fn)
    return {"accuracy": accuracy, "precision": precision, "recall": recall, "f1": f1}


def classification_metrics(scored: DataFrame, label: str = "is_delayed",
                           prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, and precision, recall and F1 of class 1.

    A rate whose denominator is 0 is 0.
    """
    counts = scored.agg(*confusion_aggs(label, prediction))
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return counts.select("tp", "fp", "tn", "fn", *[c.alias(n) for n, c in r.items()])


def roc_auc(scored: DataFrame, label: str = "is_delayed", score: str = "score") -> DataFrame:
    """One row: positives, negatives and the exact ROC AUC (NULL if a class is absent)."""
    y = F.col(label)
    ranks = value_prefix_sums(scored.select(F.col(score).cast("double").alias("_s"), y),
                              "_s", {"pos": (y == 1).cast("int"), "neg": (y == 0).cast("int")})
    pairs = F.col("pos") * (F.col("neg_before") * 2 + F.col("neg"))
    # Count labels on the rows themselves so an empty class still reports 0.
    totals = scored.agg(F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"))
    wins = ranks.agg(F.sum(pairs.cast("decimal(38,0)")).alias("_twice"))
    twice = wins.select("_twice").scalar()
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 twice.cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives")))
    return totals.select("positives", "negatives", auc.alias("roc_auc"))


def segment_metrics(scored: DataFrame, by: str = "customer_state", min_rows: int = 30,
                    label: str = "is_delayed", prediction: str = "prediction") -> DataFrame:
    """Overall row (``is_overall``, with F1) and one row per segment with at least ``min_rows``."""
    grouped = scored.groupingSets([(), (by,)], by).agg(
        F.count(F.lit(1)).alias("n"), *confusion_aggs(label, prediction), F.grouping(by).alias("_all"))
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    overall = F.col("_all") == 1
    return grouped.filter(overall | (F.col("n") >= min_rows)).select(
        F.when(~overall, F.col(by)).alias(by),
        overall.alias("is_overall"),
        "n",
        (F.col("tp") + F.col("fn")).alias("positives"),
        r["recall"].alias("recall"),
        r["precision"].alias("precision"),
        F.when(overall, r["f1"]).alias("f1"),
    )


def underserved_segments(scored: DataFrame, by: str = "customer_state", min_rows: int = 30,
                         ratio: float = 0.7, label: str = "is_delayed",
                         prediction: str = "prediction") -> DataFrame:
    """Segments with at least ``min_rows`` whose recall is below ``ratio`` x overall recall.

    The overall recall includes the small segments.  Also reports each
    segment's precision, positives and the overall recall.
    """
    seg = segment_metrics(scored, by, min_rows, label, prediction)
    overall = seg.filter("is_overall").select("recall").scalar()
    rows = seg.filter(~F.col("is_overall")).select(
        by, "n", "positives", "recall", "precision",
        overall.alias("overall_recall"),
        (F.lit(ratio) * overall).alias("threshold"),
    )
    return rows.withColumn("flagged", F.col("recall") < F.col("threshold"))


def flagged_segments(scored: DataFrame, by: str = "customer_state", min_rows: int = 30,
                     ratio: float = 0.7, label: str = "is_delayed", prediction: str = "prediction") -> DataFrame:
    """Only the underserved segments: ``(segment, n, positives, recall, threshold)``."""
    seg = underserved_segments(scored, by, min_rows, ratio, label, prediction)
    return seg.filter("flagged").select(by, "n", "positives", "recall", "threshold")


def risk_tier_summary(scored: DataFrame, probability: str = "p", cut: float = 0.5) -> DataFrame:
    """Rows, predicted-late rows and mean probability per risk tier of the unrounded probability."""
    p = F.col(probability)
    return scored.groupBy(risk_level(p).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p >= cut).alias("predicted_late"),
        F.avg(p).alias("mean_probability"),
    )
