"""Delay-classifier training: features, weights, encoding and the two candidates.

Everything is a Spark ML pipeline, so fitting runs distributed and the
fitted ``PipelineModel`` scores batch tables and streams alike:

* numeric features are centred and divided by their population standard
  deviation (1 when it is 0) by a fitted ``SQLTransformer`` statement;
* each categorical feature gets one indicator per training level in
  ascending order; an unseen value encodes as all zeros
  (``StringIndexer(handleInvalid="keep")`` + ``OneHotEncoder(dropLast=True)``);
* the candidates are a weighted L2 logistic regression (C = 1) and weighted
  gradient-boosted trees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import schemas as S

FEATURES_COL = "features"
WEIGHT_COL = "weight"
# A fit holds one to two KB a row in memory, so this bounds what one task reads.
TASK_ROWS = 100_000
# Rows that all fits running at once may hold per core.
CORE_ROWS = 400_000


def training_frame(fact: DataFrame, keep_id: bool = True) -> DataFrame:
    """The eleven purchase-time features and the label, complete rows only.

    Post-delivery columns are left out so the model cannot see the outcome.
    Fan-out repeats of the fact are kept.
    """
    cols = (["order_id"] if keep_id else []) + [
        "estimated_delivery_days",
        F.col("order_total_value").cast("double").alias("order_total_value"),
        "avg_freight_value", "n_items", "payment_installments", "purchase_month",
        "purchase_day_of_week", *S.CATEGORICAL_FEATURES, S.LABEL,
    ]
    return fact.select(*cols).dropna(subset=[*S.FEATURES, S.LABEL])


def class_weights(train: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Balanced weights ``n / (classes x n_c)``; each class then weighs ``n / classes``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = counts.agg(F.sum("rows")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "rows", (n / (k * F.col("rows"))).alias("weight")).orderBy(label)


def with_weights(train: DataFrame, weights: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Train rows with their class weight (one weight row per class)."""
    return train.join(F.broadcast(weights.select(label, WEIGHT_COL)), label, "inner")


def spread_evenly(train: DataFrame, rows: int) -> DataFrame:
    """Large training tables in equal partitions of at most about ``TASK_ROWS`` rows, in full waves of tasks.

    A stored table is read in as many partitions as there are cores or files, however
    large it is, and every pass of a fit would then read it in as few tasks.
    """
    if rows <= TASK_ROWS:
        return train
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(cores * math.ceil(rows / (cores * TASK_ROWS)))


def fits_at_once(spark: SparkSession, rows: int, most: int) -> int:
    """How many fits of ``rows`` rows to run together: small ones share the cluster, a large one fills it and its memory."""
    return max(1, min(most, CORE_ROWS * spark.sparkContext.defaultParallelism // max(1, rows)))


@dataclass
class Encoding:
    """Fitted encoding: numeric centre and scale, categorical levels in order."""

    means: dict[str, float]
    scales: dict[str, float]
    levels: dict[str, list[str]]

    def terms(self) -> list[str]:
        """Names of the encoded vector's entries, in order."""
        out = [f for f in S.NUMERIC_FEATURES]
        for f in S.CATEGORICAL_FEATURES:
            out += [f"{f}={lvl}" for lvl in self.levels[f]]
        return out


def _z(name: str) -> str:
    return f"__z_{name}"


def _ix(name: str) -> str:
    return f"__ix_{name}"


def _oh(name: str) -> str:
    return f"__oh_{name}"


def fit_numeric_scaling(train: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Means and population standard deviations (1 when 0) of the numeric features."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in S.NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in S.NUMERIC_FEATURES],
    ).first()
    means = {c: float(row[f"m_{c}"]) for c in S.NUMERIC_FEATURES}
    scales = {}
    for c in S.NUMERIC_FEATURES:
        sd = row[f"s_{c}"]
        scales[c] = float(sd) if sd is not None and float(sd) > 0 else 1.0
    return means, scales


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def scaling_stage(means: dict[str, float], scales: dict[str, float]) -> SQLTransformer:
    exprs = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - {_double_literal(means[c])}) / {_double_literal(scales[c])} AS `{_z(c)}`"
        for c in S.NUMERIC_FEATURES
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def encoding_stages(means, scales) -> list:
    cats = list(S.CATEGORICAL_FEATURES)
    return [
        scaling_stage(means, scales),
        StringIndexer(inputCols=cats, outputCols=[_ix(c) for c in cats], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[_ix(c) for c in cats], outputCols=[_oh(c) for c in cats],
                      dropLast=True),
        VectorAssembler(inputCols=[_z(c) for c in S.NUMERIC_FEATURES] + [_oh(c) for c in cats],
                        outputCol=FEATURES_COL),
    ]


def fit_encoding(train: DataFrame) -> tuple[PipelineModel, Encoding]:
    """Fit the encoding pipeline on training rows and describe it."""
    means, scales = fit_numeric_scaling(train)
    model = Pipeline(stages=encoding_stages(means, scales)).fit(train)
    indexer = model.stages[1]
    levels = dict(zip(S.CATEGORICAL_FEATURES, [list(x) for x in indexer.labelsArray]))
    return model, Encoding(means, scales, levels)


def encoding_table(spark: SparkSession, enc: Encoding) -> DataFrame:
    """The fitted encoding as rows ``(feature, kind, level, position, mean, scale)``."""
    rows = [(f, "numeric", None, None, enc.means[f], enc.scales[f]) for f in S.NUMERIC_FEATURES]
    for f in S.CATEGORICAL_FEATURES:
        rows += [(f, "category", lvl, i, None, None) for i, lvl in enumerate(enc.levels[f])]
    schema = "feature string, kind string, level string, position int, mean double, scale double"
    return spark.createDataFrame(rows, schema)


def logistic_candidate(n_train_weight: float, max_iter: int = 1000, weighted: bool = True,
                       tol: float = 1e-9) -> LogisticRegression:
    """L2 logistic regression matching ``sum w_i loss_i + 0.5 |beta|^2`` (C = 1).

    Spark minimises ``(1 / sum w) sum w_i loss_i + regParam / 2 |beta|^2``,
    so ``regParam = 1 / sum w``; features are already scaled, hence no
    internal standardisation.  The intercept is not penalised.
    """
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol=S.LABEL, maxIter=max_iter,
                            regParam=1.0 / n_train_weight, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol, family="binomial")
    if weighted:
        lr.setWeightCol(WEIGHT_COL)
    return lr


def boosted_candidate(trees: int = 200, depth: int = 3, rate: float = 0.05, seed: int = 42,
                      weighted: bool = True) -> GBTClassifier:
    """Gradient-boosted trees with log loss.

    Finding a row's node in a tree this shallow takes less than storing it for every level.
    """
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol=S.LABEL, maxIter=trees, maxDepth=depth,
                        stepSize=rate, seed=seed, lossType="logistic", cacheNodeIds=False,
                        checkpointInterval=10)
    if weighted:
        gbt.setWeightCol(WEIGHT_COL)
    return gbt


def fit_pipeline(encoder: PipelineModel, estimator, train: DataFrame) -> PipelineModel:
    """Encoding stages plus a fitted classifier, as one saveable pipeline model."""
    encoded = encoder.transform(train)
    fitted = estimator.fit(encoded)
    return PipelineModel(stages=[*encoder.stages, fitted])


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Rows of ``df`` with the class-1 probability and the model's own decision."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        *[c for c in scored.columns if c.startswith("__")], FEATURES_COL, "rawPrediction", "probability")


def coefficient_table(spark: SparkSession, model: PipelineModel, enc: Encoding) -> DataFrame:
    """Intercept and one coefficient per encoded term of a fitted logistic pipeline."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += list(zip(enc.terms(), [float(x) for x in lr.coefficients.toArray()]))
    return spark.createDataFrame(rows, "term string, coefficient double")
