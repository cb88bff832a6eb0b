"""Scoring with a saved delay model: probability, decision and risk tier.

The decision and the tier use the unrounded probability; only the reported
probability is rounded to 4 decimals.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import risk_level
from parcelwise.operators.training import positive_probability


def score_features(df: DataFrame, model: PipelineModel, keep=("order_id",)) -> DataFrame:
    """``keep`` columns plus ``delay_probability``, ``is_delayed_prediction``, ``risk_level``."""
    scored = positive_probability(model, df, out="_p")
    p = F.col("_p")
    return scored.select(
        *keep,
        F.round(p, 4).alias("delay_probability"),
        (p >= 0.5).alias("is_delayed_prediction"),
        risk_level(p).alias("risk_level"),
    )
