"""Labelled rows for fitting text classifiers, with a fixed held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_column: str) -> Column:
    """Whether a row belongs to the fold that no model learns from: a fifth of all ids, by CRC-32."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, label)`` with a label of 0 or 1, outside the held-out fold.

    An id labelled twice counts once, with its larger label.
    """
    return (labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1) & ~held_out(id_col))
            .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.max(label).cast("int").alias("label")))
