"""Intermediate tables of a job, kept in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.session import work_dir
from parcelwise.sources.versions import new_version


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the table read back.

    This cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of repeating the work that made them.
    """
    path = new_version(f"{work_dir(df.sparkSession)}/corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
