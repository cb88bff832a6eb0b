"""Reading a mart for analysis: a configured snapshot file when it exists, else the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise.session import path_exists
from parcelwise.sources.warehouse import Warehouse


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed (optionally gzip) CSV snapshot, columns bound by header name and cast to ``schema``."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def read_mart(spark: SparkSession, warehouse: Warehouse, name: str, schema: StructType | None = None,
              columns=None, snapshot: str | None = None, namespace: str = "marts") -> DataFrame:
    """The mart ``name`` from ``snapshot`` when given and present, else from the warehouse."""
    if snapshot and schema is not None and path_exists(spark, snapshot):
        df = read_snapshot(spark, snapshot, schema)
    else:
        df = warehouse.load(namespace, name)
    return df.select(*columns) if columns else df
