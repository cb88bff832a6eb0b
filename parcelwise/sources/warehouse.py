"""A folder of Parquet tables grouped in namespaces, also visible in the catalog.

Each write of a table goes to a new version folder, and the catalog entry
``<namespace>.<table>`` is re-pointed at it, so readers see the table replaced
whole while no earlier file is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.sources.versions import latest_version, new_version


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}'"
        )

    def save(self, df: DataFrame, namespace: str, table: str, fmt: str = "parquet",
             partition_by: list[str] | None = None) -> str:
        """Replace ``namespace.table`` with ``df`` and register it in the catalog."""
        self.create_namespace(namespace)
        target = new_version(self.path(namespace, table))
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self.spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
        self.spark.sql(
            f"CREATE TABLE `{namespace}`.`{table}` USING {fmt} LOCATION '{target}'"
        )
        return target

    def load(self, namespace: str, table: str, fmt: str = "parquet") -> DataFrame:
        """The newest version of ``namespace.table``."""
        path = latest_version(self.spark, self.path(namespace, table))
        if path is None:
            raise FileNotFoundError(f"table {namespace}.{table} has not been written")
        return self.spark.read.format(fmt).load(path)
