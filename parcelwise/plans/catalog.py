"""Access to the raw, staged and mart relations of one raw extract.

Raw and staged relations are lazy.  A mart is written as a Parquet table when
it is first used and read back, so Catalyst prunes columns and pushes filters
to the scan of the stored table.
"""

from __future__ import annotations

import hashlib
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelwise import schemas as S
from parcelwise.operators import marts, staging
from parcelwise.session import qualified, work_dir
from parcelwise.sources import raw as raw_io
from parcelwise.sources.versions import new_version

def _fingerprint(spark: SparkSession, folder: str) -> str:
    """Changes with the names, sizes and times of files in ``folder``, its tables and their partitions."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{{*,*/*,*/*/*}}")
    # One call for the whole listing, however many files there are.
    listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(path.getFileSystem(conf).globStatus(path))
    return hashlib.md5(re.sub(r"access_time=\d+", "", listing).encode()).hexdigest()


class OrderData:
    """Relations derived from the raw tables in ``raw_dir``.

    Constructing the plans of all staged relations and marts costs about a
    second of driver time, so instances are shared per session and folder
    and rebuilt whenever the files of a raw table change.
    """

    _shared: dict[tuple, "OrderData"] = {}

    def __new__(cls, spark: SparkSession, raw_dir: str):
        key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), _fingerprint(spark, raw_dir))
        found = cls._shared.get(key)
        if found is None:
            found = super().__new__(cls)
            found._init(spark, raw_dir, key[2])
            cls._shared = {k: v for k, v in cls._shared.items() if k[:2] != key[:2]}
            cls._shared[key] = found
        return found

    def _init(self, spark: SparkSession, raw_dir: str, state: str):
        self.spark = spark
        self.state = state
        self.raw_dir = raw_dir.rstrip("/")
        self._materialized: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return raw_io.with_optional_columns(raw_io.read_table(self.spark, self.raw_dir, name), name)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in S.RAW_TABLES}

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return staging.stage_all(self.raw_tables)

    @cached_property
    def relations(self) -> dict[str, DataFrame]:
        return marts.build_relations(self.staged)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.staged:
            return self.staged[name]
        if name in S.MARTS:
            return self.materialized(name)
        return self.relations[name]

    def materialized(self, name: str) -> DataFrame:
        """A mart, written once as a Parquet table in the work folder and read back.

        Later queries scan only the columns they use, and a lost executor
        recovers from the files instead of re-running the joins.
        """
        if name not in self._materialized:
            key = hashlib.md5(qualified(self.spark, self.raw_dir).encode()).hexdigest()[:16]
            path = new_version(f"{work_dir(self.spark)}/parcelwise-marts/{key}/{name}")
            self.relations[name].write.parquet(path)
            self._materialized[name] = self.spark.read.parquet(path)
        return self._materialized[name]

    @property
    def accounts(self) -> DataFrame:
        """One stored row per customer account, for joins with orders."""
        return self.materialized("accounts")

    @property
    def fact(self) -> DataFrame:
        return self.materialized("fct_delivery_performance")

    @property
    def fact_order_grain(self) -> DataFrame:
        st = self.staged
        rel = self.relations
        return marts.fct_delivery_performance_order_grain(
            rel["int_orders_with_delivery_delay"], st["stg_order_reviews"], self.accounts,
            rel["order_item_summary"], st["stg_order_payments"])

    @property
    def check_tables(self) -> dict[str, DataFrame]:
        """Every relation the declared data checks look at, by name."""
        tables = dict(self.staged)
        for name in S.MARTS:
            tables[name] = self[name]
        return tables

    @property
    def score_requests(self) -> DataFrame:
        return raw_io.read_table(self.spark, self.raw_dir, S.SCORE_REQUESTS)
