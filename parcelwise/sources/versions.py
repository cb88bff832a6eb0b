"""Versioned folders: every write goes to a new version, readers take the newest.

Replacing a table or an artefact therefore never deletes earlier files;
older versions stay in place until an operator clears them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_version(base: str) -> str:
    """A fresh, lexically increasing version folder below ``base``."""
    seconds, nanos = divmod(time.time_ns(), 1_000_000_000)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{base.rstrip('/')}/v{stamp}{nanos:09d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete version below ``base`` (one holding ``marker``), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()
                    and st.getPath().getName().startswith("v")), reverse=True)
    for name in names:
        candidate = f"{base.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/{marker}")):
            return candidate
    return None
