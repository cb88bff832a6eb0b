"""A training corpus from raw documents, in stages that are stored one after another.

Each stage is a function of ``(spark, docs, folder)``: it works on the documents
that the stage before kept, and on the labels in ``folder`` where it learns from
them.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import mixing, near_duplicates, packing, secrets, toxicity
from parcelwise.llm.queries import TOXIC
from parcelwise.llm.storage import stored


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``n_chars``, where there is one, true to a changed text."""
    length = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in columns else {}
    return docs.withColumns(length).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # The text decides, so each row is judged on its own even where ids repeat or are null.
    kept = toxicity.score_toxicity(docs.withColumn("_all", F.struct(*docs.columns)), model, keep=("_all",))
    return kept.where(F.col("score") < TOXIC).select("_all.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; an id stays once."""
    grouped = near_duplicates.near_duplicates(docs)
    gone = grouped.where(~F.col("kept")).select("doc_id").distinct().checkpoint()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))


def _wrapped(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage works on and all but the text in one, so that no name clashes with the stage's own."""
    return docs.select(*used, "text", F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("_row"))


def _unwrapped(found: DataFrame, text: str, columns: list[str]) -> DataFrame:
    return _with_length(found.select(*(F.col(text).alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns)), columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = secrets.find_secrets(_wrapped(docs, "doc_id"), secrets.fit_secrets(docs), keep=("_row",))
    return _unwrapped(found, "redacted", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed to their target weights, in training order."""
    return _unwrapped(mixing.mixed_documents(_wrapped(docs, "doc_id", "source")), "text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing the result of each."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder.rstrip("/")), name.replace(" ", "-"))
    return docs
