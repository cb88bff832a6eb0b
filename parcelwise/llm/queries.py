"""Corpus jobs over the tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (fingerprints, main_text, mixing, near_duplicates, packing, pieces, quality, secrets,
                            similar_vectors, toxicity, warc)
from parcelwise.llm.labels import held_out

# Scores from which a text counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of a copy spliced with the next one, with their likeness."""
    found = fingerprints.compare_with_spliced(_table(spark, folder, "documents"))
    own = F.col("fingerprint")
    return found.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"))


def _decided(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document."""
    measured = quality.measure(_table(spark, folder, "documents"))
    return _decided(quality.score_quality(measured, quality.fit_quality(measured, _table(spark, folder, "labels"))), GOOD)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each web page."""
    return (main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = _table(spark, folder, "documents")
    return _decided(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))), TOXIC)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per pattern, and where they are."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    known = F.filter("spans", lambda s: s["kind"] != secrets.TAGGED)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of 0.95 or more."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of sources takes from each document."""
    return mixing.plan_mix(_table(spark, folder, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    return warc.read_records(warc.write_archives(_table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of each document and the text they decode to, as digests."""
    return pieces.encode_pieces(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
