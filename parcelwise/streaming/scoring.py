"""Streaming scoring of delay-risk requests.

Requests are read as a file stream, validated and scored row by row with
the saved pipeline model.  Valid rows go to the scored sink, rejected rows
with their errors to a separate sink.  Both sinks are Parquet file sinks
with their own checkpoint, which makes the output exactly-once: a stopped
job restarted on the same checkpoint neither loses nor repeats a row.  No
state is kept between rows, so the final output equals batch scoring of the
same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelwise.operators.requests import validate_requests
from parcelwise.operators.scoring import score_features

KEEP = ("request_id", "received_at")


@dataclass
class StreamPaths:
    scored: str
    rejected: str
    checkpoints: str


def request_stream(spark: SparkSession, folder: str, schema: StructType, file_pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_pattern``, as a stream in file order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_scoring(stream: DataFrame, model: PipelineModel, paths: StreamPaths,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scored and rejected sinks over one validated request stream."""
    validated = validate_requests(stream, keep=KEEP)
    scored = score_features(validated.filter("valid"), model, keep=KEEP)
    rejected = validated.filter("NOT valid").select(*KEEP, "errors")
    queries = []
    for df, path, name in ((scored, paths.scored, "scored"), (rejected, paths.rejected, "rejected")):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")
        queries.append(writer.start(path))
    return queries[0], queries[1]


def run_until_caught_up(stream: DataFrame, model: PipelineModel, paths: StreamPaths) -> None:
    """Process every request available now, then stop both sinks."""
    for q in start_scoring(stream, model, paths, available_now=True):
        q.awaitTermination()
