"""Answering lookup requests as they arrive.

Requests stream in from a landing folder; the published lookup table is held fixed for the
life of the query and joined to each micro-batch (a stream-static join, after aggregating
the table to one row per key). Answers go to a Parquet file sink, whose commit log together
with the stream checkpoint makes each request answered exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.lookup import lookup_performance

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("lookup", T.StringType()),
])


def read_requests(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def stream_lookup_answers(
    spark: SparkSession,
    landing: str,
    lookup_table: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start answering landed ``api`` requests against a fixed lookup table."""
    answers = lookup_performance(read_requests(spark, landing, files_per_batch), lookup_table)
    writer = (
        answers.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
