"""Per-vehicle service bounds kept current while deployment and pickup files stream in.

A loading stream (:mod:`velofleet.streaming.ingest_stream`) puts the rows of accepted files
into the store. A second stream reads those rows as they appear and keeps each vehicle's latest
time with a streaming aggregation, whose state Spark holds and restores. Rows that a stopped
load left behind are loaded again later, so reading them twice changes no maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DEPLOYMENT, PICKUP, FeedSpec
from ..sources.store import FleetStore, loaded_schema
from ..sources.tables import read_table

# Which time each feed contributes to the bounds.
BOUND_COLUMN = {DEPLOYMENT.name: "time_task_resolved", PICKUP.name: "time_task_created"}


def _latest(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    return rows.groupBy("vehicle_id").agg(F.max(BOUND_COLUMN[spec.name]).alias("ts"))


def stream_bounds(store: FleetStore, spec: FeedSpec, checkpoint: str, available_now: bool = True):
    """Keep the latest times of one feed's loaded rows; returns the streaming query.

    At least one load must have been written to the store before.
    """
    target = store.path("bounds", spec.name)
    rows = (
        store.spark.readStream.schema(loaded_schema(spec))
        .option("recursiveFileLookup", "true")
        .parquet(store.run_path("loaded", spec.name))
    )
    writer = (
        _latest(rows, spec)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda bounds, _: bounds.write.mode("overwrite").parquet(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_bounds(store: FleetStore) -> DataFrame:
    """Per vehicle: latest deployment resolution and latest pickup creation so far."""
    none_ts = F.lit(None).cast("timestamp")
    parts = []
    for spec, d, p in ((DEPLOYMENT, F.col("ts"), none_ts), (PICKUP, none_ts, F.col("ts"))):
        before = _latest(read_table(store.spark, store.base_root, spec.history_table), spec)
        streamed = store.read_or_empty(store.path("bounds", spec.name), before.schema)
        parts.append(before.unionByName(streamed).select("vehicle_id", d.alias("d"), p.alias("p")))
    return parts[0].unionByName(parts[1]).groupBy("vehicle_id").agg(
        F.max("d").alias("last_deployment_resolved"), F.max("p").alias("last_pickup_created")
    )
