"""Daily usage kept as partial sums, so that a new load reads only the rides it brought.

Every update sums up the rides of files not yet counted and stores the sums as one more part;
reading adds the parts up. A part counts once its commit record exists, which is written last
and names the files in it. A rerun on the same files therefore adds nothing.

Layout below the store's root::

    usage_parts/attempt=<id>/    sums per vehicle and day of the rides of some files
    usage_commits/               the files in every part; the history tables count as one file
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dashboard import added_up, daily_usage
from ..schemas import RIDE
from ..sources.store import FleetStore
from ..sources.tables import read_table

_COMMITS = T.StructType().add("attempt", "string").add("run_id", "string")
# Stands for the rides that were loaded before any file of the feed.
_HISTORY = ""


def _commits(store: FleetStore) -> DataFrame:
    return store.read_or_empty(store.path("usage_commits"), _COMMITS)


def _add_part(store: FleetStore, rides: DataFrame, runs: DataFrame) -> None:
    attempt = uuid.uuid4().hex
    daily_usage(rides).write.parquet(store.path("usage_parts", f"attempt={attempt}"))
    runs.select(F.lit(attempt).alias("attempt"), "run_id").coalesce(1).write.mode("append").parquet(
        store.path("usage_commits")
    )


def update_usage(store: FleetStore) -> None:
    """Count the rides of the history, once, and of every committed file not counted before."""
    spark = store.spark
    if _commits(store).isEmpty():
        history = read_table(spark, store.base_root, RIDE.history_table)
        _add_part(store, history, spark.createDataFrame([(_HISTORY,)], "run_id string"))
    counted = _commits(store).select("run_id")
    runs = store.commits(RIDE).where("loaded_rows > 0").select(F.col("src_file").alias("run_id"))
    runs = runs.join(counted, "run_id", "left_anti").distinct()
    if not runs.isEmpty():
        _add_part(store, store.new_rows(RIDE).join(runs, "run_id", "left_semi"), runs)


def stored_usage(store: FleetStore) -> DataFrame:
    """Ride measures per vehicle and UTC day over everything counted so far."""
    layout = T.StructType([*daily_usage(store.loaded_table(RIDE)).schema]).add("attempt", "string")
    parts = store.read_or_empty(store.path("usage_parts"), layout)
    valid = _commits(store).select("attempt").distinct()
    return added_up(parts.join(valid, "attempt", "left_semi"), "vehicle_id", "day")
