"""The lookup table as it stood after each refresh, and the answers that requests got from it.

A refresh loads the feed files delivered since the one before and publishes the lookup entries
that those files changed. The published table of any refresh is therefore the newest entry of
every key up to it. All refreshes are computed together: every loaded row carries the refresh
that brought it, and a vehicle gets one summary for every refresh that touched it, from the
rows it had by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lookup import key_kind
from .performance import (
    TOP_K, best_rides, in_last_cycle, newest_of, recent_deployments, responses,
)
from .spread import join_per_key

DAY_SECONDS = 86_400
# When rows that no feed file brought were loaded: before every refresh.
BEFORE_ALL = "1970-01-01T00:00:00Z"


def _at_refresh(ts: str | Column, every_seconds: int, later: bool) -> Column:
    """The first refresh at or after an instant, or with ``later=False`` the last one until it."""
    rounded = F.ceil if later else F.floor
    count = rounded(F.unix_micros(ts) / F.lit(every_seconds * 1_000_000))
    return F.timestamp_seconds(count * every_seconds)


def with_refresh(history: DataFrame, loaded: DataFrame, every_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows of ``history`` and ``loaded`` with ``refreshed_at``, the refresh that loaded them.

    ``loaded`` names the time its file arrived as ``file_delivered_at``.
    """
    at = _at_refresh("file_delivered_at", every_seconds, later=True)
    return history.withColumn("refreshed_at", F.lit(BEFORE_ALL).cast("timestamp")).unionByName(
        loaded.withColumn("refreshed_at", at).select(*history.columns, "refreshed_at")
    )


def _vehicle_states(rides: DataFrame, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per vehicle, ``states``: its service bounds after every refresh that brought rows of it.

    There are never more states of a vehicle than refreshes.
    """
    none = F.lit(None).cast("timestamp")
    touched = [
        rows.select("vehicle_id", "refreshed_at", deployed.alias("d"), picked_up.alias("p"))
        for rows, deployed, picked_up in (
            (rides, none, none),
            (deployments, F.col("time_task_resolved"), none),
            (pickups, none, F.col("time_task_created")),
        )
    ]
    new = reduce(DataFrame.unionByName, touched).groupBy("vehicle_id", "refreshed_at").agg(
        F.max("d").alias("d"), F.max("p").alias("p")
    )
    so_far = Window.partitionBy("vehicle_id").orderBy("refreshed_at")
    state = F.struct(
        "refreshed_at", F.max("d").over(so_far).alias("d"), F.max("p").over(so_far).alias("p")
    )
    return new.withColumn("state", state).groupBy("vehicle_id").agg(
        F.sort_array(F.collect_list("state")).alias("states")
    )


def published_entries(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, k: int = TOP_K
) -> DataFrame:
    """``lookup``, ``vehicle_id``, ``refreshed_at`` and ``response`` of every entry published.

    The three tables come from :func:`with_refresh`. An entry holds until the key's next one
    for the same vehicle; a key with entries of several vehicles is in conflict.
    """
    by = ("vehicle_id", "refreshed_at")
    states = _vehicle_states(rides, deployments, pickups)

    def in_states(rows: DataFrame, counts) -> DataFrame:
        """Every row once for each state of its vehicle in which it ``counts``."""
        held = rows.withColumnRenamed("refreshed_at", "_since")
        kept = F.filter("states", lambda s: (s["refreshed_at"] >= F.col("_since")) & counts(s))
        joined = join_per_key(held, states, "vehicle_id")
        return joined.withColumn("refreshed_at", F.explode(kept["refreshed_at"])).drop("states")

    best = best_rides(in_states(rides, lambda s: in_last_cycle(s["d"], s["p"])), k, by=by)
    recent = recent_deployments(in_states(deployments, lambda s: F.lit(True)), k, by=by)
    summaries = responses(newest_of(best, recent, k, by), by)

    own = deployments.select("vehicle_id", F.col("vehicle_id").alias("lookup"), "refreshed_at")
    codes = pickups.select("vehicle_id", F.col("qr_code").alias("lookup"), "refreshed_at")
    keys = own.unionByName(codes).groupBy("vehicle_id", "lookup").agg(
        F.min("refreshed_at").alias("_since")
    )
    return summaries.join(keys, "vehicle_id").where("refreshed_at >= _since").select(
        "lookup", *by, "response"
    )


def answers_as_served(
    requests: DataFrame, entries: DataFrame, every_seconds: int = DAY_SECONDS
) -> DataFrame:
    """What each ``api`` request was answered from the table published last before it.

    ``entries`` is the result of :func:`published_entries`, best stored. Statuses are those of
    :func:`velofleet.operators.lookup.lookup_performance`.
    """
    api = requests.where(F.col("route") == "api").select(
        "request_id", "lookup",
        _at_refresh("requested_at", every_seconds, later=False).alias("refreshed_at"),
    )
    # A popular key is looked up once for each refresh, however often it is requested.
    asked = api.select("lookup", F.col("refreshed_at").alias("_at")).distinct()
    newest = F.max_by("response", "refreshed_at")
    found = (
        asked.join(entries, "lookup").where("refreshed_at <= _at")
        .groupBy("lookup", "_at", "vehicle_id").agg(newest.alias("response"))
        .groupBy("lookup", F.col("_at").alias("refreshed_at"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("response").alias("_response"))
    )
    status = (
        F.when(key_kind() == "invalid", F.lit(400))
        .when(F.col("_n").isNull(), F.lit(404))
        .when(F.col("_n") == 1, F.lit(200))
        .otherwise(F.lit(500))
    )
    return join_per_key(api, found, ["lookup", "refreshed_at"], "left").select(
        "request_id", "lookup", "refreshed_at", status.cast("int").alias("status"),
        F.when(status == 200, F.col("_response")).alias("response"),
    )
