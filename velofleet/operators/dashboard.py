"""Dashboard tables: every ride and deployment as an event, attributed to its cycle.

A ride belongs to the vehicle's deployment with the latest resolution at or before the ride's
start (among deployments resolved at the same instant the greatest task id wins), or to
none. Pickups play no part. Attribution always runs over all rows; filters on time are
applied afterwards so that a ride keeps a cycle that began before the filtered window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import duration_hours, ride_distance_meters, round_half_away
from .asof import newest_first_position, running_count, running_latest
from .spread import join_per_key, with_positions

BI_COLUMNS = (
    "vehicle_id", "event_type", "event_id", "last_deployment_id", "ts",
    "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount", "duration_hours",
    "distance_meters",
)


def bi_events(rides: DataFrame, deployments: DataFrame) -> DataFrame:
    """Rides at their start and deployments at their resolution, in one shape."""
    ride_rows = rides.select(
        "vehicle_id",
        F.lit("ride").alias("event_type"),
        F.col("ride_id").alias("event_id"),
        F.lit(None).cast("string").alias("last_deployment_id"),
        F.col("time_ride_start").alias("ts"),
        "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount",
        duration_hours("time_ride_start", "time_ride_end").alias("duration_hours"),
        round_half_away(ride_distance_meters()).alias("distance_meters"),
    )
    deployment_rows = deployments.select(
        "vehicle_id",
        F.lit("deployment").alias("event_type"),
        F.col("task_id").alias("event_id"),
        F.col("task_id").alias("last_deployment_id"),
        F.col("time_task_resolved").alias("ts"),
        *[F.lit(None).cast("double").alias(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")],
        F.lit(None).cast("decimal(18,4)").alias("gross_amount"),
        F.lit(None).cast("double").alias("duration_hours"),
        F.lit(None).cast("double").alias("distance_meters"),
    )
    return ride_rows.unionByName(deployment_rows)


def _is_deployment() -> Column:
    return F.col("event_type") == "deployment"


def performance_for_bi(
    rides: DataFrame, deployments: DataFrame, bucket_seconds: int | None = None
) -> DataFrame:
    """The dashboard table: every event with ``last_deployment_id`` filled for rides."""
    return attribute_rides(bi_events(rides, deployments), bucket_seconds).select(*BI_COLUMNS)


def attribute_rides(events: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """``events`` with every ride's ``last_deployment_id`` set anew from the deployments among them."""
    # Deployments sort before rides at the same instant, so a ride sees them all.
    kind = F.when(_is_deployment(), F.lit(0)).otherwise(F.lit(1))
    attributed = running_latest(
        events, ["vehicle_id"], "ts",
        order=[F.col("ts"), kind, F.col("event_id")],
        marker=_is_deployment(),
        payload=F.col("event_id"),
        out="_attributed",
        bucket_seconds=bucket_seconds,
    )
    return attributed.withColumn(
        "last_deployment_id",
        F.when(_is_deployment(), F.col("event_id")).otherwise(F.col("_attributed")),
    ).drop("_attributed")


def bi_window(
    rides: DataFrame, deployments: DataFrame, start: dt.datetime | str, end: dt.datetime | str
) -> DataFrame:
    """Dashboard rows with ``start <= ts < end``, from the rides of that window alone.

    What the window must know of earlier times is one deployment per vehicle: the last one
    resolved before it. The filter on time reaches the scan of the rides.
    """
    start, end = (F.lit(t).cast("timestamp") for t in (start, end))
    resolved, started = F.col("time_task_resolved"), F.col("time_ride_start")
    last = F.max(F.struct("time_task_resolved", "task_id", "time_task_created"))
    before = deployments.where(resolved < start).groupBy("vehicle_id").agg(last.alias("d"))
    known = deployments.where((resolved >= start) & (resolved < end)).unionByName(
        before.select("vehicle_id", "d.*"), allowMissingColumns=True
    )
    inside = rides.where((started >= start) & (started < end))
    return performance_for_bi(inside, known).where(F.col("ts") >= start)


def presentation_order() -> list[Column]:
    """By vehicle, newest event first."""
    return [F.col("vehicle_id"), F.col("ts").desc(), F.col("event_type"), F.col("event_id")]


def order_events(df: DataFrame) -> DataFrame:
    """Rows in presentation order.

    Meant for final output only; an order set before a shuffle promises nothing after it.
    """
    return df.orderBy(*presentation_order())


def register_bi_view(bi: DataFrame, name: str = "performance_for_bi") -> DataFrame:
    """Expose the dashboard table to SQL under ``name``."""
    bi.createOrReplaceTempView(name)
    return bi


def cycle_numbers(
    rides: DataFrame, deployments: DataFrame, bucket_seconds: int | None = None
) -> DataFrame:
    """Each dashboard row with the number of the vehicle's deployments resolved so far."""
    events = bi_events(rides, deployments).select("vehicle_id", "event_type", "event_id", "ts")
    counted = running_count(
        events, ["vehicle_id"], "ts", _is_deployment(), "cycle_no", bucket_seconds
    )
    return counted.select("vehicle_id", "event_type", "event_id", "ts", "cycle_no")


def vehicle_reports(bi: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Dashboard rows as a vehicle's report shows them: numbered newest first, with cycles.

    ``bi`` is read several times; pass a stored table.
    """
    counted = running_count(bi, ["vehicle_id"], "ts", _is_deployment(), "cycle_no", bucket_seconds)
    ties = [F.col("event_type"), F.col("event_id")]
    numbered = newest_first_position(counted, ["vehicle_id"], "ts", ties, "position", bucket_seconds)
    return numbered.select("vehicle_id", "position", *BI_COLUMNS[1:4], "cycle_no", *BI_COLUMNS[4:])


def filter_bi(
    bi: DataFrame,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    vehicles: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard rows with ``start <= ts < end`` and, when given, the listed vehicles/cycles.

    Vehicle filters reach the scan (``vehicle_id`` is the attribution's partition key);
    time filters stay above the attribution. :func:`bi_window` is the faster way to a window
    when the table isn't stored, and :func:`cycle_rows` serves any number of cycles.
    """
    out = bi
    if vehicles is not None:
        out = out.where(F.col("vehicle_id").isin(list(vehicles)))
    if start is not None:
        out = out.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col("ts") < F.lit(end).cast("timestamp"))
    if cycles is not None:
        out = out.where(F.col("last_deployment_id").isin(list(cycles)))
    return out


def cycle_rows(bi: DataFrame, chosen: DataFrame) -> DataFrame:
    """Dashboard rows of the deployment cycles in ``chosen``, with that table's columns first.

    ``chosen`` has one row per deployment, named by ``last_deployment_id``.
    """
    names = [c for c in chosen.columns if c != "last_deployment_id"]
    return join_per_key(bi, chosen, "last_deployment_id").select(*names, *bi.columns)


def bi_export(bi: DataFrame, path: str) -> DataFrame:
    """Write the dashboard table to ``path`` in presentation order and return it read back.

    Order is by vehicle, then newest event first (see :func:`order_events`). ``position``
    numbers all rows from 1; read by name, the files hold them in that order. ``bi`` is read
    several times; pass a stored table.
    """
    numbered = with_positions(bi, [], presentation_order())
    position = (F.col("position") + 1).alias("position")
    numbered.select(position, *bi.columns).repartitionByRange("position").sortWithinPartitions(
        "position"
    ).write.parquet(path)
    return bi.sparkSession.read.parquet(path)


def _ride_measures(is_ride: Column) -> list[Column]:
    return [
        F.sum(F.when(is_ride, F.col("gross_amount"))).alias("revenue"),
        F.count_if(is_ride & F.col("gross_amount").isNull()).alias("rides_without_amount"),
        F.sum(F.when(is_ride, F.col("duration_hours"))).alias("hours"),
        F.sum(F.when(is_ride, F.col("distance_meters"))).alias("meters"),
    ]


def vehicle_usage(bi: DataFrame) -> DataFrame:
    """Per vehicle: rides, deployments, cycles, revenue, rides without amount, hours, metres."""
    is_ride = F.col("event_type") == "ride"
    return bi.groupBy("vehicle_id").agg(
        F.count_if(is_ride).alias("rides"),
        F.count_if(_is_deployment()).alias("deployments"),
        F.count_distinct(F.when(is_ride, F.col("last_deployment_id"))).alias("cycles"),
        *_ride_measures(is_ride),
    )


def cycle_usage(bi: DataFrame) -> DataFrame:
    """Per (vehicle, cycle): the deployment's resolution and the cycle's ride measures."""
    is_ride = F.col("event_type") == "ride"
    measures = _ride_measures(is_ride)
    return bi.groupBy("vehicle_id", "last_deployment_id").agg(
        F.max(F.when(_is_deployment(), F.col("ts"))).alias("deployment_resolved"),
        F.count_if(is_ride).alias("rides"),
        *measures,
        F.min(F.when(is_ride, F.col("ts"))).alias("first_ride_start"),
        F.max(F.when(is_ride, F.col("ts"))).alias("last_ride_start"),
    )


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def usage_history(bi: DataFrame) -> DataFrame:
    """Per vehicle and UTC day of the ride start: ride measures."""
    rides = bi.where(F.col("event_type") == "ride")
    is_ride = F.lit(True)
    return rides.groupBy("vehicle_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), *_ride_measures(is_ride)
    )


USAGE_SUMS = ("rides", "revenue", "rides_without_amount", "hours", "meters")


def daily_usage(rides: DataFrame) -> DataFrame:
    """Ride measures per vehicle and UTC day of the ride start, straight from rides.

    All of them are sums, so those of several sets of rides add up (see :func:`added_up`).
    """
    return rides.select(
        "vehicle_id", "gross_amount", utc_day("time_ride_start").alias("day"),
        duration_hours("time_ride_start", "time_ride_end").alias("duration_hours"),
        round_half_away(ride_distance_meters()).alias("distance_meters"),
    ).groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("rides"), *_ride_measures(F.lit(True)))


def added_up(usage: DataFrame, *by: str) -> DataFrame:
    """Usage sums added up for every value of ``by``."""
    return usage.groupBy(*by).agg(
        *[F.sum(c).cast("decimal(28,4)" if c == "revenue" else usage.schema[c].dataType).alias(c)
          for c in USAGE_SUMS]
    )


def usage_by_period(daily: DataFrame, grains: Sequence[str] = ("day", "week", "month")) -> DataFrame:
    """Ride measures per calendar period (UTC), for each vehicle and for the whole fleet.

    ``daily`` comes from :func:`daily_usage`, so every grain, and the fleet's rows with a NULL
    ``vehicle_id``, are sums of a table that is much smaller than the rides.
    """
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start"), owner.alias("owner"))
        if g != "day" else
        F.struct(F.lit(g).alias("grain"), F.col("day").alias("period_start"), owner.alias("owner"))
        for g in grains for owner in (F.col("vehicle_id"), F.lit(None).cast("string"))
    ])
    every = daily.select(F.inline(periods), *USAGE_SUMS).withColumnRenamed("owner", "vehicle_id")
    return added_up(every, "grain", "period_start", "vehicle_id")


def ride_segments(bi: DataFrame) -> DataFrame:
    """Map data: rides with all four coordinates known."""
    coords = ("start_lat", "start_lng", "end_lat", "end_lng")
    rides = bi.where(F.col("event_type") == "ride").dropna(subset=list(coords))
    return rides.select(
        F.col("event_id").alias("ride_id"), "vehicle_id", "last_deployment_id", "ts", *coords,
        "gross_amount", "distance_meters",
    )


def data_quality_report(bi: DataFrame) -> DataFrame:
    """Per vehicle with rides: counts of rides with each kind of quality problem."""
    rides = bi.where(F.col("event_type") == "ride")
    coords = [F.col(c).isNull() for c in ("start_lat", "start_lng", "end_lat", "end_lng")]
    missing = coords[0] | coords[1] | coords[2] | coords[3]
    return rides.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("gross_amount").isNull()).alias("without_amount"),
        F.count_if(missing).alias("missing_coordinates"),
        F.count_if(F.col("duration_hours") < 0).alias("negative_duration"),
        F.count_if(F.col("duration_hours") > 24).alias("over_a_day"),
        F.count_if(F.col("last_deployment_id").isNull()).alias("unattributed"),
    )


# DuckDB reference SQL over tables registered under their own names.

_BI_CTE = """
WITH ev AS (
  SELECT vehicle_id, 'ride' AS event_type, ride_id AS event_id, NULL::VARCHAR AS own,
         time_ride_start AS ts, start_lat, start_lng, end_lat, end_lng, gross_amount,
         (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 3600000000.0 AS duration_hours,
         round({dist}) AS distance_meters, 1 AS kind
  FROM ride_history
  UNION ALL
  SELECT vehicle_id, 'deployment', task_id, task_id, time_task_resolved, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, 0
  FROM deployment_history
), bi AS (
  SELECT vehicle_id, event_type, event_id,
         coalesce(own, last_value(own IGNORE NULLS) OVER (
             PARTITION BY vehicle_id ORDER BY ts, kind, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS last_deployment_id,
         ts, start_lat, start_lng, end_lat, end_lng, gross_amount, duration_hours, distance_meters
  FROM ev
)
"""


def _bi_cte() -> str:
    from .performance import haversine_sql

    return _BI_CTE.format(dist=haversine_sql())


PERFORMANCE_FOR_BI_SQL = _bi_cte() + "SELECT * FROM bi"

FILTER_BI_SQL = _bi_cte() + """
SELECT * FROM bi
WHERE ts >= TIMESTAMPTZ '2021-03-15 00:00:00+00' AND ts < TIMESTAMPTZ '2021-03-22 00:00:00+00'
"""

CYCLE_NUMBERS_SQL = _bi_cte() + """
SELECT vehicle_id, event_type, event_id, ts,
       CAST(count(CASE WHEN event_type = 'deployment' THEN 1 END) OVER (
           PARTITION BY vehicle_id ORDER BY ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cycle_no
FROM bi
"""

_MEASURES = """
       sum(CASE WHEN event_type = 'ride' THEN gross_amount END) AS revenue,
       count(CASE WHEN event_type = 'ride' AND gross_amount IS NULL THEN 1 END) AS rides_without_amount,
       sum(CASE WHEN event_type = 'ride' THEN duration_hours END) AS hours,
       sum(CASE WHEN event_type = 'ride' THEN distance_meters END) AS meters"""

VEHICLE_USAGE_SQL = _bi_cte() + f"""
SELECT vehicle_id,
       count(CASE WHEN event_type = 'ride' THEN 1 END) AS rides,
       count(CASE WHEN event_type = 'deployment' THEN 1 END) AS deployments,
       count(DISTINCT CASE WHEN event_type = 'ride' THEN last_deployment_id END) AS cycles,
       {_MEASURES}
FROM bi GROUP BY vehicle_id
"""

CYCLE_USAGE_SQL = _bi_cte() + f"""
SELECT vehicle_id, last_deployment_id,
       max(CASE WHEN event_type = 'deployment' THEN ts END) AS deployment_resolved,
       count(CASE WHEN event_type = 'ride' THEN 1 END) AS rides,
       {_MEASURES},
       min(CASE WHEN event_type = 'ride' THEN ts END) AS first_ride_start,
       max(CASE WHEN event_type = 'ride' THEN ts END) AS last_ride_start
FROM bi GROUP BY vehicle_id, last_deployment_id
"""

USAGE_HISTORY_SQL = _bi_cte() + f"""
SELECT vehicle_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rides,
       {_MEASURES}
FROM bi WHERE event_type = 'ride' GROUP BY 1, 2
"""

RIDE_SEGMENTS_SQL = _bi_cte() + """
SELECT event_id AS ride_id, vehicle_id, last_deployment_id, ts, start_lat, start_lng, end_lat,
       end_lng, gross_amount, distance_meters
FROM bi
WHERE event_type = 'ride' AND start_lat IS NOT NULL AND start_lng IS NOT NULL
  AND end_lat IS NOT NULL AND end_lng IS NOT NULL
"""

DATA_QUALITY_REPORT_SQL = _bi_cte() + """
SELECT vehicle_id, count(*) AS rides,
       count(CASE WHEN gross_amount IS NULL THEN 1 END) AS without_amount,
       count(CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
                  THEN 1 END) AS missing_coordinates,
       count(CASE WHEN duration_hours < 0 THEN 1 END) AS negative_duration,
       count(CASE WHEN duration_hours > 24 THEN 1 END) AS over_a_day,
       count(CASE WHEN last_deployment_id IS NULL THEN 1 END) AS unattributed
FROM bi WHERE event_type = 'ride' GROUP BY vehicle_id
"""
