"""Event timeline of the raw feeds and the data-quality checks built on it.

Every feed line with a usable key becomes one event per time that parses: ``ride_start`` /
``ride_end``, ``pickup_start`` / ``pickup_end`` and ``deploy_start`` / ``deploy_end``. Each
event gets the vehicle's latest service status: the name of the latest non-ride event at or
before it, in the order (ts, event, key, src_file, line_no).

The filtered "tail" keeps, per vehicle, only events after both its last deployment end and
its last pickup start (ride ends removed) and fills status over what remains. Because that
filter removes every ``deploy_end`` and ``pickup_start`` before the fill, a ride in the tail
can only see a ``deploy_start`` or ``pickup_end`` status; offending rides are those whose
status is known and is not ``deploy_end``.

Status filling uses :func:`velofleet.operators.asof.running_latest`, so a vehicle with a
large share of events is spread over time buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import MEAN_EARTH_RADIUS_KM, clock_minutes, haversine
from ..functions.parsing import parse_number, parse_time
from ..schemas import DEPLOYMENT, PICKUP, RIDE, FeedSpec
from ..sources.tables import stored
from .asof import running_latest

EVENT_COLUMNS = (
    "src_file", "line_no", "vehicle_id", "deploy_id", "pickup_id", "ride_id", "gross_amount",
    "kms", "mins", "event", "ts",
)
SERVICE_EVENTS = ("deploy_start", "deploy_end", "pickup_start", "pickup_end")


def usable_lines(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines whose key is neither NULL nor the header text; repeated lines all stay."""
    key = F.col(spec.key)
    return feed.where(key.isNotNull() & (key != F.lit(spec.key)))


def _parsed_rides(ride_feed: DataFrame) -> DataFrame:
    """Usable ride lines with times, amount and coordinates parsed once, into columns.

    Measures are computed from these columns in a later projection, so each value is parsed
    once per line rather than once per use (or once per event after the explode).
    """
    coords = ("start_lat", "start_lng", "end_lat", "end_lng")
    parsed = usable_lines(ride_feed, RIDE).select(
        "src_file", F.col("line_no").cast("long").alias("line_no"), "ride_id", "vehicle_id",
        parse_time("time_ride_start").alias("_t1"), parse_time("time_ride_end").alias("_t2"),
        parse_number("gross_amount").alias("gross_amount"),
        *[parse_number(c).alias(f"_{c}") for c in coords],
    )
    return parsed.withColumn(
        "kms", haversine(*[f"_{c}" for c in coords], radius=MEAN_EARTH_RADIUS_KM)
    ).withColumn("mins", clock_minutes("_t1", "_t2")).drop(*[f"_{c}" for c in coords])


def ride_kms_and_mins(ride_feed: DataFrame) -> DataFrame:
    """Exploration measures of raw ride lines: kilometres on raw coordinates (0 kept) and
    minutes from the clock part of the duration."""
    return _parsed_rides(ride_feed).select(
        "src_file", "line_no", "ride_id", "vehicle_id", "kms", "mins"
    )


def _events_of(lines: DataFrame, id_col: str, label: str, extra: list[str]) -> DataFrame:
    """One row per parsed time (``_t1`` start, ``_t2`` end) of each line."""
    pairs = F.array(
        F.struct(F.lit(f"{label}_start").alias("event"), F.col("_t1").alias("ts")),
        F.struct(F.lit(f"{label}_end").alias("event"), F.col("_t2").alias("ts")),
    )
    ids = {c: F.lit(None).cast("string") for c in ("deploy_id", "pickup_id", "ride_id")}
    ids[id_col] = F.col("_key")
    exploded = lines.select(
        "src_file", "line_no", "vehicle_id", *[v.alias(k) for k, v in ids.items()],
        *extra, F.inline(pairs),
    )
    return exploded.where(F.col("ts").isNotNull())


def _parsed_tasks(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    return usable_lines(feed, spec).select(
        "src_file", F.col("line_no").cast("long").alias("line_no"), "vehicle_id",
        F.col(spec.key).alias("_key"),
        parse_time("time_task_created").alias("_t1"), parse_time("time_task_resolved").alias("_t2"),
        *[F.lit(None).cast("double").alias(c) for c in ("gross_amount", "kms", "mins")],
    )


def timeline_events(ride_feed: DataFrame, deployment_feed: DataFrame, pickup_feed: DataFrame) -> DataFrame:
    """All start and end events of the raw feeds, without status."""
    measures = ["gross_amount", "kms", "mins"]
    rides = _parsed_rides(ride_feed).withColumnRenamed("ride_id", "_key")
    ride_events = _events_of(rides, "ride_id", "ride", measures)
    deploy_events = _events_of(_parsed_tasks(deployment_feed, DEPLOYMENT), "deploy_id", "deploy", measures)
    pickup_events = _events_of(_parsed_tasks(pickup_feed, PICKUP), "pickup_id", "pickup", measures)
    return ride_events.unionByName(deploy_events).unionByName(pickup_events).select(*EVENT_COLUMNS)


def with_status(events: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Adds ``status``: the latest service event at or before each event of its vehicle."""
    key = F.coalesce("ride_id", "pickup_id", "deploy_id")
    return running_latest(
        events, ["vehicle_id"], "ts",
        order=[F.col("ts"), F.col("event"), key, F.col("src_file"), F.col("line_no")],
        marker=F.col("event").isin(*SERVICE_EVENTS),
        payload=F.col("event"),
        out="status",
        bucket_seconds=bucket_seconds,
    )


def status_timeline(ride_feed: DataFrame, deployment_feed: DataFrame, pickup_feed: DataFrame) -> DataFrame:
    """Every event with the latest service status of its vehicle.

    Events are parsed once and stored, since filling the status reads them several times.
    """
    events = stored(timeline_events(ride_feed, deployment_feed, pickup_feed), "timeline-events")
    return with_status(events).select(*EVENT_COLUMNS, "status")


def timeline_tail(ride_feed: DataFrame, deployment_feed: DataFrame, pickup_feed: DataFrame) -> DataFrame:
    """Events after both of the vehicle's last service bounds, ride ends removed, status
    filled over the kept events only."""
    events = timeline_events(ride_feed, deployment_feed, pickup_feed)
    # The bounds come from task lines only, so the (much larger) ride feed is parsed once.
    none_ts = F.lit(None).cast("timestamp")
    deploy_ends = _parsed_tasks(deployment_feed, DEPLOYMENT).select(
        "vehicle_id", F.col("_t2").alias("d"), none_ts.alias("p"))
    pickup_starts = _parsed_tasks(pickup_feed, PICKUP).select(
        "vehicle_id", none_ts.alias("d"), F.col("_t1").alias("p"))
    bounds = (
        deploy_ends.unionByName(pickup_starts)
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max("d").alias("last_deploy_end"), F.max("p").alias("last_pickup_start"))
        .where(F.col("last_deploy_end").isNotNull() & F.col("last_pickup_start").isNotNull())
    )
    kept = events.join(bounds, "vehicle_id").where(
        (F.col("ts") > F.col("last_deploy_end"))
        & (F.col("ts") > F.col("last_pickup_start"))
        & (F.col("event") != "ride_end")
    )
    return with_status(stored(kept, "tail-events")).select(*EVENT_COLUMNS, "last_deploy_end", "last_pickup_start", "status")


def offending_rides(tail: DataFrame) -> DataFrame:
    """Tail ride events whose status is known and is not a deployment end."""
    return tail.where(
        F.col("ride_id").isNotNull() & F.col("status").isNotNull() & (F.col("status") != "deploy_end")
    ).select(
        "src_file", "line_no", "vehicle_id", "ride_id", "gross_amount", "kms", "mins", "event",
        "ts", "last_deploy_end", "last_pickup_start", "status",
    )


def offender_counts(offending: DataFrame) -> DataFrame:
    return offending.groupBy("event", "status").agg(F.count(F.lit(1)).alias("rows"))


def last_cycle_offenders(offending: DataFrame) -> DataFrame:
    """Offending events that also start after both service bounds (a repeated filter: the
    result equals the offending rides, which is what the check confirms)."""
    return offending.where(
        (F.col("ts") > F.col("last_deploy_end"))
        & (F.col("ts") > F.col("last_pickup_start"))
        & (F.col("event") != "ride_end")
    ).select("src_file", "line_no", "vehicle_id", "ride_id", "event", "ts", "status")


def rides_without_amount(tail: DataFrame) -> DataFrame:
    return tail.where(F.col("ride_id").isNotNull() & F.col("gross_amount").isNull()).select(
        "src_file", "line_no", "vehicle_id", "ride_id", "kms", "mins", "event", "ts", "status"
    )


def missing_amount_overlap(tail: DataFrame) -> DataFrame:
    """Distinct rides without amount, offending, and both, in one pass over the tail."""
    rides = tail.where(F.col("ride_id").isNotNull())
    offending = F.col("status").isNotNull() & (F.col("status") != "deploy_end")
    per_ride = rides.groupBy("ride_id").agg(
        F.max(F.col("gross_amount").isNull().cast("int")).alias("no_amount"),
        F.max(offending.cast("int")).alias("offends"),
    )
    return per_ride.agg(
        F.count_if(F.col("no_amount") == 1).alias("without_amount"),
        F.count_if(F.col("offends") == 1).alias("offending"),
        F.count_if((F.col("no_amount") == 1) & (F.col("offends") == 1)).alias("both"),
    )


def pricing_points(tail: DataFrame, max_km: float = 20.0) -> DataFrame:
    """One point per ride under ``max_km``: its first tail row's amount, kms and minutes."""
    rides = tail.where(F.col("ride_id").isNotNull() & F.col("kms").isNotNull() & (F.col("kms") < max_km))
    first = rides.groupBy("ride_id").agg(
        F.min(F.struct("ts", "src_file", "line_no", "gross_amount", "kms", "mins")).alias("f")
    )
    return first.select("ride_id", "f.gross_amount", "f.kms", "f.mins")


def rides_ending_after_pickup(timeline: DataFrame) -> DataFrame:
    """Ride ends whose latest preceding service event is a pickup."""
    return timeline.where(
        (F.col("event") == "ride_end") & F.col("status").isin("pickup_start", "pickup_end")
    ).select("src_file", "line_no", "vehicle_id", "ride_id", "ts", "status")


# DuckDB reference SQL over tables registered under their own names.

_SHAPE = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?( UTC|Z|[+-][0-9]{2}:[0-9]{2})?"
)
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _t(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_SHAPE}') AND substr({c}, 12, 2) <> '24' "
            f"THEN try_cast({c} AS TIMESTAMPTZ) END)")


def _n(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') THEN try_cast({c} AS DOUBLE) END)"


def _km() -> str:
    a, b, c, d = (_n(x) for x in ("start_lat", "start_lng", "end_lat", "end_lng"))
    h = (f"(pow(sin((radians({c}) - radians({a})) / 2), 2)"
         f" + cos(radians({a})) * cos(radians({c})) * pow(sin((radians({d}) - radians({b})) / 2), 2))")
    return f"(2 * 6371.0088 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def _mins() -> str:
    s, e = _t("time_ride_start"), _t("time_ride_end")
    return f"(((floor((epoch_us({e}) - epoch_us({s})) / 1000000)::BIGINT % 86400) + 86400) % 86400) / 60.0"


_EVENTS_CTE = f"""
WITH r AS (
  SELECT src_file, line_no, vehicle_id, ride_id, {_n('gross_amount')} AS gross_amount,
         {_km()} AS kms, {_mins()} AS mins,
         {_t('time_ride_start')} AS t1, {_t('time_ride_end')} AS t2
  FROM ride_feed WHERE ride_id IS NOT NULL AND ride_id <> 'ride_id'
), d AS (
  SELECT src_file, line_no, vehicle_id, task_id, {_t('time_task_created')} AS t1,
         {_t('time_task_resolved')} AS t2
  FROM deployment_feed WHERE task_id IS NOT NULL AND task_id <> 'task_id'
), p AS (
  SELECT src_file, line_no, vehicle_id, task_id, {_t('time_task_created')} AS t1,
         {_t('time_task_resolved')} AS t2
  FROM pickup_feed WHERE task_id IS NOT NULL AND task_id <> 'task_id'
), ev AS (
  SELECT src_file, line_no, vehicle_id, NULL::VARCHAR AS deploy_id, NULL::VARCHAR AS pickup_id, ride_id,
         gross_amount, kms, mins, 'ride_start' AS event, t1 AS ts FROM r
  UNION ALL SELECT src_file, line_no, vehicle_id, NULL, NULL, ride_id, gross_amount, kms, mins, 'ride_end', t2 FROM r
  UNION ALL SELECT src_file, line_no, vehicle_id, task_id, NULL, NULL, NULL, NULL, NULL, 'deploy_start', t1 FROM d
  UNION ALL SELECT src_file, line_no, vehicle_id, task_id, NULL, NULL, NULL, NULL, NULL, 'deploy_end', t2 FROM d
  UNION ALL SELECT src_file, line_no, vehicle_id, NULL, task_id, NULL, NULL, NULL, NULL, 'pickup_start', t1 FROM p
  UNION ALL SELECT src_file, line_no, vehicle_id, NULL, task_id, NULL, NULL, NULL, NULL, 'pickup_end', t2 FROM p
), events AS (SELECT * FROM ev WHERE ts IS NOT NULL)
"""

_STATUS = """last_value(CASE WHEN event NOT IN ('ride_start', 'ride_end') THEN event END IGNORE NULLS)
       OVER (PARTITION BY vehicle_id ORDER BY ts, event, coalesce(ride_id, pickup_id, deploy_id), src_file, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_COLS = "src_file, line_no, vehicle_id, deploy_id, pickup_id, ride_id, gross_amount, kms, mins, event, ts"

STATUS_TIMELINE_SQL = _EVENTS_CTE + f"SELECT {_COLS}, {_STATUS} AS status FROM events"

RIDE_KMS_AND_MINS_SQL = _EVENTS_CTE + "SELECT src_file, line_no, ride_id, vehicle_id, kms, mins FROM r"

_TAIL_CTE = _EVENTS_CTE + f"""
, bounds AS (
  SELECT vehicle_id, max(CASE WHEN event = 'deploy_end' THEN ts END) AS last_deploy_end,
         max(CASE WHEN event = 'pickup_start' THEN ts END) AS last_pickup_start
  FROM events WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), kept AS (
  SELECT e.*, b.last_deploy_end, b.last_pickup_start FROM events e JOIN bounds b USING (vehicle_id)
  WHERE b.last_deploy_end IS NOT NULL AND b.last_pickup_start IS NOT NULL
    AND e.ts > b.last_deploy_end AND e.ts > b.last_pickup_start AND e.event <> 'ride_end'
), tail AS (
  SELECT {_COLS}, last_deploy_end, last_pickup_start, {_STATUS} AS status FROM kept
), offending AS (
  SELECT src_file, line_no, vehicle_id, ride_id, gross_amount, kms, mins, event, ts,
         last_deploy_end, last_pickup_start, status
  FROM tail WHERE ride_id IS NOT NULL AND status IS NOT NULL AND status <> 'deploy_end'
), no_amount AS (
  SELECT src_file, line_no, vehicle_id, ride_id, kms, mins, event, ts, status
  FROM tail WHERE ride_id IS NOT NULL AND gross_amount IS NULL
)
"""

TIMELINE_TAIL_SQL = _TAIL_CTE + "SELECT * FROM tail"
OFFENDING_RIDES_SQL = _TAIL_CTE + "SELECT * FROM offending"
OFFENDER_COUNTS_SQL = _TAIL_CTE + "SELECT event, status, count(*) AS rows FROM offending GROUP BY 1, 2"
LAST_CYCLE_OFFENDERS_SQL = _TAIL_CTE + """
SELECT src_file, line_no, vehicle_id, ride_id, event, ts, status FROM offending
WHERE ts > last_deploy_end AND ts > last_pickup_start AND event <> 'ride_end'
"""
RIDES_WITHOUT_AMOUNT_SQL = _TAIL_CTE + "SELECT * FROM no_amount"
MISSING_AMOUNT_OVERLAP_SQL = _TAIL_CTE + """
SELECT (SELECT count(DISTINCT ride_id) FROM no_amount) AS without_amount,
       (SELECT count(DISTINCT ride_id) FROM offending) AS offending,
       (SELECT count(*) FROM (SELECT DISTINCT ride_id FROM no_amount
                              INTERSECT SELECT DISTINCT ride_id FROM offending)) AS both
"""
PRICING_POINTS_SQL = _TAIL_CTE + """
SELECT ride_id, gross_amount, kms, mins FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ts, src_file, line_no) AS rn
  FROM tail WHERE ride_id IS NOT NULL AND kms IS NOT NULL AND kms < 20)
WHERE rn = 1
"""
RIDES_ENDING_AFTER_PICKUP_SQL = STATUS_TIMELINE_SQL.replace(
    f"SELECT {_COLS}, {_STATUS} AS status FROM events",
    f"""SELECT src_file, line_no, vehicle_id, ride_id, ts, status FROM (
  SELECT {_COLS}, {_STATUS} AS status FROM events)
WHERE event = 'ride_end' AND status IN ('pickup_start', 'pickup_end')""",
)
