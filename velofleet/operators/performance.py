"""Last-deployment-cycle analysis and the per-vehicle performance lookup table.

The lookup table answers "what are this vehicle's most relevant recent events?" for a
vehicle id or any QR code seen on it. It is built from:

* service bounds per vehicle: latest deployment resolution D and latest pickup creation P;
* last-cycle rides: rides starting after D and before P (or after D when the cycle is still
  open, P < D), ranked by revenue with missing revenue first;
* the five best of those rides and the five most recently created deployments, merged and
  cut again to the five newest rows;
* one JSON array per vehicle, stored under the vehicle id and under each of its QR codes.

No task holds all rides of a vehicle. Rides meet their vehicle's bounds in a join that splits
hot vehicles, every task then keeps its best ``k`` rides of a vehicle (Spark applies
``row_number() <= k`` before the shuffle too), and only those are ranked against each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import ride_distance_meters
from .spread import join_per_key, with_positions

TOP_K = 5

# Field order of one element of a performance response.
RESPONSE_FIELDS = (
    "vehicle_id", "event", "task_id", "ride_id", "revenue", "distance_meters",
    "start_lat", "start_lng", "end_lat", "end_lng",
)


def service_bounds(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per vehicle: latest deployment resolution and latest pickup creation (NULL if none).

    One aggregation over the union of both feeds, so a single shuffle on ``vehicle_id`` with
    map-side partial maxima (a hot vehicle costs one partial row per input partition).
    """
    d = deployments.select(
        "vehicle_id",
        F.col("time_task_resolved").alias("d_ts"),
        F.lit(None).cast("timestamp").alias("p_ts"),
    )
    p = pickups.select(
        "vehicle_id",
        F.lit(None).cast("timestamp").alias("d_ts"),
        F.col("time_task_created").alias("p_ts"),
    )
    return d.unionByName(p).groupBy("vehicle_id").agg(
        F.max("d_ts").alias("last_deployment_resolved"),
        F.max("p_ts").alias("last_pickup_created"),
    )


def rides_in_last_cycle(rides: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rides with ``start > D`` and (``start < P`` or ``P < D``); all comparisons strict."""
    b = bounds.where(
        F.col("last_deployment_resolved").isNotNull() & F.col("last_pickup_created").isNotNull()
    )
    d, p = F.col("last_deployment_resolved"), F.col("last_pickup_created")
    return join_per_key(rides, b, "vehicle_id").where(in_last_cycle(d, p))


def in_last_cycle(deployed: Column, picked_up: Column) -> Column:
    """Whether a ride starts in the cycle that its vehicle's latest service times bound."""
    start = F.col("time_ride_start")
    return (start > deployed) & ((start < picked_up) | (picked_up < deployed))


def revenue_order(nulls_first: bool = True) -> list[Column]:
    amount = F.col("gross_amount")
    amount_order = amount.desc_nulls_first() if nulls_first else amount.desc_nulls_last()
    return [amount_order, F.col("time_ride_start").desc(), F.col("ride_id").asc()]


def last_cycle_rides(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, nulls_first: bool = True
) -> DataFrame:
    """Rides of each vehicle's last deployment cycle with their revenue rank.

    ``nulls_first=True`` keeps rides without an amount at the top, which is how the stored
    summaries have always ranked them; pass ``False`` to rank by revenue alone.
    """
    bounds = service_bounds(deployments, pickups)
    counted = rides_in_last_cycle(
        rides.select("vehicle_id", "ride_id", "time_ride_start", "gross_amount"), bounds
    )
    ranked = with_positions(counted, ["vehicle_id"], revenue_order(nulls_first))
    return ranked.select(
        "vehicle_id", "ride_id", "time_ride_start", "gross_amount",
        (F.col("position") + 1).cast("int").alias("revenue_rank"),
    )


def top_rides(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, k: int = TOP_K,
    nulls_first: bool = True,
) -> DataFrame:
    """The ``k`` best-ranked last-cycle rides per vehicle, with coordinates and distance."""
    bounds = service_bounds(deployments, pickups)
    counted = rides_in_last_cycle(
        rides.select(
            "vehicle_id", "ride_id", "time_ride_start", "gross_amount",
            "start_lat", "start_lng", "end_lat", "end_lng",
        ),
        bounds,
    )
    return best_rides(counted, k, nulls_first)


def best_rides(
    counted: DataFrame, k: int = TOP_K, nulls_first: bool = True, by: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """The ``k`` best-ranked of the given rides for every value of ``by``."""
    order = Window.partitionBy(*by).orderBy(*revenue_order(nulls_first))
    ranked = counted.withColumn("revenue_rank", F.row_number().over(order).cast("int")).where(
        F.col("revenue_rank") <= k
    )
    return ranked.select(
        *by, "ride_id", "time_ride_start",
        F.col("gross_amount").alias("revenue"),
        ride_distance_meters().alias("distance_meters"),
        "start_lat", "start_lng", "end_lat", "end_lng", "revenue_rank",
    )


def recent_deployments(
    deployments: DataFrame, k: int = TOP_K, by: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Each vehicle's ``k`` most recently created deployments (ties by task id)."""
    w = Window.partitionBy(*by).orderBy(F.col("time_task_created").desc(), F.col("task_id").asc())
    return (
        deployments.select(*by, "task_id", "time_task_created")
        .withColumn("recency", F.row_number().over(w).cast("int"))
        .where(F.col("recency") <= k)
    )


def performance_feed(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, k: int = TOP_K,
    nulls_first: bool = True,
) -> DataFrame:
    """Per vehicle, the ``k`` newest rows among its top rides and latest deployments."""
    return newest_of(
        top_rides(rides, deployments, pickups, k, nulls_first), recent_deployments(deployments, k), k
    )


def newest_of(
    best: DataFrame, recent: DataFrame, k: int = TOP_K, by: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """The ``k`` newest of the best rides and recent deployments for every value of ``by``.

    Ties on time are broken by event kind, then id, so the result is deterministic.
    """
    ride_rows = best.select(
        *by,
        F.lit("ride").alias("event"),
        F.lit(None).cast("string").alias("task_id"),
        "ride_id",
        F.col("revenue").cast("double").alias("revenue"),
        "distance_meters", "start_lat", "start_lng", "end_lat", "end_lng",
        F.col("time_ride_start").alias("ts"),
    )
    deployment_rows = recent.select(
        *by,
        F.lit("deployment").alias("event"),
        "task_id",
        F.lit(None).cast("string").alias("ride_id"),
        *[F.lit(None).cast("double").alias(c) for c in (
            "revenue", "distance_meters", "start_lat", "start_lng", "end_lat", "end_lng")],
        F.col("time_task_created").alias("ts"),
    )
    w = Window.partitionBy(*by).orderBy(
        F.col("ts").desc(), F.col("event").asc(), F.coalesce("ride_id", "task_id").asc()
    )
    feed = ride_rows.unionByName(deployment_rows).withColumn(
        "position", F.row_number().over(w).cast("int")
    ).where(F.col("position") <= k)
    return feed.select(
        *by, "position", "event", "task_id", "ride_id", "revenue", "distance_meters",
        "start_lat", "start_lng", "end_lat", "end_lng", "ts",
    )


def qr_aliases(pickups: DataFrame) -> DataFrame:
    """Every distinct (vehicle_id, qr_code) pairing seen in loaded pickups."""
    return pickups.select("vehicle_id", "qr_code").distinct()


def responses(feed: DataFrame, by: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """One JSON array per value of ``by``, elements in position order, NULL fields left out.

    A vehicle contributes at most ``k`` feed rows, so the collected array is bounded.
    """
    element = F.struct(*[F.col(c) for c in RESPONSE_FIELDS])
    collected = feed.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position"), element.alias("e")))).alias("xs")
    )
    return collected.select(
        *by,
        F.to_json(F.transform("xs", lambda x: x["e"])).alias("response"),
    )


def vehicle_performance(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, k: int = TOP_K,
    nulls_first: bool = True,
) -> DataFrame:
    """The lookup table: each response under its vehicle id and under each of its QR codes.

    A code paired with two vehicles gives two rows with the same lookup; readers report that
    as a conflict rather than pick one. The lookup keys are listed first (every deployed
    vehicle, which is exactly the set with a response, plus every QR alias) and joined to
    the responses once, so the response plan runs a single time.
    """
    by_vehicle = responses(performance_feed(rides, deployments, pickups, k, nulls_first))
    self_keys = deployments.select("vehicle_id").distinct().withColumn("lookup", F.col("vehicle_id"))
    code_keys = qr_aliases(pickups).select("vehicle_id", F.col("qr_code").alias("lookup"))
    keys = self_keys.unionByName(code_keys)
    return by_vehicle.join(keys, "vehicle_id").select("lookup", "response")


# DuckDB reference SQL over tables registered under their own names.

SERVICE_BOUNDS_SQL = """
SELECT vehicle_id,
       max(d_ts) AS last_deployment_resolved,
       max(p_ts) AS last_pickup_created
FROM (
  SELECT vehicle_id, time_task_resolved AS d_ts, NULL::TIMESTAMPTZ AS p_ts FROM deployment_history
  UNION ALL
  SELECT vehicle_id, NULL::TIMESTAMPTZ, time_task_created FROM pickup_history
) GROUP BY vehicle_id
"""

_LAST_CYCLE_CTE = """
WITH d AS (SELECT vehicle_id, max(time_task_resolved) AS d FROM deployment_history GROUP BY 1),
     p AS (SELECT vehicle_id, max(time_task_created) AS p FROM pickup_history GROUP BY 1),
     lc AS (
       SELECT r.*,
              row_number() OVER (PARTITION BY r.vehicle_id
                                 ORDER BY r.gross_amount DESC NULLS FIRST,
                                          r.time_ride_start DESC, r.ride_id ASC) AS revenue_rank
       FROM ride_history r JOIN d USING (vehicle_id) JOIN p USING (vehicle_id)
       WHERE r.time_ride_start > d.d AND (r.time_ride_start < p.p OR p.p < d.d)
     )
"""

LAST_CYCLE_RIDES_SQL = _LAST_CYCLE_CTE + """
SELECT vehicle_id, ride_id, time_ride_start, gross_amount, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM lc
"""

_HAVERSINE_M = """
CASE WHEN {a}start_lat IS NULL OR {a}start_lng IS NULL OR {a}end_lat IS NULL OR {a}end_lng IS NULL THEN NULL
ELSE 2 * 6378168.0 * asin(sqrt(least(1.0,
  pow(sin((radians({a}end_lat) - radians({a}start_lat)) / 2), 2)
  + cos(radians({a}start_lat)) * cos(radians({a}end_lat))
    * pow(sin((radians({a}end_lng) - radians({a}start_lng)) / 2), 2)))) END
"""


def haversine_sql(alias: str = "") -> str:
    """DuckDB expression for the stored ride distance."""
    return _HAVERSINE_M.format(a=f"{alias}." if alias else "")


TOP_RIDES_SQL = _LAST_CYCLE_CTE + f"""
SELECT vehicle_id, ride_id, time_ride_start, gross_amount AS revenue,
       {haversine_sql()} AS distance_meters,
       start_lat, start_lng, end_lat, end_lng, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM lc WHERE revenue_rank <= 5
"""

RECENT_DEPLOYMENTS_SQL = """
SELECT * FROM (
  SELECT vehicle_id, task_id, time_task_created,
         CAST(row_number() OVER (PARTITION BY vehicle_id
                                 ORDER BY time_task_created DESC, task_id) AS INTEGER) AS recency
  FROM deployment_history)
WHERE recency <= 5
"""

_FEED_CTE = _LAST_CYCLE_CTE + f"""
, cand AS (
  SELECT vehicle_id, 'ride' AS event, NULL::VARCHAR AS task_id, ride_id,
         CAST(gross_amount AS DOUBLE) AS revenue, {haversine_sql()} AS distance_meters,
         start_lat, start_lng, end_lat, end_lng, time_ride_start AS ts
  FROM lc WHERE revenue_rank <= 5
  UNION ALL
  SELECT vehicle_id, 'deployment', task_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, time_task_created
  FROM ({RECENT_DEPLOYMENTS_SQL})
), feed AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_id
                ORDER BY ts DESC, event ASC, coalesce(ride_id, task_id) ASC) AS INTEGER) AS position
    FROM cand) WHERE position <= 5
)
"""

PERFORMANCE_FEED_SQL = _FEED_CTE + """
SELECT vehicle_id, position, event, task_id, ride_id, revenue, distance_meters,
       start_lat, start_lng, end_lat, end_lng, ts
FROM feed
"""

QR_ALIASES_SQL = "SELECT DISTINCT vehicle_id, qr_code FROM pickup_history"

VEHICLE_PERFORMANCE_SQL = _FEED_CTE + """
, elem AS (
  SELECT vehicle_id, position, '{' || concat_ws(',',
      '"vehicle_id":' || to_json(vehicle_id), '"event":' || to_json(event),
      '"task_id":' || to_json(task_id), '"ride_id":' || to_json(ride_id),
      '"revenue":' || to_json(revenue), '"distance_meters":' || to_json(distance_meters),
      '"start_lat":' || to_json(start_lat), '"start_lng":' || to_json(start_lng),
      '"end_lat":' || to_json(end_lat), '"end_lng":' || to_json(end_lng)) || '}' AS obj
  FROM feed
), resp AS (
  SELECT vehicle_id, '[' || string_agg(obj, ',' ORDER BY position) || ']' AS response
  FROM elem GROUP BY vehicle_id
)
SELECT vehicle_id AS lookup, response FROM resp
UNION ALL
SELECT a.qr_code, r.response FROM resp r JOIN (SELECT DISTINCT vehicle_id, qr_code FROM pickup_history) a
  USING (vehicle_id)
"""
