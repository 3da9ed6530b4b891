"""Per-ride measures, per-vehicle coverage and the ride pricing fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import duration_hours, ride_distance_meters
from .spread import join_per_key


def ride_distance(rides: DataFrame) -> DataFrame:
    """Great-circle metres from start to end; NULL when a coordinate is missing."""
    return rides.select("ride_id", "vehicle_id", ride_distance_meters().alias("distance_meters"))


def ride_duration(rides: DataFrame) -> DataFrame:
    """End minus start in fractional hours, negative when the end comes first."""
    return rides.select(
        "ride_id", "vehicle_id",
        duration_hours("time_ride_start", "time_ride_end").alias("duration_hours"),
    )


def service_coverage(rides: DataFrame, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per vehicle: row counts in each table, state of the last cycle, rides in it.

    The ride table, the largest, is scanned once: each ride is joined to its vehicle's
    bounds and counted both in total and when it falls in the last cycle.
    """
    none_ts = F.lit(None).cast("timestamp")
    tasks = deployments.select(
        "vehicle_id", F.lit(1).alias("d"), F.lit(0).alias("p"),
        F.col("time_task_resolved").alias("d_ts"), none_ts.alias("p_ts"),
    ).unionByName(pickups.select(
        "vehicle_id", F.lit(0).alias("d"), F.lit(1).alias("p"),
        none_ts.alias("d_ts"), F.col("time_task_created").alias("p_ts"),
    ))
    per_vehicle = tasks.groupBy("vehicle_id").agg(
        F.sum("d").cast("long").alias("deployments"),
        F.sum("p").cast("long").alias("pickups"),
        F.max("d_ts").alias("last_deployment_resolved"),
        F.max("p_ts").alias("last_pickup_created"),
    )
    d, p, start = F.col("last_deployment_resolved"), F.col("last_pickup_created"), F.col("time_ride_start")
    in_cycle = d.isNotNull() & p.isNotNull() & (start > d) & ((start < p) | (p < d))
    ride_counts = (
        join_per_key(
            rides.select("vehicle_id", "ride_id", "time_ride_start"),
            per_vehicle.select("vehicle_id", "last_deployment_resolved", "last_pickup_created"),
            "vehicle_id", "left",
        )
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(in_cycle).alias("last_cycle_rides"))
    )
    joined = per_vehicle.join(ride_counts, "vehicle_id", "full")
    state = (
        F.when(d.isNull(), F.lit("never_deployed"))
        .when(p.isNull(), F.lit("never_picked_up"))
        .when(p < d, F.lit("open"))
        .when(p > d, F.lit("closed"))
        .otherwise(F.lit("tie"))
    )
    return joined.select(
        "vehicle_id",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"),
        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        state.alias("cycle_state"),
        F.coalesce("last_cycle_rides", F.lit(0)).cast("long").alias("last_cycle_rides"),
    )


def pricing_model(rides: DataFrame) -> DataFrame:
    """Least-squares fit ``amount ~ intercept + per_minute * minutes + per_km * km``.

    Solved from centred second moments gathered in one aggregation (normal equations of a
    two-feature model), so the fit is a single distributed pass and returns a one-row
    DataFrame without collecting anything. Too few or too uniform rides determine no fit; its
    values are then NULL.
    """
    train = rides.select(
        F.col("gross_amount").cast("double").alias("y"),
        (duration_hours("time_ride_start", "time_ride_end") * 60).alias("x1"),
        (ride_distance_meters() / 1000).alias("x2"),
    ).where(F.col("y").isNotNull() & F.col("x2").isNotNull())
    m = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("c11"), F.var_pop("x2").alias("c22"), F.var_pop("y").alias("cyy"),
        F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"), F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    b1 = (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y"))
    b2 = (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y"))
    solved = m.select(
        "*", F.try_divide(b1, det).alias("per_minute"), F.try_divide(b2, det).alias("per_km")
    )
    intercept = F.col("my") - F.col("per_minute") * F.col("m1") - F.col("per_km") * F.col("m2")
    explained = F.col("per_minute") * F.col("c1y") + F.col("per_km") * F.col("c2y")
    return solved.select(
        intercept.alias("intercept"), "per_minute", "per_km",
        F.try_divide(explained, F.col("cyy")).alias("r2"), F.col("rows").cast("long").alias("rows"),
    )


# DuckDB reference SQL over tables registered under their own names.

def _ride_distance_sql() -> str:
    from .performance import haversine_sql

    return f"SELECT ride_id, vehicle_id, {haversine_sql()} AS distance_meters FROM ride_history"


RIDE_DISTANCE_SQL = _ride_distance_sql()

RIDE_DURATION_SQL = """
SELECT ride_id, vehicle_id,
       (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 3600000000.0 AS duration_hours
FROM ride_history
"""

SERVICE_COVERAGE_SQL = """
WITH d AS (SELECT vehicle_id, count(*) AS n, max(time_task_resolved) AS d FROM deployment_history GROUP BY 1),
p AS (SELECT vehicle_id, count(*) AS n, max(time_task_created) AS p FROM pickup_history GROUP BY 1),
r AS (SELECT vehicle_id, count(*) AS n FROM ride_history GROUP BY 1),
v AS (SELECT vehicle_id FROM d UNION SELECT vehicle_id FROM p UNION SELECT vehicle_id FROM r),
lc AS (
  SELECT x.vehicle_id, count(*) AS n FROM ride_history x JOIN d USING (vehicle_id) JOIN p USING (vehicle_id)
  WHERE x.time_ride_start > d.d AND (x.time_ride_start < p.p OR p.p < d.d) GROUP BY 1
)
SELECT v.vehicle_id, coalesce(r.n, 0) AS rides, coalesce(d.n, 0) AS deployments,
       coalesce(p.n, 0) AS pickups,
       CASE WHEN d.d IS NULL THEN 'never_deployed' WHEN p.p IS NULL THEN 'never_picked_up'
            WHEN p.p < d.d THEN 'open' WHEN p.p > d.d THEN 'closed' ELSE 'tie' END AS cycle_state,
       coalesce(lc.n, 0) AS last_cycle_rides
FROM v LEFT JOIN r USING (vehicle_id) LEFT JOIN d USING (vehicle_id) LEFT JOIN p USING (vehicle_id)
LEFT JOIN lc USING (vehicle_id)
"""
