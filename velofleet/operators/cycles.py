"""Deployment cycles compared: their best rides, their time on the street and their revenue.

A cycle begins when a deployment is resolved and ends at the vehicle's next later resolution.
The latest pickup created in between takes the vehicle off the street. Pickups are assigned
to cycles first, on the small task tables; every deployment then carries its pickup along
when rides look up their cycle, so rides are attributed in one bucketed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import duration_hours, ride_distance_meters
from .asof import running_latest
from .performance import TOP_K


def cycle_spans(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """``vehicle_id``, ``deployment_id``, ``street_start`` and ``picked_up`` per deployment.

    ``picked_up`` is NULL while no pickup was created in the cycle. Deployments resolved at
    one instant share a cycle.
    """
    starts = deployments.select("vehicle_id", F.col("time_task_resolved").alias("ts"), F.lit(0).alias("kind"))
    ends = pickups.select("vehicle_id", F.col("time_task_created").alias("ts"), F.lit(1).alias("kind"))
    assigned = running_latest(
        starts.unionByName(ends), ["vehicle_id"], "ts",
        order=[F.col("ts"), F.col("kind")],
        marker=F.col("kind") == 0,
        payload=F.col("ts"),
        out="street_start",
    )
    picked = assigned.where("kind = 1 and street_start is not null").groupBy(
        "vehicle_id", "street_start"
    ).agg(F.max("ts").alias("picked_up"))
    return deployments.select(
        "vehicle_id", F.col("task_id").alias("deployment_id"),
        F.col("time_task_resolved").alias("street_start"),
    ).join(picked, ["vehicle_id", "street_start"], "left")


def _rides_with_cycle(rides: DataFrame, spans: DataFrame) -> DataFrame:
    """Rides with ``cycle``: the span whose deployment was the latest resolved by their start."""
    cycle = F.struct("deployment_id", "street_start", "picked_up")
    starts = spans.select(
        "vehicle_id", F.col("street_start").alias("time_ride_start"), cycle.alias("span")
    )
    # Deployments sort before rides at the same instant, so a ride sees them all.
    events = rides.unionByName(starts, allowMissingColumns=True)
    is_ride = F.col("span").isNull()
    return running_latest(
        events, ["vehicle_id"], "time_ride_start",
        order=[F.col("time_ride_start"), is_ride, F.coalesce("ride_id", "span.deployment_id")],
        marker=~is_ride,
        payload=F.col("span"),
        out="cycle",
    ).where(is_ride).drop("span")


def cycle_performance_history(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, k: int = TOP_K
) -> DataFrame:
    """The ``k`` best rides of every cycle, ranked as in the vehicle's lookup summary.

    Counted are rides that start inside the cycle and before its latest pickup. Vehicles that
    were never picked up have no ranking.
    """
    seen = pickups.select("vehicle_id").distinct()
    spans = cycle_spans(deployments, pickups).join(seen, "vehicle_id", "left_semi")
    start = F.col("time_ride_start")
    counted = _rides_with_cycle(rides, spans).where(
        (start > F.col("cycle.street_start"))
        & (F.col("cycle.picked_up").isNull() | (start < F.col("cycle.picked_up")))
    )
    best = Window.partitionBy("vehicle_id", "deployment_resolved").orderBy(
        F.col("gross_amount").desc_nulls_first(), start.desc(), F.col("ride_id")
    )
    return (
        counted.withColumn("deployment_resolved", F.col("cycle.street_start"))
        .withColumn("revenue_rank", F.row_number().over(best))
        .where(F.col("revenue_rank") <= k)
        .select(
            "vehicle_id", F.col("cycle.deployment_id").alias("last_deployment_id"),
            "deployment_resolved", "revenue_rank", "ride_id", "time_ride_start",
            F.col("gross_amount").alias("revenue"),
            ride_distance_meters().alias("distance_meters"),
        )
    )


def cycle_profitability(rides: DataFrame, spans: DataFrame) -> DataFrame:
    """Per deployment: hours on the street until the pickup, and what they earned.

    ``spans`` comes from :func:`cycle_spans` and is read several times; pass a stored table.

    Rides that start once the vehicle was picked up are counted apart and earn nothing here.
    Of deployments resolved at one instant only the one with the greatest id has rides.
    """
    late = F.coalesce(F.col("time_ride_start") >= F.col("cycle.picked_up"), F.lit(False))
    hours = duration_hours("time_ride_start", "time_ride_end")
    earned = (
        _rides_with_cycle(
            rides.select("vehicle_id", "ride_id", "time_ride_start", "time_ride_end", "gross_amount"), spans
        )
        .where("cycle is not null")
        .groupBy(F.col("cycle.deployment_id").alias("deployment_id"))
        .agg(
            F.count_if(~late).alias("rides"),
            F.count_if(late).alias("rides_after_pickup"),
            F.sum(F.when(~late, F.col("gross_amount"))).alias("revenue"),
            F.sum(F.when(~late, hours)).alias("ridden_hours"),
        )
    )
    street_hours = duration_hours("street_start", "picked_up")
    return (
        spans.join(earned, "deployment_id", "left")
        .withColumn("street_hours", street_hours)
        .select(
            "vehicle_id", "deployment_id", "street_start", "picked_up", "street_hours",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rides", "rides_after_pickup")],
            F.col("revenue").cast("decimal(28,4)").alias("revenue"), "ridden_hours",
            F.try_divide(F.col("revenue").cast("double"), "street_hours").alias("revenue_per_street_hour"),
        )
    )


def best_and_worst(profits: DataFrame) -> DataFrame:
    """Each vehicle's most and least profitable cycle, by revenue per street hour.

    ``profits`` comes from :func:`cycle_profitability`. Cycles without that figure don't
    compete, and a vehicle with fewer than two others has no row. Of equal cycles the latest
    is the best and the earliest the worst.
    """
    place = F.struct("revenue_per_street_hour", "street_start", "deployment_id")
    ends = profits.where("revenue_per_street_hour is not null").groupBy("vehicle_id").agg(
        F.max(place).alias("best"), F.min(place).alias("worst"), F.count(F.lit(1)).alias("n")
    )
    rows = F.array(*[F.struct(F.lit(c).alias("cycle"), F.col(c).alias("c")) for c in ("best", "worst")])
    return ends.where("n > 1").select(F.inline(rows)).select(
        "cycle", "c.revenue_per_street_hour", F.col("c.deployment_id").alias("last_deployment_id")
    )
