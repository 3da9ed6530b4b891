"""Cycle comparisons, lineage, drift and latency on small made-up rows worked out by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from velofleet.operators.cycles import cycle_performance_history, cycle_profitability, cycle_spans
from velofleet.operators.dashboard import performance_for_bi, vehicle_reports
from velofleet.operators.ingest import classify_lines, typed_rows
from velofleet.operators.lookup import answer_latencies, lookup_latency
from velofleet.operators.profile import feed_drift, table_previews
from velofleet.plans import catalog
from velofleet.schemas import DEPLOYMENT, PICKUP, RIDE


def day(n, hour=0):
    return datetime(2021, 3, n, hour)


@pytest.fixture(scope="module")
def fleet(spark):
    def ride(name, vehicle, start, amount):
        amount = None if amount is None else Decimal(amount)
        return (name, vehicle, start, start + timedelta(hours=1), None, None, None, None, amount)

    rides = [
        ride("r1", "a", day(2), 2), ride("r2", "a", day(1), 3), ride("r3", "a", day(4), 9),
        ride("r4", "a", day(6), None), ride("r5", "a", day(5), 1), ride("r6", "b", day(2), 5),
        ride("r7", "a", day(6, 2), 4), ride("r0", "a", day(6, 2), 4),
    ]
    deployments = [("d1", "a", day(1), day(1)), ("d2", "a", day(4), day(5)), ("d3", "a", day(3), day(5)), ("d4", "b", day(1), day(1))]
    pickups = [("p1", "a", "CODE01", day(3), day(3)), ("p2", "a", "CODE01", day(2, 12), day(4))]
    return (
        spark.createDataFrame(rides, RIDE.typed), spark.createDataFrame(deployments, DEPLOYMENT.typed),
        spark.createDataFrame(pickups, PICKUP.typed),
    )


def test_best_rides_of_every_cycle(fleet):
    found = cycle_performance_history(*fleet).collect()
    assert {(r.vehicle_id, r.last_deployment_id, r.revenue_rank, r.ride_id) for r in found} == {
        ("a", "d1", 1, "r1"), ("a", "d3", 1, "r4"), ("a", "d3", 2, "r0"), ("a", "d3", 3, "r7"),
    }


def test_cycle_profitability(fleet):
    found = {r.deployment_id: r[4:] for r in cycle_profitability(fleet[0], cycle_spans(*fleet[1:])).collect()}
    assert found == {
        "d1": (48.0, 2, 1, Decimal(5), 2.0, 5 / 48),
        "d2": (None, 0, 0, None, None, None),
        "d3": (None, 4, 0, Decimal(9), 4.0, None),
        "d4": (None, 1, 0, Decimal(5), 1.0, None),
    }


def test_last_cycle_equals_top_rides(spark, sf_dir):
    top = catalog.top_rides(spark, sf_dir).select("vehicle_id", "ride_id", "revenue_rank")
    every = catalog.cycle_performance_history(spark, sf_dir)
    last = every.join(catalog.service_bounds(spark, sf_dir), "vehicle_id").where(
        "deployment_resolved = last_deployment_resolved"
    )
    assert set(top.collect()) == set(last.select(*top.columns).collect())


def test_profitability_covers_all_rides_of_a_cycle(spark, sf_dir):
    usage = catalog.cycle_usage(spark, sf_dir).where("last_deployment_id is not null and rides > 0")
    earned = catalog.cycle_profitability(spark, sf_dir).selectExpr("deployment_id", "rides + rides_after_pickup as n")
    assert {(r.last_deployment_id, r.rides) for r in usage.collect()} == {tuple(r) for r in earned.where("n > 0").collect()}


@pytest.mark.parametrize("bucket", [3600, 10**7])
def test_report_shows_newest_rows_first(fleet, bucket):
    rides, deployments, _ = fleet
    found = vehicle_reports(performance_for_bi(rides, deployments), bucket).where("vehicle_id = 'a'")
    shown = [(r.event_id, r.cycle_no) for r in found.orderBy("position").collect()]
    assert shown == [("r0", 3), ("r7", 3), ("r4", 3), ("d2", 3), ("d3", 3), ("r5", 3), ("r3", 1), ("r1", 1), ("d1", 1), ("r2", 1)]


@pytest.fixture(scope="module")
def delivered(spark):
    """One loaded pickup, and two made-up files that send it again beside a new one."""
    old, new, car = "old".ljust(20, "x"), "new".ljust(20, "x"), "car".ljust(20, "x")
    time = "2021-03-01 00:00:00 UTC"
    lines = [
        (old, car, "CODE01", time, "2021-03-02 00:00:00.0 UTC", "f1", 1, day(10)),
        (new, car, "CODE02", time, "2021-03-01 06:00:00 UTC", "f1", 2, day(10)),
        (new, car, "CODE03", time, "2021-03-01 07:00:00 UTC", "f2", 5, day(11)),
        ("bad", car, "CODE04", time, time, "f3", 1, day(12)),
    ]
    columns = ", ".join(f"{c} string" for c in PICKUP.columns)
    feed = spark.createDataFrame(lines, f"{columns}, src_file string, line_no long, delivered_at timestamp")
    history = spark.createDataFrame([(old, car, "CODE01", day(1), day(2))], PICKUP.typed)
    return history, classify_lines(feed, history, PICKUP)


def test_feed_drift_without_spread(delivered):
    history, classified = delivered
    (row,) = feed_drift(typed_rows(classified, PICKUP), history, PICKUP).collect()
    assert tuple(row) == ("pickup", "f1", "task_hours", 1, 0, 6.0, 0.0, 24.0, None, None)


def test_latency_percentiles(spark):
    answers = spark.createDataFrame([(i, "api", 200, day(1)) for i in range(4)] + [(9, "api", 404, day(1))], "request_id long, route string, status int, requested_at timestamp")
    served = spark.createDataFrame([(i, day(1) + timedelta(milliseconds=2**i)) for i in range(3)] + [(77, day(1))], "request_id long, served_at timestamp")
    found = {r.status: tuple(r)[2:] for r in lookup_latency(answer_latencies(answers, served)).collect()}
    assert found[404] == (1, 1, None, None, None, None, None, None)
    assert found[200] == pytest.approx((4, 1, 7 / 3, 1.0, 2.0, 3.8, 3.96, 4.0))


def test_table_previews(spark, fleet):
    tail = spark.createDataFrame([("v", None, None, "r", "ride_start", None, day(3), "f", 1)], "vehicle_id string, deploy_id string, pickup_id string, ride_id string, event string, status string, ts timestamp, src_file string, line_no long")
    found = [tuple(r)[:3] for r in table_previews(fleet[1], fleet[2], tail, 2).collect()]
    assert sorted(found) == [("deployment", 1, "d1"), ("deployment", 2, "d4"), ("pickup", 1, "p2"), ("pickup", 2, "p1"), ("timeline", 1, "r")]
