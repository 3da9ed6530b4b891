"""Small made-up rides with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

from velofleet.operators.dashboard import daily_usage, usage_by_period
from velofleet.operators.profile import anomaly_profile


def test_usage_by_period(spark):
    columns = """vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, start_lat double,
        start_lng double, end_lat double, end_lng double, gross_amount decimal(18,4)"""
    ride = lambda v, day, amount: (v, datetime(2021, 3, day, 10), datetime(2021, 3, day, 11), None, None, None, None, amount)
    rides = spark.createDataFrame([ride("a", 1, Decimal(2)), ride("a", 7, None), ride("b", 8, Decimal(3))], columns)
    found = {(r.grain, r.period_start.day, r.vehicle_id): (r.rides, r.revenue, r.rides_without_amount, r.hours) for r in usage_by_period(daily_usage(rides)).collect()}
    assert len(found) == 3 * 2 + (1 + 1 + 2) + 3
    assert found["week", 1, "a"] == found["week", 1, None] == (2, Decimal(2), 1, 2.0)
    assert found["week", 8, "b"] == (1, Decimal(3), 0, 1.0)
    assert found["month", 1, None] == (3, Decimal(5), 1, 3.0)
    assert found["day", 7, "a"] == (1, None, 1, 1.0)


def test_anomaly_profile(spark):
    tail = spark.createDataFrame(
        [("r1", "pickup_start", 4.0, 1.0, 10.0), ("r2", "pickup_end", None, 3.0, None), ("r3", "deploy_end", 9.0, 9.0, 9.0), (None, "pickup_end", None, 9.0, 9.0)],
        "ride_id string, status string, gross_amount double, kms double, mins double",
    )
    found = {(r.group_name, r.measure): (r.rows, r["count"], r["mean"], r.q50) for r in anomaly_profile(tail).collect()}
    assert found == {
        ("offending", "gross_amount"): (2, 1, 4.0, 4.0), ("offending", "kms"): (2, 2, 2.0, 2.0),
        ("offending", "mins"): (2, 1, 10.0, 10.0), ("without_amount", "gross_amount"): (1, 0, None, None),
        ("without_amount", "kms"): (1, 1, 3.0, 3.0), ("without_amount", "mins"): (1, 0, None, None),
    }
