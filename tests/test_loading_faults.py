"""Small cases worked out by hand: strict parsing, distances at the poles, stopped loads, ties."""

import pytest
from pyspark.sql import functions as F

from velofleet.functions.measures import haversine
from velofleet.functions.parsing import parse_number, parse_time
from velofleet.operators import profile
from velofleet.plans.refresh import ingest_feed
from velofleet.schemas import DEPLOYMENT
from velofleet.sources.store import FleetStore


def test_nothing_may_follow_a_value(spark):
    rows = spark.createDataFrame([("5\n", "2021-04-20 10:11:12 UTC\n"), ("5", "2021-04-20 10:11:12\n")], "n string, t string")
    found = rows.select(parse_number("n").alias("n"), parse_time("t").alias("t")).collect()
    assert [(r.n, r.t) for r in found] == [(None, None), (5.0, None)]


def test_one_point_named_twice_is_no_distance(spark):
    """Latitude 91 at longitude 0 is latitude 89 at longitude 180."""
    rows = [(90.0 + d / 7, 0.0, 90.0 - d / 7, 180.0) for d in range(200)]
    points = spark.createDataFrame(rows, "a double, b double, c double, d double")
    assert points.select(F.max(haversine("a", "b", "c", "d"))).first()[0] < 1


def test_stopped_load_leaves_no_rows_behind(spark, tmp_path):
    """A file written but never committed, then an earlier file that holds the same key."""
    base = str(tmp_path / "base")
    spark.createDataFrame([], DEPLOYMENT.typed).write.parquet(f"{base}/{DEPLOYMENT.history_table}.parquet")
    key, vehicle = "T" * 20, "V" * 20
    time = "2021-04-20 10:11:12 UTC"

    def feed(*files):
        rows = [(key, vehicle, time, time, name, 1, day) for name, day in files]
        columns = [*DEPLOYMENT.columns, "src_file", "line_no", "delivered_at"]
        return spark.createDataFrame(rows, columns).withColumn("delivered_at", F.to_timestamp("delivered_at"))

    store = FleetStore(spark, base, str(tmp_path / "store"))
    ingest_feed(store, DEPLOYMENT, feed(("b.csv", "2021-05-02")), commit=False)
    both = feed(("a.csv", "2021-05-01"), ("b.csv", "2021-05-02"))
    ingest_feed(store, DEPLOYMENT, both)
    assert [(r.task_id, r.run_id) for r in store.new_rows(DEPLOYMENT).collect()] == [(key, "a.csv")]
    assert ingest_feed(store, DEPLOYMENT, both).files == 0


def test_quartiles_with_heavy_ties_and_of_nothing(spark):
    values = [0.0] * 900 + [1.0, 2.0, 3.0] * 34
    long = spark.createDataFrame([("m", v) for v in values], "measure string, value double")
    for accuracy in (500, 100_000):
        found = profile.exact_quartiles(long, ["measure"], (0.25, 0.5, 0.95), accuracy).collect()
        assert {r.p: r.q for r in found} == pytest.approx({0.25: 0.0, 0.5: 0.0, 0.95: 2.0})
    columns = ", ".join(f"{c} double" for c in profile.NUMERIC_MEASURES[:5])
    none = spark.createDataFrame([], f"{columns}, time_ride_start timestamp, time_ride_end timestamp")
    assert [r["count"] for r in profile.describe_numeric(none).collect()] == [0] * 6
