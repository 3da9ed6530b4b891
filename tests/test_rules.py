"""Semantics on small hand-built rows: validation, loading, cycles, ranking, JSON, measures."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from velofleet.functions.measures import clock_minutes, duration_hours, ride_distance_meters
from velofleet.functions.parsing import parse_time
from velofleet.operators import dashboard, ingest, lookup, performance, validation
from velofleet.schemas import DEPLOYMENT, PICKUP, RIDE

UTC = dt.timezone.utc
V1 = "V" * 19 + "1"
V2 = "V" * 19 + "2"


def key(prefix, n):
    return f"{prefix}{n:019d}"


def ts(minutes):
    return dt.datetime(2021, 4, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def txt(minutes):
    return ts(minutes).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] + " UTC"


def feed_df(spark, spec, rows, src="f1.csv", delivered=0):
    schema = ", ".join(f"{c} string" for c in spec.columns)
    df = spark.createDataFrame([r for r in rows], schema)
    from pyspark.sql import Window

    return df.withColumn("_i", F.monotonically_increasing_id()).select(
        *spec.columns, F.lit(src).alias("src_file"),
        F.row_number().over(Window.orderBy("_i")).cast("long").alias("line_no"),
        F.lit(ts(delivered)).alias("delivered_at"),
    )


def keys_df(spark, spec, keys):
    return spark.createDataFrame([(k,) for k in keys], f"{spec.key} string")


def outcomes(classified, spec):
    return {(r["line_no"], r["outcome"]) for r in classified.select("line_no", "outcome").collect()}


def deployment_line(n, vehicle=V1, created=0, resolved=10):
    return (key("D", n), vehicle, txt(created), txt(resolved))


def first_rule(spark, spec, row):
    got = validation.feed_violations(feed_df(spark, spec, [row]), spec).collect()
    return (got[0]["rule"], got[0]["column_name"]) if got else None


# Validation.

def test_time_shapes_and_overflow(spark):
    good = [deployment_line(1)]
    assert validation.feed_violations(feed_df(spark, DEPLOYMENT, good), DEPLOYMENT).count() == 0
    no_fraction = (key("D", 1), V1, "2021-04-20 10:11:12 UTC", "2021-04-20T10:11:12Z")
    assert first_rule(spark, DEPLOYMENT, no_fraction) is None
    assert first_rule(spark, DEPLOYMENT, (key("D", 1), V1, "2021", txt(0))) == ("time_format", "time_task_created")
    bad_sep = (key("D", 1), "V1", txt(0), "2022-01-09-08:07:06.5 UTC")
    assert first_rule(spark, DEPLOYMENT, bad_sep) == ("time_format", "time_task_resolved")
    slash = (key("P", 1), V1, "ABC123", "2022/01-09 08:07:06.5 UTC", txt(1))
    assert first_rule(spark, PICKUP, slash) == ("time_format", "time_task_created")
    minute69 = (key("R", 1), V1, "2022-01-09 08:61:06.5 UTC", txt(5), "1", "2", "3", "4", "5")
    assert first_rule(spark, RIDE, minute69) == ("time_overflow", "time_ride_start")
    feb30 = (key("D", 1), V1, txt(0), "2021-02-30 10:00:00 UTC")
    assert first_rule(spark, DEPLOYMENT, feb30) == ("time_overflow", "time_task_resolved")


def test_rule_order_cast_then_null_then_length(spark):
    # Short vehicle id loses to a bad time and to a NULL time.
    assert first_rule(spark, DEPLOYMENT, (key("D", 1), "V1", txt(0), "2021")) == (
        "time_format", "time_task_resolved")
    assert first_rule(spark, DEPLOYMENT, (key("D", 1), "V1", txt(0), None)) == (
        "not_null", "time_task_resolved")
    # The leftmost NULL is reported.
    assert first_rule(spark, PICKUP, ("SHORT", None, None, None, txt(1))) == ("not_null", "vehicle_id")
    assert first_rule(spark, DEPLOYMENT, ("D12", V1, txt(0), txt(1))) == ("length", "task_id")
    assert first_rule(spark, PICKUP, (key("P", 1), V1, "ABC12", txt(0), txt(1))) == ("length", "qr_code")
    # Trailing white space counts; lengths count characters, not bytes.
    assert first_rule(spark, DEPLOYMENT, (key("D", 1), V1 + " ", txt(0), txt(1))) == ("length", "vehicle_id")
    assert first_rule(spark, DEPLOYMENT, ("D" + "é" * 19, V1, txt(0), txt(1))) is None
    ride = (key("R", 1), V1, txt(0), txt(5), "50,1", "4.3", "N/A", "4.4", "$3")
    assert first_rule(spark, RIDE, ride) == ("number_format", "start_lat")
    assert first_rule(spark, RIDE, (key("R", 1), V1, txt(0), txt(5), "1e-3", "-4.", ".5", "+4", None)) is None


def test_headers_and_null_keys_dropped_silently(spark):
    rows = [DEPLOYMENT.columns, deployment_line(1), (None, "x", "bad", None), DEPLOYMENT.columns,
            deployment_line(2)]
    c = ingest.classify_lines(feed_df(spark, DEPLOYMENT, rows), keys_df(spark, DEPLOYMENT, []), DEPLOYMENT)
    assert outcomes(c, DEPLOYMENT) == {
        (1, "header"), (2, "loaded"), (3, "null_key"), (4, "header"), (5, "loaded")}


# Loading.

def test_invalid_line_rejects_file_even_for_loaded_keys(spark):
    rows = [deployment_line(1), (key("D", 2), "short", txt(0), txt(1))]
    c = ingest.classify_lines(
        feed_df(spark, DEPLOYMENT, rows), keys_df(spark, DEPLOYMENT, [key("D", 1)]), DEPLOYMENT)
    assert outcomes(c, DEPLOYMENT) == {(1, "rejected"), (2, "invalid")}
    assert ingest.duplicate_rows(c, DEPLOYMENT).count() == 0


def test_new_key_twice_loads_first_and_logs_nothing(spark):
    rows = [deployment_line(1, created=0), deployment_line(1, created=5)]
    c = ingest.classify_lines(feed_df(spark, DEPLOYMENT, rows), keys_df(spark, DEPLOYMENT, []), DEPLOYMENT)
    assert outcomes(c, DEPLOYMENT) == {(1, "loaded"), (2, "repeated")}
    typed = ingest.typed_rows(c, DEPLOYMENT).collect()
    assert len(typed) == 1 and typed[0]["time_task_created"] == ts(0).replace(tzinfo=None)


def test_loaded_key_twice_gives_two_log_rows(spark):
    rows = [deployment_line(1), deployment_line(1)]
    c = ingest.classify_lines(
        feed_df(spark, DEPLOYMENT, rows), keys_df(spark, DEPLOYMENT, [key("D", 1)]), DEPLOYMENT)
    logs = ingest.duplicate_rows(c, DEPLOYMENT).collect()
    assert [(r["id"], r["table_name"], r["run_id"], r["line_no"]) for r in sorted(logs, key=lambda r: r["line_no"])] == [
        (key("D", 1), "deployment", "f1.csv", 1), (key("D", 1), "deployment", "f1.csv", 2)]


def test_earlier_file_wins_across_files(spark):
    late = feed_df(spark, DEPLOYMENT, [deployment_line(1, created=1)], src="a.csv", delivered=50)
    early = feed_df(spark, DEPLOYMENT, [deployment_line(7), deployment_line(1, created=2)], src="b.csv", delivered=10)
    c = ingest.classify_lines(late.unionByName(early), keys_df(spark, DEPLOYMENT, []), DEPLOYMENT)
    got = {(r["src_file"], r["line_no"], r["outcome"]) for r in c.collect()}
    assert got == {("b.csv", 1, "loaded"), ("b.csv", 2, "loaded"), ("a.csv", 1, "logged")}


def test_ride_casts_zero_coordinates_and_distance(spark):
    rows = [(key("R", 1), V1, "2019-05-20 06:38:49.76 UTC", txt(5),
             "48.829338073730469", "0", "48.83233642578125", "2.3605866432189941", "3.14159")]
    typed = ingest.typed_rows(
        ingest.classify_lines(feed_df(spark, RIDE, rows), keys_df(spark, RIDE, []), RIDE), RIDE
    ).first()
    assert typed["start_lng"] is None and typed["distance_meters"] is None
    assert typed["start_lat"] == pytest.approx(48.829338073730469)
    assert str(typed["gross_amount"]) == "3.1416"
    start = typed["time_ride_start"].replace(tzinfo=UTC)
    assert int(start.timestamp() * 1000) == 1558334329760


def test_qr_registry_keeps_first_vehicle(spark):
    rows = [(key("P", 1), V1, "NEWQR1", txt(0), txt(1)), (key("P", 2), V2, "NEWQR1", txt(0), txt(1)),
            (key("P", 3), V2, "OLDQR1", txt(0), txt(1))]
    c = ingest.classify_lines(feed_df(spark, PICKUP, rows), keys_df(spark, PICKUP, []), PICKUP)
    registry = spark.createDataFrame([("OLDQR1", V1)], "qr_code string, vehicle_id string")
    got = {tuple(r) for r in ingest.updated_registry(registry, c).collect()}
    assert got == {("OLDQR1", V1, None), ("NEWQR1", V1, "f1.csv")}


# Last cycle, ranking and the lookup response.

def _rides(spark, items):
    """items: (n, vehicle, start minutes, amount or None)."""
    rows = [(key("R", n), v, ts(m), ts(m + 10), 48.8, 2.3, 48.81, 2.31,
             None if a is None else f"{a:.4f}") for n, v, m, a in items]
    return spark.createDataFrame(
        rows, "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
              "start_lat double, start_lng double, end_lat double, end_lng double, gross_amount string"
    ).withColumn("gross_amount", F.col("gross_amount").cast("decimal(18,4)"))


def _tasks(spark, items, with_qr=False):
    """items: (n, vehicle, created minutes, resolved minutes)."""
    if with_qr:
        rows = [(key("P", n), v, "QR" + str(n).zfill(4), ts(c), ts(r)) for n, v, c, r in items]
        schema = "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp"
    else:
        rows = [(key("D", n), v, ts(c), ts(r)) for n, v, c, r in items]
        schema = "task_id string, vehicle_id string, time_task_created timestamp, time_task_resolved timestamp"
    return spark.createDataFrame(rows, schema)


def _cycle_ride_ids(spark, rides, deployments, pickups):
    got = performance.last_cycle_rides(rides, deployments, pickups).collect()
    return sorted(int(r["ride_id"][1:]) for r in got)


def test_last_cycle_closed_and_open(spark):
    rides = _rides(spark, [(1, V1, 10, 1), (2, V1, 20, 1), (3, V1, 50, 1), (4, V1, 60, 1)])
    deployments = _tasks(spark, [(1, V1, 0, 10)])
    assert _cycle_ride_ids(spark, rides, deployments, _tasks(spark, [(1, V1, 50, 55)], True)) == [2]
    rides = _rides(spark, [(1, V1, 8, 1), (2, V1, 20, 1), (3, V1, 60, 1)])
    assert _cycle_ride_ids(spark, rides, deployments, _tasks(spark, [(1, V1, 5, 6)], True)) == [2, 3]


def test_last_cycle_tie_or_no_pickup_gives_deployments_only(spark):
    rides = _rides(spark, [(1, V1, 20, 1)])
    deployments = _tasks(spark, [(1, V1, 0, 10)])
    tie = _tasks(spark, [(1, V1, 10, 12)], True)
    none = spark.createDataFrame([], tie.schema)
    for pickups in (tie, none):
        feed = performance.performance_feed(rides, deployments, pickups).collect()
        assert [r["event"] for r in feed] == ["deployment"]


def test_missing_revenue_ranks_first_and_lowest_is_cut(spark):
    rides = _rides(spark, [(1, V1, 20, None), (2, V1, 21, 9), (3, V1, 22, 8), (4, V1, 23, 7),
                           (5, V1, 24, 6), (6, V1, 25, 5)])
    deployments = _tasks(spark, [(1, V1, 0, 10)])
    pickups = _tasks(spark, [(1, V1, 100, 101)], True)
    top = performance.top_rides(rides, deployments, pickups).orderBy("revenue_rank").collect()
    assert [int(r["ride_id"][1:]) for r in top] == [1, 2, 3, 4, 5]
    plain = performance.top_rides(rides, deployments, pickups, nulls_first=False).collect()
    assert sorted(int(r["ride_id"][1:]) for r in plain) == [2, 3, 4, 5, 6]


def test_feed_merges_three_rides_and_two_newest_deployments(spark):
    rides = _rides(spark, [(1, V1, 200, 1), (2, V1, 210, 2), (3, V1, 220, 3)])
    deployments = _tasks(spark, [(1, V1, 0, 5), (2, V1, 50, 55), (3, V1, 100, 105), (4, V1, 150, 155)])
    pickups = _tasks(spark, [(1, V1, 20, 21)], True)
    feed = performance.performance_feed(rides, deployments, pickups).orderBy("position").collect()
    assert [(r["event"], r["ride_id"] or r["task_id"]) for r in feed] == [
        ("ride", key("R", 3)), ("ride", key("R", 2)), ("ride", key("R", 1)),
        ("deployment", key("D", 4)), ("deployment", key("D", 3))]
    table = performance.vehicle_performance(rides, deployments, pickups).collect()
    assert {r["lookup"] for r in table} == {V1, "QR0001"}
    response = json.loads(table[0]["response"])
    assert list(response[3]) == ["vehicle_id", "event", "task_id"]
    assert list(response[0]) == ["vehicle_id", "event", "ride_id", "revenue", "distance_meters",
                                 "start_lat", "start_lng", "end_lat", "end_lng"]


def test_shared_qr_code_gives_conflict(spark):
    rides = _rides(spark, [(1, V1, 20, 1), (2, V2, 20, 1)])
    deployments = _tasks(spark, [(1, V1, 0, 10), (2, V2, 0, 10)])
    pickups = spark.createDataFrame(
        [(key("P", 1), V1, "SHARE1", ts(5), ts(6)), (key("P", 2), V2, "SHARE1", ts(5), ts(6))],
        "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp")
    table = performance.vehicle_performance(rides, deployments, pickups)
    requests = spark.createDataFrame(
        [(1, ts(0), "api", "SHARE1"), (2, ts(0), "api", V1), (3, ts(0), "api", "x"),
         (4, ts(0), "api", "NOPE01"), (5, ts(0), "api", V1.lower())],
        "request_id long, requested_at timestamp, route string, lookup string")
    got = {r["request_id"]: r["status"] for r in lookup.lookup_performance(requests, table).collect()}
    assert got == {1: 500, 2: 200, 3: 400, 4: 404, 5: 404}


def test_report_route_uses_registry_only(spark):
    registry = spark.createDataFrame([("QRAAA1", V1), ("QRAAA2", V1), ("QRBBB1", V2)],
                                     "qr_code string, vehicle_id string")
    requests = spark.createDataFrame(
        [(1, ts(0), "report", "QRBBB1"), (2, ts(0), "report", V1), (3, ts(0), "report", V2),
         (4, ts(0), "report", "Z" * 20), (5, ts(0), "report", "")],
        "request_id long, requested_at timestamp, route string, lookup string")
    got = {r["request_id"]: r for r in lookup.resolve_vehicles(requests, registry).collect()}
    assert [got[i]["status"] for i in range(1, 6)] == [308, 500, 308, 404, 400]
    assert got[1]["report_url"] == (
        'https://reports.example.invalid/fleet?standalone=true&preselect_filters='
        '{"2": {"vehicle_id": "' + V2 + '"}}')
    assert got[2]["vehicle_id"] is None and got[2]["report_url"] is None


# Dashboard attribution.

def test_rides_before_and_at_first_deployment(spark):
    rides = _rides(spark, [(1, V1, 5, 1), (2, V1, 10, 1), (3, V1, 30, 1)])
    deployments = _tasks(spark, [(1, V1, 0, 10), (2, V1, 0, 10), (3, V1, 20, 25)])
    bi = {r["event_id"]: r["last_deployment_id"] for r in dashboard.performance_for_bi(rides, deployments).collect()}
    assert bi[key("R", 1)] is None
    assert bi[key("R", 2)] == key("D", 2)  # greatest task id among simultaneous deployments
    assert bi[key("R", 3)] == key("D", 3)
    cycles = {r["event_id"]: r["cycle_no"] for r in dashboard.cycle_numbers(rides, deployments).collect()}
    assert cycles[key("R", 1)] == 0 and cycles[key("R", 2)] == 2 and cycles[key("D", 1)] == 2
    assert cycles[key("R", 3)] == 3


# Measures.

GOLDEN = [
    ((48.829338073730469, 2.3760232925415039, 48.83233642578125, 2.3605866432189941), 1179.4165566643),
    ((48.83697509765625, 2.3043417930603027, 48.826877593994141, 2.3263616561889648), 1966.5089509564),
    ((48.888835906982422, 2.2892532348632812, 48.888271331787109, 2.3052382469177246), 1171.7223311892),
]


def test_golden_distances(spark):
    df = spark.createDataFrame([g[0] for g in GOLDEN] + [(1.0, 2.0, 1.0, 2.0), (None, 2.0, 1.0, 2.0)],
                               "start_lat double, start_lng double, end_lat double, end_lng double")
    got = [r[0] for r in df.select(ride_distance_meters()).collect()]
    for value, (_, expected) in zip(got, GOLDEN):
        assert abs(value - expected) < 1e-6
    assert got[3] == 0.0 and got[4] is None


def test_long_and_negative_durations(spark):
    df = spark.createDataFrame(
        [("2021-04-01 00:00:00 UTC", "2021-04-02 01:00:00 UTC"),
         ("2021-04-01 00:00:30.5 UTC", "2021-04-01 00:00:00 UTC")], "s string, e string")
    rows = df.select(duration_hours(parse_time("s"), parse_time("e")).alias("h"),
                     clock_minutes(parse_time("s"), parse_time("e")).alias("m")).collect()
    assert rows[0]["h"] == 25 and rows[0]["m"] == 60
    assert rows[1]["h"] == pytest.approx(-30.5 / 3600) and rows[1]["m"] == pytest.approx(1439.4833, abs=1e-4)
