"""The bucketed running aggregates against brute force, and physical-plan checks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from velofleet.operators.asof import running_count, running_latest
from velofleet.plans import catalog

UTC = dt.timezone.utc


def _events(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        # A hot group, a few small ones and NULL group keys; many shared instants.
        group = rnd.choice(["hot"] * 6 + ["a", "b", None])
        t = dt.datetime(2021, 4, 1, tzinfo=UTC) + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 7))
        rows.append((i, group, t, rnd.random() < 0.2))
    return rows, spark.createDataFrame(rows, "id long, g string, ts timestamp, mark boolean")


def _brute(rows):
    latest, count = {}, {}
    for i, g, t, _ in rows:
        peers = [r for r in rows if r[1] == g]
        before = [r for r in peers if (r[2], r[0]) <= (t, i) and r[3]]
        latest[i] = max(before, key=lambda r: (r[2], r[0]))[0] if before else None
        count[i] = sum(1 for r in peers if r[2] <= t and r[3])
    return latest, count


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, 10 * 86400])
def test_running_aggregates_ignore_bucket_width(spark, bucket_seconds):
    rows, df = _events(spark, seed=bucket_seconds)
    expected_latest, expected_count = _brute(rows)
    latest = running_latest(
        df, ["g"], "ts", order=[F.col("ts"), F.col("id")], marker=F.col("mark"),
        payload=F.col("id"), out="latest", bucket_seconds=bucket_seconds,
    )
    assert {r["id"]: r["latest"] for r in latest.collect()} == expected_latest
    counted = running_count(df, ["g"], "ts", F.col("mark"), "n", bucket_seconds=bucket_seconds)
    assert {r["id"]: r["n"] for r in counted.collect()} == expected_count


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "vehicle_performance", "performance_for_bi", "status_timeline", "lookup_performance",
    "ingest_rides", "batch_verdicts", "describe_text", "qr_cardinality", "report_summaries",
    "service_coverage", "pricing_model", "cycle_numbers",
])
def test_no_python_udf_or_cartesian_product(spark, sf_dir, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} uses {banned}"


def test_scans_read_only_needed_columns(spark, sf_dir):
    bounds = catalog.service_bounds(spark, sf_dir)
    plan = bounds._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vehicle_id:string,time_task_resolved:timestamp>" in plan
    assert "ReadSchema: struct<vehicle_id:string,time_task_created:timestamp>" in plan


def test_vehicle_filter_reaches_the_scan(spark, sf_dir):
    bi = catalog.performance_for_bi(spark, sf_dir).where(F.col("vehicle_id") == "x" * 20)
    plan = bi._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(vehicle_id), EqualTo(vehicle_id," in plan


@pytest.mark.parametrize("name", ["performance_for_bi", "cycle_numbers", "status_timeline"])
def test_row_level_windows_are_split_by_time_bucket(spark, sf_dir, name):
    import re

    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    row_level = [s for s in specs if "_b#" in s or "vehicle_id#" in s]
    assert row_level, plan
    # Windows keyed by vehicle either also partition by time bucket (row-level windows) or
    # run over one row per bucket ordered by bucket (the carry window); none spans a
    # vehicle's rows whole.
    for spec in row_level:
        keys = spec.split(" ASC")[0].split(" DESC")[0]
        assert "_b#" in keys, spec


def test_bucket_width_session_setting_keeps_results(spark, sf_dir):
    expected = catalog.cycle_numbers(spark, sf_dir).collect()
    spark.conf.set("velofleet.asof.bucketSeconds", "60")
    try:
        plan = _plan(catalog.cycle_numbers(spark, sf_dir))
        assert "/ 6.0E7)" in plan
        got = catalog.cycle_numbers(spark, sf_dir).collect()
    finally:
        spark.conf.unset("velofleet.asof.bucketSeconds")
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
