"""Map tiles, load-test latencies, rejected rows and measures, worked out by hand or with numpy."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from velofleet.operators.dashboard import daily_usage
from velofleet.operators.ingest import classify_lines, rows_to_redeliver
from velofleet.operators.lookup import latency_over_time
from velofleet.operators.map_tiles import ride_map_tiles
from velofleet.operators.rides import pricing_model
from velofleet.plans import catalog
from velofleet.schemas import DEPLOYMENT, RIDE

TIME = datetime(2021, 3, 1, 10)


def rides(spark, *rows):
    """Rides from (start_lat, start_lng, end_lat, end_lng, amount)."""
    full = [(f"r{i}", "v", TIME, TIME + timedelta(hours=1), *r[:4], r[4] and Decimal(r[4])) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RIDE.typed)


def test_map_tiles(spark):
    here, near, far = (50.85, 4.35), (50.8501, 4.3501), (-33.0, 151.0)
    table = rides(spark, (*here, *near, 2), (*here, *far, None), (*far, *here, 5), (*here, None, 4.0, 9), (*here, 86.0, 4.0, 9), (*here, 4.0, 180.0, 9))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in ride_map_tiles(table).collect()}
    assert found[10, 524, 343] == (2, 2, Decimal(2))
    finer = defaultdict(lambda: [0, 0, 0])
    for (zoom, x, y), figures in found.items():
        for i, figure in enumerate(figures):
            finer[zoom - 1, x // 2, y // 2][i] += figure or 0
    coarser = {k: [v or 0 for v in figures] for k, figures in found.items() if k[0] < 16}
    assert coarser == {k: v for k, v in finer.items() if k[0] >= 10}


def test_latency_per_minute_of_a_load_test(spark):
    pick, rows = random.Random(3), []
    for i in range(400):
        sent = TIME + timedelta(milliseconds=pick.randrange(150_000) if i else 0)
        answered = sent + timedelta(microseconds=pick.randrange(-500, 90_000)) if i % 9 and sent.minute != 1 else None
        rows.append((i, i % 2, sent, answered))
    found = latency_over_time(spark.createDataFrame(rows, "request_id long, test_id long, sent_at timestamp, answered_at timestamp")).collect()
    begin = {t: min(r[2] for r in rows if r[1] == t) for t in (0, 1)}
    groups = defaultdict(list)
    for _, test, sent, answered in rows:
        groups[test, (sent - begin[test]) // timedelta(minutes=1)].append(answered and (answered - sent) / timedelta(milliseconds=1))
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.test_id, r.minute]
        known = [v for v in values if v is not None]
        assert r.minute_start == begin[r.test_id] + timedelta(minutes=r.minute)
        assert (r.requests, r.unanswered) == (len(values), len(values) - len(known))
        stats = (np.mean(known), *np.percentile(known, [50, 95]), max(known)) if known else (None,) * 4
        assert tuple(r)[5:] == (pytest.approx(stats) if known else stats)


def test_rows_to_redeliver(spark):
    """Made-up files: f1 and f3 have a bad line each, f2 is fine."""
    good, late, car, t = "good".ljust(20, "x"), "late".ljust(20, "x"), "car".ljust(20, "x"), "2021-03-01 00:00:00 UTC"
    known = "known".ljust(20, "x")
    lines = [
        (good, car, t, t, "f1", 1, 1), ("cut", car, t, t, "f1", 2, 1), (late, car, t, t, "f1", 3, 1), (known, car, t, t, "f1", 4, 1),
        (late, car, t, t, "f2", 1, 2), (good, car, t, "soon", "f3", 1, 3), (good, car, t, t, "f3", 2, 3), (None, car, t, t, "f3", 3, 3),
    ]
    feed = spark.createDataFrame(
        [(*line[:6], TIME + timedelta(days=line[6])) for line in lines],
        ", ".join(f"{c} string" for c in DEPLOYMENT.columns) + ", src_file string, line_no long, delivered_at timestamp",
    )
    history = spark.createDataFrame([(known,)], "task_id string")
    found = rows_to_redeliver(classify_lines(feed, history, DEPLOYMENT), history, DEPLOYMENT).collect()
    assert {tuple(r) for r in found} == {
        ("deployment", good, 3, 1, "f3", TIME + timedelta(days=3)), ("deployment", "cut", 1, 1, "f1", TIME + timedelta(days=1)),
    }


def test_periods_sum_the_metres_shown_per_day(spark, sf_dir):
    periods = catalog.usage_by_period(spark, sf_dir).where("grain = 'day' and vehicle_id is not null")
    daily = {(r.vehicle_id, r.day): r.meters for r in catalog.usage_history(spark, sf_dir).collect()}
    assert {(r.vehicle_id, r.period_start): r.meters for r in periods.collect()} == daily
    assert daily_usage(rides(spark, (0.0, 0.0, 0.0, 0.00001, 1))).first().meters == 1


@pytest.mark.parametrize("n", [0, 1])
def test_pricing_needs_rides_that_differ(spark, n):
    (fit,) = pricing_model(rides(spark, *[(1.0, 1.0, 2.0, 2.0, 3)] * n)).collect()
    assert fit.rows == n and fit.per_minute is None and fit.r2 is None


@pytest.mark.parametrize("job", ["status_timeline", "timeline_tail", "rides_ending_after_pickup", "anomaly_profile"])
def test_ride_feed_is_not_parsed_again(spark, sf_dir, job):
    plan = getattr(catalog, job)(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "time_ride_start" not in plan
