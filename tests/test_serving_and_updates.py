"""Published lookup tables, updates of the dashboard table, and hot keys."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from velofleet.operators import dashboard, lookup, performance, serving
from velofleet.operators.spread import join_per_key, with_positions
from velofleet.plans import catalog, refresh, usage_update
from velofleet.sources.store import FleetStore
from velofleet.sources.tables import FleetTables

BEGIN = datetime(2021, 4, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def fleet(spark, sf_dir):
    """The loaded tables, each row with an invented refresh (0 to 3) that brought it."""
    t = FleetTables(spark, sf_dir)
    return [
        table.withColumn("n", F.pmod(F.xxhash64(table.columns[0]), F.lit(4))).cache()
        for table in (t.ride_history, t.deployment_history.where("hash(task_id) % 3 = 0"), t.pickup_history)
    ]


def test_answers_come_from_the_table_of_their_time(spark, sf_dir, fleet):
    parts = []
    for table in fleet:
        columns = table.drop("n").columns
        delivered = F.timestamp_seconds(F.lit(BEGIN.timestamp()) + F.col("n") * 86400 - 5)
        loaded = table.where("n > 0").select(*columns, delivered.alias("file_delivered_at"))
        parts.append(serving.with_refresh(table.where("n = 0").select(*columns), loaded))
    asked = FleetTables(spark, sf_dir).lookup_requests.where("route = 'api'")
    day = F.pmod(F.xxhash64("request_id"), F.lit(5)) - 1
    requests = asked.withColumn("requested_at", F.timestamp_seconds(F.lit(BEGIN.timestamp()) + day * 86400 + 9))
    found = serving.answers_as_served(requests, serving.published_entries(*parts).cache()).collect()
    got = {r.request_id: (r.refreshed_at, r.status, r.response and json.loads(r.response)) for r in found}
    assert len(found) == len(got) == asked.count()
    for n in range(-1, 4):
        then = [table.where(F.col("n") <= max(n, 0)).drop("n") for table in fleet]
        table = performance.vehicle_performance(*then)
        for r in lookup.lookup_performance(requests.where(day == n), table).collect():
            at = (BEGIN + timedelta(days=n)).replace(tzinfo=None)
            assert got[r.request_id] == (at, r.status, r.response and json.loads(r.response))


def test_usage_parts_add_up(spark, small_dir, tmp_path):
    store = FleetStore(spark, small_dir, str(tmp_path / "store"))
    feed = FleetTables(spark, small_dir).ride_feed
    first = feed.agg(F.min("src_file")).first()[0]
    for lines in (feed.where("false"), feed.where(F.col("src_file") == first), feed, feed):
        refresh.ingest_feed(store, refresh.RIDE, lines)
        usage_update.update_usage(store)
        expected = dashboard.daily_usage(store.loaded_table(refresh.RIDE))
        assert rows_of(usage_update.stored_usage(store).toPandas()) == rows_of(expected.toPandas())
    assert usage_update._commits(store).select("attempt").distinct().count() <= 3


def test_dashboard_filters(fleet):
    bi = dashboard.performance_for_bi(*(t.drop("n") for t in fleet[:2])).cache()
    one = bi.where("event_type = 'deployment'").first()
    rows = dashboard.filter_bi(bi, vehicles=[one.vehicle_id], cycles=[one.event_id, "other"]).collect()
    expected = [r for r in bi.collect() if r.vehicle_id == one.vehicle_id and r.last_deployment_id == one.event_id]
    assert sorted(map(str, rows)) == sorted(map(str, expected)) and one in rows


def test_export_files_are_in_presentation_order(spark, sf_dir, tmp_path):
    bi = catalog.performance_for_bi(spark, sf_dir).cache()
    path = str(tmp_path / "export")
    dashboard.bi_export(bi, path)
    files = sorted(str(f) for f in (tmp_path / "export").glob("*.parquet"))
    rows = [row for file in files for row in spark.read.parquet(file).collect()]
    assert [r.position for r in rows] == list(range(1, bi.count() + 1))
    assert [tuple(r)[1:] for r in rows] == [tuple(r) for r in dashboard.order_events(bi).collect()]


def test_cycle_rows_hold_what_cycle_usage_counts(spark, sf_dir):
    found = catalog.best_and_worst_cycles(spark, sf_dir)
    shown = found.where("event_type = 'ride'").groupBy("last_deployment_id").count().collect()
    usage = {r.last_deployment_id: r.rides for r in catalog.cycle_usage(spark, sf_dir).collect()}
    assert shown and all(usage[r.last_deployment_id] == r["count"] for r in shown)


@pytest.fixture
def shuffled_joins(spark):
    """No broadcasts and no merging of small partitions, as with large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    # Cached tables keep the plans that they were made with.
    spark.catalog.clearCache()
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_no_task_holds_all_rows_of_a_hot_key(spark, shuffled_joins):
    pick = random.Random(1)
    rows = [(i, "hot" if i % 3 else pick.choice(["a", "b", None])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, k string")
    keys = spark.createDataFrame([("hot", 1), ("a", 2), ("c", 3)], "k string, v int")
    for how, n in (("inner", None), ("left", 3000)):
        joined = join_per_key(table, keys, "k", how)
        expected = table.join(keys, "k", how)
        assert joined.columns == expected.columns
        assert sorted(map(str, joined.collect())) == sorted(map(str, expected.collect()))
        per_task = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) == 8 and max(r["count"] for r in per_task) < 1000


def test_hot_vehicle_is_ranked_by_several_tasks(spark, sf_dir, shuffled_joins):
    plan = catalog.top_rides(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    joined, ranked = plan.index("_slice"), plan.index("WindowGroupLimit")
    assert "Partial" in plan[ranked:joined] and "hashpartitioning(vehicle_id" in plan[ranked:joined]


def test_whole_rows_are_shuffled_once_for_their_cycle(spark, sf_dir, shuffled_joins):
    plan = catalog.performance_for_bi(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(vehicle_id" in line]
    # Buckets and their markers are joined before they meet the rows, which need no join.
    assert shuffles and plan.count("SortMergeJoin") == 1


def test_lines_stay_in_place_while_their_files_are_looked_up(spark, sf_dir, tmp_path, shuffled_joins):
    store = FleetStore(spark, sf_dir, str(tmp_path / "store"))
    pending = refresh.pending_lines(store, refresh.RIDE, FleetTables(spark, sf_dir).ride_feed)
    for rows in (pending, store.new_rows(refresh.RIDE)):
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_positions(spark):
    pick = random.Random(2)
    rows = [(pick.choice("xxxy"), pick.randrange(50), i) for i in range(500)]
    found = with_positions(spark.createDataFrame(rows, "g string, v int, i int"), ["g"], [F.desc("v"), "i"])
    for g in "xy":
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        got = sorted((r for r in found.collect() if r.g == g), key=lambda r: r.position)
        assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(expected)]
