"""The materialising pipeline: same results as the lazy jobs, safe to stop and rerun."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from velofleet.operators import dashboard, performance
from velofleet.plans import catalog
from velofleet.plans.refresh import ingest_feed, refresh, replay_feed
from velofleet.schemas import DEPLOYMENT, FEEDS, PICKUP, RIDE
from velofleet.sources.store import FleetStore
from velofleet.sources.tables import read_table


def _rows(df, json_cols=()):
    return rows_of(df.toPandas(), json_cols)


def _loaded(spark, root, spec, job):
    cols = spec.typed.fieldNames()
    history = read_table(spark, root, spec.history_table).select(*cols)
    return history.unionByName(job(spark, root).select(*cols))


@pytest.fixture(scope="module")
def full_store(spark, sf_dir):
    store_root = tempfile.mkdtemp(prefix="store-full-")
    refresh(spark, sf_dir, store_root, rebuild=("performance", "performance_for_bi"))
    return FleetStore(spark, sf_dir, store_root)


def test_lookup_table_equals_job_over_loaded_state(spark, sf_dir, full_store):
    rides = _loaded(spark, sf_dir, RIDE, catalog.ingest_rides)
    deployments = _loaded(spark, sf_dir, DEPLOYMENT, catalog.ingest_deployments)
    pickups = _loaded(spark, sf_dir, PICKUP, catalog.ingest_pickups)
    expected = performance.vehicle_performance(rides, deployments, pickups)
    stored = spark.read.parquet(full_store.path("performance"))
    assert _rows(stored, ("response",)) == _rows(expected, ("response",))


def test_bi_table_equals_job_over_loaded_state(spark, sf_dir, full_store):
    rides = _loaded(spark, sf_dir, RIDE, catalog.ingest_rides)
    deployments = _loaded(spark, sf_dir, DEPLOYMENT, catalog.ingest_deployments)
    expected = dashboard.performance_for_bi(rides, deployments)
    stored = spark.read.parquet(full_store.path("performance_for_bi"))
    assert _rows(stored.select(*expected.columns)) == _rows(expected)


def test_store_holds_loaded_rows_log_and_registry(spark, sf_dir, full_store):
    for spec, job in ((RIDE, catalog.ingest_rides), (DEPLOYMENT, catalog.ingest_deployments),
                      (PICKUP, catalog.ingest_pickups)):
        got = full_store.new_rows(spec)
        assert _rows(got.select(*job(spark, sf_dir).columns)) == _rows(job(spark, sf_dir))
    logged = None
    for spec in FEEDS.values():
        part = full_store.duplicates(spec)
        logged = part if logged is None else logged.unionByName(part)
    assert _rows(logged) == _rows(catalog.duplicate_log(spark, sf_dir))
    assert _rows(full_store.registry(PICKUP)) == _rows(catalog.qr_registry(spark, sf_dir))


def test_resuming_file_by_file_gives_same_tables(spark, sf_dir, full_store):
    store_root = tempfile.mkdtemp(prefix="store-steps-")
    for _ in range(10):
        runs = refresh(spark, sf_dir, store_root, max_files=1, rebuild=())
        if all(r.files == 0 for r in runs):
            break
    store = FleetStore(spark, sf_dir, store_root)
    for spec in FEEDS.values():
        assert _rows(store.new_rows(spec)) == _rows(full_store.new_rows(spec))
        assert _rows(store.duplicates(spec)) == _rows(full_store.duplicates(spec))
    assert _rows(store.registry(PICKUP)) == _rows(full_store.registry(PICKUP))


def test_compaction_keeps_every_row_in_few_files(spark, sf_dir, full_store):
    root = tempfile.mkdtemp(prefix="store-compact-")
    store = FleetStore(spark, sf_dir, root)
    feed = read_table(spark, sf_dir, PICKUP.feed_table)
    files = [r.src_file for r in feed.groupBy("src_file").agg(F.min("delivered_at").alias("d")).orderBy("d", "src_file").collect()]
    n_files = []
    for i, name in enumerate(files[:9]):
        ingest_feed(store, PICKUP, feed.where(F.col("src_file") == name))
        if i % 3 == 2:
            before = [_rows(t) for t in (store.new_rows(PICKUP), store.duplicates(PICKUP), store.registry(PICKUP))]
            if i == 5:
                # A compaction that stopped before its record was written.
                store.new_rows(PICKUP).limit(1).write.parquet(store.path("generation=stopped", "loaded", "pickup", "attempt=x"))
            store.compact()
            store = FleetStore(spark, sf_dir, root)
            assert [_rows(t) for t in (store.new_rows(PICKUP), store.duplicates(PICKUP), store.registry(PICKUP))] == before
            n_files.append(len(store.new_rows(PICKUP).inputFiles()))
    assert max(n_files) <= 3
    ingest_feed(store, PICKUP, feed)
    assert _rows(store.new_rows(PICKUP)) == _rows(full_store.new_rows(PICKUP))
    assert _rows(store.duplicates(PICKUP)) == _rows(full_store.duplicates(PICKUP))


def test_stop_before_commit_then_rerun(spark, sf_dir, full_store):
    store_root = tempfile.mkdtemp(prefix="store-crash-")
    store = FleetStore(spark, sf_dir, store_root)
    feed = read_table(spark, sf_dir, RIDE.feed_table)
    # Rows and log are written but the run stops before its commit records.
    ingest_feed(store, RIDE, feed, commit=False)
    assert store.new_rows(RIDE).count() == 0
    ingest_feed(store, RIDE, feed)
    assert _rows(store.new_rows(RIDE)) == _rows(full_store.new_rows(RIDE))
    assert _rows(store.duplicates(RIDE)) == _rows(full_store.duplicates(RIDE))


def test_rerun_changes_nothing(spark, sf_dir, full_store):
    before = {s.name: _rows(full_store.new_rows(s)) for s in FEEDS.values()}
    commits_before = full_store.commits(RIDE).count()
    runs = refresh(spark, sf_dir, full_store.root, rebuild=())
    assert all(r.files == 0 for r in runs)
    assert full_store.commits(RIDE).count() == commits_before
    for s in FEEDS.values():
        assert _rows(full_store.new_rows(s)) == before[s.name]


def test_replay_logs_everything_and_loads_nothing(spark, sf_dir):
    store_root = tempfile.mkdtemp(prefix="store-replay-")
    refresh(spark, sf_dir, store_root, feeds=("ride",), rebuild=())
    store = FleetStore(spark, sf_dir, store_root)
    loaded_before = _rows(store.new_rows(RIDE))
    logged_before = _rows(store.duplicates(RIDE))
    logged = replay_feed(spark, sf_dir, store_root)
    assert _rows(logged) == _rows(catalog.replay_ride_feed(spark, sf_dir))
    assert _rows(store.new_rows(RIDE)) == loaded_before
    assert len(_rows(store.duplicates(RIDE))) == len(logged_before) + len(_rows(logged))
    # Replaying again finds every replay run committed and changes nothing.
    again = replay_feed(spark, sf_dir, store_root)
    assert _rows(again) == _rows(logged)
    assert len(_rows(store.duplicates(RIDE))) == len(logged_before) + len(_rows(logged))


def test_registry_table_is_written(spark, sf_dir, full_store):
    stored = spark.read.parquet(full_store.path("qr_codes"))
    assert _rows(stored) == _rows(catalog.qr_registry(spark, sf_dir))


def test_csv_roundtrip_is_exact(spark, sf_dir):
    back = catalog.feed_csv_roundtrip(spark, sf_dir)
    original = read_table(spark, sf_dir, RIDE.feed_table).select(*back.columns)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_csv_roundtrip_keeps_odd_text(spark):
    # Made-up lines for the test: empty text, NULL, separators, quotes, a line break,
    # surrounding white space and a very long value.
    rows = [
        ("", None, "2021-04-20 10:11:12 UTC", "x,y;z", "a \"quoted\" value", "line\nbreak",
         "  padded  ", "\t", "9" * 500, "f1.csv", 1),
        ("ride_id", "vehicle_id", "time_ride_start", "time_ride_end", "start_lat", "start_lng",
         "end_lat", "end_lng", "gross_amount", "f1.csv", 2),
        (None, None, None, None, None, None, None, None, None, "f2 name.csv", 1),
    ]
    schema = ", ".join(f"{c} string" for c in RIDE.columns) + ", src_file string, line_no long"
    feed = spark.createDataFrame(rows, schema).withColumn(
        "delivered_at", F.lit("2021-04-21T00:00:00Z").cast("timestamp")
    )
    from velofleet.sources import csv_feed

    out = tempfile.mkdtemp(prefix="csv-odd-")
    csv_feed.write_feed_files(feed, RIDE, out)
    back = csv_feed.read_feed_files(spark, out, RIDE)
    assert _rows(back) == _rows(feed.select(*back.columns))


def test_delivered_csv_files_become_feed_lines(spark):
    from velofleet.sources import csv_feed

    folder = tempfile.mkdtemp(prefix="delivered-")
    # Made-up delivered files for the test: a header, a quoted comma, an empty text, a NULL.
    with open(f"{folder}/deployments_a.csv", "w") as f:
        f.write("task_id,vehicle_id,time_task_created,time_task_resolved\n")
        f.write('T1,"V,1",2021-04-01 10:00:00 UTC,\n')
        f.write('T2,"",2021-04-01 11:00:00 UTC,2021-04-01 12:00:00 UTC\n')
    with open(f"{folder}/deployments_b.csv", "w") as f:
        f.write("T3,V3,x,y\n")
    got = csv_feed.read_delivered_files(spark, folder, DEPLOYMENT).orderBy("src_file", "line_no").collect()
    assert [(r["src_file"], r["line_no"], r["task_id"], r["vehicle_id"], r["time_task_resolved"]) for r in got] == [
        ("deployments_a.csv", 1, "task_id", "vehicle_id", "time_task_resolved"),
        ("deployments_a.csv", 2, "T1", "V,1", None),
        ("deployments_a.csv", 3, "T2", "", "2021-04-01 12:00:00 UTC"),
        ("deployments_b.csv", 1, "T3", "V3", "y"),
    ]
    assert all(r["delivered_at"] is not None for r in got)


def test_refresh_from_delivered_csv_equals_refresh_from_tables(spark, sf_dir, full_store):
    from velofleet.sources import csv_feed

    export = tempfile.mkdtemp(prefix="export-")
    csv_feed.write_feed_files(read_table(spark, sf_dir, RIDE.feed_table), RIDE, export)
    # Staged CSV lines carry the export's file layout; take names and times from the feed.
    lines = csv_feed.read_feed_files(spark, export, RIDE)
    store_root = tempfile.mkdtemp(prefix="store-csv-")
    refresh(spark, sf_dir, store_root, feeds=("ride",), rebuild=(), feed_frames={"ride": lines})
    store = FleetStore(spark, sf_dir, store_root)
    assert _rows(store.new_rows(RIDE)) == _rows(full_store.new_rows(RIDE))


def test_short_csv_record_fails_staging(spark):
    from velofleet.sources import csv_feed

    folder = tempfile.mkdtemp(prefix="short-")
    # Made-up delivered file for the test: the second record has too few fields.
    with open(f"{folder}/deployments_x.csv", "w") as f:
        f.write("T1,V1,2021-04-01 10:00:00 UTC,2021-04-01 11:00:00 UTC\n")
        f.write("T2,V2\n")
    store = FleetStore(spark, folder, tempfile.mkdtemp(prefix="store-short-"))
    with pytest.raises(Exception):
        store.stage(DEPLOYMENT, csv_feed.read_delivered_files(spark, folder, DEPLOYMENT))


def test_init_tables_creates_empty_typed_tables(spark):
    from velofleet.sources.tables import init_tables

    root = tempfile.mkdtemp(prefix="init-")
    assert sorted(init_tables(spark, root)) == sorted(
        ["ride_history", "deployment_history", "pickup_history", "qr_codes", "duplicate"])
    assert init_tables(spark, root) == []
    rides = read_table(spark, root, "ride_history")
    assert rides.count() == 0 and rides.schema["gross_amount"].dataType.simpleString() == "decimal(18,4)"


def test_inferred_schema_reports_every_feed_column(spark, sf_dir):
    rows = catalog.inferred_feed_schema(spark, sf_dir).collect()
    for spec in FEEDS.values():
        mine = sorted((r["position"], r["data_type"]) for r in rows if r["table_name"] == spec.feed_table)
        assert [p for p, _ in mine] == list(range(1, len(spec.columns) + 1))
        assert all(t in {"string", "timestamp", "double", "int", "bigint", "boolean", "date"} for _, t in mine)
