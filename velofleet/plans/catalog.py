"""Job entry points: each takes ``(spark, root)`` and returns the job's DataFrame.

``root`` is a folder holding the fleet tables as ``<table>.parquet`` datasets. These thin
functions bind the transformations in :mod:`velofleet.operators` to stored tables, so a
scheduler, a notebook or the command line can run any job by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    cycles, dashboard, ingest, lineage, lookup, map_tiles, profile, serving, timeline, validation,
)
from ..operators import rides as rides_ops
from ..operators import performance as perf
from ..schemas import DEPLOYMENT, PICKUP, RIDE, FeedSpec
from ..session import new_work_dir
from ..sources import csv_feed
from ..sources.store import FleetStore
from ..sources.tables import FleetTables, read_table, stored, table_path
from . import bi_update
from . import refresh as refresh_plan


def _tables(spark: SparkSession, root: str) -> FleetTables:
    return FleetTables(spark, root)


# Last-cycle analysis and the lookup table.

def service_bounds(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return perf.service_bounds(t.deployment_history, t.pickup_history)


def last_cycle_rides(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return perf.last_cycle_rides(t.ride_history, t.deployment_history, t.pickup_history)


def top_rides(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return perf.top_rides(t.ride_history, t.deployment_history, t.pickup_history)


def recent_deployments(spark: SparkSession, root: str) -> DataFrame:
    return perf.recent_deployments(_tables(spark, root).deployment_history)


def performance_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return perf.performance_feed(t.ride_history, t.deployment_history, t.pickup_history)


def qr_aliases(spark: SparkSession, root: str) -> DataFrame:
    return perf.qr_aliases(_tables(spark, root).pickup_history)


def vehicle_performance(spark: SparkSession, root: str) -> DataFrame:
    """The lookup table, stored in full and arranged for reads by key, then read back."""
    store = FleetStore(spark, root, new_work_dir(spark, "lookup"))
    return spark.read.parquet(refresh_plan.rebuild_lookup_table(store))


# Feed loading: validation, deduplication, duplicate log and QR registry.

def _classified(t: FleetTables, spec: FeedSpec) -> DataFrame:
    """Classified feed lines; each line is read from the feed and validated once."""
    loaded = t.spark.read.parquet(table_path(t.root, spec.history_table)).select(spec.key)
    feed = t.spark.read.parquet(table_path(t.root, spec.feed_table))
    marked = stored(validation.mark_lines(feed, spec), f"{spec.name}-lines")
    return ingest.classify_marked(marked, loaded, spec)


def _ingest(spark: SparkSession, root: str, spec: FeedSpec) -> FleetStore:
    """Load one feed into a new store: rows, duplicate log and commit records."""
    store = FleetStore(spark, root, new_work_dir(spark, f"{spec.name}-load"))
    refresh_plan.ingest_feed(store, spec, read_table(spark, root, spec.feed_table))
    return store


def ingest_rides(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, RIDE).new_rows(RIDE)


def ingest_deployments(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, DEPLOYMENT).new_rows(DEPLOYMENT)


def ingest_pickups(spark: SparkSession, root: str) -> DataFrame:
    store = _ingest(spark, root, PICKUP)
    refresh_plan.publish_registry(store)
    return store.new_rows(PICKUP)


def feed_violations(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        validation.feed_violations(read_table(spark, root, spec.feed_table), spec)
        for spec in (RIDE, DEPLOYMENT, PICKUP)
    ]
    return reduce(DataFrame.unionByName, parts)


def _verdicts_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    parts = [ingest.batch_verdicts(_classified(t, spec), spec) for spec in (RIDE, DEPLOYMENT, PICKUP)]
    return reduce(DataFrame.unionByName, parts)


def batch_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts_with_repeats(spark, root).drop("repeated_in_file")


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.feed_quality_summary(_verdicts_with_repeats(spark, root))


def duplicate_log(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    parts = [ingest.duplicate_rows(_classified(t, spec), spec) for spec in (RIDE, DEPLOYMENT, PICKUP)]
    return reduce(DataFrame.unionByName, parts)


def _history(t: FleetTables, spec: FeedSpec) -> DataFrame:
    return read_table(t.spark, t.root, spec.history_table)


def loaded_row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The delivered file and line behind every loaded row and registered QR code."""
    t = _tables(spark, root)
    pickups = _classified(t, PICKUP)
    parts = [
        lineage.row_lineage(t.ride_history, _classified(t, RIDE), RIDE),
        lineage.row_lineage(t.deployment_history, _classified(t, DEPLOYMENT), DEPLOYMENT),
        lineage.row_lineage(t.pickup_history, pickups, PICKUP),
        lineage.code_lineage(t.qr_codes, pickups),
    ]
    return reduce(DataFrame.unionByName, parts)


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Values that a re-delivered line would have changed in the row already loaded."""
    t = _tables(spark, root)
    parts = [
        lineage.redelivery_changes(_history(t, spec), _classified(t, spec), spec)
        for spec in (RIDE, DEPLOYMENT, PICKUP)
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Means and gaps of every loaded file's measures beside those of the earlier rows."""
    t = _tables(spark, root)
    parts = [
        profile.feed_drift(ingest.typed_rows(_classified(t, spec), spec), _history(t, spec), spec)
        for spec in (RIDE, DEPLOYMENT, PICKUP)
    ]
    return reduce(DataFrame.unionByName, parts)


def rows_to_redeliver(spark: SparkSession, root: str) -> DataFrame:
    """Rides and tasks that are missing because every file that held them was rejected."""
    t = _tables(spark, root)
    parts = [
        ingest.rows_to_redeliver(_classified(t, spec), _history(t, spec), spec)
        for spec in (RIDE, DEPLOYMENT, PICKUP)
    ]
    return reduce(DataFrame.unionByName, parts)


def qr_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry after the pickup feed was loaded, written in full and read back."""
    return spark.read.parquet(refresh_plan.publish_registry(_ingest(spark, root, PICKUP)))


def replay_ride_feed(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate-log rows of staging the whole ride feed again after it was loaded."""
    return refresh_plan.replay_feed(spark, root, _ingest(spark, root, RIDE).root)


# Dashboard tables.

# Default dashboard window: one week of March 2021, half-open, in UTC.
BI_WINDOW_START = "2021-03-15T00:00:00Z"
BI_WINDOW_END = "2021-03-22T00:00:00Z"


def _bi(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dashboard.performance_for_bi(t.ride_history, t.deployment_history)


def performance_for_bi(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.register_bi_view(_bi(spark, root))


def filter_bi(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dashboard.bi_window(t.ride_history, t.deployment_history, BI_WINDOW_START, BI_WINDOW_END)


def bi_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole dashboard table, written as files in presentation order."""
    return dashboard.bi_export(stored(_bi(spark, root), "bi"), new_work_dir(spark, "bi-export"))


def best_and_worst_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows of every vehicle's most and least profitable deployment cycle."""
    chosen = stored(cycles.best_and_worst(cycle_profitability(spark, root)), "chosen-cycles")
    return dashboard.cycle_rows(_bi(spark, root), chosen)


def ride_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    return map_tiles.ride_map_tiles(_tables(spark, root).ride_history)


def cycle_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dashboard.cycle_numbers(t.ride_history, t.deployment_history)


def vehicle_usage(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.vehicle_usage(_bi(spark, root))


def cycle_usage(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.cycle_usage(_bi(spark, root))


def usage_history(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.usage_history(_bi(spark, root))


def usage_by_period(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.usage_by_period(dashboard.daily_usage(_tables(spark, root).ride_history))


def ride_segments(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.ride_segments(_bi(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.data_quality_report(_bi(spark, root))


def cycle_performance_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cycles.cycle_performance_history(t.ride_history, t.deployment_history, t.pickup_history)


def cycle_profitability(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    spans = stored(cycles.cycle_spans(t.deployment_history, t.pickup_history), "cycle-spans")
    return cycles.cycle_profitability(t.ride_history, spans)


def vehicle_reports(spark: SparkSession, root: str) -> DataFrame:
    """The whole history of every vehicle that a report request opens, newest rows first."""
    t = _tables(spark, root)
    opened = lookup.resolve_vehicles(t.lookup_requests, t.qr_codes).where("status = 308")
    vehicles = stored(opened.select("vehicle_id").distinct(), "report-vehicles")
    rides, deployments = (
        table.join(vehicles, "vehicle_id", "left_semi") for table in (t.ride_history, t.deployment_history)
    )
    bi = stored(dashboard.performance_for_bi(rides, deployments), "report-rows")
    return dashboard.vehicle_reports(bi)


# Bulk lookups.

def classify_keys(spark: SparkSession, root: str) -> DataFrame:
    return lookup.classify_keys(_tables(spark, root).lookup_requests)


def lookup_performance(
    spark: SparkSession, root: str, published: str | None = None
) -> DataFrame:
    """Answers from the lookup table stored at ``published``, or from one published for this call."""
    table = spark.read.parquet(published) if published else vehicle_performance(spark, root)
    return lookup.lookup_performance(_tables(spark, root).lookup_requests, table)


def answers_as_served(spark: SparkSession, root: str) -> DataFrame:
    """What the service answered to every request from the table of the midnight before it."""
    t = _tables(spark, root)
    rows = []
    for spec in (RIDE, DEPLOYMENT, PICKUP):
        lines = _classified(t, spec).where("outcome = 'loaded'")
        loaded = lines.select(*ingest.typed_columns(spec), "file_delivered_at")
        rows.append(serving.with_refresh(_history(t, spec).select(*spec.typed.fieldNames()), loaded))
    entries = stored(serving.published_entries(*rows), "published-entries")
    return serving.answers_as_served(t.lookup_requests, entries)


def resolve_vehicles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return lookup.resolve_vehicles(t.lookup_requests, t.qr_codes)


def _timed_answers(t: FleetTables) -> tuple[DataFrame, DataFrame]:
    """Answers to the requests of both routes, with their route and time."""
    requests, keep = t.lookup_requests, ("route", "requested_at")
    return (
        lookup.lookup_performance(requests, vehicle_performance(t.spark, t.root), keep=keep),
        lookup.resolve_vehicles(requests, t.qr_codes, keep=keep),
    )


def lookup_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_status_counts(*_timed_answers(_tables(spark, root)))


def latency_over_time(spark: SparkSession, root: str) -> DataFrame:
    return lookup.latency_over_time(_tables(spark, root).load_test_requests)


def lookup_latency(spark: SparkSession, root: str) -> DataFrame:
    """Response times of the lookup service per route and answer status."""
    t = _tables(spark, root)
    columns = ("request_id", "route", "status", "requested_at")
    api, report = (answers.select(*columns) for answers in _timed_answers(t))
    latencies = lookup.answer_latencies(api.unionByName(report), t.served_requests)
    return lookup.lookup_latency(stored(latencies, "latencies"))


def report_summaries(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    answers = lookup.resolve_vehicles(t.lookup_requests, t.qr_codes)
    return lookup.report_summaries(answers, _bi(spark, root))


# Event timeline and quality checks on the raw feeds.

def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = _tables(spark, root)
    return t.ride_feed, t.deployment_feed, t.pickup_feed


def status_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.status_timeline(*_feeds(spark, root))


def timeline_tail(spark: SparkSession, root: str) -> DataFrame:
    return timeline.timeline_tail(*_feeds(spark, root))


def ride_kms_and_mins(spark: SparkSession, root: str) -> DataFrame:
    return timeline.ride_kms_and_mins(_tables(spark, root).ride_feed)


def offending_rides(spark: SparkSession, root: str) -> DataFrame:
    return timeline.offending_rides(timeline_tail(spark, root))


def anomaly_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.anomaly_profile(stored(timeline_tail(spark, root), "tail"))


def offender_counts(spark: SparkSession, root: str) -> DataFrame:
    return timeline.offender_counts(offending_rides(spark, root))


def last_cycle_offenders(spark: SparkSession, root: str) -> DataFrame:
    return timeline.last_cycle_offenders(offending_rides(spark, root))


def rides_without_amount(spark: SparkSession, root: str) -> DataFrame:
    return timeline.rides_without_amount(timeline_tail(spark, root))


def missing_amount_overlap(spark: SparkSession, root: str) -> DataFrame:
    return timeline.missing_amount_overlap(timeline_tail(spark, root))


def pricing_points(spark: SparkSession, root: str) -> DataFrame:
    return timeline.pricing_points(timeline_tail(spark, root))


def rides_ending_after_pickup(spark: SparkSession, root: str) -> DataFrame:
    return timeline.rides_ending_after_pickup(status_timeline(spark, root))


# Per-ride measures, coverage and pricing.

def ride_distance(spark: SparkSession, root: str) -> DataFrame:
    return rides_ops.ride_distance(_tables(spark, root).ride_history)


def ride_duration(spark: SparkSession, root: str) -> DataFrame:
    return rides_ops.ride_duration(_tables(spark, root).ride_history)


def service_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return rides_ops.service_coverage(t.ride_history, t.deployment_history, t.pickup_history)


def pricing_model(spark: SparkSession, root: str) -> DataFrame:
    return rides_ops.pricing_model(_tables(spark, root).ride_history)


# Profiles.

def column_info(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return profile.column_info({
        "ride_history": t.ride_history,
        "deployment_history": t.deployment_history,
        "pickup_history": t.pickup_history,
    })


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(_tables(spark, root).ride_history)


def approx_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_describe_numeric(_tables(spark, root).ride_history)


def _feed_specs(spark: SparkSession, root: str) -> list[tuple[DataFrame, FeedSpec]]:
    return [(read_table(spark, root, s.feed_table), s) for s in (RIDE, DEPLOYMENT, PICKUP)]


def describe_text(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_text(_feed_specs(spark, root))


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.length_profile(_feed_specs(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_counts(_tables(spark, root).ride_history)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_counts(_tables(spark, root).ride_history)


def qr_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.qr_cardinality(_tables(spark, root).pickup_history)


def qr_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profile.qr_conflicts(_tables(spark, root).pickup_history)


def preview(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview(_tables(spark, root).ride_history)


def table_previews(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return profile.table_previews(t.deployment_history, t.pickup_history, timeline_tail(spark, root))


# Jobs that write tables: CSV export, the refresh pipeline and the dashboard table. Each
# call writes below a fresh folder of the scratch root and returns what it wrote.

def feed_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "ride-csv")
    csv_feed.write_feed_files(read_table(spark, root, RIDE.feed_table), RIDE, out)
    return csv_feed.read_feed_files(spark, out, RIDE)


def inferred_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for spec in (RIDE, DEPLOYMENT, PICKUP):
        out = new_work_dir(spark, f"{spec.name}-csv")
        csv_feed.write_feed_files(read_table(spark, root, spec.feed_table), spec, out)
        inferred = csv_feed.read_inferred(spark, f"{out}/files").drop("src_file")
        parts.append(csv_feed.schema_rows(spark, inferred, spec.feed_table))
    return reduce(DataFrame.unionByName, parts)


def refresh_fleet(spark: SparkSession, root: str) -> DataFrame:
    store_root = new_work_dir(spark, "refresh")
    refresh_plan.refresh(spark, root, store_root)
    return spark.read.parquet(f"{store_root}/performance")


def bi_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    store_root = new_work_dir(spark, "bi-refresh")
    refresh_plan.refresh(
        spark, root, store_root, feeds=("deployment", "ride"), rebuild=("performance_for_bi",)
    )
    return spark.read.parquet(f"{store_root}/performance_for_bi")


def bi_table_update(spark: SparkSession, root: str) -> DataFrame:
    """Load the ride and deployment feeds and report what they change in the dashboard table."""
    store = FleetStore(spark, root, new_work_dir(spark, "bi-update"))
    refresh_plan.refresh(spark, root, store.root, feeds=("deployment", "ride"), rebuild=())
    return bi_update.update_bi_table(store)
