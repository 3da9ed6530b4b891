"""The refresh pipeline: load the three feeds, then rebuild the lookup and dashboard tables.

One run, in order:

1. deployments, then pickups (with the QR registry), then rides; each feed commits on its
   own, so a rejected file of one feed does not block the others;
2. the lookup table, rebuilt in full over the loaded state and stored range-partitioned
   and sorted by lookup key;
3. the dashboard table, rebuilt in full and stored sorted by vehicle and time.

Within a feed, all pending files (those without a commit record) are classified in one
distributed pass, their rows and duplicate-log rows are written to a folder of this attempt, and
only then are their commit records appended. A run stopped at any point resumes from the
first uncommitted file; rerunning a finished run finds nothing pending and changes nothing.
``max_files`` limits how many pending files one call commits, for incremental catch-up.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.dashboard import performance_for_bi
from ..operators.performance import vehicle_performance
from ..schemas import DEPLOYMENT, FEEDS, PICKUP, RIDE, FeedSpec
from ..sources.store import FleetStore
from ..sources.tables import read_table


@dataclass
class FeedRun:
    feed: str
    files: int
    accepted: int
    loaded_rows: int
    logged_rows: int


def pending_lines(store: FleetStore, spec: FeedSpec, feed: DataFrame,
                  max_files: int | None = None) -> DataFrame:
    """Feed lines of files without a commit record (the earliest ``max_files`` of them)."""
    done = store.commits(spec).select("src_file")
    pending = feed.join(F.broadcast(done), "src_file", "left_anti")
    if max_files is not None:
        files = pending.groupBy("src_file").agg(F.min("delivered_at").alias("_d"))
        order = Window.orderBy("_d", "src_file")
        first = files.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max_files)
        pending = pending.join(first.select("src_file"), "src_file", "left_semi")
    return pending


def ingest_feed(store: FleetStore, spec: FeedSpec, feed: DataFrame,
                max_files: int | None = None, commit: bool = True) -> FeedRun:
    """Load the pending files of one feed into the store and commit them."""
    pending = pending_lines(store, spec, feed, max_files)
    if pending.isEmpty():
        return FeedRun(spec.name, 0, 0, 0, 0)
    # Materialise the classification once, as a table below the checkpoint folder: rows,
    # log, registry and commit records are all derived from it, a recomputation after an
    # executor loss reads the same input, and later reads take only the columns they use.
    work = store.new_work_table(spec.name)
    attempt = uuid.uuid4().hex
    ingest.classify_lines(pending, store.loaded_keys(spec), spec).write.parquet(work)
    classified = store.spark.read.parquet(work)

    store.write_runs(ingest.typed_rows(classified, spec), attempt, "loaded", spec.name)
    store.write_runs(ingest.duplicate_rows(classified, spec), attempt, "duplicate", spec.name)
    if spec.name == PICKUP.name:
        added = ingest.new_qr_codes(classified, store.registry(PICKUP).select("qr_code", "vehicle_id"))
        store.write_runs(added.withColumnRenamed("registered_in", "run_id"), attempt, "qr_added")

    verdicts = ingest.batch_verdicts(classified, spec)
    totals = verdicts.agg(
        F.count(F.lit(1)).alias("files"), F.count_if("accepted").alias("accepted"),
        F.sum("loaded_rows").alias("loaded"), F.sum("logged_rows").alias("logged"),
    ).first()
    if commit:
        store.append_commits(spec, verdicts, attempt)
    store.remove_work_table(work)
    return FeedRun(spec.name, totals["files"], totals["accepted"], int(totals["loaded"] or 0),
                   int(totals["logged"] or 0))


def publish_registry(store: FleetStore) -> str:
    """Write the updated QR-code registry in full, sorted by code."""
    return store.publish(store.registry(PICKUP), "qr_codes", "qr_code")


def rebuild_lookup_table(store: FleetStore) -> str:
    """Replace the lookup table in full, arranged for reads by lookup key."""
    table = vehicle_performance(
        store.loaded_table(RIDE), store.loaded_table(DEPLOYMENT), store.loaded_table(PICKUP)
    )
    return store.publish(table, "performance", "lookup")


def rebuild_bi_table(store: FleetStore) -> str:
    """Replace the dashboard table in full, arranged for reads by vehicle and time."""
    bi = performance_for_bi(store.loaded_table(RIDE), store.loaded_table(DEPLOYMENT))
    return store.publish(bi, "performance_for_bi", "vehicle_id", "ts")


def refresh(spark: SparkSession, base_root: str, store_root: str,
            max_files: int | None = None, feeds: tuple[str, ...] = ("deployment", "pickup", "ride"),
            rebuild: tuple[str, ...] = ("performance",),
            feed_frames: dict[str, DataFrame] | None = None) -> list[FeedRun]:
    """Run the pipeline: ingest the feeds (each committed on its own), then rebuild.

    Feed lines come from ``feed_frames`` (for example delivered CSV files read with
    :func:`velofleet.sources.csv_feed.read_delivered_files`), staged in full first, or else
    from the feed tables under ``base_root``.
    """
    store = FleetStore(spark, base_root, store_root)
    runs = []
    for name in feeds:
        spec = FEEDS[name]
        if feed_frames and name in feed_frames:
            feed = store.stage(spec, feed_frames[name])
        else:
            feed = read_table(spark, base_root, spec.feed_table)
        runs.append(ingest_feed(store, spec, feed, max_files))
        if name == PICKUP.name:
            publish_registry(store)
    if "performance" in rebuild:
        rebuild_lookup_table(store)
    if "performance_for_bi" in rebuild:
        rebuild_bi_table(store)
    return runs


def replay_feed(spark: SparkSession, base_root: str, store_root: str, spec: FeedSpec = RIDE,
                suffix: str = "#2") -> DataFrame:
    """Stage every file of a feed again as new runs named ``<file><suffix>``.

    Acceptance depends only on a file's lines, and every key of an accepted file is now
    loaded, so the replay loads nothing and logs every usable line. Its log rows are
    appended to the duplicate log as committed runs; the loaded table is unchanged. Replay
    runs already committed are skipped, so rerunning the replay changes nothing.
    """
    store = FleetStore(spark, base_root, store_root)
    done = store.commits(spec).select(F.col("src_file").alias("_run"))
    feed = read_table(spark, base_root, spec.feed_table)
    pending = feed.join(
        F.broadcast(done), F.concat(feed["src_file"], F.lit(suffix)) == done["_run"], "left_anti"
    )
    if not pending.isEmpty():
        work = store.new_work_table(f"{spec.name}-replay")
        attempt = uuid.uuid4().hex
        ingest.classify_lines(pending, store.loaded_keys(spec), spec).write.parquet(work)
        classified = spark.read.parquet(work)
        assert ingest.typed_rows(classified, spec).isEmpty(), "a replay must not load rows"
        logged = ingest.duplicate_rows(classified, spec, run_suffix=suffix)
        store.write_runs(logged, attempt, "duplicate", spec.name)
        verdicts = ingest.batch_verdicts(classified, spec).withColumn(
            "src_file", F.concat(F.col("src_file"), F.lit(suffix))
        )
        store.append_commits(spec, verdicts, attempt)
        store.remove_work_table(work)
    return store.duplicates(spec).where(F.col("run_id").endswith(suffix))
