"""Order-aware loading of delivered feed files.

Files are loaded in order of delivery time, then file name. One invalid line rejects its
whole file. In an accepted file a line whose key is already loaded (in the loaded table or
from an earlier accepted file) loads nothing and is logged as a duplicate; of lines sharing a
new key, the one with the lowest line number loads and the rest are in-file repeats.

Instead of looping over files, every pending file is classified in one distributed pass:
files are numbered in load order, and the first occurrence of each key is the minimum of
(file number, line number) over accepted lines, a partial aggregation on the key. The
result equals loading the files one at a time.

Line outcomes (column ``outcome``):

* ``header`` / ``null_key``: dropped silently;
* ``invalid``: breaks a rule, its file is rejected;
* ``rejected``: a valid line of a rejected file;
* ``loaded``: becomes a row of the loaded table;
* ``logged``: its key was loaded before its file, so it goes to the duplicate log;
* ``repeated``: a later line of the same file repeating a key first loaded from that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import ride_distance_meters
from ..functions.parsing import parse_number, parse_time, zero_to_null
from ..schemas import AMOUNT_TYPE, FeedSpec
from .validation import mark_lines

COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


def file_verdicts(marked: DataFrame) -> DataFrame:
    """Per file: delivery time, line counts by kind and whether the file is accepted."""
    return marked.groupBy("src_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_header")).alias("header_lines"),
        F.count_if(F.col("is_null_key")).alias("null_key_lines"),
        F.count_if(F.col("rule").isNotNull()).alias("invalid_lines"),
    ).withColumn("accepted", F.col("invalid_lines") == 0)


def classify_lines(lines: DataFrame, loaded_keys: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every feed line with its file's verdict and its ``outcome``.

    ``loaded_keys`` holds the keys loaded before these files (one column named like the key).
    Only key columns of the loaded table are read.
    """
    return classify_marked(mark_lines(lines, spec), loaded_keys, spec)


def classify_marked(marked: DataFrame, loaded_keys: DataFrame, spec: FeedSpec) -> DataFrame:
    """As :func:`classify_lines`, from validated lines, which are read several times."""
    key = spec.key
    verdicts = file_verdicts(marked).select(
        "src_file", F.col("delivered_at").alias("file_delivered_at"), "accepted"
    )
    # A file has one verdict but thousands of lines, so the lines stay where they are.
    m = marked.join(F.broadcast(verdicts), "src_file")
    usable = ~F.col("is_header") & ~F.col("is_null_key")

    # Lines that take part in key resolution: non-header, non-NULL keys of accepted files.
    # The first occurrence of each key in load order is the minimum of a struct, which is
    # found with map-side partial results.
    cand = m.where(F.col("accepted") & usable).withColumn(
        "_pos", F.struct("file_delivered_at", "src_file", "line_no")
    )
    first = cand.groupBy(key).agg(F.min("_pos").alias("_first"))
    known = loaded_keys.select(key).distinct().withColumn("in_loaded", F.lit(True))
    resolved = cand.join(first, key).join(known, key, "left")
    same_file = F.col("_first.src_file") == F.col("src_file")
    resolved = resolved.withColumn(
        "outcome",
        F.when(F.col("in_loaded"), F.lit("logged"))
        .when(
            same_file,
            F.when(F.col("_first") == F.col("_pos"), F.lit("loaded")).otherwise(F.lit("repeated")),
        )
        .otherwise(F.lit("logged")),
    ).drop("_first", "_pos", "in_loaded")

    others = m.where(~(F.col("accepted") & usable)).withColumn(
        "outcome",
        F.when(F.col("is_header"), F.lit("header"))
        .when(F.col("is_null_key"), F.lit("null_key"))
        .when(F.col("rule").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("rejected")),
    )
    return resolved.unionByName(others)


def typed_columns(spec: FeedSpec) -> list[Column]:
    """A feed line's values as the loaded table holds them.

    Times become UTC instants, amounts exact decimals, and a coordinate of 0 becomes NULL.
    """
    cols = []
    for field in spec.typed.fields:
        c = field.name
        if c in spec.time_columns:
            cols.append(parse_time(c).alias(c))
        elif c in COORDINATES:
            cols.append(zero_to_null(parse_number(c, "double")).alias(c))
        elif c == "gross_amount":
            cols.append(parse_number(c, AMOUNT_TYPE).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def typed_rows(classified: DataFrame, spec: FeedSpec, run_suffix: str = "") -> DataFrame:
    """Loaded lines cast to the loaded table's types, with ``run_id`` = file name.

    Rides get their great-circle distance.
    """
    loaded = classified.where(F.col("outcome") == "loaded")
    typed = loaded.select(*typed_columns(spec), F.concat(F.col("src_file"), F.lit(run_suffix)).alias("run_id"))
    if spec.name == "ride":
        typed = typed.select(
            *[f.name for f in spec.typed.fields],
            ride_distance_meters().alias("distance_meters"),
            "run_id",
        )
    return typed


def duplicate_rows(classified: DataFrame, spec: FeedSpec, run_suffix: str = "") -> DataFrame:
    """Duplicate-log rows: one per logged line."""
    return classified.where(F.col("outcome") == "logged").select(
        F.col(spec.key).alias("id"),
        F.lit(spec.name).alias("table_name"),
        F.concat(F.col("src_file"), F.lit(run_suffix)).alias("run_id"),
        F.col("line_no").cast("long").alias("line_no"),
    )


def batch_verdicts(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per delivered file: counts of every line kind and of loaded and logged rows."""
    outcome = F.col("outcome")
    return classified.groupBy("src_file").agg(
        F.min("file_delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == "header").alias("header_lines"),
        F.count_if(outcome == "null_key").alias("null_key_lines"),
        F.count_if(outcome == "invalid").alias("invalid_lines"),
        F.count_if(outcome == "loaded").alias("loaded_rows"),
        F.count_if(outcome == "logged").alias("logged_rows"),
        F.count_if(outcome == "repeated").alias("repeated_in_file"),
    ).select(
        F.lit(spec.name).alias("feed"), "src_file", "delivered_at", "lines", "header_lines",
        "null_key_lines", "invalid_lines", (F.col("invalid_lines") == 0).alias("accepted"),
        "loaded_rows", "logged_rows", "repeated_in_file",
    )


def feed_quality_summary(verdicts: DataFrame) -> DataFrame:
    """Per feed totals over :func:`batch_verdicts` rows."""
    sums = [
        F.sum(c).cast("long").alias(c)
        for c in ("lines", "header_lines", "null_key_lines", "invalid_lines", "loaded_rows",
                  "logged_rows")
    ]
    return verdicts.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").alias("accepted_files"),
        *sums,
        F.sum(F.when(F.col("accepted"), F.col("repeated_in_file")).otherwise(0))
        .cast("long").alias("repeated_in_file"),
    )


def first_code_lines(classified_pickups: DataFrame, registry: DataFrame) -> DataFrame:
    """The line that gives each code missing from ``registry`` its vehicle.

    That is the code's lowest line in the earliest accepted file containing it; every usable
    line counts, also when its task was already loaded or repeated.
    """
    usable = classified_pickups.where(F.col("outcome").isin("loaded", "logged", "repeated"))
    firsts = usable.groupBy("qr_code").agg(
        F.min(F.struct("file_delivered_at", "src_file", "line_no", "vehicle_id")).alias("f")
    )
    return firsts.join(registry.select("qr_code"), "qr_code", "left_anti").select("qr_code", "f.*")


def new_qr_codes(classified_pickups: DataFrame, registry: DataFrame) -> DataFrame:
    """Codes first seen in accepted pickup files, each with its first vehicle and that file."""
    return first_code_lines(classified_pickups, registry).select(
        "qr_code", "vehicle_id", F.col("src_file").alias("registered_in")
    )


def updated_registry(registry: DataFrame, classified_pickups: DataFrame) -> DataFrame:
    """Existing codes unchanged (``registered_in`` NULL) plus the newly seen codes."""
    existing = registry.select(
        "qr_code", "vehicle_id", F.lit(None).cast("string").alias("registered_in")
    )
    return existing.unionByName(new_qr_codes(classified_pickups, registry))


def rows_to_redeliver(classified: DataFrame, history_keys: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keys that rejected files contain and that no load brought in, with their last such file.

    ``lines`` counts the lines with the key in rejected files, ``invalid_lines`` those that
    break a rule themselves; the others only had bad company.
    """
    key = spec.key
    loaded = classified.where("outcome = 'loaded'").select(key).unionByName(history_keys.select(key))
    rejected = classified.where(F.col("outcome").isin("invalid", "rejected") & F.col(key).isNotNull())
    last = F.max(F.struct("file_delivered_at", "src_file")).alias("last")
    missing = rejected.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid_lines"), last,
    ).join(loaded, key, "left_anti")
    return missing.select(
        F.lit(spec.name).alias("feed"), F.col(key).alias("id"), "lines", "invalid_lines",
        "last.src_file", F.col("last.file_delivered_at").alias("delivered_at"),
    )
