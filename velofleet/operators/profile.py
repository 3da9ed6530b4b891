"""Data profiles of the loaded tables and raw feeds.

Profiles are computed as aggregations over an unpivoted ``(group, value)`` view, so each
statistic is one distributed pass with map-side partial aggregation; nothing is collected
to the driver except the table layouts, which are metadata.

Exact quartiles (:func:`exact_quartiles`) rank only the values inside a narrow bracket found
with a quantile sketch, so no group is ever held whole by one task; quartiles of lengths,
which take few distinct values, use Spark's exact ``percentile``.
:func:`approx_describe_numeric` stops at the sketch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.measures import duration_hours, ride_distance_meters
from ..schemas import FeedSpec

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC_MEASURES = ("start_lat", "start_lng", "end_lat", "end_lng", "gross_amount", "duration_hours")
APPROX_ACCURACY = 10_000


def _unpivot(df: DataFrame, group_cols: Sequence[Column], value_cols: Mapping[str, Column],
             label: str = "measure", value: str = "value") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(k).alias(label), v.alias(value)) for k, v in value_cols.items()])
    return df.select(*group_cols, F.inline(pairs))


def column_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, Spark SQL type, row count and non-NULL count."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)],
        )
        rows = F.array(*[
            F.struct(
                F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ])
        parts.append(counts.select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows)
        ).select("table_name", "position", "column_name", "data_type", "rows", "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _numeric_summary(long: DataFrame, group: Sequence[str], quartiles: Column) -> DataFrame:
    v = F.col("value")
    return long.groupBy(*group).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        quartiles.alias("_q"),
        F.max(v).alias("max"),
    ).select(
        *group, "count", "mean", "stddev", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def ride_measures(rides: DataFrame) -> DataFrame:
    """Rides unpivoted to ``(measure, value)`` over the numeric ride measures."""
    cols = {c: F.col(c).cast("double") for c in NUMERIC_MEASURES[:5]}
    cols["duration_hours"] = duration_hours("time_ride_start", "time_ride_end")
    return _unpivot(rides, [], cols)


def exact_quartiles(
    long: DataFrame, group: Sequence[str], probs: Sequence[float] = QUARTILES,
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact interpolated quantiles per group without holding a group in one task.

    Quantile ``p`` of ``n`` sorted values sits at position ``p (n - 1)``, between the values
    of 0-based ranks ``i = floor(p (n - 1))`` and ``i + 1``. Steps, all distributed:

    1. per group: ``n`` and a mergeable quantile sketch (rank error at most ``n / accuracy``)
       giving a value bracket around each target rank, widened by a safety margin;
    2. every distinct value is counted once, so heavy ties cost one row;
    3. per (group, p): the number of values below the bracket;
    4. the distinct values inside it (at most about ``8 n / accuracy``, and the ties) are
       ranked by running sums of their counts.

    A bracket that misses its target raises an error instead of returning a wrong value.
    """
    v = F.col("value")
    margin = 4.0 / accuracy
    grid = sorted({max(0.0, p - margin) for p in probs} | {min(1.0, p + margin) for p in probs})
    known = long.where(v.isNotNull())
    stats = known.groupBy(*group).agg(
        F.count(v).alias("_n"), F.percentile_approx(v, grid, accuracy).alias("_g")
    )
    per_p = []
    for p in probs:
        lo_at, hi_at = grid.index(max(0.0, p - margin)), grid.index(min(1.0, p + margin))
        pos = F.lit(p) * (F.col("_n") - 1)
        per_p.append(F.struct(
            F.lit(p).alias("p"),
            F.floor(pos).cast("long").alias("i"),
            (pos - F.floor(pos)).alias("frac"),
            # A margin of less than two ranks tells nothing: the bracket is then left open.
            F.when(F.col("_n") * margin >= 2, F.col("_g")[lo_at]).alias("lo"),
            F.when(F.col("_n") * margin >= 2, F.col("_g")[hi_at]).alias("hi"),
        ))
    brackets = stats.select(*group, F.inline(F.array(*per_p)))
    counted = known.groupBy(*group, "value").agg(F.count(v).alias("_c"))
    # One row per group and probability: small enough to broadcast for any table size.
    tagged = counted.join(F.broadcast(brackets), list(group))
    above_lo = F.col("lo").isNull() | (v >= F.col("lo"))
    below_hi = F.col("hi").isNull() | (v <= F.col("hi"))
    keys = [*group, "p"]
    below = tagged.groupBy(*keys).agg(F.sum(F.when(above_lo, 0).otherwise(F.col("_c"))).alias("_below"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy("value"))
    ranked = (
        tagged.where(above_lo & below_hi).withColumn("_upto", upto).join(below, keys)
        .withColumn("_upto", F.col("_upto") + F.col("_below"))
    )
    result = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") > F.col("i"), v)).alias("_a"),
        F.min(F.when(F.col("_upto") > F.col("i") + 1, v)).alias("_b"),
        F.first("frac").alias("frac"),
        F.max(F.col("_below") > F.col("i")).alias("_late"),
    )
    missed = F.col("_late") | F.col("_a").isNull() | (F.col("_b").isNull() & (F.col("frac") > 0))
    checked = F.when(missed, F.raise_error(F.lit("quantile bracket missed its rank"))).otherwise(
        F.col("_a") + F.col("frac") * (F.coalesce(F.col("_b"), F.col("_a")) - F.col("_a"))
    )
    return result.select(*group, "p", checked.cast("double").alias("q"))


def exact_summary(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Moments and exact quartiles per group of ``(group..., value)`` rows."""
    v = F.col("value")
    moments = long.groupBy(*group).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    q = exact_quartiles(long, group).groupBy(*group).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
          for p, name in zip(QUARTILES, ("q25", "q50", "q75"))]
    )
    return moments.join(q, list(group), "left").select(
        *group, "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def _for_each(names: DataFrame, found: DataFrame, counts: Sequence[str]) -> DataFrame:
    """``found`` with a row for every row of ``names``; missing ``counts`` are 0."""
    return names.join(found, names.columns, "left").fillna(0, list(counts))


def _column_names(session: SparkSession, specs: Sequence[tuple[str, str]]) -> DataFrame:
    pairs = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in specs]
    return session.range(1).select(F.inline(F.array(*pairs)))


def describe_numeric(rides: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per measure."""
    measures = F.explode(F.array(*map(F.lit, NUMERIC_MEASURES))).alias("measure")
    names = rides.sparkSession.range(1).select(measures)
    return _for_each(names, exact_summary(ride_measures(rides), ["measure"]), ["count"])


def anomaly_profile(tail: DataFrame) -> DataFrame:
    """Numeric profiles of the offending and of the unpriced ride events of a timeline tail.

    Every group and measure has a row, with a count of 0 and NULL statistics if it is empty.
    """
    groups, measures = ("offending", "without_amount"), ("gross_amount", "kms", "mins")
    offends = F.col("status").isNotNull() & (F.col("status") != "deploy_end")
    member = F.array(
        F.when(offends, F.lit(groups[0])), F.when(F.col("gross_amount").isNull(), F.lit(groups[1]))
    )
    rows = tail.where(F.col("ride_id").isNotNull()).select(
        F.explode(F.array_compact(member)).alias("group_name"), *measures
    )
    long = _unpivot(rows, [F.col("group_name")], {m: F.col(m).cast("double") for m in measures})
    sizes = long.groupBy("group_name", "measure").agg(F.count(F.lit(1)).alias("rows"))
    pairs = [F.struct(F.lit(g).alias("group_name"), F.lit(m).alias("measure")) for g in groups for m in measures]
    names = tail.sparkSession.range(1).select(F.inline(F.array(*pairs)))
    found = sizes.join(exact_summary(long, ["group_name", "measure"]), ["group_name", "measure"])
    return _for_each(names, found, ["rows", "count"])


def feed_drift(loaded: DataFrame, history: DataFrame, spec: FeedSpec) -> DataFrame:
    """How far the measures of each file's loaded rows lie from those of earlier rows.

    ``loaded`` has the typed rows with their file as ``run_id``. ``shift`` is the distance of
    the means in standard deviations of the earlier rows.
    """
    if spec.name == "ride":
        measures = {
            "gross_amount": F.col("gross_amount").cast("double"),
            "duration_hours": duration_hours("time_ride_start", "time_ride_end"),
            "distance_meters": ride_distance_meters(),
        }
    else:
        measures = {"task_hours": duration_hours("time_task_created", "time_task_resolved")}
    v = F.col("value")
    files = _unpivot(loaded, [F.col("run_id").alias("src_file")], measures).groupBy("src_file", "measure").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("missing"), F.avg(v).alias("mean")
    )
    earlier = _unpivot(history, [], measures).groupBy("measure").agg(
        (F.count_if(v.isNull()) / F.count(F.lit(1))).alias("history_missing_share"),
        F.avg(v).alias("history_mean"), F.stddev_samp(v).alias("history_stddev"),
    )
    shift = F.try_divide(F.col("mean") - F.col("history_mean"), "history_stddev")
    # One row per measure: small enough to broadcast for any table size.
    return files.join(F.broadcast(earlier), "measure", "left").select(
        F.lit(spec.name).alias("feed"), "src_file", "measure", "rows", "missing", "mean",
        "history_missing_share", "history_mean", "history_stddev", shift.alias("shift"),
    )


def table_previews(deployments: DataFrame, pickups: DataFrame, tail: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` deployments and pickups by creation, and the first rows of the timeline."""

    def first(name: str, rows: DataFrame, *order: str) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order))
        return rows.orderBy(*order).limit(n).select(
            F.lit(name).alias("table_name"), position.alias("position"), "id", "vehicle_id",
            "qr_code", "event", "status", "start_ts", "end_ts",
        )

    text, instant = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def tasks(table: DataFrame, qr_code: Column) -> DataFrame:
        return table.select(
            F.col("task_id").alias("id"), "vehicle_id", qr_code.alias("qr_code"),
            text.alias("event"), text.alias("status"), F.col("time_task_created").alias("start_ts"),
            F.col("time_task_resolved").alias("end_ts"),
        )

    events = tail.select(
        F.coalesce("ride_id", "pickup_id", "deploy_id").alias("id"), "vehicle_id",
        text.alias("qr_code"), "event", "status", F.col("ts").alias("start_ts"),
        instant.alias("end_ts"), "src_file", "line_no",
    )
    return (
        first("deployment", tasks(deployments, text), "start_ts", "id")
        .unionByName(first("pickup", tasks(pickups, F.col("qr_code")), "start_ts", "id"))
        .unionByName(
            first("timeline", events, "vehicle_id", "start_ts", "event", "id", "src_file", "line_no")
        )
    )


def approx_describe_numeric(rides: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`describe_numeric`, with sketch quartiles (rank error <= count / accuracy)."""
    return _numeric_summary(
        ride_measures(rides), ["measure"],
        F.percentile_approx(F.col("value"), list(QUARTILES), accuracy),
    )


def _feed_text(feed: DataFrame, spec: FeedSpec, columns: Sequence[str]) -> DataFrame:
    """Feed values unpivoted to ``(table_name, column_name, value)``, skipping, per column,
    the lines whose key equals that column's name."""
    not_header = F.coalesce(F.col(spec.key) != F.lit(spec.key), F.lit(True))
    cols = {c: F.when(not_header, F.col(c)) for c in columns}
    long = _unpivot(feed.withColumn("_keep", not_header), [F.col("_keep")], cols,
                    label="column_name", value="value")
    return long.where(F.col("_keep")).select(
        F.lit(spec.feed_table).alias("table_name"), "column_name", "value"
    )


def describe_text(feeds: Sequence[tuple[DataFrame, FeedSpec]]) -> DataFrame:
    """Per feed column: non-NULL count, distinct count, most frequent value and its count.

    Values are counted per (column, value) first, so a very frequent value costs one partial
    row per input split; ties for the top value go to the smallest in code-point order.
    """
    parts = [_feed_text(df, spec, spec.columns) for df, spec in feeds]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    per_value = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    has = F.col("value").isNotNull()
    summary = per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").alias("distinct"),
        F.min(F.when(has, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
    )
    summary = summary.select(
        "table_name", "column_name", "count", "distinct",
        F.col("_top.v").alias("top"), F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("freq"),
    )
    names = [(spec.feed_table, c) for _, spec in feeds for c in spec.columns]
    return _for_each(_column_names(long.sparkSession, names), summary, ["count", "distinct", "freq"])


def length_profile(feeds: Sequence[tuple[DataFrame, FeedSpec]]) -> DataFrame:
    """Character-length statistics of every id and QR-code column of the feeds."""
    parts, names = [], []
    for df, spec in feeds:
        id_cols = [c for c in spec.columns if c.endswith("_id") or c == "qr_code"]
        parts.append(_feed_text(df, spec, id_cols))
        names += [(spec.feed_table, c) for c in id_cols]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    lengths = long.where(F.col("value").isNotNull()).select(
        "table_name", "column_name", F.length("value").cast("double").alias("value")
    )
    found = _numeric_summary(
        lengths, ["table_name", "column_name"], F.percentile(F.col("value"), list(QUARTILES))
    )
    return _for_each(_column_names(long.sparkSession, names), found, ["count"])


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL values per column."""
    names = df.columns
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(names)
    ])
    return counts.select(F.inline(rows))


def _sketchable(c: str, data_type: T.DataType) -> Column:
    """A value the HLL sketch accepts, equal exactly when the original values are equal."""
    col = F.col(c)
    if isinstance(data_type, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # Adding 0.0 folds -0.0 into 0.0, so equal numbers give equal text.
        return (col.cast("double") + F.lit(0.0)).cast("string")
    return col.cast("string")


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per column.

    Uses mergeable binary HLL sketches with ``2 ** lg_config_k`` buckets (relative standard
    error about ``1.04 / sqrt(2 ** lg_config_k)``, 0.8 % by default); an all-NULL column
    gives an empty sketch and an estimate of exactly 0.
    """
    fields = df.schema.fields
    sketches = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f.name, f.dataType), lg_config_k)).alias(f"_d{i}")
        for i, f in enumerate(fields)
    ])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct_values"))
        for i, f in enumerate(fields)
    ])
    return sketches.select(F.inline(rows))


def _qr_partners(pickups: DataFrame) -> DataFrame:
    pairs = pickups.select("vehicle_id", "qr_code").distinct()
    by_vehicle = pairs.select(
        F.lit("vehicle").alias("kind"), F.col("vehicle_id").alias("key_value"),
        F.col("qr_code").alias("partner"),
    )
    by_code = pairs.select(
        F.lit("code").alias("kind"), F.col("qr_code").alias("key_value"),
        F.col("vehicle_id").alias("partner"),
    )
    return by_vehicle.unionByName(by_code)


def qr_cardinality(pickups: DataFrame) -> DataFrame:
    """Whether vehicles and QR codes map one to one, checked in both directions."""
    per_key = _qr_partners(pickups).groupBy("kind", "key_value").agg(F.count(F.lit(1)).alias("n"))
    vehicle, code = F.col("kind") == "vehicle", F.col("kind") == "code"
    summary = per_key.agg(
        F.count_if(vehicle).alias("vehicles"),
        F.count_if(code).alias("codes"),
        F.count_if(vehicle & (F.col("n") > 1)).alias("vehicles_with_several_codes"),
        F.count_if(code & (F.col("n") > 1)).alias("codes_with_several_vehicles"),
    )
    return summary.withColumn(
        "one_to_one",
        (F.col("vehicles_with_several_codes") == 0) & (F.col("codes_with_several_vehicles") == 0),
    )


def qr_conflicts(pickups: DataFrame) -> DataFrame:
    """Each vehicle with several codes and each code on several vehicles, with partners."""
    grouped = _qr_partners(pickups).groupBy("kind", "key_value").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("partner")).alias("partners")
    )
    return grouped.where(F.col("n") > 1)


def preview(rides: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rides by start time (ties by ride id), numbered from 1."""
    order = [F.col("time_ride_start").asc(), F.col("ride_id").asc()]
    first = rides.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *rides.columns
    )


# DuckDB reference SQL over tables registered under their own names.

def _column_info_sql() -> str:
    parts = []
    layouts = {
        "ride_history": [
            ("ride_id", "string"), ("vehicle_id", "string"), ("time_ride_start", "timestamp"),
            ("time_ride_end", "timestamp"), ("start_lat", "double"), ("start_lng", "double"),
            ("end_lat", "double"), ("end_lng", "double"), ("gross_amount", "decimal(18,4)")],
        "deployment_history": [
            ("task_id", "string"), ("vehicle_id", "string"), ("time_task_created", "timestamp"),
            ("time_task_resolved", "timestamp")],
        "pickup_history": [
            ("task_id", "string"), ("vehicle_id", "string"), ("qr_code", "string"),
            ("time_task_created", "timestamp"), ("time_task_resolved", "timestamp")],
    }
    for table, cols in layouts.items():
        for i, (c, t) in enumerate(cols):
            parts.append(
                f"SELECT '{table}' AS table_name, {i + 1} AS position, '{c}' AS column_name, "
                f"'{t}' AS data_type, count(*) AS rows, count({c}) AS non_null FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_INFO_SQL = _column_info_sql()

_MEASURES_SQL = """
WITH m AS (
  SELECT 'start_lat' AS measure, start_lat AS value FROM ride_history
  UNION ALL SELECT 'start_lng', start_lng FROM ride_history
  UNION ALL SELECT 'end_lat', end_lat FROM ride_history
  UNION ALL SELECT 'end_lng', end_lng FROM ride_history
  UNION ALL SELECT 'gross_amount', CAST(gross_amount AS DOUBLE) FROM ride_history
  UNION ALL SELECT 'duration_hours',
         (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 3600000000.0 FROM ride_history
)
"""

DESCRIBE_NUMERIC_SQL = _MEASURES_SQL + """
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM m GROUP BY measure
"""

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM ride_history"
    for c in ("ride_id", "vehicle_id", "time_ride_start", "time_ride_end", "start_lat",
              "start_lng", "end_lat", "end_lng", "gross_amount")
)

_PAIRS = """
WITH pairs AS (SELECT DISTINCT vehicle_id, qr_code FROM pickup_history),
per AS (
  SELECT 'vehicle' AS kind, vehicle_id AS key_value, count(*) AS n,
         list_sort(list(qr_code)) AS partners FROM pairs GROUP BY vehicle_id
  UNION ALL
  SELECT 'code', qr_code, count(*), list_sort(list(vehicle_id)) FROM pairs GROUP BY qr_code
)
"""

QR_CARDINALITY_SQL = _PAIRS + """
SELECT count(CASE WHEN kind = 'vehicle' THEN 1 END) AS vehicles,
       count(CASE WHEN kind = 'code' THEN 1 END) AS codes,
       count(CASE WHEN kind = 'vehicle' AND n > 1 THEN 1 END) AS vehicles_with_several_codes,
       count(CASE WHEN kind = 'code' AND n > 1 THEN 1 END) AS codes_with_several_vehicles,
       count(CASE WHEN n > 1 THEN 1 END) = 0 AS one_to_one
FROM per
"""

QR_CONFLICTS_SQL = _PAIRS + "SELECT kind, key_value, n, partners FROM per WHERE n > 1"

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time_ride_start, ride_id) AS INTEGER) AS position, *
FROM (SELECT * FROM ride_history ORDER BY time_ride_start, ride_id LIMIT 5)
"""


def _feed_text_sql(numeric: bool) -> str:
    feeds = {
        "ride_feed": ("ride_id", ["ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
                                  "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount"]),
        "deployment_feed": ("task_id", ["task_id", "vehicle_id", "time_task_created",
                                        "time_task_resolved"]),
        "pickup_feed": ("task_id", ["task_id", "vehicle_id", "qr_code", "time_task_created",
                                    "time_task_resolved"]),
    }
    parts = []
    for table, (key, cols) in feeds.items():
        for c in cols:
            if numeric and not (c.endswith("_id") or c == "qr_code"):
                continue
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value FROM {table} "
                f"WHERE {key} IS NULL OR {key} <> '{key}'"
            )
    return "WITH t AS (" + "\nUNION ALL\n".join(parts) + ")\n"


DESCRIBE_TEXT_SQL = _feed_text_sql(False) + """
, per AS (SELECT table_name, column_name, value, count(*) AS n FROM t GROUP BY ALL)
SELECT table_name, column_name,
       coalesce(sum(CASE WHEN value IS NOT NULL THEN n END), 0)::BIGINT AS count,
       count(value) AS distinct,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top,
       coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS freq
FROM per GROUP BY table_name, column_name
"""

LENGTH_PROFILE_SQL = _feed_text_sql(True) + """
, l AS (SELECT table_name, column_name, CAST(length(value) AS DOUBLE) AS value FROM t
        WHERE value IS NOT NULL)
SELECT table_name, column_name, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY table_name, column_name
"""
