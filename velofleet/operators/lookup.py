"""Bulk answers to lookup requests: performance summaries and dashboard links.

Requests are a DataFrame, answered with joins rather than one query per request. A key is
a vehicle id when it has exactly 20 characters and a QR code when it has exactly 6; nothing
is trimmed or case-folded. The stored side is aggregated to one row per key first (with the
number of matches), so every request yields exactly one answer, and the requests for a popular
key are split over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dashboard import utc_day
from .profile import exact_quartiles
from .spread import join_per_key

VEHICLE_ID_LENGTH = 20
QR_CODE_LENGTH = 6

# Dashboard address and the filter parameter that preselects one vehicle.
REPORT_BASE_URL = "https://reports.example.invalid/fleet"
REPORT_QUERY_PREFIX = '?standalone=true&preselect_filters={"2": {"vehicle_id": "'
REPORT_QUERY_SUFFIX = '"}}'


def key_kind(lookup: str | Column = "lookup") -> Column:
    c = F.col(lookup) if isinstance(lookup, str) else lookup
    n = F.length(c)
    return (
        F.when(n == VEHICLE_ID_LENGTH, F.lit("vehicle_id"))
        .when(n == QR_CODE_LENGTH, F.lit("qr_code"))
        .otherwise(F.lit("invalid"))
    )


def classify_keys(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "lookup", key_kind().alias("key_kind"))


def lookup_performance(requests: DataFrame, lookup_table: DataFrame,
                       keep: Sequence[str] = ()) -> DataFrame:
    """One answer per ``api`` request: 200 with the response, 400, 404, or 500 on conflict.

    ``keep`` names request columns to carry into the answers.
    """
    api = requests.where(F.col("route") == "api").select(
        "request_id", "lookup", *keep, key_kind().alias("_kind")
    )
    stored = lookup_table.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("_n"), F.min("response").alias("_response")
    )
    joined = join_per_key(api, stored, "lookup", "left")
    status = (
        F.when(F.col("_kind") == "invalid", F.lit(400))
        .when(F.col("_n").isNull(), F.lit(404))
        .when(F.col("_n") == 1, F.lit(200))
        .otherwise(F.lit(500))
    )
    return joined.select(
        "request_id", "lookup", status.cast("int").alias("status"),
        F.when(status == 200, F.col("_response")).alias("response"), *keep,
    )


def report_url(vehicle_id: str | Column, base_url: str = REPORT_BASE_URL) -> Column:
    """Dashboard link that preselects one vehicle."""
    c = F.col(vehicle_id) if isinstance(vehicle_id, str) else vehicle_id
    return F.concat(F.lit(base_url + REPORT_QUERY_PREFIX), c, F.lit(REPORT_QUERY_SUFFIX))


def _registry_keys(qr_codes: DataFrame) -> DataFrame:
    """The registry keyed both ways: (key, kind, matches, vehicle)."""
    by_vehicle = qr_codes.groupBy(F.col("vehicle_id").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("vehicle_id").alias("_vehicle")
    ).withColumn("_kind", F.lit("vehicle_id"))
    by_code = qr_codes.groupBy(F.col("qr_code").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("vehicle_id").alias("_vehicle")
    ).withColumn("_kind", F.lit("qr_code"))
    return by_vehicle.unionByName(by_code)


def resolve_vehicles(
    requests: DataFrame, qr_codes: DataFrame, base_url: str = REPORT_BASE_URL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One answer per ``report`` request: 308 with vehicle and link, 400, 404 or 500.

    ``keep`` names request columns to carry into the answers.
    """
    report = requests.where(F.col("route") == "report").select(
        "request_id", "lookup", *keep, key_kind().alias("_kind")
    )
    keys = _registry_keys(qr_codes).withColumnRenamed("_key", "lookup")
    joined = join_per_key(report, keys, ["lookup", "_kind"], "left")
    status = (
        F.when(F.col("_kind") == "invalid", F.lit(400))
        .when(F.col("_n").isNull(), F.lit(404))
        .when(F.col("_n") == 1, F.lit(308))
        .otherwise(F.lit(500))
    )
    vehicle = F.when(status == 308, F.col("_vehicle"))
    return joined.select(
        "request_id", "lookup", status.cast("int").alias("status"),
        vehicle.alias("vehicle_id"), report_url(vehicle, base_url).alias("report_url"), *keep,
    )


def lookup_status_counts(api_answers: DataFrame, report_answers: DataFrame) -> DataFrame:
    """Requests and distinct keys per route, UTC day and status.

    Both answer sets must carry ``route`` and ``requested_at`` (pass ``keep`` to the answer
    functions), so counting needs no join back to the requests.
    """
    cols = ["route", "lookup", "requested_at", "status"]
    answered = api_answers.select(*cols).unionByName(report_answers.select(*cols))
    return answered.groupBy("route", utc_day("requested_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("lookup").alias("distinct_keys")
    )


def answer_latencies(answers: DataFrame, served: DataFrame) -> DataFrame:
    """``route``, ``status`` and latency in milliseconds (``value``) of every answered request.

    Requests without a row in ``served`` were never finished and have a NULL latency.
    """
    micros = F.unix_micros("served_at") - F.unix_micros("requested_at")
    return answers.join(served.select("request_id", "served_at"), "request_id", "left").select(
        "route", "status", (micros / F.lit(1000.0)).alias("value")
    )


def lookup_latency(latencies: DataFrame) -> DataFrame:
    """Typical and slowest response times per route and status, with exact percentiles.

    ``latencies`` comes from :func:`answer_latencies` and is read several times; pass a stored
    table.
    """
    group = ["route", "status"]
    names = {0.5: "median_ms", 0.95: "p95_ms", 0.99: "p99_ms"}
    totals = latencies.groupBy(*group).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("value").isNull()).alias("unserved"),
        F.avg("value").alias("mean_ms"), F.min("value").alias("min_ms"), F.max("value").alias("max_ms"),
    )
    percentiles = exact_quartiles(latencies, group, tuple(names)).groupBy(*group).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in names.items()]
    )
    return totals.join(percentiles, group, "left").select(
        *group, "requests", "unserved", "mean_ms", "min_ms", *names.values(), "max_ms"
    )


def latency_over_time(requests: DataFrame) -> DataFrame:
    """Response times of every load test by the minute in which requests were sent.

    Minutes count from a test's first request. Unanswered requests have no latency. ``requests``
    is read several times.
    """
    begin = requests.groupBy("test_id").agg(F.min("sent_at").alias("_begin"))
    since = F.unix_micros("sent_at") - F.unix_micros("_begin")
    latency = (F.unix_micros("answered_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    timed = join_per_key(requests, begin, "test_id").select(
        "test_id", F.floor(since / F.lit(60_000_000)).alias("minute"), latency.alias("value")
    )
    group = ["test_id", "minute"]
    totals = timed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("value").isNull()).alias("unanswered"),
        F.avg("value").alias("mean_ms"), F.max("value").alias("max_ms"),
    )
    percentiles = exact_quartiles(timed, group, (0.5, 0.95)).groupBy(*group).agg(
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median_ms"),
        F.max(F.when(F.col("p") == 0.95, F.col("q"))).alias("p95_ms"),
    )
    start = F.timestamp_micros(F.unix_micros("_begin") + F.col("minute") * 60_000_000)
    return totals.join(begin, "test_id").join(percentiles, group, "left").select(
        *group, start.alias("minute_start"), "requests", "unanswered", "mean_ms", "median_ms",
        "p95_ms", "max_ms",
    )


def report_summaries(report_answers: DataFrame, bi: DataFrame) -> DataFrame:
    """Headline usage of the vehicle behind each resolved dashboard request."""
    is_ride = F.col("event_type") == "ride"
    usage = bi.groupBy("vehicle_id").agg(
        F.count_if(is_ride).alias("rides"),
        F.count_distinct(F.when(is_ride, F.col("last_deployment_id"))).alias("cycles"),
        F.sum(F.when(is_ride, F.col("gross_amount"))).alias("revenue"),
        F.max("ts").alias("last_event_ts"),
    )
    resolved = report_answers.where(F.col("status") == 308).select("request_id", "vehicle_id")
    return resolved.join(usage, "vehicle_id", "left").select(
        "request_id", "vehicle_id",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        F.coalesce("cycles", F.lit(0)).cast("long").alias("cycles"),
        "revenue", "last_event_ts",
    )


# DuckDB reference SQL over tables registered under their own names.

_KIND_SQL = (
    "CASE WHEN length(lookup) = 20 THEN 'vehicle_id' WHEN length(lookup) = 6 THEN 'qr_code' "
    "ELSE 'invalid' END"
)

CLASSIFY_KEYS_SQL = f"SELECT request_id, lookup, {_KIND_SQL} AS key_kind FROM lookup_requests"


def _lookup_performance_sql() -> str:
    from .performance import VEHICLE_PERFORMANCE_SQL

    return f"""
WITH lt AS ({VEHICLE_PERFORMANCE_SQL}),
stored AS (SELECT lookup, count(*) AS n, min(response) AS response FROM lt GROUP BY lookup),
api AS (
  SELECT r.request_id, r.lookup, {_KIND_SQL.replace('lookup', 'r.lookup')} AS kind, s.n, s.response
  FROM lookup_requests r LEFT JOIN stored s ON r.lookup = s.lookup WHERE r.route = 'api'
), answered AS (
  SELECT request_id, lookup,
         CAST(CASE WHEN kind = 'invalid' THEN 400 WHEN n IS NULL THEN 404 WHEN n = 1 THEN 200
                   ELSE 500 END AS INTEGER) AS status, response
  FROM api
)
"""


LOOKUP_PERFORMANCE_SQL = _lookup_performance_sql() + """
SELECT request_id, lookup, status, CASE WHEN status = 200 THEN response END AS response
FROM answered
"""

_RESOLVE_CTE = f"""
WITH keys AS (
  SELECT vehicle_id AS k, 'vehicle_id' AS kind, count(*) AS n, min(vehicle_id) AS v
  FROM qr_codes GROUP BY vehicle_id
  UNION ALL
  SELECT qr_code, 'qr_code', count(*), min(vehicle_id) FROM qr_codes GROUP BY qr_code
), rep AS (
  SELECT r.request_id, r.lookup, r.requested_at, {_KIND_SQL.replace('lookup', 'r.lookup')} AS kind
  FROM lookup_requests r WHERE r.route = 'report'
), resolved AS (
  SELECT rep.request_id, rep.lookup, rep.requested_at,
         CAST(CASE WHEN rep.kind = 'invalid' THEN 400 WHEN keys.n IS NULL THEN 404
                   WHEN keys.n = 1 THEN 308 ELSE 500 END AS INTEGER) AS status, keys.v
  FROM rep LEFT JOIN keys ON rep.lookup = keys.k AND rep.kind = keys.kind
)
"""

RESOLVE_VEHICLES_SQL = _RESOLVE_CTE + """
SELECT request_id, lookup, status,
       CASE WHEN status = 308 THEN v END AS vehicle_id,
       CASE WHEN status = 308 THEN
         'https://reports.example.invalid/fleet?standalone=true&preselect_filters={"2": {"vehicle_id": "'
         || v || '"}}' END AS report_url
FROM resolved
"""


def _status_counts_sql() -> str:
    api = _lookup_performance_sql()
    return api + """
, all_answers AS (
  SELECT a.request_id, r.route, r.lookup, r.requested_at, a.status
  FROM answered a JOIN lookup_requests r USING (request_id)
  UNION ALL
  SELECT request_id, 'report', lookup, requested_at, status FROM (""" + _RESOLVE_CTE + """
    SELECT * FROM resolved)
)
SELECT route, CAST(timezone('UTC', requested_at) AS DATE) AS day, status,
       count(*) AS requests, count(DISTINCT lookup) AS distinct_keys
FROM all_answers GROUP BY 1, 2, 3
"""


LOOKUP_STATUS_COUNTS_SQL = _status_counts_sql()


def _report_summaries_sql() -> str:
    from .dashboard import _bi_cte

    bi = _bi_cte().strip()
    assert bi.startswith("WITH ")
    return _RESOLVE_CTE + ", " + bi[len("WITH "):] + """
, usage AS (
  SELECT vehicle_id,
         count(CASE WHEN event_type = 'ride' THEN 1 END) AS rides,
         count(DISTINCT CASE WHEN event_type = 'ride' THEN last_deployment_id END) AS cycles,
         sum(CASE WHEN event_type = 'ride' THEN gross_amount END) AS revenue,
         max(ts) AS last_event_ts
  FROM bi GROUP BY vehicle_id
)
SELECT r.request_id, r.v AS vehicle_id, coalesce(u.rides, 0) AS rides,
       coalesce(u.cycles, 0) AS cycles, u.revenue, u.last_event_ts
FROM resolved r LEFT JOIN usage u ON u.vehicle_id = r.v
WHERE r.status = 308
"""


REPORT_SUMMARIES_SQL = _report_summaries_sql()
