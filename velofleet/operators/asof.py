"""Running "latest marked row" and "count so far" per group, tolerant of hot groups.

A plain ``Window.partitionBy(group).orderBy(ts)`` sends every row of a group to one task, so
a vehicle carrying a large share of all rides would serialise the job. Here the ordered
scan is split by time bucket:

1. per (group, bucket): the latest marked row, or the number of marked rows, as a partial
   aggregation (map-side combined, so a hot group costs one partial row per input split);
2. per (group, bucket): the carry-in from all earlier buckets, a window over the small
   per-bucket table (at most one row per bucket that holds rows);
3. per row: a window over (group, bucket) only, combined with the carry-in.

Every task then holds at most one bucket of one group. The bucket width trades the size of
the carry table against the size of one window partition; an hour keeps both small for a
fleet whose busiest vehicle has tens of thousands of events per hour, and the session
setting ``velofleet.asof.bucketSeconds`` narrows it for busier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
# Session setting that overrides the bucket width, e.g. 60 when one vehicle has millions of
# events per hour.
BUCKET_SECONDS_CONF = "velofleet.asof.bucketSeconds"


def bucket_width(df: DataFrame, bucket_seconds: int | None) -> int:
    """The bucket width to use: explicit, else the session setting, else one hour."""
    if bucket_seconds:
        return int(bucket_seconds)
    return int(df.sparkSession.conf.get(BUCKET_SECONDS_CONF, str(DEFAULT_BUCKET_SECONDS)))


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _attach_carry(d: DataFrame, carry: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed = carry.select(
        *[F.col(c).alias(f"_c_{c}") for c in by], F.col("_b").alias("_c_b"), "_carry"
    )
    cond = [d[c].eqNullSafe(renamed[f"_c_{c}"]) for c in by] + [d["_b"] == renamed["_c_b"]]
    joined = d.join(renamed, cond, "left")
    return joined.drop(*[f"_c_{c}" for c in by], "_c_b")


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL keys match each other; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in keys])


def running_latest(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    order: Sequence[Column],
    marker: Column,
    payload: Column,
    out: str,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adds ``out``: ``payload`` of the latest marked row at or before each row.

    Rows are ordered within each ``by`` group by ``order``, which must start with ``ts`` and
    be total; "at or before" includes the row itself. NULL group keys form their own group.
    Rows with a NULL ``ts`` get NULL.
    """
    bucket_seconds = bucket_width(df, bucket_seconds)
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], payload.alias("_p"))
    d = df.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn("_k", F.when(marker, key))
    # Buckets holding any row (a hash aggregate over all rows), and the latest marked row per
    # bucket (a struct maximum, computed over the marked rows only).
    buckets = d.select(*by, "_b").distinct()
    marked = d.where(marker).groupBy(*by, "_b").agg(F.max("_k").alias("_bk"))
    per_bucket = _null_safe_left_join(buckets, marked, [*by, "_b"])
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*by, "_b", F.max("_bk").over(earlier).alias("_k"))
    # The carry-in goes ahead of its bucket as one more row. A join would shuffle all rows once
    # more, by other keys than the window does.
    rows = d.withColumn("_own", F.lit(True)).unionByName(
        carry.where(F.col("_k").isNotNull()), allowMissingColumns=True
    )
    w = Window.partitionBy(*by, "_b").orderBy(F.col("_own").asc_nulls_first(), *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = rows.withColumn(out, F.max("_k").over(w)["_p"])
    return latest.where("_own").drop("_b", "_k", "_own")


def newest_first_position(
    df: DataFrame, by: Sequence[str], ts: str, ties: Sequence[Column], out: str,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adds ``out``: the row's number from 1 in its group, latest ``ts`` first, then ``ties``."""
    d = df.withColumn("_b", -_bucket(ts, bucket_width(df, bucket_seconds)))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn")).withColumn(
        "_carry", F.sum("_bn").over(earlier)
    )
    within = F.row_number().over(Window.partitionBy(*by, "_b").orderBy(F.col(ts).desc(), *ties))
    position = F.coalesce(F.col("_carry"), F.lit(0)) + within
    return _attach_carry(d, carry, by).withColumn(out, position.cast("long")).drop("_b", "_carry")


def running_count(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    marker: Column,
    out: str,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adds ``out``: the number of marked rows of the group with ``ts`` at or before this
    row's ``ts`` (rows at the same instant included)."""
    bucket_seconds = bucket_width(df, bucket_seconds)
    flag = F.when(marker, F.lit(1)).otherwise(F.lit(0)).cast("long")
    d = df.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn("_k", flag)
    per_bucket = d.groupBy(*by, "_b").agg(F.sum("_k").alias("_bn"))
    carry = per_bucket.withColumn(
        "_carry",
        F.sum("_bn").over(
            Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_bn")
    joined = _attach_carry(d, carry, by)
    w = Window.partitionBy(*by, "_b").orderBy(F.col(ts)).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.coalesce(F.col("_carry"), F.lit(0)) + F.sum("_k").over(w)
    return joined.withColumn(out, total.cast("long")).drop("_b", "_k", "_carry")
