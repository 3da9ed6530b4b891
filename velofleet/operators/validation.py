"""Line validation for delivered feed files.

Each line gets the first rule it breaks, checked in the order a typed load would fail:

1. casts, over the typed columns left to right: ``time_format`` (a non-NULL time of the wrong
   shape), ``time_overflow`` (right shape, no such instant) and ``number_format`` (a non-NULL
   coordinate or amount that is not a plain decimal number);
2. ``not_null`` over the required columns left to right;
3. ``length`` over the id and QR-code columns left to right.

Lines whose key is NULL or equals the key's column name (a header, wherever it appears) are
dropped silently and never reported. Nothing is trimmed and lengths count characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import NUMBER_SHAPE, TIME_SHAPE, parse_time
from ..schemas import FeedSpec


def is_header(spec: FeedSpec) -> Column:
    return F.col(spec.key) == F.lit(spec.key)


def is_null_key(spec: FeedSpec) -> Column:
    return F.col(spec.key).isNull()


def _shape_col(c: str) -> str:
    return f"_shape_{c}"


def _parsed_col(c: str) -> str:
    return f"_parsed_{c}"


def _cast_failures(spec: FeedSpec) -> list[tuple[Column, str, str]]:
    """Cast checks over precomputed per-column shape flags and parsed values."""
    checks = []
    for c in spec.columns:
        col = F.col(c)
        if c in spec.time_columns:
            shaped = F.col(_shape_col(c))
            checks.append((col.isNotNull() & ~shaped, "time_format", c))
            checks.append((shaped & F.col(_parsed_col(c)).isNull(), "time_overflow", c))
        elif c in spec.number_columns:
            checks.append((col.isNotNull() & ~F.col(_shape_col(c)), "number_format", c))
    return checks


def _with_checks(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Adds each typed column's shape flag (and parsed time) once, for the rule checks."""
    extra = []
    for c in spec.columns:
        if c in spec.time_columns:
            extra.append(F.col(c).rlike(TIME_SHAPE).alias(_shape_col(c)))
            extra.append(parse_time(c).alias(_parsed_col(c)))
        elif c in spec.number_columns:
            extra.append(F.col(c).rlike(NUMBER_SHAPE).alias(_shape_col(c)))
    return lines.select("*", *extra)


def _helper_columns(spec: FeedSpec) -> list[str]:
    cols = []
    for c in spec.columns:
        if c in spec.time_columns:
            cols += [_shape_col(c), _parsed_col(c)]
        elif c in spec.number_columns:
            cols.append(_shape_col(c))
    return cols


def rule_checks(spec: FeedSpec) -> list[tuple[Column, str, str]]:
    """(condition, rule, column) in the order the first failure is looked for."""
    checks = _cast_failures(spec)
    checks += [(F.col(c).isNull(), "not_null", c) for c in spec.required]
    checks += [
        (F.length(F.col(c)) != F.lit(n), "length", c)
        for c, n in spec.lengths.items()
    ]
    return checks


def first_violation(spec: FeedSpec) -> Column:
    """Struct ``(rule, column_name)`` of the first broken rule, NULL for a valid line."""
    out = F.lit(None).cast("struct<rule:string,column_name:string>")
    for cond, rule, column in reversed(rule_checks(spec)):
        hit = F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
        out = F.when(F.coalesce(cond, F.lit(False)), hit).otherwise(out)
    return out


def mark_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Adds ``is_header``, ``is_null_key`` and the first violation (``rule``, ``column_name``).

    Header and NULL-key lines carry no violation.
    """
    marked = lines.withColumn("is_header", F.coalesce(is_header(spec), F.lit(False))).withColumn(
        "is_null_key", is_null_key(spec)
    )
    v = F.when(~F.col("is_header") & ~F.col("is_null_key"), first_violation(spec))
    return _with_checks(marked, spec).withColumn("_v", v).select(
        "*", F.col("_v.rule").alias("rule"), F.col("_v.column_name").alias("column_name")
    ).drop("_v", *_helper_columns(spec))


def feed_violations(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per invalid line: feed, src_file, line_no, rule, column_name."""
    return (
        mark_lines(lines, spec)
        .where(F.col("rule").isNotNull())
        .select(
            F.lit(spec.name).alias("feed"), "src_file", F.col("line_no").cast("long"),
            "rule", "column_name",
        )
    )
