"""Joins and positions that stay spread over tasks when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

# A key with more than one in this many rows is hot, so there are never more hot keys than
# this; the rows of each are dealt over so many slices.
HOT_ONE_IN = 200
SLICES = 64


def join_per_key(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "inner",
    hot_one_in: int = HOT_ONE_IN,
) -> DataFrame:
    """``rows`` joined to ``per_key``, which has one row per key, with hot keys split.

    Rows whose first key column is hot are dealt over slices by a hash of the whole row, and
    the few rows of ``per_key`` with such a key are repeated for every slice. Counting the keys
    takes one aggregation of the key column. The keys of a stream aren't known ahead, so its rows
    are joined as they come.
    """
    on = [on] if isinstance(on, str) else list(on)
    if rows.isStreaming:
        return rows.join(per_key, on, how)
    n_rows = rows.count()
    counts = rows.groupBy(on[0]).count().where(F.col("count") * hot_one_in > n_rows)
    hot = [row[0] for row in counts.collect() if row[0] is not None]
    if not hot:
        return rows.join(per_key, on, how)
    is_hot = F.col(on[0]).isin(hot)
    slice_of_row = F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).cast("int"))
    slices = F.when(is_hot, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    return (
        rows.withColumn("_slice", F.coalesce(slice_of_row, F.lit(0)))
        .join(per_key.withColumn("_slice", F.explode(slices)), [*on, "_slice"], how)
        .drop("_slice")
    )


def with_positions(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """``rows`` with their position, counted from 0 within ``group`` in the order of ``order``.

    Rows are dealt over tasks by range, so a large group is sorted by many tasks. Each task
    numbers its own rows; what lies before them follows from one count per task and group.
    ``group`` columns must not be NULL. Rows equal in ``order`` get their positions in any
    order. ``rows`` is read twice, so pass a written table if it is costly to compute.
    """
    by = [*group, *order]
    dealt = stored(
        rows.repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumn("__row", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("__task", F.shiftright("__row", 33))
    counts = dealt.groupBy(*group, "__task").agg(
        F.min("__row").alias("__first"), F.count("*").alias("__rows")
    )
    ahead = F.sum("__rows").over(
        Window.partitionBy(*group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = counts.select(
        *group, "__task", (F.coalesce(ahead, F.lit(0)) - F.col("__first")).alias("__shift")
    )
    return (
        dealt.join(starts, [*group, "__task"])
        .withColumn(name, F.col("__row") + F.col("__shift"))
        .select(*rows.columns, name)
    )
