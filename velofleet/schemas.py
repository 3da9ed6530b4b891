"""Table layouts and the per-feed rules that drive validation and loading.

Feeds are described by data: the same validation, deduplication and loading code runs for
rides, deployments and pickups, parameterised by a :class:`FeedSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 4)

# Columns added to every delivered feed line: the file it came from, its 1-based line
# number in that file, and when the file arrived.
FEED_META_COLUMNS = ("src_file", "line_no", "delivered_at")


@dataclass(frozen=True)
class FeedSpec:
    """Everything the loaders need to know about one feed."""

    name: str
    feed_table: str
    history_table: str
    key: str
    columns: tuple[str, ...]
    time_columns: tuple[str, ...] = ()
    number_columns: tuple[str, ...] = ()
    # Required columns other than the key (a NULL key drops the line silently instead).
    required: tuple[str, ...] = ()
    # Exact character lengths, checked left to right.
    lengths: dict[str, int] = field(default_factory=dict)
    # Typed layout of the loaded table, in column order.
    typed: T.StructType = field(default_factory=T.StructType)

    @property
    def text_schema(self) -> T.StructType:
        """All-text layout used to read a delivered CSV file by column position."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


RIDE = FeedSpec(
    name="ride",
    feed_table="ride_feed",
    history_table="ride_history",
    key="ride_id",
    columns=(
        "ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
        "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount",
    ),
    time_columns=("time_ride_start", "time_ride_end"),
    number_columns=("start_lat", "start_lng", "end_lat", "end_lng", "gross_amount"),
    required=("vehicle_id", "time_ride_start", "time_ride_end"),
    lengths={"ride_id": 20, "vehicle_id": 20},
    typed=T.StructType([
        T.StructField("ride_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("time_ride_start", T.TimestampType()),
        T.StructField("time_ride_end", T.TimestampType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("gross_amount", AMOUNT_TYPE),
    ]),
)

DEPLOYMENT = FeedSpec(
    name="deployment",
    feed_table="deployment_feed",
    history_table="deployment_history",
    key="task_id",
    columns=("task_id", "vehicle_id", "time_task_created", "time_task_resolved"),
    time_columns=("time_task_created", "time_task_resolved"),
    required=("vehicle_id", "time_task_created", "time_task_resolved"),
    lengths={"task_id": 20, "vehicle_id": 20},
    typed=T.StructType([
        T.StructField("task_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("time_task_created", T.TimestampType()),
        T.StructField("time_task_resolved", T.TimestampType()),
    ]),
)

PICKUP = FeedSpec(
    name="pickup",
    feed_table="pickup_feed",
    history_table="pickup_history",
    key="task_id",
    columns=("task_id", "vehicle_id", "qr_code", "time_task_created", "time_task_resolved"),
    time_columns=("time_task_created", "time_task_resolved"),
    required=("vehicle_id", "qr_code", "time_task_created", "time_task_resolved"),
    lengths={"task_id": 20, "vehicle_id": 20, "qr_code": 6},
    typed=T.StructType([
        T.StructField("task_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("qr_code", T.StringType()),
        T.StructField("time_task_created", T.TimestampType()),
        T.StructField("time_task_resolved", T.TimestampType()),
    ]),
)

FEEDS = {spec.name: spec for spec in (RIDE, DEPLOYMENT, PICKUP)}

QR_CODE_SCHEMA = T.StructType([
    T.StructField("qr_code", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
])

DUPLICATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
])
