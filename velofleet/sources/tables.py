"""Reading the fleet tables.

A table root is a folder holding one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir

LOADED_TABLES = ("ride_history", "deployment_history", "pickup_history", "qr_codes")
FEED_TABLES = ("ride_feed", "deployment_feed", "pickup_feed")
REQUEST_TABLES = ("lookup_requests", "served_requests", "load_test_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written below the shared scratch root and read back, for jobs that read it often."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class FleetTables:
    """Lazy accessors for the tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LOADED_TABLES + FEED_TABLES + REQUEST_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def init_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the empty typed loaded tables and duplicate log under ``root`` if absent.

    Returns the names of the tables it created.
    """
    from ..schemas import DEPLOYMENT, DUPLICATE_SCHEMA, PICKUP, QR_CODE_SCHEMA, RIDE

    layouts = {
        RIDE.history_table: RIDE.typed,
        DEPLOYMENT.history_table: DEPLOYMENT.typed,
        PICKUP.history_table: PICKUP.typed,
        "qr_codes": QR_CODE_SCHEMA,
        "duplicate": DUPLICATE_SCHEMA,
    }
    created = []
    for name, schema in layouts.items():
        path = table_path(root, name)
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            continue
        spark.createDataFrame([], schema).write.parquet(path)
        created.append(name)
    return created
