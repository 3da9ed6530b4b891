"""Delivered feed files as CSV text.

Feeds arrive as headerless-or-not CSV files read by column position with an all-text
schema, so nothing is lost to type inference: header lines and malformed values come
through as data and are judged by validation. Writing a feed back out as one CSV file per
delivered file, and reading it again, must reproduce every value exactly:

* a NULL is an unquoted empty field and an empty text is ``""``; reading uses a NULL token
  that never occurs in data, so the two stay distinct;
* leading and trailing white space is kept (Spark trims it when writing by default);
* values with separators, quotes or line breaks are quoted, and files are read whole
  (``multiLine``) so a quoted line break does not split a record;
* the line number is the record's position in its file, and the delivery time comes from
  a manifest written next to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FeedSpec

# CSV dialect of delivered files: comma separated, double-quoted, quotes doubled.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Read-side NULL marker that cannot occur in delivered text.
NULL_TOKEN = "\u0000"


def write_feed_files(feed: DataFrame, spec: FeedSpec, out_dir: str, header: bool = False) -> None:
    """Write each delivered file of ``feed`` as one CSV file of its feed columns, in line
    order, under ``out_dir/files/src_file=<name>/``, plus ``out_dir/manifest``."""
    lines = feed.select(*spec.columns, "src_file", "line_no")
    (
        lines.repartition("src_file")
        .sortWithinPartitions("src_file", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .partitionBy("src_file")
        .csv(f"{out_dir}/files")
    )
    feed.groupBy("src_file").agg(F.min("delivered_at").alias("delivered_at")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/manifest")


def read_staging(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read CSV files by column position with the feed's all-text schema.

    Fails on malformed records (wrong number of fields) instead of dropping them.
    """
    schema = T.StructType(list(spec.text_schema.fields) + [T.StructField("src_file", T.StringType())])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_TOKEN)
        .csv(path)
    )


def read_feed_files(spark: SparkSession, in_dir: str, spec: FeedSpec) -> DataFrame:
    """Read files written by :func:`write_feed_files` back into the feed's layout."""
    raw = read_staging(spark, f"{in_dir}/files", spec).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # Files are read whole, in order, so position within a file is the line number.
    line_no = F.row_number().over(Window.partitionBy("src_file").orderBy("_pos")).cast("long")
    manifest = spark.read.parquet(f"{in_dir}/manifest")
    return raw.withColumn("line_no", line_no).drop("_pos").join(manifest, "src_file").select(
        *spec.columns, "src_file", "line_no", "delivered_at"
    )


def read_delivered_files(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Delivered CSV files as feed lines: ``src_file`` is the file name, ``line_no`` the
    record's position in its file and ``delivered_at`` the file's modification time.

    Each file is read whole by one task (``multiLine``), so record order within a file is
    kept; a malformed record fails the read.
    """
    raw = (
        spark.read.schema(spec.text_schema)
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_TOKEN)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_name").alias("src_file"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    line_no = F.row_number().over(Window.partitionBy("src_file").orderBy("_pos")).cast("long")
    return raw.withColumn("line_no", line_no).select(
        *spec.columns, "src_file", "line_no", "delivered_at"
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row and types inferred from the values."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )


def schema_rows(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """A DataFrame's layout as rows: table, position, column name and Spark SQL type."""
    rows = [
        (table_name, i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
