"""Append-only storage of loaded feed rows, the duplicate log and the QR registry.

Parquet has no keys or transactions, so loading is made safe by layout:

* every delivered file is its own run, and every attempt to load files writes to a folder of
  its own, so a retry never meets rows that a stopped attempt left behind;
* a file counts as loaded only once its commit record exists, written after its rows and
  log rows and naming the attempt; readers take the runs listed there and ignore any others;
* a feed's loaded table is the base history plus its committed runs, so history is never
  rewritten;
* many small loads leave many small files, so :meth:`FleetStore.compact` now and then copies
  what is committed into a few large ones. The copy is a generation of its own and counts once
  its record in ``generations`` exists, which is written last.

Layout below ``root``, and below ``generation=<id>/`` once the store was compacted::

    loaded/<feed>/attempt=<id>/         typed rows loaded by that attempt, with their file
    duplicate/<feed>/attempt=<id>/      duplicate-log rows
    qr_added/attempt=<id>/              QR codes first registered
    commits/<feed>/                     one record per committed file, with its verdict

Layout below ``root`` in any case::

    generations/                        one record per finished compaction
    performance/                        the lookup table, replaced in full
    performance_for_bi/                 the dashboard table, replaced in full
    bi_days/, bi_commits/               the dashboard table, updated by day
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import DUPLICATE_SCHEMA, FEEDS, PICKUP, QR_CODE_SCHEMA, FeedSpec
from ..session import new_work_dir
from .tables import read_table

COMMIT_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("logged_rows", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


_GENERATIONS = T.StructType().add("number", "long").add("generation", "string")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def loaded_schema(spec: FeedSpec) -> T.StructType:
    fields = list(spec.typed.fields)
    if spec.name == "ride":
        fields.append(T.StructField("distance_meters", T.DoubleType()))
    return T.StructType(fields + [T.StructField("run_id", T.StringType())])


class FleetStore:
    """Tables of one deployment: base tables under ``base_root`` plus runs under ``root``."""

    def __init__(self, spark: SparkSession, base_root: str, root: str):
        self.spark = spark
        self.base_root = base_root
        self.root = root.rstrip("/")
        self._work_tables: set[str] = set()
        self._generation: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def run_path(self, *parts: str) -> str:
        """A path in the current generation of runs and commit records."""
        if self._generation is None:
            newest = self._generations().agg(F.max_by("generation", "number")).first()[0]
            self._generation = f"generation={newest}" if newest else ""
        return self.path(*filter(None, [self._generation]), *parts)

    def _generations(self) -> DataFrame:
        return self.read_or_empty(self.path("generations"), _GENERATIONS)

    def read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    # Commit log.

    def commits(self, spec: FeedSpec) -> DataFrame:
        return self.read_or_empty(self.run_path("commits", spec.name), COMMIT_SCHEMA)

    def append_commits(self, spec: FeedSpec, records: DataFrame, attempt: str) -> None:
        """Commit the files of ``records``, whose rows were written by ``attempt``."""
        records.withColumn("attempt", F.lit(attempt)).select(*COMMIT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(
            self.run_path("commits", spec.name)
        )

    # Loaded rows, committed runs only.

    def committed_runs(self, spec: FeedSpec, path: str, schema: T.StructType) -> DataFrame:
        layout = T.StructType(list(schema.fields) + [T.StructField("attempt", T.StringType())])
        runs = self.read_or_empty(path, layout)
        done = self.commits(spec).select(F.col("src_file").alias("run_id"), "attempt")
        return runs.join(F.broadcast(done), ["run_id", "attempt"], "left_semi").select(*schema.fieldNames())

    def new_rows(self, spec: FeedSpec) -> DataFrame:
        """Rows loaded by committed runs (typed, with ``run_id``)."""
        return self.committed_runs(spec, self.run_path("loaded", spec.name), loaded_schema(spec))

    def loaded_table(self, spec: FeedSpec) -> DataFrame:
        """History plus committed runs, in the history table's layout."""
        cols = spec.typed.fieldNames()
        history = read_table(self.spark, self.base_root, spec.history_table).select(*cols)
        return history.unionByName(self.new_rows(spec).select(*cols))

    def loaded_keys(self, spec: FeedSpec) -> DataFrame:
        history = read_table(self.spark, self.base_root, spec.history_table).select(spec.key)
        return history.unionByName(self.new_rows(spec).select(spec.key))

    def duplicates(self, spec: FeedSpec) -> DataFrame:
        schema = T.StructType(list(DUPLICATE_SCHEMA.fields))
        return self.committed_runs(spec, self.run_path("duplicate", spec.name), schema)

    def added_codes(self, spec_pickup: FeedSpec) -> DataFrame:
        schema = T.StructType(list(QR_CODE_SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
        return self.committed_runs(spec_pickup, self.run_path("qr_added"), schema)

    def registry(self, spec_pickup: FeedSpec) -> DataFrame:
        """QR registry: base codes plus codes added by committed pickup runs."""
        base = read_table(self.spark, self.base_root, "qr_codes").select(
            "qr_code", "vehicle_id", F.lit(None).cast("string").alias("registered_in")
        )
        added = self.added_codes(spec_pickup)
        return base.unionByName(added.withColumnRenamed("run_id", "registered_in"))

    # Staging.

    def stage(self, spec: FeedSpec, lines: DataFrame) -> DataFrame:
        """Replace the feed's staging table with ``lines`` and return it read back.

        Writing every column forces the CSV reader to parse each record in full, so a
        record with too few fields fails here even when later steps read fewer columns.
        """
        target = self.path("staging", spec.name)
        lines.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    # Work tables: intermediate results of one run, below the shared folder named by
    # ``spark.checkpoint.dir``.

    def new_work_table(self, purpose: str) -> str:
        path = new_work_dir(self.spark, purpose)
        self._work_tables.add(path)
        return path

    def remove_work_table(self, path: str) -> None:
        """Delete a work table that this store object created in this run."""
        if path not in self._work_tables:
            raise ValueError(f"not a work table created by this run: {path}")
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self._work_tables.discard(path)

    # Writers.

    def write_runs(self, df: DataFrame, attempt: str, *parts: str) -> None:
        """Write the rows of some runs as part of one attempt to load them.

        A task writes one file, whatever number of runs it holds.
        """
        df.write.parquet(self.run_path(*parts, f"attempt={attempt}"))

    def compact(self) -> None:
        """Copy all committed runs into files of even size, and read and write only those from now on.

        Nothing else may write to the store meanwhile. A compaction that stops half-way leaves
        the store as it was. Earlier generations stay where they are until someone removes them.
        """
        attempt, generation = uuid.uuid4().hex, uuid.uuid4().hex
        target = self.path(f"generation={generation}")
        for spec in FEEDS.values():
            tables = {f"loaded/{spec.name}": self.new_rows(spec), f"duplicate/{spec.name}": self.duplicates(spec)}
            if spec.name == PICKUP.name:
                tables["qr_added"] = self.added_codes(spec)
            for name, rows in tables.items():
                rows.hint("rebalance").write.parquet(f"{target}/{name}/attempt={attempt}")
            records = self.commits(spec).withColumn("attempt", F.lit(attempt))
            records.coalesce(1).write.parquet(f"{target}/commits/{spec.name}")
        number = self._generations().count()
        self.spark.createDataFrame([(number, generation)], _GENERATIONS).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("generations"))
        self._generation = None

    def publish(self, df: DataFrame, name: str, *sort_cols: str) -> str:
        """Replace a derived table in full, range-partitioned and sorted for reads by key."""
        target = self.path(name)
        (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.mode("overwrite")
            .parquet(target)
        )
        return target

