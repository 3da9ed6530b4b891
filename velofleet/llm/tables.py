"""Readers of the text tables and written work tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.session import new_work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written below the shared scratch folder and read back.

    This cuts lineage in a way that outlives lost executors, and gives the planner the
    table's true size, so it broadcasts only what is small.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def training_fold(modulus: int, held_out: int) -> Column:
    """True for documents that models may learn from: those outside the held-out fold."""
    return F.coalesce(~in_fold(modulus, held_out), F.lit(False))


def in_fold(modulus: int, fold: int) -> Column:
    """Whether crc32 of the document id, written as text, leaves ``fold`` modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == fold


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``by``, all rows where there are fewer.

    Rows are taken by a hash of their doc_id, so the choice is the same on every run. Only for
    fitting models on labelled rows.
    """
    sizes = rows.groupBy(by).agg(F.count("*").alias("sampled_from"))
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), by).where(share * F.col("sampled_from") < most).drop(
        "sampled_from"
    )


def sampled_texts(
    labels: DataFrame, label: str, documents: DataFrame, most: int
) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id``, ``text`` and ``label`` of a bounded sample, and how many labels are 0 and 1.

    Labels are sampled before they meet their texts, so the texts stay where they are and only
    the ids of the sample, about ``2 * most``, go to every task.
    """
    labels = labels.where(F.col(label).isin(0, 1))
    sizes = {row[label]: row["count"] for row in labels.groupBy(label).count().collect()}
    sample = bounded_sample(labels, label, most).select("doc_id", label)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), sizes
