"""Corpus preparation: the stages that turn raw documents into a training mix.

Every stage takes what its predecessor kept, written as Parquet, and its decisions take
effect in what it returns. ``run`` applies all stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm.benchmark_overlap import benchmark_overlap
from velofleet.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from velofleet.llm.near_duplicates import near_duplicate_classes
from velofleet.llm.repeated_spans import remove_repeated_spans
from velofleet.llm.source_mixing import mix_sources
from velofleet.llm.tables import materialise, read

# Written text shares most of its n-grams with its language, random letters nearly none.
LEAST_KNOWN = 0.2


def _with_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` joined with the columns of ``verdicts`` for the same doc_id and text, NULL or not."""
    named = verdicts.select(
        F.col("doc_id").alias("__id"),
        F.col("text_key").alias("__key"),
        *(F.col(c).alias(f"__{c}") for c in verdicts.columns if c not in ("doc_id", "text_key")),
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return docs.join(named, same)


def _whole(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole row as ``doc``, safe from columns of the same name."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that ``docs`` shows, and name the language where it is missing.

    Dropped are texts without a letter, NULL and empty ones included, and those of whose n-grams
    their likeliest language knows less than ``LEAST_KNOWN``, such as random letters. Texts too
    short to tell stay. If no row has a language, none can be learned and nothing stays.
    """
    found = identify_languages(_whole(docs), fit_languages(docs))
    known = F.coalesce("known_share", F.lit(1.0)) >= LEAST_KNOWN
    lang = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.where((F.col("lang_pred") != UNDETERMINED) & known).select(
        *(lang if c == "lang" else F.col(f"doc.{c}") for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    A repeated row is kept once. Texts without words have no duplicates and stay.
    """
    classes = near_duplicate_classes(docs).distinct()
    kept = _with_verdicts(docs, classes).where(F.col("doc_id").eqNullSafe(F.col("__class_id")))
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds; drop documents with nothing left.

    Texts without such passages stay as they are, NULL and empty ones and repeated rows too.
    ``n_chars`` follows the text.
    """
    cut = remove_repeated_spans(_whole(docs)).where("n_removed < n_words or n_removed = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(changed.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item; all others stay."""
    overlap = benchmark_overlap(docs, read(spark, sf_dir, "benchmark"))
    clean = overlap.where("n_hit = 0").select("doc_id", "text_key").distinct()
    return _with_verdicts(docs, clean).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for every use of a document, text included.

    Documents without tokens are not used. A NULL source is a source of its own.
    """
    return mix_sources(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", drop_repeated_spans),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
