"""Importance resampling: draw documents whose words are spread as in a target collection.

Every text is a bag of hashed word n-grams. A bucket's gain is the log ratio of its share in
the target and in the corpus, a document's weight the mean gain of its n-grams, and adding
Gumbel noise to the weights turns "take the highest scores" into a random draw without
replacement that favours documents like the target.

Texts are handled many at a time. They are joined with a separator between them, one regular
expression finds all words, and looking up the places of words among those of the texts shows
which n-grams cross from one text into the next; those are masked before counting.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm.tables import materialise, read
from velofleet.operators.spread import with_positions

BUCKETS = 10_000
LONGEST_NGRAM = 1
SHARE_PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

# Digits, a to z and everything beyond ASCII, in UTF-8; texts are lower-cased before.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Not part of any word.
_SEPARATOR = b"\n"
# Texts are joined up to about this many bytes; a longer text is handled alone.
_JOINED_BYTES = 1 << 20


class _Found(NamedTuple):
    """N-grams of some texts: the text each lies in, its bucket, and words per text."""

    text: np.ndarray
    bucket: np.ndarray
    n_words: np.ndarray


def _joined(column: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for value in column:
        text = (value.as_py() or "").encode().lower()
        if held and size + len(text) > _JOINED_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _word_ngrams(joined: bytes, longest: int) -> Iterator[tuple[int, int]]:
    """Start of the last word and checksum of every n-gram, for n from 1 to ``longest``.

    A word yields ``longest`` n-grams that end with it; the first words yield zeros for those
    that would begin before them.
    """
    if longest == 1:
        for word in _WORD.finditer(joined):
            yield word.start(), zlib.crc32(word[0])
        return
    running = []
    for word in _WORD.finditer(joined):
        follow = b" " + word[0]
        running = [zlib.crc32(word[0]), *(zlib.crc32(follow, run) for run in running[: longest - 1])]
        for checksum in running + [0] * (longest - len(running)):
            yield word.start(), checksum


def _find(texts: list[bytes], longest: int, buckets: int) -> _Found:
    ends = np.cumsum([len(text) + len(_SEPARATOR) for text in texts])
    found = np.fromiter(
        _word_ngrams(_SEPARATOR.join(texts), longest), dtype=[("at", "i8"), ("crc", "u4")]
    ).reshape(-1, longest)
    owner = np.searchsorted(ends, found["at"][:, 0], side="right")
    begins = np.searchsorted(owner, owner)
    # The n-gram of n words that ends with word i begins with word i - n + 1.
    inside = np.arange(len(owner))[:, None] - np.arange(longest) >= begins[:, None]
    return _Found(
        np.broadcast_to(owner[:, None], inside.shape)[inside],
        found["crc"][inside] % buckets,
        np.bincount(owner, minlength=len(texts)),
    )


def bucket_counts(texts: DataFrame, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> np.ndarray:
    """How often the n-grams of the column ``text`` fall into every bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for held in _joined(batch.column("text")):
                total += np.bincount(_find(held, longest, buckets).bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    parts = texts.select("text").mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's smoothed shares in target and corpus, in whole thousandths."""
    in_corpus, in_target = corpus.sum() + len(corpus), target.sum() + len(target)
    ratios = ((target + 1) * in_corpus) / ((corpus + 1) * in_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def score_texts(
    documents: DataFrame, gains: np.ndarray, longest: int = LONGEST_NGRAM, seed: int = SEED
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    ``weight`` is the floored mean gain of the text's n-grams, 0 without any. ``score`` adds
    Gumbel noise drawn from a hash of ``seed`` and doc_id; without a doc_id it is NULL.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for held in _joined(batch.column("text")):
                found = _find(held, longest, len(gains))
                n = np.bincount(found.text, minlength=len(held))
                total = np.zeros(len(held), dtype=np.int64)
                np.add.at(total, found.text, gains[found.bucket])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(held)),
                        pa.array(found.n_words),
                        pa.array(n),
                        pa.array(total // np.maximum(n, 1)),
                    ],
                    ["doc_id", "n_words", "n_features", "weight"],
                )
                at += len(held)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(drawn)))
    return (
        documents.select("doc_id", "text")
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_NGRAM,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with its score and, if it is drawn, its ``rank`` from 1 on.

    ``share_percent`` of the documents with a doc_id and at least ``least_words`` words are
    drawn: those with the highest scores, ties to the smaller doc_id. Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. NULL and empty texts have
    no words and are never drawn. Repeated rows are drawn each on their own, with ranks that
    follow each other. An empty target, like an empty table, is allowed.
    """
    gains = bucket_gains(
        bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets)
    )
    scored = materialise(score_texts(documents, gains, longest, seed), "scores")
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    ranked = with_positions(
        scored.withColumn("able", able.cast("int")), ["able"], [F.desc("score"), "doc_id"]
    )
    n_drawn = scored.where(able).count() * share_percent // 100
    drawn = (F.col("able") == 1) & (F.col("position") < n_drawn)
    return ranked.select(*scored.columns, F.when(drawn, F.col("position") + 1).alias("rank"))


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """Draws the tenth of the documents whose words are most like those of the benchmark."""
    drawn = resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
