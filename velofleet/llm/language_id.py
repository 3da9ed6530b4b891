"""Language identification with bit-sliced Bloom filters over byte n-grams.

All languages share one Bloom filter whose slots are bitmasks, one bit per language, so a
single lookup returns every language that holds an n-gram. A text's hits are counted per
language, corrected for the share of hits that the filter's false positives alone would give,
and the language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.tables import bounded_sample, read, training_fold

GRAM_BYTES = 4
SLOTS = 1 << 18
PROBES = 2

# The filters are fitted on about this many documents of each language, and each language
# contributes its most frequent n-grams, so model size depends on the number of languages only.
TRAINING_DOCUMENTS = 10_000
GRAMS = 20_000
# An n-gram counts for a language if it is at least this often as frequent there as where it
# is most frequent.
RELATIVE_RATE = 0.5

# A text with fewer n-grams is too short to tell whether it is written in any language.
ENOUGH_GRAMS = 20

UNDETERMINED = "und"

# A-Z count as a-z; all other ASCII characters are breaks between words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_PROBE_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def grams(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of all texts as numbers, and the n + 1 offsets between texts.

    Every text is taken as if a break stood on either side; runs of breaks give no n-grams.
    """
    sizes = np.diff(texts.offsets)
    n = len(sizes)
    padded = np.full(len(texts.data) + GRAM_BYTES * (n + 1), 32, dtype=np.uint8)
    shift = np.repeat(GRAM_BYTES * np.arange(1, n + 1), sizes)
    padded[np.arange(len(texts.data)) + shift] = _FOLDED[texts.data]
    packed = np.lib.stride_tricks.sliding_window_view(padded, GRAM_BYTES)
    packed = np.ascontiguousarray(packed).view("<u4").ravel()
    # One break before a word at most, and a letter after it.
    useful = (padded[1 : len(packed) + 1] != 32) & (
        (padded[: len(packed)] != 32) | (padded[2 : len(packed) + 2] != 32)
    )
    ends = texts.offsets + GRAM_BYTES * np.arange(1, n + 2) - 1
    counts = np.append(0, np.cumsum(useful))
    return packed[useful], counts[np.clip(ends, 0, len(packed))]


def _slots(keys: np.ndarray, probe: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint32(15))) * _PROBE_FACTORS[probe]
    return (mixed ^ (mixed >> np.uint32(13))) % np.uint32(SLOTS)


class LanguageFilter:
    """Bit-sliced Bloom filter of the n-grams of several languages."""

    def __init__(self, languages: list[str], grams_of: list[np.ndarray]) -> None:
        self.languages = languages
        self.slices = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
        self.chance = np.zeros(len(languages))
        for i, keys in enumerate(grams_of):
            bit, row = np.uint64(1 << (i % 64)), self.slices[i // 64]
            for probe in range(PROBES):
                np.bitwise_or.at(row, _slots(keys, probe), bit)
            self.chance[i] = np.mean((row & bit) != 0) ** PROBES

    def shares(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the share of n-grams known, without false positives.

        Also returns how many n-grams every text has.
        """
        keys, offsets = grams(texts)
        total = np.maximum(np.diff(offsets), 1)
        found = np.empty((len(total), len(self.languages)))
        slots = [_slots(keys, probe) for probe in range(PROBES)]
        for block, row in enumerate(self.slices):
            mask = row[slots[0]]
            for more in slots[1:]:
                mask &= row[more]
            for i in range(64 * block, min(64 * block + 64, len(self.languages))):
                bits = (mask >> np.uint64(i % 64)) & np.uint64(1)
                sums = np.append(np.uint64(0), np.cumsum(bits))
                found[:, i] = (sums[offsets[1:]] - sums[offsets[:-1]]) / total
        return np.clip((found - self.chance) / (1 - self.chance), 0, 1), np.diff(offsets)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language over all texts of a partition."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for texts in words.slices(batch.column("text")):
            keys, offsets = grams(texts)
            own = np.repeat(langs[texts.first : texts.first + len(offsets) - 1], np.diff(offsets))
            for lang in set(own):
                some, counts = np.unique(keys[own == lang], return_counts=True)
                if lang in held:
                    some = np.concatenate([some, held[lang][0]])
                    counts = np.concatenate([counts, held[lang][1]])
                    some, at = np.unique(some, return_inverse=True)
                    counts = np.bincount(at, counts).astype(np.int64)
                held[lang] = some, counts
    for lang, (keys, counts) in held.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)],
            names=["lang", "gram", "n"],
        )


def fit_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit the filters on ``text`` and ``lang`` of ``labelled``, from a bounded sample."""
    sample = bounded_sample(
        labelled.where("lang is not null and text is not null"), "lang", TRAINING_DOCUMENTS
    )
    counts = (
        sample.select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # The n-grams that matter are far fewer than those seen once; the rest never leaves Spark.
    best = counts.groupBy("lang").agg(
        F.sum("n").alias("total"),
        F.slice(F.sort_array(F.collect_list(F.struct("n", "gram")), asc=False), 1, GRAMS).alias("top"),
    )
    rates: dict[int, dict[str, float]] = {}
    rows = sorted(best.collect(), key=lambda row: row.lang)
    for row in rows:
        for n, gram in row.top:
            rates.setdefault(gram, {})[row.lang] = n / row.total
    chosen = {row.lang: [] for row in rows}
    for gram, by_lang in rates.items():
        most = max(by_lang.values())
        for lang, rate in by_lang.items():
            if rate >= RELATIVE_RATE * most:
                chosen[lang].append(gram)
    return LanguageFilter(
        list(chosen), [np.array(keys, dtype=np.uint32) for keys in chosen.values()]
    )


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred``, ``score`` and ``known_share`` added.

    ``score`` (0 to 1) is the winner's part of all corrected shares, and ``known_share`` that
    share itself: the part of the text's n-grams that the language knows. It is low for text in
    no known language and NULL for texts too short to tell. Input columns named like an added
    one are replaced, and repeated rows are treated alike. A text that is NULL or has no
    letter is ``und`` with score 0, as is everything if no language was learned. Ties go to
    the language that sorts first.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known_share double")
    def predict(text: pa.Array) -> pa.Array:
        none = np.zeros((0, len(shared.value.languages))), np.zeros(0)
        parts = [none, *(shared.value.shares(t) for t in words.slices(text))]
        shares, n_grams = (np.concatenate(part) for part in zip(*parts))
        best = pa.array(shared.value.languages, pa.string()).take(pa.array(shares.argmax(axis=1)))
        score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        known = pa.array(shares.max(axis=1), mask=n_grams < ENOUGH_GRAMS)
        return pa.StructArray.from_arrays(
            [best, pa.array(score), known], names=["lang_pred", "score", "known_share"]
        )

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        readable = F.lit(False)
    found = documents.withColumn("__found", F.when(readable, predict("text")))
    return found.select(
        *(found[c] for c in documents.columns if c not in ("lang_pred", "score", "known_share")),
        F.coalesce("__found.lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("__found.score", F.lit(0.0)).alias("score"),
        F.col("__found.known_share").alias("known_share"),
    )


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    documents = read(spark, root, "documents")
    model = fit_languages(documents.where(training_fold(3, 1)))
    held_out = F.coalesce(~training_fold(3, 1), F.lit(True))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
