"""Documents that contain passages of benchmark items, found by winnowed fingerprints.

A benchmark item is a set of windows of ``WINDOW_WORDS`` consecutive words. Of the word pairs
inside a window, the one with the smallest hash is its fingerprint. Neighbouring windows
mostly share it, so a text keeps about one fingerprint per five words, yet two texts that
share a whole window always share its fingerprint. Fingerprints are joined first; around
each hit the windows are then compared word by word.

Everything is DataFrame expressions: splitting, hashing, joining and counting stay inside
Spark's generated code.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm.tables import materialise, read

WINDOW_WORDS = 10

_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def word_list(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lowered."""
    plain = F.translate(
        text, string.ascii_uppercase + _BREAKS, string.ascii_lowercase + " " * len(_BREAKS)
    )
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _fingerprint(hashes: str, at: Column, length: int) -> Column:
    """Smallest word-pair hash of the ``length`` words from ``at``; NULL if they don't fit."""
    word = [F.get(hashes, at + i) for i in range(length)]
    pairs = [a.bitwiseXOR(F.shiftright(b, 7)) for a, b in zip(word, word[1:])]
    least = F.least(*pairs) if len(pairs) > 1 else (pairs or word)[0]
    return F.when((at >= 0) & (at + length <= F.size(hashes)), least)


def _fingerprints(words: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """``length``, ``print`` and ``at`` wherever a text's fingerprint changes.

    ``words`` has the word hashes in ``hashes``. Where repeated words keep one fingerprint for
    long, it is given again after ``length`` - 1 windows, so a row stands for that many at
    most. The first word of a text always gives a row, and so does a text without words, so
    that every text is present.
    """
    at = F.col("at")
    again = F.coalesce(at % F.greatest(F.col("p.length") - 1, F.lit(1)) == 0, F.lit(True))
    each = words.select(*keep, "hashes", F.posexplode_outer("hashes").alias("at", "hash"))
    prints = F.array(
        *(
            F.struct(
                F.lit(n).alias("length"),
                _fingerprint("hashes", at, n).alias("print"),
                _fingerprint("hashes", at - 1, n).alias("before"),
            )
            for n in lengths
        )
    )
    return (
        each.select(*keep, "at", F.explode(prints).alias("p"))
        .where(~F.col("p.print").eqNullSafe(F.col("p.before")) | again)
        .select(*keep, "at", "p.length", "p.print")
    )


def _hashes(words: str = "words") -> Column:
    return F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")


def _window_text(words: str, at: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, at + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``length``, ``window_text`` and the sorted ids of the items that hold each window.

    An item with fewer words than a window, but not none, is one window as it is.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), word_list(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select(
        "*", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at")
    )
    return (
        starts.select("item_id", "length", _window_text("words", F.col("at"), F.col("length")).alias("window_text"))
        .groupBy("length", "window_text")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the ``items`` found, per document.

    A word is hit if it lies in any occurrence of a benchmark window. Texts that are NULL or
    hold no words have zero counts and no items; items without words match nothing, and
    items without an id are found but not listed. Repeated rows of a document give one row.
    """
    windows = materialise(benchmark_windows(benchmark, window), "benchmark-windows")
    # At most ``window`` different numbers, whatever the size of the benchmark.
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    lengths = lengths or [window]
    known = materialise(_known(windows, lengths), "benchmark-prints")

    keys = ["doc_id", "text_key"]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hashed = texts.select(*keys, word_list(F.col("text")).alias("words")).select(
        *keys, F.size("words").alias("n_words"), _hashes()
    )
    hits = materialise(
        _fingerprints(hashed, lengths, *keys, "n_words")
        .join(known.withColumn("known", F.lit(True)), ["length", "print"], "left")
        .where("known or at is null or at = 0"),
        "fingerprint-hits",
    )
    counts = hits.groupBy(*keys).agg(F.first("n_words").cast("long").alias("n_words"))
    # A row stands for at most length - 1 windows in a row.
    last = F.col("at") + F.greatest(F.col("length") - 2, F.lit(0))
    near = F.explode(F.sequence("at", F.least(last, F.col("n_words") - F.col("length"))))
    spots = (
        hits.where("known")
        .select(*keys, "length", near.alias("at"))
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("length", "at")).alias("spots"))
    )
    same = texts["doc_id"].eqNullSafe(spots["doc_id"]) & (texts["text_key"] == spots["text_key"])
    found = (
        texts.join(spots, same)
        .select(texts["doc_id"], texts["text_key"], word_list(F.col("text")).alias("words"), "spots")
        .select(*keys, "words", F.explode("spots").alias("spot"))
        .select(
            *keys,
            "spot.length",
            "spot.at",
            _window_text("words", F.col("spot.at"), F.col("spot.length")).alias("window_text"),
        )
        .join(windows, ["length", "window_text"])
        .groupBy(*keys)
        .agg(
            F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("hit"),
            F.collect_set("items").alias("items"),
        )
        .select(
            F.col("doc_id").alias("found_id"),
            F.col("text_key").alias("found_key"),
            F.size(F.array_distinct(F.flatten("hit"))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return counts.join(found, same, "left").select(
        *keys,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _known(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The fingerprint of every benchmark window."""
    hashed = windows.select("length", F.split("window_text", " ").alias("words")).select(
        "length", _hashes()
    )
    each = [
        hashed.where(F.col("length") == n).select(
            "length", _fingerprint("hashes", F.lit(0), n).alias("print")
        )
        for n in lengths
    ]
    known = each[0]
    for more in each[1:]:
        known = known.union(more)
    return known.distinct()


def benchmark_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found."""
    found = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
