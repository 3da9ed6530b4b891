"""Removal of long word spans that repeat across documents, by de Bruijn graph compaction.

Every run of ``WINDOW_WORDS`` words is an edge of a de Bruijn graph over the corpus, and a
document is a walk through it. Storing every edge would cost a row per word, so edges are
compacted first: consecutive windows that share their minimizer (the smallest hash among the
short k-mers inside the window) form one path. Because a minimizer depends on the window
alone, copies of a passage are cut into the same paths wherever they occur, and one row per
path, about a twentieth of the words, goes through Spark.

* Paths with equal content collapse into one. All but the first document lose them whole.
* Paths that share a minimizer but differ in content may branch: part of their windows can
  still be equal. Only these are taken apart into single windows and compared again.

The spans found are traced back to their documents by position and cut from the whole texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.tables import materialise, read

WINDOW_WORDS = 50
KMER_WORDS = 10


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _other(hashes: np.ndarray) -> np.ndarray:
    """Word hashes for a second, independent hash of the same words.

    Spans count as equal only if both hashes agree: one alone would match by chance once a
    corpus has some billions of spans.
    """
    return words.mix(hashes ^ np.uint64(0xA0761D6478BD642F))


def _paths(window: int):
    """Compacted paths of every text: start word, number of windows, minimizer and content."""
    kmers = min(KMER_WORDS, window)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                found = words.find_words(texts)
                starts = words.run_starts(found.first, window)
                if not len(starts):
                    continue
                all_kmers = np.arange(len(found.hashes) - kmers + 1)
                smallest = _sliding_min(
                    words.run_hashes(found.hashes, all_kmers, kmers), window - kmers + 1
                )[starts]
                text = np.searchsorted(found.first, starts, side="right") - 1
                fresh = np.ones(len(starts), dtype=bool)
                fresh[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
                heads = np.flatnonzero(fresh)
                n_windows = np.diff(np.append(heads, len(starts)))
                begins = starts[heads]
                lengths = n_windows + window - 1
                content = words.run_hashes(found.hashes, begins, lengths)
                check = words.run_hashes(_other(found.hashes), begins, lengths)
                row = pa.array(text[heads] + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row),
                        batch.column("text_key").take(row),
                        pa.array((begins - found.first[text[heads]]).astype(np.int32)),
                        pa.array(n_windows.astype(np.int32)),
                        pa.array(words.signed(smallest[heads])),
                        pa.array(words.signed(content)),
                        pa.array(words.signed(check)),
                    ],
                    names=["doc_id", "text_key", "start", "n", "minimizer", "content", "check"],
                )

    return paths


_PATHS = "doc_id long, text_key long, start int, n int, minimizer long, content long, check long"


def _span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets per row, starts and lengths of a column of lists of (start, n)."""
    offsets = np.append(0, np.cumsum(pa.compute.list_value_length(column).fill_null(0)))
    flat = column.flatten()
    return offsets, *(flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))


def _windows(window: int):
    """Hash and position of every single window in the listed spans of each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, starts, counts = _span_arrays(batch.column("spans"))
            for texts in words.slices(batch.column("text")):
                found = words.find_words(texts)
                n = len(found.first) - 1
                a, b = offsets[texts.first], offsets[texts.first + n]
                text = np.repeat(np.arange(n), np.diff(offsets[texts.first : texts.first + n + 1]))
                begins = words.spread(starts[a:b].astype(np.int64), counts[a:b])
                text = np.repeat(text, counts[a:b])
                at = begins + found.first[text]
                row = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row),
                        batch.column("text_key").take(row),
                        pa.array(begins.astype(np.int32)),
                        pa.array(words.signed(words.run_hashes(found.hashes, at, window))),
                        pa.array(words.signed(words.run_hashes(_other(found.hashes), at, window))),
                    ],
                    names=["doc_id", "text_key", "start", "content", "check"],
                )

    return windows


def _cut(window: int):
    """Counts and kept words of every text, once all words under its spans are removed."""

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        offsets, starts, counts = _span_arrays(spans)
        n_words, n_removed, kept = [], [], []
        for i, text in enumerate(texts.cast(pa.large_binary())):
            found = (text.as_py() or b"").split()
            a, b = offsets[i], offsets[i + 1]
            n_words.append(len(found))
            if a < b:
                edge = np.zeros(len(found) + 1, dtype=np.int32)
                np.add.at(edge, starts[a:b], 1)
                np.add.at(edge, starts[a:b] + counts[a:b] + window - 1, -1)
                found = list(itertools.compress(found, np.cumsum(edge[:-1]) == 0))
            n_removed.append(n_words[-1] - len(found))
            kept.append(b" ".join(found))
        return pa.StructArray.from_arrays(
            [
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["n_words", "n_removed", "kept_text"],
        )

    return cut


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``start``, ``n``: windows that an earlier document holds too.

    A row says that the ``n`` windows from word ``start`` on all also start in a document
    with a smaller doc_id. Rows without a doc_id are never earlier nor later than others.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    paths = materialise(
        texts.where("doc_id is not null").mapInArrow(_paths(window), _PATHS), "paths"
    )
    contents = paths.groupBy("minimizer", "content", "check").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    branches = (
        contents.groupBy("minimizer")
        .agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("high"))
        .where("low < high")
        .select("minimizer", F.lit(True).alias("branching"))
    )
    suspects = contents.join(branches, "minimizer", "left").where(
        "first_doc < last_doc or branching"
    )
    found = materialise(
        paths.join(suspects, ["minimizer", "content", "check"])
        .where("doc_id > first_doc or branching")
        .select(
            "doc_id",
            "text_key",
            "start",
            "n",
            (F.col("doc_id") > F.col("first_doc")).alias("whole"),
        ),
        "spans",
    )
    singles = materialise(
        _with_spans(texts, found.where("not whole"), "inner")
        .select("doc_id", "text_key", "text", F.col("__spans").alias("spans"))
        .mapInArrow(
            _windows(window), "doc_id long, text_key long, start int, content long, check long"
        ),
        "windows",
    )
    # Written first, so that the join below is free to split a window that very many texts hold.
    firsts = materialise(
        singles.groupBy("content", "check")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc"),
        "first-holders",
    )
    partial = (
        singles.join(firsts, ["content", "check"])
        .where("doc_id > first_doc")
        .select("doc_id", "text_key", "start", F.lit(1).alias("n"))
    )
    return found.where("whole").drop("whole").unionByName(partial)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with the list of their ``spans``; a text holds at most one span per word."""
    listed = spans.groupBy(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")
    ).agg(F.collect_list(F.struct("start", "n")).alias("__spans"))
    same = (texts["doc_id"] == F.col("__id")) & (F.xxhash64(texts["text"]) == F.col("__key"))
    return texts.join(listed, same, how)


def remove_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text`` added.

    A word goes if any run of ``window`` words around it also starts in a document with a
    smaller doc_id; runs are judged on the input, so the first holder of a passage keeps it.
    Words are runs without ASCII white space, compared as they are; kept words are joined by
    one space. NULL and empty texts have no words, rows without a doc_id keep all theirs, and
    repeated rows of one doc_id are treated alike and never remove each other. An input
    column named like an added one is replaced.
    """
    added = ["n_words", "n_removed", "kept_text"]
    plain = documents.select(*(c for c in documents.columns if c not in added))
    found = _with_spans(plain, repeated_spans(documents, window), "left")
    return found.select(*plain.columns, _cut(window)("text", "__spans").alias("__cut")).select(
        *plain.columns, *(F.col(f"__cut.{c}").alias(c) for c in added)
    )


def repeated_span_report(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document and a digest of what is kept."""
    cut = remove_repeated_spans(read(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
