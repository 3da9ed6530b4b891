"""Document quality by Bradley-Terry ranking of preference pairs.

A good document is preferred to a bad one with a chance that grows with the difference of
their scores. Scores are linear in features of the text's make-up (characters, words, lines
and how much of them repeats), so the model is a logistic regression on feature differences.
A quantile of the scores then separates good from bad. All labelled texts and all pairs of them
count: their sums are formed in Spark tasks, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.tables import materialise, read, training_fold
from velofleet.operators.spread import with_positions

_RIDGE, _STEPS, _CONVERGED = 1e-3, 12, 1e-2
# Scores this close together count as one when texts are paired; the outermost bins are open.
_BINS, _BIN_WIDTH = 512, 1 / 8
# Tasks that add up the sums of all others.
_SUMS = 8

_LINE_ENDS = np.isin(np.arange(256), [10, 13])
_LETTERS = np.array([chr(c).isalpha() or c > 127 for c in range(256)])


def _repeated(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the share of its hashes that it held before."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    _, at = np.unique(words.mix(hashes ^ words.mix(text + np.uint64(1))), return_index=True)
    fresh = np.bincount(text[at].astype(np.int64), minlength=len(counts))
    return 1 - fresh / np.maximum(counts, 1)


def text_features(texts: words.Texts) -> np.ndarray:
    """One row of features per text; a text without characters has zeros."""
    sizes = np.diff(texts.offsets)
    n = len(sizes)
    text = np.repeat(np.arange(n), sizes)
    kind = np.minimum(texts.data, 128)
    letters = np.bincount(text * 129 + kind, minlength=129 * n).reshape(n, 129)
    shares = np.sqrt(letters / np.maximum(sizes, 1)[:, None])
    found = words.find_words(texts)
    lines = words.find_words(texts, separators=_LINE_ENDS)
    n_words, n_lines = np.diff(found.first), np.diff(lines.first)
    # Words that end in something other than a letter, and words of one repeated kind.
    odd_end = np.append(0, np.cumsum(~_LETTERS[texts.data[found.ends - 1]]))
    odd_end = (odd_end[found.first[1:]] - odd_end[found.first[:-1]]) / np.maximum(n_words, 1)
    upper = letters[:, 65:91].sum(axis=1) / np.maximum(sizes, 1)
    word_repeats = _repeated(found.hashes, found.first)
    same = np.zeros(len(found.hashes), dtype=bool)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    doubled = np.append(0, np.cumsum(same))
    doubled = (doubled[found.first[1:]] - doubled[found.first[:-1]]) / np.maximum(n_words, 1)
    log_words = np.log1p(n_words)
    more = [
        odd_end,
        odd_end**2,
        upper,
        np.minimum(upper, 0.1),
        word_repeats,
        word_repeats**2,
        word_repeats * log_words,
        doubled,
        np.minimum(doubled, 0.1),
        _repeated(lines.hashes, lines.first),
        log_words,
        log_words**2,
        np.log1p(n_lines),
        np.log1p(sizes / np.maximum(n_words, 1)),
        (n_words < 5) * 1.0,
        (n_words < 20) * 1.0,
    ]
    return np.column_stack([shares, *more]).astype(np.float32)


class QualityRanking:
    """Linear scores of standardised features, and the score that separates the classes."""

    def __init__(self, mean, scale, weights, threshold) -> None:
        self.mean, self.scale, self.weights, self.threshold = mean, scale, weights, threshold

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.standardised(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance that a text beats one that stands right at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.threshold, -30, 30)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(
    training: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """``part`` of the features and labels of a batch, added up over all batches.

    Every task adds up its own batches and a few tasks add up those sums, so the driver gets
    no more of them when the table grows.
    """

    def added(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if parts:
            # Always in the same order, for sums that are the same on every run.
            total = sum(sorted(parts, key=lambda p: p.tobytes()))
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                good = batch.column("good").to_numpy(zero_copy_only=False)
                total += part(_matrix(batch.column("features")).astype(float), good)
        yield from added([total])

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added([np.frombuffer(t.as_py()) for b in batches for t in b.column("total")])

    sums = training.mapInArrow(add_rows, "total binary").repartition(_SUMS)
    rows = sorted(bytes(row.total) for row in sums.mapInArrow(add_sums, "total binary").collect())
    return sum((np.frombuffer(row) for row in rows), np.zeros(int(np.prod(shape)))).reshape(shape)


def _newton_step(training: DataFrame, ranking: QualityRanking) -> np.ndarray:
    """The change of weights that Newton's method makes for the likelihood of all pairs.

    Texts of nearly the same score meet the other class as one text of their mean features,
    counted as often as there are such texts. So no pair is left out, and none is made.
    """
    width = len(ranking.weights)

    def cells(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        place = np.floor(x @ ranking.weights / _BIN_WIDTH) + _BINS // 2
        return good * _BINS + np.clip(place, 0, _BINS - 1).astype(np.int64)

    def by_cell(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        x = ranking.standardised(features)
        cell = cells(x, good)
        order = np.argsort(cell, kind="stable")
        found, first = np.unique(cell[order], return_index=True)
        sums = np.zeros((2 * _BINS, width + 1))
        sums[found] = np.add.reduceat(np.column_stack([np.ones(len(x)), x])[order], first)
        return sums

    table = _total(training, by_cell, (2 * _BINS, width + 1)).reshape(2, _BINS, width + 1)
    (n_worse, n_better), (worse, better) = table[:, :, 0], table[:, :, 1:]
    low, high = (s @ ranking.weights / np.maximum(n, 1) for s, n in ((worse, n_worse), (better, n_better)))
    lost = 1 / (1 + np.exp(np.clip(high[:, None] - low, -30, 30)))
    doubt = lost * (1 - lost)
    pairs = n_worse.sum() * n_better.sum()
    slope = (lost @ n_worse @ better - n_better @ lost @ worse) / pairs - _RIDGE * ranking.weights
    weight = np.concatenate([n_better @ doubt, doubt @ n_worse]) / pairs

    def squares(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        x = ranking.standardised(features)
        return (x * weight[cells(x, good)][:, None]).T @ x

    mixed = better.T @ doubt @ worse / pairs
    bend = _total(training, squares, (width, width)) - mixed - mixed.T
    return np.linalg.solve(bend + _RIDGE * np.eye(width), slope)


def fit_ranking(training: DataFrame) -> QualityRanking:
    """Fit weights to all pairs of a good and a bad text, and put the threshold at a quantile.

    ``training`` has ``features`` and ``good`` (0 or 1) of every labelled text and is read many
    times, so pass a written table. As many of its texts score above the threshold as are good.
    If one class is missing every text gets the same score.
    """
    width = text_features(words.Texts(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]

    def moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.stack([x.sum(axis=0), (x**2).sum(axis=0), np.full(width, len(x)), np.full(width, good.sum())])

    sums, squares, (n, *_), (n_good, *_) = _total(training, moments, (4, width))
    if n_good in (0, n):
        return QualityRanking(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if n_good else 1.0)
    mean = sums / n
    scale = np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-6
    ranking = QualityRanking(mean, scale, np.zeros(width), 0.0)
    for _ in range(_STEPS):
        step = _newton_step(training, ranking)
        ranking.weights = ranking.weights + step
        if np.abs(step).max() < _CONVERGED:
            break

    @F.arrow_udf("double")
    def raw(column: pa.Array) -> pa.Array:
        return pa.array(ranking.raw(_matrix(column)) if len(column) else [], pa.float64())

    ranked = with_positions(training.select(raw("features").alias("raw")), [], ["raw"])
    n_bad = int(n - n_good)
    border = ranked.where(F.col("position").isin(n_bad - 1, n_bad)).agg(F.avg("raw")).first()[0]
    # Texts that stand right at the border are good, however their scores are rounded.
    ranking.threshold = border - 1e-9
    return ranking


def fit_quality(labels: DataFrame, documents: DataFrame) -> QualityRanking:
    """Fit on all documents in ``labels``, which has ``quality`` 0 or 1 for a doc_id.

    Features are computed where the texts are, so only they are moved to their labels.
    """

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        parts = [text_features(t) for t in words.slices(column)]
        values = np.concatenate(parts) if parts else np.zeros((0, 1), np.float32)
        return words.lists(values.ravel(), np.arange(len(values) + 1) * values.shape[1])

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("good"))
    featured = documents.select("doc_id", features("text").alias("features"))
    return fit_ranking(materialise(featured.join(known, "doc_id").select("features", "good"), "quality"))


def score_quality(documents: DataFrame, model: QualityRanking) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) added or replaced.

    NULL and empty texts are scored like any other, by their features, which are all zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.scores(text_features(t)) for t in words.slices(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return documents.withColumn("score", score("text"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(training_fold(3, 1)).select("doc_id", "quality")
    scored = score_quality(documents, fit_quality(labels, documents))
    return scored.select(
        "doc_id",
        F.coalesce(~training_fold(3, 1), F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
