"""Toxicity by multiple-instance learning: document labels train a sentence scorer.

A toxic document usually owes its label to a few sentences, but labels exist for documents
only. Every sentence gets a logistic score from hashed words and word beginnings, and a
document's score is the noisy-or of its sentences: the chance that at least one is toxic.
Training the noisy-or on document labels teaches the sentence scores, which then point out
the offending sentences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.tables import read, sampled_texts, training_fold

# The scorer is fitted on about this many documents with either label.
TRAINING_DOCUMENTS = 3_000

FEATURES = 1 << 18
# Word beginnings of these lengths, in bytes, catch inflected and compound forms.
BEGINNINGS = (4, 5, 7)
# Features seen in fewer toxic training documents are left out.
RAREST = 3
# A weight stays zero unless this many documents' worth of evidence speaks for it.
EVIDENCE = 0.6

_STEPS, _RATE, _PRUNE = 160, 0.3, 20

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[:128] = [not chr(c).isalnum() for c in range(128)]
_SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentence_features(texts: words.Texts) -> tuple[np.ndarray, ...]:
    """Feature numbers word by word, the sentence of every word, and sentence bounds.

    Returns (features of shape (words, kinds), sentence of each word, first sentence of each
    text as n + 1 offsets, first byte and end byte of each sentence). A word counts once in a
    sentence however often it is repeated. A text without words has no sentence.
    """
    found = words.find_words(texts, lower=True, separators=_BREAKS)
    kinds = [found.hashes]
    for length in BEGINNINGS:
        ends = np.minimum(found.starts + length, found.ends)
        kinds.append(found.bytes.hashes(found.starts, ends) ^ np.uint64(length))
    features = (np.stack(kinds, axis=1) % np.uint64(FEATURES)).astype(np.int32)
    breaks = np.append(0, np.cumsum(_SENTENCE_ENDS[texts.data]))
    fresh = np.ones(len(found.starts), dtype=bool)
    fresh[1:] = breaks[found.starts[1:]] != breaks[found.starts[:-1]]
    fresh[found.first[:-1][found.first[:-1] < len(fresh)]] = True
    heads = np.flatnonzero(fresh)
    last = np.append(heads[1:], len(fresh)) - 1
    first = np.searchsorted(heads, found.first)
    sentence = np.cumsum(fresh) - 1
    _, once = np.unique(
        found.hashes ^ words.mix(sentence.astype(np.uint64) + np.uint64(1)), return_index=True
    )
    return features[once], sentence[once], first, found.starts[heads], found.ends[last]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _clean_chance(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the log of the chance that none of its sentences is toxic."""
    sums = np.append(0, np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12))))
    return sums[first[1:]] - sums[first[:-1]]


class SentenceScorer:
    """Weights per hashed feature and a bias; a sentence's score is their logistic sum."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias

    def scores(self, features: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(
            np.bincount(sentence, self.weights[features].sum(axis=1), minlength=n) + self.bias
        )


def fit_sentences(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> SentenceScorer:
    """Fit the scorer to labelled texts by gradient steps on the noisy-or likelihood."""
    parts, firsts, owners, n_sentences, n_texts = [], [np.zeros(1, int)], [], 0, 0
    counts = np.zeros(FEATURES, dtype=np.int64)
    for part in words.slices(pa.array(texts, pa.string())):
        features, sentence, first, _, _ = sentence_features(part)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first)) + n_texts
        bad = toxic[owner[sentence]]
        pairs = np.unique((owner[sentence[bad]] * FEATURES)[:, None] + features[bad])
        counts += np.bincount(pairs % FEATURES, minlength=FEATURES)
        parts.append((features, sentence + n_sentences))
        firsts.append(first[1:] + n_sentences)
        owners.append(owner)
        n_sentences, n_texts = n_sentences + first[-1], n_texts + len(first) - 1
    bias, weights = -5.0, np.zeros(FEATURES)
    if not n_sentences:
        return SentenceScorer(weights, bias)
    # Of the many features only those of several toxic texts are kept in memory.
    active = counts >= RAREST
    first, owner = np.concatenate(firsts), np.concatenate(owners)
    sentence = np.concatenate([at[active[f].nonzero()[0]] for f, at in parts])
    features = np.concatenate([f[active[f]] for f, _ in parts])
    del parts
    squares, bias_squares = np.full(FEATURES, 1e-8), 1e-8
    for step in range(_STEPS):
        if step % _PRUNE == 0:
            held = active[features]
            sentence, features = sentence[held], features[held]
        scores = _sigmoid(np.bincount(sentence, weights[features], minlength=n_sentences) + bias)
        clean = np.exp(_clean_chance(scores, first))
        # Slope of the loss for a sentence: its score, times -clean / (1 - clean) if toxic.
        slope = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) * weight
        slope = slope[owner] * scores
        change = np.bincount(features, slope[sentence], minlength=FEATURES) / n_texts
        squares += change**2
        rate = _RATE / np.sqrt(squares)
        weights -= rate * change
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * EVIDENCE / n_texts, 0)
        active = weights != 0
        change = slope.sum() / n_texts
        bias_squares += change**2
        bias -= _RATE * change / np.sqrt(bias_squares)
    return SentenceScorer(weights, bias)


def fit_toxicity(labels: DataFrame, documents: DataFrame) -> SentenceScorer:
    """Fit the scorer on a bounded sample of ``labels``, with ``toxic`` 0 or 1 for a doc_id."""
    known = documents.where("text is not null")
    sample, sizes = sampled_texts(labels, "toxic", known, TRAINING_DOCUMENTS)
    rows = sorted(sample.collect(), key=lambda row: (row.doc_id, row.text))
    toxic = np.array([row.toxic == 1 for row in rows], dtype=bool)
    taken = {1: max(toxic.sum(), 1), 0: max((~toxic).sum(), 1)}
    share = {k: sizes.get(k, 0) / max(sum(sizes.values()), 1) / taken[k] for k in taken}
    weight = np.where(toxic, share[1], share[0]) * len(rows)
    return fit_sentences([row.text for row in rows], toxic, weight)


def score_toxicity(documents: DataFrame, model: SentenceScorer) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``offending`` sentences added.

    ``offending`` lists the sentences that score 0.5 or more, in order. A text that is NULL or
    has no words scores as one sentence without features. An input column named like an
    added one is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, offending array<string>")
    def score(column: pa.Array) -> pa.Array:
        scores, offending = [], []
        for texts in words.slices(column):
            features, sentence, first, begins, ends = sentence_features(texts)
            each = shared.value.scores(features, sentence, first[-1])
            empty = _sigmoid(np.array([shared.value.bias]))
            whole = 1 - np.exp(_clean_chance(each, first))
            scores.append(np.where(np.diff(first) > 0, whole, empty))
            found = [[] for _ in range(len(first) - 1)]
            for i in np.flatnonzero(each >= 0.5):
                said = texts.data[begins[i] : ends[i]].tobytes().decode("utf-8", "replace")
                found[np.searchsorted(first, i, side="right") - 1].append(said)
            offending += found
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                pa.array(offending, pa.list_(pa.string())),
            ],
            names=["score", "offending"],
        )

    columns = [c for c in documents.columns if c not in ("score", "offending")]
    return documents.select(*columns, score("text").alias("__found")).select(
        *columns, "__found.score", "__found.offending"
    )


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document and its offending sentences, learned from labels not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(training_fold(5, 0)).select("doc_id", "toxic")
    scored = score_toxicity(documents, fit_toxicity(labels, documents))
    return scored.select(
        "doc_id",
        F.coalesce(~training_fold(5, 0), F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
