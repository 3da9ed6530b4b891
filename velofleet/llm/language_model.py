"""A hashed maximum-entropy language model with a class-factored softmax.

Every token belongs to one of ``CLASSES`` classes by its spelling, and within it to one of as
many groups by its hash. Hashed n-gram and skip features of the tokens before predict first the
class of the next token and then, given the class, its group. Within its group, which holds about
a thousandth of all types, a token's chance follows from how often it occurs:

    P(token | history) = P(class | history) * P(group | class, history) * P(token | group)

Token counts cover the whole training corpus. The softmax weights are trained by gradient
steps on every partition of the corpus at once, and averaged. Only the most frequent tokens,
a bounded number, are sent to the tasks that score; counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.tables import materialise, read, training_fold

CLASSES = 32
BUCKETS = 1 << 13
# Distances back of the single tokens that predict the next class, beside the last pair.
SKIPS = (1, 2)
# Counts of this many tokens travel with the scoring tasks.
FREQUENT = 1 << 18

_BATCH, _RATE = 4096, 0.15
_COUNT_AT_ONCE = 4_000_000
_ROWS = 64
# One softmax for the class, one for the group within it.
_LEVELS = 2
# Partitions whose weights one task adds up at first.
_ADDED_AT_ONCE = 32
_GROUP_SHIFT = np.uint64(37)

# The end of a text is a token of its own class.
_END = np.uint64(0x5851F42D4C957F2D)
_END_CLASS = CLASSES - 1


class Tokens:
    """Lower-cased words of some texts, each text followed by an end token."""

    def __init__(self, texts: words.Texts) -> None:
        found = words.find_words(texts, lower=True)
        n_words = np.diff(found.first)
        self.first = found.first + np.arange(len(found.first))
        n = int(self.first[-1])
        is_end = np.zeros(n, dtype=bool)
        is_end[self.first[1:] - 1] = True
        self.hashes = np.full(n, _END, dtype=np.uint64)
        self.hashes[~is_end] = found.hashes
        self.classes = np.full(n, _END_CLASS, dtype=np.int64)
        self.classes[~is_end] = _spelling_class(texts.data, found.starts, found.ends)
        self.groups = ((self.hashes >> _GROUP_SHIFT) % np.uint64(CLASSES)).astype(np.int64)
        self.place = np.arange(n) - np.repeat(self.first[:-1], n_words + 1)

    def steps(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """What each softmax predicts: buckets of shape (tokens, features), targets, bias rows."""
        raw = self._features()
        given = words.mix(raw ^ words.mix(self.classes.astype(np.uint64) + np.uint64(99))[:, None])
        return [
            (_buckets(raw), self.classes, np.zeros_like(self.classes)),
            (_buckets(given), self.groups, self.classes + 1),
        ]

    def _features(self) -> np.ndarray:
        before = []
        for skip in SKIPS:
            past = np.zeros(len(self.hashes), dtype=np.uint64)
            past[skip:] = self.hashes[:-skip]
            past[self.place < skip] = 0
            before.append(past)
        before.append(before[0] + words.mix(before[1]))
        kinds = np.arange(1, len(before) + 1, dtype=np.uint64)
        return words.mix(np.stack(before, axis=1) ^ kinds)


def _buckets(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(BUCKETS)).astype(np.int16)


def _spelling_class(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of a word: its last letter, and whether punctuation follows that letter."""
    last = data[ends - 1]
    marked = (last < 128) & ~(((last | 32) >= 97) & ((last | 32) <= 122))
    last = np.where(marked, data[np.maximum(ends - 2, starts)], last)
    letter = np.where(last < 128, (last & 31) >> 1, 14 + (last & 1)).astype(np.int64)
    return np.minimum(2 * letter + marked, _END_CLASS - 1)


class Softmax:
    """Weights of ``CLASSES`` outcomes per feature bucket, beside rows of biases."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray) -> None:
        self.weights, self.bias = weights, bias

    def chances(self, features: np.ndarray, bias_rows: np.ndarray) -> np.ndarray:
        total = np.take(self.weights, features[:, 0], axis=0)
        for column in features.T[1:]:
            total += np.take(self.weights, column, axis=0)
        total += np.take(self.bias, bias_rows, axis=0)
        np.exp(np.clip(total, -60, 60, out=total), out=total)
        total /= (total @ np.ones(CLASSES, dtype=np.float32))[:, None]
        return total

    def learn(
        self, features: np.ndarray, classes: np.ndarray, bias_rows: np.ndarray, seen: np.ndarray
    ) -> None:
        """One gradient step on the log-likelihood of some tokens.

        ``seen`` counts the tokens behind every bucket so far, and slows its steps down.
        """
        error = self.chances(features, bias_rows)
        error[np.arange(len(classes)), classes] -= 1
        sums = np.zeros((len(classes) + 1, CLASSES), dtype=np.float32)
        for column in features.T:
            # Rows of one bucket stand together; running sums give the total of each bucket.
            order = np.argsort(column, kind="stable")
            column = column[order]
            np.cumsum(np.take(error, order, axis=0), axis=0, out=sums[1:])
            changed = np.flatnonzero(column[1:] != column[:-1]) + 1
            edges = np.concatenate([[0], changed, [len(column)]])
            rows = column[edges[:-1]]
            seen[rows] += np.diff(edges)
            totals = np.take(sums, edges, axis=0)
            slope = np.subtract(totals[1:], totals[:-1])
            slope *= (_RATE / np.sqrt(seen[rows]))[:, None]
            self.weights[rows] = np.subtract(np.take(self.weights, rows, axis=0), slope, out=slope)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts, summed over as many texts as fit in memory."""

    def close() -> pa.RecordBatch:
        tokens, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        kind = np.concatenate(classes)[at].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(words.signed(tokens)), pa.array(kind), pa.array(n.astype(np.int64))],
            names=["token", "class", "n"],
        )

    hashes, classes, held = [], [], 0
    for batch in batches:
        for texts in words.slices(batch.column("text")):
            tokens = Tokens(texts)
            hashes.append(tokens.hashes)
            classes.append(tokens.classes.astype(np.int8))
            held += len(tokens.hashes)
            if held >= _COUNT_AT_ONCE:
                yield close()
                hashes, classes, held = [], [], 0
    if held:
        yield close()


def _train(bias: np.ndarray):
    """Weights after one pass over a partition, in blocks of rows."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [Softmax(weights, bias) for weights in _no_weights()]
        seen = np.zeros((_LEVELS, BUCKETS), dtype=np.float32)
        n_tokens = 0
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                tokens = Tokens(texts)
                for model, counts, step in zip(models, seen, tokens.steps()):
                    for at in range(0, len(tokens.hashes), _BATCH):
                        model.learn(*(column[at : at + _BATCH] for column in step), counts)
                n_tokens += len(tokens.hashes)
        if n_tokens:
            weights = np.stack([model.weights for model in models])
            blocks = weights.reshape(-1, _ROWS * CLASSES) * np.float32(n_tokens)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(len(blocks), dtype=np.int32)),
                    pa.array([float(n_tokens)] * len(blocks)),
                    pa.array([block.tobytes() for block in blocks], pa.binary()),
                ],
                names=["block", "seen", "weights"],
            )

    return train


def _no_weights() -> np.ndarray:
    return np.zeros((_LEVELS, BUCKETS, CLASSES), dtype=np.float32)


def _add(key: tuple, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of several partitions' weights of one block of rows, and of their tokens."""
    total, seen = np.zeros(_ROWS * CLASSES), 0.0
    for batch in blocks:
        for part in batch.column("weights"):
            total += np.frombuffer(part.as_buffer(), dtype=np.float32)
        seen += sum(batch.column("seen").to_pylist())
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([key[0].as_py()], pa.int32()),
            pa.array([seen]),
            pa.array([total.astype(np.float32).tobytes()], pa.binary()),
        ],
        names=["block", "seen", "weights"],
    )


class LanguageModel:
    """A fitted model: token counts in a table, everything of bounded size here."""

    def __init__(self, counts: DataFrame) -> None:
        self.counts = counts
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.train_tokens = int(total[0] or 0)
        self.norm = self.train_tokens + 0.5 * (total[1] + 1)
        group = F.shiftrightunsigned("token", int(_GROUP_SHIFT)) % CLASSES
        mass = np.full((CLASSES, CLASSES), 1e-12)
        by_group = counts.groupBy("class", group.alias("group"))
        for row in by_group.agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
            mass[row["class"], row["group"]] += row.mass / self.norm
        of_class = mass.sum(axis=1)
        # The first row is for the class, the others for the groups of every class.
        self.bias = np.log(np.vstack([of_class, mass / of_class[:, None]])).astype(np.float32)
        top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).select("token", "n").toArrow()
        tokens = top.column("token").to_numpy()
        order = np.argsort(tokens)
        self.tokens, self.n = tokens[order], top.column("n").to_numpy()[order]
        self.weights = _no_weights()


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Count the tokens of all ``text`` and train both softmaxes on all of it."""
    texts = documents.select("text")
    counts = texts.mapInArrow(_count, "token long, class int, n long").groupBy("token").agg(
        F.min("class").alias("class"), F.sum("n").alias("n")
    )
    model = LanguageModel(materialise(counts, "token-counts"))
    layout = "block int, seen double, weights binary"
    trained = texts.mapInArrow(_train(model.bias), layout)
    # Added up in two steps, so that no task reads the weights of all partitions.
    some = F.floor(F.spark_partition_id() / _ADDED_AT_ONCE)
    added = trained.groupBy("block", some.alias("some")).applyInArrow(_add, layout)
    rows = model.weights.reshape(-1, _ROWS, CLASSES)
    for row in added.groupBy("block").applyInArrow(_add, layout).collect():
        rows[row.block] = np.frombuffer(row.weights, dtype=np.float32).reshape(_ROWS, CLASSES) / row.seen
    return model


def _score(shared):
    """Per text, the scores of frequent tokens, and its other tokens with what their history gains."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known_score = np.log10((model["n"] + 0.5) / model["norm"])
        softmaxes = [Softmax(weights, model["bias"]) for weights in model["weights"]]
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                tokens = Tokens(texts)
                n = len(tokens.first) - 1
                gain = np.zeros(len(tokens.hashes))
                for softmax, step in zip(softmaxes, tokens.steps()):
                    for at in range(0, len(gain), _BATCH):
                        features, own, row = (column[at : at + _BATCH] for column in step)
                        chance = softmax.chances(features, row)[np.arange(len(own)), own]
                        gain[at : at + _BATCH] += np.log10(chance) - softmax.bias[row, own] / np.log(10)
                signed = words.signed(tokens.hashes)
                at = np.minimum(np.searchsorted(model["tokens"], signed), len(known_score) - 1)
                held = model["tokens"][at] == signed
                base = np.append(0, np.cumsum(np.where(held, known_score[at], 0)))
                gains = np.append(0, np.cumsum(np.where(held, gain, 0)))
                n_held = np.append(0, np.cumsum(held))
                rare = np.append(0, np.cumsum(~held))[tokens.first]
                rows = batch.slice(texts.first, n)
                listed = pa.StructArray.from_arrays(
                    [pa.array(signed[~held]), pa.array(gain[~held].astype(np.float32))],
                    names=["token", "gain"],
                )
                per_text = [x[tokens.first[1:]] - x[tokens.first[:-1]] for x in (n_held, base, gains)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_key"),
                        pa.array(np.diff(tokens.first)),
                        *map(pa.array, per_text),
                        pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), listed),
                    ],
                    names=["doc_id", "text_key", "n_tokens", "n_held", "base", "gain", "rare"],
                )

    return score


_SCORED = """doc_id long, text_key long, n_tokens long, n_held long, base double, gain double,
    rare array<struct<token: long, gain: float>>"""


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text under the model and under token counts alone.

    Returns ``doc_id``, ``text_key``, ``n_tokens`` (the end included), ``n_known`` (tokens seen
    in training), ``base_score`` and ``score``. A token never seen has the chance of one unseen
    type in either score. NULL counts as empty: an end token alone. A row that repeats a
    document's id and text gives one row.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    unseen = float(np.log10(0.5 / model.norm)) if model.norm else 0.0
    if not model.train_tokens:
        model_tokens, model_n = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    else:
        model_tokens, model_n = model.tokens, model.n
    shared = documents.sparkSession.sparkContext.broadcast(
        {"tokens": model_tokens, "n": model_n, "norm": model.norm, "weights": model.weights, "bias": model.bias}
    )
    scored = materialise(texts.mapInArrow(_score(shared), _SCORED), "token-scores")
    keys = ["doc_id", "text_key"]
    seen: Column = F.log10((F.col("n") + 0.5) / model.norm)
    rare = (
        scored.select(*keys, F.explode("rare").alias("r"))
        .select(*keys, "r.token", "r.gain")
        .join(model.counts.select("token", "n"), "token", "left")
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.coalesce(seen, F.lit(unseen))).alias("rare_base"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("gain")).otherwise(0.0)).alias("rare_gain"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    # A repeated row has its rare tokens counted once for every repetition.
    rows = scored.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *(F.first(c).alias(c) for c in ("n_tokens", "n_held", "base", "gain")),
    )
    zero = F.lit(0.0)
    base = F.col("base") + F.coalesce("rare_base", zero) / F.col("rows")
    known = (F.coalesce("rare_known", F.lit(0)) / F.col("rows")).cast("long")
    return (
        rows
        .join(rare, same, "left")
        .select(
            *keys,
            "n_tokens",
            (F.col("n_held") + known).alias("n_known"),
            base.alias("base_score"),
            (base + F.col("gain") + F.coalesce("rare_gain", zero) / F.col("rows")).alias("score"),
        )
    )


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under a model of the documents not held out."""
    documents = read(spark, root, "documents")
    model = fit_language_model(documents.where(training_fold(5, 1)))
    return score_texts(documents, model).select(
        "doc_id",
        F.coalesce(~training_fold(5, 1), F.lit(True)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
