"""Training sequences packed from documents by a configuration linear program.

A configuration is a multiset of piece lengths that fits one sequence. The program asks for
the fewest sequences whose configurations use every length as often as it occurs. It is
solved over the histogram of lengths, whose size does not depend on the number of documents:
every length has a weight, a knapsack recursion over the room of a sequence sums the weights
of all configurations at once, and lengths that these use too often or too rarely have their
weights divided by that factor until use and supply agree. Configurations are then drawn by
weight and rounded to whole numbers of sequences, and what rounding leaves over is solved
again. The last few thousand sequences are drawn one by one; only full ones are kept, and each
piece left then goes to the fullest sequence that still holds it.

Spark does the rest: it tokenises the texts, counts and numbers the pieces of each length,
and gives every piece the place that the plan holds for its number.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velofleet.llm.tables import materialise, read
from velofleet.operators.spread import with_positions

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1

# Texts are tokenised about this many characters at a time.
SLICE_CHARS = 1 << 22
# A worker remembers the tokens of at most about twice this many words.
KNOWN_WORDS = 1 << 19
# A control character between words that are tokenised together.
_BETWEEN = "\x01"
# Where a letter ends and marks begin; an apostrophe can belong to the letters after it.
_MARKS = string.punctuation.replace("'", "")
_LETTER_MARK = f"([A-Za-z])([{re.escape(_MARKS)}])"

# Weighing stops once lengths are used this close to their supply, or after so many steps.
_CLOSE, _STEPS = 0.01, 60
# Slots of the configurations drawn in one round, and most configurations drawn.
_SLOTS, _DRAWN = 32_768, 4096
# Weight of leaving room unused, and how fast it falls with every unused token.
_UNUSED, _UNUSED_FALL = 1e-8, 0.01


class _WordTokens(dict):
    """Token bytes of every word met so far, for one tokenizer file.

    Words are what ASCII white space separates, and no token spans that, so a text has the
    tokens of its words. Every word is looked up once for many texts, and unknown words are
    tokenised together. When there are too many, those not met again since the last time are
    forgotten. Marks after a letter are words of their own, and capitals are small letters,
    where these make no difference to the tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.between = self._encode(_BETWEEN)
        self.older: dict[str, bytes] = {}
        self.marks_apart = self._same(*(" ".join(f"a{gap}{m}" for m in _MARKS) for gap in ("", " ")))
        self.caseless = self._same(" ".join(string.ascii_uppercase), " ".join(string.ascii_lowercase))

    def _encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def _same(self, one: str, other: str) -> bool:
        return np.array_equal(self._encode(one), self._encode(other))

    def learn(self, words: list[str]) -> None:
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        new = {word for word in words if word not in self}
        again = new & self.older.keys()
        self.update((word, self.older[word]) for word in again)
        new -= again
        for word in [word for word in new if _BETWEEN in word]:
            self[word] = self._encode(word).tobytes()
            new.discard(word)
        if new:
            ids = self._encode(f" {_BETWEEN} ".join(new))
            cuts = np.flatnonzero(ids == self.between[0]) * 4
            spans = map(slice, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(ids) * 4])
            self.update(zip(new, map(ids.tobytes().__getitem__, spans)))

    def of(self, texts: list[str]) -> list[bytes]:
        """Token bytes of every text."""
        plain = pa.array(texts, pa.large_string())
        if self.caseless:
            plain = pc.ascii_lower(plain)
        if self.marks_apart:
            plain = pc.replace_substring_regex(plain, _LETTER_MARK, r"\1 \2")
        split = pc.ascii_split_whitespace(plain)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        tokens = [self[word] for word in distinct]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        starts = lengths.cumsum() - lengths
        # From the tokens of distinct words, take those of every word in the order of the texts.
        word = words.indices.to_numpy()
        ends = np.append(0, lengths[word].cumsum())
        places = np.repeat(starts[word] - ends[:-1], lengths[word])
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(tokens), dtype="<u4")[places]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(cuts)]


_word_tokens = lru_cache(maxsize=1)(_WordTokens)


def _parts(texts: Iterator[str]) -> Iterator[tuple[list[str], int]]:
    """Consecutive texts in lists of bounded size, and how many texts end with them.

    A longer text is cut at a space, into several lists.
    """
    held, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > SLICE_CHARS:
            cut = text.find(" ", at + SLICE_CHARS)
            if cut < 0:
                break
            held.append(text[at:cut])
            yield held, len(held) - 1
            held, size, at = [], 0, cut
        held.append(text[at:])
        size += len(text) - at
        if size > SLICE_CHARS:
            yield held, len(held)
            held, size = [], 0
    if held:
        yield held, len(held)


def _token_ids(texts: Iterator[str], path: str) -> Iterator[bytes]:
    known = _word_tokens(path)
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    begun = []
    for held, complete in _parts(texts):
        for i, ids in enumerate(known.of(held)):
            if i >= complete:
                begun.append(ids)
            else:
                yield b"".join([*begun, ids, end])
                begun = []


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of every row of ``documents``, cut only where they exceed one sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, if asked for, ``ids``. Every text ends with the id
    ``END_OF_TEXT``; NULL and empty texts have only that. Names of special tokens in a text
    are ordinary text. Repeated rows are tokenised each. ``tokenizer`` is a file that every
    task can read, of a vocabulary whose tokens never span ASCII white space. It may keep
    letters and punctuation marks after them together, if it does so for single letters too.
    """
    width = sequence_tokens * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            texts = (value.as_py() or "" for value in batch.column("text"))
            rows, size = [], 0
            for doc, ids in zip(docs, _token_ids(texts, tokenizer)):
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<i4")) if with_ids else row)
                size += len(ids) if with_ids else 0
                if size > SLICE_CHARS:
                    yield _batch(rows, with_ids)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, with_ids)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, schema + ", ids array<int>" if with_ids else schema
    )


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names=names[: 5 + with_ids])


class _Weights:
    """Weights of the lengths ``sizes``, under which configurations use them as often as asked."""

    def __init__(self, sizes: np.ndarray, supply: np.ndarray, room: int) -> None:
        self.sizes, self.room = sizes, room
        self.weights = self._levelled(supply / supply.sum())
        unused = np.arange(room + 1)
        early = np.where(unused > 0, _UNUSED * np.exp(-_UNUSED_FALL * unused), 1.0)
        for _ in range(_STEPS):
            # ``ends[r]``: weight of all ways to end a sequence with r tokens of room;
            # ``begins[r]``: of all ways to fill exactly its first r tokens.
            self.ends = self._knapsack(early)
            begins = self._knapsack((unused == 0).astype(float))
            through = np.convolve(begins, self.ends)[room - sizes]
            used = np.maximum(self.weights * through / self.ends[room], 1e-300)
            self.sequences = (supply @ sizes) / (used @ sizes)
            ratio = used * self.sequences / supply
            if np.abs(ratio - 1) @ supply <= _CLOSE * supply.sum():
                break
            self.weights = self._levelled(np.maximum(self.weights, 1e-250) / np.clip(ratio, 0.1, 10))

    def _levelled(self, weights: np.ndarray) -> np.ndarray:
        """Weights that sum to 1 after the same factor for every token.

        That changes no choice between full sequences, and keeps sums over many pieces finite.
        """
        logs, factor = np.log(weights), 0.0
        for _ in range(100):
            scaled = logs - factor * self.sizes
            top = scaled.max()
            parts = np.exp(scaled - top)
            excess = top + np.log(parts.sum())
            if abs(excess) < 1e-12:
                break
            factor += excess * parts.sum() / (parts @ self.sizes)
        return np.exp(logs - factor * self.sizes)

    def _knapsack(self, totals: np.ndarray) -> np.ndarray:
        """``totals[r]`` plus the weight of every length times the result for the room it leaves."""
        totals = totals.copy()
        by_length = np.zeros(self.room + 1)
        by_length[self.sizes] = self.weights
        backwards = by_length[::-1].copy()
        for room in range(1, self.room + 1):
            totals[room] += totals[:room] @ backwards[self.room - room : self.room]
        return totals

    def draw(self, n: int, random: np.random.Generator) -> np.ndarray:
        """``n`` configurations drawn by weight: a row each, of lengths and zeros."""
        room, drawn = np.full(n, self.room), []
        while room.any():
            chosen = np.zeros(n, dtype=np.int64)
            for at in range(0, n, 512):
                here = room[at : at + 512]
                rest = here[:, None] - self.sizes
                ways = np.where(rest >= 0, self.weights * self.ends[np.maximum(rest, 0)], 0)
                point = random.random(len(here)) * self.ends[here]
                pick = (ways.cumsum(axis=1) <= point[:, None]).sum(axis=1)
                fits = (pick < len(self.sizes)) & (here > 0)
                pick = self.sizes[np.minimum(pick, len(self.sizes) - 1)]
                chosen[at : at + 512] = np.where(fits & (pick <= here), pick, 0)
            drawn.append(chosen)
            room = np.where(chosen > 0, room - chosen, 0)
        return np.stack(drawn, axis=1)


def _within_supply(drawn: np.ndarray, times: int, left: np.ndarray) -> np.ndarray:
    """Which configurations can be used ``times`` times, taken in order, without overuse."""
    slots, owner = drawn.ravel(), np.repeat(np.arange(len(drawn)), drawn.shape[1])
    order = np.argsort(slots, kind="stable")
    slots, owner = slots[order], owner[order]
    nth = np.arange(len(slots)) - np.searchsorted(slots, slots) + 1
    kept = np.ones(len(drawn), dtype=bool)
    kept[owner[(slots > 0) & (nth * times > left[slots])]] = False
    return kept & drawn.any(axis=1)


def plan_sequences(supply: dict[int, int], room: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for ``supply[length]`` pieces of every length in as few sequences as possible.

    A row places the pieces of one ``length`` from number ``first`` on: ``each`` of them in
    every one of ``times`` sequences from ``sequence`` on, side by side from ``offset``. The
    number of rows grows with the logarithm of the number of pieces.
    """
    left = np.zeros(room + 1, dtype=np.int64)
    for length, count in supply.items():
        left[length] = count
    random = np.random.default_rng(0)
    plan = [(np.array([room]), int(left[room]))] if left[room] else []
    left[room] = 0
    while left.any():
        sizes = np.flatnonzero(left)
        weights = _Weights(sizes, left[sizes].astype(float), room)
        per_sequence = left.sum() / weights.sequences
        most = int(max(1, min(_DRAWN, _SLOTS / per_sequence, weights.sequences)))
        times, last = max(1, int(weights.sequences / most)), weights.sequences < 2 * most
        drawn = weights.draw(most, random)
        if last:
            drawn = drawn[drawn.sum(axis=1) == room]
        kept = _within_supply(drawn, times, left)
        while times > 1 and kept.mean() < 0.1:
            times //= 2
            kept = _within_supply(drawn, times, left)
        used = np.bincount(drawn[kept].ravel(), minlength=room + 1) * times
        used[0] = 0
        left -= used
        plan += [(row[row > 0], times) for row in drawn[kept]]
        if last or not kept.any():
            break
    plan += [(np.array(row), 1) for row in _fullest_first(left, room)]
    return _as_table(plan, room)


def _fullest_first(left: np.ndarray, room: int) -> list[list[int]]:
    """Sequences for the last pieces: longest piece first, each where it leaves least room."""
    rooms: list[tuple[int, int]] = []
    rows: list[list[int]] = []
    for length in np.repeat(np.arange(len(left)), left)[::-1].tolist():
        at = bisect_left(rooms, (length, -1))
        rest, row = rooms.pop(at) if at < len(rooms) else (room, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(length)
        if rest > length:
            insort(rooms, (rest - length, row))
    return rows


def _as_table(plan: list[tuple[np.ndarray, int]], room: int) -> pd.DataFrame:
    rows, taken, sequence = [], np.zeros(room + 1, dtype=np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length, each in zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))):
            rows.append((length, int(taken[length]), each, times, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(
        rows, columns=["length", "first", "each", "times", "sequence", "offset"], dtype="int64"
    ).sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as possible.

    ``pieces`` has a column ``length`` from 1 to ``sequence_tokens``; other columns stay as
    they are, but ``sequence_id`` and ``offset`` are replaced. Repeated rows are pieces of
    their own. Sequences have no gaps. An empty table stays empty.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = materialise(pieces.select(*kept), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, sequence_tokens)
    lengths = plan["length"].to_numpy()
    first_row = np.searchsorted(lengths, np.arange(sequence_tokens + 2))
    first, each, sequence, offset = (
        plan[c].to_numpy() for c in ("first", "each", "sequence", "offset")
    )

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        row = np.empty(len(length), dtype=np.int64)
        for size in np.unique(length):
            mine = length == size
            low, high = first_row[size], first_row[size + 1]
            row[mine] = low + np.searchsorted(first[low:high], number[mine], side="right") - 1
        nth = number - first[row]
        return pd.DataFrame(
            {
                "sequence_id": sequence[row] + nth // each[row],
                "offset": offset[row] + nth % each[row] * length,
            }
        )

    numbered = with_positions(pieces, ["length"], [F.xxhash64(*_hashable(pieces))])
    return numbered.withColumn("place", place("length", "position")).select(*kept, "place.*")


def _hashable(frame: DataFrame) -> list[str]:
    """Plain columns, by whose hash pieces of one length are shuffled."""
    return [name for name, kind in frame.dtypes if not kind.startswith(("array", "map", "struct"))]


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, from packed pieces with ``ids``: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packing_report(
    spark: SparkSession, root: str, tokenizer: str | None = None
) -> DataFrame:
    """Place of every piece of every document in sequences of ``SEQUENCE_TOKENS`` tokens.

    ``tokenizer`` defaults to the file word_bpe_49k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(read(spark, root, "documents"), path, with_ids=False))
