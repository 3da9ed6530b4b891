"""Dataset manifest, sequence packing and resampling on small made-up rows."""

import math
import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velofleet.llm import merkle_manifest, sequence_packing, target_resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, length string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n, words=300):
    """Made-up text of ``n`` random words."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: line ends, odd texts, NULLs, repeated rows and clashing columns."""
    texts = [prose(i, 10 + i, 40) + "\n" + prose(i + 99, 25) for i in range(45)]
    texts += [None, "", " \n ", "same " * 30, "same " * 30, prose(7, 9000), "Café\x1c d’été\U0001f600!\x01 <|endoftext|>"]
    sources = ["a", None, "b", "a", "é", ""]
    found = [(i, t, "en", sources[i % 6] if i < 40 else "a", i, "clash", "clash") for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, change=lambda text: text):
    doc, text, lang, source, n_chars = row[:5]
    values = [doc, source, lang, n_chars, None if text is None else change(text)]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """Root of ``digests`` and, for each of them, the digests beside its path, as (left, right)."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for leaf_no, place in enumerate(at):
            run, own = runs[place // 3], place % 3
            paths[leaf_no].append(("".join(run[:own]), "".join(run[own + 1 :])))
        at, digests = [place // 3 for place in at], [sha(*run) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("block_levels", [8, 1])
def test_manifest_matches_a_tree_built_in_one_place(documents, rows, block_levels):
    """Blocks of one level make every message pass through a table."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append((-1 if row[0] is None else row[0], leaf(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([value for _, value in sorted(by_source[s])]) for s in order]
    root, upper = climb([subroot for subroot, _ in trees])
    expected = set()
    for source, (subroot, paths), above in zip(order, trees, upper):
        for (_, value), path in zip(sorted(by_source[source]), paths):
            expected.add((value, subroot, root, tuple(path + above)))
    found = merkle_manifest.merkle_manifest(documents, block_levels=block_levels)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "length", "leaf", "subroot", "root", "left", "right"]
    got = found.collect()
    assert len(got) == len(rows)
    assert {(r.leaf, r.subroot, r.root, tuple(zip(r.left, r.right))) for r in got} == expected


def test_manifest_notices_tampering(documents, rows):
    changed = {row[0]: leaf(row, lambda text: text.replace("\n", "")) for row in rows}
    added = merkle_manifest.leaf_digest(
        F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.replace("text", F.lit("\n"), F.lit(""))
    )
    found = merkle_manifest.merkle_manifest(documents.withColumn("changed", added))
    folded = merkle_manifest.folded(F.col("changed"), F.col("left"), F.col("right"))
    for row in found.withColumn("folded", folded).collect():
        assert row.changed == changed[row.doc_id]
        assert (row.folded == row.root) == (row.changed == row.leaf)


def test_pieces_hold_the_tokens_of_every_text(spark, documents, rows):
    rows = [*rows, (500, "Abc, def\n" * 150_000, None, None, None, None, None)]
    documents = documents.union(spark.createDataFrame(rows[-1:], SCHEMA))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = sequence_packing.token_pieces(documents, path, 512)
    packed = sequence_packing.pack_pieces(pieces.withColumn("offset", F.lit("clash")), 512).cache()
    texts = {}
    for row in rows:
        ids = plain.encode(row[1] or "", add_special_tokens=False).ids + [1]
        texts.setdefault(row[0], [ids, 0])[1] += 1
    expected = sorted(
        (doc or -1, at // 512, at, ids[at : at + 512])
        for doc, (ids, times) in texts.items() for at in range(0, len(ids), 512) for _ in range(times)
    )
    got = packed.collect()
    assert sorted((r.doc_id or -1, r.piece, r.start, r.ids) for r in got) == expected
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    sequences = {r.sequence_id: r.ids for r in sequence_packing.packed_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in got)
    total = sum(r.length for r in got)
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= 512
    assert len(sequences) <= math.ceil(total / 512) + 1


def test_words_are_looked_up_once_for_many_texts(monkeypatch):
    """Also if capitals or marks differ, white space is odd, or long texts are cut into parts."""
    looked_up = []

    class Counted(sequence_packing._WordTokens):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Counted(path)
    monkeypatch.setattr(sequence_packing, "_word_tokens", lambda path: known)
    texts = ["", " ", "Don't,\tstop\r\nA\x0bb\x0cc\x1cd\x85e\xa0f  g\u2003h", *(prose(i, 500, 40) for i in range(20)), ""]
    texts += ["Stop stop, STOP. (stop)", "a-'s 'tis it's, x=\u0338 A\u030a, 3.5% <|x|> ΑΣ, \x01a,\x01"]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    expected = [[*plain.encode(text, add_special_tokens=False).ids, 1] for text in texts]

    def found():
        return [np.frombuffer(ids, "<u4").tolist() for ids in sequence_packing._token_ids(iter(texts), path)]

    assert found() == expected
    assert len(looked_up) == len(set(looked_up)) < 90
    assert [word for word in looked_up if "stop" in word.lower()] == ["stop", "(stop"]
    monkeypatch.setattr(sequence_packing, "SLICE_CHARS", 300)
    monkeypatch.setattr(sequence_packing, "KNOWN_WORDS", 10)
    assert found() == expected
    assert [len(ids) for ids in sequence_packing._token_ids(iter(["", ""]), path)] == [4, 4]


def used(plan, room):
    """Pieces placed per length, after checking that every sequence is gapless and fits."""
    filled, placed = {}, {}
    for row in plan.itertuples():
        assert row.first == placed.get(row.length, 0)
        placed[row.length] = row.first + row.each * row.times
        filled.setdefault((row.sequence, row.times), []).append((row.offset, row.each * row.length))
    after = 0
    for (sequence, times), parts in sorted(filled.items()):
        assert sequence == after
        after, end = sequence + times, 0
        for offset, width in sorted(parts):
            assert offset == end
            end += width
        assert end <= room
    return placed, after


@pytest.mark.parametrize(
    "supply, most",
    [
        ({}, 0),
        ({64: 5}, 5),
        ({40: 1000}, 1000),
        ({1: 6400}, 100),
        ({63: 1000, 1: 1000}, 1000),
        ({33: 900, 31: 900, 20: 3}, 901),
        ({length: 1 for length in range(1, 65)}, 33),
        ({length: 1_000_003 * (1 + length % 5) for length in range(1, 40)}, None),
    ],
)
def test_plans_use_few_sequences(supply, most):
    placed, n = used(sequence_packing.plan_sequences(supply, 64), 64)
    assert placed == supply
    bound = math.ceil(sum(length * count for length, count in supply.items()) / 64)
    assert n <= (most if most is not None else 1.001 * bound + 1)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, documents, rows, longest):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    target = [prose(500 + i, 50, 30) for i in range(5)] + [None, "W1 w2"]

    def buckets(text):
        words = WORD.findall((text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]

    here, there = ([buckets(text) for text in texts] for texts in ([r[1] for r in rows], target))
    corpus = np.bincount([b for _, found in here for b in found], minlength=500).tolist()
    wanted = np.bincount([b for _, found in there for b in found], minlength=500).tolist()
    gains = [
        math.floor(1000 * math.log((t + 1) * (sum(corpus) + 500) / ((s + 1) * (sum(wanted) + 500))))
        for s, t in zip(corpus, wanted)
    ]
    scored = []
    for row, (n_words, found) in zip(rows, here):
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        score = None
        if row[0] is not None:
            h = int(sha(f"7:{row[0]}")[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((row[0], n_words, len(found), weight, score))
    able = sorted((s for s in scored if s[0] is not None and s[1] >= 20), key=lambda s: (-s[4], s[0]))
    drawn = able[: 30 * len(able) // 100]
    expected = [(*s, i + 1) for i, s in enumerate(drawn)]
    table = spark.createDataFrame([(text,) for text in target], "text string")
    found = target_resampling.resample(documents, table, 30, 20, longest, 500, seed=7).collect()
    assert sorted((tuple(r) for r in found if r.rank), key=lambda r: r[5]) == expected
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, scored))


def test_empty_tables(documents):
    none = documents.where("false")
    assert merkle_manifest.merkle_manifest(none).count() == 0
    assert sequence_packing.pack_pieces(none.select(F.lit(1).alias("length"))).count() == 0
    assert target_resampling.resample(none, none).count() == 0
    assert target_resampling.resample(documents, none).where("rank is not null").count() > 0
