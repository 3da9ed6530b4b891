"""Document operators on small made-up rows, against brute force and held-out labels."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.benchmark_overlap import benchmark_overlap
from velofleet.llm.language_id import fit_languages, identify_languages
from velofleet.llm.language_model import fit_language_model, score_texts
from velofleet.llm.near_duplicates import near_duplicate_classes
from velofleet.llm.quality_ranking import fit_quality, score_quality, text_features
from velofleet.llm.repeated_spans import remove_repeated_spans
from velofleet.llm.source_mixing import mix_sources, source_weights
from velofleet.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed, n, words=400):
    """Made-up text of ``n`` random words."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, shared passages, odd texts, NULLs and repeated rows."""
    base, passage = prose(1, 300), prose(2, 80)
    edited = base.split()
    edited[150] = "changed"
    rows = [
        (1, base), (2, " ".join(edited)), (3, base), (4, prose(3, 90) + " " + passage),
        (5, passage + "\n" + prose(4, 60)), (6, None), (7, ""), (8, " \n "), (9, "one two"),
        (10, "One  two"), (11, "same " * 400), (12, "same " * 300), (None, base), (13, prose(5, 3000)),
        (14, "1234 !!"), (14, "1234 !!"), (15, "café \x1c naïve \U0001f600"),
    ]
    return spark.createDataFrame([(i, t, None, None, "clash") for i, t in rows], SCHEMA).cache()


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    rows = documents.select("doc_id", "text").collect()
    sets = [shingle_set(r.text) for r in rows]
    found = near_duplicate_classes(documents).collect()
    assert len(found) == len(rows)
    links = {(r.doc_id, r.n_links) for r in found}
    for i, row in enumerate(rows):
        near = sum(
            1 for j, other in enumerate(sets)
            if i != j and other and len(sets[i] & other) >= 0.8 * len(sets[i] | other)
        )
        assert (row.doc_id, near) in links
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1
    assert classes[9] == classes[10] == 9
    assert [classes[i] for i in (4, 5, 6, 7, 13)] == [4, 5, 6, 7, 13]


def test_pairs_near_the_threshold_are_found(spark):
    """Made-up pairs of texts whose similarity is just above 0.8."""
    rows = []
    for i in range(300):
        words = prose(i + 1000, 200, 5000).split()
        rows.append((2 * i, " ".join(words)))
        for at in (20, 70, 120, 170):
            words[at] = "changed"
        rows.append((2 * i + 1, " ".join(words)))
    sets = [shingle_set(text) for _, text in rows[:2]]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.83
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.doc_id % 2 and r.class_id == r.doc_id - 1 for r in found) >= 0.98 * 300


def test_repeated_spans_match_brute_force(documents):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in documents.collect()]
    first = {}
    for doc, words in rows:
        for i in range(len(words) - 49):
            if doc is not None:
                key = tuple(words[i : i + 50])
                first[key] = min(first.get(key, doc), doc)
    found = remove_repeated_spans(documents)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed", "kept_text"]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in found.collect())
    expected = []
    for doc, words in rows:
        gone = set()
        for i in range(len(words) - 49):
            if doc is not None and first[tuple(words[i : i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((doc or 0, len(words), len(gone), kept))
    assert got == sorted(expected)


def test_benchmark_overlap_matches_brute_force(spark, documents):
    items = [(1, prose(2, 80)[40:200]), (2, "one two"), (3, "same " * 25), (4, None), (5, "!!"), (1, "ONE, two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    windows = {}
    for item, text in items:
        words = word.findall((text or "").translate(lower))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    found = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_overlap(documents, benchmark).collect()}
    for row in documents.collect():
        words = word.findall((row.text or "").translate(lower))
        hit, held = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    held |= windows[tuple(words[i : i + n])]
        assert (row.doc_id, len(words), len(hit), tuple(sorted(held))) in found


def test_mix_meets_weights_and_budget(spark):
    rows = [(i, prose(i, 50), None, "big" if i % 10 else ("small" if i % 20 else None), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, flattening=0.8)
    got = mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("w")).collect()
    assert len(got) == 3 and abs(sum(r.w for r in got) - 1) < 1e-9
    assert all(abs(r.n - r.w * 20_000) < 50.001 for r in got)
    assert mixed.select("doc_id", "epoch").distinct().count() == mixed.count()
    sizes = spark.createDataFrame([("a", 90), ("b", 10)], "source string, tokens long")
    uncapped = {r.source: r.weight for r in source_weights(sizes, 1.0, 1.0, 100.0)[0].collect()}
    capped = {r.source: r.weight for r in source_weights(sizes, 1.0, 1.0, 2.0)[0].collect()}
    assert uncapped["b"] == pytest.approx(0.5) and capped["b"] == pytest.approx(0.2, abs=1e-4)


def test_language_of_held_out_texts(spark):
    """Made-up languages: words over different letters."""
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=5)) for _ in range(40))

    rows = [(i, text(i, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", None, "") for i in range(60)]
    model = fit_languages(spark.createDataFrame(rows[:40], SCHEMA))
    odd = [(90, None, None, None, ""), (91, "12 !", None, None, "")]
    found = identify_languages(spark.createDataFrame(rows[40:] + odd, SCHEMA), model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)


def test_toxicity_finds_the_sentence(spark):
    """Made-up insult: the word "zorgish" stands for offensive language."""
    rows = []
    for i in range(120):
        bad = i % 3 == 0
        said = prose(i, 8) + ". " + ("you zorgish thing. " if bad else "") + prose(i + 500, 9) + "."
        rows.append((i, said, int(bad), int(not bad)))
    rows += [(200, None, 0, 1), (201, "", 0, 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = fit_toxicity(labelled.where("doc_id < 80"), labelled)
    found = score_toxicity(labelled, model).where("doc_id >= 80").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)
    assert all(not r.toxic or r.offending == ["you zorgish thing"] for r in found)


def test_quality_ranks_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "!!! ").upper(), i % 2) for i in range(80)]
    labelled = spark.createDataFrame(rows + [(99, None, 0)], "doc_id long, text string, quality int")
    model = fit_quality(labelled.where("doc_id < 50"), labelled)
    found = score_quality(labelled, model).where("doc_id between 50 and 80").collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in found)


def test_quality_counts_every_label_and_pair(spark):
    """More made-up texts than one batch holds, with labels that only partly follow from them."""
    pick = random.Random(7)
    rows = [(i, prose(i, 5 + i % 9), int(pick.random() < 0.3 + 0.05 * (i % 9))) for i in range(12_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(labelled, labelled)
    features = np.concatenate([text_features(t) for t in words.slices(pa.array([r[1] for r in rows]))])
    assert model.mean == pytest.approx(features.mean(axis=0, dtype=float), abs=1e-6)
    good = np.array([r[2] for r in rows], dtype=bool)
    assert (model.scores(features) >= 0.5).sum() == good.sum()
    # At the best weights the slope over all pairs is zero but for the ridge.
    x, raw = model.standardised(features), model.raw(features)
    lost = 1 / (1 + np.exp(raw[good][:, None] - raw[~good]))
    slope = (lost.sum(axis=1) @ x[good] - lost.sum(axis=0) @ x[~good]) / lost.size
    assert np.abs(slope - 1e-3 * model.weights).max() < 1e-3


def test_language_model_scores(documents):
    import math
    from collections import Counter

    model = fit_language_model(documents.where("doc_id % 2 = 1"))
    rows = documents.collect()
    tokens = {r.text: (r.text or "").encode().lower().split() + [None] for r in rows}
    seen = Counter(t for r in rows if r.doc_id and r.doc_id % 2 for t in tokens[r.text])
    total = sum(seen.values())
    assert model.train_tokens == total
    found = {(r.doc_id, r.n_tokens, r.n_known): r for r in score_texts(documents, model).collect()}
    for row in rows:
        own = tokens[row.text]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in own)
        got = found[row.doc_id, len(own), sum(t in seen for t in own)]
        assert got.base_score == pytest.approx(base)
        assert got.score < 0


def test_language_model_learns_which_word_follows(spark):
    """Made-up texts in which every word has one successor, all with the same spelling class."""
    names = [f"{a}{b}n" for a in "bcdfg" for b in "aeio"]
    pick = random.Random(6)

    def text(follow):
        words = [pick.choice(names)]
        while len(words) < 60:
            words.append(names[(names.index(words[-1]) * 3 + 1) % 20] if follow and pick.random() < 0.9 else pick.choice(names))
        return " ".join(words)

    rows = [(i, text(True)) for i in range(1200)] + [(5000 + i, text(i % 2)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs.where("doc_id >= 5000"), fit_language_model(docs.where("doc_id < 5000"))).collect()
    gains = {r.doc_id % 2: [] for r in found}
    for r in found:
        gains[r.doc_id % 2].append((r.score - r.base_score) / r.n_tokens)
    assert min(gains[1]) > 0.3 and max(gains[0]) < 0


def test_empty_tables(spark, documents):
    none = documents.where("false")
    labelled = none.select("doc_id", "text", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert near_duplicate_classes(none).count() == 0
    assert remove_repeated_spans(none).count() == 0
    assert mix_sources(none).count() == 0
    assert benchmark_overlap(documents, none.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 0
    languages = identify_languages(documents, fit_languages(none)).collect()
    assert {r.lang_pred for r in languages} == {"und"}
    assert score_toxicity(documents, fit_toxicity(labelled, documents)).where("score >= 0.5").count() == 0
    assert score_quality(documents, fit_quality(labelled, documents)).count() == documents.count()
    assert score_texts(documents, fit_language_model(none)).where("n_known > 0").count() == 0

