"""Every stage of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, doc string"


def prose(seed, n, letters="aeioubcdlmnrst"):
    """Made-up text of ``n`` words out of 300."""
    pick, own = random.Random(seed), random.Random(letters)
    known = ["".join(own.choices(letters, k=5)) for _ in range(300)]
    return " ".join(pick.choice(known) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    passage, leaked = prose(90, 70), prose(91, 40)
    noise = random.Random(5)
    texts = {i: prose(i, 120) for i in range(30)}
    texts[30] = texts[3] + " end"
    texts[31] = prose(31, 80) + " " + passage
    texts[32] = passage + " " + prose(32, 80)
    texts[33] = prose(33, 50) + " " + leaked + " " + prose(34, 50)
    texts |= {40: None, 41: "", 42: "12 !", 43: "Oh"}
    texts[44] = " ".join("".join(noise.choices("qxzwvkjyhpgf", k=6)) for _ in range(60))
    rows = [(i, t, None if i in (5, 44) else "aa", "ab"[i % 2], len(t or ""), "s", "w", "d") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES:
        rows = stage(spark, docs, folder).collect()
        kept[name] = {r.doc_id: r for r in rows}, len(rows)
        if name != "source mixing":
            assert stage(spark, docs, folder).columns == docs.columns
        assert all((r.score, r.n_words, r.doc) == ("s", "w", "d") for r in rows)
    before = set(range(34)) | set(range(40, 45))
    languages, n = kept["language identification"]
    assert set(languages) == before - {40, 41, 42, 44} and n == len(languages) + 1
    assert languages[5].lang == "aa"
    apart, n = kept["near duplicates"]
    assert set(apart) == before - {30} and n == len(apart)
    spans, n = kept["repeated spans"]
    assert set(spans) == before and n == len(before) + 1
    assert spans[32].text == prose(32, 80) and spans[32].n_chars == len(prose(32, 80))
    assert spans[31].text.endswith(prose(90, 70))
    clean, n = kept["benchmark decontamination"]
    assert set(clean) == before - {33} and n == len(clean) + 1


def test_whole_pipeline(spark, folder):
    found = pipeline.run(spark, folder)
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert ids <= set(range(33)) | {43} and len(ids) > 20
    assert 30 not in ids and found.where(F.col("text").isNull()).isEmpty()


def test_stages_on_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert all(stage(spark, none, folder).isEmpty() for _, stage in pipeline.STAGES)
