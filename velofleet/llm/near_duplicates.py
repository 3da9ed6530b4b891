"""Near-duplicate documents: a Jaccard join over word n-grams through a MinHash LSH forest.

Every text is a set of five-word shingles. A forest of prefix tries over MinHash signatures
proposes groups of texts that may be similar; inside a group the exact Jaccard similarity of
every pair is then computed in blocks, from the whole texts. Blocks report links counted per
text and a spanning set of links, never the pairs, so output stays linear in the input even
for one group of very many copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm import words
from velofleet.llm.components import connected_components
from velofleet.llm.tables import materialise, read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
LONGEST_PREFIX = 16
RECALL = 0.995

# A verification block holds about this many texts and bytes; larger groups are split into
# blocks and every pair of blocks is verified in a task of its own.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20

# Size limit of the filter that finds the texts to verify: 16 MB.
FILTER_BITS = 1 << 27

_numbers = np.random.default_rng(20240229)
_FACTORS = _numbers.integers(1 << 32, size=TREES * LONGEST_PREFIX, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _numbers.integers(1 << 32, size=TREES * LONGEST_PREFIX, dtype=np.uint32)
_LEVELS = words.mix(np.arange(1, LONGEST_PREFIX + 1, dtype=np.uint64)) | np.uint64(1)
_TREES = words.mix(np.arange(1001, 1001 + TREES, dtype=np.uint64))


def prefix_length(
    similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES
) -> int:
    """The longest trie prefix at which pairs at the threshold still reach the target recall.

    A pair of similarity s shares a prefix of length r in one tree with probability s**r.
    Matching starts at the full depth of the tries, where buckets are purest, and gives up
    one level at a time until enough pairs are found.
    """
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and the n + 1 offsets between texts.

    Words are runs without white space, compared without regard to the case of A-Z. A text
    shorter than a shingle is one shingle; a text without words has none.
    """
    found = words.find_words(texts, lower=True)
    n_words = np.diff(found.first)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    begins = words.spread(found.first[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, SHINGLE_WORDS), counts)
    return words.run_hashes(found.hashes, begins, lengths), np.append(0, np.cumsum(counts))


def _trie_keys(members: np.ndarray, length: int) -> np.ndarray:
    """One key per tree: the first ``length`` MinHash values of that tree, hashed."""
    low = (members ^ (members >> np.uint64(32))).astype(np.uint32)
    used = TREES * length
    least = np.full(used, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        part = np.multiply.outer(low[at : at + 1024], _FACTORS[:used])
        part += _SHIFTS[:used]
        np.minimum(least, part.min(axis=0), out=least)
    prefix = least.reshape(TREES, length).astype(np.uint64)
    return words.mix((prefix * _LEVELS[:length]).sum(axis=1, dtype=np.uint64) ^ _TREES)


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                hashes, offsets = shingles(texts)
                n = len(offsets) - 1
                node = np.zeros(n, dtype=np.uint64)
                keys = np.zeros((n, TREES), dtype=np.uint64)
                for i in range(n):
                    members = np.unique(hashes[offsets[i] : offsets[i + 1]])
                    if len(members):
                        node[i] = words.mix(members).sum(dtype=np.uint64)
                        keys[i] = _trie_keys(members, length)
                empty = np.diff(offsets) == 0
                ends = np.append(0, np.cumsum(np.where(empty, 0, TREES)))
                rows = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_key"),
                        pa.array(words.signed(node), mask=empty),
                        pa.array(np.diff(texts.offsets)),
                        words.lists(words.signed(keys[~empty].ravel()), ends),
                    ],
                    names=["doc_id", "text_key", "node", "n_bytes", "keys"],
                )

    return sign


_SIGNED = "doc_id long, text_key long, node long, n_bytes long, keys array<long>"


class _Block:
    """Texts of one pair of blocks, gathered from a sorted stream of rows."""

    def __init__(self) -> None:
        self.nodes, self.copies, self.side, self.members = [], [], [], []

    def verify(self, crossed: bool, similarity: float) -> tuple[np.ndarray, ...]:
        """Node, smallest linked node and number of linked documents, for texts with links."""
        nodes, first = np.unique(np.array(self.nodes, dtype=np.int64), return_index=True)
        copies = np.array(self.copies, dtype=np.float64)[first]
        side = np.array(self.side)[first]
        members = [self.members[i] for i in first]
        sizes = np.array([len(m) for m in members], dtype=np.float64)
        _, code, count = np.unique(
            np.concatenate(members), return_inverse=True, return_counts=True
        )
        owner = np.repeat(np.arange(len(nodes)), sizes.astype(np.int64))
        shared = count > 1
        column = np.cumsum(shared) - 1
        held = shared[code]
        owner, code = owner[held], column[code[held]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        common = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
        width = 4096
        for low in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(code, [low, low + width])
            present = np.zeros((len(nodes), width), dtype=np.float32)
            present[owner[a:b], code[a:b] - low] = 1
            common += present @ present.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if crossed:
            linked &= side[:, None] != side[None, :]
        label = np.arange(len(nodes))
        while True:
            low = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(axis=1))
            low = low[low]
            if (low == label).all():
                break
            label = low
        some = linked.any(axis=1)
        return nodes[some], nodes[label[some]], (linked @ copies)[some].astype(np.int64)


def _verify(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, _Block()

        def close() -> Iterator[pa.RecordBatch]:
            if len(block.nodes) > 1:
                found = block.verify(key[1] != key[2], similarity)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in found], names=["node", "root", "n_links"]
                    )

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("part", "low", "high"))))
            nodes, copies, side = (
                batch.column(c).to_pylist() for c in ("node", "copies", "block")
            )
            for texts in words.slices(batch.column("text")):
                hashes, offsets = shingles(texts)
                for i in range(len(offsets) - 1):
                    row = texts.first + i
                    if keys[row] != key:
                        yield from close()
                        key, block = keys[row], _Block()
                    block.nodes.append(nodes[row])
                    block.copies.append(copies[row])
                    block.side.append(side[row])
                    block.members.append(np.unique(hashes[offsets[i] : offsets[i + 1]]))
        yield from close()

    return verify


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """``doc_id``, ``text_key``, ``class_id``, ``n_links`` for every row of ``documents``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``; ``n_links`` counts the other documents linked to a row, copies included.
    ``class_id`` is the smallest doc_id of all documents joined by links. A document without
    words, NULL text included, has no links and is a class of its own. Repeated rows count as
    copies. ``text_key`` is a hash of the text, which tells apart rows that share a doc_id.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = materialise(
        texts.mapInArrow(_sign(prefix_length(similarity, recall)), _SIGNED), "signatures"
    )
    # Texts with equal shingle sets are one node from here on.
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "text_key", "n_bytes")).alias("sample"),
    )
    entries = signed.select("node", F.explode("keys").alias("key"))
    # Written first, so that the join below is free to split a bucket of very many texts.
    heads = materialise(
        entries.groupBy("key")
        .agg(F.min("node").alias("head"), F.max("node").alias("tail"))
        .where("head < tail")
        .select("key", "head"),
        "bucket-heads",
    )
    near = entries.join(heads, "key").where("node != head")
    parts = connected_components(near.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = materialise(_verified(texts, nodes, parts, similarity), "verified")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = (
        nodes.join(counted, "node", "left")
        .join(classes, "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("class"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "first_id",
        )
    )
    least = known.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return (
        signed.select("doc_id", "text_key", "node")
        .join(known.join(least, "class").select("node", "class_id", "n_links"), "node", "left")
        .select(
            "doc_id",
            "text_key",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias(
                "class_id"
            ),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def _might_hold(keys: DataFrame):
    """A test that is true for every key in ``keys`` and false for most others.

    It is a Bloom filter of at most ``FILTER_BITS`` bits, so texts without candidates are
    dropped where they are read, however many there are. The join that follows is exact.
    """
    n_bits = 1 << 10
    wanted = 16 * keys.count()
    while n_bits < min(wanted, FILTER_BITS):
        n_bits *= 2
    places = F.explode(F.array(*(F.pmod(F.shiftright("key", s), F.lit(n_bits)) for s in (0, 31))))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words_set = (
        keys.select(places.alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(n_bits // 64, dtype=np.int64)
    bits[words_set["word"].to_numpy(dtype=np.int64)] = words_set["bits"].to_numpy(dtype=np.int64)

    @F.arrow_udf("boolean")
    def might_hold(column: pa.Array) -> pa.Array:
        key = column.to_numpy(zero_copy_only=False)
        found = np.ones(len(key), dtype=bool)
        for shift in (0, 31):
            place = (key >> shift) & (n_bits - 1)
            found &= (bits[place >> 6] >> (place & 63)) & 1 == 1
        return pa.array(found)

    return might_hold


def _verified(
    texts: DataFrame, nodes: DataFrame, parts: DataFrame, similarity: float
) -> DataFrame:
    """Links of every candidate part, found block by block from the whole texts."""
    members = materialise(
        parts.withColumnRenamed("component", "part").join(nodes, "node"), "part-members"
    )
    sizes = members.groupBy("part").agg(
        F.ceil(
            F.greatest(
                F.count("*") / BLOCK_TEXTS, F.sum("sample.n_bytes") / BLOCK_BYTES, F.lit(1)
            )
        ).alias("n_blocks")
    )
    placed = members.join(sizes, "part").select(
        F.col("sample.doc_id").alias("doc_id"),
        F.col("sample.text_key").alias("text_key"),
        "node",
        "copies",
        "part",
        "n_blocks",
        F.pmod(F.xxhash64("node"), "n_blocks").alias("block"),
    )
    placed = materialise(placed, "part-blocks")
    key = F.xxhash64("doc_id", "text_key")
    texts = texts.where(_might_hold(placed.select(key.alias("key")))(key))
    same = texts["doc_id"].eqNullSafe(placed["doc_id"]) & (
        texts["text_key"] == placed["text_key"]
    )
    opposite = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    paired = (
        texts.join(placed, same)
        .select("part", "node", "copies", "block", "text", opposite.alias("other"))
        .select(
            "part",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "node",
            "copies",
            "block",
            "text",
        )
    )
    by = ("part", "low", "high")
    return paired.repartition(*by).sortWithinPartitions(*by).mapInArrow(
        _verify(similarity), "node long, root long, n_links long"
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicate_classes(read(spark, root, "documents")).drop("text_key")
