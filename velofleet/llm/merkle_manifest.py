"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf of its source's tree, and the roots of the sources are the leaves of one
more tree. Both sweeps over these trees process nodes in the order of their labels (level,
then place) and forward what later nodes need through a priority queue with the label of the
receiver as its key. On the way up the queue delivers digests of children to their parent. On
the way down it delivers to every node the siblings above it, which are the end of its proof.

The queue is external. A task sweeps a block, the subtree below one node, with a queue in
memory; messages that leave a block are rows of a table, which Spark sorts by receiver. A
block holds a few thousand nodes, so a few such tables serve any dataset.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velofleet.llm.tables import in_fold, materialise, read
from velofleet.operators.spread import with_positions

# Children of a node, and levels of a block, which has 3**8 = 6,561 nodes at its bottom.
ARITY = 3
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ADDED = ("leaf", "subroot", "root", "left", "right")

# From a node to the root: the digests before and after its own on every level.
_Path = tuple[tuple[str, str], ...]


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """Hex sha256 of a row: every value after its length in bytes, ``-`` for NULL."""
    values = [field.cast("string") for field in fields]
    return F.sha2(
        F.concat(
            *(
                F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                for v in values
            )
        ),
        256,
    )


def _levels(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while ARITY**levels < size:
        levels += 1
    return levels


def _sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest of the node ``levels`` above ``digests``, and the children of every node there.

    Nodes are labelled by their level above the digests and their place in it.
    """
    children: dict[tuple[int, int], list[str]] = {}
    if not levels:
        return digests[0], children
    queue = [(1, i // ARITY, i, value) for i, value in enumerate(digests)]
    while True:
        level, place = label = queue[0][:2]
        run = children[label] = []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        if level == levels:
            return _digest(*run), children
        heapq.heappush(queue, (level + 1, place // ARITY, place, _digest(*run)))


def _sweep_down(
    children: dict[tuple[int, int], list[str]], levels: int, above: _Path
) -> list[_Path]:
    """Paths of the bottom nodes of a block, in order; ``above`` is that of its top node."""
    queue, paths = [(-levels, 0, above)], []
    while queue:
        level, place, path = heapq.heappop(queue)
        if not level:
            paths.append(path)
            continue
        run = children[-level, place]
        for i in range(len(run)):
            beside = ("".join(run[:i]), "".join(run[i + 1 :]))
            heapq.heappush(queue, (level + 1, place * ARITY + i, (beside, *path)))
    return paths


def _in_blocks(nodes: DataFrame, width: int) -> GroupedData:
    block = F.floor(F.col("position") / width)
    return nodes.withColumn("block", block).groupBy("tree", "block")


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The top node of every block of ``nodes``.

    Nodes are ``tree``, ``position`` in their level, ``size`` of that level, and ``digest``.
    """

    width = ARITY**block_levels

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, position, size = (table[c][0].as_py() for c in ("tree", "position", "size"))
        top, _ = _sweep_up(table["digest"].to_pylist(), min(block_levels, _levels(size)))
        row = {"tree": tree, "position": position // width, "size": -(-size // width)}
        return pa.Table.from_pylist([row | {"digest": top}])

    narrow = nodes.select("tree", "position", "size", "digest")
    return _in_blocks(narrow, width).applyInArrow(
        up, "tree string, position long, size long, digest string"
    )


def _with_paths(nodes: DataFrame, tops: DataFrame, block_levels: int) -> DataFrame:
    """``nodes`` with ``left``, ``right`` and ``roots``, given those of their blocks' top nodes.

    ``left`` and ``right`` hold the digests beside the path from a node to the root, and
    ``roots`` is whatever every node below a root should know.
    """

    def down(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.drop(["block"]).sort_by("position")
        levels = min(block_levels, _levels(table["size"][0].as_py()))
        _, children = _sweep_up(table["digest"].to_pylist(), levels)
        above = tuple(zip(top["left"][0].as_py(), top["right"][0].as_py()))
        paths = _sweep_down(children, levels, above)
        texts = pa.list_(pa.string())
        return (
            table.append_column("roots", top["roots"].take(pa.array([0] * len(paths))))
            .append_column("left", pa.array([[step[0] for step in path] for path in paths], texts))
            .append_column("right", pa.array([[step[1] for step in path] for path in paths], texts))
        )

    schema = StructType([*nodes.schema, *(tops.schema[c] for c in ("roots", "left", "right"))])
    messages = tops.select("tree", F.col("position").alias("block"), "roots", "left", "right")
    blocks = _in_blocks(nodes, ARITY**block_levels)
    return blocks.cogroup(messages.groupBy("tree", "block")).applyInArrow(down, schema)


def _grow(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """``leaves`` of all trees, the tops of their blocks, the tops above those, up to the roots."""
    sizes = leaves.groupBy("tree").agg((F.max("position") + 1).alias("size"))
    levels = [materialise(leaves.join(sizes, "tree"), "leaves")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1 or len(levels) == 1:
        levels.append(materialise(_tops(levels[-1], block_levels), "tree-nodes"))
        size = -(-size // ARITY**block_levels)
    return levels


def _deliver(levels: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """The lowest of ``levels`` with paths; ``tops`` holds those of the roots."""
    for nodes in reversed(levels[1:-1]):
        tops = materialise(_with_paths(nodes, tops, block_levels), "tree-paths")
    return _with_paths(levels[0], tops, block_levels)


def merkle_manifest(
    rows: DataFrame, fields: Sequence[str] = FIELDS, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``rows`` without their ``text``, with ``leaf``, ``subroot``, ``root`` and a proof each.

    A leaf is the digest of ``fields``, a subroot that of a source, and the root that of all
    rows. The proof is ``left`` and ``right``: for every level
    from the leaf to the root, the digests before and after its own (see ``folded``).

    Leaves of a source ascend by doc_id, NULL first, and then by digest, so the order of rows
    doesn't matter and repeated rows are leaves of their own. A NULL source is a source of its
    own and comes first. An empty table has no leaves. Input columns named like an added one
    are replaced.
    """
    kept = [c for c in rows.columns if c != "text" and c not in _ADDED]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"),
        leaf_digest(*map(F.col, fields)).alias("digest"),
        F.struct(*kept).alias("row"),
    )
    numbered = with_positions(materialise(leaves, "digests"), ["tree"], ["row.doc_id", "digest"])
    levels = _grow(numbered, block_levels)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = _grow(with_positions(subroots, ["tree"], ["of"]), block_levels)
    none = F.array().cast("array<string>")
    top = upper[-1].select(
        "tree", "position", F.col("digest").alias("roots"), none.alias("left"), none.alias("right")
    )
    sources = materialise(_deliver(upper, top, block_levels), "source-paths").select(
        F.col("of").alias("tree"),
        F.lit(0).cast("long").alias("position"),
        F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"),
        "left",
        "right",
    )
    return _deliver(levels, sources, block_levels).select(
        "row.*", F.col("digest").alias("leaf"), "roots.*", "left", "right"
    )


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(
        F.arrays_zip(left.alias("left"), right.alias("right")),
        leaf,
        lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256),
    )


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document, and whether tampering with its text would be noticed.

    Tampering deletes the line ends of every document whose id has an even crc32; the root is
    then recomputed from the changed leaf and the original proof.
    """
    documents = read(spark, root, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    changed = fields | {"text": F.replace("text", F.lit("\n"), F.lit(""))}
    tampered = F.when(in_fold(2, 0), leaf_digest(*changed.values()))
    found = merkle_manifest(documents.withColumn("tampered", tampered))
    proof = F.array_join(F.zip_with("left", "right", lambda left, right: F.concat(left, right)), "")
    shown = F.coalesce("tampered", "leaf")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof, 256).alias("proof_sha256"),
        folded(shown, F.col("left"), F.col("right")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
