"""Nearest neighbours by largest inner product, with an adaptive scan over dimensions.

Vectors are dealt into lists around centroids, and a query probes the lists whose centroids
are closest. Inside a list, vectors are rotated at random and stored in column blocks. After
each block of dimensions the partial distance estimates the whole one, and candidates that a
hypothesis test finds too far are given up; few are read to the last dimension. The scores
returned are exact inner products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velofleet.llm.tables import materialise, read

NEIGHBOURS = 20
QUERY_EVERY = 20

# The index is fitted on about this many vectors; every vector is indexed.
SAMPLE = 8_000
LISTS = 32
TRIALS = 200
RECALL = 0.97

# Dimensions read between two tests, and how sure a test must be (larger: surer).
COLUMN_BLOCK = 16
CERTAINTY = 2.1

# Vectors and queries that meet in one task.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 2_048


class Index:
    """A random rotation, list centroids, and how many lists a query must probe.

    Inner products become distances by one more dimension, which lifts every vector to the
    length of the longest; a query has 0 there.
    """

    def __init__(self, sample: np.ndarray, longest: float, neighbours: int) -> None:
        chance = np.random.default_rng(7)
        self.longest = longest
        width = sample.shape[1] + 1
        self.rotation = np.linalg.qr(chance.normal(size=(width, width)))[0]
        lifted = self.lift(sample)
        self.centroids = lifted[chance.permutation(len(lifted))[:LISTS]]
        for _ in range(10):
            own = self.nearest_lists(lifted, 1)[:, 0]
            for i in range(len(self.centroids)):
                if (own == i).any():
                    self.centroids[i] = lifted[own == i].mean(axis=0)
        self.probes = self._probes_needed(sample, lifted, neighbours)

    def _probes_needed(self, sample: np.ndarray, lifted: np.ndarray, neighbours: int) -> int:
        """Fewest lists in which sampled queries find enough of their true neighbours."""
        trials = sample[:TRIALS]
        scores = trials @ sample.T
        scores[np.arange(len(trials)), np.arange(len(trials))] = -np.inf
        true = np.argsort(-scores, axis=1)[:, : max(1, min(neighbours, len(sample) - 1))]
        order = self.nearest_lists(self.lift(trials, query=True), len(self.centroids))
        place = np.argsort(order, axis=1)
        own = self.nearest_lists(lifted, 1)[:, 0]
        needed = np.take_along_axis(place, own[true], axis=1)
        found = [(needed < n).mean() for n in range(1, len(self.centroids) + 1)]
        return 1 + int(np.argmax(np.array(found) >= RECALL))

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        more = np.zeros(len(vectors)) if query else np.sqrt(rest)
        return np.column_stack([vectors, more]) @ self.rotation

    def nearest_lists(self, lifted: np.ndarray, n: int) -> np.ndarray:
        far = (self.centroids**2).sum(axis=1) - 2 * lifted @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def probed_lists(
        self, queries: np.ndarray, held: np.ndarray, enough: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Lists that every query probes, one query after the other, and how many each has.

        A query goes on to further lists until those probed hold ``enough`` vectors; ``held``
        says how many each list holds.
        """
        order = self.nearest_lists(self.lift(queries, query=True), len(self.centroids))
        before = np.cumsum(held[order], axis=1) - held[order]
        chosen = (np.arange(order.shape[1]) < self.probes) | (before < enough)
        return order[chosen], chosen.sum(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed in the same order for every row, so equal vectors tie."""
    return (vectors * query).sum(axis=1)


def scan_list(
    ids: np.ndarray, vectors: np.ndarray, lifted: np.ndarray, query: np.ndarray, aim: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a list for one query: positions and exact scores, best first.

    ``lifted`` holds the rotated vectors by column, ``aim`` the rotated query. The first rows
    of the list set the distance to beat; the ``k`` best of them are never given up, so a list
    of ``k`` rows or more always gives ``k``.
    """
    width = len(lifted)
    start = min(len(ids), 4 * k)
    limit = np.inf
    sure = np.zeros(len(ids), dtype=bool)
    if start > k:
        first = ((lifted[:, :start] - aim[:, None]) ** 2).sum(axis=0)
        nearest = np.argpartition(first, k - 1)[:k]
        limit = first[nearest].max()
        sure[nearest] = True
    alive = np.arange(len(ids))
    partial = np.zeros(len(ids))
    for at in range(0, width, COLUMN_BLOCK):
        block = lifted[at : at + COLUMN_BLOCK]
        block = block if len(alive) == len(ids) else block[:, alive]
        partial = partial + ((block - aim[at : at + COLUMN_BLOCK, None]) ** 2).sum(axis=0)
        read_so_far = min(at + COLUMN_BLOCK, width)
        slack = (1 + CERTAINTY / np.sqrt(read_so_far)) ** 2 if read_so_far < width else 1 + 1e-9
        keep = partial * (width / read_so_far) <= limit * slack + 1e-12
        keep |= sure[alive]
        alive, partial = alive[keep], partial[keep]
    scores = _products(vectors[alive], query)
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def _scan(shared, k: int):
    def scan(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(vectors) and len(queries):
            ids = vectors.column("vec_id").to_numpy()
            rows = _matrix(vectors.column("embedding").combine_chunks())
            columns = np.ascontiguousarray(shared.value.lift(rows).T)
            wanted = _matrix(queries.column("query").combine_chunks())
            aims = shared.value.lift(wanted, query=True)
            for query_id, query, aim in zip(queries.column("query_id").to_pylist(), wanted, aims):
                # One more, as the query itself may be in the list.
                at, scores = scan_list(ids, rows, columns, query, aim, k + 1)
                other = ids[at] != query_id
                found[0].append(np.full(other.sum(), query_id))
                found[1].append(ids[at][other])
                found[2].append(scores[other])
        flat = [np.concatenate(x) if x else np.zeros(0) for x in found]
        return pa.table(
            {
                "query_id": pa.array(flat[0].astype(np.int64)),
                "vec_id": pa.array(flat[1].astype(np.int64)),
                "score": pa.array(flat[2].astype(np.float64)),
            }
        )

    return scan


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that take part, in double precision."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(
        embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return vectors.select("vec_id", embedding.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest rows to every query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearness is the largest inner product; ties
    go to the smaller vec_id, and a query never finds its own id. Rows without an id, NULL or
    zero vectors, and vectors with NULL or non-finite components take no part, nor do vectors
    of another length than most. Repeated rows count once. A query with fewer candidates than
    ``neighbours`` gets all of them.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    width = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    usable = usable.where(F.size("embedding") == F.lit(width or 0))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    size = usable.agg(F.count_distinct("vec_id"), F.max(squares)).first()
    # A list returns its best rows only, so repeats must not take their places.
    usable = usable.distinct()
    result = "query_id long, vec_id long, score double"
    ranked = "query_id long, rank int, vec_id long, score double"
    if not size[0]:
        return spark.createDataFrame([], ranked)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(share * size[0] < SAMPLE).orderBy("vec_id").limit(2 * SAMPLE).toArrow()
    if not len(sample):
        sample = usable.limit(1).toArrow()
    index = Index(_matrix(sample.column("embedding").combine_chunks()), size[1] ** 0.5, neighbours)
    if size[0] <= 4 * neighbours:
        index.probes = len(index.centroids)
    n_lists = len(index.centroids)
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("int")
    def own_list(embedding: pa.Array) -> pa.Array:
        if not len(embedding):
            return pa.array([], pa.int32())
        lifted = shared.value.lift(_matrix(embedding))
        return pa.array(shared.value.nearest_lists(lifted, 1)[:, 0].astype(np.int32))

    # Lists and the queries that probe them are cut into blocks by a hash, so a list that
    # holds a large part of all vectors is spread over many tasks.
    placed = materialise(
        usable.select("*", is_query.alias("is_query"), own_list("embedding").alias("list")),
        "indexed",
    )
    n_queries = F.count_if("is_query")
    counts = placed.groupBy("list").agg(F.count("*").alias("n"))
    sizes = counts.select("list", F.ceil(F.col("n") / BLOCK_VECTORS).alias("n_blocks"))
    held = np.zeros(n_lists, dtype=np.int64)
    for row in counts.collect():
        held[row["list"]] = row["n"]

    @F.arrow_udf("array<int>")
    def probed(embedding: pa.Array) -> pa.Array:
        if not len(embedding):
            return pa.array([], pa.list_(pa.int32()))
        # One more, as the query itself is in a list.
        found, n = shared.value.probed_lists(_matrix(embedding), held, neighbours + 1)
        offsets = pa.array(np.append(0, np.cumsum(n)).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.int32)))

    parts = F.greatest(F.ceil(placed.agg(n_queries).first()[0] / F.lit(BLOCK_QUERIES)), F.lit(1))
    stored = placed.join(F.broadcast(sizes), "list").select(
        "vec_id",
        "embedding",
        "list",
        F.pmod(F.xxhash64("vec_id"), "n_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
    )
    probing = (
        placed.where("is_query")
        .select("vec_id", "embedding", F.explode(probed("embedding")).alias("list"))
        .join(F.broadcast(sizes), "list")
        .select(
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            F.col("list").alias("of_list"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("of_block"),
            F.pmod(F.xxhash64("vec_id"), parts).alias("of_part"),
        )
    )
    by = ("list", "block", "part")
    found = stored.groupBy(*by).cogroup(probing.groupBy(*(f"of_{c}" for c in by))).applyInArrow(
        _scan(shared, neighbours), result
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    return nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
