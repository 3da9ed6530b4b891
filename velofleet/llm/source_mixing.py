"""Temperature mixing: a training mix whose source weights follow flattened token shares.

Raising every source's token share to an exponent between 0 and 1 and normalising again moves
the mix from proportional towards uniform. The exponent is found by bisection: the smallest
one (the flattest mix) whose entropy is no higher than asked and that repeats no source more
often than allowed. The weights are then realised by permuting blocks of documents: every
source is read through in whole passes, and its last pass stops when the budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velofleet.llm.tables import materialise, read

# How far the entropy of the mix moves from that of the corpus (0) towards uniform (1).
FLATTENING = 0.5
# No document is used more often than this.
REPETITIONS = 4.0
# Documents are dealt into blocks of about this many tokens, which bounds every sort.
BLOCK_TOKENS = 1_000_000

# Each step tries this many exponents at once, so one pass over the sources replaces several
# halvings; three steps fix the exponent to one part in a quarter million.
_TRIALS, _STEPS = 64, 3


def source_weights(
    sizes: DataFrame,
    budget: float,
    flattening: float = FLATTENING,
    repetitions: float = REPETITIONS,
) -> tuple[DataFrame, float]:
    """``sizes`` (source, tokens) with ``weight`` added, and the exponent it was made with.

    ``budget`` is the size of the mix as a multiple of the corpus. At exponent 1 every source
    repeats ``budget`` times, so a budget above ``repetitions`` can't be met and is refused.
    """
    if not 0 < budget <= repetitions:
        raise ValueError("the budget must be positive and within the allowed repetitions")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(total))
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        trials = [low + (high - low) * i / _TRIALS for i in range(_TRIALS + 1)]
        tried = (
            shares.select("share", F.explode(F.array(*map(F.lit, trials))).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.sum(F.pow("share", "exponent")).alias("norm"),
                F.sum(F.pow("share", "exponent") * F.ln("share")).alias("logs"),
                F.max(F.pow("share", F.col("exponent") - 1)).alias("steepest"),
                F.sum(-F.col("share") * F.ln("share")).alias("natural"),
                F.count("*").alias("n"),
            )
            .select(
                "exponent",
                (F.ln("norm") - F.col("exponent") * F.col("logs") / F.col("norm")).alias("entropy"),
                (budget * F.col("steepest") / F.col("norm")).alias("most_repeated"),
                (F.col("natural") + flattening * (F.ln("n") - F.col("natural"))).alias("target"),
            )
            .where(
                (F.col("entropy") <= F.col("target") + 1e-12)
                & (F.col("most_repeated") <= repetitions)
            )
            .agg(F.min("exponent"))
            .first()[0]
        )
        high = 1.0 if tried is None else tried
        low = max([t for t in trials if t < high], default=high)
    powered = F.pow("share", F.lit(high))
    norm = shares.agg(F.sum(powered)).first()[0] or 1.0
    weighted = shares.select(
        "source", "tokens", F.lit(total).alias("all_tokens"), (powered / norm).alias("weight")
    )
    return weighted, high


def mix_sources(
    documents: DataFrame,
    budget: float = 1.0,
    flattening: float = FLATTENING,
    repetitions: float = REPETITIONS,
    seed: int = 0,
) -> DataFrame:
    """``documents`` in a training mix: a row per use of a document, in the order of ``position``.

    ``budget`` is the size of the mix as a multiple of all tokens (words without white space).
    Added columns: ``n_tokens``, ``weight`` (of the source), ``epoch`` (from 1) and
    ``position`` (0 to 1: sorting by it shuffles the mix). A source's part of the mix falls
    short of its weight by less than one document. A NULL source is a source of its own;
    documents without tokens are not used. An input column named like an added one is
    replaced.
    """
    counted = documents.withColumn("n_tokens", token_count("text"))
    return mix_counted(counted, budget, flattening, repetitions, seed)


def token_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def mix_counted(
    counted: DataFrame,
    budget: float = 1.0,
    flattening: float = FLATTENING,
    repetitions: float = REPETITIONS,
    seed: int = 0,
) -> DataFrame:
    """As ``mix_sources``, for documents whose ``n_tokens`` is known; no text is needed."""
    added = ["n_tokens", "weight", "epoch", "position"]
    plain = [c for c in counted.columns if c not in added]
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("n_tokens"))

    small = materialise(
        counted.where("n_tokens > 0").select("doc_id", "source", "n_tokens"), "token-counts"
    )
    sizes = small.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    weighted, _ = source_weights(materialise(sizes, "source-sizes"), budget, flattening, repetitions)
    quotas = materialise(
        weighted.select(
            F.col("source").alias("of_source"),
            "weight",
            F.floor(budget * F.col("weight") * F.col("all_tokens") / F.col("tokens"))
            .cast("int")
            .alias("passes"),
            F.pmod(budget * F.col("weight") * F.col("all_tokens"), F.col("tokens").cast("double")).alias("rest"),
            F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("n_blocks"),
        ),
        "source-quotas",
    )
    of = F.col("source").eqNullSafe(F.col("of_source"))
    block = F.pmod(F.xxhash64("order"), "n_blocks")

    # The last pass takes whole blocks in order and then part of one block per source.
    dealt = small.withColumn("order", order).join(quotas, of).select(
        "of_source", "rest", block.alias("block"), "order", "n_tokens"
    )
    sums = dealt.groupBy("of_source", "rest", "block").agg(F.sum("n_tokens").alias("tokens"))
    ahead = F.sum("tokens").over(
        Window.partitionBy("of_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = (
        sums.withColumn("before", F.coalesce(ahead, F.lit(0)))
        .where("before <= rest and before + tokens > rest")
        .select("of_source", F.col("block").alias("edge"), "before")
    )
    inside = dealt.join(
        edges.withColumnRenamed("of_source", "edge_source"),
        F.col("of_source").eqNullSafe(F.col("edge_source")) & (F.col("block") == F.col("edge")),
    )
    upto = F.sum("n_tokens").over(Window.partitionBy("of_source").orderBy("order"))
    cuts = (
        inside.withColumn("upto", F.col("before") + upto)
        .groupBy("of_source", "edge")
        .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("order"))).alias("cut"))
        .select(F.col("of_source").alias("cut_source"), "edge", "cut")
    )
    plan = materialise(
        quotas.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left"), "mix"
    ).drop("cut_source")

    columns = [F.col(f"d.{c}") for c in plain]
    last = (F.col("block") < F.col("edge")) | (
        (F.col("block") == F.col("edge")) & (F.col("order") <= F.col("cut"))
    )
    uses = F.col("passes") + F.coalesce(last, F.lit(False)).cast("int")
    position = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "order", "epoch"), 11)
    return (
        counted.where("n_tokens > 0")
        .select(F.struct(*plain).alias("d"), "n_tokens", order.alias("order"))
        .join(plan, F.col("d.source").eqNullSafe(F.col("of_source")))
        .withColumn("block", block)
        .withColumn("uses", uses)
        .where("uses > 0")
        .select("d", "n_tokens", "weight", "order", F.explode(F.sequence(F.lit(1), "uses")).alias("epoch"))
        .select(*columns, "n_tokens", "weight", "epoch", (position / float(1 << 53)).alias("position"))
    )


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a document in a mix as large as the corpus, without the texts."""
    documents = read(spark, root, "documents")
    return mix_counted(
        materialise(documents.select("doc_id", "source", token_count("text").alias("n_tokens")), "tokens")
    )
