"""Mixing sources to target weights.

Every source is cut into blocks of documents in a random but repeatable order.
Exact block quotas are split down a tree of output shards: at each node a
uniformly random half of the node's blocks goes left, so the number of blocks
per source on either side follows the multivariate hypergeometric distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

BLOCK_BITS = 8
NO_SOURCE = ""  # the key of rows without a source; all other keys start with "="


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null."""
    marks = F.regexp_replace(F.ltrim(F.translate(text, "\t\n\x0b\f\r", "     ")), r"[^\x20]++\x20*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    Sources in code-point order (``NO_SOURCE`` last) take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``limit`` times its source; the
    excess goes to the others by weight. One row per source passes through here.
    """
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source") == NO_SOURCE, "source")))
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1
    weighed = ranked.select(
        "source", "source_size", (F.col("source_size") * limit).alias("most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"))

    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)

    def left(full_words: Column, full_weight: Column) -> Column:
        """Words per unit of weight for the sources that are not full yet."""
        words = F.sum("source_size").over(everything) * share - F.coalesce(full_words, F.lit(0.0))
        return words / (F.sum("weight").over(everything) - F.coalesce(full_weight, F.lit(0.0)))

    level = left(F.sum("most").over(before), F.sum("weight").over(before))
    full = weighed.withColumn("full", F.col("most") <= F.col("weight") * level)
    rest = left(F.sum(F.when(F.col("full"), F.col("most"))).over(everything),
                F.sum(F.when(F.col("full"), F.col("weight"))).over(everything))
    return full.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * rest)).select(
        "source", "source_size", "target")


def _ordered(docs: DataFrame, id_col: str, source_col: str, seed: int) -> list[Column]:
    """Source, place in the source's random order, and block of a document."""
    place = F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit(2**63 - 1))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(NO_SOURCE))
    return [key.alias("source"), place.alias("place"),
            F.shiftright(place, 63 - BLOCK_BITS).cast("int").alias("block")]


def _split(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the drawn blocks to ``2 ** levels`` shards, halving at random at each level."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        chance = F.xxhash64(F.lit(seed + level + 1), "source", "block", "copy")
        rank = F.row_number().over(Window.partitionBy("shard").orderBy(chance, "source", "block", "copy"))
        half = F.count(F.lit(1)).over(Window.partitionBy("shard")) / 2
        draws = draws.withColumn("shard", F.col("shard") * 2 + (rank > half).cast("int"))
    return draws


def plan_mixture(sizes: DataFrame, *, shard_levels: int = 4, seed: int = 7, **targets) -> DataFrame:
    """Which blocks are drawn, how often, and to which shards.

    ``sizes`` has ``source, place, block, size`` per document. Every block is drawn
    as often as the target holds its whole source; the rest of the target takes
    the first documents in the source's order, up to ``cutoff``. Returns
    ``source, block, source_size, target, whole, cutoff, shards``.
    """
    blocks = stored(sizes.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    quotas = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    quotas = quotas.withColumn("whole", whole).withColumn("rest", F.col("target") - whole * F.col("source_size"))

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    running = blocks.withColumn("upto", upto)
    planned = stored(running.join(quotas, "source").withColumn("before", F.col("upto") - F.col("words")), "mix-plan")

    # The block in which the rest of a source's target runs out is cut between two documents.
    edge = planned.where((F.col("before") < F.col("rest")) & (F.col("upto") > F.col("rest"))).select(
        "source", "block", "before", "rest")
    inside = sizes.join(edge, ["source", "block"])
    order = Window.partitionBy("source", "block").orderBy("place")
    taken = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    cuts = inside.withColumn("in", taken <= F.col("rest")).groupBy("source", "block").agg(
        F.coalesce(F.max(F.when(F.col("in"), F.col("place"))), F.lit(-1)).alias("cut"))

    with_cut = planned.join(cuts, ["source", "block"], "left")
    cutoff = F.when(F.col("upto") <= F.col("rest"), F.lit(2**63 - 1)).otherwise(F.coalesce("cut", F.lit(-1)))
    with_cut = with_cut.withColumn("cutoff", cutoff)
    copies = F.col("whole") + (F.col("cutoff") >= 0).cast("int")
    draws = with_cut.where(copies > 0).select("source", "block", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    shards = _split(draws, shard_levels, seed).groupBy("source", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards"))
    out = with_cut.join(shards, ["source", "block"], "left")
    return stored(out.select("source", "block", "source_size", "target", "whole", "cutoff",
                             F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), "mix-draws")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            *, seed: int = 7, **plan) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Returns one row per input row: ``id, size, source_size, target, shards``
    (one entry per copy taken) and ``taken`` (words, repeats counted). A null text
    has no words; a null source is a source of its own; rows repeating an id are
    drawn together; an empty table gives an empty result. Runs agree for a seed.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), *_ordered(docs, id_col, source_col, seed),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    draws = plan_mixture(sizes, seed=seed, **plan)
    return _take(sizes, draws).select(
        "id", "size", "source_size", "target", "shards", (F.col("size") * F.size("shards")).alias("taken"))


def _take(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Join documents to their block's draws; those beyond the cut-off miss the last one."""
    copies = F.col("whole") + (F.col("place") <= F.col("cutoff")).cast("int")
    return rows.join(draws, ["source", "block"]).withColumn("shards", F.slice("shards", F.lit(1), copies))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    *, seed: int = 7, **plan) -> DataFrame:
    """The mixed corpus: a row per copy taken, dealt to shards and shuffled inside each.

    Adds ``mix_shard`` and ``mix_copy`` to the columns of ``docs``; those of an
    earlier mix are replaced.
    """
    docs = docs.drop("mix_shard", "mix_copy")
    taken = mixture(docs, id_col, text_col, source_col, seed=seed, **plan).where(F.size("shards") > 0)
    copies = taken.select(F.col("id").alias(id_col), F.posexplode("shards").alias("mix_copy", "mix_shard")).distinct()
    mixed = docs.join(copies, id_col)
    chance = F.xxhash64(F.lit(seed), F.col(id_col), F.col("mix_copy"))
    # A shard is dealt over several tasks, so its size never bounds a task.
    return mixed.repartition(F.col("mix_shard"), F.pmod(chance, F.lit(16))).sortWithinPartitions("mix_shard", chance)
