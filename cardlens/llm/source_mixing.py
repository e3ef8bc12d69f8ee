"""Mixing sources to target weights, dealt to shards of even composition.

Sources get a share of all words by weight. A source gives at most ``MOST_COPIES`` times what it has;
what it cannot give is shared among the others. Each source is a tape: its documents in an order
drawn by hash, cut into blocks, pass after pass. The mix takes the tape up to the target, the last
block document by document.

Blocks are dealt to output shards by a splitting tree. A node holds how many blocks of each source
its shards get together; how many of them go left is a draw from the multivariate hypergeometric
distribution, as if blocks were dealt face down. So every block lands in exactly one shard, and each
shard resembles the mix. Blocks of a shard are disjoint stretches of the tapes; inside the shard
documents follow a hash order of their own.

All steps are built-in column expressions and joins with tables of sources or blocks. Only sums of
blocks meet in one task. The same input gives the same mix. A null source is one of its own, ordered
last. Null and empty texts have no words and take no part in reaching a target. Repeated rows are
documents of their own, taken together. Input columns with the name of a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_WORDS = 1 << 20
SHARD_BLOCKS = 16

ADDED = ("size", "source_size", "target", "places")


def _uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``source_no`` (place of the source by code point, null last) and ``target`` to (source, source_size)."""
    order = (F.col("source").isNull(), F.col("source"))
    rows = stored(sizes.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "mix-sources")
    part = F.shiftright("row", 33).alias("part")
    starts = rows.groupBy(part).agg(F.count("*").alias("n"), F.min("row").alias("first")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = rows.withColumn("part", part).join(starts, "part").select(
        "source", "source_size", (F.col("row") - F.col("first") + F.col("before")).alias("source_no"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights)).cast("int")).cast("double")
    limit = MOST_COPIES * F.col("source_size").cast("double")
    weighted = stored(numbered.withColumn("weight", weight), "mix-weights")
    # Words per unit of weight. It only rises, as full sources leave their excess to the others.
    level = -1.0
    while True:
        full = F.col("weight") * level > limit
        total, given, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - given) / open_weight if open_weight else level
        if raised <= level:
            return weighted.withColumn("target", F.least(F.col("weight") * level, limit)).drop("weight")
        level = raised


def _measured(docs: DataFrame, doc_id: str, text: str, seed: int) -> tuple[Column, Column]:
    """Number of words of a document, and its place from 0 to below 1 on the tape of its source."""
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return words, _uniform(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`"))


def _tapes(sized: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Where the tape of each source ends: whole passes, the block it ends in, and the rule for that block.

    In the last block, documents are taken in tape order while they fit, and then small ones to fill
    the rest. Both groups end at a value that single documents can be compared with.
    """
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = (targets.withColumn("blocks", F.greatest(F.round(F.col("source_size") / block_words), F.lit(1)).cast("long"))
            .withColumn("passes", F.least(passes, F.lit(MOST_COPIES)))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "source_no", "words", "at", "rest", F.floor(F.col("at") * F.col("blocks")).alias("block"))
    sums = placed.groupBy("source_no", "block").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source_no").orderBy("block"))
    last = (sums.withColumn("so_far", so_far).where("so_far > rest").groupBy("source_no")
            .agg(F.min(F.struct("block", (F.col("rest") - F.col("so_far") + F.col("words")).alias("room"))).alias("last"))
            .select("source_no", F.col("last.block").alias("last_block"), F.col("last.room").alias("room")))
    inside = placed.where("words > 0").join(last, "source_no").where("block = last_block")
    tape = Window.partitionBy("source_no").orderBy("at")
    first = inside.withColumn("fits", F.sum("words").over(tape) <= F.col("room"))
    every = Window.partitionBy("source_no")
    left = (first.withColumn("left", F.col("room") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))).over(every), F.lit(0)))
            .withColumn("left_out", F.when(~F.col("fits"), F.struct("words", "at"))))
    # Smallest first; the last one is taken if that comes nearer to the target than leaving it.
    small = F.sum(F.when(~F.col("fits"), F.col("words"))).over(Window.partitionBy("source_no").orderBy(F.asc_nulls_first("left_out")))
    ends = left.withColumn("fills", ~F.col("fits") & (2 * small - F.col("words") <= 2 * F.col("left"))).groupBy("source_no").agg(
        F.max(F.when(F.col("fits"), F.col("at"))).alias("up_to"), F.max(F.when(F.col("fills"), F.col("left_out"))).alias("fill_to"))
    return stored(plan.join(last, "source_no", "left").join(ends, "source_no", "left").drop("rest", "room"), "mix-tapes")


def deal_blocks(quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 17) -> DataFrame:
    """Deal the blocks of (source_no, n) to shards: (source_no, number, shard), numbers from 0."""
    total = quotas.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = max(1, -(-total // shard_blocks))
    node = quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct("source_no", "n"))).alias("held")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "held")

    def drawn(low: Column, held: Column, slots: Column) -> Column:
        """Blocks of each source among those that go left, when ``slots`` of all go there."""
        def one(state: Column, source: Column) -> Column:
            start = F.struct(state["slots"].alias("slots"), state["all"].alias("all"))
            after = F.aggregate(
                F.sequence(F.lit(1).cast("long"), source["n"]), start,
                lambda s, k: F.struct(
                    (s["slots"] - F.when(_uniform(F.lit(seed), low, source["source_no"], k, s["all"]) * s["all"] < s["slots"], 1)
                     .otherwise(0)).alias("slots"), (s["all"] - 1).alias("all")))
            return F.struct(after["slots"].alias("slots"), after["all"].alias("all"),
                            F.concat(state["left"], F.array(after["slots"])).alias("left"))

        whole = F.aggregate(held, F.lit(0).cast("long"), lambda s, x: s + x["n"])
        start = F.struct(slots.alias("slots"), whole.alias("all"), F.array(slots).alias("left"))
        return F.aggregate(held, start, one, lambda s: s["left"])

    def side(share: Column) -> Column:
        return F.filter(F.transform("held", lambda x, i: F.struct(x["source_no"].alias("source_no"), share_of(x, i, share).alias("n"))),
                        lambda x: x["n"] > 0)

    def share_of(x: Column, i: Column, left: Column) -> Column:
        went = F.get("slots_left", i) - F.get("slots_left", i + 1)
        return F.when(left, went).otherwise(x["n"] - went)

    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        whole = F.aggregate("held", F.lit(0).cast("long"), lambda s, x: s + x["n"])
        slots = F.floor(whole * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")
        split = node.withColumn("middle", middle).withColumn("slots_left", drawn(F.col("low"), F.col("held"), slots))
        halves = F.array(*(F.struct(a.alias("low"), b.alias("high"), side(F.lit(left)).alias("held")) for a, b, left in (
            (F.col("low"), F.col("middle"), True), (F.col("middle"), F.col("high"), False))))
        node = stored(split.select(F.inline(halves)).where("low < high"), "mix-tree")
    dealt = node.select(F.col("low").alias("shard"), F.inline("held"))
    end = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard"))
    return dealt.withColumn("end", end).select(
        "source_no", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("number"), "shard")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                seed: int = 17) -> DataFrame:
    """Documents with ``size`` (words), their source's size and target, and their ``places`` in the mix.

    A document has a place (shard, position) for each time that it is taken; positions give the order
    within a shard.
    """
    words, at = _measured(docs, doc_id, text, seed)
    sized = stored(docs.select(F.col(f"`{source}`").alias("source"), words.alias("words"), at.alias("at")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    tapes = _tapes(sized, targets, block_words)
    used = F.col("passes") * F.col("blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0))
    dealt = deal_blocks(tapes.select("source_no", F.when(F.col("target") > 0, used).otherwise(0).alias("n")), shard_blocks, seed)
    shards = (dealt.join(tapes.select("source_no", "blocks"), "source_no")
              .groupBy("source_no", (F.col("number") % F.col("blocks")).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("number", "shard"))).alias("dealt")))
    shards = stored(shards.select(F.col("source_no").alias("of"), F.col("block").alias("in_block"), "dealt.shard"), "mix-shards")

    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in ADDED]
    found = (docs.select("*", F.struct(words.alias("size"), at.alias("at")).alias("__own")).alias("d")
             .join(tapes.alias("t"), F.col(f"d.`{source}`").eqNullSafe(F.col("t.source")))
             .withColumn("__block", F.floor(F.col("d.__own.at") * F.col("t.blocks")))
             .join(shards.alias("s"), (F.col("t.source_no") == F.col("s.of")) & (F.col("__block") == F.col("s.in_block")), "left"))
    size, place = F.col("d.__own.size"), F.col("d.__own.at")
    chosen = (place <= F.col("t.up_to")) | (F.struct(size.alias("words"), place.alias("at")) <= F.col("t.fill_to"))
    more = F.when(F.col("__block") < F.col("t.last_block"), 1).when(
        (F.col("__block") == F.col("t.last_block")) & F.coalesce(chosen, F.lit(False)), 1).otherwise(0)
    copies = F.slice(F.coalesce("s.shard", F.array().cast("array<int>")), F.lit(1), F.col("t.passes") + more)
    places = F.transform(copies, lambda shard, copy: F.struct(
        shard.alias("shard"), F.xxhash64(F.lit(seed), place, copy, shard).alias("position")))
    return found.select(*kept, size.alias("size"), F.col("t.source_size").alias("source_size"),
                        F.col("t.target").alias("target"), places.alias("places"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document once per place, shards apart and in their order."""
    return (mixed.withColumn("place", F.explode("places")).select("*", "place.*").drop("place", "places")
            .repartition("shard").sortWithinPartitions("shard", "position"))
