"""Packing tokenised documents into sequences of fixed length with a grouping genetic algorithm.

A solution is a grouping of documents into sequences. Crossover takes whole, well-filled sequences
from one parent and injects them into the other; sequences of that parent which hold one of the
injected documents are dissolved, and the documents displaced by this are put back by best fit.

Documents are dealt into blocks of bounded size. Every block evolves on several islands at once;
between epochs each island's best solution migrates to its neighbour. Sequences that a block fills
well are final. The few documents of badly filled ones go on to a next round with new, fewer
blocks, until one block is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.storage import stored
from cardlens.llm.subwords import worker_encoder
from cardlens.llm.text_arrays import blocks

CAPACITY = 2048
#: Documents per block; a block's lengths and groupings are what one task holds at a time.
BLOCK_ITEMS = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 5
#: A sequence with at most this share of free space is final after its round.
WELL_FILLED = 0.01


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut where longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length, and
    its ids. A null or empty text is one piece of ``end_id``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for part, _, _ in blocks(batches):
            ids, offsets = encoder.encode(part.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            owner = np.repeat(np.arange(part.num_rows), n_pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            length = np.minimum(np.diff(offsets)[owner] - start, capacity)
            # Pieces follow each other without a gap, so their lengths cut the ids of all documents.
            own = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), own],
                names=["doc_id", "piece", "start", "length", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids array<int>")


class _Groups:
    """Sequences under construction, found by their free space."""

    def __init__(self, free: np.ndarray, capacity: int):
        self.capacity = capacity
        self.free = free.tolist()
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0
        for group, space in enumerate(self.free):
            self._offer(group, space)

    def _offer(self, group: int, space: int) -> None:
        if space:
            self.by_space[space].append(group)
            self.spaces |= 1 << space

    def best_fit(self, length: int) -> int:
        """Put a document where it leaves the least space, in a new sequence if it fits nowhere."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            group = self.by_space[space].pop()
            if not self.by_space[space]:
                self.spaces ^= 1 << space
        else:
            group, space = len(self.free), self.capacity
            self.free.append(space)
        self.free[group] = space - length
        self._offer(group, space - length)
        return group


def _place(groups: np.ndarray, waiting: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Add the waiting documents to a grouping by best fit, in the given order; renumber the groups."""
    there = groups >= 0
    names, own = np.unique(groups[there], return_inverse=True)
    out = np.full(len(groups), -1, np.int64)
    out[there] = own
    found = _Groups(capacity - np.bincount(own, lengths[there], len(names)).astype(np.int64), capacity)
    for i in waiting.tolist():
        out[i] = found.best_fit(int(lengths[i]))
    return out


def _fitness(groups: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; then fuller ones beside emptier ones."""
    filled = np.bincount(groups, lengths) / capacity
    return -len(filled), float((filled ** 2).mean())


def _cross(base: np.ndarray, donor: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    filled = np.bincount(donor, lengths)
    ranked = np.argsort(-filled * rng.uniform(0.98, 1, len(filled)), kind="stable")
    chosen = np.zeros(len(filled), bool)
    chosen[ranked[:max(1, len(ranked) // 4)]] = True
    injected = chosen[donor]
    broken = np.zeros(int(base.max()) + 1, bool)
    broken[base[injected]] = True
    loosest = np.argsort(np.bincount(base, lengths), kind="stable")[:max(1, len(broken) // 50)]
    broken[loosest] = True
    child = np.where(injected, donor + len(broken), np.where(broken[base], -1, base))
    waiting = np.flatnonzero(child < 0)
    return _place(child, waiting[np.argsort(-lengths[waiting], kind="stable")], lengths, capacity)


def evolve(lengths: np.ndarray, capacity: int, seed: int, immigrants: list[np.ndarray],
           population: int = POPULATION, generations: int = GENERATIONS) -> np.ndarray:
    """One epoch on one island: the best grouping found. Ends early once no grouping can be better."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    none = np.full(len(lengths), -1, np.int64)
    crowd = list(immigrants)
    while len(crowd) < population:
        noise = rng.uniform(0.9, 1, len(lengths)) if crowd else 1.0
        crowd.append(_place(none, np.argsort(-lengths * noise, kind="stable"), lengths, capacity))
        if -_fitness(crowd[-1], lengths, capacity)[0] == least:
            return crowd[-1]
    for _ in range(generations):
        crowd.sort(key=lambda g: _fitness(g, lengths, capacity), reverse=True)
        if -_fitness(crowd[0], lengths, capacity)[0] == least:
            break
        half = crowd[:max(2, population // 2)]
        children = []
        for k in range(population - len(half)):
            a, b = rng.permutation(len(half))[:2]
            children.append(_cross(half[a], half[b], lengths, capacity, rng))
        crowd = half + children
    return max(crowd, key=lambda g: _fitness(g, lengths, capacity))


def _round(items: DataFrame, n_blocks: int, capacity: int) -> DataFrame:
    """Group (item, length) rows within blocks: item, length, sequence_id, offset, free."""
    block = F.pmod(F.xxhash64("item", F.lit(n_blocks)), F.lit(n_blocks)).cast("int")
    held = (items.groupBy(block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items")))
    state = stored(held.select("block", F.col("items.item").alias("item"), F.col("items.length").alias("length")),
                   "packing-blocks")
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    elites = state.select("block", islands.alias("island"), "length",
                          F.array().cast("array<binary>").alias("elites"))

    for epoch in range(EPOCHS):
        def run(batches: Iterable[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.array(row["length"], np.int64)
                    arrived = [np.frombuffer(x, np.int32).astype(np.int64) for x in row["elites"]]
                    seed = (row["block"] * ISLANDS + row["island"]) * EPOCHS + epoch
                    best = evolve(lengths, capacity, seed, arrived)
                    count, even = _fitness(best, lengths, capacity)
                    yield pa.RecordBatch.from_pylist([{
                        "block": row["block"], "island": row["island"], "count": count, "even": even,
                        "elite": best.astype(np.int32).tobytes()}],
                        schema=pa.schema([("block", pa.int32()), ("island", pa.int32()), ("count", pa.int64()),
                                          ("even", pa.float64()), ("elite", pa.binary())]))

        found = elites.repartition("block", "island").mapInArrow(
            run, "block int, island int, count long, even double, elite binary")
        if epoch + 1 < EPOCHS:
            # An island goes on with its own elite and that of its neighbour.
            moves = found.select("block", F.explode(F.array(
                F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island"), "elite")
            elites = (moves.groupBy("block", "island").agg(F.collect_list("elite").alias("elites"))
                      .join(state.select("block", "length"), "block").select("block", "island", "length", "elites"))
    best = found.groupBy("block").agg(F.max_by("elite", F.struct("count", "even", "island")).alias("elite"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group = np.frombuffer(row["elite"], np.int32)
                item, length = np.array(row["item"], np.int64), np.array(row["length"], np.int64)
                order = np.lexsort((item, group))
                group, item, length = group[order], item[order], length[order]
                first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                size = np.diff(np.r_[first, len(group)])
                before = np.cumsum(length) - length
                yield pa.RecordBatch.from_pydict({
                    "item": item, "length": length, "sequence_id": np.repeat(item[first], size),
                    "offset": before - np.repeat(before[first], size),
                    "free": np.repeat(capacity - np.add.reduceat(length, first), size)})

    return state.join(best, "block").mapInArrow(
        place, "item long, length long, sequence_id long, offset long, free long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Rows keep their other columns and may repeat. An empty table stays empty.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = stored(pieces.select(*[F.col(f"`{c}`") for c in kept],
                                    F.monotonically_increasing_id().alias("__item")), "packing-pieces")
    full = numbered.where(F.col("length") >= capacity).select(
        "__item", F.col("__item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = numbered.where(F.col("length") < capacity).select(F.col("__item").alias("item"),
                                                                F.col("length").cast("long").alias("length"))
    done = [full]
    count = waiting.count()
    while count:
        n_blocks = -(-count // block_items)
        packed = stored(_round(waiting, n_blocks, capacity), "packing-round")
        final = F.col("free") <= (capacity if n_blocks == 1 else int(WELL_FILLED * capacity))
        done.append(packed.where(final).select(F.col("item").alias("__item"), "sequence_id", "offset"))
        waiting = packed.where(~final).select("item", "length")
        left = waiting.count()
        if left > 0.8 * count and n_blocks > 1:
            # Nothing to gain from mixing again: these lengths do not fill sequences any better.
            done.append(packed.where(~final).select(F.col("item").alias("__item"), "sequence_id", "offset"))
            break
        count = left
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    return numbered.join(placed, "__item").drop("__item")
