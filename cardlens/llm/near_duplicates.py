"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents descend trees: at each node a token is chosen
by a random order of all tokens (the smallest one of the set under that order), and documents that
choose the same token go to the same child. Similar sets choose the same tokens and stay together.
Small nodes are compared exhaustively. Documents in large nodes descend further trees, which are
deeper and therefore more; what shares a large node even there is one group. Every set of trees is
large enough that a pair at the similarity threshold meets in it. The chances to miss each other in
any of them, or to have too different sketches, add up to less than 1 in 40,000, however large the
nodes are.

Sets that are equal are joined before the trees. What the trees link is only a superset: whole sets
of linked documents are then compared, and links are those with the wanted similarity exactly.

A text with fewer words than a shingle is one shingle; without words it is linked with nothing.
Repeated rows are copies of each other. Ids are whole numbers; a null id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.chunks import Chunks, over_chunks, packed, store_chunks, unpacked
from cardlens.llm.components import connected_components
from cardlens.llm.storage import stored
from cardlens.llm.text_arrays import as_bytes, lower_ascii, mix, prefix_sums, span_hashes, word_hashes

WORDS = 5
SIMILARITY_PERCENT = 80
TREES = 24
START_DEPTH = 4
#: Trees for documents in large nodes: their depth, and how often all orders are dealt out to such trees.
FURTHER_TREES = ((6, 5), (8, 17))
#: Nodes with at most this many documents are compared exhaustively.
LEAF_ROWS = 4096
#: Linked documents that one task compares by their whole sets.
GROUP_ROWS = 2048
PIVOTS = 32
#: Sketches agree in at least this share of their tokens, or a pair is below the threshold.
SKETCH_SHARE = 0.6

_ORDERS = mix(np.arange(1, TREES * START_DEPTH + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, one set after another in ascending order, and their offsets."""
    hashes, _, _, first = word_hashes(lower_ascii(data), offsets)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    sums = prefix_sums(hashes)
    start = np.flatnonzero(owner[:max(len(owner) - words + 1, 0)] == owner[words - 1:])
    short = np.flatnonzero((count > 0) & (count < words))
    keys = np.r_[span_hashes(sums, start, start + words), span_hashes(sums, first[short], first[short + 1])]
    owner = np.r_[owner[start], short]
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.r_[True, (np.diff(keys) != 0) | (np.diff(owner) != 0)] if len(keys) else np.zeros(0, bool)
    return keys[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def _sketches(chunks: Chunks, words: int, doc_id: str, text: str) -> DataFrame:
    """Per document: place in its chunk, size and fingerprints of its set, tree nodes, and sketch."""
    def run(chunk: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, offsets = shingle_sets(*as_bytes(rows.column(text)), words)
        size = np.diff(offsets)
        some = size > 0
        begin = offsets[:-1][some]
        n = len(size)
        prints, chosen = np.zeros((2, n), np.uint64), np.zeros((len(_ORDERS), n), np.uint64)
        if len(begin):
            for k, salted in enumerate((mix(keys), mix(keys ^ np.uint64(0x5BD1E995)))):
                prints[k, some] = np.add.reduceat(salted, begin)
            for k, factor in enumerate(_ORDERS):
                chosen[k, some] = np.minimum.reduceat(keys * factor, begin)
        node = np.repeat(np.arange(1, TREES + 1, dtype=np.uint64)[:, None], n, 1)
        for depth in range(START_DEPTH):
            node = mix(node ^ chosen[depth * TREES:(depth + 1) * TREES])
        sketch = np.ascontiguousarray((mix(chosen) & np.uint64(255)).astype(np.uint8).T)
        nodes = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * TREES, pa.int32()),
                                         pa.array(np.ascontiguousarray(node.T).ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)), rows.column(doc_id).cast(pa.int64()),
             pa.array(size), *(pa.array(p.view(np.int64)) for p in prints), nodes,
             pa.array([s.tobytes() for s in sketch], pa.binary())],
            names=["chunk", "at", "doc_id", "n_shingles", "print_a", "print_b", "nodes", "sketch"])

    found = over_chunks(chunks, [], run, "chunk long, at int, doc_id long, n_shingles long, print_a long, "
                                         "print_b long, nodes array<long>, sketch binary")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "duplicate-sketches")


def _leaf_links(batches: Iterable[pa.Table], share: float) -> Iterator[pa.Table]:
    """Exhaustive comparison of the sketches in small nodes; each node's links form a forest."""
    for group in batches:
        rows = group["row"].to_numpy()
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
        rest, ends = np.arange(1, len(rows)), []
        queue = [0]
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
                continue
            own = queue.pop()
            near = (sketch[rest] == sketch[own]).mean(1) >= share
            ends += [(rows[own], rows[other]) for other in rest[near]]
            queue += rest[near].tolist()
            rest = rest[~near]
        yield pa.table({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})


def _further_nodes(sets: DataFrame, depth: int, deals: int) -> DataFrame:
    """Nodes of documents in deeper trees, whose tokens are those of the sketches: (row, node)."""
    rng = np.random.default_rng(depth)
    tokens = np.concatenate([rng.permutation(len(_ORDERS)).reshape(-1, depth) for _ in range(deals)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, len(_ORDERS))
            node = np.repeat(np.arange(len(tokens), dtype=np.uint64)[None] << np.uint64(8), len(sketch), 0)
            for chosen in tokens.T:
                node = mix(node ^ sketch[:, chosen])
            nodes = pa.ListArray.from_arrays(pa.array(np.arange(len(sketch) + 1) * len(tokens), pa.int32()),
                                             pa.array(node.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), nodes], names=["row", "nodes"])

    found = sets.select("row", "sketch").mapInArrow(run, "row long, nodes array<long>")
    return stored(found.select("row", F.explode("nodes").alias("node")), "duplicate-branches")


def _tree_links(sets: DataFrame) -> DataFrame:
    """Links between documents that meet in a small node and have similar sketches."""
    entries = sets.select("row", F.explode("nodes").alias("node"))
    links = None
    for further in (*FURTHER_TREES, None):
        sizes = entries.groupBy("node").agg(F.count("*").alias("n"), F.min("row").alias("low")).where("n > 1")
        held = stored(entries.join(sizes, "node"), "duplicate-nodes")
        more = (held.where(F.col("n") <= LEAF_ROWS).join(sets.select("row", "sketch"), "row").groupBy("node")
                .applyInArrow(lambda group: next(_leaf_links([group], SKETCH_SHARE)), "a long, b long"))
        links = more if links is None else links.unionByName(more)
        large = held.where(F.col("n") > LEAF_ROWS)
        if large.isEmpty():
            return links.distinct()
        if further:
            entries = _further_nodes(sets.join(large.select("row").distinct(), "row"), *further)
    # What still chooses alike after so many tokens is one group; its sets are compared later.
    return links.unionByName(large.where("row <> low").select(F.col("low").alias("a"), F.col("row").alias("b"))).distinct()


def _set_links(group: pa.Table, percent: int) -> pa.Table:
    """Exact comparison of whole sets: links that connect all that is similar within the group."""
    rows = group["row"].to_numpy()
    sets = [np.cumsum(unpacked(s), dtype=np.uint64) for s in group["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(size)])
    marked = np.zeros(int(token.max()) + 1, np.int64)
    rest, ends, queue = np.arange(1, len(rows)), [], [0]
    held = token[offsets[1]:]
    while len(rest):
        if not queue:
            queue, rest, held = [int(rest[0])], rest[1:], held[size[rest[0]]:]
            continue
        own = queue.pop()
        mine = token[offsets[own]:offsets[own + 1]]
        marked[mine] = 1
        begin = np.cumsum(size[rest]) - size[rest]
        common = np.add.reduceat(marked[held], begin)
        marked[mine] = 0
        near = 100 * common >= percent * (size[rest] + size[own] - common)
        if near.any():
            ends += [(rows[own], rows[other]) for other in rest[near]]
            queue += rest[near].tolist()
            held = held[np.repeat(~near, size[rest])]
            rest = rest[~near]
    return pa.table({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})


def _exact_links(chunks: Chunks, wanted: DataFrame, words: int, text: str, percent: int) -> DataFrame:
    """Exact links within groups of documents: ``wanted`` has chunk, at, row, group and block."""
    asked = wanted.groupBy("chunk").agg(F.collect_list(F.struct("at", "row", "group", "block")).alias("answers"))

    def run(chunk: int, rows: pa.RecordBatch, found: list | None) -> Iterator[pa.RecordBatch]:
        if found:
            places = sorted({x["at"] for x in found})
            keys, offsets = shingle_sets(*as_bytes(rows.column(text).take(pa.array(places))), words)
            sets = {at: packed(np.diff(keys[a:b], prepend=np.uint64(0)))
                    for at, a, b in zip(places, offsets[:-1], offsets[1:], strict=True)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[c] for x in found], pa.int64()) for c in ("row", "group", "block")]
                + [pa.array([sets[x["at"]] for x in found], pa.binary())], names=["row", "group", "block", "shingles"])

    return (over_chunks(chunks, [asked], run, "row long, group long, block long, shingles binary")
            .groupBy("group", "block").applyInArrow(lambda g: _set_links(g, percent), "a long, b long"))


def near_duplicates(chunks: Chunks, words: int = WORDS, percent: int = SIMILARITY_PERCENT, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document of the chunks: doc_id, n_shingles, component_id, kept, and where it lies.

    ``component_id`` is the smallest id that can be reached over links. ``leads`` marks one row of
    every component, also if ids repeat; chunk and at tell the row's place.
    """
    documents = _sketches(chunks, words, doc_id, text)
    number = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max).cast("long"))
    prints = ["print_a", "print_b", "n_shingles"]
    classes = stored(documents.where("n_shingles > 0").groupBy(*prints).agg(
        F.min(F.struct(number.alias("id"), "row")).alias("least"),
        F.min_by(F.struct("row", "chunk", "at", "nodes", "sketch"), "row").alias("own"))
        .select(*prints, "least", "own.*"), "duplicate-classes")

    likely = connected_components(_tree_links(classes.select("row", "nodes", "sketch")))
    sizes = likely.groupBy("component").agg(F.count("*").alias("n"))
    members = stored(
        likely.join(sizes, "component").join(classes.select(F.col("row").alias("node"), "chunk", "at"), "node")
        .select("chunk", "at", F.col("node").alias("row"), F.col("component").alias("group"), "n",
                F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / GROUP_ROWS)).alias("block")), "duplicate-groups")
    # Large groups are compared in blocks that share some members, which connects them if they are alike.
    large = members.where(F.col("n") > GROUP_ROWS)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / GROUP_ROWS) - 1))
    pivots = (large.where(F.pmod(F.xxhash64("row", F.lit(5)), F.ceil(F.col("n") / PIVOTS)) == 0)
              .withColumn("every", blocks).where("every <> block").select("chunk", "at", "row", "group", F.col("every").alias("block")))
    first = members.select("chunk", "at", "row", "group", "block").unionByName(pivots)
    links = stored(_exact_links(chunks, first, words, text, percent), "duplicate-links")
    exact = connected_components(links)
    if not large.isEmpty():
        # Members outside the largest component of their group meet every other block as well.
        placed = large.join(exact.withColumnRenamed("node", "row"), "row", "left").withColumn(
            "component", F.coalesce("component", "row"))
        counts = placed.groupBy("group", "component").agg(F.count("*").alias("size"))
        main = counts.groupBy("group").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                           F.sum("size").alias("all"), F.max("size").alias("most"))
        placed = stored(placed.join(main.where("all > most"), "group"), "duplicate-rest")
        if not placed.isEmpty():
            part = F.pmod(F.xxhash64("row"), F.ceil((F.col("all") - F.col("most")) / GROUP_ROWS))
            n_blocks, n_parts = F.ceil(F.col("n") / GROUP_ROWS), F.ceil((F.col("all") - F.col("most")) / GROUP_ROWS)
            to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
            rest = placed.where("component <> main").withColumn("part", part).withColumn("to", to(n_blocks))
            whole = placed.withColumn("to", F.col("block")).withColumn("part", to(n_parts))
            met = (rest.select("chunk", "at", "row", "group", "to", "part")
                   .unionByName(whole.select("chunk", "at", "row", "group", "to", "part")).distinct()
                   .select("chunk", "at", "row", "group", (F.col("to") * F.lit(1 << 20) + F.col("part")).alias("block")))
            links = links.unionByName(_exact_links(chunks, met, words, text, percent))
            exact = connected_components(links)

    found = classes.join(exact.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    leaders = found.groupBy("component").agg(F.min("least").alias("leader"))
    named = found.join(leaders, "component").select(*prints, "leader")
    own = F.struct(number.alias("id"), "row")
    leader = F.coalesce("leader", own)
    component = F.when(leader["id"] < np.iinfo(np.int64).max, leader["id"])
    return (documents.drop("nodes", "sketch").join(named, prints, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
                    (leader["row"] == F.col("row")).alias("leads"), "chunk", "at"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of which no near duplicate with a smaller id is left, with all their columns."""
    chunks = store_chunks(docs, text)
    found = near_duplicates(chunks, words, percent, doc_id, text).where("leads")
    staying = stored(found.groupBy("chunk").agg(F.collect_list("at").alias("answers")), "duplicate-leaders")

    def run(chunk: int, rows: pa.RecordBatch, places: list | None) -> Iterator[pa.RecordBatch]:
        if places:
            yield rows.take(pa.array(sorted(places)))

    return over_chunks(chunks, [staying], run, chunks.fields)
