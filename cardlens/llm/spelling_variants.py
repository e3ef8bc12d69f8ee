"""Grouping spelling variants: words that differ in one character from a much more common one.

Words are counted first. All prefixes of the counted words are the nodes of a trie, all suffixes
those of a trie of the reversed words; both get numbers. A word that skips its character i is then
the integer pair (node of what comes before i, node of what comes after), and the uncut word at
place i is such a pair too. Equal pairs of two skipping words are replacements; a skipping word that
meets an uncut one has one character more. So all neighbours come from joining integers, also for
very long words, and no word is compared with another. A pair is shared by at most one word for
each letter of the alphabet, which bounds every group.

Tries are numbered in sorted order, a range of words per task. Prefixes that could occur on both
sides of a range border are prefixes of the border itself; every task numbers these alike.

A word is a run of the letters A to Z, in either case, and U+00C0 to U+00FF. Only A to Z are
lower-cased. Null and empty texts have no words; repeated rows count again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.storage import stored
from cardlens.llm.text_arrays import blocks, lower_ascii

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near word that is at least this many times as frequent.
DOMINANCE = 5
#: Texts are counted in blocks of about this many bytes before words cross the network.
COUNT_BYTES = 8 << 20
#: Words of a trie that one task numbers at a time.
RANGE_WORDS = 100_000
#: Range borders are strings of at most this many characters; about 20 words are sampled for each.
BORDER_CHARS = 40

_SKIP, _SKIP_LAST_OF_RUN, _UNCUT = range(3)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of letters in the bytes of texts; no run crosses texts."""
    lower = lower_ascii(data)
    inside = np.zeros(len(data) + 2, bool)
    # U+00C0 to U+00FF are the byte C3 and one that follows it.
    lead = data == 0xC3
    inside[1:-1] = ((lower >= 97) & (lower <= 122)) | lead
    inside[2:-1] |= lead[:-1]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    here, before = inside[1:], inside[:-1]
    return np.flatnonzero(here & (border | ~before)), np.flatnonzero(before & (border | ~here))


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` characters that occur ``min_count`` times: (word, n)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, "text", COUNT_BYTES):
            starts, ends = letter_runs(data, offsets)
            edges = np.zeros(len(data) + 1, np.int8)
            np.add.at(edges, starts, 1)
            np.add.at(edges, ends, -1)
            letters = lower_ascii(data)[np.cumsum(edges[:-1]) > 0]
            words = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(np.r_[0, np.cumsum(ends - starts)].astype(np.int64)), pa.py_buffer(letters))
            found = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), min_length)))
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _numbered(rows: DataFrame, key: str, nodes: str, total: int, row_number: str | None = None) -> DataFrame:
    """Add the numbers of all trie nodes on the way to ``key``, the empty prefix first.

    ``row_number`` names a column for the place of the word in sorted order.
    """
    ranges = -(-total // RANGE_WORDS)
    sample = sorted(r[0] for r in rows.select(F.substring(key, 1, BORDER_CHARS))
                    .sample(min(1.0, 20 * ranges / max(total, 1)), seed=3).collect()) if ranges > 1 else []
    borders = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []
    added = f"{nodes} array<long>" + (f", {row_number} long" if row_number else "")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [bisect_right(borders, w) for w in batch.column(key).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int64())],
                                             names=[*batch.schema.names, "__range"])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_border = {"": -1}
        for border in borders:
            for i in range(1, len(border) + 1):
                on_border.setdefault(border[:i], -1 - len(on_border))
        part, last, path, node, row = -1, "", [], 0, 0
        for batch in batches:
            paths, places = [], []
            for own, word in zip(batch.column("__range").to_pylist(), batch.column(key).to_pylist(), strict=True):
                if own != part:
                    part, last, path, node, row = own, "", [-1], own << 40, own << 40
                same = 0
                for a, b in zip(last, word):
                    if a != b:
                        break
                    same += 1
                del path[same + 1:]
                while len(path) <= len(word) and path[-1] < 0 and word[:len(path)] in on_border:
                    path.append(on_border[word[:len(path)]])
                new = len(word) + 1 - len(path)
                path.extend(range(node, node + new))
                node, last = node + new, word
                paths.append(path.copy())
                places.append(row)
                row += 1
            arrays = [*batch.columns[:-1], pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays + ([pa.array(places, pa.int64())] if row_number else []),
                                             names=[*batch.schema.names[:-1], nodes, *([row_number] if row_number else [])])

    return (rows.mapInArrow(place, f"{fields}, __range long").repartition("__range")
            .sortWithinPartitions("__range", key).mapInArrow(number, f"{fields}, {added}"))


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs (prefix node, suffix node) of every word: one character skipped, or none."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            before, after, kind, sizes = [], [], [], []
            part = batch.slice(start, 2000)
            for word, heads, tails in zip(*(part.column(c).to_pylist() for c in ("word", "heads", "tails")), strict=True):
                before += heads[:-1] + heads
                after += tails[-2::-1] + tails[::-1]
                # Skipping either of two equal neighbours gives the same word; only the last one counts there.
                kind += [_SKIP if a == b else _SKIP_LAST_OF_RUN for a, b in zip(word, word[1:])]
                kind += [_SKIP_LAST_OF_RUN] + [_UNCUT] * len(heads)
                sizes.append(2 * len(heads) - 1)
            repeated = [pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in ("id", "n")]
            yield pa.RecordBatch.from_arrays([pa.array(before, pa.int64()), pa.array(after, pa.int64()),
                                              pa.array(kind, pa.int32()), *repeated],
                                             names=["before", "after", "kind", "id", "n"])


def near_words(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered words (id, word, n), and for those with a near word: id, n_near, form, form_n.

    ``form`` is the id of the most frequent near word; ties go to the smallest in code-point order,
    which is the order of ids. ``words`` has distinct, non-empty words.
    """
    words = stored(words.select("word", "n"), "variant-counts")
    total = words.count()
    heads = stored(_numbered(words, "word", "heads", total, "id"), "variant-prefixes")
    turned = heads.withColumn("turned", F.reverse("word"))
    pairs = _numbered(turned, "turned", "tails", total).mapInArrow(
        _pairs, "before long, after long, kind int, id long, n long")
    groups = (pairs.groupBy("before", "after").agg(F.collect_list(F.struct("kind", "n", "id")).alias("members"))
              .where(F.size("members") > 1))

    def near(m):
        others = F.filter("members", lambda x: ((x["kind"] < _UNCUT) & (m["kind"] < _UNCUT) & (x["id"] != m["id"]))
                          | (x["kind"] + m["kind"] == _SKIP_LAST_OF_RUN + _UNCUT))
        return F.transform(others, lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("id")))

    found = (groups.select(F.inline(F.transform("members", lambda m: F.struct(m["id"].alias("id"), near(m).alias("near")))))
             .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))
             .where("n_near > 0"))
    return heads.select("id", "word", "n"), found.select(
        "id", "n_near", (-F.col("best.id")).alias("form"), F.col("best.n").alias("form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """The end of every chain of links (id, root). Each pass doubles how far a link reaches."""
    roots = stored(links, "variant-roots")
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every counted word with the form it is a variant of: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one character away, if it is ``dominance`` times as frequent,
    else null. ``root`` is where following forms from the word ends, the word itself if it has none.
    """
    words, near = near_words(word_counts(docs, text, min_length, min_count))
    judged = words.join(near, "id", "left").withColumn(
        "form", F.when(F.col("form_n") >= dominance * F.col("n"), F.col("form")))
    judged = stored(judged, "variant-forms")
    roots = _roots(judged.where("form IS NOT NULL").select("id", F.col("form").alias("root")))
    forms = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    ends = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(forms, "form", "left").join(ends, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"))
