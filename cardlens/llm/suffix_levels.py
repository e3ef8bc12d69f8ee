"""Removing long byte strings that occur more than once, with a family of suffix-array levels.

Suffixes are taken at positions chosen by content: the smallest fingerprint of sixteen bytes within
every stretch of ``REACH`` positions. Equal text chooses equal positions, so two copies of a long
string always have a suffix in common, while the index holds only about one suffix in sixty. Suffixes
are ordered by a fingerprint of their leading bytes, which brings long common prefixes together as
alphabetical order would, and keeps the arrays small.

Documents arrive in batches. A new batch gets suffix arrays of its own, which are merge-scanned against
the existing levels: neighbours with a common prefix are matches, and both sides are told at once. Then
the batch becomes a level; levels of equal size merge, so levels grow geometrically and every suffix is
rewritten a logarithmic number of times.

Where copies agree on everything around a suffix, the whole stretch repeats. Only where copies begin
to differ are single strings compared, which finds the exact ends of every repeat. Copies that agree all
around are told so once and then share one entry, in a chunk as in a level: a passage that a third of
all documents hold takes no more room in a level than one that two hold.

A null text has no bytes. Strings do not cross documents. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.llm.chunks import (PACKET, Chunks, answer, flags_for, gathered, group_starts, keys_of, over_chunks,
                                 packed, packets, store_chunks, unpacked)
from cardlens.llm.storage import stored
from cardlens.llm.text_arrays import BYTE_VALUES, as_bytes, prefix_sums, ranges, span_hashes

LENGTH = 400
REACH = 128
GRAM = 16
BATCHES = 4

#: Sorted suffixes of one part. Marks hold a fingerprint of the surroundings and, in the last bit, whether
#: copies agree on them. Owners count through the entries of all chunks, which have ``sizes`` entries each.
RUN = "part int, keys binary, marks binary, owners binary, chunks array<long>, sizes array<long>"
SCANNED = f"{RUN}, told array<struct<chunk:long,bits:binary>>"
FOUND = "n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


def _pair_starts(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Where a new pair begins in sorted pairs."""
    new = (np.diff(keys) != 0) | (np.diff(others) != 0)
    return np.flatnonzero(np.r_[True, new]) if len(keys) else np.zeros(0, np.int64)


class _Suffixes:
    """The chosen suffixes of a chunk, each with the stretch of string starts that it stands for."""

    def __init__(self, rows: pa.RecordBatch, text: str, length: int, key_bits: int):
        self.length = length
        self.data, self.offsets = as_bytes(rows.column(text))
        self.sums = prefix_sums(BYTE_VALUES[self.data])
        reach = min(REACH, length // 2)
        starts = ranges(self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0))
        place = self._chosen(reach)[starts]
        new = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(starts) != 1)]) if len(starts) else starts
        self.first, place = starts[new], place[new]
        self.last = starts[np.r_[new[1:], len(starts)] - 1] if len(starts) else starts
        keep = np.uint64(max(0, 64 - key_bits))
        keys = span_hashes(self.sums, place, place + length - reach + 1) >> keep << keep
        around = span_hashes(self.sums, self.first, self.last + length) >> np.uint64(17) << np.uint64(1)
        order = np.lexsort((around, keys))
        self.first, self.last = self.first[order], self.last[order]
        entry = _pair_starts(keys[order], around[order])
        size = np.diff(np.r_[entry, len(keys)])
        self.entry = np.repeat(np.arange(len(entry)), size)
        self.keys, self.marks = keys[order][entry], around[order][entry] | (size > 1).astype(np.uint64)

    def _chosen(self, reach: int) -> np.ndarray:
        """For every position the chosen one among it and the ``reach`` - 1 that follow."""
        gram = min(GRAM, self.length - reach)
        at = np.arange(max(len(self.data) - gram + 1, 0))
        low = (span_hashes(self.sums, at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def told(self, answers: list[dict] | None, part_bits: int) -> np.ndarray:
        """Two flags per suffix: its whole stretch repeats; some of its strings may."""
        return flags_for(self.keys, answers, part_bits, 2)[self.entry]

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and fingerprint of every single string in the chosen stretches, ordered by the latter."""
        start = ranges(self.first[chosen], (self.last - self.first + 1)[chosen])
        keys = span_hashes(self.sums, start, start + self.length)
        order = np.argsort(keys, kind="stable")
        return start[order], keys[order]


def _suffix_arrays(chunks: Chunks, text: str, length: int) -> DataFrame:
    """Each chunk's suffix array, one row per part."""
    part_bits, key_bits = chunks.part_bits, chunks.key_bits

    def run(chunk: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = _Suffixes(rows, text, length, key_bits)
        sent = packets(chunk, own.keys, own.marks, part_bits)
        sizes = [len(unpacked(k)) for k in sent.column("keys").to_pylist()]
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(sent.column(c) for c in ("part", "keys", "marks")),
             pa.array([packed(np.arange(n, dtype=np.uint64)) for n in sizes], pa.binary()),
             pa.array([[chunk]] * len(sizes), longs), pa.array([[n] for n in sizes], longs)],
            names=["part", "keys", "marks", "owners", "chunks", "sizes"])

    return over_chunks(chunks, [], run, RUN)


class _Part:
    """All suffixes of one part from several arrays, ordered; those of the new batch are numbered first."""

    def __init__(self, group: pa.Table, part_bits: int):
        rows = sorted(group.to_pylist(), key=lambda row: row["known"])
        self.part = rows[0]["part"]
        keys = [keys_of(self.part, row["keys"], part_bits) for row in rows]
        base = np.cumsum([0, *(sum(row["sizes"]) for row in rows)])
        marks = np.concatenate([unpacked(row["marks"]) for row in rows])
        owners = np.concatenate([unpacked(row["owners"]).astype(np.int64) + b for row, b in zip(rows, base[:-1], strict=True)])
        known = np.repeat([row["known"] for row in rows], [len(k) for k in keys])
        keys, around = np.concatenate(keys), marks >> np.uint64(1)
        order = np.lexsort((around, keys))
        self.keys, self.marks, self.owners, self.known = keys[order], marks[order], owners[order], known[order]
        self.first = _pair_starts(self.keys, around[order])
        size = np.diff(np.r_[self.first, len(keys)])
        self.pair = np.repeat(np.arange(len(size)), size)
        self.agree = (size > 1) | (np.bitwise_or.reduceat(self.marks, self.first) & np.uint64(1)).astype(bool)
        self.chunks = [c for row in rows for c in row["chunks"]]
        self.sizes = [n for row in rows for n in row["sizes"]]
        self.new_chunks = sum(len(row["chunks"]) for row in rows if not row["known"])

    def told(self) -> list[dict]:
        """What each chunk learns: ``_Suffixes.told`` for its entries, where a flag is set.

        Copies that agree all around have the same strings, so one of them speaks for all when strings are
        compared. That is needed where a suffix has copies, but none that agrees with it all around.
        """
        by_key = group_starts(self.keys[self.first])
        pairs = np.diff(np.r_[by_key, len(self.first)])
        differ = np.repeat((pairs > 1) & np.logical_or.reduceat(~self.agree, by_key), pairs)
        flags = np.zeros((sum(self.sizes), 2), bool)
        knew = self.known & (self.marks & np.uint64(1)).astype(bool)
        flags[self.owners[self.agree[self.pair] & ~knew], 0] = True
        flags[self.owners[self.first[differ]], 1] = True
        ends = np.cumsum(self.sizes)
        return [{"chunk": c, "bits": np.packbits(flags[b - n:b]).tobytes()}
                for c, n, b in zip(self.chunks, self.sizes, ends, strict=True) if flags[b - n:b].any()]

    def run(self, part_bits: int, told: list[dict]) -> pa.Table:
        """The array of the new suffixes, with one entry for all copies that agree all around."""
        new = np.flatnonzero(~self.known)
        new = new[np.r_[True, np.diff(self.pair[new]) != 0]] if len(new) else new
        base = np.uint64(self.part) << np.uint64(64 - part_bits) if part_bits else np.uint64(0)
        longs = pa.list_(pa.int64())
        return pa.table({
            "part": pa.array([self.part], pa.int32()), "keys": [packed(np.diff(self.keys[new], prepend=base))],
            "marks": [packed(self.marks[new] | self.agree[self.pair[new]].astype(np.uint64))],
            "owners": [packed(self.owners[new].astype(np.uint64))],
            "chunks": pa.array([self.chunks[:self.new_chunks]], longs),
            "sizes": pa.array([self.sizes[:self.new_chunks]], longs),
            "told": pa.array([told], pa.list_(pa.struct([("chunk", pa.int64()), ("bits", pa.binary())])))})


class SuffixLevels:
    """Suffix-array levels over the batches added so far, and the matches found."""

    def __init__(self, part_bits: int):
        self.part_bits = part_bits
        self.levels: list[tuple[int, DataFrame]] = []
        self.scans: list[DataFrame] = []

    def _merged(self, runs: DataFrame, scan: bool) -> DataFrame:
        part_bits = self.part_bits

        def merge(group: pa.Table) -> pa.Table:
            part = _Part(group, part_bits)
            return part.run(part_bits, part.told() if scan and part.new_chunks else [])

        return stored(runs.groupBy("part").applyInArrow(merge, SCANNED), "suffix-level")

    def add(self, arrays: DataFrame) -> None:
        """Scan the suffix arrays of a new batch against all levels, and make them a level."""
        known = [level.withColumn("known", F.lit(True)) for _, level in self.levels]
        new = self._merged(reduce(DataFrame.unionByName, known, arrays.withColumn("known", F.lit(False))), scan=True)
        self.scans.append(new.select("part", F.explode("told").alias("own")).select("own.chunk", "part", "own.bits"))
        self.levels.append((1, new.drop("told").where(F.size("chunks") > 0)))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            both = a.unionByName(b).withColumn("known", F.lit(False))
            self.levels.append((2 * size, self._merged(both, scan=False).drop("told")))

    def matches(self) -> DataFrame:
        """What all chunks learned from the scans."""
        return gathered(reduce(DataFrame.unionByName, self.scans))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, text: str = "text",
                            batches: int = BATCHES) -> DataFrame:
    """Documents with the byte ranges that lie in a string of ``length`` bytes found elsewhere too.

    Adds n_bytes, n_removed, ``spans`` (the removed ranges) and ``kept`` (the bytes that remain).
    Other columns stay; those with the name of a result column are replaced.
    """
    added = StructType.fromDDL(FOUND)
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added.fieldNames()])
    chunks = store_chunks(docs, text)
    part_bits, key_bits = chunks.part_bits, chunks.key_bits

    levels = SuffixLevels(part_bits)
    for k in range(batches):
        batch = chunks.table.where(F.pmod("chunk", F.lit(batches)) == k)
        levels.add(_suffix_arrays(Chunks(batch, chunks.fields, part_bits, key_bits), text, length))
    matched = stored(levels.matches(), "suffix-matches")

    def ends(chunk: int, rows: pa.RecordBatch, found: list | None) -> Iterator[pa.RecordBatch]:
        own = _Suffixes(rows, text, length, key_bits)
        _, keys = own.strings(own.told(found, part_bits)[:, 1])
        first = group_starts(keys)
        yield packets(chunk, keys[first], np.diff(np.r_[first, len(keys)]) > 1, part_bits)

    def repeated(marks: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.repeat((size > 1) | (np.maximum.reduceat(marks, first) > 0), size)

    single = stored(answer(over_chunks(chunks, [matched], ends, PACKET), part_bits, repeated), "suffix-ends")

    def remove(chunk: int, rows: pa.RecordBatch, found: list | None, alone: list | None) -> Iterator[pa.RecordBatch]:
        own = _Suffixes(rows, text, length, key_bits)
        flags = own.told(found, part_bits)
        start, keys = own.strings(flags[:, 1])
        first = group_starts(keys)
        again = np.repeat(flags_for(keys[first], alone, part_bits), np.diff(np.r_[first, len(keys)]))
        size = len(own.data)
        begin = np.r_[own.first[flags[:, 0]], start[again]]
        end = np.r_[own.last[flags[:, 0]], start[again]] + length
        open_at = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))
        yield pa.RecordBatch.from_arrays([*rows.columns, *_cut(own.data, own.offsets, open_at[:size] > 0)],
                                         names=[*rows.schema.names, *added.fieldNames()])

    return over_chunks(chunks, [matched, single], remove, StructType([*chunks.fields, *added]))


def _cut(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
    """The result columns for texts whose bytes ``gone`` are removed."""
    before = np.concatenate([[0], np.cumsum(gone)])
    lengths = np.diff(offsets)
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    ends = np.r_[gone, False]
    ends[:-1] &= ~np.r_[gone[1:], False] if len(gone) else ends[:-1]
    begins = offsets[:-1][lengths > 0]
    starts[begins] = gone[begins]
    ends[begins[1:] - 1] = gone[begins[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, start, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(end - offsets[owner])], ["start", "end"])
    kept = offsets - before[offsets]
    left = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())
    return [pa.array(lengths), pa.array(np.diff(before[offsets])),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets).astype(np.int32)), spans), left]


def text_without(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace the texts that lost bytes by what remains; bytes of characters cut in two are dropped."""
    kept = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    columns = [c for c in found.columns if c not in StructType.fromDDL(FOUND).fieldNames()]
    return found.withColumn(text, F.when(F.col("n_removed") > 0, kept).otherwise(F.col(text))).select(
        *[F.col(f"`{c}`") for c in columns])
