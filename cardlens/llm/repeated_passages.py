"""Removing word passages that an earlier document already has.

Each document is cut into fixed, non-overlapping blocks of seven words, which serve as anchors. The
anchors of all documents are indexed and probed with every rolling window of seven words. Any
passage of thirteen words holds a whole anchor of the document it is compared with, so passages
without a hit are settled. Around hits, matches are extended: every window of thirteen words there
is resolved to the smallest document id that has the same words, and windows found in a document
with a smaller id are removed. Overlapping windows join to maximal repeats.

A null or empty text has no words. Documents with the same id are one document to this comparison;
a null id counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlens.llm.chunks import (PACKET, answer, flags_for, group_starts, over_chunks, packets, store_chunks)
from cardlens.llm.storage import stored
from cardlens.llm.text_arrays import as_bytes, prefix_sums, span_hashes, word_hashes

WINDOW = 13
_NO_ID = np.iinfo(np.int64).max


class _Words:
    """The words of a chunk, and fingerprints of its windows of ``n`` words that lie in one document."""

    def __init__(self, rows: pa.RecordBatch, doc_id: str, text: str):
        self.data, self.offsets = as_bytes(rows.column(text))
        hashes, self.starts, self.ends, self.first = word_hashes(self.data, self.offsets)
        self.sums = prefix_sums(hashes)
        self.owner = np.repeat(np.arange(rows.num_rows), np.diff(self.first))
        ids = rows.column(doc_id).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.ids = ids[self.owner]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows and their fingerprints."""
        count = max(len(self.owner) - n + 1, 0)
        start = np.flatnonzero(self.owner[:count] == self.owner[n - 1:])
        return start, span_hashes(self.sums, start, start + n)


def _merged(keys: np.ndarray, *marks: tuple[np.ufunc, np.ndarray]) -> tuple:
    """Distinct keys in order; each mark reduced per key; the place of every entry among the keys."""
    order = np.argsort(keys, kind="stable")
    first = group_starts(keys[order])
    place = np.zeros(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(keys)]))
    reduced = [how.reduceat(values[order], first) if len(first) else values for how, values in marks]
    return keys[order][first], *reduced, place


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by spaces.

    Other columns stay; those with the name of a result column are replaced. Ids are whole numbers.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])
    anchor = (window + 1) // 2
    chunks = store_chunks(docs, text)
    bits = chunks.part_bits
    # The index only needs to tell corpus-many anchors apart; extension compares whole fingerprints.
    keep = np.uint64(max(0, 64 - chunks.key_bits))

    def anchors(words: _Words) -> tuple[np.ndarray, np.ndarray]:
        start, keys = words.windows(anchor)
        return start, keys >> keep << keep

    def probe(chunk: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _Words(rows, doc_id, text)
        start, keys = anchors(words)
        fixed = (start - words.first[words.owner[start]]) % anchor == 0
        own = words.ids[start]
        keys, indexed, low, high, _ = _merged(keys, (np.logical_or, fixed), (np.minimum, own), (np.maximum, own))
        yield packets(chunk, keys, indexed + 2 * (low != high), bits)

    def hit(marks: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        seen = np.bitwise_or.reduceat(marks, first)
        return np.repeat((seen & np.uint64(1) > 0) & ((size > 1) | (seen & np.uint64(2) > 0)), size)

    hits = stored(answer(over_chunks(chunks, [], probe, PACKET), bits, hit), "passage-hits")

    def near_hits(words: _Words, found: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold an anchor hit, and their fingerprints."""
        start, keys = anchors(words)
        keys, place = _merged(keys)
        flagged = np.zeros(len(words.owner) + 1, np.int64)
        flagged[start + 1] = flags_for(keys, found, bits)[place]
        before = np.cumsum(flagged)
        start, whole = words.windows(window)
        near = before[start + window - anchor + 1] > before[start]
        return start[near], whole[near]

    def extend(chunk: int, rows: pa.RecordBatch, found: list | None) -> Iterator[pa.RecordBatch]:
        words = _Words(rows, doc_id, text)
        start, keys = near_hits(words, found)
        keys, low, _ = _merged(keys, (np.minimum, words.ids[start]))
        yield packets(chunk, keys, low, bits)

    def earlier(marks: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        # Ids are sent as unsigned numbers; flipping the sign bit restores their order.
        signed = marks.astype(np.int64)
        return signed > np.repeat(np.minimum.reduceat(signed, first), size)

    resolved = stored(answer(over_chunks(chunks, [hits], extend, PACKET), bits, earlier), "passage-owners")

    def remove(chunk: int, rows: pa.RecordBatch, found: list | None, owned: list | None) -> Iterator[pa.RecordBatch]:
        words = _Words(rows, doc_id, text)
        start, keys = near_hits(words, found)
        own = words.ids[start]
        keys, low, place = _merged(keys, (np.minimum, own))
        gone = start[flags_for(keys, owned, bits)[place] | (own > low[place])]
        change = np.zeros(len(words.owner) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        removed = np.cumsum(change)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(removed)])
        n_removed = before[words.first[1:]] - before[words.first[:-1]]
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(np.diff(words.first)), pa.array(n_removed), _joined(words, ~removed)],
            names=[*rows.schema.names, *added])

    schema = StructType([*chunks.fields, StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType())])
    return over_chunks(chunks, [hits, resolved], remove, schema)


def _joined(words: _Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    length = (words.ends - words.starts) * kept
    inside = np.zeros(len(words.data) + 1, np.int64)
    inside[words.starts[kept]] += 1
    np.subtract.at(inside, words.ends[kept], 1)
    letters = words.data[np.cumsum(inside[:-1]) > 0]
    count = np.concatenate([[0], np.cumsum(kept)])
    number = count[words.first]
    size = np.concatenate([[0], np.cumsum(length)])[words.first]
    # A space goes before every kept word but the first of its document.
    before = np.cumsum(length)[kept] - length[kept]
    leads = np.zeros(len(before), bool)
    leads[number[:-1][np.diff(number) > 0]] = True
    joined = np.insert(letters, before[~leads], 32)
    spaces = np.concatenate([[0], np.cumsum(~leads)])[number]
    return pa.Array.from_buffers(pa.large_string(), len(size) - 1, [
        None, pa.py_buffer((size + spaces).astype(np.int64)), pa.py_buffer(joined)]).cast(pa.string())
