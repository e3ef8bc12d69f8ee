"""Texts as byte arrays: word positions and rolling fingerprints for whole batches at once.

Tasks receive Arrow batches of texts. The helpers here view many texts as one byte array with
offsets, so that word boundaries and the fingerprint of any span come from a few array
operations instead of a loop over characters.

Fingerprints are 64-bit polynomial hashes. ``prefix_sums`` is computed once per block; the
fingerprint of span [a, b) is then one subtraction and one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: The whitespace that separates words: space, and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..length of the hash base, and those of its inverse, kept for the next block."""
    if len(_powers[0]) <= length:
        size = max(length + 1, 2 * BLOCK_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that ``span_hashes`` needs, over 64-bit values (bytes through ``BYTE_VALUES``)."""
    up, _ = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, end): equal content gives equal fingerprints."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array for a column of texts or binaries, and the offsets of each; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks of bounded size: (rows, bytes of their texts, offsets)."""
    for batch in batches:
        data, offsets = as_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            own = offsets[start:end + 1]
            yield batch.slice(start, end - start), data[own[0]:own[-1]], own - own[0]
            start = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word.

    The last array has one more entry than there are texts, as offsets have.
    """
    size = len(data)
    inside = ~IS_SPACE[data]
    begins = offsets[:-1][offsets[:-1] < size]
    starts = inside.copy()
    ends = np.zeros(size + 1, bool)
    ends[1:] = inside
    if size:
        starts[1:] &= ~inside[:-1]
        starts[begins] = inside[begins]
        ends[1:size] &= ~inside[1:]
        inner = begins[begins > 0]
        ends[inner] = inside[inner - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``words``, with a fingerprint of each word in front."""
    starts, ends, first = words(data, offsets)
    return span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends), starts, ends, first


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other characters stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    begins = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - begins, lengths)
