"""Finding repeated content across a corpus without moving the corpus.

Documents are stored once in chunks of a few megabytes. Every chunk is reduced to fingerprints;
these are sorted, cut into parts by their leading bits and sent, as compact arrays, to one task per
part. That task sees all equal fingerprints together and answers each chunk with a few bits per
fingerprint. The chunk table is bucketed by chunk, so answers travel to the texts and not the
reverse. A fingerprint crosses the network once per chunk however often it occurs there, which
keeps very common passages small.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cardlens.llm.text_arrays import blocks
from cardlens.session import workspace

CHUNK_BYTES = 2 << 20
#: Bytes of text whose fingerprints one part, and so one task at a time, receives.
PART_BYTES = 16 << 20

PACKET = "part int, chunk long, keys binary, marks binary"
ANSWERS = "array<struct<part:int,bits:binary>>"


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers with no more bytes than the largest needs, equal bytes next to each other."""
    width = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel().astype(np.uint64)


@dataclass
class Chunks:
    """A corpus in chunks: table (chunk, n_bytes, docs), the columns of a document, part count."""

    table: DataFrame
    fields: StructType
    part_bits: int
    key_bits: int


def store_chunks(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                 part_bytes: int = PART_BYTES) -> Chunks:
    """Write documents, with all their columns, as a table of chunks."""
    spark = docs.sparkSession
    fields = docs.schema

    def chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, _ in blocks(batches, text, chunk_bytes):
            held = pa.StructArray.from_arrays(rows.columns, names=rows.schema.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([secrets.randbits(62)]), pa.array([len(data)]),
                 pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)], names=["chunk", "n_bytes", "docs"])

    schema = StructType([StructField("chunk", LongType()), StructField("n_bytes", LongType()),
                         StructField("docs", ArrayType(fields))])
    name = f"chunks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.mapInArrow(chunk, schema).write.option("path", f"{workspace(spark, 'chunks')}/data")
     .option("compression", "zstd").bucketBy(buckets, "chunk").saveAsTable(name))
    table = spark.table(name)
    # The files stay until the checkpoint folder is cleared; the catalog only lent its bucketing.
    spark.sql(f"DROP TABLE {name}")
    total = table.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return Chunks(table, fields, max(0, (total // part_bytes).bit_length()), max(32, total.bit_length() + 6))


def packets(chunk: int, keys: np.ndarray, marks: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """Sorted 64-bit keys and a number for each, as one row per part."""
    bounds = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits) if part_bits else np.zeros(1, np.uint64)
    edges = np.r_[np.searchsorted(keys, bounds), len(keys)]
    rows: dict = {"part": [], "chunk": [], "keys": [], "marks": []}
    for part in np.flatnonzero(np.diff(edges)):
        own = keys[edges[part]:edges[part + 1]]
        rows["part"].append(part)
        rows["chunk"].append(chunk)
        rows["keys"].append(packed(np.diff(own, prepend=bounds[part])))
        rows["marks"].append(packed(marks[edges[part]:edges[part + 1]].astype(np.uint64)))
    return pa.RecordBatch.from_pydict(rows, schema=pa.schema(
        [("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("marks", pa.binary())]))


def keys_of(part: int, data: bytes, part_bits: int) -> np.ndarray:
    keys = unpacked(data)
    if part_bits:
        keys[0] += np.uint64(part) << np.uint64(64 - part_bits)
    return np.cumsum(keys, dtype=np.uint64)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)


def answer(sent: DataFrame, part_bits: int,
           decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Judge the fingerprints of all chunks together: (chunk, answers).

    ``decide`` takes the marks of a part ordered by key, where each group of equal keys begins, and
    the size of each group; it returns a flag per mark.
    """
    def judge(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys = [keys_of(part, k, part_bits) for k in group["keys"].to_pylist()]
        marks = np.concatenate([unpacked(m) for m in group["marks"].to_pylist()])
        sizes = np.cumsum([0, *map(len, keys)])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        first = group_starts(keys[order])
        flags = np.zeros(len(keys), bool)
        flags[order] = decide(marks[order], first, np.diff(np.r_[first, len(keys)]))
        own = [(c, np.packbits(flags[a:b]).tobytes()) for c, a, b in
               zip(group["chunk"].to_pylist(), sizes[:-1], sizes[1:], strict=True) if flags[a:b].any()]
        return pa.table({"chunk": pa.array([c for c, _ in own], pa.int64()),
                         "part": pa.array([part] * len(own), pa.int32()),
                         "bits": pa.array([b for _, b in own], pa.binary())})

    return gathered(sent.groupBy("part").applyInArrow(judge, "chunk long, part int, bits binary"))


def gathered(bits: DataFrame) -> DataFrame:
    """All answers to a chunk in one row."""
    return bits.groupBy("chunk").agg(F.collect_list(F.struct("part", "bits")).alias("answers"))


def flags_for(keys: np.ndarray, answers: list[dict] | None, part_bits: int, width: int = 1) -> np.ndarray:
    """The flags for sorted keys from the answers to their chunk: ``width`` per key, set if any answer sets it."""
    flags = np.zeros((len(keys), width), bool)
    for row in answers or ():
        part, top = row["part"], np.uint64(64 - part_bits)
        a = int(np.searchsorted(keys, np.uint64(part) << top)) if part_bits else 0
        last = not part_bits or part + 1 == 1 << part_bits
        b = len(keys) if last else int(np.searchsorted(keys, np.uint64(part + 1) << top))
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=(b - a) * width)
        flags[a:b] |= bits.reshape(-1, width).astype(bool)
    return flags if width > 1 else flags[:, 0]


def over_chunks(chunks: Chunks, answers: list[DataFrame], run: Callable[..., Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Apply ``run(chunk, documents, answers...)`` to every chunk, with what was answered to it."""
    table = chunks.table.select("chunk", "docs")
    for k, found in enumerate(answers):
        found = found.select("chunk", F.col("answers").alias(f"answers_{k}"))
        table = table.join(found.hint("shuffle_hash"), "chunk", "left")

    count = len(answers)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs = batch.column("docs").slice(i, 1).flatten()
                rows = pa.RecordBatch.from_arrays(docs.flatten(), names=[f.name for f in docs.type])
                replies = [batch.column(f"answers_{k}")[i].as_py() for k in range(count)]
                yield from run(batch.column("chunk")[i].as_py(), rows, *replies)

    return table.mapInArrow(each, schema)
