"""Exact encoding and decoding with a byte-level vocabulary, also of very long unsplit texts.

Most texts are encoded as they are. A long text is halved again and again; the parts are encoded in
parallel, in whatever tasks Spark puts them, and joined pairwise as a tree. Tokens next to a cut may
be wrong, since the tokenizer did not see the other side. A join therefore encodes a window around
the cut again, and widens it until the window's first tokens equal those of the left part and its
last tokens those of the right part. From there on both sides are as in the undivided text.

Decoding looks up the bytes of every id. A null text is treated as empty: no ids, and the empty
text when decoded. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.llm.subwords import load_tokenizer, worker_encoder
from cardlens.llm.text_arrays import blocks, ranges

#: Texts with more characters are encoded in parts of at most this size.
PART_CHARS = 1 << 15
#: Tokens on either side of a window that must agree before a join is accepted.
AGREEING = 6
#: Ids that a task turns into text at a time; one longer list is decoded on its own.
DECODED_IDS = 1 << 18


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id. Vocabulary entries write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte[c] for c in token)
    return table


def cut(text: str, part_chars: int = PART_CHARS, special: tuple[str, ...] = ()) -> list[str]:
    """Halve a text until every part is small enough. No cut falls inside a special token's text."""
    if len(text) <= part_chars:
        return [text]
    middle = len(text) // 2
    for token in special:
        at = text.find(token, max(0, middle - len(token) + 1), middle + len(token) - 1)
        if 0 <= at < middle:
            middle = at if at else min(len(token), len(text) - 1)
    return cut(text[:middle], part_chars, special) + cut(text[middle:], part_chars, special)


def join(left: list[int], right: list[int], encode, table: list[bytes]) -> list[int]:
    """Ids of the undivided text from those of its two parts."""
    if not left or not right:
        return left or right
    width = 4 * AGREEING
    while True:
        a, b = max(0, len(left) - width), min(len(right), width)
        while a and table[left[a]][0] & 0xC0 == 0x80:
            a -= 1
        while b < len(right) and table[right[b]][0] & 0xC0 == 0x80:
            b += 1
        window = encode(b"".join(table[i] for i in [*left[a:], *right[:b]]).decode("utf-8", "replace"))
        if ((not a or window[:AGREEING] == left[a:a + AGREEING])
                and (b == len(right) or window[-AGREEING:] == right[b - AGREEING:b])):
            return left[:a] + window + right[b:]
        width *= 2


def join_tree(parts: list[list[int]], encode, table: list[bytes]) -> list[int]:
    """Join neighbours until one list of ids is left."""
    while len(parts) > 1:
        parts = [join(*parts[k:k + 2], encode, table) if k + 1 < len(parts) else parts[k]
                 for k in range(0, len(parts), 2)]
    return parts[0] if parts else []


def _special(path: str) -> tuple[str, ...]:
    return tuple(t.content for t in load_tokenizer(path).get_added_tokens_decoder().values())


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
           part_chars: int = PART_CHARS) -> DataFrame:
    """Per document: doc_id and the token ids of its text, as an array."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > part_chars

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for part, _, _ in blocks(batches):
            ids, offsets = encoder.encode(part.column("text"))
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], names=["doc_id", "ids"])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = _special(tokenizer_file)
        for part, _, _ in blocks(batches):
            keys = [part.column(c).to_pylist() for c in ("doc_id", "text_key", "copies")]
            for *key, value in zip(*keys, part.column("text").to_pylist(), strict=True):
                cuts = cut(value, part_chars, special)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([k] * len(cuts), part.schema.field(c).type)
                       for k, c in zip(key, ("doc_id", "text_key", "copies"), strict=True)),
                     pa.array(range(len(cuts)), pa.int32()), pa.array(cuts)],
                    names=["doc_id", "text_key", "copies", "part", "text"])

    def ids_of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for part, _, _ in blocks(batches):
            ids, offsets = encoder.encode(part.column("text"))
            found = pa.array([ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "text_key", "copies", "part")), found],
                                             names=["doc_id", "text_key", "copies", "part", "ids"])

    def joined(group: pa.Table) -> pa.Table:
        encoder, table = worker_encoder(tokenizer_file), token_bytes(tokenizer_file)
        group = group.sort_by("part")
        lists = [np.frombuffer(x, np.int32).tolist() for x in group["ids"].to_pylist()]
        ids = join_tree(lists, lambda t: encoder.encode_whole([t])[0], table)
        return pa.table({"doc_id": group["doc_id"][:1], "copies": group["copies"][:1],
                         "ids": pa.array([ids], pa.list_(pa.int32()))})

    key = f"doc_id {id_type}, text_key string, copies long"
    long_texts = (rows.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
                  .withColumn("text_key", F.sha2("text", 256)))
    spread = long_texts.mapInArrow(parts, f"{key}, part int, text string").repartition("text_key", "part")
    of_long = (spread.mapInArrow(ids_of_parts, f"{key}, part int, ids binary").groupBy("doc_id", "text_key")
               .applyInArrow(joined, f"doc_id {id_type}, copies long, ids array<int>")
               .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies"))
    return rows.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, ids array<int>").unionByName(of_long)


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the token ids stand for, in column ``text``; null ids give the empty text."""
    kept = rows.drop(text)
    schema = StructType([*kept.schema.fields, StructField(text, StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, begins = _vocabulary(tokenizer_file)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            ends = np.r_[0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(ends, ends[start] + DECODED_IDS, side="right")) - 1
                end = min(max(end, start + 1), batch.num_rows)
                part = column.slice(start, end - start).flatten().to_numpy(zero_copy_only=False)
                sizes = begins[part + 1] - begins[part]
                places = np.r_[0, np.cumsum(sizes)][ends[start:end + 1] - ends[start]]
                data = table[ranges(begins[part], sizes)]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, _as_texts(data, places)],
                                                 names=schema.names)
                start = end

    return kept.mapInArrow(run, schema)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids in one array, and where each begins."""
    table = token_bytes(path)
    return np.frombuffer(b"".join(table), np.uint8), np.r_[0, np.cumsum([len(t) for t in table])]


def _as_texts(data: np.ndarray, places: np.ndarray) -> pa.Array:
    """Texts from their bytes; where these are no valid UTF-8, the replacement character stands in."""
    whole = pa.Array.from_buffers(pa.large_binary(), len(places) - 1,
                                  [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])
    try:
        return whole.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in whole.to_pylist()], pa.string())
