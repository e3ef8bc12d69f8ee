"""Sharding documents by extendible hashing.

A document's hash decides its shard through a directory that is indexed by the leading bits of the
hash. Only buckets above the byte limit are split, on one more bit at a time, until every shard
fits. Shards follow the data: added documents split the shards they land in and leave others alone.

The first 64 bits cover id and text; the next 64 tell repeated rows apart. So neither a frequent id
nor many identical rows can make a bucket that does not split. Only a single document above the
limit exceeds it, in a shard of its own. Null texts count as empty. An empty table has no shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.llm.chunks import over_chunks, store_chunks
from cardlens.llm.storage import stored

SHARD_BYTES = 64 << 20
#: Bits by which one pass over the documents' sizes can deepen the directory.
STEP_BITS = 12


def _bits(column: str) -> F.Column:
    return F.lpad(F.bin(F.col(column)), 64, "0")


def split_buckets(cells: DataFrame, known: int, limit: int) -> DataFrame:
    """The directory entry of every cell: the shortest prefix whose bucket fits.

    ``cells``: cell (a bit string longer than ``known``), n_bytes, n_docs. Buckets of ``known`` bits
    are too large already, unless that is 0. Cells that do not fit themselves are left out.
    """
    paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.length("cell"))))
    paths = paths.withColumn("prefix", F.expr("left(cell, depth)"))
    fitting = (paths.groupBy("prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_docs").alias("n_docs"))
               .where((F.col("n_bytes") <= limit) | (F.col("n_docs") == 1)).select("prefix"))
    return paths.join(fitting, "prefix").groupBy("cell").agg(F.min("depth").alias("depth"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, doc_id: str = "doc_id", text: str = "text",
                  step_bits: int = STEP_BITS, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, n_bytes of its text, its shard, and the columns to ``keep``.

    A shard is named "b" and the hash bits that lead to it; ``depth`` is their number.
    """
    sizes = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(doc_id, text).alias("hash"), F.monotonically_increasing_id().alias("row"), *keep), "shard-sizes")
    waiting = sizes.withColumn("copy_hash", F.xxhash64("row")).drop("row")
    placed, known = None, 0
    while True:
        cell = F.substring(F.concat(_bits("hash"), _bits("copy_hash")), 1, known + step_bits)
        rows = waiting.withColumn("cell", cell)
        cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
        directory = stored(split_buckets(cells, known, limit), "shard-directory")
        found = rows.join(directory, "cell", "left")
        part = found.where("depth is not null").select(
            "doc_id", "n_bytes", F.expr("concat('b', left(cell, depth))").alias("shard"), "depth", *keep)
        placed = part if placed is None else placed.unionByName(part)
        waiting = found.where("depth is null").drop("cell", "depth")
        known += step_bits
        if waiting.isEmpty():
            return placed
        waiting = stored(waiting, "shard-oversized")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Write every row with all its columns to ``path``, one folder and one task per shard; the rows written.

    A row is known by its place in the stored documents, so ids may be null or repeat. An input column
    ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    chunks = store_chunks(docs, text)
    rows = chunks.table.select("chunk", F.posexplode("docs").alias("at", "doc")).select(
        "chunk", "at", F.col("doc")[doc_id].alias("doc_id"), F.col("doc")[text].alias("text"))
    placed = assign_shards(rows, limit, keep=("chunk", "at"))
    answers = placed.groupBy("chunk").agg(F.collect_list(F.struct("at", "shard")).alias("answers"))
    schema = StructType([*chunks.fields, StructField("shard", StringType())])

    def run(chunk: int, held: pa.RecordBatch, found: list[dict]) -> Iterator[pa.RecordBatch]:
        shards = {x["at"]: x["shard"] for x in found}
        column = pa.array([shards[at] for at in range(held.num_rows)], pa.string())
        yield pa.RecordBatch.from_arrays([*held.columns, column], names=schema.names)

    over_chunks(chunks, [answers], run, schema).repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
