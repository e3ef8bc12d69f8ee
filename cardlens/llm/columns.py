"""Adding computed columns to documents from Arrow batches, and the split by document id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.llm.text_arrays import blocks


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; null for a null id."""
    return F.pmod(F.crc32(F.col(f"`{column}`").cast("string").cast("binary")), F.lit(modulus))


def append_columns(docs: DataFrame, schema: str, compute: Callable[[np.ndarray, np.ndarray], dict],
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with the columns of ``schema``, computed from their texts in bounded blocks.

    ``compute`` takes the bytes of a block of texts and their offsets, and returns an array per new
    column. ``keep`` names the input columns to pass on (all by default); one with the name of a
    new column is replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.fieldNames()]
    fields = [docs.schema[c] for c in kept] + list(added)
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "__text"):
            new = compute(data, offsets)
            arrays = [rows.column(i) for i in range(len(kept))] + [pa.array(new[f.name]) for f in added]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *added.fieldNames()])

    return source.mapInArrow(run, StructType(fields))
