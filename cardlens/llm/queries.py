"""The text and embedding operators applied to the whole tables under a root folder."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (best_fit_packing, curve_neighbours, extendible_shards, language_id, near_duplicates,
                          quality_trees, repeated_passages, rule_ledger, source_mixing, suffix_levels, tree_encoding)
from cardlens.llm.chunks import store_chunks
from cardlens.llm.columns import id_remainder
from cardlens.session import workspace


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    rest = id_remainder("doc_id", 5)
    model = language_id.fit_languages(docs.where(rest != 0))
    found = language_id.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", F.coalesce(rest == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    rest = id_remainder("doc_id", 3)
    model = quality_trees.fit_quality(docs, table(spark, root, "labels").where(rest != 1))
    scored = quality_trees.score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(rest == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of the full policy for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ledger = rule_ledger.rule_ledger(docs)
    return ledger.select("doc_id", *rule_ledger.MEASURES, "failed_rules",
                         (~rule_ledger.passes("base")).alias("base_failed"),
                         rule_ledger.passes("full-1").alias("kept"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = best_fit_packing.pack(best_fit_packing.token_pieces(table(spark, root, "documents"), path))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy().astype("<u4")
            ends = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
            crc = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([crc if c == "ids_crc32" else batch.column(c) for c in columns], names=columns)

    id_type = packed.schema["doc_id"].dataType.simpleString()
    return packed.mapInArrow(digests, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document keeps once passages of documents with smaller ids are gone."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that each document keeps once long strings found more than once are gone."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return suffix_levels.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return curve_neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links of 80 % common word pairs."""
    chunks = store_chunks(table(spark, root, "documents").select("doc_id", "text"))
    return near_duplicates.near_duplicates(chunks, words=2).select("doc_id", "n_shingles", "component_id", "kept")


def encoded_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = tree_encoding.decode(tree_encoding.encode(table(spark, root, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents written in shards, none larger than the byte limit: what each shard holds."""
    path = f"{workspace(spark, 'shards')}/data"
    written = extendible_shards.write_shards(table(spark, root, "documents"), path)
    return written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "shard", (F.length("shard") - 1).alias("depth"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, with its source's target."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))
