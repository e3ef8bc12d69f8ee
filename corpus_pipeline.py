"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written before the next stage
reads it. All but the last return the columns of documents. ``run`` applies them to the table
``documents`` under ``root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import best_fit_packing, near_duplicates, quality_trees, rule_ledger, suffix_levels
from cardlens.llm.storage import stored


#: Copied passages of fifty words or more hold a string of so many bytes, also when their words are short.
REPEATED_BYTES = 200


def _set_aside(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that operators can add columns of any name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__none"), *others).alias("__others"))


def _as_before(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("__others")[c].alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labels under ``root``, finds bad."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality_trees.fit_quality(docs, labels)
    return _as_before(quality_trees.score_quality(_set_aside(docs), model).where("score >= 0.5"), docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents made of symbols, capitals, or stuttering; short clean ones stay."""
    ledger = rule_ledger.rule_ledger(_set_aside(docs))
    return _as_before(ledger.where(rule_ledger.passes("clean-1")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; documents that this leaves without text go."""
    found = suffix_levels.remove_repeated_strings(_set_aside(docs), REPEATED_BYTES)
    found = found.withColumn("__others", F.col("__others").withField("__none", F.when(F.col("n_removed") > 0, 1).otherwise(0)))
    was_cut = F.col("__others.__none") == 1
    left = suffix_levels.text_without(found).where(~was_cut | (F.trim("text") != ""))
    n_chars = F.when(was_cut, F.length("text").cast("long")).otherwise(F.col("__others.n_chars"))
    return _as_before(left.withColumn("__others", F.col("__others").withField("n_chars", n_chars)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token ids of every document in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return best_fit_packing.pack(best_fit_packing.token_pieces(docs, path))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; the result of the last one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
