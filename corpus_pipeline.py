"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), works on
all documents that its predecessor kept, and returns a DataFrame; all but the
last return the columns of ``documents``. Every result is written as Parquet and
read again before the next stage, so a lost executor never sets the run back by
more than a stage.

Rows that share a doc_id, or have none, are documents of their own in every stage.

1. quality_rules: documents that the adaptive quality rules reject go.
2. line_dedup: of nearly equal lines one stays; documents left without any text go.
3. near_duplicates: of documents that share most five-word shingles one stays.
4. source_mix: sources are taken to their target weights; a document taken k times is k rows.
5. packing: documents are packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.llm import lines, mixing, packing, quality, similar
from benthica.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, documents, tokenizer
from benthica.llm.tables import with_unique_ids, written


def _quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    def keep(rows: DataFrame) -> DataFrame:
        return rows.join(quality.judge_quality(rows).where("kept").select("doc_id"), "doc_id", "left_semi")

    return with_unique_ids(docs, keep).select(docs.columns)


def _line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    def cut(rows: DataFrame) -> DataFrame:
        texts = lines.deduplicate_lines(rows).select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        return texts.join(rows.drop("text", "n_chars"), "doc_id").withColumn("n_chars", F.length("text").cast("long"))

    return with_unique_ids(docs, cut).select(docs.columns)


def _near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    def first(rows: DataFrame) -> DataFrame:
        return rows.join(similar.join_similar(rows).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")

    return with_unique_ids(docs, first).select(docs.columns)


def _source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    def mix(rows: DataFrame) -> DataFrame:
        taken = mixing.mix_sources(rows, SOURCE_WEIGHTS).where("repeats > 0")
        copies = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("_copy"))
        return rows.join(copies, "doc_id").drop("_copy")

    return with_unique_ids(docs, mix).select(docs.columns)


def _packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("quality_rules", _quality_rules),
    ("line_dedup", _line_dedup),
    ("near_duplicates", _near_duplicates),
    ("source_mix", _source_mix),
    ("packing", _packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces with their token ids."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
