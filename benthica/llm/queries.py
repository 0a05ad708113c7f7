"""Each corpus operator applied to a folder of tables with production parameters.

Every function takes (spark, folder), reads ``documents.parquet`` there in
full, and returns one row per document, piece or group. Tokenizer files come
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.llm import audit, copies, lines, mixing, packing, passages, quality, records, similar, unigram, urls
from benthica.llm.tables import new_folder

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
URL_RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
             urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents")


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer(name: str) -> str:
    with open(_tokenizer_path(name), encoding="utf-8") as file:
        return file.read()


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids as binary records and reads them back."""
    target = new_folder(spark, "records")
    records.write_sequences(documents(spark, folder), target, tokenizer("word_bpe_49k.json"), end_id=1)
    return records.read_sequences(spark, target).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents of identical text; the largest id of a group stays."""
    return copies.group_copies(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all sources to weights 1, 2, 3 over as many words as they have together."""
    mixed = mixing.mix_sources(documents(spark, folder), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by the base rules and by thresholds of its language and source."""
    return quality.judge_quality(documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts every document's tokens under a public vocabulary of 32,000 pieces."""
    vocabulary = unigram.sentencepiece_vocabulary(_tokenizer_path("piece_bpe_32k.model"))
    return unigram.count_tokens(documents(spark, folder), vocabulary)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes every word inside a 35-word window that occurs more than once."""
    cut = passages.remove_repeats(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose five-word shingles have a Jaccard similarity of 0.8 or more, with link counts."""
    return similar.join_similar(documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Removes lines that nearly equal an earlier line of any document."""
    return lines.deduplicate_lines(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by the listed rules, else by the reputation of its host.

    A page's path ends in the number of the document that it shows, so the
    document's labels tell how the page turned out: good if of high quality and not toxic.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    shown = F.regexp_extract(urls.split_url(F.col("url"))[1], "/([0-9]{1,18})(/|[.][a-z]+)?$", 1)
    outcomes = pages.select("page_id", F.when(shown != "", shown).cast("long").alias("doc_id")) \
        .join(_table(spark, folder, "labels"), "doc_id") \
        .select("page_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return urls.judge_urls(pages, outcomes, URL_RULES)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they could run."""
    failures = audit.text_failures(documents(spark, folder), _table(spark, folder, "labels"))
    return audit.audit_orders(failures, "part", list("ABCDE"), "good", "toxic")
