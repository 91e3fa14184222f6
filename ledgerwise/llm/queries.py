"""Corpus jobs ready to run over a folder of tables: ``(spark, folder)`` each.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as ``<name>.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import chat, decontaminate, fingerprints, html_text, language, lexical_search, line_dedup, near_join, packing, quality, secret_scan, warc
from ledgerwise.sources.tables import read_table


def _fold(count: int) -> F.Column:
    """A document's fold: the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(_fold(3) != 1))
    found = language.identify_language(docs.select("doc_id", "text"), profiles, drop=("text",))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies that each document belongs to."""
    return near_join.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    model = quality.learn_quality(docs, labels)
    scored = quality.score_quality(docs, model, drop=("text",))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with the passage's place."""
    return decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations repaired and rendered for training, one row per piece."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in packed sequences, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of copies half overwritten by the next one."""
    return fingerprints.edited_neighbours(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts, spans and a checksum of the known shapes' spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), drop=("text",))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as a checksum."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
