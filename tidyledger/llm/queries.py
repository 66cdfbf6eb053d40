"""Corpus jobs over a folder of tables; each is a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import (
    byte_bpe,
    centroids,
    embedding_dedup,
    html_text,
    licenses,
    minhash_dedup,
    mixing,
    ngram_rules,
    packing,
    rule_ensemble,
    trie_counts,
    warc,
)
from tidyledger.session import fresh_work_path

ARCHIVE_DATE = "2025-01-31T00:00:00Z"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """The ranked byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC responses, turn repeated payloads into revisits and write the smaller archives.

    One row per page: its payload's size and digest, record type, and the page that a revisit refers to.
    """
    first, final = fresh_work_path(spark, "warc", "crawl"), fresh_work_path(spark, "warc", "deduplicated")
    warc.write_responses(_table(spark, base_dir, "pages"), first, "page_id", "url", "html", ARCHIVE_DATE)
    warc.write_deduplicated(spark, first, warc.resolve_revisits(warc.read_headers(spark, first)), final, ARCHIVE_DATE)
    return warc.read_headers(spark, final).select(
        warc.page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"), F.col("target_uri").alias("url"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    encoded = byte_bpe.encode_documents(_table(spark, base_dir, "documents"), ranks_path())
    decode = byte_bpe.token_decoder(spark, ranks_path())
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    return trie_counts.count_tokens(_table(spark, base_dir, "documents"), ranks_path())


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def deduplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, class and survivor of every embedding."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it stays."""
    return minhash_dedup.near_duplicates(_table(spark, base_dir, "documents")).select("doc_id", "group_id", "kept")


def extract_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of the documents."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = rule_ensemble.with_quality_score(documents, documents, _table(spark, base_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and expressions in every document."""
    found = _table(spark, base_dir, "documents").select("doc_id", licenses.scan_licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"),
        "found.score", "found.usable",
    )


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with labelled good documents as the trusted target."""
    documents = _table(spark, base_dir, "documents")
    judged = ngram_rules.with_quality_rules(documents, documents, _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "rules.*")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), ranks_path())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding by exact k-means, its distance, and the clusters' figures."""
    return centroids.cluster_vectors(_table(spark, base_dir, "embeddings"))
