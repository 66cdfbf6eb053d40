"""Prepare a text corpus for training: filter, de-duplicate, mix and encode it in five stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept, and returns a DataFrame.  All but the last return the columns
of ``docs`` unchanged, whatever their names.  A null text counts as an empty
one: the quality rules drop it for having under ten words.  Equal rows are
judged alike, and near-duplicate removal leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import byte_bpe, minhash_dedup, mixing, ngram_rules, rule_ensemble
from tidyledger.llm.queries import ranks_path
from tidyledger.session import fresh_work_path

#: Pieces of text that a worker remembers; the stages before leave it less memory than the encoder has alone.
REMEMBERED_PIECES = 100_000


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def _carried(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that no column of ``docs`` meets one that a stage adds."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the repetition rules or the n-gram ratio reject."""
    judged = ngram_rules.with_quality_rules(_carried(docs), docs, _labels(spark, sf_dir))
    return judged.where("rules.kept").select("row.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores under 0.3; it learns from the labelled documents of the whole corpus."""
    corpus = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    scored = rule_ensemble.with_quality_score(_carried(docs), corpus, _labels(spark, sf_dir))
    return scored.where("score >= 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return minhash_dedup.deduplicated_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their shares."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    encoder = byte_bpe.token_encoder(spark, ranks_path(), remembered=REMEMBERED_PIECES, lasting=False)
    encoded = docs.select("doc_id", "source", encoder(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_work_path(spark, "corpus", f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
