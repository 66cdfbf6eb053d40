"""The whole pipeline on small tables whose columns are named like those that its stages add."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidyledger.llm import minhash_dedup, mixing

CLASHING = ("score", "rules", "_key", "_source", "_turn", "_row_key", "_id", "_row", "row", "turn", "_trusted", "_plan_source", "kept")


def test_stages_return_the_callers_columns_unchanged(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)]
    junk = ["# $ % " * 30 for _ in range(20)]
    rows = [(i, t, "xy"[i % 2]) for i, t in enumerate(texts + junk)] + [(200, texts[0], "x"), (201, None, None), (202, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r[c] == f"{c} {r['doc_id']}" for r in found for c in CLASHING)
        kept = spark.createDataFrame(found, docs.schema)
    ids = {r["doc_id"] for r in found}
    assert ids <= set(range(60)) and len(ids) > 45  # the mix leaves out a third of source x
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in encoded.where("n_tokens > 0").collect()} == ids

    for operator in (mixing.mixed_documents, minhash_dedup.deduplicated_documents):
        assert all(r[c] == f"{c} {r['doc_id']}" for r in operator(docs).collect() for c in CLASHING)
