"""Repeated runs, packing and exact k-means on small rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from tidyledger.llm import centroids, packing
from tidyledger.llm.periodic_runs import CommonExtensions, find_runs, repeated_runs
from tidyledger.llm.queries import ranks_path


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, found by comparing all places for every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - start >= q:
                found.setdefault((start, at + q), q)
            at += 1
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= least)


def made_up_text(rng: random.Random) -> list[str]:
    """Words of a small vocabulary that often recur with a period from some place on."""
    n, letters = rng.choice([0, 1, 11, 12, 40, 200]), rng.choice(["a", "ab", "abcdefgh"])
    words = [rng.choice(letters) for _ in range(n)]
    if n > 11 and rng.random() < 0.6:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 2))
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [made_up_text(rng) for _ in range(300)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t), "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, " \n", "x")]
    found = spark.createDataFrame(rows, "doc_id long, text string, runs string").select("doc_id", repeated_runs(F.col("text")).alias("found"))
    texts += [[]] * 2
    for row, words in zip(found.orderBy("doc_id").collect(), texts):
        runs = every_run(words)
        assert [tuple(r) for r in row["found"]["runs"]] == sorted(runs, key=lambda r: (r[0], r[2]))
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["found"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert found.where("false").count() == 0


def test_one_word_repeated_a_million_times_is_one_run():
    words = np.full(1_000_000, 77, np.uint64)
    assert find_runs(words, np.array([0, len(words)])).T.tolist() == [[0, 0, 1_000_000, 1]]


def test_common_extensions_equal_plain_comparison():
    rng = np.random.default_rng(2)
    words = np.append(np.tile(rng.integers(1, 3, 97), 5), 9).astype(np.uint64)
    i, j = rng.integers(0, len(words) - 1, (2, 500))
    i, j = i[i != j], j[i != j]
    lengths = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) if max(a, b) < len(words) else 0
               for a, b in zip(i, j)]
    assert CommonExtensions(words).lengths(i, j).tolist() == lengths


def test_packing_keeps_every_token_once_with_little_padding(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["one", "two", "naïve", "日本"], k=rng.choice([0, 3, 60, 900, 5000]))) for _ in range(120)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(500, None, 0), (501, "", 0), (502, "a <|endoftext|> b", 0), (None, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path()), "byte_bpe_50k.json"))
    for parts, open_windows in ((1, 64), (3, 2)):
        pieces = packing.pack_documents(docs.repartition(parts), ranks_path(), open_windows=open_windows).collect()
        documents, sequences = defaultdict(list), defaultdict(list)
        for p in pieces:
            documents[p["doc_id"]].append(p)
            sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
        assert len(documents) == len(rows)
        for key, text, _ in rows:
            own = sorted(documents[key], key=lambda p: p["start"])
            ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
            assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            assert [p["start"] for p in own] == np.cumsum([0] + [len(p["ids"]) // 4 for p in own])[:-1].tolist()
            assert {p["doc_tokens"] for p in own} == {len(ids)}
        sizes = Counter()
        for s in sequences.values():
            s.sort()
            assert [o for o, _ in s] == np.cumsum([0] + [n for _, n in s])[:-1].tolist()
            sizes[sum(n for _, n in s)] += 1
        assert all(size & (size - 1) == 0 or 1008 <= size <= 1024 for size in sizes)
        assert sum(n for size, n in sizes.items() if size < 1008) <= 10 * parts
    assert packing.pack_documents(docs.where("false"), ranks_path()).count() == 0


def test_short_documents_are_seldom_cut():
    rng = random.Random(5)
    documents = [(i, np.zeros(rng.randint(20, 400), "<u4")) for i in range(3000)]
    sequences = list(packing.pack(documents))
    assert sum(map(len, sequences)) < 1.05 * len(documents)
    assert 1024 * len(sequences) < 1.01 * sum(len(ids) for _, ids in documents) + 10 * 1024


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int, seed: int = 3):
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    rows, centres = np.array(list(vectors.values())), np.array([vectors[i] for i in first])
    for turn in range(rounds + 1):
        distances = ((rows[:, None] - centres) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < rounds:
            centres = np.array([rows[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centres[c]
                                for c in range(k)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    least = distances.min(axis=1)
    return {i: (int(c), int(d), int(least[cluster == c].sum()), int(least.sum()), digests[c]) for i, c, d in zip(vectors, cluster, least)}


def test_clusters_equal_plain_integer_k_means(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate((rng.normal(size=(150, 5)), rng.normal(size=(150, 5)) * 0.01, np.repeat(rng.normal(size=(1, 5)), 60, 0)))
    vectors = np.concatenate((vectors, rng.integers(0, 2, (100, 5)) / 1024))  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [1.0], 0), (902, [float("nan")] * 5, 0), (903, [None] * 5, 0), (904, [1e300] * 5, 0), (905, [float("inf")] * 5, 0)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    expected = plain_clusters({i: np.floor(v * 1024).astype(int).tolist() for i, v in enumerate(vectors)}, 6, 4)
    for parts in (1, 5):
        found = centroids.cluster_vectors(embeddings.repartition(parts), dimensions=5, k=6, rounds=4).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    few = centroids.cluster_vectors(embeddings.where("vec_id < 2"), dimensions=5).collect()
    assert sorted(r["distance"] for r in few) == [0, 0]
    assert centroids.cluster_vectors(embeddings.where("vec_id > 899"), dimensions=5).count() == 0
    unnamed = embeddings.where("vec_id < 20").withColumn("vec_id", F.when(F.col("vec_id") > 3, F.col("vec_id")))
    assert centroids.cluster_vectors(unnamed.unionByName(unnamed), dimensions=5).count() == 40
