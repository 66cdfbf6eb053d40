"""Corpus operators on small rows, against brute force, exact round trips or values worked out by hand."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidyledger.llm import (
    byte_bpe,
    components,
    embedding_dedup,
    html_text,
    licenses,
    minhash_dedup,
    mixing,
    ngram_rules,
    rule_ensemble,
    trie_counts,
    warc,
)
from tidyledger.llm.queries import ranks_path
from tidyledger.operators.linking import connected_components
from tidyledger.session import fresh_work_path

DOCS = "doc_id long, text string, source string, position int, class string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and long texts, null ids and sources, and columns with clashing names."""
    long = " ".join(words(1, 30_000))
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "y"), (3, "", None), (None, "c d e", "x"), (4, " \n\t", "y"), (5, long, "x"),
            (6, long, None)]
    return spark.createDataFrame([(*r, 0, "z") for r in rows], DOCS)


def test_revisits_refer_to_the_smallest_page_and_archives_read_back(spark):
    body = "<p>é\r\n\r\nWARC/1.1\r\n"
    pages = spark.createDataFrame([(7, "u7", body), (3, "u3", body), (5, "u\r\n5", None), (4, None, ""), (9, "u9", "x")],
                                  "page_id long, url string, html string")
    first, final = fresh_work_path(spark, "test-warc"), fresh_work_path(spark, "test-warc")
    warc.write_responses(pages, first, "page_id", "url", "html", "2025-01-01T00:00:00Z")
    resolved = warc.resolve_revisits(warc.read_headers(spark, first))
    warc.write_deduplicated(spark, first, resolved, final, "2025-01-01T00:00:00Z")
    found = {warc_id(r["record_id"]): r for r in warc.read_headers(spark, final).collect()}
    assert {k: (r["record_type"], warc_id(r["refers_to"])) for k, r in found.items()} == {
        3: ("response", None), 7: ("revisit", 3), 4: ("response", None), 5: ("revisit", 4), 9: ("response", None)}
    digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
    assert found[7]["payload_digest"] == found[3]["payload_digest"] == digest
    assert found[7]["payload_bytes"] == len(body.encode()) and found[5]["payload_bytes"] == 0
    assert warc.resolve_revisits(warc.read_headers(spark, first), min_bytes=1).where("record_type = 'revisit'").count() == 1


def warc_id(name: str | None) -> int | None:
    return int(name.removeprefix("<urn:page:").removesuffix(">")) if name else None


def test_bpe_equals_the_reference_encoder_and_decodes(spark, odd_docs):
    ranks = byte_bpe.read_ranks(ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab  \n\té日🙂'sTHE1-=_ ing", k=rng.randrange(80))) for _ in range(300)] + ["a" * 900, "<|endoftext|>", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decode = byte_bpe.token_decoder(spark, ranks_path())
    encoded = byte_bpe.encode_documents(docs, ranks_path()).withColumn("back", decode(F.col("token_ids")))
    for row in encoded.collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text
    assert byte_bpe.encode_documents(odd_docs, ranks_path()).count() == 8


def test_encoder_frees_its_memory_after_a_task_if_asked(spark):
    for lasting in (True, False):
        encode = byte_bpe.token_encoder(spark, ranks_path(), lasting=lasting).func
        assert [len(ids) for ids in encode(iter([pa.array(["a b", None]), pa.array(["a"])]))] == [2, 1]
        assert byte_bpe._worker_encoder.cache_info().currsize == lasting


def test_encoded_texts_are_handed_on_before_their_whole_batch_is_done(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHARS_AT_ONCE", 10)
    texts = ["one two three", None, "four five", "six", "seven"]
    found = list(byte_bpe.token_encoder(spark, ranks_path(), lasting=False).func(iter([pa.array(texts)])))
    assert [len(ids) for ids in found] == [1, 3, 1]
    own = byte_bpe.PieceEncoder(byte_bpe.Vocabulary(byte_bpe.read_ranks(ranks_path())))
    whole = [b"".join(ids) for some in byte_bpe.split_pieces(pa.array(texts), byte_bpe.SPLIT_PATTERN) for ids in own.of_texts(some)]
    assert pa.concat_arrays(found).to_pylist() == whole


def test_prefix_table_follows_appends_and_edits():
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(ranks_path()))
    rng = random.Random(5)
    for _ in range(40):
        data = bytes(rng.choices(b"abcdeth ing", k=300))
        table = byte_bpe.PrefixTable(vocabulary, data[:100])
        table.append(data[100:])
        assert table.last == byte_bpe.PrefixTable(vocabulary, data).last
        start = rng.randrange(100)
        computed = table.replace(start, start + rng.randrange(5), b"the")
        assert table.last == byte_bpe.PrefixTable(vocabulary, table.data).last
        assert computed < 200
        assert b"".join(vocabulary.tokens[i] for i in table.ids()) == table.data


def test_unigram_counts_equal_separate_segmentation():
    scores = {b"a": -3.0, b"b": -3.0, b"c": -3.0, b"ab": -4.0, b"bc": -3.5, b"abc": -7.5}

    def alone(data: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            best.append(max((best[i][0] + scores[data[i:end]], best[i][1] - 1) for i in range(end) if data[i:end] in scores))
        return -best[-1][1]

    rng = random.Random(2)
    pieces = {"".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(300)}
    assert trie_counts.PieceCounts(scores).learn(pieces) == {p: alone(p.encode()) for p in pieces}


def test_token_counts_of_odd_rows(odd_docs):
    counts = trie_counts.count_tokens(odd_docs, ranks_path()).collect()
    assert len(counts) == 8 and {r["doc_id"]: r["n_tokens"] for r in counts}[2] == 0


def test_mix_fills_each_target_to_the_word(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "abc"[i % 3], 0, "") for i in range(200)] + [(900, "w w", None, 0, ""), (901, None, "d", 0, "")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(mix) == 202 and all(0 <= r["taken"] <= 3 * r["size"] for r in mix)
    source = {r[0]: r[2] for r in rows}
    total = sum(r["size"] for r in mix)
    sizes = {s: sum(r["size"] for r in mix if source[r["doc_id"]] == s) for s in {*source.values()}}
    # d (weight 1) has no words and the null source (weight 2) stops at 3 x 2; a, b and c weigh 1, 2 and 3.
    share = (total - 6) / 6
    wanted = {"a": share, "b": 2 * share, "c": 3 * share, "d": 0, None: 6}
    assert wanted["c"] < 3 * sizes["c"]
    for s, target in wanted.items():
        own = [r for r in mix if source[r["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 1


def test_mixed_documents_keep_columns_and_odd_rows(odd_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mixed_documents(odd_docs).collect()))
    assert mixing.mix_sources(odd_docs).count() == 8
    assert mixing.mix_sources(odd_docs.where("false")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, *(base[:12] + rng.normal(size=(12, 16)) * s for s in (0.05, 0.2, 0.4)), np.tile(base[0], (40, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0]), (None, base[0].tolist()), (0, base[0].tolist())]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(near))
    for _ in range(len(near)):
        label = np.array([label[n].min() for n in near])
    for reach, block in ((1.0, 4096), (1.0, 16)):
        embedding_dedup.BLOCK_ROWS = block
        found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(embeddings, reach=reach).collect()}
        embedding_dedup.BLOCK_ROWS = 4096
        assert [found[i]["n_links"] for i in range(len(near))] == (near.sum(axis=1) - 1).tolist()
        assert [found[i]["component_id"] for i in range(len(near))] == label.tolist()
        assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(500, 504)) and not found[None]["kept"]


def test_few_vector_links_at_the_threshold_are_missed_by_default(spark):
    rng, pairs = np.random.default_rng(2), 3000
    a = rng.normal(size=(pairs, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other = rng.normal(size=(pairs, 64))
    other -= (other * a).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    b = 0.9001 * a + np.sqrt(1 - 0.9001**2) * other  # every pair lies at the threshold, the hardest case
    embeddings = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate((a, b)))], "vec_id long, embedding array<float>")
    by_default = embedding_dedup.near_duplicate_vectors(embeddings).where("n_links > 0").count()
    assert by_default >= 0.998 * 2 * pairs
    assert embedding_dedup.near_duplicate_vectors(embeddings, reach=1.0).where("n_links > 0").count() == 2 * pairs


def test_near_copies_share_a_class_and_others_do_not(spark, odd_docs):
    original = words(7, 300)
    texts = {10: " ".join(original), 11: " ".join(original[:297]), 12: " ".join([*original[:150], "new", *original[150:]]),
             13: " ".join(original[:150] + words(8, 150)), 14: " ".join(words(9, 300)), 15: "one two", 16: "one two", 17: "one three"}
    docs = spark.createDataFrame([(i, t, "s", 0, "") for i, t in texts.items()], DOCS).unionByName(odd_docs)
    found = minhash_dedup.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 8
    groups = {r["doc_id"]: r["group_id"] for r in found}
    assert {i: groups[i] for i in texts} == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 15, 17: 17}
    assert groups[6] == 5 and [groups[i] for i in (2, 3, 4)] == [2, 3, 4]
    kept = minhash_dedup.deduplicated_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [10, 13, 14, 15, 17, 1, 2, 3, 4, 5, None]))


def test_many_different_near_copies_share_a_class_however_rows_are_split(spark):
    original, rng = words(20, 200), random.Random(21)
    texts = [" ".join(original)]
    for i in range(150):
        copy = list(original)
        for at in rng.sample(range(5, 190, 6), 4):  # 4 of 200 words differ, so the similarity to the original is 0.81 or more
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(1000 + i, 200)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "s", 0, "") for i, t in enumerate(texts)], DOCS)
    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    one, many = (minhash_dedup.inverse_frequencies(keyed.repartition(n), "text", "text_key") for n in (1, 7))
    assert (one == many).all() and one.min() < 1
    groups = {r["doc_id"]: r["group_id"] for r in minhash_dedup.near_duplicates(docs).collect()}
    assert groups == {i: 0 if i <= 150 else i for i in range(len(texts))}


def test_buckets_that_hold_the_same_texts_repeat_their_links():
    rng, keys, rows = np.random.default_rng(7), np.arange(100, 160), []
    for band in range(32):
        rows += [(band, 0, int(key), bytes(minhash_dedup.DRAWS)) for key in rng.permutation(keys)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["band", "pair", "text_key", "draws"])
    links = {(r["a"], r["b"]) for found in minhash_dedup._candidate_links([batch]) for r in found.to_pylist()}
    assert links == {(key, 100) for key in range(101, 160)}


def test_texts_that_meet_in_many_buckets_need_about_one_link_each(spark):
    rng, links = random.Random(12), set()
    for _ in range(32):  # in each of 32 buckets a random half of the texts meets
        bucket = sorted(rng.sample(range(2000), 1000))
        links |= {(text, bucket[0]) for text in bucket[1:]}
    links.add((3001, 3000))
    assert len(links) > 5000
    rows = spark.createDataFrame(sorted(links), "a long, b long")
    fewer = components.through_least(rows, "a", "b")
    assert fewer.count() < 2100
    assert set(connected_components(fewer, "a", "b").collect()) == set(connected_components(rows, "a", "b").collect())


def test_sets_of_a_loose_group_equal_all_comparisons():
    rng = np.random.default_rng(8)
    for _ in range(60):
        n, template = 40, rng.integers(0, 1000, 60)
        texts = []
        for i in range(n):
            base = template if i < 2 or rng.random() < 0.6 else texts[rng.integers(len(texts))]
            changed = rng.random(len(base)) < rng.choice([0.02, 0.08, 0.3])
            texts.append(np.unique(np.where(changed, rng.integers(0, 100_000, len(base)), base)))
        weights = [2.0 ** -(t % 5) * (1 + t % 3) for t in texts]
        shingle, owner = np.concatenate(texts).astype(np.uint64), np.repeat(np.arange(n), [len(t) for t in texts])
        found = minhash_dedup._similar_sets(shingle, owner, np.concatenate(weights), n)
        label = np.arange(n)
        held = [dict(zip(t.tolist(), w.tolist())) for t, w in zip(texts, weights)]

        def similar(a, b):
            shared = a.keys() & b.keys()
            least = sum(min(a[s], b[s]) for s in shared)
            return least >= 0.8 * (sum(a.values()) + sum(b.values()) - least) - 1e-9 or len(shared) >= 0.8 * len(a.keys() | b.keys())

        near = np.array([[similar(a, b) for b in held] for a in held])
        for _ in range(n):
            label = np.array([label[row].min() for row in near])
        assert found.tolist() == label.tolist()


def test_many_texts_of_one_template_are_told_apart_quickly():
    rng = np.random.default_rng(9)
    template = rng.integers(0, 1 << 40, 80)
    texts = [np.concatenate((template, rng.integers(0, 1 << 40, 50))) for _ in range(20_000)]  # similarity 0.44
    started = time.process_time()
    found = minhash_dedup._similar_sets(np.concatenate(texts).astype(np.uint64), np.repeat(np.arange(20_000), 130), np.ones(20_000 * 130), 20_000)
    assert (found == np.arange(20_000)).all() and time.process_time() - started < 60


def test_article_text_is_parted_from_its_surroundings():
    page = """<html><head><title>t</title></head><body class="has-sidebar"><header><a href="/">Home</a></header>
    <nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><main><article><h1>A &amp; B</h1>
    <p>First <b>bold</b>&nbsp;text, with several   words in it.<p>Short.<div class="ad-slot">Buy now</div>
    <p>Last paragraph of the article, also with some words.</article>
    <section id="comments"><article><p>I liked this one a lot, thanks for writing it!</article></section></main>
    <form><p>Your mail address</form><footer>&copy; 2025</footer><script>if (a < b) "<p>no</p>"</script>"""
    assert html_text.main_text(page) == (
        "A & B\nFirst bold text, with several words in it.\nShort.\nLast paragraph of the article, also with some words.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize("start", [
    "<html><head><title>t</title><style>p {}</style><body>", "<head><title>t</title></head><body><svg/>",
    '<body><svg class="a>b" />', "<body><svg><text>drawn</text></svg>",
])
def test_text_after_an_open_head_or_a_closed_drawing_stays(start):
    text = "A paragraph of the article with more than a few words in it."
    assert html_text.main_text(f"{start}<article><p>{text}</p></article>") == text


@pytest.mark.parametrize("start", ['<body class="no-sidebar">', '<body><div class="has-sidebar">', '<body><div id="page-with-menu"><div>'])
def test_layout_names_on_wrappers_do_not_hide_the_text(start):
    text = "A paragraph of the article with more than a few words in it, and then some more words."
    page = f'{start}<div class="sidebar"><p>Short note</p></div><div><p>{text}</p><p>{text}</p></div><div id="comments">{text * 9}</div>'
    expected = f"{text}\n{text}"
    assert html_text.main_text(page.replace(text * 9, "I liked it")) == expected
    assert html_text.main_text(f'<body><div><p>{text}</p><p>{text}</p></div><div id="comments"><p>{text * 9}</p></div>') == expected


def test_minimum_cut_equals_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = 7
        surplus = [rng.randint(-9, 9) for _ in range(n)]
        weights = {(i, j): rng.randint(0, 6) for i in range(n) for j in range(i) if rng.random() < 0.5}
        edges = [{} for _ in range(n)]
        for (i, j), w in weights.items():
            edges[i][j] = edges[j][i] = w

        def cost(kept):
            alone = sum(-s if i in kept else s for i, s in enumerate(surplus)) / 2
            return alone + sum(w for (i, j), w in weights.items() if (i in kept) != (j in kept))

        best = min(cost({i for i in range(n) if mask >> i & 1}) for mask in range(1 << n))
        assert cost(html_text.content_side(list(surplus), edges)) == best


def test_licence_phrases_and_expressions(spark):
    texts = ["Under the MIT license; under the mit-license", "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0\nx",
             None, "", "underthe mit license", "CC BY-NC 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in docs.select("doc_id", licenses.scan_licenses(F.col("text")).alias("s")).collect()}
    assert [(found[0][k]) for k in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [8, 2, 0, 4, ["mit"]]
    assert found[1]["labels"] == ["apache-2", "gpl-2.0", "mit"] and found[1]["n_base"] == 0 and found[1]["usable"] is False
    assert [found[i]["n_words"] for i in (2, 3, 4)] == [0, 0, 3] and found[4]["n_base"] == 0 and found[2]["first_word"] is None
    assert found[5]["labels"] == ["cc-by-nc"] and found[5]["last_word"] == 0


@pytest.mark.parametrize("text, labels, n_base, score", [
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"], 0, 0.5),
    ("under the terms of the GNU Lesser General Public License v2.1", ["lgpl-2.1"], 0, 0.5),
    ("GNU Affero General Public License as published by the Free Software Foundation, either version 3", ["agpl-3.0"], 0, 0.5),
    ("BSD 3-Clause License, and Mozilla Public License 2.0", ["bsd-3-clause", "mpl-2.0"], 0, 0.75),
    ("Licensed under CC BY-SA 4.0.", ["cc-by-sa"], 0, 0.5),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 1, 0.5),
    ("Released under the MIT License.", ["mit"], 1, 0.5),
    ("SPDX-License-Identifier: MIT OR CC-BY-SA-4.0", ["cc-by-sa", "mit"], 0, 1.0),
    ("a general public meeting", [], 0, 0.0),
])
def test_notices_of_other_licences_give_labels_and_score(text, labels, n_base, score):
    normal = f" {' '.join(licenses._WORD.findall(text.lower()))} "
    found = licenses.scan_text(normal, text, tuple(licenses.NOTICE_PHRASES.items()), tuple(licenses.OTHER_PHRASES.items()),
                               frozenset({"mit", "apache-2"}))
    assert (found["labels"], found["n_base"], found["score"]) == (labels, n_base, score)
    assert found["usable"] == (None if not labels else "mit" in labels)


def test_quality_counts_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "b", "é", "#", "|", " ", " ", "\n", "\t"], k=rng.randrange(200))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = np.zeros(1 << ngram_rules.BUCKET_BITS)
    for row in docs.select("doc_id", ngram_rules.quality_rules(F.col("text"), ratios).alias("q")).collect():
        text, q = texts[row["doc_id"]] or "", row["q"]
        found, lines = text.split(), [x for x in text.split("\n") if x.split()]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"], q["n_symbols"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(again), text.count("#") + text.count("|"))
        assert q["kept"] == (not q["base_failed"]) == (len(found) >= 10 and 100 * len(again) <= 20 * len(found))
    assert odd_docs.select(ngram_rules.quality_rules(F.col("text"), ratios)).count() == 8


def test_ratios_count_all_trusted_texts(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    judged = ngram_rules.with_quality_rules(docs, docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert judged.where("rules.log_ratio <> 0").count() == 0  # all texts are trusted, so both distributions are equal


def test_filters_agree_with_held_out_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = rule_ensemble.with_quality_score(docs, docs, labels.where(~held_out))
    judged = ngram_rules.with_quality_rules(scored, docs, labels.where(~held_out)).join(labels, "doc_id").where(held_out)
    rows = judged.select("quality", "score", "rules.log_ratio", "rules.base_failed").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["quality"] == 1) for r in rows]) >= 0.95
    assert all(r["log_ratio"] >= ngram_rules.LEAST_RATIO for r in rows if r["quality"] == 1 and not r["base_failed"])


def test_classifier_without_two_classes_gives_a_constant(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (5, 1)], "doc_id long, quality int")
    scored = rule_ensemble.with_quality_score(odd_docs, odd_docs, labels).collect()
    assert len(scored) == 8 and all(r["score"] > 0.99 for r in scored)
    assert rule_ensemble.with_quality_score(odd_docs, odd_docs, labels.where("false")).first()["score"] == 0.5
