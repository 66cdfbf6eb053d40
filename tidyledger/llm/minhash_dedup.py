"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

1. Document frequencies of hashed shingles give each shingle an IDF weight.
2. Improved consistent weighted sampling draws a fixed number of shingles per
   text: two texts draw the same one with a probability equal to their weighted
   Jaccard similarity.  As many plain draws do so for the similarity without
   weights.  Bands of draws send similar texts to common buckets.
3. Texts of a bucket whose draws agree often enough are candidates; connected
   candidates form a loose group.
4. Inside a loose group both Jaccard similarities are computed from the whole
   texts.  Pairs at the threshold or above by either are connected to classes.

Exact copies count as one text until the end.  No step lists all pairs of a
group: tasks join texts into sets and return one link per text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.byte_words import Texts, mix, shingles, split_texts
from tidyledger.llm.components import group_bounds, in_blocks, local_roots, through_least, whole_groups
from tidyledger.operators.linking import connected_components
from tidyledger.session import materialize

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: 16 bands of 4 draws miss a pair of similarity 0.8 with a probability of 0.0002.  Weighted and plain draws have as many each.
BANDS, BAND_DRAWS = 16, 4
DRAWS = BANDS * BAND_DRAWS
#: Share of equal draws that makes a candidate; at similarity 0.8 it lies five standard deviations low.
CANDIDATE_SHARE = 0.55
#: Buckets of the document frequencies, and the share of documents up to which a shingle counts as rare.
FREQUENCY_BITS, RARE_SHARE = 18, 0.01
#: Most texts of a bucket, and most characters of a loose group, that meet in one block of a task.
BLOCK_TEXTS, BLOCK_CHARS = 8192, 8_000_000

# Weights are rounded to quarter powers of two, from 2 ** -4 to 2 ** 20.
_LOWEST, _HIGHEST = -16, 80
_ENTRY_BITS = 16


def _weighted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their texts in order, and how often they occur there."""
    hashed, owner = shingles(texts, SHINGLE_WORDS)
    keys = hashed ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    times = np.zeros(len(keys), np.int64)
    times[order[starts]] = np.diff(np.append(starts, len(keys)))
    at = np.flatnonzero(times)
    return hashed[at], owner[at], times[at]


def _frequency_bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _least_shingles(hashed: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a shingle, and the smallest shingle hash of each."""
    if not len(hashed):
        return owner, np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return owner[starts], np.minimum.reduceat(hashed, starts).view(np.int64)


def inverse_frequencies(documents: DataFrame, text: str, text_key: str) -> np.ndarray:
    """IDF by shingle bucket, scaled to 1 for rare shingles and at least 1/16.

    Texts with an equal smallest shingle hash are likely copies, and the one of
    the smallest ``text_key`` counts for all of them: passages that different
    texts share lose weight, while a text that was copied often loses little.
    What hashing adds to a bucket stays under the share of documents up to which
    a shingle is rare, at any input size.

    A first pass over the texts finds the buckets that can be common, as it
    counts all copies and repeats.  Only those are then counted text by text, so
    little more than one number per text is shuffled.
    """
    size = 1 << FREQUENCY_BITS

    def occurrences(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for texts in split_texts(batch.column(0)):
                hashed, owner = shingles(texts, SHINGLE_WORDS)
                counts += np.bincount(_frequency_bucket(hashed), minlength=size)
                least = np.unique(_least_shingles(hashed, owner)[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ones(len(least), bool)), pa.array(least), pa.array(np.ones(len(least), np.int64))], ["is_text", "value", "n"])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(used), bool)), pa.array(used), pa.array(counts[used])], ["is_text", "value", "n"])

    found = documents.select(text).mapInArrow(occurrences, "is_text boolean, value long, n long")
    found = materialize(found.groupBy("is_text", "value").agg(F.sum("n").alias("n")))
    total = found.where("is_text").count()
    possible = np.zeros(size, bool)
    possible[[r["value"] for r in found.where(~F.col("is_text") & (F.col("n") > RARE_SHARE * total)).select("value").collect()]] = True
    out = np.ones(size)
    if not possible.any():
        return out

    def held(batches):
        for batch in batches:
            first = 0
            for texts in split_texts(batch.column(0)):
                hashed, owner = shingles(texts, SHINGLE_WORDS)
                own, least = _least_shingles(hashed, owner)
                bucket = _frequency_bucket(hashed)
                common = possible[bucket]
                # a text counts once per bucket
                once = np.unique((owner[common] << FREQUENCY_BITS) | bucket[common])
                bounds = np.append(np.searchsorted(once >> FREQUENCY_BITS, own), len(once)).astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(bounds), pa.array((once & (size - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least), batch.column(1).take(pa.array(own + first)), buckets], ["least", "text_key", "buckets"])
                first += texts.n

    texts = documents.select(text, text_key).mapInArrow(held, "least long, text_key long, buckets array<int>")
    chosen = texts.groupBy("least").agg(F.min(F.struct("text_key", "buckets")).alias("one"))
    counts = chosen.select(F.explode("one.buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    for bucket, n in counts.where(F.col("n") > RARE_SHARE * total).collect():
        out[bucket] = max(1 / 16, np.log(total / n) / -np.log(RARE_SHARE))
    return out


@lru_cache(maxsize=1)
def _sampling_table() -> np.ndarray:
    """For each rounded weight and random entry, the sampling value as a sortable integer.

    An entry holds the draws r, c ~ Gamma(2, 1) and b ~ U(0, 1).  A shingle of
    weight w gets t = floor(ln w / r + b) and the value ln c - r (t - b + 1); the
    text's sample is the shingle of the smallest value.
    """
    random = np.random.default_rng(5)
    r, c = random.gamma(2.0, size=(2, 1 << _ENTRY_BITS))
    b = random.random(1 << _ENTRY_BITS)
    out = np.empty((_HIGHEST - _LOWEST + 1, 1 << _ENTRY_BITS), np.uint32)
    for row, quarters in zip(out, range(_LOWEST, _HIGHEST + 1)):
        value = np.log(c) - r * (np.floor(quarters * np.log(2) / 4 / r + b) - b + 1)
        bits = value.astype(np.float32).view(np.uint32)
        row[:] = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
    return out.ravel()


def _weight_classes(hashed: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weight = times * idf[_frequency_bucket(hashed)]
    return np.clip(np.rint(4 * np.log2(weight)).astype(np.int64), _LOWEST, _HIGHEST)


def _samples(texts: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a shingle, and for each of them all draws: the weighted ones, then the plain ones."""
    hashed, owner, times = _weighted_shingles(texts)
    if not len(hashed):
        return owner, np.empty((0, 2 * DRAWS), np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    table, row = _sampling_table(), (_weight_classes(hashed, times, idf) - _LOWEST) << _ENTRY_BITS
    factors = np.random.default_rng(11).integers(1, 2**63, DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), 2 * DRAWS), np.uint64)
    for k, factor in enumerate(factors):
        drawn = hashed * factor
        entry = (drawn >> np.uint64(64 - _ENTRY_BITS)).astype(np.int64)
        entry += row
        value = table[entry].astype(np.uint64) << np.uint64(32)
        out[:, k] = np.minimum.reduceat(value | (drawn & np.uint64(0xFFFFFFFF)), starts)
        out[:, DRAWS + k] = np.minimum.reduceat(drawn, starts)
    return owner[starts], out


def _sketch(text: Column, idf: np.ndarray) -> Column:
    """Band hashes, and one byte of each draw, the weighted half before the plain one; null for a text without words."""

    @F.arrow_udf("struct<bands:array<bigint>,draws:binary>")
    def sketch(column: pa.Array) -> pa.Array:
        out = []
        for texts in split_texts(column):
            own, draws = _samples(texts, idf)
            bands = np.zeros((len(own), 2 * BANDS), np.uint64)
            for k in range(BAND_DRAWS):
                bands = mix(bands + draws[:, k::BAND_DRAWS])
            bands = mix(bands + np.arange(2 * BANDS, dtype=np.uint64)).view(np.int64)
            bytes_ = (mix(draws) & np.uint64(255)).astype(np.uint8)
            rows = [None] * texts.n
            for i, b, d in zip(own.tolist(), bands, bytes_):
                rows[i] = {"bands": b, "draws": d.tobytes()}
            out += rows
        return pa.array(out, pa.struct([("bands", pa.list_(pa.int64())), ("draws", pa.binary())]))

    return sketch(text)


def _link_table(nodes: np.ndarray, parent: np.ndarray) -> pa.RecordBatch:
    """A link from each node to the smallest one of its set, so that sets which overlap mostly repeat their links."""
    least = nodes.copy()
    np.minimum.at(least, parent, nodes)
    least = least[parent]
    linked = np.flatnonzero(nodes != least)
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(least[linked])], ["a", "b"])


def _candidate_links(batches):
    """Join the texts of each bucket whose draws agree often enough; one link per text at most."""
    for table in whole_groups(batches, ["band", "pair"]):
        bounds = group_bounds(table, ["band", "pair"])
        place = np.arange(table.num_rows) - np.repeat(bounds[:-1], np.diff(bounds))
        draws = np.frombuffer(b"".join(table.column("draws").to_pylist()), np.uint8).reshape(-1, DRAWS)
        parent = np.arange(table.num_rows)
        behind, lag = np.flatnonzero(place >= 1), 1
        while len(behind):
            apart = behind[parent[behind] != parent[behind - lag]]
            equal = np.count_nonzero(draws[apart] == draws[apart - lag], axis=1)
            near = apart[equal >= CANDIDATE_SHARE * DRAWS]
            parent = local_roots(parent, near, near - lag)
            lag += 1
            behind = behind[place[behind] >= lag]
        yield _link_table(table.column("text_key").to_numpy(), parent)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _deciding(code: np.ndarray, owner: np.ndarray, weight: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """Marks the rarest shingles of each text, of which similar texts have at least one in common.

    Two texts at the threshold share that part of the weight of each.  With the
    shingles of all texts in one order, the first one that they share therefore
    has at least that part of each text's weight from its place on.
    """
    order = np.lexsort((code, count[code], owner))
    ends = np.searchsorted(owner, np.arange(n), side="right")
    marked = np.zeros(len(code), bool)
    for amount in (weight[order], np.ones(len(code))):
        before = np.concatenate(([0.0], np.cumsum(amount)))
        total = np.bincount(owner, weights=amount, minlength=n)
        marked[order] |= before[ends[owner]] - before[:-1] >= SIMILARITY * total[owner] - 1e-6
    return marked


def _similar_sets(shingle: np.ndarray, owner: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Sets of texts connected by pairs at the threshold, with or without weights.

    Only texts that share a deciding shingle are compared (:func:`_deciding`),
    so texts of one template that differ enough cost little.  Texts whose
    shingles are commonest in the group come first, as the original of many
    copies joins them all at once; what is in its set then needs no turn.
    """
    parent = np.arange(n)
    if n < 2 or not len(shingle):
        return parent
    distinct, code, count = np.unique(shingle, return_inverse=True, return_counts=True)
    total, size = np.bincount(owner, weights=weight, minlength=n), np.bincount(owner, minlength=n)
    starts = np.searchsorted(owner, np.arange(n + 1))
    deciding = np.flatnonzero(_deciding(code, owner, weight, count, n))
    own_deciding = np.searchsorted(owner[deciding], np.arange(n + 1))
    by_code = deciding[np.argsort(code[deciding], kind="stable")]
    holders = np.searchsorted(code[by_code], np.arange(len(distinct) + 1))

    typical = np.bincount(owner, weights=count[code], minlength=n) / np.maximum(size, 1)
    turns = np.argsort(-typical, kind="stable")
    own, done = np.zeros(len(distinct)), np.zeros(n, bool)
    for turn, i in enumerate(turns):
        if turn and parent[i] == parent[turns[0]]:
            continue
        done[i] = True
        wanted = code[deciding[own_deciding[i] : own_deciding[i + 1]]]
        met = np.zeros(n, bool)
        met[owner[by_code[_spans(holders[wanted], holders[wanted + 1] - holders[wanted])]]] = True
        others = np.flatnonzero(met & ~done & (parent != parent[i]))
        if not len(others):
            continue
        mine = slice(starts[i], starts[i + 1])
        own[code[mine]] = weight[mine]
        places, of = _spans(starts[others], size[others]), np.repeat(np.arange(len(others)), size[others])
        theirs = own[code[places]]
        own[code[mine]] = 0
        shared = np.bincount(of, weights=np.minimum(weight[places], theirs), minlength=len(others))
        both = np.bincount(of, weights=theirs > 0, minlength=len(others))
        similar = shared >= SIMILARITY * (total[others] + total[i] - shared) - 1e-9
        similar |= both >= SIMILARITY * (size[others] + size[i] - both) - 1e-9
        near = others[similar]
        parent = local_roots(parent, near, np.full(len(near), i))
    return parent


def _verified_links(idf: np.ndarray):
    def verify(batches):
        for table in whole_groups(batches, ["component", "pair"]):
            parts, first = [], 0
            for texts in split_texts(table.column("text")):
                hashed, owner, times = _weighted_shingles(texts)
                parts.append((hashed, owner + first, 2.0 ** (_weight_classes(hashed, times, idf) / 4)))
                first += texts.n
            shingle, owner, weight = map(np.concatenate, zip(*parts))
            bounds = group_bounds(table, ["component", "pair"])
            cuts, parent = np.searchsorted(owner, bounds), np.arange(table.num_rows)
            for a, b, low, high in zip(bounds, bounds[1:], cuts, cuts[1:]):
                parent[a:b] = a + _similar_sets(shingle[low:high], owner[low:high] - a, weight[low:high], b - a)
            yield _link_table(table.column("text_key").to_numpy(), parent)

    return verify


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of each document: one row per row of ``documents``.

    Columns: ``doc_id``; ``row_key``, a hash of id and text; ``group_id``, the
    smallest id of the class; ``kept``, true for the class's document of that id.
    Classes are connected by pairs of texts with a Jaccard similarity of
    :data:`SIMILARITY` or more over five-word shingles, weighted or plain; a
    shorter text is one shingle.  Texts without words, null among them, resemble nothing and are
    kept.  A row with a null id can join a class and is kept only if no row of
    it has an id.  Other columns are ignored.
    """
    has_words = F.col(text).rlike(r"[^ \t-\r]")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            F.when(has_words, F.xxhash64(text)).alias("text_key"))
    idf = inverse_frequencies(rows, "text", "text_key")
    sketched = rows.select("doc_id", "text_key", F.length("text").alias("chars"), _sketch(F.col("text"), idf).alias("s"))
    sketched = materialize(sketched.select("doc_id", "text_key", "chars", "s.bands", "s.draws"))

    texts = sketched.where("text_key is not null").dropDuplicates(["text_key"])
    texts = materialize(texts.select("text_key", "doc_id", "chars", "bands", "draws"))
    placed = texts.select("text_key", F.posexplode("bands").alias("place", "band"))
    full = placed.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    meeting = placed.join(full, "band").join(texts.select("text_key", "draws"), "text_key")
    # a bucket holds bands of one kind, whose half of the draws is compared
    half = F.when(F.col("place") < BANDS, F.substring("draws", 1, DRAWS)).otherwise(F.substring("draws", DRAWS + 1, DRAWS))
    meeting = meeting.withColumn("draws", half)
    meeting = in_blocks(meeting, "band", F.ceil(F.col("texts") / BLOCK_TEXTS), "text_key").select("band", "pair", "text_key", "draws")
    # near copies of one text meet in many buckets, each with a smallest text of its own
    candidates = through_least(meeting.mapInArrow(_candidate_links, "a long, b long"), "a", "b")
    loose = connected_components(candidates, "a", "b")

    members = loose.withColumnRenamed("node", "text_key").join(texts.select("text_key", "doc_id", "chars"), "text_key")
    members = materialize(members)
    sizes = members.groupBy("component").agg(F.sum("chars").alias("group_chars"))
    members = members.join(sizes, "component").select(
        "component", "group_chars", F.xxhash64("doc_id", "text_key").alias("row_key"))
    whole = rows.where("text_key is not null").withColumn("row_key", F.xxhash64("doc_id", "text_key"))
    whole = whole.select("row_key", "text_key", "text").join(members, "row_key")
    whole = in_blocks(whole, "component", F.ceil(F.col("group_chars") / BLOCK_CHARS), "text_key")
    links = whole.select("component", "pair", "text_key", "text").mapInArrow(_verified_links(idf), "a long, b long")
    classes = connected_components(links, "a", "b")

    joined = sketched.select("doc_id", "text_key").join(classes, F.col("text_key") == F.col("node"), "left").select(
        "doc_id", "text_key", F.coalesce("component", "text_key").alias("class"))
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    chosen = joined.where("class is not null").groupBy("class").agg(best.alias("best"))
    alone = F.col("best").isNull()
    return joined.join(chosen, "class", "left").select(
        "doc_id",
        F.xxhash64("doc_id", "text_key").alias("row_key"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("group_id"),
        (alone | (F.col("best.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("best.text_key") == F.col("text_key")))).alias("kept"),
    )


def deduplicated_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``documents``, with their own columns, that :func:`near_duplicates` keeps; of equal rows one."""
    kept = near_duplicates(documents, doc_id, text).where("kept").select(F.col("row_key").alias("kept_key")).distinct()
    has_words = F.col(text).rlike(r"[^ \t-\r]")
    row_key = F.xxhash64(F.col(doc_id), F.when(has_words, F.xxhash64(text)))
    joined = documents.select(F.struct("*").alias("row"), row_key.alias("row_key")).join(kept, F.col("row_key") == F.col("kept_key"))
    turn = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return joined.withColumn("turn", turn).where("turn = 1").select("row.*")
