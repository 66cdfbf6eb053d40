"""Quality rules: repetition and symbol counts, and a hashed n-gram log-likelihood ratio."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.byte_words import NON_SPACE, Texts, mix, split_texts, windows

#: Hash buckets of the n-gram counts.
BUCKET_BITS = 16
#: Bytes in an n-gram.
NGRAM_BYTES = 4
#: Lowest mean log ratio (nats per n-gram) of a text that is kept.  Text in a language that trusted
#: texts have less of than the corpus lies somewhat under 0, and symbol or list junk around -2.
LEAST_RATIO = -0.7
#: Fewest words, largest share of words in repeated five-word windows.
FEWEST_WORDS, MOST_REPEATED = 10, 0.2
SYMBOLS = b"#*$%&|<>"

RULES_TYPE = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,log_ratio:double,kept:boolean>"
)
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and position of every n-gram that lies in one text."""
    data = texts.data.astype(np.uint32)
    n = len(data) - NGRAM_BYTES + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code = data[:n].copy()
    for k in range(1, NGRAM_BYTES):
        code = (code << np.uint32(8)) | data[k : n + k]
    inside = np.ones(n, bool)
    for k in range(1, NGRAM_BYTES):
        borders = texts.bounds[1:-1] - k
        inside[borders[(borders >= 0) & (borders < n)]] = False
    at = np.flatnonzero(inside)
    return (code[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), at


def ngram_log_ratios(documents: DataFrame, text: Column, trusted: Column) -> np.ndarray:
    """For each bucket, the log of its probability in trusted texts over that in all texts.

    All rows of ``documents`` count for the corpus, and those where ``trusted``
    is true for the target as well.  Each task sums its n-grams by bucket
    before the shuffle; the result has one number per bucket at any input size.
    Without trusted texts all ratios are 0.
    """
    size = 1 << BUCKET_BITS

    def count(batches):
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            chosen, first = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in split_texts(batch.column(0)):
                bucket, at = _ngrams(texts)
                counts[0] += np.bincount(bucket, minlength=size)
                wanted = chosen[first : first + texts.n]
                if wanted.any():
                    counts[1] += np.bincount(bucket[wanted[texts.text_of(at)]], minlength=size)
                first += texts.n
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["bucket", "n", "trusted"])

    rows = documents.select(text.alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    summed = rows.mapInArrow(count, "bucket long, n long, trusted long").groupBy("bucket").agg(F.sum("n"), F.sum("trusted"))
    found, totals = np.array(summed.collect(), dtype=np.int64).reshape(-1, 3), np.ones((2, size))
    totals[:, found[:, 0]] += found[:, 1:].T
    if not found[:, 2].sum():
        return np.zeros(size)
    corpus, target = totals / totals.sum(axis=1, keepdims=True)
    return np.log(target / corpus)


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of hashes within texts, and for each place but the first whether it equals the one before."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return order, keys[1:] == keys[:-1]


def _counts(texts: Texts) -> dict[str, np.ndarray]:
    inside = NON_SPACE[texts.data]
    starts, ends = texts.runs(inside)
    text = texts.text_of(starts)
    n_words = np.bincount(text, minlength=texts.n)

    window, first = windows(texts.hashes(starts, ends), text, 5)
    order, same = _repeated(window, text[first])
    again = np.zeros(len(window), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + 5, -1)
    repeated = np.bincount(text, weights=np.cumsum(cover)[:-1] > 0, minlength=texts.n).astype(np.int64)

    line_starts, line_ends = texts.runs(texts.data != 0x0A)
    words_before = np.concatenate(([0], np.cumsum(inside)))
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    owner = texts.text_of(line_starts)
    order, same = _repeated(texts.hashes(line_starts, line_ends), owner)
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(owner[order[1:][same]], minlength=texts.n),
        "n_repeat_words": repeated,
    }


def quality_rules(text: Column, log_ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> Column:
    """Counts and verdict for whole texts, as a struct column; null is an empty text.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in five-word windows that occur twice or more in the text
    - ``base_failed``: under ten words, or over a fifth of them repeated
    - ``log_ratio``: mean of ``log_ratios`` over the text's n-grams, so length
      doesn't count; 0 for a text shorter than an n-gram
    - ``kept``: not ``base_failed``, and ``log_ratio`` at ``least_ratio`` or above
    """

    @F.arrow_udf(RULES_TYPE)
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for texts in split_texts(column):
            found = _counts(texts)
            bucket, at = _ngrams(texts)
            owner = texts.text_of(at)
            n = np.bincount(owner, minlength=texts.n)
            found["base_failed"] = (found["n_words"] < FEWEST_WORDS) | (
                found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
            found["log_ratio"] = np.bincount(owner, weights=log_ratios[bucket], minlength=texts.n) / np.maximum(n, 1)
            found["kept"] = ~found["base_failed"] & (found["log_ratio"] >= least_ratio)
            parts.append(found)
        columns = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}
        types = {"base_failed": pa.bool_(), "kept": pa.bool_(), "log_ratio": pa.float64()}
        names = [f.split(":")[0] for f in RULES_TYPE[7:-1].split(",")]
        arrays = [pa.array(columns.get(k, ()), types.get(k, pa.int64())) for k in names]
        return pa.StructArray.from_arrays(arrays, names)

    return judge(text)


def with_quality_rules(
    documents: DataFrame, corpus: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``documents`` with ``rules``, the struct of :func:`quality_rules`, which replaces a column of that name.

    The ratios compare all texts of ``corpus`` with its trusted ones: all those
    that ``labels`` marks with ``quality`` 1.  The texts are joined with the
    labels by a shuffle whatever their number, so cost grows in proportion.
    Repeated rows are judged alike, and a null text is an empty one.
    """
    trusted = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_trusted")).distinct()
    texts = corpus.select(F.col(doc_id).alias("_doc_id"), F.col(text).alias("text"))
    marked = texts.join(trusted.hint("merge"), F.col("_doc_id") == F.col("_trusted"), "left")
    ratios = ngram_log_ratios(marked, F.col("text"), F.col("_trusted").isNotNull())
    return documents.withColumn("rules", quality_rules(F.col(text), ratios))
