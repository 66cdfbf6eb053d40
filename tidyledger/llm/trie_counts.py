"""Token counts under a unigram vocabulary, by dynamic programming shared over a trie of pre-tokens."""

from __future__ import annotations

import math
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.byte_bpe import SPLIT_PATTERN, KnownPieces, parse_ranks, split_pieces


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities for ranked tokens by Zipf's law: the token of rank r is drawn in proportion to 1 / (r + 1)."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class PieceCounts(KnownPieces):
    """Number of tokens in the likeliest segmentation of each pre-token."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        self.scores, self.longest = scores, max(map(len, scores))

    def learn(self, pieces: set[str]) -> dict[str, int]:
        """Counts for new pre-tokens, in one walk over their trie.

        Sorted pre-tokens are the trie's leaves and inner ends in depth-first
        order, so the current path is all that is held: a node has the best
        forward score of its prefix and the fewest tokens that reach it.  Nodes
        that a pre-token shares with the one before it aren't computed again,
        and the node where it ends gives its count.
        """
        found, path, before = {}, [(0.0, 0)], b""
        for data, piece in sorted((piece.encode("utf-8"), piece) for piece in pieces):
            shared = 0
            for a, b in zip(data, before):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                best, fewest = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(data[start:end])
                    if score is not None:
                        so_far, count = path[start]
                        if so_far + score > best:
                            best, fewest = so_far + score, count + 1
                        elif so_far + score == best:
                            fewest = min(fewest, count + 1)
                path.append((best, fewest))
            found[piece], before = path[-1][1], data
        return found


@lru_cache(maxsize=1)
def _worker_counts(rank_lines: bytes) -> PieceCounts:
    """The counts of a worker process; they serve all its queries."""
    return PieceCounts(rank_scores(parse_ranks(rank_lines)))


def count_tokens(
    documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of the whole text, one row per row of ``documents``.

    ``ranks_path`` names a file of ranked byte tokens that has every single
    byte; their unigram scores follow from the ranks (:func:`rank_scores`).
    Null and empty texts count 0.  Distinct pre-tokens of a task's texts are
    counted once and remembered up to a bound.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        known = _worker_counts(shared.value)
        return pa.array([sum(counts) for some in split_pieces(column, pattern) for counts in known.of_texts(some)], pa.int64())

    return documents.select(F.col(doc_id).alias("doc_id"), count(F.col(text)).alias("n_tokens"))
