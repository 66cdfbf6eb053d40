"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string there is exactly one token that can end its
encoding: the one that forms a valid pair with the last token of the prefix
before it.  :class:`PrefixTable` stores these last tokens.  The encoding is read
off by walking back from the end, appended bytes only extend the table, and an
edit recomputes entries only until they agree with the old ones again.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose encodings one task remembers; beyond it, those not seen lately go.
REMEMBERED_PIECES = 1_000_000
#: Pairs of tokens of which a task remembers whether they fit; beyond it, it starts anew.
REMEMBERED_PAIRS = 300_000
#: Longer pieces are encoded anew in each batch of texts and not remembered.
REMEMBERED_CHARS = 64
#: Characters of the texts that are split and encoded together; a longer text is taken by itself.
CHARS_AT_ONCE = 500_000


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of ``base64-token rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_ranks(path: str) -> dict[bytes, int]:
    return parse_ranks(Path(path).read_bytes())


class Vocabulary:
    """Ranked tokens, and which two may stand next to each other in an encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[int, bool] = {}  # by left << 32 | right

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte or a token no merge makes."""
        if token not in self._halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, 1 << 62), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 62:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def made(self, token: int) -> bool:
        """Whether merging the bytes of ``token`` by rank gives ``token``."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether an encoding may hold ``left`` followed by ``right``.

        The merges that made the two tokens are undone, the latest first.  They
        don't fit if at any point the parts at the border would have merged with
        each other sooner than the merge undone last.  Of equal merges the left
        one comes first.
        """
        pair = left << 32 | right
        if pair not in self._pairs:
            if len(self._pairs) >= REMEMBERED_PAIRS:
                self._pairs.clear()
            self._pairs[pair] = self.made(left) and self.made(right) and self._border_holds(left, right)
        return self._pairs[pair]

    def _border_holds(self, left: int, right: int) -> bool:
        undone = 1 << 62
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 62) < undone:
                return False
            of_left, of_right = self.halves(left), self.halves(right)
            if of_left and (left > right or not of_right):
                undone, left = left, of_left[1]
            elif of_right:
                undone, right = right + 1, of_right[0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _last_token(self, end: int) -> int:
        vocabulary, data, last = self.vocabulary, self.data, self.last
        rank, known = vocabulary.ranks.get, vocabulary._pairs.get
        # Last tokens are mostly short.
        for start in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
            token = rank(data[start:end])
            if token is None:
                continue
            if not start:
                if vocabulary.made(token):
                    return token
                continue
            fits = known(last[start - 1] << 32 | token)
            if vocabulary.fits(last[start - 1], token) if fits is None else fits:
                return token
        raise ValueError("the vocabulary lacks a token for a single byte")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        self.data += more
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def change_to(self, data: bytes) -> None:
        """Hold ``data`` instead, keeping the entries of the prefix that both share."""
        shared = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            shared += 1
        del self.last[shared:]
        self.data = data[:shared]
        self.append(data[shared:])

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in the place of ``data[start:stop]``; the number of entries computed anew.

        An entry depends on as many bytes and entries before it as the longest
        token has bytes.  Once that many entries in a row past the edit are as
        before, so are all the rest.
        """
        tail = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = self.last[:start], 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            old = end - 1 - start - len(new)
            same = same + 1 if old >= 0 and tail[old] == self.last[-1] else 0
            if same >= self.vocabulary.longest:
                self.last += tail[old + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding, read from the end."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def split_pieces(column: pa.Array, pattern: str) -> Iterator[list[list[str]]]:
    """The pieces of each text, null as empty, some whole texts at a time."""
    pieces, found, chars = regex.compile(pattern), [], 0
    for text in column:
        text = text.as_py() or ""
        found.append(pieces.findall(text))
        chars += len(text)
        if chars >= CHARS_AT_ONCE:
            yield found
            found, chars = [], 0
    if found:
        yield found


class KnownPieces(dict):
    """What is known of each piece of text.

    When ``most / 2`` pieces are held, they become the ``older`` ones and
    replace those of before.  An older piece that is seen again is held anew.
    """

    most = REMEMBERED_PIECES
    older: dict = {}

    def learn(self, pieces: set[str]) -> dict:
        raise NotImplementedError

    def of_texts(self, texts: list[list[str]]) -> Iterator[Iterator]:
        """The values of each text's pieces in order."""
        pieces = set().union(*texts)
        new = pieces - self.keys()
        if len(self) + len(new) > self.most // 2:
            self.older = self.copy()
            self.clear()
            new = pieces
        again = new & self.older.keys()
        self.update({piece: self.older[piece] for piece in again})
        self.update(self.learn(new - again))
        for text in texts:
            yield map(self.__getitem__, text)
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del self[piece]


class PieceEncoder(KnownPieces):
    """Encodings by piece, as little-endian 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode pieces in sorted order, so that one prefix table serves all that share a prefix."""
        found, table, ranks = {}, PrefixTable(self.vocabulary), self.vocabulary.ranks
        for data, piece in sorted((piece.encode("utf-8"), piece) for piece in pieces):
            whole = ranks.get(data)  # a piece that is a token needs no merges
            if whole is None:
                table.change_to(data)
                ids = table.ids()
                found[piece] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                found[piece] = whole.to_bytes(4, "little")
        return found


@lru_cache(maxsize=1)
def _worker_encoder(rank_lines: bytes) -> PieceEncoder:
    """The encoder of a worker process; one serves all queries, so that its memory is taken once."""
    return PieceEncoder(Vocabulary(parse_ranks(rank_lines)))


def token_encoder(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PIECES, lasting: bool = True
):
    """A column function from text to its token ids, packed as little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded by itself; special tokens are ordinary
    text.  Null and empty texts have no ids.  The vocabulary (one entry per
    token) is read once and sent to every executor.  Each worker process
    remembers the encodings of ``remembered`` pieces at most.  It keeps them and
    the vocabulary for later tasks, or, if not ``lasting``, frees their memory
    at the end of each task.
    """
    shared = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _worker_encoder(shared.value)
        known.most = remembered
        try:
            for texts in batches:
                for some in split_pieces(texts, pattern):
                    yield pa.array([b"".join(ids) for ids in known.of_texts(some)], pa.binary())
        finally:
            if not lasting:
                _worker_encoder.cache_clear()

    return encode


def token_decoder(spark: SparkSession, ranks_path: str):
    """A column function from packed token ids back to the bytes of the text."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    sizes = np.array([len(token) for token in by_id])
    shared = spark.sparkContext.broadcast((np.frombuffer(b"".join(by_id), np.uint8), np.cumsum(sizes) - sizes, sizes))

    def text_bytes(packed: bytes) -> bytes:
        letters, starts, sizes = shared.value
        ids = np.frombuffer(packed, "<u4")
        size = sizes[ids]
        shift = starts[ids] - (np.cumsum(size) - size)
        return letters[np.repeat(shift, size) + np.arange(size.sum())].tobytes()

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([text_bytes(packed.as_py() or b"") for packed in column], pa.binary())

    return decode


def encode_documents(
    documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``doc_id`` and the whole text's ``token_ids`` (packed), one row per row of ``documents``."""
    encode = token_encoder(documents.sparkSession, ranks_path, pattern, lasting=False)
    return documents.select(F.col(doc_id).alias("doc_id"), encode(F.col(text)).alias("token_ids"))
