"""Pack tokenized documents into sequences of a fixed size, in one pass over each partition.

A partition keeps a bounded number of open windows.  A document's full windows
leave at once, and its rest goes to the open window that it fills best.  If none
has room for it, the fullest one is emitted: with a little padding, or topped up
with the head of the rest where more would be lost.  At the end the leftovers of
all open windows are merged.  Nothing is shuffled, and memory holds the open
windows and one document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidyledger.llm.byte_bpe import SPLIT_PATTERN, parse_ranks

WINDOW, OPEN_WINDOWS = 1024, 256
#: Tokens that a full-sized sequence may lack so that a document need not be cut.
MOST_PADDING = 16
#: The token that ends a document, and the one that stands for its mark in a text.
END_ID, MARK = 0, {"<|endoftext|>": 50256}
#: Pieces in a batch of the result.
BATCH_PIECES = 4096

#: A piece is (document id, its tokens, its place in the document, the document's tokens).
Piece = tuple[object, np.ndarray, int, int]


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    key, ids, start, total = piece
    return (key, ids[:at], start, total), (key, ids[at:], start + at, total)


def merged(pieces: Iterable[Piece], window: int, most_padding: int) -> Iterator[list[Piece]]:
    """Fill windows with the largest pieces that fit; the last rest becomes sequences whose sizes are powers of two."""
    def size(piece: Piece) -> int:
        return len(piece[1])

    left = sorted(pieces, key=size)
    total = sum(map(size, left))
    while total:
        room = full = window if total >= window else 1 << (total.bit_length() - 1)
        sequence = []
        while room:
            at = bisect_right(left, room, key=size) - 1
            if at >= 0:
                sequence.append(left.pop(at))
            elif full == window and room <= most_padding:
                break
            else:
                head, rest = _cut(left.pop(0), room)
                sequence.append(head)
                insort(left, rest, key=size)
            room -= size(sequence[-1])
        total -= full - room
        yield sequence


def pack(
    documents: Iterable[tuple[object, np.ndarray]], window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
    most_padding: int = MOST_PADDING,
) -> Iterator[list[Piece]]:
    """The sequences of a stream of (id, tokens)."""
    rooms: list[tuple[int, int]] = []  # free tokens and number of each open window, the fullest first
    held: dict[int, list[Piece]] = {}
    opened = 0
    for key, ids in documents:
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            yield [(key, ids[start : start + window], start, len(ids))]
        rest = (key, ids[whole:], whole, len(ids))
        while size := len(rest[1]):
            at = bisect_left(rooms, (size, -1))
            if at < len(rooms):
                room, number = rooms.pop(at)
                held[number].append(rest)
                if room > size:
                    insort(rooms, (room - size, number))
                else:
                    yield held.pop(number)
                break
            if len(rooms) < open_windows:
                opened += 1
                held[opened] = [rest]
                insort(rooms, (window - size, opened))
                break
            room, number = rooms.pop(0)
            if room <= most_padding:
                yield held.pop(number)
            else:
                head, rest = _cut(rest, room)
                yield [*held.pop(number), head]
    yield from merged((piece for _, number in rooms for piece in held[number]), window, most_padding)


@lru_cache(maxsize=1)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_lines), special_tokens=MARK)


def pack_documents(
    documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS, most_padding: int = MOST_PADDING,
) -> DataFrame:
    """Pack all rows of ``documents`` into training sequences; one row per piece of a document.

    A document's tokens are those of its whole text and :data:`END_ID`; a null
    text is an empty one.  Repeated rows and null ids are packed like others,
    and other columns are ignored.  Columns: ``doc_id``; ``ids``, the piece's
    tokens as little-endian unsigned 32-bit integers; ``start``, the document's
    tokens before it; ``doc_tokens``; ``sequence_id``; ``offset``, its place in
    the sequence.  Sequences have ``window`` tokens or up to ``most_padding``
    fewer, and the last few of a partition have smaller powers of two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def tokens(batches):
        encoding = _encoding(shared.value)
        for batch in batches:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode(content.as_py() or "", allowed_special="all")
                ids.append(END_ID)
                yield key, np.array(ids, "<u4")

    def rows(batches):
        first = next(batches, None)
        if first is None:
            return
        key_type, base = first.schema.field(0).type, TaskContext.get().partitionId() << 40

        def table(found):
            key, ids, start, total, sequence, offset = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(key, key_type), pa.array([i.tobytes() for i in ids], pa.binary()), *map(pa.array, (start, total, sequence, offset))],
                ["doc_id", "ids", "start", "doc_tokens", "sequence_id", "offset"])

        def stream():
            yield first
            yield from batches

        found = []
        for number, sequence in enumerate(pack(tokens(stream()), window, open_windows, most_padding)):
            offset = 0
            for piece in sequence:
                found.append((*piece, base + number, offset))
                offset += len(piece[1])
            if len(found) >= BATCH_PIECES:
                yield table(found)
                found = []
        if found:
            yield table(found)

    longs = [T.StructField(n, T.LongType()) for n in ("start", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([T.StructField("doc_id", documents.schema[doc_id].dataType), T.StructField("ids", T.BinaryType()), *longs])
    return documents.select(doc_id, text).mapInArrow(rows, schema)
