"""Whole-group processing for links found by many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def local_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent[x]`` becomes the smallest member of x's set.

    ``parent`` must hold such roots already (``np.arange(n)`` at first).
    """
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up
    return parent


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``keys`` is cut; each table holds one or more groups."""
    rest: list[pa.RecordBatch] = []
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        same = np.ones(batch.num_rows, bool)
        for c in columns:
            same &= c == c[-1]
        last = tuple(c[-1] for c in columns)
        cut = 0 if same.all() else int(np.flatnonzero(~same)[-1]) + 1
        if cut == 0 and held in (None, last):
            rest.append(batch)
        else:
            yield pa.Table.from_batches([*rest, *([batch.slice(0, cut)] if cut else [])])
            rest = [batch.slice(cut)]
        held = last
    if rest:
        yield pa.Table.from_batches(rest)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of a sorted table starts, and the row count at the end."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        c = table.column(k).to_numpy()
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def in_blocks(rows: DataFrame, key: str, blocks: Column, node: str) -> DataFrame:
    """Deal groups of rows with equal ``key`` to tasks, large ones as pairs of blocks.

    Rows of a group are split by a hash of ``node`` into the number of
    ``blocks`` that the group needs, and every two blocks meet under one value
    of ``pair``.  Rows of one block meet repeatedly, and ``within`` is true for
    them once.  The result is sorted by ``key`` and ``pair`` in its partitions.
    """
    n, own = F.col("_blocks"), F.col("block")
    others = F.filter(F.sequence(F.lit(0), n - 1), lambda other: other != own)
    meetings = F.transform(others, lambda other: F.struct(
        (F.least(other, own) * n + F.greatest(other, own)).alias("pair"), (other == (own + 1) % n).alias("within")))
    single = F.array(F.struct(F.lit(0).alias("pair"), F.lit(True).alias("within")))
    rows = rows.withColumn("_blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64(node), n).cast("int"))
    rows = rows.withColumn("_meeting", F.explode(F.when(n <= 1, single).otherwise(meetings)))
    rows = rows.withColumns({"pair": F.col("_meeting.pair"), "within": F.col("_meeting.within")})
    return rows.drop("_blocks", "_meeting").repartition(key, "pair").sortWithinPartitions(key, "pair")


def through_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Fewer links that connect the same nodes.

    A ``node`` keeps the link to its smallest ``other`` only, and its remaining
    ones are linked to that one instead.  Where many nodes have the same
    others, these links are the same too.  A node may have few links.
    """
    links = links.withColumn("_least", F.min(other).over(Window.partitionBy(node)))
    end = F.when(F.col(other) == F.col("_least"), F.col(node)).otherwise(F.col(other))
    return links.select(end.alias(node), F.col("_least").alias(other)).distinct()
