"""Near-duplicate embeddings: spherical k-means cells, and blocked cosine products inside them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.components import group_bounds, in_blocks, local_roots, whole_groups
from tidyledger.operators.linking import connected_components
from tidyledger.session import materialize

SIMILARITY = 0.9
#: Vectors that the cells are fitted on, and the most cells; every vector is assigned.
SAMPLE_VECTORS, MOST_CELLS = 20_000, 2048
#: Share of the greatest possible distance to a border at which a vector also visits the next cell.
#: At 1 no pair is missed, but a vector visits nearly half of all cells.  At 0.5 it visits a fifth of those, and
#: of pairs at the least similarity itself under one in a thousand is missed.
REACH = 0.5
#: Rows of a cell in one block, and rows multiplied at once.
BLOCK_ROWS, STRIP_ROWS = 4096, 512


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    return normalized(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def normalized(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors by direction."""
    centres = vectors[:cells].copy()
    for _ in range(rounds):
        cell = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return np.unique(centres, axis=0)


def _assign(centres: np.ndarray, least: float, reach: float, sent_as: str):
    """Each vector's home cell, the other cells near enough to hold a partner, and its components as ``sent_as``."""
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 256 else None
    border = reach * math.sqrt((1 - least) / 2)

    def assign(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, STRIP_ROWS):
                part = batch.slice(first, STRIP_ROWS)
                rows = unit_rows(part.column(1))
                near = rows @ centres.T
                home = np.argmax(near, axis=1)
                apart = gaps[home] if gaps is not None else np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
                visited = near.max(axis=1, keepdims=True) - near <= border * apart
                visited[np.arange(len(rows)), home] = True
                cells = [np.flatnonzero(v) for v in visited]
                received = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(sent_as)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(home, pa.int32()), pa.array(cells, pa.list_(pa.int32())),
                     pa.array([r.tobytes() for r in received], pa.binary())], ["vec_id", "home", "cells", "vector"])

    return assign


def _links(least: float, n_cells: int, sent_as: str):
    """Links inside each block pair of a cell: per vector their number and one vector of its local set.

    At least one end of a compared pair is at home in the cell.  A pair that
    also meets in the other's home counts in the smaller of the two cells.
    """

    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        cell, n = table.column("cell")[0].as_py(), table.num_rows
        home, block = table.column("home").to_numpy(), table.column("block").to_numpy()
        within = table.column("within").to_numpy()
        rows = normalized(np.frombuffer(b"".join(table.column("vector").to_pylist()), sent_as).reshape(n, -1))
        visits = np.zeros((n, n_cells), bool)
        lists = table.column("cells").combine_chunks()
        visits[np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = True
        links, parent, at_home = np.zeros(n, np.int64), np.arange(n), np.flatnonzero(home == cell)
        for first in range(0, len(at_home), STRIP_ROWS):
            strip = at_home[first : first + STRIP_ROWS]
            a, b = np.nonzero(rows[strip] @ rows.T >= least)
            a = strip[a]
            here = (a != b) & ((block[a] != block[b]) | within[a])
            here &= (home[b] == cell) | ~visits[a, home[b]] | (home[b] > cell)
            a, b = a[here], b[here]
            links += np.bincount(a, minlength=n) + np.bincount(b[home[b] != cell], minlength=n)
            parent = local_roots(parent, a, b)
        return links, parent

    def linked(batches):
        for tables in whole_groups(batches, ["cell", "pair"]):
            bounds = group_bounds(tables, ["cell", "pair"])
            for low, high in zip(bounds, bounds[1:]):
                table = tables.slice(low, high - low)
                links, parent = compare(table)
                ids, found = table.column("vec_id").to_numpy(), np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(ids[parent[found]]), pa.array(links[found])], ["a", "b", "n"])

    return linked


def near_duplicate_vectors(
    embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = SIMILARITY,
    reach: float = REACH,
) -> DataFrame:
    """Links and classes of vectors by cosine similarity, one row per distinct ``vec_id``.

    Columns: ``vec_id``; ``n_links``, the other vectors found at ``least`` or
    above; ``component_id``, the smallest id that links reach; ``kept``, true for
    that vector itself.  Null, zero and non-finite vectors, and any whose length
    isn't the commonest, link with nothing.  A repeated id counts once, with the
    smallest of its vectors; a null id has no component and isn't kept.
    """
    rows = embeddings.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(usable).withColumn("size", F.size("vector"))
    sizes = usable.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, n = sizes[0] if sizes else (1, 0)
    usable = usable.where(F.col("size") == size).select("vec_id", "vector")

    # Single-precision components stay so on the way; all products are taken in double precision.
    single = embeddings.schema[embedding].dataType.simpleString() == "array<float>"
    sent_as = "<f4" if single else "<f8"
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    cells = min(MOST_CELLS, math.ceil(math.sqrt(n)))
    centres = spherical_kmeans(unit_rows(sample.column(0).combine_chunks()), cells) if n else np.ones((1, 1))
    placed = usable.mapInArrow(_assign(centres, least, reach, sent_as), "vec_id long, home int, cells array<int>, vector binary")
    placed = materialize(placed)
    visits = placed.withColumn("cell", F.explode("cells"))
    counts = F.broadcast(visits.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")))  # one row per cell
    dealt = in_blocks(visits.join(counts, "cell"), "cell", F.ceil(F.col("rows") / BLOCK_ROWS), "vec_id")
    dealt = dealt.select("cell", "pair", "block", "within", "vec_id", "home", "cells", "vector")
    links = materialize(dealt.mapInArrow(_links(least, len(centres), sent_as), "a long, b long, n long"))
    linked = links.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("n_links"))
    joined = rows.select("vec_id").join(linked, F.col("vec_id") == F.col("linked"), "left").join(
        connected_components(links, "a", "b"), F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def deduplicated_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Rows of ``embeddings`` whose vector stands for its class."""
    kept = near_duplicate_vectors(embeddings, vec_id, embedding).where("kept").select(F.col("vec_id").alias("_kept"))
    return embeddings.join(kept, F.col(vec_id) == F.col("_kept"), "left_semi")
