"""Mix sources to target weights by an exact cut through a random order of each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.session import materialize

#: Words are runs of anything but space and the ASCII controls from tab to carriage return.
WORD = r"[^ \t-\r]+"
#: Each source's random order is cut into 2 ** RANGE_BITS ranges of keys; keys have KEY_BITS bits.
RANGE_BITS, KEY_BITS = 10, 62
#: Most sources whose plan is sent to every executor.
MOST_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``target`` words for each source, from one row per source with its ``source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the total size.  A target stops at ``max_epochs`` times its source's size,
    and the excess is shared again by weight until none is above.  That ends
    where every open source gets one common rate per unit of weight: with
    sources ordered by the rate at which they fill up, the rate left rises
    until the first source whose limit lies above it and falls from there on.
    The windows run over one row per source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(names) - 1) % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * max_epochs).cast("double")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    rated = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "rate",
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
        / F.sum("weight").over(later),
    )
    common = F.max(F.when(limit / F.col("weight") >= F.col("rate"), F.col("rate"))).over(everyone)
    return rated.select("source", "source_size", F.least(limit, common * F.col("weight")).alias("target"))


def keyed_sizes(documents: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    """``documents`` with ``_source``, ``_size`` and ``_key``, the place in its source's random order."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 64 - KEY_BITS)
    return documents.withColumns({"_source": F.col(source), "_size": word_count(F.col(text)), "_key": key})


def mix_plan(keyed: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs``, ``cut`` and ``cut_words``.

    A document is taken ``epochs`` times, and once more if its key is under
    ``cut``.  The document at ``cut`` gives ``cut_words`` more, which fills the
    target to the word.

    Keys are hashes and fall evenly into ranges.  Range sizes are summed before
    the shuffle and give the running size at each range's start; only the range
    that holds the cut is sorted, a small part of even the largest source.
    """
    in_range = F.shiftright("_key", KEY_BITS - RANGE_BITS)
    ranges = keyed.groupBy(F.col("_source").alias("source"), in_range.alias("part")).agg(F.sum("_size").alias("size"))
    ranges = materialize(ranges)
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = source_targets(sizes, weights, max_epochs).withColumn("epochs", epochs.cast("long"))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    plan = materialize(plan.withColumn("rest", rest))

    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("through", F.sum("size").over(running)).alias("r")
    holding = ranges.join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).where(
        "through - size <= rest and rest < through"
    ).select(F.col("r.source").alias("of"), "part", (F.col("through") - F.col("size")).alias("earlier"), "rest")

    same = F.col("_source").eqNullSafe(F.col("of")) & (in_range == F.col("part"))
    near = keyed.select("_source", "_key", "_size").join(holding, same).groupBy("of", "earlier", "rest", "_key").agg(
        F.sum("_size").alias("words"), F.count(F.lit(1)).alias("rows"))
    inside = Window.partitionBy("of").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("through", F.col("earlier") + F.sum("words").over(inside)).where("through > rest")
    left = F.floor((F.col("rest") - F.col("through") + F.col("words")) / F.col("rows")).cast("long")
    cuts = near.groupBy("of").agg(F.min(F.struct("_key", left.alias("words"))).alias("first"))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("first._key", F.lit(0)).alias("cut"),
        F.coalesce("first.words", F.lit(0)).alias("cut_words"))


def _with_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    plan = materialize(plan)
    if plan.count() <= MOST_BROADCAST_SOURCES:  # else a shuffle join, which splits a source with very many rows
        plan = F.broadcast(plan)
    plan = plan.withColumnsRenamed({c: f"_plan_{c}" for c in plan.columns})
    return keyed.join(plan, F.col("_source").eqNullSafe(F.col("_plan_source")))


def mix_sources(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of each document: one row per row of ``documents``.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    the document's source) and ``taken``, which counts repeats.  See
    :func:`mix_plan`.  Keys hash the id and text, so reruns agree and rows equal
    in both are taken alike.  Null ids, texts and sources are values like
    others; an empty text has size 0.  Other columns are ignored.
    """
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    keyed = materialize(keyed_sizes(narrow, "doc_id", "text", "source", seed).select("doc_id", "_source", "_size", "_key"))
    key, cut, size = F.col("_key"), F.col("_plan_cut"), F.col("_size")
    partly = F.when(key < cut, size).when(key == cut, F.col("_plan_cut_words")).otherwise(0)
    return _with_plan(keyed, mix_plan(keyed, weights, max_epochs)).select(
        "doc_id", size.alias("size"), F.col("_plan_source_size").alias("source_size"),
        F.col("_plan_target").alias("target"), (size * F.col("_plan_epochs") + partly).alias("taken"),
    )


def mixed_documents(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
) -> DataFrame:
    """The mix itself: every row of ``documents``, with its own columns, as often as the mix takes it.

    Documents stay whole: the one at a source's cut is in if the cut lies in its
    second half.  The plan has one row per source, so the texts stay where they
    are read.
    """
    named = documents.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    keyed = keyed_sizes(named, "doc_id", "text", "source", seed).select("row", "_source", "_size", "_key")
    plan = mix_plan(materialize(keyed.select("_source", "_size", "_key")), weights, max_epochs)
    key, cut = F.col("_key"), F.col("_plan_cut")
    last = (key == cut) & (2 * F.col("_plan_cut_words") >= F.col("_size"))
    copies = F.col("_plan_epochs") + F.when((key < cut) | last, 1).otherwise(0)
    taken = _with_plan(keyed, plan).withColumn("_copies", copies).where("_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("row.*")
