"""Upserts into the kept cleaned table, resumable after a stop.

The survivor of a transaction id is the minimum of its rows under
:func:`tidyledger.operators.cleaning.survivor_key`.  A minimum can be
maintained batch by batch: a batch changes an id only when its best row for
that id sorts before the id's current survivor.  The table is kept as the rows
that each run left new or replaced, and its current state is the minimum per
id.  Because the minimum is idempotent, a batch applied or delivered twice
changes nothing.

All pending batches are applied in one distributed pass: candidates are reduced
to one row per (id, batch) with a map-side combine, and a window per id over
those rows (bounded by the number of batches holding the id, not by rows)
finds, for every batch in order, whether it improves on everything before it.
Of the kept table, a run shuffles only the ids that its batches hold, and it
writes only what changed.  The parts are merged into one when the later ones
outgrow a share of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.operators import cleaning
from tidyledger.operators.fx import broadcast_if_small
from tidyledger.session import materialize
from tidyledger.sources.table_set import TableSet

KEY = "transaction_id"
CLEANED, APPLIED = "cleaned_rows", "applied"
#: Later parts are merged into the first when they hold this share of its rows.
MERGE_SHARE = 0.5


def keyed_rows(raw_rows: DataFrame, *keep: str) -> DataFrame:
    """Every raw row as ``(transaction_id, k)`` and ``keep``; ``k`` is its survivor sort key."""
    return cleaning.with_survivor_key(cleaning.standardize(raw_rows), *keep)


def survivors(keyed: DataFrame, *by: str) -> DataFrame:
    """The row with the smallest ``k`` for each id (and ``by``)."""
    return cleaning.least_per_id(keyed, by=by)


def with_cleaned(rows: DataFrame, key: str = "k", out: str = "v") -> DataFrame:
    """Add the struct ``out``: the cleaned values of the record that the sort key ``key`` holds; NULL without a key.

    The values follow from the key, so shuffles need to carry only the key.
    """
    std = cleaning.standardize(cleaning.survivor_rows(rows.withColumn("_key", F.col(key)), "_key"))
    values = F.struct(*[F.col(src).alias(dst) for dst, src in cleaning.CLEANED_COLUMNS])
    return std.select(*rows.columns, F.when(F.col(key).isNotNull(), values).alias(out))


def current_rows(kept: DataFrame | None, of: DataFrame | None = None) -> DataFrame | None:
    """The kept table's current rows, as ``(transaction_id, k)``; only those whose id is in ``of``, if given."""
    if kept is not None and of is not None:
        ids = broadcast_if_small(of.select(F.col(KEY).alias("_id")).distinct())
        kept = kept.select(KEY, "k").join(ids, F.col(KEY).eqNullSafe(F.col("_id")), "left_semi")
    return None if kept is None else survivors(kept)


def batch_changes(keyed: DataFrame, batch: str, current: DataFrame | None) -> DataFrame:
    """Rows that each batch inserts or replaces when the batches are applied in order.

    ``keyed`` is the output of :func:`keyed_rows` with the column ``batch``, and
    ``current`` the table before them.  ``old_k`` is the key of the replaced
    row, and NULL for a new id; ``last`` marks the row that an id ends up with.
    """
    of_id = Window.partitionBy(KEY)
    earlier = of_id.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    ranked = survivors(keyed, batch).withColumns(
        {"old_k": F.min("k").over(earlier), "last": F.col("k") == F.min("k").over(of_id)})
    if current is not None:
        found = current.select(F.col(KEY).alias("_id"), F.col("k").alias("_current"))
        ranked = ranked.join(found, F.col(KEY).eqNullSafe(F.col("_id")), "left")
        ranked = ranked.withColumn("old_k", F.least("old_k", "_current"))
    improves = F.col("old_k").isNull() | (F.col("k") < F.col("old_k"))
    return ranked.where(improves).select(KEY, "k", "old_k", "last", batch)


def with_old_and_new(changes: DataFrame) -> DataFrame:
    """Changes with the cleaned values after (``v``) and before (``old``) each."""
    return with_cleaned(with_cleaned(changes), "old_k", "old").drop("old_k", "last")


def change_figures(changes: DataFrame, by: str) -> DataFrame:
    """What the changes of each batch did to the table's ids and revenue; missing amounts count as 0.

    ``revenue_change_usd`` covers all ids and ``restated_usd`` only those held before.
    """
    known = F.col("old").isNotNull()
    change = F.coalesce("v.amount_usd", F.lit(0)) - F.coalesce("old.amount_usd", F.lit(0))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    return changes.groupBy(by).agg(
        F.count_if(~known).alias("new_transactions"),
        F.count_if(known & ~F.col("v").eqNullSafe(F.col("old"))).alias("changed_transactions"),
        total(change).alias("revenue_change_usd"),
        total(F.when(known, change)).alias("restated_usd"),
    )


def pending_files(raw: DataFrame, applied: DataFrame | None, max_files: int | None = None) -> DataFrame:
    """Files not yet applied, numbered after the last applied one in (received_at, source_file) order.

    One row per delivered file; the numbering window runs over file names only.
    """
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    start = F.lit(0)
    if applied is not None:
        files = files.join(applied.select("source_file"), "source_file", "left_anti")
        last = applied.agg(F.max("seq").alias("_start"))
        files = files.crossJoin(F.broadcast(last))
        start = F.coalesce(F.col("_start"), F.lit(0))
    order = Window.orderBy(F.col("received_at").asc_nulls_last(), F.col("source_file"))
    numbered = files.withColumn("_n", F.row_number().over(order))
    if max_files is not None:
        numbered = numbered.where(F.col("_n") <= max_files)
    return numbered.select("source_file", (start + F.col("_n")).cast("long").alias("seq"))


def apply_files(raw: DataFrame, state_dir: str, max_files: int | None = None) -> int:
    """Apply the not-yet-applied files of ``raw`` in arrival order; returns how many were applied.

    The changes and the names of the files take effect in one commit.
    """
    tables = TableSet(raw.sparkSession, state_dir)
    files = materialize(pending_files(raw, tables.read(APPLIED), max_files))
    n = files.count()
    if n:
        rows = raw.join(broadcast_if_small(files), "source_file")  # old files are dropped before any row is parsed
        kept = tables.read(CLEANED)
        changes = batch_changes(keyed_rows(rows, "seq"), "seq", current_rows(kept, rows))
        changes = with_cleaned(changes.where("last").select(KEY, "k"))
        tables.commit([tables.stage(CLEANED, changes), tables.stage(APPLIED, files)])
        merge_if_due(tables)
    return n


def merge_parts(tables: TableSet) -> None:
    """Keep the current rows of the cleaned table as one part."""
    parts = tables.parts(CLEANED)
    if len(parts) > 1:
        tables.commit([tables.stage(CLEANED, with_cleaned(current_rows(tables.read_parts(parts))))], removed=parts)


def merge_if_due(tables: TableSet, share: float = MERGE_SHARE) -> None:
    """Merge the parts when the later ones hold over ``share`` of the first one's rows."""
    first, *later = tables.parts(CLEANED)
    if later and tables.read_parts(later).count() > share * tables.read_parts([first]).count():
        merge_parts(tables)


def upserted_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned table as maintained by :func:`apply_files` (empty before any file)."""
    tables = TableSet(spark, state_dir)
    parts = tables.parts(CLEANED)
    if not parts:
        return spark.createDataFrame([], cleaning.CLEANED_SCHEMA)
    kept = tables.read_parts(parts)
    if len(parts) > 1:  # a single part holds every id once
        kept = with_cleaned(current_rows(kept))
    return kept.select("v.*")
