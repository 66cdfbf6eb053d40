"""Daily publication of landed files: raw table, quarantine, cleaned table and report change in one commit.

A run costs what the new files cost: only they are parsed, and of the kept
cleaned table only the ids that they hold are compared.  A stopped run leaves
all tables as they were, so the next one does its work anew and no file is
added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.fx import broadcast_if_small
from tidyledger.plans.incremental import (
    CLEANED,
    KEY,
    batch_changes,
    change_figures,
    current_rows,
    keyed_rows,
    pending_files,
    survivors,
    with_cleaned,
    with_old_and_new,
)
from tidyledger.session import materialize, materialize_table
from tidyledger.sources import feed
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import LINE_KEY

RAW, QUARANTINE, REPORT = "raw", "quarantine", "deliveries"
REPORT_COLUMNS = ["source_file", "loaded_rows", "rejected_rows", "new_transactions", "changed_transactions", "revenue_change_usd"]


def _digest(raw: DataFrame) -> str:
    """Identifies the loaded lines; rows of one line are copies."""
    lines = F.sum(F.xxhash64(*LINE_KEY).cast("decimal(38,0)"))
    return ":".join(map(str, raw.agg(F.count(F.lit(1)), lines).first()))


def publish_deliveries(loaded: DataFrame, lines: DataFrame, tables: TableSet) -> DataFrame:
    """Add the files of ``lines`` that neither ``loaded`` nor ``tables`` holds, one by one in arrival order.

    ``loaded`` is the raw table as it was before any delivery kept here, and is
    only read; the kept tables start anew when it changes.  One row per file of
    ``lines`` that was ever added: its accepted and rejected lines, and what it
    changed in the cleaned table.
    """
    digest = _digest(loaded)
    parts = {name: tables.parts(name) for name in (CLEANED, RAW, QUARANTINE, REPORT)}
    fresh = not parts[CLEANED] or parts[CLEANED][0].label != digest
    stale = [part for some in parts.values() for part in some] if fresh else []
    report = None if fresh else tables.read_parts(parts[REPORT])

    landed = lines.join(loaded.select("source_file").distinct(), "source_file", "left_anti")
    files = materialize(pending_files(landed, report))
    if fresh or not files.isEmpty():
        parsed = materialize_table(feed.parse_feed_lines(lines.join(broadcast_if_small(files), "source_file")), "parsed")
        accepted = feed.accepted_rows(parsed)
        added = [tables.stage(RAW, accepted), tables.stage(QUARANTINE, feed.rejected_rows(parsed))]
        if fresh:
            parts[CLEANED] = [tables.stage(CLEANED, with_cleaned(survivors(keyed_rows(loaded))), digest)]
            added += parts[CLEANED]
        rows = accepted.join(broadcast_if_small(files), "source_file")
        current = current_rows(tables.read_parts(parts[CLEANED]), accepted)
        changes = batch_changes(keyed_rows(rows, "seq"), "seq", current)
        changed = tables.stage(CLEANED, with_old_and_new(changes), digest)
        counted = parsed.groupBy("source_file").agg(
            F.count_if(F.col("status") == feed.OK).alias("loaded_rows"), F.count_if(F.col("status") == feed.REJECTED).alias("rejected_rows"))
        figures = files.join(counted, "source_file", "left").join(change_figures(tables.read_parts([changed]), "seq"), "seq", "left")
        tables.commit([*added, changed, tables.stage(REPORT, figures.na.fill(0))], removed=stale)
        report = tables.read(REPORT)
    return report.join(lines.select("source_file").distinct(), "source_file", "left_semi").select(REPORT_COLUMNS)


def raw_table(loaded: DataFrame, tables: TableSet) -> DataFrame:
    """All raw rows: those loaded before and the accepted rows of every delivery."""
    added = tables.read(RAW)
    return loaded if added is None else loaded.unionByName(added)


def cleaned_table(tables: TableSet) -> DataFrame:
    """The cleaned table after the last delivery."""
    return with_cleaned(current_rows(tables.read(CLEANED).select(KEY, "k"))).select("v.*")
