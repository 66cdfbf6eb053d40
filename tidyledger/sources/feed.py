"""Loading landed CSV files (one row per text line) into the raw eleven-column table.

Each line is parsed with native string expressions, so parsing runs inside
the scan's codegen on every executor; nothing is collected.  A line becomes
an ``ok`` row only when it splits into exactly eleven fields with balanced
quotes; everything else is quarantined with its text, and fields are never
shifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidyledger.sources.tables import RAW_COLUMNS

# A comma outside double quotes: an even number of quotes follows it.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_QUOTED = r'^"(.*)"\z'

OK, REJECTED = "ok", "rejected"


def line_text(line: Column | str) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r\\z", "")


def field_value(field: Column) -> Column:
    """An unquoted empty field is NULL; a quoted field loses its quotes and un-doubles inner quotes."""
    unquoted = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(field.rlike(_QUOTED), unquoted).otherwise(field)


def parse_feed_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per data line: status, the raw text of rejected lines, and the fields of accepted ones.

    Line 1 of each file (its header) and empty lines give no row.
    """
    columns = RAW_COLUMNS if columns is None else columns
    text = line_text("line")
    body = lines.where((F.col("line_no") != 1) & (text != ""))
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    balanced = quotes % 2 == 0
    fields = F.when(balanced, F.split(text, _UNQUOTED_COMMA, -1))
    parsed = body.select("source_file", "line_no", "line", "received_at", fields.alias("_fields"))
    ok = F.coalesce(F.size("_fields") == len(columns), F.lit(False))
    return parsed.select(
        "source_file",
        "line_no",
        F.when(ok, F.lit(OK)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
        *[F.when(ok, field_value(F.col("_fields")[i])).alias(name) for i, name in enumerate(columns)],
        "received_at",
    )


def reject_reason(line: Column | str, expected: int | None = None) -> Column:
    """Why a data line cannot load: ``unclosed quote``, ``too many fields`` or ``too few fields``; NULL if it loads."""
    expected = len(RAW_COLUMNS) if expected is None else expected
    text = line_text(line)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    # With quotes balanced, removing every quoted stretch leaves only separating commas.
    outside = F.regexp_replace(text, '"[^"]*"', "")
    fields = F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1
    return (
        F.when(quotes % 2 == 1, F.lit("unclosed quote"))
        .when(fields > expected, F.lit("too many fields"))
        .when(fields < expected, F.lit("too few fields"))
    )


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Per landed file and cause: quarantined data lines and the first such line."""
    text = line_text("line")
    body = lines.where((F.col("line_no") != 1) & (text != ""))
    tagged = body.select("source_file", "line_no", reject_reason("line").alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"), F.min("line_no").alias("first_line_no")
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows for the raw sales table: the eleven fields plus file, line and arrival time."""
    return parsed.where(F.col("status") == OK).select(*RAW_COLUMNS, "source_file", "line_no", "received_at")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows for the quarantine table: file, line, raw text and arrival time."""
    return parsed.where(F.col("status") == REJECTED).select("source_file", "line_no", "line", "received_at")


def load_accounting(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row: input lines, accepted, rejected, headers and empty lines (they must add up)."""
    text = line_text("line")
    inputs = lines.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("line_no") == 1).alias("headers"),
        F.count_if((F.col("line_no") != 1) & (text == "")).alias("empty_lines"),
    )
    outputs = parsed.agg(
        F.count_if(F.col("status") == OK).alias("accepted"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
    )
    return inputs.crossJoin(outputs)


def ingest_feed(parsed: DataFrame, raw_table: str, quarantine_table: str) -> None:
    """Append accepted rows to the raw table and rejected lines to the quarantine table.

    Rows of a file that a table has rows of already are left out there.
    """
    for rows, table in ((accepted_rows(parsed), raw_table), (rejected_rows(parsed), quarantine_table)):
        try:
            loaded = parsed.sparkSession.read.schema(rows.schema).parquet(table).select("source_file").distinct()
            rows = rows.join(loaded, "source_file", "left_anti").select(rows.columns)
        except AnalysisException:  # no such table yet
            pass
        rows.write.mode("append").parquet(table)


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed CSV files as one row per text line: source_file, line_no (from 1), line, received_at.

    Large files are read in splits by many tasks.  A line's number is its place
    in its split plus the lines of the splits before it, so it is exact; for
    that, the lines are counted in a scan of their own.  ``source_file`` is the
    file's URI and ``received_at`` its modification time.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_place"),  # consecutive within a split
    )
    splits = lines.groupBy("source_file", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_earlier", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return lines.join(splits, ["source_file", "_split"]).select(
        "source_file", (F.col("_earlier") + F.col("_place") - F.col("_first") + 1).alias("line_no"), "line", "received_at"
    )


def read_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headed CSV files of the raw feed: accepted rows and quarantined lines with a status."""
    return parse_feed_lines(read_csv_lines(spark, paths))
