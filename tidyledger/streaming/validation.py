"""Streaming validation: running counts of failing raw rows per arrival day.

The raw table is read as a file stream, every row is standardized with the
same stateless expressions as the batch cleaning, and a streaming aggregate
keeps one state row per arrival date (bounded by the calendar).  Progress and
state live in the checkpoint folder, so a stopped query resumes where it
left off, and the counts are read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.functions.text import utc_date
from tidyledger.operators.cleaning import standardize
from tidyledger.operators.reports import line_failures
from tidyledger.sources.tables import SALES_RECORDS_SCHEMA

COUNT_COLUMNS = ["missing_email", "bad_amount", "bad_date", "adjusted_quantity", "missing_id"]


def daily_failure_counts(rows: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows and failing rows per check (works on a batch or a stream)."""
    std = standardize(rows)
    tid = F.col("transaction_id")
    flags = std.select(
        utc_date("received_at").alias("arrival_date"),
        *line_failures(std),
        (tid.isNull() | (tid == "")).alias("missing_id"),
    )
    return flags.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c)).alias(c) for c in COUNT_COLUMNS]
    )


def run_stream_validation(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    tables: str = "sales_records*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every newly available raw file as a stream and return the per-day counts.

    ``tables`` names the files under ``source_dir``, or folders of part files.
    A batch takes all new files unless ``files_per_trigger`` bounds it.  The
    counts are read from the state that the stream commits together with its
    progress, so a stop at any point loses none and counts none twice.
    """
    reader = spark.readStream.schema(SALES_RECORDS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(f"{source_dir.rstrip('/')}/{tables}")
    query = (
        daily_failure_counts(stream)
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return committed_counts(spark, checkpoint_dir).orderBy("arrival_date")


def committed_counts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The per-day counts as of the stream's last committed batch."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    counts = ", ".join(f"{c}: bigint" for c in ["rows", *COUNT_COLUMNS])  # the state's own names are not unique
    return state.select("key.arrival_date", F.col("value").cast(f"struct<{counts}>").alias("counts")).select("arrival_date", "counts.*")
