"""Kept runs of the validation suite: its verdicts and the rows that fail, both read back without validating again.

A run belongs to the state of the input files that it saw.  Its verdicts and
failing rows take effect in one commit and replace those of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.operators import cleaning, validation
from tidyledger.session import materialize_table
from tidyledger.sources.table_set import TableSet
from tidyledger.sources.tables import LINE_KEY, read_sales_records, table_path

VERDICTS, FAILURES = "verdicts", "failures"


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``; their content isn't read."""
    files = spark.read.format("binaryFile").load(path)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return files.agg(F.concat_ws(":", F.count(F.lit(1)), digest)).first()[0]


def validate(spark: SparkSession, base_dir: str, tables: TableSet) -> None:
    """Run the suite on the cleaned table of ``base_dir`` and keep its verdicts and failing rows."""
    state = files_state(spark, table_path(base_dir, "sales_records"))
    raw_values = (F.col("customer_email").alias("_raw_email"), F.col("amount").alias("_raw_amount"))
    cleaned = cleaning.build_cleaned(read_sales_records(spark, base_dir), extra=(*LINE_KEY, *raw_values))
    cleaned = materialize_table(cleaned.select(
        "transaction_id", "customer_id", "customer_email", "amount_usd", "quantity", *LINE_KEY, "_raw_email", "_raw_amount"), "validated")
    failures = validation.failing_rows(cleaned).select(
        "test_order", "test_name", "transaction_id", *LINE_KEY, "customer_id",
        F.col("_raw_email").alias("customer_email"), F.col("_raw_amount").alias("amount"))
    before = [*tables.parts(VERDICTS), *tables.parts(FAILURES)]
    run = [tables.stage(VERDICTS, validation.validation_suite(cleaned), state), tables.stage(FAILURES, failures, state)]
    tables.commit(run, removed=before)


def read_run(spark: SparkSession, base_dir: str, tables: TableSet, table: str) -> DataFrame:
    """:data:`VERDICTS` or :data:`FAILURES` of the kept run; validates first if the input changed since."""
    state = files_state(spark, table_path(base_dir, "sales_records"))
    if [part.label for part in tables.parts(table)] != [state]:
        validate(spark, base_dir, tables)
    return tables.read(table)
