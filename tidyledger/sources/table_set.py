"""Tables that change together: every change is written to its own folder and takes effect by one commit.

A table consists of *parts*, folders that are never altered.  The log says which
parts count.  A commit appends one file to it that can add and remove parts of
several tables, so readers see all of a commit or none of it, and what a
stopped run wrote without committing is ignored.  One writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class Part(NamedTuple):
    table: str
    label: str
    folder: str


class TableSet:
    """The tables kept under ``path``."""

    _LOG = "commit long, table string, label string, folder string, counts boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def parts(self, table: str) -> list[Part]:
        """The parts that make up ``table`` now, the oldest first."""
        try:
            log = self.spark.read.schema(self._LOG).parquet(f"{self.path}/log")
        except AnalysisException:  # nothing was committed yet
            return []
        last = log.where(F.col("table") == table).groupBy("table", "label", "folder").agg(
            F.min("commit").alias("since"), F.max_by("counts", "commit").alias("counts"))
        return [Part(r.table, r.label, r.folder) for r in last.where("counts").orderBy("since", "label", "folder").collect()]

    def read_parts(self, parts: Iterable[Part]) -> DataFrame | None:
        """Rows of some parts of one table; None without parts."""
        folders = [f"{self.path}/{part.folder}" for part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, table: str) -> DataFrame | None:
        """The table as last committed; None before any commit."""
        return self.read_parts(self.parts(table))

    @staticmethod
    def stage_folder(table: str) -> str:
        return f"{table}/{uuid.uuid4().hex}"

    def stage(self, table: str, rows: DataFrame, label: str = "") -> Part:
        """Write ``rows`` as a part that counts once it is committed."""
        part = Part(table, label, self.stage_folder(table))
        rows.write.option("compression", "zstd").parquet(f"{self.path}/{part.folder}")
        return part

    def stage_by(self, table: str, rows: DataFrame, column: str) -> list[Part]:
        """Write ``rows`` as one part for each value of ``column`` that occurs, labelled with the value as text.

        Rows that are sorted by ``column`` within their partitions are not sorted again.
        """
        folder = self.stage_folder(table)
        rows.withColumn("_label", F.col(column)).write.partitionBy("_label").option("compression", "zstd").parquet(f"{self.path}/{folder}")
        labels = self.spark.read.parquet(f"{self.path}/{folder}").select(F.col("_label").cast("string")).distinct().collect()
        return [Part(table, label, f"{folder}/_label={label}") for (label,) in labels]

    def commit(self, added: Iterable[Part], removed: Iterable[Part] = ()) -> None:
        """Let the ``added`` parts count from now on, and the ``removed`` ones no longer.  Their files stay."""
        now = time.time_ns()
        rows = [(now, *part, counts) for parts, counts in ((removed, False), (added, True)) for part in parts]
        if rows:
            self.spark.createDataFrame(rows, self._LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
