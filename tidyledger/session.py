"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC calendar dates, adaptive execution
# (partition coalescing and skew-join splitting), ANSI arithmetic.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tidyledger",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a local master with no setting, a private folder is created and
    registered, as tests do; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyledger-ckpt-"))
    return sc.getCheckpointDir()


def lasting_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A path that every session with the same settings finds again, separate for each ``base_dir``.

    It lies under ``spark.tidyledger.home``, else under ``spark.checkpoint.dir``,
    else beside the context's checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    home = spark.conf.get("spark.tidyledger.home", None) or conf.get("spark.checkpoint.dir", None)
    home = home or checkpoint_root(spark).rstrip("/").rpartition("/")[0]
    own = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([home.rstrip("/"), "tidyledger-tables", own, *parts])


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder (``<checkpoint root>/tidyledger/...``)."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "tidyledger", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the working folder, for one run's outputs."""
    return work_path(spark, *parts, f"run-{os.getpid()}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Uses a reliable checkpoint (never a local one), so a lost executor does
    not lose the result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but as a compressed table, which takes a fraction of a checkpoint's room.

    It suits many rows that are computed once; its files last longer than a checkpoint's.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
