"""Where jobs write, and how they replace what an earlier run wrote.

Outputs live under a shared folder that every executor can reach. By default
that is the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage; a local session without one gets a fresh
temporary folder, as in tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, set up for local sessions that lack one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="reachbook-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` write under the shared folder; returns that folder."""
    folder = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    The write commits atomically per job, so a rerun after a lost executor or
    a stopped job leaves either the old or the new partition, never a mix.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def replace_dated(df: DataFrame, path: str, run_date: dt.date, fmt: str = "parquet") -> None:
    """Replace what ``path`` holds for ``run_date`` by ``df``, also when ``df`` has no rows."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/run_date={run_date.isoformat()}")


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def folder_values(spark: SparkSession, path: str, key: str) -> set[str]:
    """Values of the ``key=value`` folders under ``path``; none when it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(place):
        return set()
    names = [s.getPath().getName() for s in fs.listStatus(place) if s.isDirectory()]
    return {n.split("=", 1)[1] for n in names if n.startswith(f"{key}=")}


def folder_for(root: str) -> str:
    """A short, stable folder name for the input tables at ``root``.

    Outputs that resume or accumulate are kept apart per input, so a run over
    one set of tables never picks up results computed from another.
    """
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
