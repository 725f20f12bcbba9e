"""Session settings the jobs are written for.

The jobs never change session settings themselves; these are the values to
start a session with. Adaptive execution does the run-time work the plans
rely on: it turns a join into a broadcast when the measured side is small,
splits skewed shuffle partitions, and merges small ones after the grain
aggregation. Shuffle partitions are sized from the input so that each holds
about ``target_partition_bytes`` before adaptive merging.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_conf(
    input_bytes: int | None = None,
    cores: int | None = None,
    target_partition_bytes: int = 256 << 20,
) -> dict[str, str]:
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        # Runs checkpoint their small fact; let the cleaner remove checkpoints no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if input_bytes is not None or cores is not None:
        by_size = (input_bytes or 0) // target_partition_bytes
        conf["spark.sql.shuffle.partitions"] = str(max(2 * (cores or 1), by_size, 1))
    return conf


def build_session(
    app: str = "reachbook",
    master: str | None = None,
    input_bytes: int | None = None,
    cores: int | None = None,
    **extra: str,
) -> SparkSession:
    """A session with :func:`session_conf` applied, plus any ``extra`` settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**session_conf(input_bytes, cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
