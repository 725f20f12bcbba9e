"""Maintain each extraction source's freshness verdict from a stream of run records.

A streaming aggregation keeps, per source, the record with the greatest
``seq`` in the state store (``max_by``), so a record with a lower ``seq``
arriving late never changes it. In update mode every micro-batch emits the
sources it touched; ``foreachBatch`` appends their verdicts under
``<store>/verdicts/batch=<id>`` (overwriting that folder, so a replayed batch
writes the same rows). The current verdict of a source is its row from the
greatest batch, which :func:`read_verdicts` returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachbook.operators.quality import freshness_verdict
from reachbook.sources.tables import EXTRACT_RUNS

VERDICT_COLUMNS = ("source", "seq", "status", "run_at", "age_hours", "passed", "reason")


def start_freshness_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint: str,
    as_of: dt.datetime,
    limit_hours: float = 36.0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    store = store.rstrip("/")
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    runs = spark.readStream.schema(EXTRACT_RUNS).options(**limit).parquet(source_dir)
    latest = runs.groupBy("source").agg(F.max_by(F.struct("seq", "run_at", "status"), "seq").alias("r"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        verdicts = freshness_verdict(batch.select("source", "r.seq", "r.run_at", "r.status"), as_of, limit_hours)
        verdicts.write.mode("overwrite").parquet(f"{store}/verdicts/batch={batch_id}")

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The current verdict per source: its row from the latest batch that touched it."""
    log = spark.read.parquet(f"{store.rstrip('/')}/verdicts")
    latest = log.groupBy("source").agg(F.max_by(F.struct(*VERDICT_COLUMNS[1:]), "batch").alias("v"))
    return latest.select("source", *[F.col(f"v.{c}").alias(c) for c in VERDICT_COLUMNS[1:]])
