"""Keep the staged web table current while pulls arrive as a stream.

Each micro-batch is handled in ``foreachBatch``:

1. the batch's raw rows are landed under ``<store>/landed/week=<monday>/batch=<id>``
   (replacing only those folders, so a replayed batch lands the same files);
2. the weeks the batch touches are re-staged from every landed row of those
   weeks, reading only those week folders (pulls land weekly, so a pull
   touches whole weeks);
3. the re-staged weeks replace their partitions of ``<store>/staged`` and
   every other week is left as it is. Rows with unusable dates land under
   ``week=invalid``, which is the quarantine; :func:`read_quarantine` reads
   it with exact repeats once.

Staging picks the latest pull per property and date from everything landed,
so a late batch carrying an older pull changes nothing and a newer pull
replaces the older one, whatever the arrival order or batch sizes. The
stream's checkpoint plus idempotent batch writes give exactly-once results
across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reachbook.functions.expressions import strict_date
from reachbook.plans.pull_store import split_web_pulls
from reachbook.plans.storage import overwrite_partitions
from reachbook.sources.tables import WEB_TRAFFIC

INVALID = "invalid"
LANDED_SCHEMA = T.StructType(
    WEB_TRAFFIC.fields + [T.StructField("batch", T.LongType()), T.StructField("week", T.StringType())]
)


def _week(c="date"):
    """Monday of the row's date as text, or ``invalid`` for rows without a usable date."""
    return F.coalesce(F.date_format(F.trunc(strict_date(c), "week"), "yyyy-MM-dd"), F.lit(INVALID))


def apply_web_pulls(batch: DataFrame, batch_id: int, store: str) -> None:
    """Land one micro-batch and re-stage the weeks it touches."""
    spark = batch.sparkSession
    store = store.rstrip("/")
    landed_path = f"{store}/landed"
    keyed = (
        batch.select(*[F.col(f.name) for f in WEB_TRAFFIC.fields])
        .withColumns({"week": _week(), "batch": F.lit(batch_id).cast("long")})
        .persist()
    )
    try:
        overwrite_partitions(keyed, landed_path, ["week", "batch"])
        # The weeks of one batch are bounded by the calendar, so they are listed on the driver
        # and only those week folders are read back.
        weeks = sorted(r.week for r in keyed.select("week").distinct().collect())
    finally:
        keyed.unpersist()
    valid_weeks = [w for w in weeks if w != INVALID]
    if not valid_weeks:
        return
    affected = (
        spark.read.schema(LANDED_SCHEMA)
        .option("basePath", landed_path)
        .parquet(*[f"{landed_path}/week={w}" for w in valid_weeks])
        .drop("week", "batch")
    )
    # Tasks hold stretches of dates, so each writes files for few weeks.
    pulls = split_web_pulls(affected, affected.count(), in_order=True).rows
    staged = pulls.where("latest").drop("latest", "pull_day").withColumn("week", F.date_format(F.trunc("date", "week"), "yyyy-MM-dd"))
    overwrite_partitions(staged, f"{store}/staged", ["week"])


def start_web_pull_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed pull files from ``source_dir`` into the staged table under ``store``."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    stream = spark.readStream.schema(WEB_TRAFFIC).options(**limit).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_web_pulls(df, bid, store)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows without a usable date, exact repeats once."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{store.rstrip('/')}/landed")
    bad = landed.filter(F.col("week") == F.lit(INVALID)).drop("week", "batch")
    return bad.dropDuplicates()


def read_staged(spark: SparkSession, store: str) -> DataFrame:
    """The staged web table kept by the stream, with the columns of batch staging."""
    staged = spark.read.parquet(f"{store.rstrip('/')}/staged")
    return staged.select(*[f.name for f in WEB_TRAFFIC.fields])
