"""Snapshot store: staged sources and the attributed fact per run date and stage.

Layout: ``<store>/<stage>/<table>/run_date=YYYY-MM-DD/``. Stage ``raw`` holds
the staged sources of a run and stage ``transformed`` its attributed fact. Web and ad
rows aren't copied: their snapshot lists the batches of the staged table (see
``pull_store``), which never change and are shared by all run dates.
Writing replaces only the partitions of the run date being written, so a
rerun on the same day replaces that day and leaves every other day alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachbook.operators.allocate import ATTRIBUTED_COLUMNS, attributed_schema
from reachbook.plans.pull_store import staged_ads, staged_web
from reachbook.plans.storage import replace_dated

RAW = "raw"
TRANSFORMED = "transformed"
FACT_TABLE = "attributed"


def snapshot_path(store: str, stage: str, table: str) -> str:
    return f"{store.rstrip('/')}/{stage}/{table}"


def write_stage_snapshot(
    store: str,
    run_date: dt.date,
    raw: dict[str, DataFrame] | None = None,
    transformed: DataFrame | None = None,
) -> None:
    """Save the staged sources (``raw``) and the attributed fact (``transformed``) of a run."""
    for table, df in (raw or {}).items():
        replace_dated(df, snapshot_path(store, RAW, table), run_date)
    if transformed is not None:
        replace_dated(transformed, snapshot_path(store, TRANSFORMED, FACT_TABLE), run_date)


def load_raw_snapshot(spark: SparkSession, store: str, table: str, run_date: dt.date) -> DataFrame:
    """The staged web or ad table (``table``) as the run of ``run_date`` saw it."""
    listed = spark.read.parquet(f"{snapshot_path(store, RAW, table)}/run_date={run_date.isoformat()}")
    paths = [r["path"] for r in listed.collect()]
    pulls = spark.read.parquet(*paths)
    return staged_web(pulls, len(paths)) if table == "web_traffic" else staged_ads(pulls)


def read_transformed(spark: SparkSession, store: str) -> DataFrame | None:
    path = snapshot_path(store, TRANSFORMED, FACT_TABLE)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(path)


def _empty_fact(spark: SparkSession) -> DataFrame:
    fields = [T.StructField("run_date", T.DateType()), *attributed_schema().fields]
    return spark.createDataFrame([], T.StructType(fields))


def load_snapshot(spark: SparkSession, store: str, run_date: dt.date) -> DataFrame:
    """The transformed snapshot of one run date (partition pruned)."""
    fact = read_transformed(spark, store)
    if fact is None:
        return _empty_fact(spark)
    return fact.filter(F.col("run_date") == F.lit(run_date)).select("run_date", *ATTRIBUTED_COLUMNS)


def load_previous_snapshot(spark: SparkSession, store: str, as_of: dt.date) -> DataFrame:
    """The transformed snapshot with the greatest run date strictly before ``as_of``.

    The latest earlier run date is found from the partition column alone and
    used as a partition filter, so only that run's files are read.
    """
    fact = read_transformed(spark, store)
    if fact is None:
        return _empty_fact(spark)
    earlier = fact.filter(F.col("run_date") < F.lit(as_of))
    latest = earlier.select(F.max("run_date")).scalar()
    return earlier.filter(F.col("run_date") == latest).select("run_date", *ATTRIBUTED_COLUMNS)


def snapshot_drift(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Cell-by-cell comparison of two attributed facts at the grain (full outer)."""
    keys = ["period", "market", "channel"]
    cur = current.select(
        *keys, F.col("online_nps_attributed").alias("nps_current"), F.col("all_in_cost").alias("cost_current")
    )
    prev = previous.select(
        *keys, F.col("online_nps_attributed").alias("nps_previous"), F.col("all_in_cost").alias("cost_previous")
    )
    both = prev.join(cur, keys, "full")
    return both.select(
        *keys,
        "nps_previous",
        "nps_current",
        (F.col("nps_current") - F.col("nps_previous")).alias("nps_delta"),
        "cost_previous",
        "cost_current",
        (F.col("cost_current") - F.col("cost_previous")).alias("cost_delta"),
    )
