"""Shared steps of the corpus operators: saved intermediate tables and running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachbook.functions.graph import components as components
from reachbook.plans.storage import ensure_checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As :func:`saved`, as a compressed table in the same folder; for rows that grow with the corpus."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(spark: SparkSession) -> int:
    """How many pieces to cut a long ordered run into: a few for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(
    rows: DataFrame, keys: list[str], piece: str, order: list[str | Column], amount: Column, out: str
) -> DataFrame:
    """``rows`` with column ``out``: the sum of ``amount`` over all earlier rows of the same ``keys``.

    Rows are ordered by ``piece``, then by ``order``. The windows over rows span
    one piece only, so a key that holds most rows is still summed by many tasks;
    pieces are then offset by the totals of the pieces before them. ``keys`` and
    ``piece`` must not be null. Pass saved or cheap rows, they are read twice.
    """
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, piece).orderBy(*order).rowsBetween(*before)
    across = Window.partitionBy(*keys).orderBy(piece).rowsBetween(*before)
    offsets = (
        rows.groupBy(*keys, piece)
        .agg(F.sum(amount).alias("_piece_total"))
        .withColumn("_offset", F.coalesce(F.sum("_piece_total").over(across), F.lit(0)))
        .drop("_piece_total")
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(offsets, [*keys, piece])
        .withColumn(out, F.col("_inside") + F.col("_offset"))
        .drop("_inside", "_offset")
    )


def paired_blocks(members: DataFrame, key: str, spread: Column, block_rows: int) -> DataFrame:
    """``members`` of each ``key`` dealt into tasks of bounded size in which every pair of them still meets.

    A key with more than ``block_rows`` members is cut into blocks by ``spread``
    (a hash of the member), and each pair of blocks becomes a group of its own; all
    other keys are one block. Adds ``left_block`` and ``right_block``; group by them and ``key``.
    """
    large = (
        members.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > block_rows)
        .select(key, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks"))
    )
    return in_paired_blocks(members.join(large, key, "left"), F.coalesce("_blocks", F.lit(1)), spread)


def in_paired_blocks(members: DataFrame, blocks: Column, spread: Column) -> DataFrame:
    """As :func:`paired_blocks`, where the number of ``blocks`` of each member's key is known."""
    return (
        members.withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(spread, F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left_block", F.least("_own", "_other"))
        .withColumn("right_block", F.greatest("_own", "_other"))
        .drop("_own", "_other", "_blocks")
    )
