"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is ``(spark, docs, tables_folder) -> DataFrame``; all but the last
return the columns of ``documents``. ``run`` writes every stage's result as
Parquet in the session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table, saved
from reachbook.llm.packing import pack_documents
from reachbook.llm.quality_model import THRESHOLD, fit_quality, quality_score
from reachbook.llm.repeated_passages import passages_removed
from reachbook.llm.simhash import near_duplicates
from reachbook.llm.source_mix import mix_sources
from reachbook.plans.storage import ensure_checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; the model learns from the labelled ones among ``docs``."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows that repeat its id count as one."""
    first = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col("_kept_id"), "left_semi")
    return kept.dropDuplicates(["doc_id"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that an earlier place holds."""
    return passages_removed(docs).withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, to the nearest whole number of times.

    A source of which the mix takes less than half a document keeps that document once.
    """
    taken = saved(
        mix_sources(docs)[0].where("taken > 0").groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("_reads"))
    )
    most = taken.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.max(F.struct("_reads", "doc_id")).alias("_most"))
    alone = most.where("_most._reads < 0.5").select(F.col("_most.doc_id").alias("_taken_id"), F.lit(1).alias("_times")).distinct()
    times = taken.select(F.col("doc_id").alias("_taken_id"), F.floor(F.col("_reads") + 0.5).cast("int").alias("_times"))
    times = times.where("_times > 0").union(alone)
    return (
        docs.join(times, F.col("doc_id") == F.col("_taken_id"))
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents at ``root`` and return the packed pieces."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
