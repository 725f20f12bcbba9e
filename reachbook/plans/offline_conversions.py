"""Weekly exports of won patients to the ad accounts whose clicks brought them.

    <out>/accounts/export_date=.../customer_id=.../  what an ad account is sent: click, campaign, day and value
    <out>/without_click/                             patients of a campaign whose lead has no click id
    <out>/exported/export_date=.../                  who was exported when, written last

A run exports everybody who is due and isn't listed in ``exported`` under an earlier run date, so
nobody is exported twice, and a run that was stopped is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.config import RunConfig
from reachbook.functions.expressions import strip_all
from reachbook.operators.leads import with_best_lead
from reachbook.plans.storage import folder_for, folder_values, overwrite, overwrite_partitions, shared_root
from reachbook.sources.tables import Tables

EXPORTED = (
    "patient_id long, export_date date, customer_id long, campaign_id long, click_id string, conversion_date date, value double"
)


def export_offline_conversions(
    leads: DataFrame, patients: DataFrame, out: str, cfg: RunConfig | None = None, again_from: dt.date | None = None
) -> DataFrame:
    """Export all patients due by the Monday ``cfg.as_of``; returns everybody exported so far.

    Each patient is due on the first Monday after intake. Who turns up later than that is exported on the first Monday
    that has no export yet. ``again_from`` replaces the exports of that Monday and later ones.
    """
    cfg, spark = cfg or RunConfig(), leads.sparkSession
    done = {dt.date.fromisoformat(d) for d in folder_values(spark, f"{out}/exported", "export_date")}
    kept = sorted(d for d in done if again_from is None or d < again_from)
    exported = spark.createDataFrame([], EXPORTED)
    if done:
        exported = spark.read.schema(exported.schema).parquet(f"{out}/exported")
    if kept and kept[-1] >= cfg.as_of:
        return exported

    click = strip_all("best.lead.click_id")
    won = with_best_lead(leads, patients).where("best.lead.customer_id is not null and best.lead.campaign_id is not null").select(
        "patient_id",
        F.next_day("intake_date", "Mon").alias("export_date"),
        *("best.lead.customer_id", "best.lead.campaign_id"),
        F.when(click != "", click).alias("click_id"),
        F.col("intake_date").alias("conversion_date"),
        F.lit(cfg.revenue_per_np).alias("value"),
    ).where(F.col("export_date") <= F.lit(cfg.as_of)).checkpoint()
    overwrite(won.where("click_id is null").select("patient_id", "customer_id", "campaign_id", "conversion_date"), f"{out}/without_click")

    due = won.where("click_id is not null")
    if kept:
        earlier = exported.where(F.col("export_date") <= F.lit(kept[-1])).select("patient_id")
        following = F.lit(kept[-1] + dt.timedelta(days=7))
        due = due.join(earlier, "patient_id", "left_anti").withColumn("export_date", F.greatest("export_date", following))
    due = due.checkpoint()
    sent = due.drop("patient_id")
    for day in sorted(done - set(kept)):
        place = f"export_date={day.isoformat()}"
        overwrite(due.drop("export_date").limit(0), f"{out}/exported/{place}")
        # Accounts that no longer have anything on this day must lose what they had.
        sent.where(F.col("export_date") == F.lit(day)).drop("export_date").write.mode("overwrite").partitionBy("customer_id").parquet(f"{out}/accounts/{place}")
    # There are few rows but a folder for each account and day: all cores write some, each folder in one task.
    dealt = sent.repartition(4 * spark.sparkContext.defaultParallelism, "export_date", "customer_id")
    overwrite_partitions(dealt, f"{out}/accounts", ["export_date", "customer_id"])
    overwrite_partitions(due, f"{out}/exported", ["export_date"])
    if cfg.as_of.isoformat() not in folder_values(spark, f"{out}/exported", "export_date"):  # a run without patients is done too
        overwrite(due.drop("export_date").limit(0), f"{out}/exported/export_date={cfg.as_of.isoformat()}")
    return spark.read.schema(exported.schema).parquet(f"{out}/exported")


def export_offline_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    """All exports up to the default run date, written under the session's shared folder."""
    t = Tables(spark, root)
    return export_offline_conversions(t.ad_leads, t.patient_intakes, f"{shared_root(spark)}/offline_conversions/{folder_for(root)}")
