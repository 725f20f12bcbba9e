"""Declared schemas of the landed tables and a reader that enforces them.

Landed tables are read with an explicit schema, never inferred, so a column
that drifts in type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_PROPERTIES = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("landing", T.StringType()),
        T.StructField("market_override", T.StringType()),
    ]
)

WEB_TRAFFIC = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

WEB_PAYLOADS = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WEB_EXPORTS = T.StructType(
    [T.StructField("property_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "date",
            "sessionDefaultChannelGroup",
            "city",
            "sessionSource",
            "sessionMedium",
            "sessions",
            "totalUsers",
            "activeUsers",
            "keyEvents",
            "eventCount",
        )
    ]
)

AD_PERFORMANCE = T.StructType(
    [
        T.StructField("segments", T.StructType([T.StructField("date", T.StringType())])),
        T.StructField(
            "campaign",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("status", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "customer",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("descriptive_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("clicks", T.LongType()),
                    T.StructField("impressions", T.LongType()),
                    T.StructField("cost_micros", T.LongType()),
                    T.StructField("conversions", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

OUTCOME_REPORTS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("market", T.StringType()),
        T.StructField("new_patients_online", T.DoubleType()),
        T.StructField("total_leads", T.DoubleType()),
        T.StructField("paid_conversions", T.DoubleType()),
        T.StructField("organic_conversions", T.DoubleType()),
        T.StructField("row_seq", T.LongType()),
    ]
)

REFERRAL_COUNTS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("new_patients", T.DoubleType()),
    ]
)

DIRECT_OUTCOMES = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("new_patients", T.DoubleType()),
    ]
)

EXTRACT_RUNS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("run_at", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

_CONTACT = [T.StructField(name, T.StringType()) for name in ("click_id", "email", "phone")]

AD_LEADS = T.StructType(
    [
        T.StructField("lead_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        *_CONTACT,
    ]
)

PATIENT_INTAKES = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("intake_date", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("referral_source", T.StringType()),
        *_CONTACT,
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "web_properties": WEB_PROPERTIES,
    "web_traffic": WEB_TRAFFIC,
    "web_payloads": WEB_PAYLOADS,
    "web_exports": WEB_EXPORTS,
    "ad_performance": AD_PERFORMANCE,
    "outcome_reports": OUTCOME_REPORTS,
    "referral_counts": REFERRAL_COUNTS,
    "direct_outcomes": DIRECT_OUTCOMES,
    "extract_runs": EXTRACT_RUNS,
    "ad_leads": AD_LEADS,
    "patient_intakes": PATIENT_INTAKES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with the declared types of the columns that landed.

    Declared columns that the files lack are left out rather than read as nulls,
    so whoever needs them fails instead of counting zeros.
    """
    path = table_path(root, name)
    landed = set(spark.read.parquet(path).columns)
    declared = [f for f in SCHEMAS[name].fields if f.name in landed]
    return spark.read.schema(T.StructType(declared)).parquet(path)


#: Bytes of landed files that one task reads in :func:`read_in_small_tasks`.
BYTES_PER_TASK = 16 << 20


def read_in_small_tasks(spark: SparkSession, root: str, name: str) -> DataFrame:
    """As :func:`read_table`, for rows that are dealt to very many tasks: whoever reads them holds them all until the end.

    How much a task reads is a setting of the session, so a session of its own reads the files and the given one stays as it is.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", BYTES_PER_TASK)
    rows = read_table(reader, root, name)
    # All that follows belongs to the session of the first table.
    return spark.createDataFrame([], rows.schema).limit(0).unionByName(rows)


def landed_fields(spark: SparkSession, root: str, name: str) -> set[str]:
    """Columns that the files of table ``name`` hold, with fields of structs as ``struct.field``."""
    found = set()
    for field in spark.read.parquet(table_path(root, name)).schema:
        found.add(field.name)
        if isinstance(field.dataType, T.StructType):
            found |= {f"{field.name}.{inner}" for inner in field.dataType.names}
    return found


def with_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """``df`` with every declared column of table ``name``; those it lacks are null."""
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS[name].fields if f.name not in df.columns}
    return df.withColumns(lacking) if lacking else df


class Tables:
    """The landed tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
