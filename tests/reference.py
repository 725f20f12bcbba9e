"""Helpers to compare a Spark job with its DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = (
    "web_properties",
    "web_traffic",
    "web_payloads",
    "web_exports",
    "ad_performance",
    "outcome_reports",
    "referral_counts",
    "direct_outcomes",
    "extract_runs",
    "ad_leads",
    "patient_intakes",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def differences(spark_df, sql: str, root: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Rows that differ between the Spark result and the reference query, as messages."""
    cols, ref_rows = duckdb_rows(sql, root)
    spark_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return [f"columns differ: spark {spark_cols} reference {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} reference {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"spark {g} != reference {w}")
            if len(problems) >= limit:
                break
    return problems
