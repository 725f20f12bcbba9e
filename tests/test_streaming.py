"""Streaming jobs end equal to their batch versions, whatever the batches and restarts."""

import datetime as dt
import shutil
import tempfile

import pytest

from reachbook.operators import quality
from reachbook.sources import staging
from reachbook.sources.tables import EXTRACT_RUNS, WEB_TRAFFIC
from reachbook.streaming import source_freshness, web_pulls

# Pulls below are made up for the tests.
P1 = dt.datetime(2026, 6, 1, 13, 0)
P2 = dt.datetime(2026, 6, 8, 13, 0)
P3 = dt.datetime(2026, 6, 15, 13, 0)


def row(date, sessions, pulled, pid=1, city="Denver"):
    return (pid, date, "Direct", city, "s", "m", sessions, 1, 1.0, 3, pulled)


BATCHES = [
    [row("2026-05-30", 5, P1), row("2026-05-31", 4, P1), row("bad", 1, P1), row("2026-05-30", 5, P1)],
    [row("2026-05-30", 9, P3), row("2026-06-07", 2, P3, pid=2)],
    # An older pull arriving late must not replace the newer one; an exact repeat counts once.
    [row("2026-05-30", 7, P2), row("2026-05-31", 4, P1), row("bad", 1, P1)],
]


@pytest.fixture()
def work():
    folder = tempfile.mkdtemp(prefix="reachbook-stream-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def land(spark, rows, path):
    spark.createDataFrame(rows, WEB_TRAFFIC).coalesce(1).write.mode("append").parquet(path)


def test_web_pull_stream_equals_batch_staging_across_restarts(spark, work):
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/ckpt"
    land(spark, BATCHES[0], landing)
    web_pulls.start_web_pull_stream(spark, landing, store, ckpt).awaitTermination()
    for rows in BATCHES[1:]:
        land(spark, rows, landing)
    # Restart from the same checkpoint: only the new files are read.
    web_pulls.start_web_pull_stream(spark, landing, store, ckpt).awaitTermination()
    streamed = sorted(web_pulls.read_staged(spark, store).collect())
    batch = staging.stage_web_traffic(spark.createDataFrame([r for b in BATCHES for r in b], WEB_TRAFFIC))
    assert streamed == sorted(batch.rows.collect())
    assert [r.sessions for r in streamed if r.date == dt.date(2026, 5, 30)] == [9]
    assert web_pulls.read_quarantine(spark, store).count() == batch.quarantine.count() == 1


def test_freshness_stream_equals_gate(spark, work):
    as_of = dt.datetime(2026, 6, 29, 18, 0, tzinfo=dt.timezone.utc)
    # Run records below are made up for the test.
    batches = [
        [("web:1", 1, "2026-06-29T10:00:00Z", "success"), ("ads:1", 2, "2026-06-20T10:00:00Z", "success")],
        [("web:1", 5, "2026-06-29T11:00:00Z", "error: quota")],
        [("web:1", 3, "2026-06-29T12:00:00Z", "success"), ("outcomes", 4, "n/a", "success")],
    ]
    landing = f"{work}/landing"
    for rows in batches:
        spark.createDataFrame(rows, EXTRACT_RUNS).coalesce(1).write.mode("append").parquet(landing)
    source_freshness.start_freshness_stream(spark, landing, f"{work}/store", f"{work}/ckpt", as_of).awaitTermination()
    streamed = sorted(source_freshness.read_verdicts(spark, f"{work}/store").collect())
    gate = quality.source_freshness(spark.createDataFrame([r for b in batches for r in b], EXTRACT_RUNS), as_of, 36.0)
    assert streamed == sorted(gate.collect())
    assert {r.source: r.reason for r in streamed} == {"web:1": "status", "ads:1": "stale", "outcomes": "unparseable"}
