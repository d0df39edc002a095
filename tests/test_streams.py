"""Streaming jobs fed in several batches, stopped and restarted, against batch results."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paceboard.functions.calendar import monday_of
from paceboard.functions.keys import key_form
from paceboard.operators import activity as act
from paceboard.operators import loans as ln
from paceboard.operators import phone as ph
from paceboard.sources.readers import Sources
from paceboard.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(source_dir: str, out_dir: str, name: str, order: str, parts: int, first: int, count: int):
    """Write rows ``first``..``first+count`` of ``parts`` slices of a table (sorted by ``order``) as files."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).sort_by(order)
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(first, first + count):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_lead_counts_stream_stop_and_restart(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    store = os.path.join(scratch, "store")
    _split(odd, src, "activity", "recorded_ts", 4, 0, 2)
    jobs.lead_counts_stream_job(spark, src, store, max_files_per_trigger=1)
    _split(odd, src, "activity", "recorded_ts", 4, 2, 2)
    streamed = jobs.lead_counts_stream_job(spark, src, store, max_files_per_trigger=1)
    events = Sources(spark, odd).activity.dropDuplicates(["event_id"]).where(F.col("activity_date").isNotNull())
    expected = events.groupBy(
        key_form("employee_code").alias("employee_code"), monday_of(F.col("activity_date")).alias("week_start")
    ).agg(*act.lead_measures())
    assert _rows(streamed) == _rows(expected)
    again = jobs.lead_counts_stream_job(spark, src, store, max_files_per_trigger=1)
    assert _rows(again) == _rows(expected)


def test_phone_counts_stream_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(odd, src, "phone_snapshots", "snapshot_ts", 5, 0, 5)
    streamed = jobs.phone_counts_stream_job(spark, src, os.path.join(scratch, "store"), max_files_per_trigger=2)
    assert _rows(streamed) == _rows(ph.phone_daily_counts(Sources(spark, odd).phone_snapshots))


def test_loans_state_stream_any_order_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(odd, src, "loans", "loan_id", 3, 2, 1)
    _split(odd, src, "loans", "loan_id", 3, 0, 2)
    streamed = jobs.loans_state_stream_job(spark, src, os.path.join(scratch, "store"), max_files_per_trigger=1)
    assert _rows(streamed) == _rows(ln.current_state(Sources(spark, odd).loans).current)


def test_activity_ingest_keeps_each_event_once_across_restarts(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    store = os.path.join(scratch, "store")
    _split(odd, src, "activity", "recorded_ts", 3, 0, 1)
    jobs.activity_ingest_job(spark, src, store, max_files_per_trigger=1)
    _split(odd, src, "activity", "recorded_ts", 3, 1, 2)
    table = jobs.activity_ingest_job(spark, src, store, max_files_per_trigger=1)
    raw = Sources(spark, odd).activity
    assert table.count() == raw.select("event_id").distinct().count()
    assert table.select("event_id").distinct().count() == table.count()
    assert os.path.isdir(os.path.join(store, "table"))
    assert any(name.startswith("event_day=") for name in os.listdir(os.path.join(store, "table")))


def test_headcount_stream_equals_batch_per_week(spark, odd, scratch):
    from paceboard.functions.keys import label
    from paceboard.operators.roster import agents_of

    src = os.path.join(scratch, "src")
    _split(odd, src, "activity", "recorded_ts", 3, 0, 3)
    _split(odd, src, "roster", "employee_code", 1, 0, 1)
    streamed = jobs.headcount_stream_job(spark, src, os.path.join(scratch, "store"), max_files_per_trigger=1)
    s = Sources(spark, odd)
    cand = agents_of(s.roster).where(F.col("active") & F.col("plus_scope")).select("user_id", label("team").alias("team"))
    leads = s.activity.where(label("event_name").isin("router call", "web lead")).select(
        "user_id", monday_of(F.col("event_ts")).alias("week_start"))
    expected = cand.join(leads, "user_id").groupBy("team", "week_start").agg(
        F.count_distinct("user_id").alias("headcount"))
    assert _rows(streamed) == _rows(expected)
