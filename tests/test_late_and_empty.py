"""Files that arrive late, reports that turn out empty, and rosters that change between jobs."""
# All rows built here are made up for the tests.

import itertools
import os

import pytest

from paceboard.plans import report, snapshots
from paceboard.streaming import jobs
from tests.helpers import activity, ts


def _write(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("order", list(itertools.permutations(range(4)))[1::11])
def test_events_survive_any_file_order_and_redelivery(spark, tmp_path, order):
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    days = [[dict(event_id=10 * day + i, employee_code="E1", event_name="credit pull", event_ts=ts(f"2025-11-0{day + 1} 10:00:00"),
                  activity_date=ts(f"2025-11-0{day + 1} 10:00:00").date(), recorded_ts=ts(f"2025-11-{3 * day + 1:02d} 10:05:00"))
             for i in range(3)] for day in range(4)]
    for day in [*order, order[0]]:  # one file per run, and the first one again
        _write(activity(spark, days[day]), f"{source}/activity.parquet")
        stored = jobs.activity_ingest_job(spark, source, f"{store}/events", 1)
        counts = jobs.lead_counts_stream_job(spark, source, f"{store}/leads", 1)
    wanted = sorted((e["event_id"], e["event_ts"], e["recorded_ts"]) for d in days for e in d)
    assert sorted((r.event_id, r.event_ts, r.recorded_ts) for r in stored.collect()) == wanted
    assert sum(r.credit_pulls for r in counts.collect()) == 12


def test_an_empty_rerun_leaves_the_date_empty(spark, data_root, tmp_path):
    source, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "cards")
    first = snapshots.scorecard_snapshot_export_job(spark, source, location=store)
    codes = [r.employee_code for r in first.collect()]
    assert codes
    assert snapshots.scorecard_snapshot_export_job(spark, source, location=store, excluded_codes=codes).count() == 0
    assert len(snapshots.committed_runs(spark, store)) == 1


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, data_root, tmp_path):
    source, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "cards")
    first = snapshots.scorecard_snapshot_export_job(spark, source, location=store)
    before = first.count()
    snapshots.store_snapshots(first.limit(1), [], store)
    assert snapshots.read_snapshots(spark, store, first.schema).count() == before


def test_excluded_codes_apply_to_stored_dates(spark, data_root, tmp_path):
    source, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "daily")
    span = dict(start="2026-01-20", end="2026-01-21", location=store)
    code = snapshots.scorecard_backfill_job(spark, source, **span).first().employee_code
    left = snapshots.scorecard_backfill_job(spark, source, **span, excluded_codes=[code])
    assert code not in {r.employee_code for r in left.collect()}


def test_a_scorecard_leaves_no_cached_roster(spark, data_root):
    spark.catalog.clearCache()
    report.agent_scorecard_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
