"""Snapshot export replaces only its date; backfill resumes; multi-date equals single-date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from paceboard.functions.calendar import ReportPeriod
from paceboard.plans import snapshots
from paceboard.plans.daily_scorecards import scorecards_for_dates
from paceboard.plans.report import SCORECARD_COLUMNS, scorecard_from
from paceboard.sources.readers import Sources


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_export_replaces_only_its_date(spark, data_root, scratch):
    src_dir = os.path.join(data_root, "sf0.001")
    loc = os.path.join(scratch, "snapshots")
    first = snapshots.scorecard_snapshot_export_job(spark, src_dir, "2026-01-22", loc)
    single = scorecard_from(Sources(spark, src_dir), ReportPeriod.for_date("2026-01-22"))
    assert _rows(first.drop("as_of"), SCORECARD_COLUMNS) == _rows(single, SCORECARD_COLUMNS)
    assert first.columns == ["as_of"] + SCORECARD_COLUMNS
    first_rows = _rows(first, first.columns)
    snapshots.scorecard_snapshot_export_job(spark, src_dir, "2026-01-15", loc)
    again = snapshots.scorecard_snapshot_export_job(spark, src_dir, "2026-01-22", loc)
    dates = {r.as_of for r in again.select("as_of").distinct().collect()}
    assert dates == {dt.date(2026, 1, 22), dt.date(2026, 1, 15)}
    assert _rows(again.where(F.col("as_of") == dt.date(2026, 1, 22)), again.columns) == first_rows


def test_backfill_resumes_without_recomputing(spark, data_root, scratch):
    src_dir = os.path.join(data_root, "sf0.001")
    loc = os.path.join(scratch, "daily")
    partial = snapshots.backfill(spark, src_dir, "2026-01-10", "2026-01-12", loc)
    stored = snapshots.committed_runs(spark, loc)
    assert sorted(stored) == [dt.date(2026, 1, d) for d in (10, 11, 12)]
    full = snapshots.backfill(spark, src_dir, "2026-01-10", "2026-01-16", loc)
    later = snapshots.committed_runs(spark, loc)
    assert {d: later[d] for d in stored} == stored
    uninterrupted = snapshots.backfill(spark, src_dir, "2026-01-10", "2026-01-16", os.path.join(scratch, "other"))
    assert _rows(full, full.columns) == _rows(uninterrupted, full.columns)
    assert partial.select("as_of").distinct().count() <= 3


def test_multi_date_plan_equals_single_date_plan(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    dates = [dt.date(2026, 1, 1), dt.date(2026, 1, 5), dt.date(2026, 1, 22), dt.date(2026, 1, 31), dt.date(2026, 2, 1)]
    multi = scorecards_for_dates(src, dates)
    for d in dates:
        single = scorecard_from(src, ReportPeriod.for_date(d))
        assert _rows(multi.where(F.col("as_of") == d), SCORECARD_COLUMNS) == _rows(single, SCORECARD_COLUMNS), d


def test_grade_changes_null_and_number_differ(spark):
    rows = [
        (dt.date(2026, 1, 1), "E1", 1, None, 2), (dt.date(2026, 1, 2), "E1", 1, 0, 2),
        (dt.date(2026, 1, 2), "E2", None, None, None), (dt.date(2026, 1, 3), "E2", None, None, -1),
        (dt.date(2026, 1, 3), "E1", 2, 0, 2),
    ]
    df = spark.createDataFrame(rows, "as_of date, employee_code string, funded_points int, "
                                     "appraisal_month_points int, appraisal_week_points int")
    got = sorted(tuple(r) for r in snapshots.grade_changes(df, dt.date(2026, 1, 1)).collect())
    assert got == [
        (dt.date(2026, 1, 2), "E1", "appraisal_month", None, 0),
        (dt.date(2026, 1, 3), "E1", "funded", 1, 2),
        (dt.date(2026, 1, 3), "E2", "appraisal_week", None, -1),
    ]


def test_scorecard_range_covers_each_date_once(spark, data_root):
    from paceboard.plans.daily_scorecards import scorecard_range_job

    folder = os.path.join(data_root, "sf0.001")
    card = scorecard_range_job(spark, folder, "2026-01-20", "2026-01-23")
    rows = card.collect()
    assert card.columns == ["as_of"] + SCORECARD_COLUMNS
    keys = [(r.as_of, r.employee_code) for r in rows]
    assert len(keys) == len(set(keys))
    single = scorecard_from(Sources(spark, folder), ReportPeriod.for_date("2026-01-23"))
    assert _rows(card.where(F.col("as_of") == dt.date(2026, 1, 23)), SCORECARD_COLUMNS) == _rows(single, SCORECARD_COLUMNS)


def test_team_ranking_history_equals_single_date_rankings(spark, data_root, scratch):
    from paceboard.plans.report import team_ranking

    folder = os.path.join(data_root, "sf0.001")
    history = snapshots.team_ranking_history_job(spark, folder, "2026-01-12", "2026-01-20",
                                                 os.path.join(scratch, "daily"))
    got = sorted((r.as_of,) + tuple(r)[1:] for r in history.collect())
    assert {r[0] for r in got} == {dt.date(2026, 1, 12), dt.date(2026, 1, 19)}
    for monday in (dt.date(2026, 1, 12), dt.date(2026, 1, 19)):
        single = team_ranking(scorecard_from(Sources(spark, folder), ReportPeriod.for_date(monday)))
        expected = sorted((monday,) + tuple(r) for r in single.collect())
        assert [r for r in got if r[0] == monday] == expected


def test_grade_change_log_equals_per_date_scorecards_diffed(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    start, end = dt.date(2026, 1, 30), dt.date(2026, 2, 2)
    got = sorted(tuple(r) for r in snapshots.grade_change_log_job(
        spark, folder, start, end, os.path.join(scratch, "daily")).collect())
    src = Sources(spark, folder)
    cards = {}
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        cards[day] = {r.employee_code: r for r in scorecard_from(src, ReportPeriod.for_date(day)).collect()}
    metrics = [("funded", "funded_points"), ("appraisal_month", "appraisal_month_points"),
               ("appraisal_week", "appraisal_week_points")]
    expected = []
    for day in sorted(cards)[1:]:
        before = cards[day - dt.timedelta(days=1)]
        for code, row in cards[day].items():
            if code in before:
                for name, col in metrics:
                    if row[col] != before[code][col]:
                        expected.append((day, code, name, before[code][col], row[col]))
    assert got == sorted(expected)
