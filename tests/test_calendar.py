import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paceboard.functions.calendar import ReportPeriod, reporting_calendar

# (as_of, week_start, week_end, cohort_start, cohort_end, month_fraction, week_fraction)
HAND_WORKED = [
    ("2024-01-22", "2024-01-15", "2024-01-21", "2023-11-23", "2023-12-23", "0.68", "1.000000"),
    ("2024-01-23", "2024-01-22", "2024-01-22", "2023-11-24", "2023-12-24", "0.71", "0.285714"),
    ("2024-01-25", "2024-01-22", "2024-01-24", "2023-11-26", "2023-12-26", "0.77", "0.571428"),
    ("2024-01-28", "2024-01-22", "2024-01-27", "2023-11-29", "2023-12-29", "0.87", "1.000000"),
    ("2024-02-01", "2024-01-29", "2024-01-31", "2023-12-03", "2024-01-02", "0.00", "0.571428"),
    ("2024-02-29", "2024-02-26", "2024-02-28", "2023-12-31", "2024-01-30", "0.97", "0.571428"),
    ("2024-04-15", "2024-04-08", "2024-04-14", "2024-02-15", "2024-03-16", "0.47", "1.000000"),
]


@pytest.mark.parametrize("case", HAND_WORKED, ids=[c[0] for c in HAND_WORKED])
def test_report_period_hand_worked(case):
    as_of, ws, we, cs, ce, mf, wf = case
    p = ReportPeriod.for_date(as_of)
    assert (p.week_start, p.week_end, p.cohort_start, p.cohort_end) == tuple(
        dt.date.fromisoformat(x) for x in (ws, we, cs, ce))
    assert p.month_start == dt.date.fromisoformat(as_of).replace(day=1)
    assert p.month_fraction == Decimal(mf)
    assert p.week_fraction == Decimal(wf)


def test_spark_calendar_matches_python_rules_every_day(spark):
    first = dt.date(2023, 12, 1)
    days = [first + dt.timedelta(days=i) for i in range(800)]
    dates = spark.createDataFrame([(d,) for d in days], "as_of date")
    rows = {r["as_of"]: r for r in reporting_calendar(dates).collect()}
    for d in days:
        p = ReportPeriod.for_date(d)
        r = rows[d]
        assert (r.week_start, r.week_end, r.month_start, r.cohort_start, r.cohort_end) == (
            p.week_start, p.week_end, p.month_start, p.cohort_start, p.cohort_end), d
        assert r.month_fraction == p.month_fraction, d
        assert r.week_fraction == p.week_fraction, d


def test_monday_reports_previous_week():
    p = ReportPeriod.for_date("2026-01-26")
    assert p.week_start == dt.date(2026, 1, 19) and p.week_end == dt.date(2026, 1, 25)


def test_prorated_literals_keep_decimal_scales(spark):
    p = ReportPeriod.for_date("2024-01-25")
    df = spark.createDataFrame([(11, 7)], "m int, w int").select(
        (F.col("m") * p.lit_month_fraction()).alias("m"), (F.col("w") * p.lit_week_fraction()).alias("w"))
    assert df.schema["m"].dataType.simpleString() == "decimal(14,2)"
    assert df.schema["w"].dataType.simpleString() == "decimal(18,6)"
    row = df.first()
    assert row.m == Decimal("8.47") and row.w == Decimal("3.999996")
