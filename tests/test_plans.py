"""Plan checks: no Python UDFs or cartesian products, filters reach the scans, invariants hold."""

import datetime as dt
import os
import re

import pytest

from paceboard.functions.calendar import ReportPeriod
from paceboard.operators.loans import agent_cohort_measures
from paceboard.plans import activity_history, loan_history, quality, report
from paceboard.plans.daily_scorecards import scorecards_for_dates
from paceboard.sources.readers import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [
    report.agent_scorecard_job, report.team_ranking_job, loan_history.milestone_cycle_times_job,
    activity_history.lead_response_time_job, activity_history.weekly_agent_history_job,
])
def test_no_python_udf_or_cartesian_product(spark, sample, job):
    plan = _plan(job(spark, sample))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_week_filter_reaches_the_activity_scan(spark, sample):
    plan = _plan(report.weekly_lead_activity_job(spark, sample))
    assert "PushedFilters: [IsNotNull(activity_date), GreaterThanOrEqual(activity_date,2026-01-19)" in plan
    assert "ReadSchema: struct<employee_code:string,activity_date:date,event_name:string,channel:string>" in plan


def test_agents_are_the_broadcast_side_of_the_phone_join(spark, sample):
    plan = _plan(report.phone_daily_job(spark, sample))
    assert re.search(r"BroadcastHashJoin \[extension#\d+L?\], \[_agent_ext#\d+L?\], Inner, BuildRight", plan)


def test_multi_date_scorecards_never_join_the_loan_extract(spark, sample):
    cards = scorecards_for_dates(Sources(spark, sample), [dt.date(2026, 1, 5), dt.date(2026, 1, 22)])
    plan = cards._jdf.queryExecution().optimizedPlan()

    def below(node, joined):
        """Loan scans that reach a join before an aggregation."""
        name, found = node.nodeName(), []
        if name in ("Relation", "LogicalRelation") or not node.children().size():
            return [node.toString()] if joined and "pre_process_ts" in node.toString() else []
        for i in range(node.children().size()):
            found += below(node.children().apply(i), name == "Join" or joined and name != "Aggregate")
        return found

    assert "pre_process_ts" in plan.toString() and below(plan, False) == []


def test_scorecard_invariants(spark, sample):
    card = report.agent_scorecard_job(spark, sample)
    rows = card.collect()
    codes = [r.employee_code for r in rows]
    assert len(codes) == len(set(codes))
    for r in rows:
        for c in ("funded_points", "appraisal_month_points", "appraisal_week_points"):
            assert r[c] is None or -1 <= r[c] <= 2
        if r.preip_cohort is not None:
            assert 0 <= r.funded_since <= r.preip_cohort
        if r.funded_points in (0, -1):
            assert r.funded_tier.strip().lower() == "minimum"


def test_report_order_is_case_insensitive_nulls_first(spark):
    df = spark.createDataFrame(
        [("pod 2", "b", "E2"), (None, "z", "E9"), ("Pod 1", "a", "E3"), ("pod 1", None, "E1")],
        "team string, agent_name string, employee_code string")
    got = [r.employee_code for r in report.report_order(df).collect()]
    assert got == ["E9", "E1", "E3", "E2"]


def test_repartitioned_inputs_change_nothing(spark, sample):
    from paceboard.functions.calendar import ReportPeriod
    from paceboard.sources.readers import Sources

    class Shuffled(Sources):
        def _read(self, name):
            return super()._read(name).repartition(7)

    period = ReportPeriod.for_date("2026-01-22")
    a = report.scorecard_from(Sources(spark, sample), period)
    b = report.scorecard_from(Shuffled(spark, sample), period)
    key = lambda r: repr(tuple(r))
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_week_over_week_equals_two_scorecards_diffed(spark, data_root):
    from paceboard.functions.calendar import ReportPeriod
    from paceboard.plans import scorecard_views
    from paceboard.sources.readers import Sources

    folder = os.path.join(data_root, "odd")
    got = {r.employee_code: tuple(r)[1:] for r in
           scorecard_views.scorecard_week_over_week_job(spark, folder, "2026-01-22").collect()}
    src = Sources(spark, folder)

    def card(day):
        rows = report.scorecard_from(src, ReportPeriod.for_date(day)).collect()
        return {r.employee_code: r for r in rows}

    now, before = card("2026-01-22"), card("2026-01-15")
    points = lambda r: sum(r[c] or 0 for c in ("funded_points", "appraisal_month_points", "appraisal_week_points"))
    expected = {}
    for code in set(now) | set(before):
        c, p = now.get(code), before.get(code)
        diff = lambda f: f(c) - f(p) if c is not None and p is not None else None
        expected[code] = (c is not None, p is not None, diff(lambda r: r.appraisals_week),
                          diff(lambda r: r.outbounds), diff(lambda r: r.funded_month), diff(points))
    assert got == expected


def test_scorecard_reads_each_fact_table_few_times(spark, sample):
    import re

    plan = _plan(report.agent_scorecard_job(spark, sample))
    scans = re.findall(r"FileScan parquet [^\n]*?Location: InMemoryFileIndex[^\n]*?/(\w+)\.parquet", plan)
    counts = {name: scans.count(name) for name in set(scans)}
    assert counts.get("loans", 0) <= 3
    assert counts.get("activity", 0) <= 2
    assert counts.get("phone_snapshots", 0) == 1 and counts.get("talk_daily", 0) == 1


def test_loans_quality_report_reads_the_extract_at_most_four_times(spark, sample):
    import re

    plan = _plan(quality.loans_quality_report_job(spark, sample))
    assert len(re.findall(r"FileScan parquet [^\n]*?/loans\.parquet", plan)) <= 4


def test_cohorts_need_no_join_against_the_extract(spark, sample):
    loans = Sources(spark, sample).loans
    assert "Join" not in _plan(agent_cohort_measures(loans, ReportPeriod.for_date("2026-01-22")))
