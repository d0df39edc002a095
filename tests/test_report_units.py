"""Hand-worked cases of the report rules, on small frames built here (as_of 2024-01-25)."""

from decimal import Decimal

import pytest

from helpers import activity, d, loans, roster, snapshots, talk, targets, ts
from paceboard.functions.calendar import ReportPeriod
from paceboard.functions.keys import program_class
from paceboard.operators import activity as act
from paceboard.operators import loans as ln
from paceboard.operators import phone as ph
from paceboard.operators import targets as tg
from paceboard.operators.roster import conform_roster

P = ReportPeriod.for_date("2024-01-25")
CORE = "30 Yr CO"


def agents(spark, rows):
    return conform_roster(roster(spark, rows)).agents


def by_code(rows, column):
    return {r["employee_code"]: r[column] for r in rows}


def test_program_classes(spark):
    df = spark.createDataFrame([("30 Yr CO",), ("30 yr Conv",), ("HELOC",), (None,), ("15 YR RT ",)], "program string")
    got = [r[0] for r in df.select(program_class("program")).collect()]
    assert got == ["core", "core", "other", None, "core"]


def test_roster_conform_quarantines_conflicts_and_counts_repeats_once(spark):
    rows = [
        dict(employee_code="E1"), dict(employee_code="E1"),  # exact repeat
        dict(employee_code="E2", division="Retail"),
        dict(employee_code="e2 ", division="Refi Plus West"),  # re-entered with other details
        dict(employee_code="E3", last_name=None, active_code="N"),
    ]
    conformed = conform_roster(roster(spark, rows))
    out = {r.employee_code: r for r in conformed.agents.collect()}
    assert set(out) == {"E1", "E3"}
    assert out["E1"].agent_name == "Ann Lee" and out["E1"].active and out["E1"].refi_scope
    assert out["E3"].agent_name is None and not out["E3"].active
    assert sorted(r.employee_code for r in conformed.quarantine.collect()) == ["E2", "e2 "]


def test_cohort_counts_repeats_as_the_self_join_does(spark):
    a = agents(spark, [dict(employee_code="E1")])
    pre = ts("2023-12-10 09:00:00")
    rows = [
        dict(loan_id=1, employee_code="E1", program=CORE, pre_process_ts=pre),
        dict(loan_id=1, employee_code="e1 ", program=CORE, pre_process_ts=pre, funded_ts=ts("2024-01-05 10:00:00")),
        dict(loan_id=None, employee_code="E1", program=CORE, pre_process_ts=pre, funded_ts=ts("2024-01-05 10:00:00")),
        # Later than midnight on cohort_end: outside the window.
        dict(loan_id=2, employee_code="E1", program=CORE, pre_process_ts=ts("2023-12-26 08:00:00")),
    ]
    got = ln.pullthrough_cohort(loans(spark, rows), a, P, "core").first()
    assert (got.preip_cohort, got.funded_since) == (4 + 1, 2 + 0)


def test_open_pipeline_counts_distinct_application_times(spark):
    a = agents(spark, [dict(employee_code="E1")])
    app = ts("2024-01-02 09:00:00")
    rows = [
        dict(loan_id=1, employee_code="E1", program=CORE, application_ts=app, in_process_ts=app),
        dict(loan_id=2, employee_code="E1", program=CORE, application_ts=app, in_process_ts=app),
        dict(loan_id=3, employee_code="E1", program=CORE, application_ts=None, in_process_ts=app),
        dict(loan_id=4, employee_code="E1", program=CORE, application_ts=ts("2024-01-03 09:00:00"),
             in_process_ts=app, funded_ts=app),
    ]
    assert ln.open_loans(loans(spark, rows), a).first().open_loans == 1


def test_month_production_keeps_zero_rows_for_old_loans(spark):
    a = agents(spark, [dict(employee_code="E1"), dict(employee_code="E2"), dict(employee_code="E3")])
    rows = [
        dict(loan_id=1, employee_code="E1", program=CORE, funded_ts=ts("2023-12-20 10:00:00")),
        dict(loan_id=2, employee_code="E2", program=CORE, funded_ts=ts("2024-01-01 00:00:00"),
             appraisal_ts=ts("2024-03-01 00:00:00")),
        dict(loan_id=3, employee_code="E3", program="HELOC", funded_ts=ts("2024-01-10 00:00:00")),
    ]
    got = {r.employee_code: (r.funded_month, r.appraisals_month)
           for r in ln.mtd_production(loans(spark, rows), a, P).collect()}
    assert got == {"E1": (0, 0), "E2": (1, 1)}


def test_opt_outs_midnight_bound_and_rescission_wins(spark):
    approved = ts("2024-01-10 00:00:00")
    rows = [
        dict(loan_id=1, employee_code="E1", program=CORE, approved_ts=approved, withdrawn_ts=ts("2024-01-24 00:00:00")),
        dict(loan_id=2, employee_code="E1", program=CORE, approved_ts=approved, withdrawn_ts=ts("2024-01-24 06:00:00")),
        dict(loan_id=3, employee_code="E2", program=CORE, approved_ts=approved, withdrawn_ts=ts("2024-01-23 00:00:00"),
             rescinded_ts=ts("2024-01-15 00:00:00")),
        dict(loan_id=4, employee_code=None, program=CORE, approved_ts=approved, withdrawn_ts=ts("2024-01-23 00:00:00")),
        dict(loan_id=5, employee_code="E3", program=CORE, approved_ts=None, withdrawn_ts=ts("2024-01-23 00:00:00")),
    ]
    got = by_code(ln.opt_outs(loans(spark, rows), P).collect(), "opt_outs")
    assert got == {"E1": 1, None: 1}


def test_lead_rules(spark):
    a = agents(spark, [dict(employee_code="E1"), dict(employee_code="E2")])
    day = d("2024-01-23")
    events = [
        dict(employee_code="E1", activity_date=day, event_name="Web Lead ", channel="web"),
        dict(employee_code="e1", activity_date=day, event_name="transfer out", channel="WEB "),
        dict(employee_code="E1", activity_date=day, event_name="transfer out", channel="web"),
        dict(employee_code="E1", activity_date=day, event_name="router call", channel=None),
        dict(employee_code="E1", activity_date=day, event_name="router call", channel=""),
        dict(employee_code="E1", activity_date=day, event_name="Pitch ", channel=None),
        dict(employee_code="E1", activity_date=day, event_name="initial scrub cleared", channel="mail"),
        dict(employee_code="E1", activity_date=d("2024-01-25"), event_name="pitch", channel="web"),
        dict(employee_code="E1", activity_date=None, event_name="pitch", channel="web"),
    ]
    rows = {r.employee_code: r for r in act.weekly_lead_activity(activity(spark, events), a, P).collect()}
    e1, e2 = rows["E1"], rows["E2"]
    assert (e1.net_web_leads, e1.net_router_leads, e1.pitches, e1.appraisals_week) == (-1, 1, 1, 1)
    assert (e2.net_web_leads, e2.net_router_leads, e2.credit_pulls, e2.pitches, e2.appraisals_week) == (0, 0, 0, 0, 0)


def test_headcount_counts_today_and_matches_user_id(spark):
    a = agents(spark, [dict(employee_code="E1", user_id=11, team="Pod 1 "),
                       dict(employee_code="E2", user_id=12, team="pod 1"),
                       dict(employee_code="E3", user_id=13, team=None)])
    events = [
        dict(employee_code="ZZZ", user_id=11, event_name="web lead", event_ts=ts("2024-01-25 09:00:00")),
        dict(employee_code="E2", user_id=12, event_name="pitch", event_ts=ts("2024-01-23 09:00:00")),
        dict(employee_code="E3", user_id=13, event_name="Router Call", event_ts=ts("2024-01-22 00:00:00")),
    ]
    ev = activity(spark, events)
    got = {r.team: r.headcount for r in act.team_headcount(ev, a, P).collect()}
    assert got == {"pod 1": 1, None: 1}
    weekly = {r.employee_code: r.net_web_leads for r in act.weekly_lead_activity(ev, a, P).collect()}
    assert weekly["E1"] == 0


def test_phone_dedup_keeps_max_and_talk_only_on_snapshot_days(spark):
    a = agents(spark, [dict(employee_code="E1", extension=501), dict(employee_code="E2", extension=501),
                       dict(employee_code="E3", extension=None)])
    day = d("2024-01-23")
    snaps = snapshots(spark, [dict(extension=501, agent_name="Ann Lee", call_date=day, outbound_count=n)
                              for n in (5, 12, 9)])
    talks = talk(spark, [dict(extension=501, call_date=day, talk_seconds=180),
                         dict(extension=501, call_date=d("2024-01-22"), talk_seconds=999)])
    totals = ph.phone_totals(ph.phone_dedup(ph.phone_daily(a, snaps, talks, P)))
    got = {r.employee_code: (r.agent_name, r.outbounds, r.talk_hours) for r in totals.collect()}
    assert got["E1"] == ("Ann Lee", 12, Decimal("0.1"))
    assert "E2" not in got
    # Agents without snapshots share one all-null group; the smallest code keeps it.
    assert got["E2" if "E2" in got else "E3"] == (None, 0, Decimal("0.0"))


PRORATE = [dict(division="Refi Plus East", tier="Minimum", funded_month=8, appraisal_month=10, appraisal_week=2),
           dict(division="refi plus east ", tier="Expectation", funded_month=11, appraisal_month=14, appraisal_week=4),
           dict(division="Refi Plus East", tier="Goal", funded_month=14, appraisal_month=17, appraisal_week=7)]


@pytest.mark.parametrize("actual, points, tier, target", [
    (0, -1, "Minimum", "6.16"), (6, -1, "Minimum", "6.16"), (7, 0, "Minimum", "6.16"),
    (9, 1, "Expectation", "8.47"), (11, 2, "Goal", "10.78"),
])
def test_funded_grades(spark, actual, points, tier, target):
    metrics = spark.createDataFrame([("E1", "REFI PLUS EAST", actual)], "employee_code string, division string, funded_month bigint")
    got = tg.tier_funded_month(metrics, tg.prorated_targets(targets(spark, PRORATE), P)).collect()
    assert [(r.funded_points, r.funded_tier, r.funded_target) for r in got] == [(points, tier, Decimal(target))]


def test_weekly_goal_on_thursday_and_duplicate_goal_tie_break(spark):
    rows = PRORATE + [dict(division="Refi Plus East", tier="goal", funded_month=1, appraisal_month=1, appraisal_week=5)]
    metrics = spark.createDataFrame([("E1", "Refi Plus East", 4)], "employee_code string, division string, appraisals_week bigint")
    got = tg.tier_appraisal_week(metrics, tg.prorated_targets(targets(spark, rows), P)).first()
    assert (got.appraisal_week_points, got.appraisal_week_target, got.appraisal_week_tier) == (2, Decimal("3.999996"), "Goal")


def test_division_without_targets_is_ungraded(spark):
    metrics = spark.createDataFrame([("E1", "Retail", 40)], "employee_code string, division string, funded_month bigint")
    assert tg.tier_funded_month(metrics, tg.prorated_targets(targets(spark, PRORATE), P)).count() == 0


def test_targets_validation_first_problem(spark):
    rows = PRORATE + [dict(division="Refi Plus East", tier="goal ", funded_month=1, appraisal_month=1, appraisal_week=1),
                      dict(division="X", tier="Stretch", funded_month=None, appraisal_month=1, appraisal_week=1),
                      dict(division="X", tier="Minimum", funded_month=None, appraisal_month=1, appraisal_week=1)]
    got = sorted((r.division, r.tier, r.problem) for r in tg.targets_validation(targets(spark, rows)).collect())
    assert ("X", "Stretch", "unknown tier") in got and ("X", "Minimum", "missing target") in got
    assert ("Refi Plus East", "goal ", "duplicate tier") in got and ("Refi Plus East", "Goal", "duplicate tier") in got
    assert ("Refi Plus East", "Minimum", None) in got


def _sources(spark, scratch, **tables):
    """Write small tables as Parquet files and return a source handle."""
    import os

    from paceboard.sources.readers import Sources

    builders = dict(roster=roster, loans=loans, activity=activity, phone_snapshots=snapshots, talk_daily=talk,
                    targets=targets)
    for name, rows in tables.items():
        builders[name](spark, rows).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return Sources(spark, scratch)


def test_scorecard_sums_phone_names_and_applies_exclusions(spark, scratch):
    from paceboard.plans.report import scorecard_from
    from paceboard.config import DEFAULT_CONFIG

    day = d("2024-01-23")
    src = _sources(
        spark, scratch,
        roster=[dict(employee_code="E1", extension=501, team="Pod 1"),
                dict(employee_code="E2", extension=502, team="Pod 1"),
                dict(employee_code="E3", extension=503, division="Refi Plus AVP"),
                dict(employee_code="E4", extension=504)],
        loans=[dict(loan_id=1, employee_code="E1", program=CORE, funded_ts=ts("2024-01-10 00:00:00"))],
        activity=[dict(employee_code="E1", activity_date=day, event_name="pitch")],
        phone_snapshots=[dict(extension=501, agent_name="Ann Lee", call_date=day, outbound_count=5),
                         dict(extension=501, agent_name="LEE, Ann", call_date=day, outbound_count=7)],
        talk_daily=[dict(extension=501, call_date=day, talk_seconds=3600)],
        targets=PRORATE,
    )
    cfg = DEFAULT_CONFIG.with_excluded_codes(["e2 "])
    rows = {r.employee_code: r for r in scorecard_from(src, P, cfg).collect()}
    assert set(rows) == {"E1", "E4"}
    e1 = rows["E1"]
    assert (e1.outbounds, e1.talk_hours, e1.pitches, e1.funded_month) == (12, Decimal("2.0"), 1, 1)
    assert (e1.funded_points, e1.funded_tier) == (-1, "Minimum")
    e4 = rows["E4"]
    assert (e4.outbounds, e4.funded_month, e4.funded_points, e4.preip_cohort) == (0, 0, None, None)
    assert e4.appraisal_week_points == -1
