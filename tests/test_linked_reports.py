"""Hand-worked cases of the reports that link tables: phone credit, late grades, conversion, appraisal match, outlook."""
# All names, codes and values are made up for the tests.

import os

import pytest
from helpers import activity, d, frame, loans, roster, snapshots, ts

from paceboard.operators.loans import current_state
from paceboard.operators.roster import agents_of
from paceboard.plans import event_loans, late_grades, month_end_outlook, phone_credit, repeat_effect
from paceboard.sources import schemas


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order or df.columns).collect()]


def links(spark, pairs):
    return spark.createDataFrame(pairs, schemas.EVENT_LOANS)


def targets(spark, tiers):
    return frame(spark, schemas.TARGETS, [dict(division="REFI PLUS EAST ", tier=t, funded_month=f, appraisal_month=1, appraisal_week=w) for t, f, w in tiers])


def test_phone_credit_uses_the_first_test_that_settles_a_row(spark):
    agents = agents_of(roster(spark, [
        dict(employee_code="A", first_name=" Ann", last_name="Lee", extension=1),
        dict(employee_code="B", first_name="Bob", last_name="Ray", extension=1),
        dict(employee_code="C", first_name="Ann", last_name="Lee", extension=2),
        dict(employee_code="D", first_name="Dé", last_name=None, extension=3),
        dict(employee_code="E", first_name="Eve", last_name="Fox", extension=None),
    ]))
    day = d("2026-01-05")
    calls = [(1, "LEE,  Ann", 5), (1, "ann lee ", 9), (2, "Bob Ray", 4), (3, "Stranger", 2), (3, None, None), (1, "Stranger", 1), (9, "Ann Lee", 7), (None, "eve fox", 3), (3, "De", 6)]
    found = phone_credit.phone_credit(snapshots(spark, [dict(extension=e, agent_name=n, call_date=day, outbound_count=c) for e, n, c in calls]), agents)
    assert set(rows(found)) == {
        ("A", 1, day, 9, 2),     # two agents share the name, but only one of them the extension
        ("B", 2, day, 4, 1),     # the name decides over the extension
        ("D", 3, day, 6, 3),     # unknown and missing names leave the extension
        (None, 1, day, 1, 1),    # two agents on the extension
        (None, 9, day, 7, 1),    # two agents of that name
        ("E", None, day, 3, 1),
    }


def test_late_grades_compare_monday_with_today(spark):
    agents = agents_of(roster(spark, [dict(employee_code="A"), dict(employee_code="B"), dict(employee_code="C", division="Refi Plus West"), dict(employee_code="N", active_code="N")]))

    def event(code, day, recorded, name="Appraisal Order "):
        return dict(employee_code=code, activity_date=d(day), event_ts=ts(f"{day} 10:00:00"), event_name=name, recorded_ts=ts(recorded))

    log = activity(spark, [
        event("a ", "2026-01-05", "2026-01-11 23:59:59"), event("A", "2026-01-11", "2026-01-12 00:00:00"), event("A", "2026-01-06", "2026-01-20 09:00:00", "initial scrub cleared"),
        event("B", "2026-01-05", "2026-01-13 09:00:00", "pitch"), event("B", "2026-01-12", "2026-01-13 09:00:00"), event("B", "2026-01-13", "2026-01-20 09:00:00"),
        event("C", "2026-01-05", "2026-01-13 09:00:00"), event("N", "2026-01-05", "2026-01-13 09:00:00")])
    tiers = targets(spark, [("Minimum", 1, 1), ("Expectation", 1, 3), ("goal", 1, 9)])
    found = late_grades.late_grade_changes(log, agents, tiers, "2026-01-05", "2026-01-12")
    # B's week keeps its grade, C's division has no targets and N isn't active.
    assert rows(found) == [("A", d("2026-01-05"), 1, 3, 0, 1)]
    with pytest.raises(ValueError):
        late_grades.late_grade_changes(log, agents, tiers, "2026-01-06", "2026-01-12")


@pytest.fixture(scope="module")
def linked(spark):
    def event(event_id, name, channel=None, code="a "):
        return dict(event_id=event_id, event_name=name, channel=channel, employee_code=code, event_ts=ts("2026-01-05 10:00:00"))

    log = activity(spark, [event(1, "Web Lead", "Web "), event(1, "Web Lead", "Web "), event(2, "router call", "web"), event(3, "web lead", ""), event(4, "web lead"), event(5, "pitch", "web"),
                           event(10, "appraisal order"), event(10, "appraisal order"), event(11, "Initial scrub cleared"), event(12, "appraisal order"), event(13, "appraisal order", code=None)])
    named = links(spark, [(1, 100), (1, 101), (1, 101), (2, 100), (2, None), (3, 999), (4, None), (5, 102), (10, 100), (10, 102), (10, 102), (11, None), (13, 999)])
    current = current_state(loans(spark, [
        dict(loan_id=100, employee_code="b", funded_ts=ts("2026-02-01 00:00:00"), appraisal_ts=ts("2026-01-01 00:00:00")), dict(loan_id=101), dict(loan_id=102),
        dict(loan_id=103, employee_code="c ", appraisal_ts=ts("2026-01-05 10:00:00")), dict(loan_id=104, appraisal_ts=ts("2026-01-05 09:59:59"))])).current
    return log, named, current


def test_a_lead_converts_once_however_many_loans_it_has(linked):
    month = d("2026-01-01")
    assert set(rows(event_loans.channel_conversion(*linked))) == {("web", month, 2, 2, 2, 1.0), ("", month, 1, 0, 0, 0.0), (None, month, 1, 0, 0, 0.0)}


def test_appraisal_match_keeps_the_unmatched_of_both_sides(linked):
    when, order = ts("2026-01-05 10:00:00"), ts("2026-01-01 00:00:00")
    assert set(rows(event_loans.appraisal_loan_match(*linked))) == {
        (10, 100, "matched", "A", "B", when, order),
        (10, 102, "no order", "A", None, when, None),
        (11, None, "no loan number", "A", None, when, None),
        (12, None, "no loan number", "A", None, when, None),
        (13, 999, "unknown loan", None, None, when, None),
        (None, 103, "no event", None, "C", None, when),
    }


def test_appraisal_match_spreads_events_without_a_loan(linked):
    plan = event_loans.appraisal_loan_match(*linked)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_funding_chances_follow_the_hazard_of_each_day(spark):
    # Of 4 loans one funds on day 1; one is known for 1 day only; of the 2 left, one funds on day 3.
    examples = spark.createDataFrame([(0, 1, True), (0, 1, False), (0, 3, True), (0, 5, False), (1, 2, True), (2, 9, False)], "stage int, day int, funded boolean")
    found = {r.stage: (r.examples, round(r.chance, 9)) for r in month_end_outlook.funding_chances(examples, ["stage"]).collect()}
    assert found == {0: (4, round(1 - 3 / 4 * 1 / 2, 9)), 1: (1, 1.0), 2: (1, 0.0)}


def test_outlook_counts_the_month_so_far_and_ignores_the_future(spark):
    agents = agents_of(roster(spark, [dict(employee_code="A"), dict(employee_code="B", active_code="N"), dict(employee_code="C", division="Retail")]))

    def loan(i, code, **times):
        return dict(loan_id=i, employee_code=code, program="30 yr CO", application_ts=ts("2025-10-01 00:00:00"), **{k: ts(v + " 12:00:00") for k, v in times.items()})

    past = [loan(i, "z", approved_ts="2025-11-01", funded_ts="2025-11-20") for i in range(100, 120)]
    own = [loan(1, "a ", funded_ts="2025-12-01"), loan(2, "A", funded_ts="2025-11-30"), loan(3, "A", approved_ts="2025-12-10", funded_ts="2025-12-15"),
           loan(4, "A", approved_ts="2025-12-10", denied_ts="2025-12-12")]
    tiers = targets(spark, [("Minimum", 1, 1), ("Goal", 3, 1)])
    outlook = lambda extra: {r.employee_code: r for r in month_end_outlook.month_end_outlook(current_state(loans(spark, past + own + extra)).current, agents, tiers).collect()}
    found = outlook([])
    assert set(found) == {"A", "B"}
    assert (found["A"].funded_so_far, found["A"].outlook_points) == (1, 0) and 1 < found["A"].expected_funded <= 2
    assert (found["B"].funded_so_far, found["B"].expected_funded, found["B"].outlook_points) == (0, 0.0, -1)
    # What happens from the date on changes nothing.
    own[2]["funded_ts"] = None
    later = outlook([loan(i, "z", approved_ts="2025-12-20", funded_ts="2025-12-30") for i in range(200, 220)])
    assert later["A"].expected_funded == pytest.approx(found["A"].expected_funded)


def test_outlook_beats_the_pace_so_far(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    from paceboard.functions.keys import is_core_program, key_form
    from paceboard.plans.loan_state import stored_current_state

    folder = os.path.join(data_root, "sf0.01")
    funded = stored_current_state(spark, folder).where(is_core_program("program") & F.col("funded_ts").between(ts("2025-12-01"), ts("2025-12-31 23:59:59.999999")))
    truth = {r.code: r.n for r in funded.groupBy(key_form("employee_code").alias("code")).agg(F.count("*").alias("n")).collect()}
    found = month_end_outlook.month_end_outlook_job(spark, folder, dt.date(2025, 12, 15)).collect()
    error = sum(abs(r.expected_funded - truth.get(r.employee_code, 0)) for r in found)
    assert error < 0.6 * sum(abs(r.funded_so_far * 31 / 14 - truth.get(r.employee_code, 0)) for r in found)


def test_repeat_effect_lists_only_measures_that_differ(spark):
    def card(**values):
        return spark.createDataFrame([("A", *[values.get(m, 1) for m in repeat_effect.MEASURES])], "employee_code string, " + ", ".join(f"{m} int" for m in repeat_effect.MEASURES))

    found = repeat_effect.measure_differences(card(pitches=3, preip_cohort=2, funded_points=None), card(preip_cohort=None, funded_points=None))
    assert set(rows(found)) == {("A", "pitches", 3, 1), ("A", "preip_cohort", 2, None)}
