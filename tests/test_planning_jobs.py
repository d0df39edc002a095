"""Hand-worked cases of the planning jobs: lead credit, funding curve, handover, target proposal, lead forecast."""
# All names, codes and values are made up for the tests.

import heapq
import os
import random
from collections import Counter

import pytest
from helpers import activity, d, loans, roster, ts
from pyspark.sql import functions as F

from paceboard.functions.keys import key_form, label
from paceboard.operators.loans import current_state
from paceboard.operators.roster import agents_of
from paceboard.plans import event_loans, funding_curve, lead_forecast, loan_handover, target_proposal
from paceboard.sources import schemas
from paceboard.sources.readers import Sources


def rows(df):
    return [tuple(r) for r in df.orderBy(*df.columns).collect()]


def current(spark, items):
    return current_state(loans(spark, items)).current


def test_lead_credit_compares_with_the_channel(spark):
    def lead(event_id, code, channel):
        return dict(event_id=event_id, event_name="Web Lead", channel=channel, employee_code=code, event_ts=ts("2026-01-05 10:00:00"))

    log = activity(spark, [lead(1, "a ", "web"), lead(1, "a ", "web"), lead(2, "A", "web"), lead(3, "B", "Web "), lead(4, "B", "web"), lead(5, None, None), lead(6, "C", "mail")])
    links = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (3, 10), (4, 12), (5, 10)], schemas.EVENT_LOANS)
    now = current(spark, [dict(loan_id=10, funded_ts=ts("2026-01-20 00:00:00")), dict(loan_id=11), dict(loan_id=12)])
    assert rows(event_loans.agent_lead_conversion(log, links, now)) == [
        (None, 1, 1, 1.0, 1.0), ("A", 2, 2, 1.5, pytest.approx(4 / 3)), ("B", 2, 1, 1.5, pytest.approx(2 / 3)), ("C", 1, 0, 0.0, None)]


def test_funding_curve_counts_open_loans_fairly(spark):
    def loan(i, applied, program="30 yr CO", **ends):
        return dict(loan_id=i, program=program, application_ts=ts(applied), **{k: ts(v) for k, v in ends.items()})

    now = current(spark, [
        loan(1, "2026-01-01 12:00:00", funded_ts="2026-01-03 11:59:59"),  # one full day
        loan(2, "2026-01-01 12:00:00", denied_ts="2026-01-04 00:00:00", rescinded_ts="2026-01-02 12:00:00"),
        loan(3, "2026-01-30 00:00:00"),                                   # open for two days
        loan(4, "2026-01-01 00:00:00", funded_ts="2026-01-05 00:00:00", denied_ts="2026-01-02 00:00:00"),
        loan(5, "2026-02-01 00:00:00"),                                   # not seen yet
        loan(6, "2026-01-31 00:00:00", None, funded_ts="2026-01-30 00:00:00"),
        loan(7, "2026-01-31 00:00:00", "HELOC", funded_ts="2026-02-01 00:00:00"),
    ])
    assert rows(funding_curve.funding_curve(now)) == [
        (None, 0, 1, 1, 0, 1.0),
        ("core", 0, 4, 0, 0, 0.0), ("core", 1, 4, 1, 1, 0.25), ("core", 2, 2, 0, 0, 0.25), ("core", 3, 1, 0, 0, 0.25), ("core", 4, 1, 1, 0, 0.75),
        ("other", 0, 1, 0, 0, 0.0), ("other", 1, 1, 0, 0, 0.0)]
    assert rows(funding_curve.funding_curve(now.limit(0))) == []


def test_handover_equals_handing_out_one_loan_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(loan_handover, "NUMBERS_PER_BLOCK", 7)
    rng = random.Random(5)
    staff = [dict(employee_code=f"E{i:02}", division=rng.choice(["Plus East", "plus east ", "Retail", "Empty", None]), active_code="y") for i in range(14)]
    for agent in staff:
        agent["active_code"] = "n" if agent["division"] == "Empty" or rng.random() < 0.4 else "Y "
    items = [dict(loan_id=i, employee_code=rng.choice(["e00 ", "E01", "E02", "zz", None] + [a["employee_code"] for a in staff]), in_process_ts=ts("2026-01-01 00:00:00"),
                  denied_ts=ts("2026-01-02 00:00:00") if rng.random() < 0.2 else None) for i in rng.sample(range(500), 200)]
    division = {a["employee_code"]: a["division"] and a["division"].rstrip().lower() for a in staff}
    active = {a["employee_code"]: a["active_code"] == "Y " for a in staff}
    held = sorted((i["loan_id"], i["employee_code"].rstrip().upper()) for i in items if i["employee_code"] and not i["denied_ts"])
    load, queues, expected = Counter(code for _, code in held), {}, []
    for code, name in division.items():
        if active[code] and name:
            heapq.heappush(queues.setdefault(name, []), (load[code], code))
    for loan_id, code in held:
        if code in active and not active[code]:
            queue = queues.get(division[code])
            if queue:
                count, to = queue[0]
                heapq.heapreplace(queue, (count + 1, to))
            expected.append((loan_id, code, to, count + 1) if queue else (loan_id, code, None, None))
    found = rows(loan_handover.loan_handover(current(spark, items), agents_of(roster(spark, staff))))
    assert found == expected and {to is None for _, _, to, _ in found} == {True, False}


def test_months_before_a_date_are_full():
    assert target_proposal.full_months("2026-02-15") == [d("2025-11-01"), d("2025-12-01"), d("2026-01-01"), d("2026-02-01")]


def test_proposal_has_all_tiers_also_without_results(spark):
    agents = agents_of(roster(spark, [dict(employee_code="A", division="Refi PLUS East "), dict(employee_code="B", division="Purchase Plus"), dict(employee_code="C", division="Retail")]))
    funded = [dict(loan_id=i, employee_code="a", program="15 yr rt", funded_ts=ts(f"{month}-10 00:00:00")) for i, month in enumerate(["2025-10", "2025-11", "2026-01", "2026-01", "2026-02"])]
    found = target_proposal.target_proposal(loans(spark, funded), activity(spark, []), agents)
    # The agent's months hold 1, 0 and 2 fundings.
    assert rows(found) == [(p, t, f, 0, 0) for p, t, f in [
        ("purchase plus", "Expectation", 0), ("purchase plus", "Goal", 0), ("purchase plus", "Minimum", 0),
        ("refi plus east", "Expectation", 1), ("refi plus east", "Goal", 2), ("refi plus east", "Minimum", 0)]]


def test_lead_forecast_covers_teams_without_leads(spark):
    agents = agents_of(roster(spark, [dict(employee_code="A", team="Pod 1 "), dict(employee_code="B", team="POD 2"), dict(employee_code="C", team=None), dict(employee_code="D", team="Pod 3", active_code="n")]))
    assert [tuple(r) for r in lead_forecast.team_lead_forecast(activity(spark, []), agents).select("team", "expected_leads").distinct().orderBy("team").collect()] == [("pod 1", 0.0), ("pod 2", 0.0)]

    def lead(event_id, day, recorded=None):
        return dict(event_id=event_id, employee_code="a", event_name="router call", event_ts=ts(f"{day} 10:00:00"), recorded_ts=ts(f"{recorded or day} 11:00:00"))

    # Two whole weeks with three leads on Mondays and one on a Tuesday; the last one was not known in time.
    log = activity(spark, [lead(1, "2025-12-01"), lead(1, "2025-12-01"), lead(2, "2025-12-08"), lead(3, "2025-12-08"), lead(4, "2025-12-09"), lead(5, "2025-12-09", "2025-12-15")])
    found = {(r.team, r.day): r.expected_leads for r in lead_forecast.team_lead_forecast(log, agents).collect()}
    assert len(found) == 28
    assert {k: v for k, v in found.items() if v} == {("pod 1", d("2025-12-15")): 1.5, ("pod 1", d("2025-12-22")): 1.5, ("pod 1", d("2025-12-16")): 0.5, ("pod 1", d("2025-12-23")): 0.5}


@pytest.mark.parametrize("sample, most", [("sf0.01", 1.1), ("sf0.1", 0.9)])
def test_lead_forecast_beats_repeating_last_week(spark, data_root, sample, most):
    src = Sources(spark, os.path.join(data_root, sample))
    staff = agents_of(src.roster).where("active and plus_scope and team is not null").select("employee_code", label("team").alias("team"))
    leads = src.activity.where(label("event_name").isin("web lead", "router call")).dropDuplicates(["event_id"]).withColumn("code", key_form("employee_code"))
    leads = leads.join(staff, leads["code"] == staff["employee_code"]).withColumn("day", F.col("event_ts").cast("date"))
    count = lambda df: Counter({(r.team, r.day): r["count"] for r in df.groupBy("team", "day").count().collect()})
    truth, known = count(leads), count(leads.where(F.col("recorded_ts") < F.lit("2025-12-15").cast("timestamp_ntz")))
    own = naive = 0
    for r in lead_forecast.team_lead_forecast_job(spark, os.path.join(data_root, sample)).collect():
        last = d("2025-12-08").toordinal() + r.day.weekday()
        own += abs(r.expected_leads - truth[r.team, r.day])
        naive += abs(known[r.team, d("2025-12-08").fromordinal(last)] - truth[r.team, r.day])
    print(sample, own / naive)
    assert own <= most * naive
