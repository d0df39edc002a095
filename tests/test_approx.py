"""Approximate jobs against exact answers, within their stated error bounds."""

import math
import os

from paceboard.plans import activity_history, loan_history, report
from paceboard.functions.keys import program_class
from paceboard.operators import loans as ln
from paceboard.sources.readers import Sources


def _exact_quantile(ordered, q):
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


def test_cycle_time_quantiles_within_rank_or_relative_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.program_class: r for r in loan_history.cycle_time_quantiles_approx_job(spark, folder).collect()}
    days = loan_history.funding_days(ln.current_state(Sources(spark, folder).loans).current)
    rows = days.select(program_class("program").alias("c"), "days").collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r.c, []).append(r.days)
    assert set(got) == set(by_class)
    for cls, values in by_class.items():
        ordered = sorted(values)
        assert got[cls].loans == len(ordered)
        for q, est in ((0.5, got[cls].p50_days), (0.9, got[cls].p90_days)):
            lo, hi = _exact_quantile(ordered, q - 0.01), _exact_quantile(ordered, min(1.0, q + 0.01))
            exact = _exact_quantile(ordered, q)
            assert lo <= est <= hi or abs(est - exact) <= 0.05 * abs(exact)


def test_approx_headcount_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {r.team: r.headcount for r in report.team_headcount_job(spark, folder).collect()}
    approx = {r.team: r.headcount_estimate for r in activity_history.approx_team_headcount_job(spark, folder).collect()}
    assert set(exact) == set(approx)
    for team, n in exact.items():
        assert abs(approx[team] - n) <= 0.05 * n
