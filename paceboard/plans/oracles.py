"""DuckDB SQL stating what the jobs return for their default parameters.

Each ``sql/<name>.sql`` file is written in the plain form (join, then
aggregate; a real self-join for the cohorts), independent of the Spark rewrites,
and reads the raw tables as views named after them. Files may use the
conformed ``agents`` and ``loans_current`` relations and a few
``__PART__`` placeholders for other parts of the report; ``oracle_queries``
expands them into complete statements.
"""

from __future__ import annotations

import os
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
SHARED = ("agents", "loans_current", "tier_grade")


@lru_cache(maxsize=None)
def _file(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _tier(actual: str, target: str, prefix: str, metrics: str) -> str:
    return (_file("tier_grade").replace("__ACTUAL__", actual).replace("__TARGET__", target)
            .replace("__PREFIX__", prefix).replace("__METRICS__", _expand(_file(metrics)))
            .replace("__PRORATED__", _file("prorated_targets")))


def _expand(body: str) -> str:
    parts = {
        "__PHONE_TOTALS__": lambda: _expand(_file("phone_totals")),
        "__PHONE_DEDUP__": lambda: _expand(_file("phone_dedup")),
        "__PHONE_DAILY__": lambda: _file("phone_daily"),
        "__TALK_IDLE_PIVOT__": lambda: _file("talk_idle_pivot"),
        "__WEEKLY__": lambda: _file("weekly_lead_activity"),
        "__WEEKLY_HISTORY__": lambda: _file("weekly_agent_history"),
        "__SCORECARD__": lambda: _expand(_file("agent_scorecard")),
        "__OPT_OUTS__": lambda: _file("opt_outs"),
        "__OPEN_LOANS__": lambda: _file("open_loans"),
        "__MTD__": lambda: _file("mtd_production"),
        "__HEADCOUNT__": lambda: _file("team_headcount"),
        "__COHORT__": lambda: _file("pullthrough_cohort"),
        "__COHORT_OTHER__": lambda: _file("pullthrough_cohort_other"),
        "__TIER_FUNDED__": lambda: _tier("funded_month", "funded_target", "funded", "mtd_production"),
        "__TIER_APPRAISAL_MONTH__": lambda: _tier(
            "appraisals_month", "appraisal_month_target", "appraisal_month", "mtd_production"),
        "__TIER_APPRAISAL_WEEK__": lambda: _tier(
            "appraisals_week", "appraisal_week_target", "appraisal_week", "weekly_lead_activity"),
    }
    for token, make in parts.items():
        if token in body:
            body = body.replace(token, make())
    return body


def _statement(body: str) -> str:
    return (
        f"WITH agents AS (\n{_file('agents')}\n), loans_current AS (\n{_file('loans_current')}\n)\n"
        f"SELECT * FROM (\n{_expand(body)}\n) AS result"
    )


def oracle_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in SHARED)
    out = {name: _statement(_file(name)) for name in names}
    out["tier_funded_month"] = _statement(_tier("funded_month", "funded_target", "funded", "mtd_production"))
    out["tier_appraisal_month"] = _statement(
        _tier("appraisals_month", "appraisal_month_target", "appraisal_month", "mtd_production"))
    out["tier_appraisal_week"] = _statement(
        _tier("appraisals_week", "appraisal_week_target", "appraisal_week", "weekly_lead_activity"))
    return out
