"""Alerts for coaching: agents who fall below their own recent average."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG
from paceboard.functions.calendar import midnight, monday_of, to_date
from paceboard.functions.keys import is_core_program, key_form
from paceboard.operators.roster import agents_of
from paceboard.plans.activity_history import weekly_agent_history
from paceboard.sources.readers import Sources

FIRST_ALERT_WEEK = "2025-09-29"
LAST_ALERT_WEEK = "2026-01-26"
TRAILING_WEEKS = 4


def agent_trend_alerts(activity: DataFrame, loans: DataFrame, agents: DataFrame, first_week=FIRST_ALERT_WEEK,
                       last_week=LAST_ALERT_WEEK, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Weeks in which an agent's appraisals or core fundings fell below the mean of the four weeks before.

    Weeks without events count as zero, and the weeks before ``first_week``
    count towards the first means. An agent with nothing in four weeks has no
    mean to fall below.
    """
    first, last = to_date(first_week), to_date(last_week)
    start = first - dt.timedelta(weeks=TRAILING_WEEKS)
    weeks = weekly_agent_history(activity, agents, start, last, cfg).select(
        "employee_code", "week_start", F.col("appraisals_week").alias("appraisals"))
    fundings = (
        loans.where(is_core_program("program", cfg) & (F.col("funded_ts") >= midnight(start))
                    & (F.col("funded_ts") < midnight(last + dt.timedelta(days=7))))
        .groupBy(key_form("employee_code").alias("employee_code"), monday_of(F.col("funded_ts")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("fundings"))
    )
    before = Window.partitionBy("employee_code").orderBy("week_start").rowsBetween(-TRAILING_WEEKS, -1)
    measures = ["appraisals", "fundings"]
    history = (
        weeks.join(fundings, ["employee_code", "week_start"], "left").fillna(0, ["fundings"])
        .withColumns({f"{m}_before": F.avg(m).over(before) for m in measures})
        .where(F.col("week_start") >= F.lit(first))
    )
    return history.select("employee_code", "week_start", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_before").alias("trailing_average"))
        for m in measures
    ]))).where(F.col("value") < F.col("trailing_average"))


def agent_trend_alerts_job(spark: SparkSession, source_dir: str, first_week=FIRST_ALERT_WEEK,
                           last_week=LAST_ALERT_WEEK) -> DataFrame:
    src = Sources(spark, source_dir)
    return agent_trend_alerts(src.activity, src.loans, agents_of(src.roster), first_week, last_week)
