"""New leads per team and day for the next two weeks, to plan how many agents must be at work.

A team's level is its mean number of leads a week over the last weeks. The
weekdays' shares of a week come from all teams together: one team has too few
leads on each weekday to tell its pattern from chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import midnight, to_date
from paceboard.functions.keys import key_form, label
from paceboard.operators.roster import agents_of
from paceboard.plans.event_loans import distinct_events
from paceboard.sources.readers import Sources

FORECAST_AS_OF = "2025-12-15"
FORECAST_DAYS = 14
LEARNING_WEEKS = 8


def team_lead_forecast(activity: DataFrame, agents: DataFrame, as_of=FORECAST_AS_OF, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``team, day, expected_leads`` for every team with an active Plus-division agent.

    Uses only events recorded before as_of 00:00. A log that starts later than the
    learning weeks is used from its first whole week on.
    """
    today = to_date(as_of)
    known = activity.where((F.col("recorded_ts") < midnight(today)) & (F.col("event_ts") < midnight(today)))
    first = known.select(F.min("event_ts")).scalar().cast("date")
    weeks = F.greatest(F.lit(1), F.least(F.lit(LEARNING_WEEKS), F.floor(F.datediff(F.lit(today), first) / 7)))
    recent = known.where(F.col("event_ts") >= midnight(today - dt.timedelta(days=7 * LEARNING_WEEKS)))
    leads = distinct_events(recent, (cfg.web_lead_event, cfg.router_call_event), {"employee_code": key_form("employee_code"), "day": F.col("event_ts").cast("date")})
    staff = agents.where(F.col("active") & F.col("plus_scope") & F.col("team").isNotNull()).select("employee_code", label("team").alias("team"))
    # Counted by agent and day before the roster is joined, so a busy agent's leads meet it as a few rows.
    counts = leads.where(F.col("day") >= F.date_sub(F.lit(today), (7 * weeks).cast("int"))).groupBy("employee_code", "day").count().join(staff, "employee_code").groupBy(
        "team", F.weekday("day").alias("weekday")).agg(F.sum("count").alias("leads"))

    levels = counts.groupBy("team").agg((F.sum("leads") / weeks).alias("weekly"))
    shares = counts.groupBy("weekday").agg(F.sum("leads").alias("day_leads"))
    total = counts.select(F.sum("leads")).scalar()
    ahead = staff.select("team").distinct().withColumn("day", F.explode(F.sequence(F.lit(today), F.lit(today + dt.timedelta(days=FORECAST_DAYS - 1))))).withColumn("weekday", F.weekday("day"))
    return ahead.join(levels, "team", "left").join(shares, "weekday", "left").select(
        "team", "day", F.coalesce(F.col("weekly") * F.col("day_leads") / total, F.lit(0.0)).alias("expected_leads"))


def team_lead_forecast_job(spark: SparkSession, source_dir: str, as_of=FORECAST_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return team_lead_forecast(src.activity, agents_of(src.roster), as_of)
