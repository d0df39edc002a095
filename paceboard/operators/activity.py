"""Lead flow, sales actions and headcount from the activity log.

Lead rules, with names and channels compared ignoring case and trailing spaces:

* net web leads: +1 per 'web lead' or 'transfer in' on channel 'web',
  -1 per 'transfer out' on 'web';
* net router leads: +1 per 'router call' or 'transfer in', -1 per
  'transfer out', on any non-null channel other than 'web' (empty included);
* null channels add to neither net;
* credit pulls, pitches and appraisals ('appraisal order' plus
  'initial scrub cleared') count on any channel.

Every row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod, midnight
from paceboard.functions.keys import key_form, label

LEAD_MEASURES = ["net_web_leads", "net_router_leads", "credit_pulls", "pitches", "appraisals_week"]


def _signed(channel_ok: Column, plus: Column, minus: Column) -> Column:
    return F.sum(F.when(channel_ok & plus, 1).when(channel_ok & minus, -1).otherwise(0))


def net_web_leads(cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    name, channel = label("event_name"), label("channel")
    web = F.coalesce(channel == cfg.web_channel, F.lit(False))
    return _signed(web, name.isin(cfg.web_lead_event, cfg.transfer_in_event),
                   name == cfg.transfer_out_event)


def net_router_leads(cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    name, channel = label("event_name"), label("channel")
    router = F.coalesce(channel != cfg.web_channel, F.lit(False))
    return _signed(router, name.isin(cfg.router_call_event, cfg.transfer_in_event),
                   name == cfg.transfer_out_event)


def lead_measures(cfg: ReportConfig = DEFAULT_CONFIG) -> list[Column]:
    """Aggregate expressions of the five weekly measures, one pass over the rows."""
    name = label("event_name")
    return [
        net_web_leads(cfg).alias("net_web_leads"),
        net_router_leads(cfg).alias("net_router_leads"),
        F.count_if(name == cfg.credit_pull_event).alias("credit_pulls"),
        F.count_if(name == cfg.pitch_event).alias("pitches"),
        F.count_if(name.isin(*cfg.appraisal_events)).alias("appraisals_week"),
    ]


def zero_filled(columns) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in columns]


def weekly_lead_activity(activity: DataFrame, agents: DataFrame, period: ReportPeriod,
                         cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report-week measures per active Refi Plus agent; agents without events get zeros.

    The week is a closed range of dates on activity_date, pushed into the scan.
    Events are aggregated per code first; the roster spine then left-joins the
    (small) per-agent result.
    """
    counts = (
        activity.where(F.col("activity_date").between(F.lit(period.week_start), F.lit(period.week_end)))
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(*lead_measures(cfg))
    )
    spine = agents.where(F.col("active") & F.col("refi_scope")).select(
        "agent_name", "employee_code", "division", "team")
    return spine.join(counts, "employee_code", "left").select(
        "agent_name", "employee_code", "division", "team", *zero_filled(LEAD_MEASURES))


def lead_events(activity: DataFrame, since, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """User id of every web lead and router call at or after ``since`` 00:00."""
    return activity.where(
        label("event_name").isin(cfg.router_call_event, cfg.web_lead_event)
        & (F.col("event_ts") >= midnight(since))
        & F.col("user_id").isNotNull()
    ).select("user_id")


def lead_takers(activity: DataFrame, since, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct user ids with a web lead or router call at or after ``since`` 00:00."""
    return lead_events(activity, since, cfg).distinct()


def team_headcount(activity: DataFrame, agents: DataFrame, period: ReportPeriod,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct active Plus-division agents per team who took a lead since week_start.

    Matches on user id, not employee code. There is no upper bound, so events
    after as_of count too.
    """
    candidates = agents.where(F.col("active") & F.col("plus_scope")).select("user_id", "team")
    counted = candidates.join(lead_takers(activity, period.week_start, cfg), "user_id", "left_semi")
    return counted.groupBy(label("team").alias("team")).agg(
        F.count_distinct("user_id").alias("headcount"))
