"""Activity-log analytics: lead flow over time, feed mix, lateness and response."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_AS_OF, DEFAULT_CONFIG
from paceboard.functions.calendar import ReportPeriod, micros_between, midnight, monday_of, to_date
from paceboard.functions.keys import is_core_program, key_form, label, trimmed_label
from paceboard.operators import activity as act
from paceboard.operators.roster import agents_of
from paceboard.operators.stats import exact_median, null_safe_join
from paceboard.sources.readers import Sources

FIRST_WEEK = "2025-09-01"
LAST_WEEK = "2026-01-26"


def daily_net_leads(activity: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Net and gross lead flow per code and day, transfers included, no roster filter."""
    name, channel = label("event_name"), label("channel")
    web = F.coalesce(channel == cfg.web_channel, F.lit(False))
    router = F.coalesce(channel != cfg.web_channel, F.lit(False))
    return (
        activity.where(F.col("activity_date").isNotNull())
        .groupBy(key_form("employee_code").alias("employee_code"), "activity_date")
        .agg(
            act.net_web_leads(cfg).alias("net_web_leads"),
            act.net_router_leads(cfg).alias("net_router_leads"),
            F.count_if(web & (name == cfg.web_lead_event)).alias("gross_web_leads"),
            F.count_if(router & (name == cfg.router_call_event)).alias("gross_router_leads"),
            F.count_if(name == cfg.transfer_in_event).alias("transfers_in"),
            F.count_if(name == cfg.transfer_out_event).alias("transfers_out"),
        )
    )


def channel_class(cfg=DEFAULT_CONFIG):
    return (F.when(F.col("channel").isNull(), F.lit("none"))
            .when(label("channel") == cfg.web_channel, F.lit("web"))
            .otherwise(F.lit("other")))


def event_name_counts(activity: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Daily event mix by normalised event name and channel class."""
    return activity.groupBy(
        "activity_date", trimmed_label("event_name").alias("event_key"), channel_class(cfg).alias("channel_class"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct(key_form("employee_code")).alias("agents"),
    )


def week_starts(first_week, last_week) -> list[dt.date]:
    first, last = to_date(first_week), to_date(last_week)
    return [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


def weekly_agent_history(activity: DataFrame, agents: DataFrame, first_week=FIRST_WEEK,
                         last_week=LAST_WEEK, cfg=DEFAULT_CONFIG, scope: str = "refi_scope") -> DataFrame:
    """Week-by-week measures per active agent in ``scope``, also for weeks without events.

    Events are aggregated per (code, week) once; each agent's weeks are
    generated with ``sequence`` on its own row, so there is no cross join.
    """
    first, last = to_date(first_week), to_date(last_week)
    in_range = F.col("activity_date").between(F.lit(first), F.lit(last + dt.timedelta(days=6)))
    counts = (
        activity.where(in_range)
        .groupBy(key_form("employee_code").alias("employee_code"), monday_of(F.col("activity_date")).alias("week_start"))
        .agg(*act.lead_measures(cfg))
    )
    spine = agents.where(F.col("active") & F.col(scope)).select(
        "employee_code",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return spine.join(counts, ["employee_code", "week_start"], "left").select(
        "employee_code", "week_start", *act.zero_filled(act.LEAD_MEASURES))


def late_activity_report(activity: DataFrame) -> DataFrame:
    """Events recorded on or after the Monday the weekly report for their week ran."""
    week = monday_of(F.col("event_ts"))
    rows = activity.select(
        key_form("employee_code").alias("employee_code"), week.alias("week_start"), "event_ts", "recorded_ts")
    late = F.col("recorded_ts") >= F.date_add(F.col("week_start"), 7).cast("timestamp_ntz")
    delay_hours = micros_between("event_ts", "recorded_ts").cast("double") / 3.6e9
    return (
        rows.groupBy("employee_code", "week_start")
        .agg(F.count_if(late).alias("late_events"),
             F.count(F.lit(1)).alias("events"),
             F.max(F.when(late, delay_hours)).alias("max_delay_hours"))
        .where(F.col("late_events") > 0)
        .select("employee_code", "week_start", "late_events", "events", "max_delay_hours")
    )


def lead_response_time(activity: DataFrame, cfg=DEFAULT_CONFIG, response_days: int = 7) -> DataFrame:
    """How quickly each code follows a lead with a credit pull, per code and week.

    The response of a lead is the earliest credit pull of the same code at or
    after it and less than ``response_days`` later. Everything is keyed by
    (code, day), so a busy agent's history spreads over all of its days:

    * a pull later on the lead's own day is found by a window over that day's
      leads and pulls;
    * a pull on a later day is the first pull of one of the next
      ``response_days`` days. A window over one row per code and day finds the
      earliest of those, and each lead takes it if it is still in time.

    Repeated leads are counted once per copy.
    """
    name = label("event_name")
    base = activity.where(F.col("employee_code").isNotNull()).select(
        key_form("employee_code").alias("employee_code"), "event_ts", name.alias("_name"),
        F.col("event_ts").cast("date").alias("_day"))
    leads = (
        base.where(F.col("_name").isin(cfg.web_lead_event, cfg.router_call_event))
        .groupBy("employee_code", "_day", "event_ts").agg(F.count(F.lit(1)).alias("_copies"))
    )
    pulls = base.where(F.col("_name") == cfg.credit_pull_event).select("employee_code", "_day", "event_ts")

    # Same day: look ahead from each lead to the next pull of its day.
    rows = leads.select("employee_code", "_day", "event_ts", "_copies", F.lit(0).alias("_kind")).unionByName(
        pulls.select("employee_code", "_day", "event_ts", F.lit(None).cast("bigint").alias("_copies"),
                     F.lit(1).alias("_kind")))
    ahead = Window.partitionBy("employee_code", "_day").orderBy("event_ts", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    same_day = (
        rows.withColumn("_same_day", F.min(F.when(F.col("_kind") == 1, F.col("event_ts"))).over(ahead))
        .where(F.col("_kind") == 0)
        .select("employee_code", "_day", "event_ts", "_copies", "_same_day")
    )

    # Later days: the earliest pull of the next response_days days, on one row per code and day.
    day_number = F.datediff(F.col("_day"), F.lit(dt.date(1970, 1, 1)))
    next_days = Window.partitionBy("employee_code").orderBy("_number").rangeBetween(1, int(response_days))
    later = (
        rows.groupBy("employee_code", "_day").agg(F.min(F.when(F.col("_kind") == 1, F.col("event_ts"))).alias("_first_pull"))
        .withColumn("_number", day_number)
        .select("employee_code", "_day", F.min("_first_pull").over(next_days).alias("_next_pull"))
        .where(F.col("_next_pull").isNotNull())
    )
    horizon = F.col("event_ts") + F.expr(f"INTERVAL {int(response_days)} DAYS")
    answered = (
        same_day.join(later, ["employee_code", "_day"], "left")
        .withColumn("_later", F.when(F.col("_next_pull") < horizon, F.col("_next_pull")))
        .withColumn("_pull_ts", F.coalesce(F.col("_same_day"), F.col("_later")))
        .withColumn("week_start", monday_of(F.col("event_ts")))
        .withColumn("_minutes", micros_between("event_ts", "_pull_ts").cast("double") / 6e7)
    )
    counts = answered.groupBy("employee_code", "week_start").agg(
        F.sum("_copies").alias("leads"),
        F.sum(F.when(F.col("_pull_ts").isNotNull(), F.col("_copies")).otherwise(F.lit(0))).alias("answered"))
    median = exact_median(answered, ["employee_code", "week_start"], "_minutes", 60.0, "median_minutes", "_copies")
    return null_safe_join(counts, median, ["employee_code", "week_start"], "left").select(
        "employee_code", "week_start", "leads", "answered", "median_minutes")


def orphan_activity(activity: DataFrame, agents: DataFrame) -> DataFrame:
    """Activity codes matching no conformed agent (quarantined codes included).

    Events are aggregated per code before the anti-join, which then runs at
    code grain.
    """
    known = agents.select("employee_code")
    per_code = (
        activity.where(F.col("employee_code").isNotNull())
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_event_ts"),
             F.max("event_ts").alias("last_event_ts"), F.count_distinct("user_id").alias("user_ids"))
    )
    return per_code.join(known, "employee_code", "left_anti")


def approx_team_headcount(activity: DataFrame, agents: DataFrame, period: ReportPeriod,
                          rsd: float = 0.01, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Team headcount estimated with HyperLogLog++ sketches (relative error ``rsd``).

    Lead events meet the short list of candidates and go straight into one
    sketch per team; distinct users are never listed.
    """
    candidates = agents.where(F.col("active") & F.col("plus_scope")).select("user_id", "team")
    counted = act.lead_events(activity, period.week_start, cfg).join(candidates, "user_id", "inner")
    return counted.groupBy(label("team").alias("team")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("headcount_estimate"))


def appraisal_reconciliation(activity: DataFrame, loans: DataFrame, agents: DataFrame,
                             period: ReportPeriod, cfg=DEFAULT_CONFIG) -> DataFrame:
    """The week's appraisal events against appraisal orders on core loans, per agent."""
    weekly = act.weekly_lead_activity(activity, agents, period, cfg)
    start, end = midnight(period.week_start), midnight(period.week_end + dt.timedelta(days=1))
    orders = (
        loans.where(is_core_program("program", cfg) & (F.col("appraisal_ts") >= start) & (F.col("appraisal_ts") < end))
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(F.count(F.lit(1)).alias("appraisals_loans"))
    )
    return weekly.join(orders, "employee_code", "left").select(
        "employee_code",
        F.col("appraisals_week").alias("appraisals_events"),
        F.coalesce(F.col("appraisals_loans"), F.lit(0).cast("bigint")).alias("appraisals_loans"),
    ).withColumn("difference", F.col("appraisals_events") - F.col("appraisals_loans"))


def goal_streaks(history: DataFrame, agents: DataFrame, targets: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Longest and current runs of consecutive weeks meeting the full weekly Goal.

    Runs are found with the gaps-and-islands rule: within an agent, consecutive
    met weeks share ``week_index - row_number``. Windows run per agent over
    one row per week, a size bounded by the requested week range.
    """
    goals = (
        targets.where(label("tier") == cfg.goal_tier)
        .groupBy(label("division").alias("_division"))
        .agg(F.max("appraisal_week").alias("goal"))
    )
    agent_goal = agents.select("employee_code", label("division").alias("_division")).join(
        F.broadcast(goals), "_division", "left").select("employee_code", "goal")
    weeks = history.join(agent_goal, "employee_code", "left")
    met = weeks.where(F.col("goal").isNotNull() & (F.col("appraisals_week") >= F.col("goal")))
    index = F.floor(F.datediff(F.col("week_start"), F.lit(dt.date(1970, 1, 5))) / 7)
    islands = met.withColumn("_i", index).withColumn(
        "_island", F.col("_i") - F.row_number().over(Window.partitionBy("employee_code").orderBy("_i")))
    runs = islands.groupBy("employee_code", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.max("week_start").alias("_end"))
    stats = runs.groupBy("employee_code").agg(
        F.max("_len").alias("longest_streak"),
        F.max_by("_len", "_end").alias("_latest_len"),
        F.max("_end").alias("_latest_end"),
    )
    everyone = weeks.groupBy("employee_code").agg(
        F.first("goal", ignorenulls=True).alias("goal"),
        F.count_if(F.coalesce(F.col("appraisals_week") >= F.col("goal"), F.lit(False))).alias("weeks_met"),
        F.max("week_start").alias("_last_week"),
    )
    out = everyone.join(stats, "employee_code", "left")
    has_goal = F.col("goal").isNotNull()
    return out.select(
        "employee_code",
        F.col("goal").cast("int").alias("goal"),
        F.when(has_goal, F.col("weeks_met")).alias("weeks_met"),
        F.when(has_goal, F.coalesce(F.col("longest_streak"), F.lit(0).cast("bigint"))).alias("longest_streak"),
        F.when(has_goal, F.when(F.col("_latest_end") == F.col("_last_week"), F.col("_latest_len"))
               .otherwise(F.lit(0).cast("bigint"))).alias("current_streak"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def daily_net_leads_job(spark, source_dir) -> DataFrame:
    return daily_net_leads(Sources(spark, source_dir).activity)


def event_name_counts_job(spark, source_dir) -> DataFrame:
    return event_name_counts(Sources(spark, source_dir).activity)


def weekly_agent_history_job(spark, source_dir, first_week=FIRST_WEEK, last_week=LAST_WEEK) -> DataFrame:
    src = Sources(spark, source_dir)
    return weekly_agent_history(src.activity, agents_of(src.roster), first_week, last_week)


def late_activity_report_job(spark, source_dir) -> DataFrame:
    return late_activity_report(Sources(spark, source_dir).activity)


def lead_response_time_job(spark, source_dir) -> DataFrame:
    return lead_response_time(Sources(spark, source_dir).activity)


def orphan_activity_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return orphan_activity(src.activity, agents_of(src.roster))


def approx_team_headcount_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return approx_team_headcount(src.activity, agents_of(src.roster), ReportPeriod.for_date(as_of))


def appraisal_reconciliation_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return appraisal_reconciliation(src.activity, src.loans, agents_of(src.roster), ReportPeriod.for_date(as_of))


def goal_streaks_job(spark, source_dir, first_week=FIRST_WEEK, last_week=LAST_WEEK) -> DataFrame:
    src = Sources(spark, source_dir)
    agents = agents_of(src.roster)
    history = weekly_agent_history(src.activity, agents, first_week, last_week)
    return goal_streaks(history, agents, src.targets)
