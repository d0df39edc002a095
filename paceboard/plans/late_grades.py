"""Weekly appraisal grades that later events would have changed.

The Monday report grades the week before from the events that had arrived by then.
Events that arrive later still belong to their week. So every week has two
results: as known on that Monday, and as known now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod, monday_of, to_date
from paceboard.functions.keys import key_form, label
from paceboard.operators import targets as tg
from paceboard.operators.roster import agents_of
from paceboard.sources.readers import Sources

FIRST_WEEK = "2025-09-01"
LAST_WEEK = "2026-01-26"


def late_grade_changes(activity: DataFrame, agents: DataFrame, targets: DataFrame, first_week=FIRST_WEEK, last_week=LAST_WEEK,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Agents and weeks whose appraisal grade differs between Monday's report and today's knowledge.

    One pass over the log counts both. Only weeks with late appraisal events can
    differ, so all others are left out before the roster and the targets are joined.
    """
    first, last = to_date(first_week), to_date(last_week)
    if first.weekday() or last.weekday():
        raise ValueError("first_week and last_week must be Mondays")
    week = monday_of(F.col("activity_date"))
    in_time = F.col("recorded_ts") < F.date_add(week, 7).cast("timestamp_ntz")
    counts = (
        activity.where(F.col("activity_date").between(F.lit(first), F.lit(last + dt.timedelta(days=6))) & label("event_name").isin(*cfg.appraisal_events))
        .groupBy(key_form("employee_code").alias("employee_code"), week.alias("week_start"))
        .agg(F.count_if(in_time).alias("reported_appraisals"), F.count("*").alias("final_appraisals"))
        .where("final_appraisals > reported_appraisals")
    )
    graded = agents.where(F.col("active") & F.col("refi_scope")).select("employee_code", label("division").alias("division"))
    # Every report on a Monday uses the whole weekly target.
    tiers = tg.prorated_targets(targets, ReportPeriod.for_date(first + dt.timedelta(days=7), cfg)).select(
        label("division").alias("division"), "tier", label("tier").alias("tier_key"), F.col("appraisal_week_target").alias("target"))
    pairs = counts.join(graded, "employee_code").join(tiers, "division")
    best = {name: tg.best_tier(tg.tier_points(F.col("tier_key"), F.col(f"{name}_appraisals"), F.col("target"), cfg), F.col("target"), F.col("tier")) for name in ("reported", "final")}
    points = pairs.groupBy("employee_code", "week_start", "reported_appraisals", "final_appraisals").agg(
        *[(-tier["neg_points"]).alias(f"{name}_points") for name, tier in best.items()])
    return points.where(~F.col("reported_points").eqNullSafe(F.col("final_points")))


def late_grade_changes_job(spark: SparkSession, source_dir: str, first_week=FIRST_WEEK, last_week=LAST_WEEK) -> DataFrame:
    src = Sources(spark, source_dir)
    return late_grade_changes(src.activity, agents_of(src.roster), src.targets, first_week, last_week)
