"""Scorecards for many as-of dates in one plan.

A backfill needs one scorecard per day over a range. Running the one-date
plan per day would scan every input once per date. Here each fact is reduced
once to the grain its window rule needs (code and day, code and loan
number, user), and a small table derived from the requested dates, at most
31 rows per date, maps each day onto the as-of dates whose window holds it.
That table is built from the parameters alone, so its size is bounded by
the request, not by the data, and it is broadcast. Prorated targets are
computed from each row's as_of with the calendar's column expressions, so
targets never meet the dates in a cross join.

Each rule is the one of the single-date report (see ``report.py``):
the weekly window on activity and phone days, the midnight-bounded windows
on exit and pre-process times, month production with no upper bound, and
headcount from week_start onward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import (
    ReportPeriod, midnight, month_fraction_expr, week_fraction_expr,
)
from paceboard.functions.keys import is_core_program, is_other_program, key_form, label
from paceboard.operators import activity as act
from paceboard.operators import loans as ln
from paceboard.operators import phone as ph
from paceboard.operators.roster import agents_of
from paceboard.operators.targets import best_tier, tier_points
from paceboard.plans.report import GRADE_COLUMNS, SCORECARD_COLUMNS, ZERO_FILLED
from paceboard.sources.readers import Sources

DAY_MAP_SCHEMA = "day date, as_of date, midnight_only boolean"


def _days(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _day_map(spark: SparkSession, rows) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, DAY_MAP_SCHEMA))


def week_day_map(spark, periods) -> DataFrame:
    """(day, as_of) for every day of each as_of's report week."""
    return _day_map(spark, [(day, p.as_of, False) for p in periods for day in _days(p.week_start, p.week_end)])


def midnight_bounded_map(spark, periods, start_attr: str, end_attr: str) -> DataFrame:
    """(day, as_of, midnight_only) for a window from start 00:00 to end 00:00 inclusive."""
    rows = []
    for p in periods:
        start, end = getattr(p, start_attr), getattr(p, end_attr)
        rows += [(day, p.as_of, False) for day in _days(start, end - dt.timedelta(days=1))]
        rows.append((end, p.as_of, True))
    return _day_map(spark, rows)


def _on_day(df: DataFrame, day_col: str, midnight_col: str | None, day_map: DataFrame) -> DataFrame:
    cond = df[day_col] == day_map["day"]
    if midnight_col is not None:
        cond = cond & (~day_map["midnight_only"] | df[midnight_col])
    return df.join(day_map, cond, "inner").drop("day", "midnight_only")


def _day_and_midnight(ts_col: str):
    day = F.col(ts_col).cast("date")
    return day.alias("_day"), (F.col(ts_col) == day.cast("timestamp_ntz")).alias("_midnight")


def scorecards_for_dates(src: Sources, dates, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``as_of`` plus the scorecard columns, for every date in ``dates``."""
    spark = src.spark
    periods = [ReportPeriod.for_date(d, cfg) for d in sorted(set(dates))]
    as_ofs = [p.as_of for p in periods]
    agents = agents_of(src.roster, cfg)
    week_map = week_day_map(spark, periods)
    first_week, last_week = min(p.week_start for p in periods), max(p.week_end for p in periods)
    key = key_form("employee_code").alias("employee_code")

    # Spine: active Refi Plus agents outside the excluded codes and divisions, once per date.
    excluded = [c.rstrip(" ").upper() for c in cfg.excluded_codes]
    keep = F.col("active") & F.col("refi_scope")
    if excluded:
        keep = keep & ~F.col("employee_code").isin(excluded)
    for pattern in cfg.excluded_division_patterns:
        keep = keep & ~F.coalesce(F.lower(F.col("division")).contains(pattern), F.lit(False))
    spine = agents.where(keep).select(
        "agent_name", "employee_code", "division", "team",
        F.explode(F.array(*[F.lit(d) for d in as_ofs])).alias("as_of"))

    # Weekly lead flow: per code and day, then per code and as_of.
    daily = (
        src.activity.where(F.col("activity_date").between(F.lit(first_week), F.lit(last_week)))
        .groupBy(key, "activity_date").agg(*act.lead_measures(cfg))
    )
    weekly = _on_day(daily, "activity_date", None, week_map).groupBy("employee_code", "as_of").agg(
        *[F.sum(c).alias(c) for c in act.LEAD_MEASURES])

    # Phone: deduplicate per phone name, extension and day once, then sum per week.
    refi = agents.where(F.col("active") & F.col("refi_scope")).select(
        "employee_code", F.col("extension").alias("_agent_ext"))
    in_weeks = F.col("call_date").between(F.lit(first_week), F.lit(last_week))
    snaps = src.phone_snapshots.where(in_weeks).select("extension", "agent_name", "call_date", "outbound_count")
    talk = src.talk_daily.where(in_weeks).select(
        F.col("extension").alias("_talk_ext"), F.col("call_date").alias("_talk_date"), "talk_seconds")
    attached = refi.join(snaps, refi["_agent_ext"] == snaps["extension"], "inner")
    with_talk = attached.join(
        talk, (attached["extension"] == talk["_talk_ext"]) & (attached["call_date"] == talk["_talk_date"]), "left"
    ).select(
        "agent_name", "employee_code", "call_date", "extension",
        F.coalesce(F.col("outbound_count"), F.lit(0).cast("bigint")).alias("outbounds"),
        F.coalesce(F.col("talk_seconds"), F.lit(0).cast("bigint")).alias("talk_seconds"))
    per_day = ph.phone_dedup(with_talk).groupBy("employee_code", "call_date").agg(
        F.sum("outbounds").alias("outbounds"), F.sum("talk_seconds").alias("talk_seconds"))
    phone = _on_day(per_day, "call_date", None, week_map).groupBy("employee_code", "as_of").agg(
        F.sum("outbounds").alias("outbounds"),
        ph.seconds_to_hours(F.sum("talk_seconds")).alias("talk_hours"))

    # Loans by code: month production for each distinct month start, pipeline, core presence.
    months = sorted({p.month_start for p in periods})
    core = is_core_program("program", cfg)
    is_open = (core & F.col("in_process_ts").isNotNull() & F.col("denied_ts").isNull()
               & F.col("funded_ts").isNull() & F.col("withdrawn_ts").isNull() & F.col("rescinded_ts").isNull())
    by_code = src.loans.groupBy(key).agg(
        F.count_if(core).alias("core_rows"),
        F.count_distinct(F.when(is_open, F.col("application_ts"))).alias("open_loans"),
        *[F.count_if(core & (F.col("funded_ts") >= midnight(m))).alias(f"_funded_{i}") for i, m in enumerate(months)],
        *[F.count_if(core & (F.col("appraisal_ts") >= midnight(m))).alias(f"_appraisals_{i}")
          for i, m in enumerate(months)],
    )
    month_index = F.lit(0)
    for i, m in enumerate(months):
        month_index = F.when(F.trunc(F.col("as_of"), "month") == F.lit(m), F.lit(i)).otherwise(month_index)

    # Opt-outs: exits between week_start 00:00 and week_end 00:00.
    exit_col = ln.exit_ts()
    exits = (
        src.loans.where(core & exit_col.between(midnight(first_week), midnight(last_week))
                        & (exit_col > F.col("approved_ts")))
        .select(key, *_exit_day_and_midnight())
        .groupBy("employee_code", "_day", "_midnight").agg(F.count(F.lit(1)).alias("_n"))
    )
    outs = _on_day(exits, "_day", "_midnight", midnight_bounded_map(spark, periods, "week_start", "week_end")) \
        .groupBy("employee_code", "as_of").agg(F.sum("_n").alias("opt_outs"))

    # Cohorts: one aggregation gives each loan number's rows, fundings and cohort rows per day.
    cohort_lo, cohort_hi = min(p.cohort_start for p in periods), max(p.cohort_end for p in periods)
    other = is_other_program("program", cfg)
    in_cohort = F.coalesce((core | other) & F.col("pre_process_ts").between(midnight(cohort_lo), midnight(cohort_hi)), F.lit(False))
    # Two numbers, read at once so that the next scan can skip files by them.
    lowest, highest = src.loans.where(in_cohort).agg(F.min("loan_id"), F.max("loan_id")).first()
    day, at_midnight = _day_and_midnight("pre_process_ts")
    per_loan = (
        src.loans.where(F.col("loan_id").between(lowest, highest) | (F.col("loan_id").isNull() & in_cohort))
        .groupBy(key, "loan_id", F.when(in_cohort, day).alias("_day"), F.when(in_cohort, at_midnight).alias("_midnight"))
        .agg(F.count_if(core).alias("m_core"), F.count_if(other).alias("m_other"), F.count(F.lit(1)).alias("k"), F.count("funded_ts").alias("f"))
        .groupBy("employee_code", "loan_id")
        .agg(F.sum("k").alias("k"), F.sum("f").alias("f"),
             F.collect_list(F.when(F.col("_day").isNotNull(), F.struct("_day", "_midnight", "m_core", "m_other"))).alias("_days"))
        .select("employee_code", "loan_id", "k", "f", F.inline("_days"))
    )
    per_loan = _on_day(per_loan, "_day", "_midnight", midnight_bounded_map(spark, periods, "cohort_start", "cohort_end"))
    no_id = F.col("loan_id").isNull()

    def cohort_sums(mc, suffix):
        has = F.max(F.col(mc)) > 0
        return [
            F.when(has, F.sum(F.when(no_id, F.col(mc)).otherwise(F.col(mc) * F.col("k")))).alias(f"preip_cohort{suffix}"),
            F.when(has, F.sum(F.when(no_id, F.lit(0)).otherwise(F.col(mc) * F.col("f")))).alias(f"funded_since{suffix}"),
        ]

    cohorts = per_loan.groupBy("employee_code", "as_of").agg(*cohort_sums("m_core", ""), *cohort_sums("m_other", "_other"))

    # Headcount: a candidate counts for every week_start at or before its last lead.
    week_starts = sorted({p.week_start for p in periods})
    takers = (
        src.activity.where(label("event_name").isin(cfg.router_call_event, cfg.web_lead_event)
                           & (F.col("event_ts") >= midnight(week_starts[0])) & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.max("event_ts").alias("_last"))
    )
    candidates_h = agents.where(F.col("active") & F.col("plus_scope")).select("user_id", label("team").alias("_team_key"))
    counted = candidates_h.join(takers, "user_id", "inner").select(
        "_team_key", "user_id",
        F.explode(F.filter(F.array(*[F.lit(w) for w in week_starts]),
                           lambda w: w.cast("timestamp_ntz") <= F.col("_last"))).alias("_week_start"))
    per_week = counted.groupBy("_team_key", "_week_start").agg(F.count_distinct("user_id").alias("headcount"))
    week_of = F.broadcast(spark.createDataFrame([(p.week_start, p.as_of) for p in periods],
                                                "_week_start date, as_of date"))
    heads = per_week.join(week_of, "_week_start", "inner").select(
        "_team_key", F.col("as_of").alias("_heads_as_of"), "headcount")

    # Assemble, then grade each (agent, as_of) against its division's tiers prorated for that date.
    base = (
        spine.join(weekly, ["employee_code", "as_of"], "left")
        .select("as_of", "agent_name", "employee_code", "division", "team", *act.zero_filled(act.LEAD_MEASURES))
        .join(by_code, "employee_code", "left")
        .withColumn("_month", month_index)
    )
    pick = lambda prefix: F.element_at(F.array(*[F.col(f"_{prefix}_{i}") for i in range(len(months))]),
                                       F.col("_month") + 1)
    has_core = F.coalesce(F.col("core_rows"), F.lit(0)) > 0
    base = base.select(
        "as_of", "agent_name", "employee_code", "division", "team", *act.LEAD_MEASURES, "open_loans",
        F.coalesce(pick("funded"), F.lit(0).cast("bigint")).alias("funded_month"),
        F.coalesce(pick("appraisals"), F.lit(0).cast("bigint")).alias("appraisals_month"),
        has_core.alias("_has_core"),
    )
    joined = (
        base.join(phone, ["employee_code", "as_of"], "left")
        .join(outs, ["employee_code", "as_of"], "left")
        .join(heads, (label(base["team"]) == heads["_team_key"]) & (base["as_of"] == heads["_heads_as_of"]), "left")
        .join(cohorts, ["employee_code", "as_of"], "left")
    )
    return _graded(joined, src.targets, cfg)


def _exit_day_and_midnight():
    exit_col = ln.exit_ts()
    day = exit_col.cast("date")
    return day.alias("_day"), (exit_col == day.cast("timestamp_ntz")).alias("_midnight")


def _graded(joined: DataFrame, targets: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Grade each (agent, as_of) row in the final per-row aggregation.

    Each row meets its division's broadcast tiers; targets are prorated from
    the row's own as_of, and one aggregation keeps every measure and the best
    tier of each metric.
    """
    tiers = F.broadcast(targets.select(
        label("division").alias("_division"), F.col("tier").alias("_tier"), label("tier").alias("_tier_key"),
        F.col("funded_month").alias("_t_funded"), F.col("appraisal_month").alias("_t_appraisal_month"),
        F.col("appraisal_week").alias("_t_appraisal_week")))
    pairs = joined.join(tiers, label(joined["division"]) == tiers["_division"], "left")
    mf, wf = month_fraction_expr(F.col("as_of")), week_fraction_expr(F.col("as_of"))
    specs = [
        (F.when(F.col("_has_core"), F.col("funded_month")), F.col("_t_funded") * mf, "funded"),
        (F.when(F.col("_has_core"), F.col("appraisals_month")), F.col("_t_appraisal_month") * mf, "appraisal_month"),
        (F.col("appraisals_week"), F.col("_t_appraisal_week") * wf, "appraisal_week"),
    ]
    carried = [c for c in SCORECARD_COLUMNS if c not in GRADE_COLUMNS and c != "employee_code"]
    graded = pairs.groupBy("employee_code", "as_of").agg(
        *[F.any_value(c).alias(c) for c in carried],
        *[best_tier(tier_points(F.col("_tier_key"), actual, target, cfg), target, F.col("_tier")).alias(f"_{p}")
          for actual, target, p in specs])
    zero_hours = F.lit(0).cast(ph.HOURS_TYPE)
    grade_cols = {}
    for _, _, p in specs:
        grade_cols[f"{p}_target"] = (-F.col(f"_{p}.neg_target")).alias(f"{p}_target")
        grade_cols[f"{p}_points"] = (-F.col(f"_{p}.neg_points")).alias(f"{p}_points")
        grade_cols[f"{p}_tier"] = F.col(f"_{p}.tier").alias(f"{p}_tier")
    return graded.select(
        "as_of",
        *[
            grade_cols[c] if c in grade_cols
            else F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in ZERO_FILLED
            else F.coalesce(F.col("talk_hours"), zero_hours).alias("talk_hours") if c == "talk_hours"
            else F.col(c)
            for c in SCORECARD_COLUMNS
        ],
    )


RANGE_START = "2026-01-01"
RANGE_END = "2026-01-31"


def scorecard_range_job(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                        excluded_codes=()) -> DataFrame:
    """Scorecards for every as-of date from start to end, computed in one plan and not stored."""
    first = ReportPeriod.for_date(start).as_of
    last = ReportPeriod.for_date(end).as_of
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    return scorecards_for_dates(Sources(spark, source_dir), dates, cfg)
