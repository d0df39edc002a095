"""The agent scorecard and the report parts it is assembled from.

Each ``*_job(spark, source_dir, ...)`` reads the raw tables of one source
folder with declared schemas and returns a lazy DataFrame. Only the cohorts'
range of loan numbers, two values, is read while the plan is built. The as-of date is a literal, so every period bound is constant
folded and pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_AS_OF, DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod
from paceboard.functions.keys import label
from paceboard.operators import activity as act
from paceboard.operators import loans as ln
from paceboard.operators import phone as ph
from paceboard.operators import targets as tg
from paceboard.operators.roster import agents_of
from paceboard.sources.readers import Sources

SCORECARD_COLUMNS = [
    "agent_name", "employee_code", "division", "team",
    "net_web_leads", "net_router_leads", "credit_pulls", "pitches", "appraisals_week",
    "outbounds", "talk_hours", "opt_outs", "open_loans", "appraisals_month", "funded_month",
    "headcount", "preip_cohort", "funded_since", "preip_cohort_other", "funded_since_other",
    "funded_target", "funded_points", "funded_tier",
    "appraisal_month_target", "appraisal_month_points", "appraisal_month_tier",
    "appraisal_week_target", "appraisal_week_points", "appraisal_week_tier",
]
ZERO_FILLED = ["outbounds", "opt_outs", "open_loans", "appraisals_month", "funded_month", "headcount"]
POINT_COLUMNS = ["funded_points", "appraisal_month_points", "appraisal_week_points"]
GRADE_COLUMNS = [f"{m}_{part}" for m in ("funded", "appraisal_month", "appraisal_week")
                 for part in ("target", "points", "tier")]


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def scorecard_from(src: Sources, period: ReportPeriod, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scorecard per active Refi Plus agent, unordered.

    Facts are reduced to one row per code before they meet the spine: one
    aggregation over the loans serves month production, pipeline and
    opt-outs; one pass serves both cohorts; and the final per-agent
    aggregation grades all three metrics, so no fact is scanned twice. Every right side of the final left joins is at agent (or
    team) grain, so the joins never multiply spine rows and Spark can
    broadcast them under its size threshold.
    """
    agents = agents_of(src.roster, cfg)
    weekly = act.weekly_lead_activity(src.activity, agents, period, cfg)

    excluded = [c.rstrip(" ").upper() for c in cfg.excluded_codes]
    keep = ~F.col("employee_code").isin(excluded) if excluded else F.lit(True)
    division = F.lower(F.col("division"))
    for pattern in cfg.excluded_division_patterns:
        keep = keep & ~F.coalesce(division.contains(pattern), F.lit(False))
    spine = weekly.where(keep)

    # Agents without calls get their zeros when the card is put together.
    phone = ph.agent_phone_totals(ph.phone_totals(ph.phone_dedup(
        ph.phone_calls(agents, src.phone_snapshots, src.talk_daily, period, cfg))))
    measures = ln.agent_loan_measures(src.loans, period, cfg)
    cohorts = ln.agent_cohort_measures(src.loans, period, cfg)
    heads = act.team_headcount(src.activity, agents, period, cfg).select(
        F.col("team").alias("_team_key"), "headcount")

    with_facts = (
        spine.join(measures, "employee_code", "left")
        .join(phone, "employee_code", "left")
        .join(heads, label(spine["team"]) == heads["_team_key"], "left")
        .join(cohorts, "employee_code", "left")
    )
    # Grade in the same pass: each agent row meets its division's (broadcast)
    # tiers, and one aggregation per agent keeps the best tier of each metric.
    tiers = F.broadcast(tg.prorated_targets(src.targets, period).select(
        label("division").alias("_division"), F.col("tier").alias("_tier"), label("tier").alias("_tier_key"),
        "funded_target", "appraisal_month_target", "appraisal_week_target"))
    has_core = F.coalesce(F.col("core_rows"), F.lit(0)) > 0
    pairs = with_facts.join(tiers, label(with_facts["division"]) == tiers["_division"], "left")
    specs = [
        (F.when(has_core, F.col("funded_month")), "funded_target", "funded"),
        (F.when(has_core, F.col("appraisals_month")), "appraisal_month_target", "appraisal_month"),
        (F.col("appraisals_week"), "appraisal_week_target", "appraisal_week"),
    ]
    carried = [c for c in SCORECARD_COLUMNS if c not in GRADE_COLUMNS and c != "employee_code"]
    graded = pairs.groupBy("employee_code").agg(
        *[F.any_value(c).alias(c) for c in carried],
        *[tg.best_tier(tg.tier_points(F.col("_tier_key"), actual, F.col(t), cfg), F.col(t), F.col("_tier"))
          .alias(f"_{p}") for actual, t, p in specs],
    )
    zero_hours = F.lit(0).cast(ph.HOURS_TYPE)
    grade_cols = {}
    for _, _, p in specs:
        grade_cols[f"{p}_target"] = (-F.col(f"_{p}.neg_target")).alias(f"{p}_target")
        grade_cols[f"{p}_points"] = (-F.col(f"_{p}.neg_points")).alias(f"{p}_points")
        grade_cols[f"{p}_tier"] = F.col(f"_{p}.tier").alias(f"{p}_tier")
    return graded.select(
        *[
            grade_cols[c] if c in grade_cols
            else _zero(c) if c in ZERO_FILLED
            else F.coalesce(F.col("talk_hours"), zero_hours).alias("talk_hours") if c == "talk_hours"
            else F.col(c)
            for c in SCORECARD_COLUMNS
        ]
    )


def report_order(df: DataFrame) -> DataFrame:
    """Team, name, code; case-insensitive, nulls first."""
    return df.orderBy(*[F.lower(F.col(c)).asc_nulls_first() for c in ("team", "agent_name", "employee_code")])


def _period(as_of, cfg=DEFAULT_CONFIG) -> ReportPeriod:
    return ReportPeriod.for_date(as_of, cfg)


def _cfg(excluded_codes) -> ReportConfig:
    return DEFAULT_CONFIG.with_excluded_codes(excluded_codes)


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def agent_scorecard_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        excluded_codes=()) -> DataFrame:
    cfg = _cfg(excluded_codes)
    return report_order(scorecard_from(Sources(spark, source_dir), _period(as_of, cfg), cfg))


def mtd_production_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return ln.mtd_production(src.loans, agents_of(src.roster), _period(as_of))


def mtd_production_other_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return ln.mtd_production_other(src.loans, agents_of(src.roster), _period(as_of))


def pullthrough_cohort_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return ln.pullthrough_cohort(src.loans, agents_of(src.roster), _period(as_of), "core")


def pullthrough_cohort_other_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return ln.pullthrough_cohort(src.loans, agents_of(src.roster), _period(as_of), "other")


def pullthrough_rate_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Core and other pull-through side by side; a rate is null for a missing or empty cohort."""
    src = Sources(spark, source_dir)
    agents, period = agents_of(src.roster), _period(as_of)
    def rate(num, den):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return ln.plus_cohorts(src.loans, agents, period).select(
        "employee_code", "preip_cohort", "funded_since",
        rate("funded_since", "preip_cohort").alias("rate"),
        "preip_cohort_other", "funded_since_other",
        rate("funded_since_other", "preip_cohort_other").alias("rate_other"),
    )


def open_loans_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return ln.open_loans(src.loans, agents_of(src.roster))


def opt_outs_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ln.opt_outs(Sources(spark, source_dir).loans, _period(as_of))


def weekly_lead_activity_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return act.weekly_lead_activity(src.activity, agents_of(src.roster), _period(as_of))


def team_headcount_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return act.team_headcount(src.activity, agents_of(src.roster), _period(as_of))


def phone_daily_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return ph.phone_daily(agents_of(src.roster), src.phone_snapshots, src.talk_daily, _period(as_of))


def phone_dedup_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ph.phone_dedup(phone_daily_job(spark, source_dir, as_of))


def phone_totals_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ph.phone_totals(phone_dedup_job(spark, source_dir, as_of))


def prorated_targets_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tg.prorated_targets(Sources(spark, source_dir).targets, _period(as_of))


def _mtd_and_targets(spark, source_dir, as_of):
    src = Sources(spark, source_dir)
    period = _period(as_of)
    return src, period, ln.mtd_production(src.loans, agents_of(src.roster), period), \
        tg.prorated_targets(src.targets, period)


def tier_funded_month_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, mtd, prorated = _mtd_and_targets(spark, source_dir, as_of)
    return tg.tier_funded_month(mtd, prorated)


def tier_appraisal_month_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, mtd, prorated = _mtd_and_targets(spark, source_dir, as_of)
    return tg.tier_appraisal_month(mtd, prorated)


def tier_appraisal_week_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    period = _period(as_of)
    weekly = act.weekly_lead_activity(src.activity, agents_of(src.roster), period)
    return tg.tier_appraisal_week(weekly, tg.prorated_targets(src.targets, period))


def team_ranking_job(spark, source_dir, as_of=DEFAULT_AS_OF, excluded_codes=()) -> DataFrame:
    cfg = _cfg(excluded_codes)
    card = scorecard_from(Sources(spark, source_dir), _period(as_of, cfg), cfg)
    return team_ranking(card)


def team_ranking(card: DataFrame) -> DataFrame:
    """Teams ranked by scorecard points per counted head.

    The rank is global, but it runs over one row per team, after the
    per-team aggregation, so the single-partition window stays small.
    """
    from pyspark.sql import Window

    points = sum(F.coalesce(F.col(c), F.lit(0)) for c in POINT_COLUMNS)
    teams = card.groupBy(label("team").alias("team")).agg(
        F.sum(points).cast("bigint").alias("points"),
        F.max("headcount").alias("headcount"),
    )
    per_head = F.when(F.col("headcount") != 0, F.col("points").cast("double") / F.col("headcount").cast("double"))
    ranked = teams.withColumn("points_per_head", per_head)
    return ranked.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("points_per_head").desc_nulls_last())))


def reporting_calendar_job(spark, source_dir) -> DataFrame:
    """Reporting periods for every as-of date on which the activity log has events."""
    from paceboard.functions.calendar import reporting_calendar

    dates = (
        Sources(spark, source_dir).activity.where(F.col("activity_date").isNotNull())
        .select(F.col("activity_date").alias("as_of")).distinct()
    )
    return reporting_calendar(dates)
