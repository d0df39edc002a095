"""Views derived from the scorecard: team rollups, pace, exclusions, week over week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_AS_OF, DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod, to_date
from paceboard.functions.keys import label
from paceboard.operators import loans as ln
from paceboard.operators import targets as tg
from paceboard.operators.roster import agents_of
from paceboard.plans.daily_scorecards import scorecards_for_dates
from paceboard.plans.report import POINT_COLUMNS, scorecard_from
from paceboard.sources.readers import Sources


def total_points():
    return sum(F.coalesce(F.col(c), F.lit(0)) for c in POINT_COLUMNS).cast("bigint")


def team_scorecard_rollup(card: DataFrame) -> DataFrame:
    """Team totals of the scorecard measures and grades."""
    goal_grades = sum(F.count_if(F.col(c) == 2) for c in POINT_COLUMNS)
    ungraded = sum(F.count_if(F.col(c).isNull()) for c in POINT_COLUMNS)
    return card.groupBy(label("team").alias("team")).agg(
        F.count(F.lit(1)).alias("agents"),
        *[F.sum(c).alias(c) for c in ("net_web_leads", "net_router_leads", "appraisals_week", "outbounds",
                                      "talk_hours", "funded_month", "appraisals_month")],
        F.max("headcount").alias("headcount"),
        goal_grades.alias("goal_grades"),
        ungraded.alias("ungraded"),
    )


def division_pace(mtd: DataFrame, funded_grade: DataFrame) -> DataFrame:
    """Month-to-date production per division and how many agents sit at each funding grade."""
    graded = mtd.join(funded_grade.select("employee_code", "funded_points"), "employee_code", "left")
    points = F.col("funded_points")
    return graded.groupBy(label("division").alias("division")).agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("funded_month").alias("funded_month"),
        F.sum("appraisals_month").alias("appraisals_month"),
        F.count_if(points == 2).alias("at_goal"),
        F.count_if(points == 1).alias("at_expectation"),
        F.count_if(points == 0).alias("at_minimum"),
        F.count_if(points == -1).alias("below_minimum"),
        F.count_if(points.isNull()).alias("ungraded"),
    )


def scorecard_exclusions(agents: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conformed agents the scorecard leaves out, with the first reason that applies."""
    division = F.lower(F.col("division"))
    excluded = [c.rstrip(" ").upper() for c in cfg.excluded_codes]
    reason = (
        F.when(~F.col("active"), F.lit("inactive"))
        .when(~F.col("refi_scope"), F.lit("outside refi plus"))
        .when(F.col("employee_code").isin(excluded) if excluded else F.lit(False), F.lit("excluded code"))
    )
    for pattern in cfg.excluded_division_patterns:
        reason = reason.when(division.contains(pattern), F.lit(f"{pattern} division"))
    return agents.select("employee_code", "division", reason.alias("reason")).where(F.col("reason").isNotNull())


def week_over_week(cards: DataFrame, as_of: dt.date) -> DataFrame:
    """Changes from the earlier of two dates' scorecards to that of ``as_of``, one row per agent in either."""
    now = F.col("as_of") == F.lit(as_of)
    measures = {"appraisals_week": F.col("appraisals_week"), "outbounds": F.col("outbounds"),
                "funded_month": F.col("funded_month"), "points": total_points()}

    def change(value):
        # An agent has at most one row per date; a missing side leaves the change null.
        return (F.max(F.when(now, value)) - F.max(F.when(~now, value))).cast("bigint")

    return cards.groupBy("employee_code").agg(
        F.max(now).alias("in_current"),
        F.max(~now).alias("in_previous"),
        *[change(value).alias(f"{name}_change") for name, value in measures.items()],
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def _card(spark, source_dir, as_of, excluded_codes):
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    return scorecard_from(Sources(spark, source_dir), ReportPeriod.for_date(as_of, cfg), cfg)


def team_scorecard_rollup_job(spark, source_dir, as_of=DEFAULT_AS_OF, excluded_codes=()) -> DataFrame:
    return team_scorecard_rollup(_card(spark, source_dir, as_of, excluded_codes))


def division_pace_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    period = ReportPeriod.for_date(as_of)
    mtd = ln.mtd_production(src.loans, agents_of(src.roster), period)
    grade = tg.tier_funded_month(mtd, tg.prorated_targets(src.targets, period))
    return division_pace(mtd, grade)


def scorecard_exclusions_job(spark, source_dir, excluded_codes=()) -> DataFrame:
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    return scorecard_exclusions(agents_of(Sources(spark, source_dir).roster, cfg), cfg)


def scorecard_week_over_week_job(spark, source_dir, as_of=DEFAULT_AS_OF, excluded_codes=()) -> DataFrame:
    d = to_date(as_of)
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    cards = scorecards_for_dates(Sources(spark, source_dir), [d - dt.timedelta(days=7), d], cfg)
    return week_over_week(cards, d)


def agent_leaderboard_topk(mtd: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` agents per division by month-to-date core fundings.

    ``row_number() <= k`` over a division is planned as a group limit that
    keeps at most k rows per division on each side of the shuffle, so a large
    division never lands whole in one task.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("division").orderBy(
        F.col("funded_month").desc(), F.col("appraisals_month").desc(), F.col("employee_code").asc())
    return (
        mtd.withColumn("division", label("division"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("division", "rank", "employee_code", "agent_name", "funded_month", "appraisals_month")
    )


def agent_leaderboard_topk_job(spark, source_dir, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    src = Sources(spark, source_dir)
    return agent_leaderboard_topk(ln.mtd_production(src.loans, agents_of(src.roster), ReportPeriod.for_date(as_of)), k)
