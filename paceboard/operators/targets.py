"""Prorated targets and tier grading.

Managers set monthly and weekly targets per division and tier. Targets are
scaled to the elapsed part of the month or week with exact decimals, then
each agent's actual is graded against every tier of its division:

* 2 when the tier is Goal and actual >= target,
* 1 when the tier is Expectation and actual >= target,
* 0 when the tier is Minimum and actual >= target,
* -1 when the tier is Minimum and actual < target,
* no points otherwise (other tiers, null targets, unmet Goal or Expectation).

Per agent the pair with the most points wins, then the larger target, then
the tier spelling first in binary order. The shown target is the retained
tier's, and both 0 and -1 carry the Minimum label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod
from paceboard.functions.keys import label

TARGET_COLUMNS = ["funded_month", "appraisal_month", "appraisal_week"]


def prorated_targets(targets: DataFrame, period: ReportPeriod) -> DataFrame:
    """Targets scaled by the month and week fractions; int x decimal keeps them exact."""
    mf, wf = period.lit_month_fraction(), period.lit_week_fraction()
    return targets.select(
        "division", "tier",
        (F.col("funded_month") * mf).alias("funded_target"),
        (F.col("appraisal_month") * mf).alias("appraisal_month_target"),
        (F.col("appraisal_week") * wf).alias("appraisal_week_target"),
    )


def tier_points(tier_key, actual, target, cfg: ReportConfig = DEFAULT_CONFIG):
    reached = actual >= target
    return (
        F.when((tier_key == cfg.goal_tier) & reached, F.lit(cfg.goal_points))
        .when((tier_key == cfg.expectation_tier) & reached, F.lit(cfg.expectation_points))
        .when((tier_key == cfg.minimum_tier) & reached, F.lit(cfg.minimum_points))
        .when((tier_key == cfg.minimum_tier) & (actual < target), F.lit(cfg.below_minimum_points))
    )


def best_tier(points, target, tier):
    """Aggregate picking the most points, then the larger target, then the first tier spelling.

    ``min`` over (-points, -target, tier) orders exactly that way; pairs with
    no points are left out. Being an aggregate, it combines partially before
    the shuffle instead of sorting every pair of an agent.
    """
    return F.min(F.when(points.isNotNull(), F.struct(
        (-points).alias("neg_points"), (-target).alias("neg_target"), tier.alias("tier"))))


def _tiers(prorated: DataFrame, columns) -> DataFrame:
    return prorated.select(
        label("division").alias("_division"), F.col("tier").alias("_tier"),
        label("tier").alias("_tier_key"), *columns)


def grade_many(metrics: DataFrame, prorated: DataFrame, specs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Grade several metrics of each agent in one pass.

    ``specs`` is a list of (actual column, target column, output prefix).
    ``metrics`` needs employee_code and division. Every agent meets every
    targets row of its division (ignoring case and trailing spaces). The
    targets table is a fixed configuration table of a few rows per division,
    so it is broadcast; a shuffle join by division would put all agents of a
    division into one task. Agents with no scored pair for a metric get nulls.
    """
    tiers = _tiers(prorated, [F.col(t) for _, t, _ in specs])
    agents = metrics.select("employee_code", label("division").alias("_division"), *[a for a, _, _ in specs])
    pairs = agents.join(F.broadcast(tiers), "_division", "inner")
    best = pairs.groupBy("employee_code").agg(*[
        best_tier(tier_points(F.col("_tier_key"), F.col(a), F.col(t), cfg), F.col(t), F.col("_tier")).alias(f"_{p}")
        for a, t, p in specs])
    out = [F.col("employee_code")]
    for a, t, p in specs:
        out += [
            (-F.col(f"_{p}.neg_target")).alias(f"{p}_target"),
            (-F.col(f"_{p}.neg_points")).alias(f"{p}_points"),
            F.col(f"_{p}.tier").alias(f"{p}_tier"),
        ]
    return best.select(*out)


def grade(metrics: DataFrame, prorated: DataFrame, actual: str, target: str,
          prefix: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Best tier reached per agent: ``<prefix>_target``, ``<prefix>_points``, ``<prefix>_tier``.

    Agents with no scored pair have no row.
    """
    graded = grade_many(metrics, prorated, [(actual, target, prefix)], cfg)
    return graded.where(F.col(f"{prefix}_points").isNotNull())


def tier_funded_month(mtd: DataFrame, prorated: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return grade(mtd, prorated, "funded_month", "funded_target", "funded", cfg)


def tier_appraisal_month(mtd: DataFrame, prorated: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return grade(mtd, prorated, "appraisals_month", "appraisal_month_target", "appraisal_month", cfg)


def tier_appraisal_week(weekly: DataFrame, prorated: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return grade(weekly, prorated, "appraisals_week", "appraisal_week_target", "appraisal_week", cfg)


def targets_validation(targets: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each targets row with its first problem: unknown tier, duplicate tier, missing target."""
    tier = label("tier")
    same = Window.partitionBy(label("division"), tier)
    missing = F.col("funded_month").isNull() | F.col("appraisal_month").isNull() | F.col("appraisal_week").isNull()
    return targets.select(
        "division", "tier", *TARGET_COLUMNS,
        F.when(~tier.isin(*cfg.tiers), F.lit("unknown tier"))
        .when(F.count(F.lit(1)).over(same) > 1, F.lit("duplicate tier"))
        .when(missing, F.lit("missing target"))
        .alias("problem"),
    )
