"""New targets per division and tier, from what its agents achieved in the last three months.

A tier's target is the largest number that a given percentage of the division's
results reached, so the tiers keep their order and every division gets all three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceboard.functions.calendar import monday_on_or_before, to_date
from paceboard.functions.keys import label
from paceboard.operators.roster import agents_of
from paceboard.operators.targets import TARGET_COLUMNS
from paceboard.plans.activity_history import weekly_agent_history
from paceboard.plans.loan_history import monthly_production_history
from paceboard.sources.readers import Sources

PROPOSAL_AS_OF = "2026-02-01"
MONTHS = 3
# The percentage of results that should reach each tier.
TIER_SHARES = {"Minimum": 80, "Expectation": 50, "Goal": 20}


def full_months(as_of, count: int = MONTHS) -> list[dt.date]:
    """First days of the last full calendar months before a date, and of the month after them."""
    firsts = [to_date(as_of).replace(day=1)]
    for _ in range(count):
        firsts.insert(0, (firsts[0] - dt.timedelta(days=1)).replace(day=1))
    return firsts


def reached_by(results: DataFrame, shares: dict[str, int]) -> DataFrame:
    """For each division, measure and tier, the largest ``value`` that the tier's share of results reaches.

    Results are counted per value first, so the windows hold a division's different
    values and not its agents.
    """
    counts = results.groupBy("division", "measure", "value").count()
    group = Window.partitionBy("division", "measure")
    ranked = counts.select("division", "measure", "value", F.sum("count").over(group.orderBy(F.col("value").desc())).alias("reaching"), F.sum("count").over(group).alias("results"))
    tiers = F.array(*[F.struct(F.lit(tier).alias("tier"), F.lit(share).alias("share")) for tier, share in shares.items()])
    return ranked.withColumn("t", F.explode(tiers)).where(F.col("reaching") * 100 >= F.col("results") * F.col("t.share")).groupBy(
        "division", "measure", F.col("t.tier").alias("tier")).agg(F.max("value").alias("value"))


def target_proposal(loans: DataFrame, activity: DataFrame, agents: DataFrame, as_of=PROPOSAL_AS_OF, shares: dict[str, int] | None = None) -> DataFrame:
    """Proposed targets in the columns of the targets table.

    Every active Plus-division agent has one result per month, and one per
    Monday-to-Sunday week that lies wholly in the months; without loans or events it is 0.
    """
    *months, end = full_months(as_of)
    first_week = monday_on_or_before(months[0] + dt.timedelta(days=6))
    last_week = monday_on_or_before(end) - dt.timedelta(days=7)
    plus = agents.where(F.col("active") & F.col("plus_scope")).select("employee_code", label("division").alias("division"))

    spine = plus.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    since, until = F.lit(months[0]).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    lately = [(F.col(c) >= since) & (F.col(c) < until) for c in ("funded_ts", "appraisal_ts")]
    production = monthly_production_history(loans.where(lately[0] | lately[1]))
    monthly = spine.join(production, ["employee_code", "month"], "left").select("division", F.explode(F.array(
        F.struct(F.lit("funded_month").alias("measure"), F.coalesce("funded", F.lit(0)).alias("value")),
        F.struct(F.lit("appraisal_month").alias("measure"), F.coalesce("appraisals", F.lit(0)).alias("value")))).alias("r")).select("division", "r.*")

    history = weekly_agent_history(activity, agents, first_week, last_week, scope="plus_scope")
    weekly = history.join(plus, "employee_code").select("division", F.lit("appraisal_week").alias("measure"), F.col("appraisals_week").alias("value"))
    values = reached_by(monthly.unionByName(weekly), shares or TIER_SHARES)
    return values.groupBy("division", "tier").agg(*[F.max(F.when(F.col("measure") == c, F.col("value"))).cast("int").alias(c) for c in TARGET_COLUMNS])


def target_proposal_job(spark: SparkSession, source_dir: str, as_of=PROPOSAL_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return target_proposal(src.loans, src.activity, agents_of(src.roster), as_of)
