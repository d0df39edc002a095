"""Chance that an open loan funds within 30 days, learned from earlier loans' histories.

The model is a smoothed rate table. Each open loan is described by the
stage it has reached, how long it has been in processing, and its program
class. Training replays weekly cut dates before the as-of date: every loan
open at a cut is one example, labelled by whether it funded within the
horizon after that cut. The cut dates are chosen so the whole horizon is
observed before as_of. The probability of a cell is its funded share, shrunk
toward the overall base rate by ``prior_weight`` pseudo-examples, so sparse
cells fall back to the base rate.

Only facts before as_of 00:00 are used. Later milestone times count as
absent, both in the features and in the training examples. Everything runs
as Spark aggregations: examples are generated per loan with ``sequence``
over the cut dates in its open interval, so there is no cross join, and the
rate table (a few dozen cells) is broadcast to score the open loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceboard.functions.calendar import midnight, to_date
from paceboard.functions.keys import key_form, program_class
from paceboard.operators import loans as ln
from paceboard.plans.loan_state import stored_current_state

FORECAST_AS_OF = "2025-12-15"
CELL = ["_stage", "_age_bucket", "_class"]


def _stage(cut: Column) -> Column:
    seen = lambda c: F.col(c) < cut
    return (F.when(seen("approved_ts"), F.lit("approved"))
            .when(seen("appraisal_ts"), F.lit("appraisal ordered"))
            .otherwise(F.lit("in process")))


def _age_bucket(cut: Column) -> Column:
    age = F.datediff(cut.cast("date"), F.col("in_process_ts").cast("date"))
    return (F.when(age <= 7, "0-7").when(age <= 14, "8-14").when(age <= 30, "15-30")
            .when(age <= 60, "31-60").otherwise("61+"))


def _open_at(cut: Column) -> Column:
    before = lambda c: F.coalesce(F.col(c) < cut, F.lit(False))
    return (before("in_process_ts") & ~before("funded_ts") & ~before("denied_ts")
            & ~before("withdrawn_ts") & ~before("rescinded_ts"))


def training_cuts(as_of, horizon_days: int = 30, weeks: int = 26) -> list[dt.date]:
    """Weekly cut dates whose whole horizon ends by as_of."""
    last = to_date(as_of) - dt.timedelta(days=horizon_days)
    return [last - dt.timedelta(days=7 * i) for i in range(weeks)]


def training_examples(seen: DataFrame, cuts: list[dt.date], horizon_days: int = 30) -> DataFrame:
    """One row per (loan, cut) with the loan open at the cut, its cell and its label."""
    cut_array = F.array(*[midnight(c) for c in sorted(cuts)])
    with_cuts = seen.where(F.col("in_process_ts").isNotNull()).withColumn(
        "_cut", F.explode(F.filter(cut_array, lambda c: F.col("in_process_ts") < c)))
    open_rows = with_cuts.where(_open_at(F.col("_cut")))
    horizon = F.col("_cut") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    label = F.coalesce((F.col("funded_ts") >= F.col("_cut")) & (F.col("funded_ts") < horizon), F.lit(False))
    return open_rows.select(
        _stage(F.col("_cut")).alias("_stage"), _age_bucket(F.col("_cut")).alias("_age_bucket"),
        program_class("program").alias("_class"), label.cast("int").alias("label"))


STAGES = ["in process", "appraisal ordered", "approved"]
AGE_BUCKETS = ["0-7", "8-14", "15-30", "31-60", "61+"]
CLASSES = ["core", "other", None]


def rate_table(examples: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed funded share for every cell of the closed cell space.

    The cell space (stage x age bucket x program class) is fixed, so every
    open loan finds its cell; a cell without examples gets the base rate.
    The base rate is a window over this small table, not a join.
    """
    spark = examples.sparkSession
    space = spark.createDataFrame(
        [(s, a, c) for s in STAGES for a in AGE_BUCKETS for c in CLASSES],
        "_stage string, _age_bucket string, _class string")
    stats = examples.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_funded"))
    on = [space[c].eqNullSafe(stats[c]) for c in CELL]
    cells = space.join(stats, on[0] & on[1] & on[2], "left").select(
        *[space[c] for c in CELL],
        F.coalesce(stats["_n"], F.lit(0)).alias("_n"), F.coalesce(stats["_funded"], F.lit(0)).alias("_funded"))
    everything = Window.partitionBy()
    base = F.sum("_funded").over(everything) / F.sum("_n").over(everything)
    smoothed = (F.col("_funded") + F.lit(prior_weight) * base) / (F.col("_n") + F.lit(prior_weight))
    return cells.select(*CELL, F.coalesce(smoothed, F.lit(0.0)).alias("probability"))


def funding_forecast(current: DataFrame, as_of=FORECAST_AS_OF, horizon_days: int = 30, weeks: int = 26,
                     prior_weight: float = 20.0) -> DataFrame:
    cut = midnight(as_of)
    seen = ln.as_seen_on(current, as_of)
    examples = training_examples(seen, training_cuts(as_of, horizon_days, weeks), horizon_days)
    rates = rate_table(examples, prior_weight)
    scored = seen.where(_open_at(cut)).select(
        "loan_id", key_form("employee_code").alias("employee_code"),
        _stage(cut).alias("_stage"), _age_bucket(cut).alias("_age_bucket"), program_class("program").alias("_class"))
    on = [scored[c].eqNullSafe(rates[c]) for c in CELL]
    return scored.join(F.broadcast(rates), on[0] & on[1] & on[2], "left").select(
        scored["loan_id"], scored["employee_code"], F.col("probability").cast("double").alias("probability"))


def funding_forecast_job(spark, source_dir, as_of=FORECAST_AS_OF) -> DataFrame:
    current = stored_current_state(spark, source_dir)
    return funding_forecast(current, as_of)
