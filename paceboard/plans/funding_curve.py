"""The share of loan applications funded by each day after application.

Loans that are still open say only that they were not funded so far. Counting
them as failures would make recent months look bad, and leaving them out would
make them look good. Each day's fundings are therefore compared with the loans
whose fate on that day is known, as in a cumulative incidence curve with denials
and withdrawals as competing exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceboard.functions.calendar import midnight
from paceboard.functions.keys import program_class
from paceboard.operators import loans as ln
from paceboard.plans.loan_state import stored_current_state

CURVE_AS_OF = "2026-02-01"
MICROS_PER_DAY = 86_400_000_000


def loan_ends(current: DataFrame, as_of=CURVE_AS_OF) -> DataFrame:
    """``program_class, day, funded, exited`` per loan; a loan with neither was open until the as-of date."""
    seen = ln.as_seen_on(current.where(F.col("application_ts") < midnight(as_of)), as_of)
    exit_ts = F.least("denied_ts", "withdrawn_ts", "rescinded_ts")
    end = F.coalesce("funded_ts", exit_ts, midnight(as_of))
    day = F.floor(F.timestamp_diff("MICROSECOND", F.col("application_ts"), end) / MICROS_PER_DAY)
    funded = F.col("funded_ts").isNotNull()
    return seen.select(program_class("program").alias("program_class"), F.greatest(day, F.lit(0)).cast("int").alias("day"),
                       funded.alias("funded"), (~funded & exit_ts.isNotNull()).alias("exited"))


def funding_curve(current: DataFrame, as_of=CURVE_AS_OF) -> DataFrame:
    """One row per program class and day, from 0 to the class's last day without gaps.

    Loans are counted per class and day in one aggregation. The windows then run
    over these counts only, a few hundred days per class.
    """
    counts = loan_ends(current, as_of).groupBy("program_class", "day").agg(
        F.count("*").alias("ended"), F.count_if("funded").alias("funded"), F.count_if("exited").alias("exited"))
    days = Window.partitionBy("program_class").orderBy("day")
    # Each row also stands for the days without any end just before it.
    gap = F.sequence(F.coalesce(F.lag("day").over(days) + 1, F.lit(0)), F.col("day"))
    filled = counts.withColumn("gap", gap).withColumn("each", F.explode("gap")).select(
        "program_class", F.col("each").alias("day"),
        *[F.when(F.col("each") == F.col("day"), F.col(c)).otherwise(F.lit(0).cast("long")).alias(c) for c in ("ended", "funded", "exited")])
    later = Window.partitionBy("program_class").orderBy(F.col("day").desc())
    rates = filled.withColumn("at_risk", F.sum("ended").over(later))
    # Nobody is left only after a class's last day, so the logarithms of earlier days are finite.
    staying = 1 - (F.col("funded") + F.col("exited")) / F.col("at_risk")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.exp(F.coalesce(F.sum(F.when(staying > 0, F.log(staying))).over(before), F.lit(0.0)))
    gains = rates.withColumn("gain", still_open * F.col("funded") / F.col("at_risk"))
    return gains.select("program_class", "day", "at_risk", "funded", "exited", F.sum("gain").over(days).alias("funded_share"))


def funding_curve_job(spark: SparkSession, source_dir: str, as_of=CURVE_AS_OF) -> DataFrame:
    return funding_curve(stored_current_state(spark, source_dir), as_of)
