"""Where each agent's core fundings will stand at month end, and the target tier that reaches.

A discrete-time hazard model gives every open loan a chance of funding on each
remaining day of the month. It learns from the loans' own history: at weekly dates
before the as-of date, each loan that was open then is an example, described by
the latest stage it had reached and the days since. The hazard of a day is the
share of the examples still unfunded that funded on it. Examples whose outcome
is not known up to month length count for the days that are known, so the latest
weeks are used as well. A loan that was denied or withdrawn stays among the
unfunded, which makes the result the chance of funding and not of leaving.

Only facts before as_of 00:00 are used. Loans that have not applied yet are left
out: they need two to three weeks to fund at the least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import midnight, to_date
from paceboard.functions.keys import is_core_program, key_form
from paceboard.operators import loans as ln
from paceboard.operators import targets as tg
from paceboard.operators.roster import agents_of
from paceboard.plans.loan_state import stored_current_state
from paceboard.sources.readers import Sources

OUTLOOK_AS_OF = "2025-12-15"
TRAINING_WEEKS = 40
# Stages from the latest to the first, and the days in each that tell loans apart.
STAGES = ["approved_ts", "appraisal_ts", "in_process_ts", "pre_process_ts", "application_ts"]
DAYS_PER_AGE = 2
OLDEST_AGE = 40
EXITS = ["funded_ts", "denied_ts", "withdrawn_ts", "rescinded_ts"]
# A cell's own rate weighs as much as its stage's once it has so many examples.
PRIOR_EXAMPLES = 10.0


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _before(column: str, cut: Column) -> Column:
    return F.coalesce(F.col(column) < cut, F.lit(False))


def _open_at(cut: Column) -> Column:
    reached = _before(STAGES[0], cut)
    for stage in STAGES[1:]:
        reached = reached | _before(stage, cut)
    for column in EXITS:
        reached = reached & ~_before(column, cut)
    return reached


def _cell(cut: Column) -> list[Column]:
    """The latest stage reached, by number, and the age in it."""
    stage, since = F.lit(None).cast("int"), F.lit(None).cast("timestamp_ntz")
    for number, column in reversed(list(enumerate(STAGES))):
        stage = F.when(_before(column, cut), number).otherwise(stage)
        since = F.when(_before(column, cut), F.col(column)).otherwise(since)
    age = F.floor(F.datediff(cut.cast("date"), since.cast("date")) / DAYS_PER_AGE)
    return [stage.alias("stage"), F.least(age, F.lit(OLDEST_AGE)).cast("int").alias("age")]


def training_examples(seen: DataFrame, as_of: dt.date, days: int, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """``stage, age, day, funded``: each open loan at each weekly date, and its last known day.

    ``day`` counts from 1, the date itself. It is the day of funding where
    ``funded``, else the last day for which the outcome is known, at most ``days``.
    """
    cuts = [as_of - dt.timedelta(days=7 * week + 1) for week in range(weeks)]
    dates = F.array(*[midnight(cut) for cut in sorted(cuts)])
    # Only dates between a loan's first and last milestone can find it open.
    last = F.coalesce(F.least(*EXITS), midnight(as_of))
    rows = seen.withColumn("cut", F.explode(F.filter(dates, lambda cut: (cut > F.least(*STAGES)) & (cut <= last))))
    cut = F.col("cut")
    known = F.least(F.lit(days), F.datediff(F.lit(as_of), cut.cast("date")))
    day = F.datediff(F.col("funded_ts").cast("date"), cut.cast("date")) + 1
    funded = F.coalesce(day <= known, F.lit(False))
    return rows.where(_open_at(cut)).select(*_cell(cut), F.when(funded, day).otherwise(known).alias("day"), funded.alias("funded"))


def funding_chances(examples: DataFrame, keys: list[str]) -> DataFrame:
    """For each cell, its number of ``examples`` and the ``chance`` of funding by the last day.

    The examples are first counted by cell and day, at most a few thousand rows.
    """
    later = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    counts = examples.groupBy(*keys, "day").agg(F.count("*").alias("n"), F.count_if("funded").alias("fundings"))
    hazards = counts.withColumn("hazard", F.col("fundings") / F.sum("n").over(later))
    # Where all that were left funded, the chance is 1 whatever the other days say.
    unfunded = F.when(F.max("hazard") >= 1, 0.0).otherwise(F.exp(F.sum(F.when(F.col("hazard") < 1, F.log1p(-F.col("hazard"))))))
    return hazards.groupBy(*keys).agg(F.sum("n").alias("examples"), (1 - unfunded).alias("chance"))


def month_end_outlook(current: DataFrame, agents: DataFrame, targets: DataFrame, as_of=OUTLOOK_AS_OF,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected fundings of the month per Plus-division agent, and the full-month tier they reach."""
    today = to_date(as_of)
    days = (next_month(today) - today).days
    # Written-out columns, so that only these are read.
    seen = ln.as_seen_on(current.where(is_core_program("program", cfg)), today).select("employee_code", *STAGES, *EXITS)
    examples = training_examples(seen, today, days)
    cells = funding_chances(examples, ["stage", "age"])
    stages = funding_chances(examples, ["stage"]).select("stage", F.col("chance").alias("stage_chance"))

    cut = midnight(today)
    waiting = seen.where(_open_at(cut)).select(key_form("employee_code").alias("employee_code"), *_cell(cut)).groupBy("employee_code", "stage", "age").count()
    own = F.coalesce(F.col("examples"), F.lit(0))
    chance = (own * F.coalesce("chance", F.lit(0.0)) + PRIOR_EXAMPLES * F.coalesce("stage_chance", F.lit(0.0))) / (own + PRIOR_EXAMPLES)
    expected = waiting.join(cells, ["stage", "age"], "left").join(stages, "stage", "left").groupBy("employee_code").agg(F.sum(F.col("count") * chance).alias("to_come"))

    funded = seen.where(F.col("funded_ts") >= midnight(today.replace(day=1))).groupBy(key_form("employee_code").alias("employee_code")).agg(F.count("*").alias("funded"))
    so_far = F.coalesce("funded", F.lit(0).cast("long"))
    outlook = agents.where("plus_scope").select("employee_code", "division").join(funded, "employee_code", "left").join(expected, "employee_code", "left").select(
        "employee_code", "division", so_far.alias("funded_so_far"), (so_far + F.coalesce("to_come", F.lit(0.0))).alias("expected_funded"))
    grades = tg.grade_many(outlook, targets, [("expected_funded", "funded_month", "outlook")], cfg)
    return outlook.join(grades, "employee_code", "left").select("employee_code", "funded_so_far", "expected_funded", "outlook_points")


def month_end_outlook_job(spark: SparkSession, source_dir: str, as_of=OUTLOOK_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    return month_end_outlook(stored_current_state(spark, source_dir), agents_of(src.roster), src.targets, as_of)
