"""How repeated input rows change the scorecard.

The scorecard counts rows as the extracts hold them: repeated loan rows, old
versions of a loan and events submitted twice all count. This job runs the same
scorecard on cleaned inputs and lists every measure that comes out differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_AS_OF, DEFAULT_CONFIG
from paceboard.functions.calendar import ReportPeriod
from paceboard.operators.loans import LOAN_COLUMNS
from paceboard.plans.loan_state import stored_current_state
from paceboard.plans.report import scorecard_from
from paceboard.sources.readers import Sources

MEASURES = [
    "net_web_leads", "net_router_leads", "credit_pulls", "pitches", "appraisals_week", "opt_outs", "open_loans",
    "appraisals_month", "funded_month", "preip_cohort", "funded_since", "funded_points", "appraisal_month_points", "appraisal_week_points",
]
OWN_TO_A_SUBMISSION = {"event_id", "recorded_ts"}


class WithoutPhones(Sources):
    """The tables of a scorecard whose phone columns nobody reads: an empty table lets Spark drop their joins."""

    @property
    def phone_snapshots(self) -> DataFrame:
        return super().phone_snapshots.where(F.lit(False))


class WithoutRepeats(WithoutPhones):
    """The same tables, each loan in its latest version and each event once."""

    @property
    def loans(self) -> DataFrame:
        numbered = stored_current_state(self.spark, self.source_dir).select(*LOAN_COLUMNS)
        return numbered.unionByName(super().loans.where(F.col("loan_id").isNull()).distinct())

    @property
    def activity(self) -> DataFrame:
        rows = super().activity
        return rows.dropDuplicates([c for c in rows.columns if c not in OWN_TO_A_SUBMISSION])


def measure_differences(reported: DataFrame, clean: DataFrame) -> DataFrame:
    """Agents and measures on which two scorecards differ; null differs from any number."""
    values = lambda card, name: card.select("employee_code", F.struct(*[F.col(m).cast("long").alias(m) for m in MEASURES]).alias(name))
    both = values(reported, "reported").join(values(clean, "clean"), "employee_code")
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("reported")[m].alias("reported"), F.col("clean")[m].alias("clean")) for m in MEASURES])
    return both.select("employee_code", F.inline(rows)).where(~F.col("reported").eqNullSafe(F.col("clean")))


def scorecard_repeat_effect_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, excluded_codes=()) -> DataFrame:
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    period = ReportPeriod.for_date(as_of, cfg)
    reported, clean = (scorecard_from(tables(spark, source_dir), period, cfg) for tables in (WithoutPhones, WithoutRepeats))
    return measure_differences(reported, clean)
