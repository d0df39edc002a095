"""Loan-history analytics over the current state of every loan.

Unlike the scorecard, which counts extract rows as they stand, these jobs first
reduce the extract to one row per loan number (the latest version), so each
loan counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.functions.calendar import micros_between, to_date
from paceboard.functions.keys import is_core_program, key_form, program_class
from paceboard.operators import loans as ln
from paceboard.operators.stats import exact_median, null_safe_join
from paceboard.plans.loan_state import stored_current_state
from paceboard.sources.readers import Sources

SECONDS_PER_DAY = 86400.0
OPEN_LOAN_AS_OF = "2026-02-02"


def funding_days(current: DataFrame) -> DataFrame:
    """Days from application to funding, with fractions, for funded loans in order."""
    micros = micros_between("application_ts", "funded_ts")
    return (
        current.where(
            F.col("application_ts").isNotNull() & F.col("funded_ts").isNotNull()
            & (F.col("funded_ts") >= F.col("application_ts")))
        .withColumn("days", micros.cast("double") / 1e6 / SECONDS_PER_DAY)
    )


def milestone_cycle_times(current: DataFrame) -> DataFrame:
    """Application-to-funding days per agent code over funded core loans."""
    days = funding_days(current.where(is_core_program("program"))).select(
        key_form("employee_code").alias("employee_code"), "days")
    stats = days.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("funded_loans"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    # Hour-wide buckets: a group has at most 24 per day of spread, and only the distinct values
    # of its middle hour are ever ordered.
    median = exact_median(days, ["employee_code"], "days", 1.0 / 24, "median_days")
    return null_safe_join(stats, median, ["employee_code"], "inner").select(
        "employee_code", "funded_loans", "median_days", "mean_days", "max_days")


def cycle_time_quantiles_approx(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of funding days per program class.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory stays
    bounded however many loans a class holds; an accuracy of 10000 keeps the
    rank error near 1/10000.
    """
    days = funding_days(current).select(program_class("program").alias("program_class"), "days")
    return days.groupBy("program_class").agg(
        F.count(F.lit(1)).alias("loans"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select("program_class", "loans", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def opt_out_rate(current: DataFrame) -> DataFrame:
    """Share of approved core loans later withdrawn or rescinded, per code and approval month."""
    exit_col = ln.exit_ts()
    rows = current.where(is_core_program("program") & F.col("approved_ts").isNotNull())
    return (
        rows.groupBy(key_form("employee_code").alias("employee_code"),
                     F.trunc(F.col("approved_ts").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("approved"),
             F.count_if(F.coalesce(exit_col > F.col("approved_ts"), F.lit(False))).alias("opt_outs"))
        .withColumn("rate", F.col("opt_outs").cast("double") / F.col("approved").cast("double"))
    )


def _open_at(current: DataFrame, as_of) -> DataFrame:
    seen = ln.as_seen_on(current, as_of)
    return seen.where(
        F.col("in_process_ts").isNotNull() & F.col("denied_ts").isNull() & F.col("funded_ts").isNull()
        & F.col("withdrawn_ts").isNull() & F.col("rescinded_ts").isNull())


def open_loan_aging(current: DataFrame, as_of=OPEN_LOAN_AS_OF) -> DataFrame:
    """Open core loans per code by days since they entered processing, as of a date."""
    d = to_date(as_of)
    rows = _open_at(current.where(is_core_program("program")), d)
    age = F.datediff(F.lit(d), F.col("in_process_ts").cast("date"))
    bucket = (F.when(age <= 14, "0-14").when(age <= 30, "15-30").when(age <= 60, "31-60").otherwise("61+"))
    return rows.groupBy(key_form("employee_code").alias("employee_code"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.min("in_process_ts").alias("oldest_in_process_ts"))


def loan_funnel_by_month(current: DataFrame) -> DataFrame:
    """Milestone funnel per application month and program class."""
    present = lambda c: F.count(c)
    return current.groupBy(
        F.trunc(F.col("application_ts").cast("date"), "month").alias("month"),
        program_class("program").alias("program_class"),
    ).agg(
        F.count(F.lit(1)).alias("applied"),
        present("pre_process_ts").alias("pre_process"),
        present("in_process_ts").alias("in_process"),
        present("appraisal_ts").alias("appraisal"),
        present("approved_ts").alias("approved"),
        present("funded_ts").alias("funded"),
        F.count_if(F.col("denied_ts").isNotNull() | F.col("withdrawn_ts").isNotNull()
                   | F.col("rescinded_ts").isNotNull()).alias("exited"),
    )


def pullthrough_by_cohort_month(current: DataFrame) -> DataFrame:
    """Core loans entering pre-process per code and month, and how many funded."""
    rows = current.where(is_core_program("program") & F.col("pre_process_ts").isNotNull())
    within_30d = F.col("funded_ts") <= F.col("pre_process_ts") + F.expr("INTERVAL 720 HOURS")
    return (
        rows.groupBy(key_form("employee_code").alias("employee_code"),
                     F.trunc(F.col("pre_process_ts").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("cohort"),
             F.count("funded_ts").alias("funded"),
             F.count_if(F.coalesce(within_30d, F.lit(False))).alias("funded_30d"))
        .withColumn("rate", F.col("funded").cast("double") / F.col("cohort").cast("double"))
    )


STATUS_ORDER = [
    ("rescinded_ts", "rescinded"), ("withdrawn_ts", "withdrawn"), ("denied_ts", "denied"),
    ("funded_ts", "funded"), ("approved_ts", "approved"), ("appraisal_ts", "appraisal ordered"),
    ("in_process_ts", "in process"), ("pre_process_ts", "pre-process"), ("application_ts", "applied"),
]


def loan_status(current: DataFrame, as_of=OPEN_LOAN_AS_OF) -> DataFrame:
    """Status of every loan as of a date: the first milestone present in STATUS_ORDER."""
    seen = ln.as_seen_on(current, as_of)
    status = None
    for column, name in STATUS_ORDER:
        status = (F.when(F.col(column).isNotNull(), F.lit(name)) if status is None
                  else status.when(F.col(column).isNotNull(), F.lit(name)))
    status = status.otherwise(F.lit("unknown"))
    status_ts = F.coalesce(*[F.col(c) for c, _ in STATUS_ORDER])
    return seen.select(
        "loan_id", key_form("employee_code").alias("employee_code"),
        program_class("program").alias("program_class"),
        status.alias("status"), status_ts.alias("status_ts"))


def monthly_production_history(loans: DataFrame) -> DataFrame:
    """Core fundings and appraisal orders per code and calendar month, every row counted.

    Each row is unpivoted into its funding month and its appraisal month, so
    one aggregation pass serves both measures.
    """
    core = loans.where(is_core_program("program")).select(
        key_form("employee_code").alias("employee_code"), "loan_id", "funded_ts", "appraisal_ts")
    events = core.select(
        "employee_code", "loan_id",
        F.explode(F.array(
            F.struct(F.lit("funded").alias("kind"), F.trunc(F.col("funded_ts").cast("date"), "month").alias("month")),
            F.struct(F.lit("appraisal").alias("kind"), F.trunc(F.col("appraisal_ts").cast("date"), "month").alias("month")),
        )).alias("e"),
    ).where(F.col("e.month").isNotNull()).select("employee_code", "loan_id", "e.kind", "e.month")
    funded = F.col("kind") == "funded"
    return events.groupBy("employee_code", "month").agg(
        F.count_if(funded).alias("funded"),
        F.count_if(~funded).alias("appraisals"),
        F.count_distinct(F.when(funded, F.col("loan_id"))).alias("funded_loans"),
    )


def loan_program_mix(loans: DataFrame) -> DataFrame:
    """Loan rows per raw program spelling with their program class."""
    return loans.groupBy("program").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loan_id").alias("loans"),
        F.count("funded_ts").alias("funded_rows"),
    ).select("program", program_class("program").alias("program_class"), "rows", "loans", "funded_rows")


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def milestone_cycle_times_job(spark, source_dir) -> DataFrame:
    return milestone_cycle_times(stored_current_state(spark, source_dir))


def cycle_time_quantiles_approx_job(spark, source_dir) -> DataFrame:
    return cycle_time_quantiles_approx(stored_current_state(spark, source_dir))


def opt_out_rate_job(spark, source_dir) -> DataFrame:
    return opt_out_rate(stored_current_state(spark, source_dir))


def open_loan_aging_job(spark, source_dir, as_of=OPEN_LOAN_AS_OF) -> DataFrame:
    return open_loan_aging(stored_current_state(spark, source_dir), as_of)


def loan_funnel_by_month_job(spark, source_dir) -> DataFrame:
    return loan_funnel_by_month(stored_current_state(spark, source_dir))


def pullthrough_by_cohort_month_job(spark, source_dir) -> DataFrame:
    return pullthrough_by_cohort_month(stored_current_state(spark, source_dir))


def loan_status_job(spark, source_dir, as_of=OPEN_LOAN_AS_OF) -> DataFrame:
    return loan_status(stored_current_state(spark, source_dir), as_of)


def monthly_production_history_job(spark, source_dir) -> DataFrame:
    return monthly_production_history(Sources(spark, source_dir).loans)


def loan_program_mix_job(spark, source_dir) -> DataFrame:
    return loan_program_mix(Sources(spark, source_dir).loans)
