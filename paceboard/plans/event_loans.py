"""What became of events: leads that turned into loans, appraisal events and their orders.

``event_loans`` names the loans of an event. An event may have several loans, and a
loan several events. Re-delivered events are copies with the same id and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.keys import key_form, label
from paceboard.operators.stats import null_safe_join
from paceboard.plans.loan_state import stored_current_state
from paceboard.sources.readers import Sources


def distinct_events(activity: DataFrame, names: tuple[str, ...], columns: dict) -> DataFrame:
    """One row per event id with one of these names; copies agree in all columns."""
    return activity.where(label("event_name").isin(*names)).groupBy("event_id").agg(*[F.first(value).alias(name) for name, value in columns.items()])


def leads_with_outcome(activity: DataFrame, event_loans: DataFrame, current: DataFrame, columns: dict | None = None,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per lead with its channel, month and ``funded``, which is null for a lead without a loan.

    Loans are reduced to one row per lead before they meet the leads, so the join
    multiplies nothing.
    """
    leads = distinct_events(activity, (cfg.web_lead_event, cfg.router_call_event), {
        "channel": label("channel"), "month": F.trunc(F.col("event_ts").cast("date"), "month"), **(columns or {})})
    outcomes = event_loans.join(current.select("loan_id", "funded_ts"), "loan_id").groupBy("event_id").agg(F.max(F.col("funded_ts").isNotNull()).alias("funded"))
    return leads.join(outcomes, "event_id", "left")


def channel_conversion(activity: DataFrame, event_loans: DataFrame, current: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads per channel and month, and how many applied for a loan and were funded.

    A lead with several loans counts once.
    """
    return leads_with_outcome(activity, event_loans, current, cfg=cfg).groupBy("channel", "month").agg(
        F.count("*").alias("leads"), F.count("funded").alias("applied"), F.count_if("funded").alias("funded")).withColumn(
        "conversion", F.col("funded").cast("double") / F.col("leads"))


def agent_lead_conversion(activity: DataFrame, event_loans: DataFrame, current: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fundings from each agent's leads beside what an average agent wins from the same channels and months.

    Leads are first counted per agent, channel and month. The rates come from these
    counts, so the leads themselves are read and joined once.
    """
    cell = ["channel", "month"]
    counts = leads_with_outcome(activity, event_loans, current, {"employee_code": key_form("employee_code")}, cfg).groupBy("employee_code", *cell).agg(
        F.count("*").alias("leads"), F.count_if("funded").alias("funded"))
    rates = counts.groupBy(*cell).agg((F.sum("funded").cast("double") / F.sum("leads")).alias("rate"))
    agents = null_safe_join(counts, rates, cell).groupBy("employee_code").agg(
        F.sum("leads").alias("leads"), F.sum("funded").alias("funded"), F.sum(F.col("leads") * F.col("rate")).alias("expected_funded"))
    return agents.withColumn("ratio", F.when(F.col("expected_funded") > 0, F.col("funded") / F.col("expected_funded")))


def appraisal_loan_match(activity: DataFrame, event_loans: DataFrame, current: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every appraisal event beside the appraisal order of its loan, unmatched rows of both sides kept.

    ``status`` tells what is missing: the event, the event's loan number, the loan
    itself or its order. Orders from before the log's first event have no event to
    be matched with and are left out.
    """
    events = distinct_events(activity, cfg.appraisal_events, {"event_agent": key_form("employee_code"), "event_ts": F.col("event_ts")})
    links = event_loans.dropna().distinct().withColumnRenamed("loan_id", "named_loan")
    # Events without a loan number match nothing; their own id spreads them over the tasks of the full join.
    named = events.join(links, "event_id", "left").withColumn("alone", F.when(F.col("named_loan").isNull(), F.col("event_id")))
    loans = current.select("loan_id", key_form("employee_code").alias("loan_agent"), "appraisal_ts", F.lit(None).cast("long").alias("no_event"))
    both = named.join(loans, named["named_loan"].eqNullSafe(loans["loan_id"]) & named["alone"].eqNullSafe(loans["no_event"]), "full")
    status = (F.when(F.col("event_id").isNull(), "no event").when(F.col("named_loan").isNull(), "no loan number")
              .when(F.col("loan_id").isNull(), "unknown loan").when(F.col("appraisal_ts").isNull(), "no order").otherwise("matched"))
    first_event = activity.select(F.min("event_ts")).scalar()
    return both.where(F.col("event_id").isNotNull() | (F.col("appraisal_ts") >= first_event)).select(
        "event_id", F.coalesce("named_loan", "loan_id").alias("loan_id"), status.alias("status"), "event_agent", "loan_agent", "event_ts", "appraisal_ts")


def channel_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return channel_conversion(src.activity, src.event_loans, stored_current_state(spark, source_dir))


def agent_lead_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return agent_lead_conversion(src.activity, src.event_loans, stored_current_state(spark, source_dir))


def appraisal_loan_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return appraisal_loan_match(src.activity, src.event_loans, stored_current_state(spark, source_dir))
