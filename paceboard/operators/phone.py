"""Phone effort: snapshots of cumulative outbound counters and daily talk time.

The phone system reads each extension's counter several times a day, so the
week's rows are first attached to agents by extension, then reduced to the
snapshot with the most outbound calls per phone name, extension and day, and
only then summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod
from paceboard.functions.keys import trimmed_label

PHONE_COLUMNS = ["agent_name", "employee_code", "call_date", "extension", "outbounds", "talk_seconds"]
HOURS_TYPE = DecimalType(10, 1)


def seconds_to_hours(seconds: Column, result_type: DecimalType = HOURS_TYPE) -> Column:
    """Seconds as hours, rounded half up to one decimal (180 s give 0.1)."""
    return (seconds.cast("decimal(20,0)") / F.lit(3600)).cast(result_type)


def phone_calls(agents: DataFrame, snapshots: DataFrame, talk: DataFrame, period: ReportPeriod,
                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The week's snapshots and talk rows attached to active Refi Plus agents by extension.

    Talk time only counts on days with a snapshot. The snapshots meet the agents in
    an inner join, so Spark can broadcast the agents and a busy extension's rows
    stay spread over the tasks.
    """
    in_week = F.col("call_date").between(F.lit(period.week_start), F.lit(period.week_end))
    spine = _phone_agents(agents)
    snaps = snapshots.where(in_week).select("extension", "agent_name", "call_date", "outbound_count")
    talk_rows = talk.where(in_week).select(
        F.col("extension").alias("_talk_ext"), F.col("call_date").alias("_talk_date"), "talk_seconds")
    attached = snaps.join(spine, snaps["extension"] == spine["_agent_ext"])
    with_talk = attached.join(
        talk_rows,
        (attached["extension"] == talk_rows["_talk_ext"]) & (attached["call_date"] == talk_rows["_talk_date"]),
        "left",
    )
    return with_talk.select(
        "agent_name", "employee_code", "call_date", "extension",
        F.coalesce(F.col("outbound_count"), F.lit(0).cast("bigint")).alias("outbounds"),
        F.coalesce(F.col("talk_seconds"), F.lit(0).cast("bigint")).alias("talk_seconds"),
    )


def _phone_agents(agents: DataFrame) -> DataFrame:
    return agents.where(F.col("active") & F.col("refi_scope")).select("employee_code", F.col("extension").alias("_agent_ext"))


def phone_daily(agents: DataFrame, snapshots: DataFrame, talk: DataFrame, period: ReportPeriod,
                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """``phone_calls``, and one row with null phone columns and zeros for each agent without a snapshot."""
    in_week = F.col("call_date").between(F.lit(period.week_start), F.lit(period.week_end))
    called = snapshots.where(in_week).select(F.col("extension").alias("_agent_ext")).distinct()
    zero = F.lit(0).cast("bigint")
    silent = _phone_agents(agents).join(called, "_agent_ext", "left_anti").select(
        "employee_code", zero.alias("outbounds"), zero.alias("talk_seconds"))
    return phone_calls(agents, snapshots, talk, period, cfg).unionByName(silent, allowMissingColumns=True)


def phone_dedup(daily: DataFrame) -> DataFrame:
    """One row per phone name, extension and day: the most outbounds, then talk, then code.

    Nulls group together, so agents without snapshots share one group of
    which only the smallest code survives. Spark plans the ``row_number() == 1``
    filter as a group limit on both sides of the shuffle.
    """
    order = Window.partitionBy("agent_name", "extension", "call_date").orderBy(
        F.col("outbounds").desc(), F.col("talk_seconds").desc(), F.col("employee_code").asc())
    return (
        daily.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select(*PHONE_COLUMNS)
    )


def phone_totals(dedup: DataFrame) -> DataFrame:
    """Weekly outbounds and talk time per phone name and agent."""
    return (
        dedup.groupBy("agent_name", "employee_code")
        .agg(F.sum("outbounds").alias("outbounds"), F.sum("talk_seconds").alias("talk_seconds"))
        .withColumn("talk_hours", seconds_to_hours(F.col("talk_seconds")))
    )


def agent_phone_totals(totals: DataFrame) -> DataFrame:
    """Phone totals summed over all phone names of each agent, talk time in hours."""
    return (
        totals.groupBy("employee_code")
        .agg(F.sum("outbounds").alias("outbounds"), F.sum("talk_seconds").alias("talk_seconds"))
        .select("employee_code", "outbounds", seconds_to_hours(F.col("talk_seconds")).alias("talk_hours"))
    )


def talk_idle_pivot(states: DataFrame) -> DataFrame:
    """Talk and idle seconds per extension and day from raw phone-state durations.

    A null sum means the pair had no non-null seconds in that state. The state
    key is matched with conditional sums rather than ``pivot`` so one pass
    keeps every extension-day, whatever its states.
    """
    state = trimmed_label("state")
    return states.groupBy("extension", "call_date").agg(
        F.sum(F.when(state == "talk", F.col("seconds"))).alias("talk_seconds"),
        F.sum(F.when(state == "idle", F.col("seconds"))).alias("idle_seconds"),
    )


def phone_daily_counts(snapshots: DataFrame) -> DataFrame:
    """One row per extension and call day from cumulative counter snapshots.

    A late snapshot still counts toward its own call_date. All aggregates are
    order-independent, so the result does not depend on row order.
    """
    return snapshots.groupBy("extension", "call_date").agg(
        F.max("outbound_count").alias("outbounds"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("snapshot_ts").alias("last_snapshot_ts"),
        F.count_distinct("agent_name").alias("phone_names"),
    )
