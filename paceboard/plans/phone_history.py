"""Phone analytics over the whole phone history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.functions.calendar import monday_of
from paceboard.operators import phone as ph
from paceboard.operators.roster import agents_of
from paceboard.sources.readers import Sources


def phone_effort_daily(agents: DataFrame, snapshots: DataFrame, talk: DataFrame) -> DataFrame:
    """Daily outbounds and talk seconds per active Refi Plus agent with an extension.

    Both feeds are reduced to one row per extension and day before they are
    combined, and only then attached to agents, so agents sharing an
    extension each get the same numbers.
    """
    calls = snapshots.groupBy("extension", "call_date").agg(F.max("outbound_count").alias("outbounds"))
    seconds = talk.groupBy("extension", "call_date").agg(F.max("talk_seconds").alias("talk_seconds"))
    days = calls.join(seconds, ["extension", "call_date"], "full")
    spine = agents.where(F.col("active") & F.col("refi_scope") & F.col("extension").isNotNull()).select(
        "employee_code", "extension")
    return spine.join(days, "extension", "inner").select(
        "employee_code", "call_date", "extension", "outbounds", "talk_seconds")


def talk_idle_ratio(pivot: DataFrame) -> DataFrame:
    """Weekly share of talk in talk plus idle time per extension."""
    weekly = pivot.groupBy("extension", monday_of(F.col("call_date")).alias("week_start")).agg(
        F.coalesce(F.sum("talk_seconds"), F.lit(0).cast("bigint")).alias("talk_seconds"),
        F.coalesce(F.sum("idle_seconds"), F.lit(0).cast("bigint")).alias("idle_seconds"),
    )
    total = F.col("talk_seconds") + F.col("idle_seconds")
    return weekly.withColumn(
        "talk_share", F.when(total > 0, F.col("talk_seconds").cast("double") / total.cast("double")))


def talk_source_reconciliation(talk: DataFrame, pivot: DataFrame) -> DataFrame:
    """Upstream daily talk seconds against talk built from raw phone states."""
    upstream = talk.groupBy("extension", "call_date").agg(
        F.count(F.lit(1)).alias("upstream_rows"), F.max("talk_seconds").alias("upstream_talk"))
    states = pivot.select("extension", "call_date", F.col("talk_seconds").alias("state_talk"))
    both = upstream.join(states, ["extension", "call_date"], "full")
    return both.select(
        "extension", "call_date",
        F.coalesce(F.col("upstream_rows"), F.lit(0).cast("bigint")).alias("upstream_rows"),
        "upstream_talk", "state_talk",
        (F.col("upstream_talk") - F.col("state_talk")).alias("difference"),
    )


def phone_extension_conflicts(agents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Extensions mapping to no agent, several agents, or several phone names."""
    per_agent = agents.where(F.col("extension").isNotNull()).groupBy("extension").agg(
        F.count(F.lit(1)).alias("agents"))
    per_phone = snapshots.groupBy("extension").agg(
        F.count_distinct("agent_name").alias("phone_names"), F.count_distinct("call_date").alias("days"))
    both = per_agent.join(per_phone, "extension", "full").select(
        "extension",
        F.coalesce(F.col("agents"), F.lit(0).cast("bigint")).alias("agents"),
        F.coalesce(F.col("phone_names"), F.lit(0).cast("bigint")).alias("phone_names"),
        F.coalesce(F.col("days"), F.lit(0).cast("bigint")).alias("days"),
    )
    return both.where((F.col("agents") != 1) | (F.col("phone_names") > 1))


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def talk_idle_pivot_job(spark, source_dir) -> DataFrame:
    return ph.talk_idle_pivot(Sources(spark, source_dir).agent_states)


def phone_effort_daily_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return phone_effort_daily(agents_of(src.roster), src.phone_snapshots, src.talk_daily)


def talk_idle_ratio_job(spark, source_dir) -> DataFrame:
    return talk_idle_ratio(ph.talk_idle_pivot(Sources(spark, source_dir).agent_states))


def talk_source_reconciliation_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return talk_source_reconciliation(src.talk_daily, ph.talk_idle_pivot(src.agent_states))


def phone_extension_conflicts_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return phone_extension_conflicts(agents_of(src.roster), src.phone_snapshots)


PHONE_STATES = ["talk", "idle", "wrap", "hold"]


def phone_state_daily(states: DataFrame) -> DataFrame:
    """Seconds in each phone state per extension and day, with each state's share of the total.

    States are matched in lower case without surrounding spaces; rows with a
    null or unknown state or null seconds add nothing. A share is null when
    the day's total over the four states is 0 or less.
    """
    from paceboard.functions.keys import trimmed_label

    state = trimmed_label("state")
    daily = states.groupBy("extension", "call_date").agg(*[
        F.coalesce(F.sum(F.when(state == s, F.col("seconds"))), F.lit(0).cast("bigint")).alias(f"{s}_seconds")
        for s in PHONE_STATES])
    total = sum(F.col(f"{s}_seconds") for s in PHONE_STATES)
    return daily.select(
        "extension", "call_date", *[f"{s}_seconds" for s in PHONE_STATES],
        *[F.when(total > 0, F.col(f"{s}_seconds").cast("double") / total.cast("double")).alias(f"{s}_share")
          for s in PHONE_STATES])


def phone_state_daily_job(spark, source_dir) -> DataFrame:
    return phone_state_daily(Sources(spark, source_dir).agent_states)
