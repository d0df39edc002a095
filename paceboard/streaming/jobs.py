"""The streaming jobs.

Each job reads its raw table as a stream of files in arrival order,
processes everything available, and returns the current result. Run it
again later (or after a stop) and it continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG
from paceboard.functions.calendar import as_utc_instant, from_utc_instant, monday_of
from paceboard.functions.keys import key_form, label, trimmed_label
from paceboard.operators import activity as act
from paceboard.operators.loans import LOAN_COLUMNS
from paceboard.operators.roster import agents_of
from paceboard.plans.loan_state import conflicting_loans, loan_versions, merge_versions, settled_loans
from paceboard.sources.readers import Sources
from paceboard.sources.sinks import write_new_table
from paceboard.sources.store import new_run_id, source_store
from paceboard.streaming.common import (
    exists, read_log, read_state, read_stream, run_available, upsert, write_batch,
)


def _store(spark, source_dir, location, name):
    return location or f"{source_store(spark, source_dir)}/{name}"


def new_events(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The batch's events that no earlier batch stored in ``table``, each event_id once.

    Copies of an event share its ``event_day``, so only the days between the
    batch's first and last are read. The batch's own earlier output is left
    out, so a replay finds the same events. Nothing depends on arrival order.
    """
    once = batch.dropDuplicates(["event_id"])
    days = once.agg(F.min("event_day").alias("first"), F.max("event_day").alias("last")).first()
    if days["first"] is None or not exists(batch.sparkSession, table):
        return once
    stored = batch.sparkSession.read.parquet(table).where(
        F.col("event_day").between(F.lit(days["first"]), F.lit(days["last"])) & (F.col("batch_id") < batch_id))
    return once.join(stored.select("event_day", "event_id"), ["event_day", "event_id"], "left_anti").select(*batch.columns)


def activity_ingest_job(spark: SparkSession, source_dir: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest activity into a table partitioned by event_day, each event_id once.

    An event is stored however late its file arrives. A replayed batch
    replaces its own partitions, and files already ingested are not read again.
    """
    store = _store(spark, source_dir, location, "activity_ingest")
    events = read_stream(spark, source_dir, "activity", max_files_per_trigger)
    shaped = events.select(
        "event_id", "employee_code", "user_id", "activity_date", "event_ts", "event_name", "channel", "recorded_ts",
        key_form("employee_code").alias("employee_key"),
        trimmed_label("event_name").alias("event_key"),
        trimmed_label("channel").alias("channel_key"),
        F.col("event_ts").cast("date").alias("event_day"),
    )
    table = f"{store}/table"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_events(batch, batch_id, table), batch_id, table, "event_day")

    run_available(shaped.writeStream.foreachBatch(each_batch), f"{store}/checkpoint")
    return read_log(spark, table, shaped.schema).select(*shaped.columns)


def lead_counts_stream_job(spark: SparkSession, source_dir: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly lead and action counts per code, kept up to date as events arrive.

    Each batch adds its counts to the stored ones of the weeks it touches, so
    late events reach their own week.
    """
    store = _store(spark, source_dir, location, "lead_counts_stream")
    events = read_stream(spark, source_dir, "activity", max_files_per_trigger).where(
        F.col("activity_date").isNotNull()).withColumn("event_day", F.col("event_ts").cast("date"))
    counts, seen = f"{store}/counts", f"{store}/events"
    keys = [key_form("employee_code").alias("employee_code"), monday_of(F.col("activity_date")).alias("week_start")]

    def add_up(rows: DataFrame, _size: int) -> DataFrame:
        return rows.repartition("week_start").groupBy("employee_code", "week_start").agg(*[F.sum(c).alias(c) for c in act.LEAD_MEASURES])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, seen).persist()
        write_batch(fresh.select("event_day", "event_id"), batch_id, seen, "event_day")
        added = fresh.groupBy(*keys).agg(*act.lead_measures()).persist()
        upsert(added, batch_id, counts, "week_start", add_up)
        added.unpersist()
        fresh.unpersist()

    run_available(events.writeStream.foreachBatch(each_batch), f"{store}/checkpoint")
    schema = spark.createDataFrame([], events.schema).groupBy(*keys).agg(*act.lead_measures()).schema
    return read_state(spark, counts, schema).select("employee_code", "week_start", *act.LEAD_MEASURES)


def phone_counts_stream_job(spark: SparkSession, source_dir: str, location: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily phone counters per extension, updated as snapshots arrive.

    A stored row holds the largest count, the number of snapshots, the latest
    read and the set of names. A batch merges into the days it touches by max,
    sum, max and union, which no batch split can change.
    """
    store = _store(spark, source_dir, location, "phone_counts_stream")
    snaps = read_stream(spark, source_dir, "phone_snapshots", max_files_per_trigger)
    counts = f"{store}/counts"

    def partial(df: DataFrame) -> DataFrame:
        return df.groupBy("extension", "call_date").agg(
            F.max("outbound_count").alias("outbounds"), F.count(F.lit(1)).alias("snapshots"),
            F.max("snapshot_ts").alias("last_snapshot_ts"), F.collect_set("agent_name").alias("names"))

    def merge(rows: DataFrame, _size: int) -> DataFrame:
        return rows.repartition("call_date").groupBy("extension", "call_date").agg(
            F.max("outbounds").alias("outbounds"), F.sum("snapshots").alias("snapshots"),
            F.max("last_snapshot_ts").alias("last_snapshot_ts"),
            F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        added = partial(batch).persist()
        upsert(added, batch_id, counts, "call_date", merge)
        added.unpersist()

    run_available(snaps.writeStream.foreachBatch(each_batch), f"{store}/checkpoint")
    schema = partial(spark.createDataFrame([], snaps.schema)).schema
    return read_state(spark, counts, schema).select(
        "extension", "call_date", "outbounds", "snapshots", "last_snapshot_ts",
        F.size("names").cast("bigint").alias("phone_names"))


def headcount_stream_job(spark: SparkSession, source_dir: str, location: str | None = None,
                         max_files_per_trigger: int | None = None, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Weekly working headcount per team, updated as web leads and router calls arrive.

    The stream joins the static roster by user id and keeps each (user,
    team, week) once in state, so a team's headcount is the number of pairs
    it has received; state grows with users and weeks, not with events.
    """
    store = _store(spark, source_dir, location, "headcount_stream")
    candidates = (
        agents_of(Sources(spark, source_dir).roster, cfg).where(F.col("active") & F.col("plus_scope"))
        .where(F.col("user_id").isNotNull())
        .select("user_id", label("team").alias("team")).distinct()
    )
    leads = (
        read_stream(spark, source_dir, "activity", max_files_per_trigger)
        .where(label("event_name").isin(cfg.router_call_event, cfg.web_lead_event) & F.col("user_id").isNotNull())
        .select("user_id", monday_of(F.col("event_ts")).alias("week_start"))
        .where(F.col("week_start").isNotNull())
    )
    pairs = leads.join(candidates, "user_id", "inner").dropDuplicates(["user_id", "team", "week_start"])
    log = f"{store}/log"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("team", "week_start").agg(F.count(F.lit(1)).alias("headcount")), batch_id, log)

    run_available(pairs.writeStream.foreachBatch(each_batch), f"{store}/checkpoint")
    schema = "team string, week_start date, headcount bigint"
    empty = spark.createDataFrame([], schema)
    return read_log(spark, log, empty.schema).groupBy("team", "week_start").agg(
        F.sum("headcount").alias("headcount"))


def loans_state_stream_job(spark: SparkSession, source_dir: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state per loan number as loan versions arrive, latest extract wins.

    Batches merge into the ranges of loan numbers they touch, and neither their
    order nor a replay changes the result. A loan with two different latest versions
    is quarantined until a later one settles it.
    """
    store = _store(spark, source_dir, location, "loans_state_stream")
    versions = read_stream(spark, source_dir, "loans", max_files_per_trigger).select(*LOAN_COLUMNS)
    state, unnumbered = f"{store}/state", f"{store}/quarantine/unnumbered"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates().persist()
        write_batch(once.where(F.col("loan_id").isNull()), batch_id, unnumbered)
        upsert(loan_versions(once), batch_id, state, "loan_range", merge_versions)
        once.unpersist()

    run_available(versions.writeStream.foreachBatch(each_batch), f"{store}/checkpoint")
    loans = read_state(spark, state, loan_versions(spark.createDataFrame([], versions.schema)).schema)
    write_new_table(conflicting_loans(loans), f"{store}/quarantine/conflicts/{new_run_id()}")
    return settled_loans(loans)


def late_event_watermark_stream_job(spark: SparkSession, source_dir: str, location: str | None = None,
                                    allowed_lateness: str = "2 days", max_files_per_trigger: int | None = None,
                                    cfg=DEFAULT_CONFIG) -> DataFrame:
    """Daily lead counts per code in event-time windows closed after a lateness allowance.

    A day's window is emitted once the watermark (latest event time seen
    minus ``allowed_lateness``) passes its end; events arriving after that
    are dropped. Windows still open when the stream stops are not emitted.
    """
    store = _store(spark, source_dir, location, "late_event_watermark_stream")
    name = label("event_name")
    events = (
        read_stream(spark, source_dir, "activity", max_files_per_trigger)
        .where(name.isin(cfg.web_lead_event, cfg.router_call_event))
        .withColumn("_event_time", as_utc_instant(F.col("event_ts")))
        .withWatermark("_event_time", allowed_lateness)
    )
    daily = events.groupBy(F.window("_event_time", "1 day").alias("w"), key_form("employee_code").alias("employee_code")).agg(
        F.count_if(name == cfg.web_lead_event).alias("web_leads"),
        F.count_if(name == cfg.router_call_event).alias("router_calls"),
    ).select(
        "employee_code", from_utc_instant(F.col("w.start")).cast("date").alias("day"),
        "web_leads", "router_calls", (F.col("web_leads") + F.col("router_calls")).alias("leads"))
    log = f"{store}/log"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, log)

    run_available(daily.writeStream.outputMode("append").foreachBatch(each_batch), f"{store}/checkpoint")
    schema = "employee_code string, day date, web_leads bigint, router_calls bigint, leads bigint"
    return read_log(spark, log, spark.createDataFrame([], schema).schema)
