"""Dated scorecard snapshots: export one date, backfill a range, log grade changes.

The loan extract holds only its current state, so a scorecard for a past
date is not a reconstruction of history; the snapshot table keeps what each
day's report showed. Every run writes to a folder of its own. A date then
gets a small commit record that names the run, and readers use only the
latest committed run of each date. So a stop at any point leaves a date's old
rows or its complete new ones, and a date without rows is stored as empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paceboard.config import DEFAULT_CONFIG, DEFAULT_AS_OF
from paceboard.functions.calendar import ReportPeriod, to_date
from paceboard.plans.daily_scorecards import scorecards_for_dates
from paceboard.plans.report import POINT_COLUMNS, SCORECARD_COLUMNS, scorecard_from
from paceboard.sources.readers import Sources
from paceboard.sources.schemas import TABLES
from paceboard.sources.store import new_run_id, source_store
from paceboard.streaming.common import exists, hadoop_path

BACKFILL_START = "2025-12-01"
BACKFILL_END = "2026-01-31"
SNAPSHOT_COLUMNS = ["as_of"] + SCORECARD_COLUMNS


def snapshot_schema(card: DataFrame) -> StructType:
    fields = {f.name: f for f in card.schema.fields}
    return StructType([StructField("as_of", DateType(), True)] + [fields[c] for c in SCORECARD_COLUMNS])


class NoRows(Sources):
    """Empty tables with the declared schemas."""

    def _read(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[name])


def stored_schema(spark: SparkSession, as_of, cfg=DEFAULT_CONFIG) -> StructType:
    """The snapshot table's schema, found without reading any table."""
    return snapshot_schema(scorecard_from(NoRows(spark, ""), ReportPeriod.for_date(as_of, cfg), cfg))


def committed_runs(spark: SparkSession, location: str) -> dict[dt.date, str]:
    """The run that was committed last for every stored date."""
    if not exists(spark, f"{location}/commits"):
        return {}
    root, fs = hadoop_path(spark, f"{location}/commits")
    runs: dict[dt.date, tuple[int, str]] = {}
    for status in fs.listStatus(root):
        day, _, run = status.getPath().getName().partition("_")
        date = dt.date.fromisoformat(day)
        runs[date] = max((status.getModificationTime(), run), runs.get(date, (0, "")))
    return {date: run for date, (_, run) in runs.items()}


def store_snapshots(cards: DataFrame, dates: list[dt.date], location: str) -> None:
    """Store the scorecards of ``dates`` (column ``as_of``), then commit date by date."""
    spark, run = cards.sparkSession, new_run_id()
    cards.write.partitionBy("as_of").parquet(f"{location}/runs/run={run}")
    for date in dates:
        path, fs = hadoop_path(spark, f"{location}/commits/{date.isoformat()}_{run}")
        fs.create(path, False).close()


def read_snapshots(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    folders = [f"{location}/runs/run={run}/as_of={date.isoformat()}" for date, run in committed_runs(spark, location).items()]
    folders = [f for f in folders if exists(spark, f)]  # a date without rows has no folder
    if not folders:
        return spark.createDataFrame([], schema).select(*SNAPSHOT_COLUMNS)
    return spark.read.schema(schema).option("basePath", f"{location}/runs").parquet(*folders).select(*SNAPSHOT_COLUMNS)


def write_snapshot(src: Sources, as_of, location: str, cfg=DEFAULT_CONFIG) -> StructType:
    """Compute the scorecard for ``as_of`` and store it as that date's latest."""
    d = to_date(as_of)
    card = scorecard_from(src, ReportPeriod.for_date(d, cfg), cfg)
    dated = card.select(F.lit(d).alias("as_of"), *SCORECARD_COLUMNS)
    store_snapshots(dated, [d], location)
    return snapshot_schema(card)


def _location(spark, source_dir, location, name):
    return location or f"{source_store(spark, source_dir)}/{name}"


def scorecard_snapshot_export_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  location: str | None = None, excluded_codes=()) -> DataFrame:
    """Store one date's scorecard and return the whole stored table."""
    cfg = DEFAULT_CONFIG.with_excluded_codes(excluded_codes)
    loc = _location(spark, source_dir, location, "scorecard_snapshots")
    schema = write_snapshot(Sources(spark, source_dir), as_of, loc, cfg)
    return read_snapshots(spark, loc, schema)


def date_range(start, end) -> list[dt.date]:
    first, last = to_date(start), to_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill(spark: SparkSession, source_dir: str, start, end, location: str, cfg=DEFAULT_CONFIG,
             dates_per_job: int = 31) -> DataFrame:
    """Store a scorecard for every date from start to end that is not stored yet.

    Missing dates are computed together by the multi-date plan, in jobs of
    at most ``dates_per_job`` dates. A stopped backfill keeps every committed
    date, and a restart computes only the dates still missing.
    """
    src = Sources(spark, source_dir)
    done = committed_runs(spark, location)
    missing = [d for d in date_range(start, end) if d not in done]
    for i in range(0, len(missing), dates_per_job):
        chunk = missing[i:i + dates_per_job]
        store_snapshots(scorecards_for_dates(src, chunk, cfg), chunk, location)
    schema = stored_schema(spark, start, cfg)
    first, last = to_date(start), to_date(end)
    return read_snapshots(spark, location, schema).where(F.col("as_of").between(F.lit(first), F.lit(last)))


def scorecard_backfill_job(spark: SparkSession, source_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                           location: str | None = None, excluded_codes=()) -> DataFrame:
    """Daily scorecards of a date range; excluded codes stay stored and are left out of the result."""
    loc = _location(spark, source_dir, location, "scorecard_daily")
    stored = backfill(spark, source_dir, start, end, loc)
    return stored.where(~F.col("employee_code").isin([c.rstrip(" ").upper() for c in excluded_codes])) if excluded_codes else stored


METRICS = [("funded", "funded_points"), ("appraisal_month", "appraisal_month_points"),
           ("appraisal_week", "appraisal_week_points")]


def grade_changes(snapshots: DataFrame, start) -> DataFrame:
    """Each day after ``start`` on which an agent's grade differs from the day before.

    Today's rows join yesterday's on (employee_code, as_of - 1), an equi-join;
    a null and a number differ, two nulls are equal.
    """
    first = to_date(start)
    points = snapshots.select("as_of", "employee_code", *POINT_COLUMNS)
    today = points.where(F.col("as_of") > F.lit(first))
    yesterday = points.select(
        F.date_add(F.col("as_of"), 1).alias("as_of"), "employee_code",
        *[F.col(c).alias(f"_prev_{c}") for c in POINT_COLUMNS])
    pairs = today.join(yesterday, ["as_of", "employee_code"], "inner")
    per_metric = pairs.select(
        "as_of", "employee_code",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(f"_prev_{c}").alias("previous_points"),
                     F.col(c).alias("points"))
            for name, c in METRICS])).alias("m"))
    return per_metric.select("as_of", "employee_code", "m.metric", "m.previous_points", "m.points").where(
        ~F.col("previous_points").eqNullSafe(F.col("points")))


def grade_change_log_job(spark: SparkSession, source_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                         location: str | None = None) -> DataFrame:
    snapshots = scorecard_backfill_job(spark, source_dir, start, end, location)
    return grade_changes(snapshots, start)


def team_ranking_history(snapshots: DataFrame) -> DataFrame:
    """Team ranking for every stored Monday report (each covers a full Monday-to-Sunday week).

    The same rule as the single-date ranking, applied per as_of: points per
    counted head, ties sharing a rank, teams without headcount last. The
    window is partitioned by as_of over one row per team and date.
    """
    from pyspark.sql import Window

    from paceboard.functions.keys import label

    mondays = snapshots.where(F.dayofweek("as_of") == 2)
    points = sum(F.coalesce(F.col(c), F.lit(0)) for c in POINT_COLUMNS)
    teams = mondays.groupBy("as_of", label("team").alias("team")).agg(
        F.sum(points).cast("bigint").alias("points"), F.max("headcount").alias("headcount"))
    per_head = F.when(F.col("headcount") != 0, F.col("points").cast("double") / F.col("headcount").cast("double"))
    ranked = teams.withColumn("points_per_head", per_head)
    return ranked.withColumn("rank", F.rank().over(
        Window.partitionBy("as_of").orderBy(F.col("points_per_head").desc_nulls_last())))


def team_ranking_history_job(spark: SparkSession, source_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                             location: str | None = None) -> DataFrame:
    """Weekly team ranking over a date range, read from (and filling) the daily snapshot table."""
    return team_ranking_history(scorecard_backfill_job(spark, source_dir, start, end, location))
