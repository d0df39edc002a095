"""Read the raw tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paceboard.sources.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy handles on the raw tables of one source folder.

    Each attribute is a fresh scan, so Catalyst prunes columns and pushes
    filters separately for every use.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def roster(self) -> DataFrame:
        return self._read("roster")

    @property
    def loans(self) -> DataFrame:
        return self._read("loans")

    @property
    def activity(self) -> DataFrame:
        return self._read("activity")

    @property
    def event_loans(self) -> DataFrame:
        return self._read("event_loans")

    @property
    def phone_snapshots(self) -> DataFrame:
        return self._read("phone_snapshots")

    @property
    def talk_daily(self) -> DataFrame:
        return self._read("talk_daily")

    @property
    def agent_states(self) -> DataFrame:
        return self._read("agent_states")

    @property
    def targets(self) -> DataFrame:
        return self._read("targets")
