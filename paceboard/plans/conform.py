"""Conform jobs: clean the raw inputs and store the result of each run.

Each run writes to its own new folder under the store (``run=<id>``), so a
run never deletes or overwrites files of an earlier run, and a reader of an
earlier run's output is never disturbed. The returned DataFrame reads the
stored files back, which also cuts the lineage to the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceboard.operators import loans as ln
from paceboard.operators import phone as ph
from paceboard.operators.roster import conform_roster
from paceboard.plans.loan_state import stored_current_state
from paceboard.sources.readers import Sources
from paceboard.sources.sinks import write_new_table
from paceboard.sources.store import new_run_id, source_store


def _run_dir(spark, source_dir) -> str:
    return f"{source_store(spark, source_dir)}/runs/{new_run_id()}"


def roster_conform_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine of conflicting codes and the conformed agent table."""
    run = _run_dir(spark, source_dir)
    conformed = conform_roster(Sources(spark, source_dir).roster)
    write_new_table(conformed.quarantine, f"{run}/roster_quarantine")
    return write_new_table(conformed.agents, f"{run}/agents")


def loans_conform_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every loans row with its key-form code, program class and flags."""
    src = Sources(spark, source_dir)
    run = _run_dir(spark, source_dir)
    agents = write_new_table(conform_roster(src.roster).agents, f"{run}/agents")
    return write_new_table(ln.conform_loans(src.loans, agents), f"{run}/loans_conformed")


def loans_current_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored current state keyed by loan number; conflicts and null numbers are quarantined."""
    return stored_current_state(spark, source_dir)


def phone_daily_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily counter table: one row per extension and call day."""
    run = _run_dir(spark, source_dir)
    daily = ph.phone_daily_counts(Sources(spark, source_dir).phone_snapshots)
    return write_new_table(daily, f"{run}/phone_daily_counts")
