"""Conform the hand-kept roster into one row per agent code.

The roster is typed by hand: rows repeat, and a few codes are re-entered with
different case, trailing spaces and conflicting details. Exact repeats count
once. A code (in key form) carried by two or more differing rows is ambiguous,
so all of its rows are quarantined and it gets no agent row; silently picking
one would move an agent between divisions or teams from run to run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.keys import full_name, in_plus_scope, in_refi_scope, is_active, key_form
from paceboard.sources.schemas import ROSTER

ROSTER_COLUMNS = [f.name for f in ROSTER.fields]

AGENT_COLUMNS = [
    "employee_code", "user_id", "first_name", "last_name", "division", "team",
    "extension", "active", "agent_name", "plus_scope", "refi_scope",
]


class ConformedRoster(NamedTuple):
    agents: DataFrame
    quarantine: DataFrame


def conform_roster(roster: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> ConformedRoster:
    keyed = roster.select(*ROSTER_COLUMNS).withColumn("_key", key_form("employee_code"))
    # Repeats collapse map-side in the distinct; then one aggregation per key
    # counts the differing variants, so copies of one row never pile up in a task.
    others = [c for c in ROSTER_COLUMNS]
    variants = (
        keyed.dropDuplicates(ROSTER_COLUMNS + ["_key"])
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_variants"), F.first(F.struct(*others)).alias("_row"))
    )
    single = variants.where(F.col("_variants") == 1).select(
        "_key", *[F.col(f"_row.{c}").alias(c) for c in others])
    agents = single.select(
        F.col("_key").alias("employee_code"),
        "user_id", "first_name", "last_name", "division", "team", "extension",
        is_active("active_code", cfg).alias("active"),
        full_name("first_name", "last_name").alias("agent_name"),
        in_plus_scope("division", cfg).alias("plus_scope"),
        in_refi_scope("division", cfg).alias("refi_scope"),
    )
    conflicting = variants.where(F.col("_variants") > 1).select("_key")
    quarantine = (
        keyed.join(conflicting, "_key", "left_semi")
        .select(F.col("_key").alias("employee_key"), *ROSTER_COLUMNS,
                F.lit("conflicting details").alias("reason"))
    )
    return ConformedRoster(agents, quarantine)


def agents_of(roster: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform_roster(roster, cfg).agents
