"""Data-quality audits of the raw inputs: defects that change scorecard rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG
from paceboard.functions.keys import key_form, label
from paceboard.operators import targets as tg
from paceboard.operators.roster import ROSTER_COLUMNS, conform_roster
from paceboard.operators.loans import LOAN_COLUMNS
from paceboard.sources.readers import Sources


def _checks(*frames: DataFrame) -> DataFrame:
    """One (check, rows) row per column of the one-row ``frames``, named after the column.

    A global aggregate has exactly one row whatever its input, so every check
    is always present. Each frame is computed once, however many checks it holds.
    """
    rows = [
        frame.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("check"), F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast("bigint").alias("rows"))
            for name in frame.columns
        ])).alias("_c")).select("_c.check", "_c.rows")
        for frame in frames
    ]
    return reduce(DataFrame.unionByName, rows)


def _repeated_rows(rows: DataFrame) -> DataFrame:
    """How many rows repeat an earlier row in every column."""
    return rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
        F.sum("_extra").alias("repeated rows"))


def roster_quality_report(roster: DataFrame, targets: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    conformed = conform_roster(roster, cfg)
    agents = conformed.agents
    conflicting = conformed.quarantine.agg(F.count_distinct("employee_key").alias("conflicting codes"))
    ext_share = Window.partitionBy("extension")
    shared = agents.where(F.col("extension").isNotNull()).withColumn(
        "_peers", F.count(F.lit(1)).over(ext_share)).agg(F.count_if(F.col("_peers") > 1).alias("shared extension"))
    target_divs = targets.select(label("division").alias("_division")).distinct()
    no_targets = (
        agents.where(F.col("plus_scope")).withColumn("_division", label("division"))
        .join(target_divs, "_division", "left_anti").agg(F.count(F.lit(1)).alias("division without targets"))
    )
    nulls = agents.agg(
        F.count_if(F.col("last_name").isNull()).alias("null last name"),
        F.count_if(F.col("team").isNull()).alias("null team"),
        F.count_if(F.col("division").isNull()).alias("null division"),
        F.count_if(F.col("extension").isNull()).alias("null extension"),
    )
    return _checks(_repeated_rows(roster.select(*ROSTER_COLUMNS)), conflicting, nulls, shared, no_targets)


def loans_quality_report(loans: DataFrame, roster: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    agents = conform_roster(roster, cfg).agents.select(F.col("employee_code").alias("_known"))
    keyed = loans.select(*LOAN_COLUMNS).withColumn("_key", key_form("employee_code"))
    # Counted per code before the roster is asked, so a busy code is one row of the join.
    defects = {
        "null loan_id": F.col("loan_id").isNull(),
        "null employee_code": F.col("employee_code").isNull(),
        "null program": F.col("program").isNull(),
        "null application_ts": F.col("application_ts").isNull(),
        "unknown employee_code": F.col("_key").isNotNull(),
        "funded before approved": F.col("funded_ts") < F.col("approved_ts"),
    }
    per_code = keyed.groupBy("_key").agg(*[F.count_if(test).alias(name) for name, test in defects.items()])
    known = F.col("_known").isNotNull()
    row_checks = per_code.join(agents, per_code["_key"] == agents["_known"], "left").agg(*[
        F.sum(F.when(known, 0).otherwise(F.col(name)) if name == "unknown employee_code" else F.col(name)).alias(name)
        for name in defects
    ])
    repeated_ids = (
        loans.where(F.col("loan_id").isNotNull()).groupBy("loan_id").count()
        .agg(F.count_if(F.col("count") > 1).alias("repeated loan_id"))
    )
    shared_time = (
        keyed.where(F.col("_key").isNotNull() & F.col("application_ts").isNotNull() & F.col("loan_id").isNotNull())
        .groupBy("_key", "application_ts").agg(F.count_distinct("loan_id").alias("_ids"))
        .agg(F.count_if(F.col("_ids") > 1).alias("shared application time"))
    )
    return _checks(row_checks, _repeated_rows(loans.select(*LOAN_COLUMNS)), repeated_ids, shared_time)


def loan_duplicates(loans: DataFrame) -> DataFrame:
    """Loan numbers carried by more than one extract row."""
    rows = loans.select(*LOAN_COLUMNS).where(F.col("loan_id").isNotNull())
    per_id = rows.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_ts").alias("first_updated_ts"),
        F.max("updated_ts").alias("last_updated_ts"),
        F.count("funded_ts").alias("funded_rows"),
        F.count_distinct(key_form("employee_code")).alias("codes"),
    ).where(F.col("rows") > 1)
    distinct_rows = rows.distinct().groupBy("loan_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.join(distinct_rows, "loan_id", "inner").select(
        "loan_id", "rows", "distinct_rows", "first_updated_ts", "last_updated_ts", "funded_rows", "codes")


def orphan_loans(loans: DataFrame, agents: DataFrame) -> DataFrame:
    """Loan codes matching no conformed agent (quarantined codes count as orphans).

    Loans are aggregated per code first, so the anti-join runs at code grain
    and a code holding a large share of the loans never skews a join task.
    """
    known = agents.select("employee_code")
    per_code = (
        loans.where(F.col("employee_code").isNotNull())
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("loan_id").alias("loans"),
             F.min("application_ts").alias("first_application_ts"),
             F.max("application_ts").alias("last_application_ts"))
    )
    return per_code.join(known, "employee_code", "left_anti")


def target_coverage(agents: DataFrame, targets: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Plus divisions on the roster and whether each has Minimum, Expectation and Goal rows."""
    divisions = agents.where(F.col("plus_scope")).groupBy(label("division").alias("division")).agg(
        F.count(F.lit(1)).alias("agents"))
    tiers = targets.groupBy(label("division").alias("division")).agg(
        F.max(label("tier") == cfg.minimum_tier).alias("has_minimum"),
        F.max(label("tier") == cfg.expectation_tier).alias("has_expectation"),
        F.max(label("tier") == cfg.goal_tier).alias("has_goal"),
    )
    joined = divisions.join(F.broadcast(tiers), "division", "left")
    return joined.select(
        "division", "agents",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_minimum", "has_expectation", "has_goal")])


# ---------------------------------------------------------------------------
# Jobs of (spark, source_dir).


def targets_validation_job(spark, source_dir) -> DataFrame:
    return tg.targets_validation(Sources(spark, source_dir).targets)


def roster_quality_report_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return roster_quality_report(src.roster, src.targets)


def loans_quality_report_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return loans_quality_report(src.loans, src.roster)


def loan_duplicates_job(spark, source_dir) -> DataFrame:
    return loan_duplicates(Sources(spark, source_dir).loans)


def orphan_loans_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return orphan_loans(src.loans, conform_roster(src.roster).agents)


def target_coverage_job(spark, source_dir) -> DataFrame:
    src = Sources(spark, source_dir)
    return target_coverage(conform_roster(src.roster).agents, src.targets)
