"""Production, cohort, pipeline and opt-out measures from the loan extract.

The scorecard counts loan *rows* as the extract holds them: repeats and older
versions of a loan all count. Facts are aggregated per agent key before they
meet the roster, so the join works on one row per agent however many loans
there are, and the hot agent with a large share of all loans is combined
map-side by the partial aggregation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig
from paceboard.functions.calendar import ReportPeriod, midnight
from paceboard.functions.keys import is_core_program, is_other_program, key_form, program_class
from paceboard.sources.schemas import LOANS

LOAN_COLUMNS = [f.name for f in LOANS.fields]


def _program_test(kind: str, cfg: ReportConfig) -> Column:
    if kind == "core":
        return is_core_program("program", cfg)
    if kind == "other":
        return is_other_program("program", cfg)
    raise ValueError(f"program kind must be 'core' or 'other', not {kind!r}")


def conform_loans(loans: DataFrame, agents: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every loans row with its key-form code, program class and validation flags."""
    known = agents.select(F.col("employee_code").alias("_known"))
    keyed = loans.select(*LOAN_COLUMNS).withColumn("employee_code", key_form("employee_code"))
    out_of_order = (
        (F.col("funded_ts") < F.col("approved_ts")) | (F.col("funded_ts") < F.col("application_ts"))
    )
    return (
        keyed.join(known, keyed["employee_code"] == known["_known"], "left")
        .select(
            *LOAN_COLUMNS,
            program_class("program", cfg).alias("program_class"),
            F.col("_known").isNotNull().alias("known_agent"),
            F.coalesce(out_of_order, F.lit(False)).alias("out_of_order"),
            F.col("loan_id").isNotNull().alias("has_loan_id"),
        )
    )


def month_production(loans: DataFrame, agents: DataFrame, period: ReportPeriod,
                     kind: str = "core", cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fundings and appraisal orders since month start per agent with a row of the kind.

    The date tests sit inside the aggregate, not in a filter: an agent whose
    loans of the kind are all older keeps a row of zeros (and is graded),
    while an agent with no such loans has no row at all.
    """
    start = midnight(period.month_start)
    counts = (
        loans.where(_program_test(kind, cfg))
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(
            F.count_if(F.col("funded_ts") >= start).alias("funded"),
            F.count_if(F.col("appraisal_ts") >= start).alias("appraisals"),
        )
    )
    return agents.join(counts, "employee_code", "inner")


def mtd_production(loans: DataFrame, agents: DataFrame, period: ReportPeriod,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-to-date core fundings and appraisal orders per Plus-division agent."""
    scope = agents.where(F.col("plus_scope"))
    return month_production(loans, scope, period, "core", cfg).select(
        "employee_code", "agent_name", "division",
        F.col("funded").alias("funded_month"),
        F.col("appraisals").alias("appraisals_month"),
    )


def mtd_production_other(loans: DataFrame, agents: DataFrame, period: ReportPeriod,
                         cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-to-date non-core fundings and appraisal orders per agent of any division."""
    return month_production(loans, agents, period, "other", cfg).select(
        "employee_code", "agent_name",
        F.col("funded").alias("funded_month_other"),
        F.col("appraisals").alias("appraisals_month_other"),
    )


def pullthrough_cohort(loans: DataFrame, agents: DataFrame, period: ReportPeriod,
                       kind: str = "core", cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pre-process cohort and its fundings per Plus-division agent, as the scorecard counts them."""
    suffix = {"core": "", "other": "_other"}[kind]
    columns = [f"preip_cohort{suffix}", f"funded_since{suffix}"]
    return (
        plus_cohorts(loans, agents, period, cfg)
        .where(F.col(columns[0]).isNotNull())
        .select("employee_code", *columns)
    )


def plus_cohorts(loans: DataFrame, agents: DataFrame, period: ReportPeriod,
                 cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Core and other cohorts side by side, one row per Plus-division agent with either."""
    scope = agents.where(F.col("plus_scope")).select("employee_code")
    return agent_cohort_measures(loans, period, cfg).join(scope, "employee_code", "left_semi")


def open_core_rows(loans: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return loans.where(
        is_core_program("program", cfg)
        & F.col("in_process_ts").isNotNull()
        & F.col("denied_ts").isNull()
        & F.col("funded_ts").isNull()
        & F.col("withdrawn_ts").isNull()
        & F.col("rescinded_ts").isNull()
    )


def open_loans(loans: DataFrame, agents: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open core loans per agent, counted by distinct application time."""
    counts = (
        open_core_rows(loans, cfg)
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(F.count_distinct("application_ts").alias("open_loans"))
    )
    return agents.join(counts, "employee_code", "inner").select("employee_code", "agent_name", "open_loans")


def exit_ts() -> Column:
    """A rescission wins over a withdrawal, even when only the withdrawal is in the period."""
    return F.coalesce(F.col("rescinded_ts"), F.col("withdrawn_ts"))


def opt_outs(loans: DataFrame, period: ReportPeriod, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Core loans withdrawn or rescinded after approval in the report week, per code.

    Bounds are midnights: an exit later on week_end falls outside. There is no
    roster filter, so unknown codes appear and a null code forms its own row.
    """
    exit_col = exit_ts()
    return (
        loans.where(
            is_core_program("program", cfg)
            & exit_col.between(midnight(period.week_start), midnight(period.week_end))
            & (exit_col > F.col("approved_ts"))
        )
        .groupBy(key_form("employee_code").alias("employee_code"))
        .agg(F.count(F.lit(1)).alias("opt_outs"))
    )


class CurrentState(NamedTuple):
    current: DataFrame
    quarantine: DataFrame


def current_state(loans: DataFrame) -> CurrentState:
    """Latest version of every loan number, with the number of distinct versions.

    Exact repeats count once. When differing rows share the greatest
    updated_ts the loan is a conflict: its rows are quarantined. Rows with no
    loan number are quarantined too. The result depends only on the set of
    rows, so any split into batches, any order and any replay give the same
    table.

    Only aggregations are used: repeats collapse map-side in the distinct,
    then versions are counted per (loan, updated_ts) and per loan, and
    ``max_by`` picks the latest; a loan with many copies or versions never
    has to be sorted in one task.
    """
    rows = loans.select(*LOAN_COLUMNS)
    numbered = rows.where(F.col("loan_id").isNotNull())
    others = [c for c in LOAN_COLUMNS if c not in ("loan_id", "updated_ts")]
    per_stamp = (
        numbered.dropDuplicates(LOAN_COLUMNS)
        .groupBy("loan_id", "updated_ts")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_row"))
    )
    per_loan = per_stamp.groupBy("loan_id").agg(
        F.sum("_n").alias("versions"),
        F.max_by(F.struct("_n", "_row", "updated_ts"), "updated_ts").alias("_latest"),
    )
    current = per_loan.where(F.col("_latest._n") == 1).select(
        "loan_id", *[F.col(f"_latest._row.{c}").alias(c) for c in others],
        F.col("_latest.updated_ts").alias("updated_ts"), "versions",
    ).select(*LOAN_COLUMNS, "versions")
    conflicts = per_loan.where(F.col("_latest._n") > 1).select("loan_id")
    quarantine = (
        numbered.join(conflicts, "loan_id", "left_semi")
        .withColumn("reason", F.lit("conflicting latest versions"))
        .unionByName(rows.where(F.col("loan_id").isNull()).withColumn("reason", F.lit("null loan_id")))
    )
    return CurrentState(current, quarantine)


def as_seen_on(loans: DataFrame, as_of) -> DataFrame:
    """Blank out milestone times at or after as_of 00:00, as if the extract were taken then."""
    cut = midnight(as_of)
    milestones = [c for c in LOAN_COLUMNS if c.endswith("_ts") and c != "updated_ts"]
    return loans.select(
        *[F.when(F.col(c) < cut, F.col(c)).alias(c) if c in milestones else F.col(c) for c in loans.columns]
    )


def agent_loan_measures(loans: DataFrame, period: ReportPeriod, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scorecard's per-code loan measures in one pass over the extract.

    Month production, open pipeline and opt-outs all group loans rows by
    code, so one scan and one partial aggregation serve them. ``core_rows``
    tells whether the code has any core row, which decides whether it is
    graded on monthly production.
    """
    core = is_core_program("program", cfg)
    start = midnight(period.month_start)
    exit_col = exit_ts()
    is_open = (
        core & F.col("in_process_ts").isNotNull() & F.col("denied_ts").isNull() & F.col("funded_ts").isNull()
        & F.col("withdrawn_ts").isNull() & F.col("rescinded_ts").isNull()
    )
    is_opt_out = (
        core & exit_col.between(midnight(period.week_start), midnight(period.week_end))
        & (exit_col > F.col("approved_ts"))
    )
    return loans.groupBy(key_form("employee_code").alias("employee_code")).agg(
        F.count_if(core).alias("core_rows"),
        F.count_if(core & (F.col("funded_ts") >= start)).alias("funded_month"),
        F.count_if(core & (F.col("appraisal_ts") >= start)).alias("appraisals_month"),
        F.count_distinct(F.when(is_open, F.col("application_ts"))).alias("open_loans"),
        F.count_if(F.coalesce(is_opt_out, F.lit(False))).alias("opt_outs"),
    )


def agent_cohort_measures(loans: DataFrame, period: ReportPeriod, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Core and other pre-process cohorts per code, each with the fundings since.

    The rule is that of a self-join of loans on agent and loan number: a loan
    number with k rows, f of them funded and m of them in the cohort adds m*k
    to the cohort and m*f to the fundings; a row with no loan number adds 1
    and 0. One aggregation per (code, loan number) yields m, k and f, so
    nothing is joined. Only loan numbers between the cohort's smallest and
    largest can matter; numbers rise with application time, so that range
    leaves out most of a long history. The four counts are null for a code
    without a qualifying row of that kind.
    """
    in_window = F.col("pre_process_ts").between(midnight(period.cohort_start), midnight(period.cohort_end))
    core, other = is_core_program("program", cfg), is_other_program("program", cfg)
    in_cohort = in_window & (core | other)
    # Two numbers, read at once so that the next scan can skip files by them.
    first, last = loans.where(in_cohort).agg(F.min("loan_id"), F.max("loan_id")).first()
    per_loan = (
        loans.where(F.col("loan_id").between(first, last) | (F.col("loan_id").isNull() & in_cohort))
        .groupBy(key_form("employee_code").alias("employee_code"), "loan_id")
        .agg(F.count_if(in_window & core).alias("m_core"), F.count_if(in_window & other).alias("m_other"),
             F.count(F.lit(1)).alias("k"), F.count("funded_ts").alias("f"))
        .where((F.col("m_core") > 0) | (F.col("m_other") > 0))
    )
    no_id = F.col("loan_id").isNull()

    def sums(m):
        return (F.sum(F.when(no_id, F.col(m)).otherwise(F.col(m) * F.col("k"))),
                F.sum(F.when(no_id, F.lit(0)).otherwise(F.col(m) * F.col("f"))),
                F.max(F.col(m)) > 0)

    core_n, core_f, has_core = sums("m_core")
    other_n, other_f, has_other = sums("m_other")
    return per_loan.groupBy("employee_code").agg(
        F.when(has_core, core_n).alias("preip_cohort"), F.when(has_core, core_f).alias("funded_since"),
        F.when(has_other, other_n).alias("preip_cohort_other"),
        F.when(has_other, other_f).alias("funded_since_other"),
    )
