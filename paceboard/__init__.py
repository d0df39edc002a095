"""paceboard: a sales-team scorecard and loan-pipeline analytics library on Spark.

From a staff roster, a loan extract, lead and pipeline events, phone counters and
manager-set targets, paceboard computes period-to-date production, cohort
pull-through, open pipeline, net lead flow, call activity, opt-outs and team
headcount, grades each agent against time-prorated targets and assembles a
dashboard-ready scorecard for a chosen as-of date.

Every operator is a function from DataFrames to a DataFrame built only from
Spark's own expressions, so Catalyst can prune columns, push filters into the
Parquet scans and keep the work inside whole-stage code generation.
"""

from paceboard.config import ReportConfig, DEFAULT_CONFIG
from paceboard.functions.calendar import ReportPeriod

__all__ = ["ReportConfig", "DEFAULT_CONFIG", "ReportPeriod"]
