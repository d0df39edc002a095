"""Command line: run one job over a source folder and write or show its result.

    python -m paceboard list
    python -m paceboard agent_scorecard /data/sales --as-of 2026-01-22 --out /data/out/scorecard
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from paceboard.plans import (
    activity_history, conform, daily_scorecards, event_loans, forecast, funding_curve, late_grades, lead_forecast, loan_handover, loan_history,
    month_end_outlook, phone_credit, phone_history, quality, repeat_effect, report, scorecard_views, snapshots, target_proposal, trend_alerts,
)
from paceboard.streaming import jobs as streams

MODULES = [report, conform, daily_scorecards, event_loans, forecast, funding_curve, late_grades, lead_forecast, loan_handover,
           loan_history, activity_history, month_end_outlook, phone_credit, phone_history, quality, repeat_effect, scorecard_views, snapshots,
           target_proposal, trend_alerts, streams]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="paceboard")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--excluded-codes", default="")
    parser.add_argument("--out", help="write the result as Parquet here (else show 20 rows)")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for key in ("as_of", "start", "end"):
        if getattr(args, key) and key in params:
            kwargs[key] = getattr(args, key)
    if args.excluded_codes and "excluded_codes" in params:
        kwargs["excluded_codes"] = [c for c in args.excluded_codes.split(",") if c]
    spark = SparkSession.builder.appName(f"paceboard-{args.job}").getOrCreate()
    df = fn(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
