"""Declared schemas of the raw inputs.

Reading with a declared schema (instead of inferring one) keeps types stable
when a file is missing a column or a writer changes a type, and lets Spark
skip the schema-merging footer scan over many files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


ROSTER = _schema(
    ("employee_code", StringType()),
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("division", StringType()),
    ("team", StringType()),
    ("active_code", StringType()),
    ("extension", LongType()),
)

LOANS = _schema(
    ("loan_id", LongType()),
    ("employee_code", StringType()),
    ("program", StringType()),
    ("application_ts", TimestampNTZType()),
    ("pre_process_ts", TimestampNTZType()),
    ("in_process_ts", TimestampNTZType()),
    ("appraisal_ts", TimestampNTZType()),
    ("approved_ts", TimestampNTZType()),
    ("funded_ts", TimestampNTZType()),
    ("denied_ts", TimestampNTZType()),
    ("withdrawn_ts", TimestampNTZType()),
    ("rescinded_ts", TimestampNTZType()),
    ("updated_ts", TimestampNTZType()),
)

ACTIVITY = _schema(
    ("event_id", LongType()),
    ("employee_code", StringType()),
    ("user_id", LongType()),
    ("activity_date", DateType()),
    ("event_ts", TimestampNTZType()),
    ("event_name", StringType()),
    ("channel", StringType()),
    ("recorded_ts", TimestampNTZType()),
)

EVENT_LOANS = _schema(
    ("event_id", LongType()),
    ("loan_id", LongType()),
)

PHONE_SNAPSHOTS = _schema(
    ("extension", LongType()),
    ("agent_name", StringType()),
    ("call_date", DateType()),
    ("outbound_count", LongType()),
    ("snapshot_ts", TimestampNTZType()),
)

TALK_DAILY = _schema(
    ("extension", LongType()),
    ("call_date", DateType()),
    ("talk_seconds", LongType()),
)

AGENT_STATES = _schema(
    ("extension", LongType()),
    ("call_date", DateType()),
    ("state", StringType()),
    ("seconds", LongType()),
)

TARGETS = _schema(
    ("division", StringType()),
    ("tier", StringType()),
    ("funded_month", IntegerType()),
    ("appraisal_month", IntegerType()),
    ("appraisal_week", IntegerType()),
)

TABLES = {
    "roster": ROSTER,
    "loans": LOANS,
    "activity": ACTIVITY,
    "event_loans": EVENT_LOANS,
    "phone_snapshots": PHONE_SNAPSHOTS,
    "talk_daily": TALK_DAILY,
    "agent_states": AGENT_STATES,
    "targets": TARGETS,
}
