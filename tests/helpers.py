"""Builders of small input frames with the declared schemas."""
# All names, codes and values built here are made up for the tests.

import datetime as dt

from paceboard.sources import schemas

ROSTER_DEFAULTS = dict(user_id=None, first_name="Ann", last_name="Lee", division="Refi Plus East",
                       team="Pod 1", active_code="y", extension=None)
LOAN_DEFAULTS = {f.name: None for f in schemas.LOANS.fields}
ACTIVITY_DEFAULTS = {f.name: None for f in schemas.ACTIVITY.fields}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark, schema, rows, defaults=None):
    names = [f.name for f in schema.fields]
    base = defaults or {n: None for n in names}
    full = []
    for r in rows:
        merged = dict(base)
        merged.update(r)
        full.append(tuple(merged.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def roster(spark, rows):
    return frame(spark, schemas.ROSTER, rows, ROSTER_DEFAULTS)


def loans(spark, rows):
    base = dict(LOAN_DEFAULTS, updated_ts=ts("2024-02-01 05:30:00"))
    return frame(spark, schemas.LOANS, rows, base)


def activity(spark, rows):
    base = dict(ACTIVITY_DEFAULTS, event_ts=ts("2024-01-23 10:00:00"), recorded_ts=ts("2024-01-23 10:05:00"))
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("event_id", i + 1)
        out.append(r)
    return frame(spark, schemas.ACTIVITY, out, base)


def snapshots(spark, rows):
    base = {f.name: None for f in schemas.PHONE_SNAPSHOTS.fields}
    base["snapshot_ts"] = ts("2024-01-23 18:00:00")
    return frame(spark, schemas.PHONE_SNAPSHOTS, rows, base)


def talk(spark, rows):
    return frame(spark, schemas.TALK_DAILY, rows)


def targets(spark, rows):
    return frame(spark, schemas.TARGETS, rows)
