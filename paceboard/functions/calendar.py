"""Reporting periods of the scorecard.

For an as-of date d (the day the report runs):

* week_end is yesterday, d - 1;
* week_start is the Monday of the week holding yesterday, so a Monday reports
  the whole previous week;
* month_start is the first day of d's month;
* cohort_start and cohort_end are d - 60 and d - 30 days;
* month_fraction is (day of month - 1) / days in month, rounded half up to two
  places, so today is not counted and the 1st prorates monthly targets to 0;
* week_fraction is n / 7 truncated to six places, where n runs from 2 on a
  Tuesday to 7 on Sunday and Monday (the numerator runs one day ahead).

The same rules exist twice: as exact Python arithmetic on a literal date
(``ReportPeriod``), which lets Catalyst fold the bounds into Parquet filters,
and as Spark column expressions over a column of dates
(``reporting_calendar``).
"""

from __future__ import annotations

import calendar as _pycal
import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from paceboard.config import DEFAULT_CONFIG, ReportConfig

MONTH_FRACTION_TYPE = DecimalType(3, 2)
WEEK_FRACTION_TYPE = DecimalType(7, 6)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monday_on_or_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


@dataclass(frozen=True)
class ReportPeriod:
    as_of: dt.date
    week_start: dt.date
    week_end: dt.date
    month_start: dt.date
    cohort_start: dt.date
    cohort_end: dt.date
    month_fraction: Decimal
    week_fraction: Decimal

    @classmethod
    def for_date(cls, as_of, cfg: ReportConfig = DEFAULT_CONFIG) -> "ReportPeriod":
        d = to_date(as_of)
        yesterday = d - dt.timedelta(days=1)
        week_start = monday_on_or_before(yesterday)
        days_in_month = _pycal.monthrange(d.year, d.month)[1]
        elapsed = d.day - 1
        # Round half up to two places with integers only.
        hundredths = (200 * elapsed + days_in_month) // (2 * days_in_month)
        month_fraction = Decimal(hundredths).scaleb(-2).quantize(Decimal("0.01"))
        n = min((d - week_start).days + 1, 7)
        millionths = n * 1_000_000 // 7
        week_fraction = Decimal(millionths).scaleb(-6).quantize(Decimal("0.000001"))
        return cls(
            as_of=d,
            week_start=week_start,
            week_end=yesterday,
            month_start=d.replace(day=1),
            cohort_start=d - dt.timedelta(days=cfg.cohort_start_days),
            cohort_end=d - dt.timedelta(days=cfg.cohort_end_days),
            month_fraction=month_fraction,
            week_fraction=week_fraction,
        )

    # Literal columns, typed so that decimal arithmetic keeps exact scales.
    def lit_month_fraction(self) -> Column:
        return F.lit(self.month_fraction).cast(MONTH_FRACTION_TYPE)

    def lit_week_fraction(self) -> Column:
        return F.lit(self.week_fraction).cast(WEEK_FRACTION_TYPE)


def midnight(d) -> Column:
    """00:00 of a date as a zone-less timestamp literal."""
    return F.lit(to_date(d)).cast(TimestampNTZType())


# ---------------------------------------------------------------------------
# The same rules as column expressions over a date column.


def week_start_expr(d: Column) -> Column:
    return F.date_trunc("week", F.date_sub(d, 1)).cast("date")


def month_fraction_expr(d: Column) -> Column:
    k = F.dayofmonth(d) - 1
    n = F.dayofmonth(F.last_day(d))
    hundredths = F.floor((k * 200 + n) / (n * 2)).cast("decimal(5,0)")
    return (hundredths * F.lit(Decimal("0.01"))).cast(MONTH_FRACTION_TYPE)


def week_fraction_expr(d: Column) -> Column:
    n = F.least(F.datediff(d, week_start_expr(d)) + 1, F.lit(7))
    millionths = F.floor(n * 1_000_000 / 7).cast("decimal(7,0)")
    return (millionths * F.lit(Decimal("0.000001"))).cast(WEEK_FRACTION_TYPE)


def reporting_calendar(dates: DataFrame, column: str = "as_of",
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per input date with its reporting periods and fractions."""
    d = F.col(column).cast("date")
    return dates.select(
        d.alias("as_of"),
        week_start_expr(d).alias("week_start"),
        F.date_sub(d, 1).alias("week_end"),
        F.trunc(d, "month").alias("month_start"),
        F.date_sub(d, cfg.cohort_start_days).alias("cohort_start"),
        F.date_sub(d, cfg.cohort_end_days).alias("cohort_end"),
        month_fraction_expr(d).alias("month_fraction"),
        week_fraction_expr(d).alias("week_fraction"),
    )


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` on zone-less timestamps (no time-zone shifts)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def monday_of(c: Column) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    return F.date_trunc("week", c.cast("date")).cast("date")


def as_utc_instant(c: Column) -> Column:
    """A zone-less timestamp as the instant with the same wall clock in UTC.

    Structured Streaming's watermarks and time windows need instants; reading
    the wall clock as UTC keeps day windows on calendar days whatever the
    session time zone.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast(TimestampNTZType())
    micros = F.timestamp_diff("MICROSECOND", epoch, c)
    return F.timestamp_micros(micros)


def from_utc_instant(c: Column) -> Column:
    """The inverse of ``as_utc_instant``: the instant's UTC wall clock as a zone-less timestamp."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast(TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
