"""Event-time columns.

Events carry ``ts`` in epoch milliseconds. The lake keys time on the whole UTC
second, ``ts_ts``. Calendar parts are derived from epoch arithmetic, so they are
UTC whatever the session time zone is, and they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# The whole seconds a Spark timestamp can hold: it counts microseconds in 64 bits.
MIN_SECOND = -9223372036854
MAX_SECOND = 9223372036854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts_ms: Column | str) -> Column:
    """Whole epoch second ``floor(ts / 1000)``; NULL stays NULL."""
    return F.floor(_col(ts_ms) / F.lit(1000))


def event_time(ts_ms: Column | str) -> Column:
    """``ts_ts``: the timestamp of the whole second that holds ``ts``.

    A ``ts`` outside the timestamp range has no event time and gives NULL, so one
    corrupt value cannot fail a whole job.
    """
    second = epoch_second(ts_ms)
    return F.when(second.between(MIN_SECOND, MAX_SECOND), F.timestamp_seconds(second))


def with_event_time(df: DataFrame, ts: str = "ts", name: str = "ts_ts") -> DataFrame:
    """Add ``ts_ts`` to a log or a stream."""
    return df.withColumn(name, event_time(ts))


def utc_date(ts_ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(_col(ts_ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def calendar_parts(ts_ts: Column | str) -> dict[str, Column]:
    """Year, month, day of month, hour and minute of a timestamp, in UTC, as INT."""
    seconds = F.unix_seconds(_col(ts_ts))
    date = utc_date(ts_ts)
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.floor(second_of_day / F.lit(3600)).cast("int"),
        "minute": F.floor(F.pmod(seconds, F.lit(3600)) / F.lit(60)).cast("int"),
    }


def iso_week(ts_ts: Column | str) -> Column:
    """ISO-8601 week number (1 to 53) of the UTC date, without its year."""
    return F.weekofyear(utc_date(ts_ts))


def day_of_week(ts_ts: Column | str) -> Column:
    """Day of the week of the UTC date, Monday = 1 to Sunday = 7."""
    return (F.weekday(utc_date(ts_ts)) + F.lit(1)).cast("int")


def epoch_seconds(ts_ts: Column | str) -> Column:
    """A timestamp as epoch seconds."""
    return F.unix_seconds(_col(ts_ts))


def format_epoch(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text, in UTC; NULL stays NULL."""
    ts_ts = F.timestamp_seconds(_col(seconds))
    parts = calendar_parts(ts_ts)
    second = F.pmod(F.unix_seconds(ts_ts), F.lit(60))
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        parts["year"],
        parts["month"],
        parts["day"],
        parts["hour"],
        parts["minute"],
        second,
    )
    return F.when(ts_ts.isNotNull(), text)
