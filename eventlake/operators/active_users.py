"""Distinct users over any range of dates, from one small summary per date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.behaviour import epoch_day, milliseconds

#: Binary logarithm of a summary's buckets: 16,384, at most about 16 KB a date, for a standard error under 1%.
PRECISION = 14


def daily_summaries(*logs: DataFrame) -> DataFrame:
    """(date, users): a mergeable sketch of the users seen in any log on each UTC date. Small dates are counted exactly."""
    seen = [log.select(epoch_day(milliseconds()).alias("day"), "userId").dropna() for log in logs]
    dates = F.date_from_unix_date(F.col("day").try_cast("int"))
    return reduce(DataFrame.unionByName, seen).groupBy(dates.alias("date")).agg(F.hll_sketch_agg("userId", PRECISION).alias("users"))


def users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """The number of distinct users from date ``first`` to ``last``, both included."""
    return summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def rolling_active_users(summaries: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per date with activity the distinct users of the last 7 and 28 days, that date included.

    Each summary goes to all dates whose range it lies in; no event is read.
    """
    dates = summaries.select("date")
    later = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("later")
    spread = summaries.select(F.col("date").alias("__of"), "users", later).select(F.date_add("__of", F.col("later")).alias("date"), "later", "users")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("users")))).cast("double").alias(f"active_{n}d") for n in ranges]
    return spread.join(dates, "date", "left_semi").groupBy("date").agg(*counts)
