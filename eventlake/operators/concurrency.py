"""How many plays run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.behaviour import DAY_MS, epoch_day, milliseconds

MINUTE_MS = 60_000


def peak_concurrent_plays(listen: DataFrame) -> DataFrame:
    """Per UTC date on which a play starts: the most plays running at one millisecond, and the first such millisecond.

    A play runs from ``ts`` for its duration, past midnight too. Starts add one and ends take one away; their running sum is
    the number of plays. It is taken within each minute, on top of the sum at the minute's start, which
    comes from the minutes of its date and the dates before, so no task gets more than a minute's
    milliseconds, whatever the number of plays.
    """
    runs = F.floor(F.col("duration") * 1000).cast("bigint")
    usable = "ts IS NOT NULL AND duration >= 0.001 AND duration < double('infinity')"
    plays = listen.where(usable).distinct().select(milliseconds().alias("at"), runs.alias("runs"))
    dates = plays.select(epoch_day("at").alias("day")).distinct()
    # A date can peak at its midnight, when plays of the day before still run.
    midnights = dates.select((F.col("day") * DAY_MS).alias("at"), F.lit(0).cast("bigint").alias("change"))
    ends = F.struct((F.col("at") + F.col("runs")).alias("at"), F.lit(-1).cast("bigint").alias("change"))
    starts = F.struct("at", F.lit(1).cast("bigint").alias("change"))
    changes = plays.select(F.inline(F.array(starts, ends))).unionByName(midnights)
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).select("*", epoch_day("at").alias("day"), F.floor(F.col("at") / MINUTE_MS).alias("minute"))
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    earlier = lambda keys, order: F.coalesce(F.sum("change").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per date, so one task can add them up.
    by_date = minutes.groupBy("day").agg(F.sum("change").alias("change")).select("day", earlier([], "day").alias("at_midnight"))
    by_minute = minutes.select("day", "minute", earlier(["day"], "minute").alias("in_day")).join(by_date, "day").select("minute", (F.col("in_day") + F.col("at_midnight")).alias("running"))
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    running = moments.select("day", "minute", "at", so_far.alias("more")).join(by_minute, "minute").select("day", "at", (F.col("running") + F.col("more")).alias("plays"))
    most = F.max(F.struct("plays", (-F.col("at")).alias("at"))).alias("most")
    peaks = running.groupBy("day").agg(most).join(dates, "day", "left_semi")
    return peaks.select(F.date_from_unix_date(F.col("day").try_cast("int")).alias("date"), F.col("most.plays").alias("peak_plays"), (-F.col("most.at")).alias("peak_at"))
