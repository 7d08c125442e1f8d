"""Page paths that many sessions share, whatever their length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.behaviour import epoch_day, milliseconds, with_next
from eventlake.sources.scratch import stored

SESSION = ["userId", "sessionId"]


def session_steps(page_views: DataFrame) -> DataFrame:
    """(userId, sessionId, at, page): each session's steps from 1 on. Requests of one page after each other are one step.

    Steps are numbered per day and then shifted by those of the session's earlier days, so a bot's endless session is
    spread over many tasks.
    """
    requests = page_views.dropna(subset=[*SESSION, "ts", "page"]).distinct().select(*SESSION, milliseconds().alias("ts"), "itemInSession", "page")
    order = [F.col("ts"), F.col("itemInSession").asc_nulls_first(), F.col("page")]
    last = with_next(requests, SESSION, order, F.col("page"), "next").where("next IS NULL OR next != page").withColumn("day", epoch_day("ts"))
    by_day = [*SESSION, "day"]
    numbered = last.select(*by_day, "page", F.row_number().over(Window.partitionBy(*by_day).orderBy(*order)).alias("at"))
    before = Window.partitionBy(*SESSION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = last.groupBy(*by_day).agg(F.count(F.lit(1)).alias("steps")).select(*by_day, F.coalesce(F.sum("steps").over(before), F.lit(0)).alias("earlier"))
    return numbered.join(days, by_day).select(*SESSION, (F.col("at") + F.col("earlier")).alias("at"), "page")


def frequent_page_paths(page_views: DataFrame, percent: int = 1) -> DataFrame:
    """Each path of two or more steps in a row that at least ``percent`` of all sessions have, and how many have it.

    A path is only frequent if both its halves without the last and without the first step are. So each round joins the
    places of frequent paths with those one step on, which gives the places of all candidates one step longer, and keeps the frequent ones. It
    ends with the longest. Every session has at most as many paths of a length as steps, so frequent ones are at most
    100 / ``percent`` times the mean number of steps: few enough to name on the driver.
    """
    spark = page_views.sparkSession
    steps = stored(session_steps(page_views), "session-steps")
    sessions = steps.where("at = 1").count()
    frequent = lambda counts: counts.where(F.col("sessions") * 100 >= percent * sessions)
    pages = frequent(steps.select(*SESSION, "page").distinct().groupBy("page").agg(F.count(F.lit(1)).alias("sessions"))).collect()
    paths = {i: [r["page"]] for i, r in enumerate(pages)}
    number = spark.createDataFrame([(p[0], i) for i, p in paths.items()], "page string, path int")
    places = steps.join(F.broadcast(number), "page").select(*SESSION, "at", "path")
    found = []
    while paths:
        following = places.select(*SESSION, (F.col("at") - 1).alias("at"), F.col("path").alias("next"))
        longer = stored(places.join(following, [*SESSION, "at"]), "path-places")
        counts = frequent(longer.select(*SESSION, "path", "next").distinct().groupBy("path", "next").agg(F.count(F.lit(1)).alias("sessions"))).collect()
        number = spark.createDataFrame([(r["path"], r["next"], i) for i, r in enumerate(counts)], "path int, next int, longer int")
        paths = {i: [*paths[r["path"]], paths[r["next"]][-1]] for i, r in enumerate(counts)}
        found += [(paths[i], r["sessions"]) for i, r in enumerate(counts)]
        places = longer.join(F.broadcast(number), ["path", "next"]).select(*SESSION, "at", F.col("longer").alias("path"))
    return spark.createDataFrame(found, "path array<string>, sessions bigint")
