"""The eight marts kept current from new messages alone.

What the marts are made of is stored as sums, first rows and distinct times that can be merged with those of later
messages. Every such table lies in parts, by event day or by a hash of its key. A run adds up its own messages, merges them
with the stored rows of the parts they fall in, and writes those parts and their share of the marts anew. Other
parts are not read, and earlier messages never are. A late event simply falls in an earlier part.

Parts are written to folders of their own. A run ends by recording which folder holds each part, so one that breaks
off leaves the earlier state in force and can be repeated, and one that ended is not applied twice.
Runs follow each other; two at once are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import calendar_parts, epoch_seconds, iso_week, with_event_time
from eventlake.lake import Lake
from eventlake.operators.bronze import decode
from eventlake.operators.silver import identified
from eventlake.plans.refresh import run_concurrently
from eventlake.schemas import GOLD
from eventlake.sources.scratch import stored

KEY_PARTS = 64
WEEK_SECONDS = 7 * 86_400
READ_TOPICS = ("auth_events", "listen_events", "page_view_events")
PLACE = "table_name string, part int, folder string"


def _by(key: str) -> Callable[[int], Column]:
    return lambda parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _by_day(parts: int) -> Column:
    return F.floor(epoch_seconds("ts_ts") / 86_400).cast("int")


def _undivided(parts: int) -> Column:
    return F.lit(0)


@dataclass(frozen=True)
class Sums:
    """A stored table of mergeable rows: one per ``keys``, whose other columns add up (or keep the least, for ``least``)."""

    keys: tuple[str, ...]
    part: Callable[[int], Column]
    sums: tuple[str, ...] = ()
    least: tuple[str, ...] = ()

    def merged(self, rows: DataFrame) -> DataFrame:
        added = [F.sum(c).alias(c) for c in self.sums] + [F.min(c).alias(c) for c in self.least]
        keyed = rows.groupBy("part", *self.keys)
        return keyed.agg(*added) if added else rows.select("part", *self.keys).distinct()


TABLES = {
    "event_times": Sums(("ts", "ts_ts"), _by_day),
    "plays_per_second": Sums(("userId", "ts_ts"), _by_day, ("plays",)),
    "logins_per_second": Sums(("userId", "ts_ts"), _by("userId"), ("logins",)),
    "users": Sums(("userId",), _by("userId"), ("plays", "rated", "successes", "free_count", "paid_count"), ("first",)),
    "songs": Sums(("song",), _by("song"), ("play_count",)),
    "weeks": Sums(("weekday",), _undivided, ("seconds", "rated")),
    "statuses": Sums(("status",), _undivided, ("event_count",)),
}


def _contributions(auth: DataFrame, listen: DataFrame, page_views: DataFrame) -> dict[str, DataFrame]:
    """What events of known users add to each of TABLES."""
    # The user's first-seen row: lowest time (NULL last), then the smallest attributes.
    first = F.struct(F.col("ts").isNull().alias("untimed"), "ts", "firstName", "lastName", "gender", "level", "registration")
    none = F.lit(0).cast("bigint")
    is_level = lambda level: (F.col("level") == level).cast("bigint")
    logins = auth.select(
        "userId", none.alias("plays"), F.col("success").isNotNull().cast("bigint").alias("rated"), F.col("success").cast("bigint").alias("successes"),
        F.coalesce(is_level("free"), none).alias("free_count"), F.coalesce(is_level("paid"), none).alias("paid_count"), first.alias("first"),
    )
    players = listen.select("userId", F.lit(1).cast("bigint").alias("plays"))
    in_session = F.col("sessionId").isNotNull().cast("bigint")
    times = [log.select("ts", "ts_ts") for log in (auth, listen, page_views)]
    return {
        "event_times": times[0].union(times[1]).union(times[2]).where("ts_ts IS NOT NULL"),
        "plays_per_second": listen.where("ts_ts IS NOT NULL").select("userId", "ts_ts", in_session.alias("plays")),
        "logins_per_second": auth.where("ts_ts IS NOT NULL").select("userId", "ts_ts", in_session.alias("logins")),
        "users": logins.unionByName(players, allowMissingColumns=True),
        "songs": listen.select("song", in_session.alias("play_count")),
        "weeks": listen.select(iso_week("ts_ts").alias("weekday"), F.col("duration").alias("seconds"), F.col("duration").isNotNull().cast("bigint").alias("rated")),
        "statuses": page_views.select("status", in_session.alias("event_count")),
    }


def _marts(new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The marts' rows of the parts in ``new``, each with its part. Plays per level are per part of users as yet."""
    seconds = new["event_times"].groupBy("part", "ts_ts").agg(F.count(F.lit(1)).alias("times"))
    day = calendar_parts("ts_ts")
    daily = new["plays_per_second"].join(seconds, ["part", "ts_ts"]).groupBy("part", "userId", *[day[c].alias(c) for c in ("year", "month", "day")])
    users = new["users"].where("first IS NOT NULL")
    share = F.try_divide(F.col("paid_count").cast("double"), (F.col("free_count") + F.col("paid_count")).cast("double"))
    early = new["logins_per_second"].join(users.select("part", "userId", "first.registration"), ["part", "userId"]).where(F.try_subtract(epoch_seconds("ts_ts"), F.col("registration")) <= WEEK_SECONDS)
    return {
        "daily_user_listen_counts": daily.agg(F.sum(F.col("plays") * F.col("times")).alias("listen_count")),
        "weekday_mean_listening_time": new["weeks"].withColumn("mean_listening_time", F.try_divide("seconds", "rated")),
        "top_songs_by_play_count": new["songs"],
        "free_vs_paid_users_comparison": users.where("plays > 0").groupBy("part", "first.level").agg(F.sum("plays").alias("user_count")),
        "mean_session_time": users.withColumn("avg_session_time", F.try_divide("successes", "rated")),
        "conversion_rates": users.withColumn("conversion_rate", share),
        "event_status_grouping": new["statuses"],
        "new_user_week1_behavior": early.groupBy("part", "userId").agg(F.sum("logins").alias("new_user_behavior")),
    }


#: Tables whose parts a mart needs together, both ways round.
TOGETHER = [(a, b) for pair in (("event_times", "plays_per_second"), ("users", "logins_per_second")) for a, b in (pair, pair[::-1])]


@dataclass(frozen=True)
class _Written:
    folder: str
    rows: DataFrame
    parts: list[int]


class MartUpdates:
    """The marts of a lake that are updated run by run.

    Tables keyed by user or song lie in ``key_parts`` parts; another number needs a fresh lake.
    """

    def __init__(self, spark: SparkSession, lake: Lake, key_parts: int = KEY_PARTS):
        self.spark, self.lake, self.key_parts = spark, lake, key_parts
        self.log = lake.gold("update_runs")

    def _places(self) -> tuple[int | None, dict[tuple[str, int], str]]:
        """The last finished run, and the folder that holds each part of each table after it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.log)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None, {}
        runs = self.spark.read.schema(f"run int, {PLACE}").parquet(self.log)
        last = runs.agg(F.max("run")).first()[0]
        return last, {(r["table_name"], r["part"]): r["folder"] for r in runs.where(F.col("run") == last).collect() if r["table_name"]}

    def _read(self, table: str, schema, places: dict, parts: list[int] | None = None) -> DataFrame:
        folders = [f"{folder}/part={part}" for (name, part), folder in places.items() if name == table and (parts is None or part in parts)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _before(self, table: str, like: DataFrame, places: dict, parts: list[int]) -> DataFrame:
        """The stored rows of some parts, with the columns of ``like``."""
        return self._read(table, like.drop("part").schema, places, parts).withColumn("part", TABLES[table].part(self.key_parts))

    def _write(self, table: str, rows: DataFrame, run: int) -> _Written:
        folder = self.lake.gold(f"updates/{table}/run{run}-{uuid.uuid4().hex[:12]}")
        # Few files per part, and several tasks for a large one.
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        back = self.spark.read.schema(rows.schema).parquet(folder)
        return _Written(folder, back, [r["part"] for r in back.select("part").distinct().collect()])

    def mart(self, name: str) -> DataFrame:
        """A mart as the last finished run left it."""
        rows = self._read(name, GOLD[name], self._places()[1])
        # Each part of the users has its own plays per level.
        return rows.groupBy("level").agg(F.sum("user_count").alias("user_count")) if name == "free_vs_paid_users_comparison" else rows

    def apply(self, run: int, messages: DataFrame) -> bool:
        """Bring the marts up to date with new broker messages. Runs are numbered upwards; False if this or a later one has been applied."""
        last, places = self._places()
        if last is not None and run <= last:
            return False
        logs: dict[str, DataFrame] = {}

        def read(topic: str) -> None:
            own = decode(messages.where(F.col("topic") == topic), topic)
            logs[topic] = stored(with_event_time(identified(own)), topic)

        run_concurrently([lambda topic=topic: read(topic) for topic in READ_TOPICS])
        added = _contributions(*[logs[topic] for topic in READ_TOPICS])
        written: dict[str, _Written] = {}

        def merge(name: str) -> None:
            table = TABLES[name]
            news = stored(table.merged(added[name].withColumn("part", table.part(self.key_parts))), name)
            parts = [r["part"] for r in news.select("part").distinct().collect()]
            written[name] = self._write(name, table.merged(news.unionByName(self._before(name, news, places, parts))), run)

        run_concurrently([lambda name=name: merge(name) for name in TABLES])
        # A part can have new rows in one table only; the marts need its rows in the other too.
        new = {name: w.rows for name, w in written.items()}
        for name, other in TOGETHER:
            missing = [p for p in written[other].parts if p not in written[name].parts]
            new[name] = new[name].unionByName(self._before(name, new[name], places, missing))

        def derive(name: str, rows: DataFrame) -> None:
            written[name] = self._write(name, rows.select("part", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD[name]]), run)

        run_concurrently([lambda name=name, rows=rows: derive(name, rows) for name, rows in _marts(new).items()])
        places |= {(name, part): w.folder for name, w in written.items() for part in w.parts}
        record = [(run, name, part, folder) for (name, part), folder in places.items()] or [(run, None, None, None)]
        self.spark.createDataFrame(record, f"run int, {PLACE}").coalesce(1).write.mode("append").parquet(self.log)
        return True

    def report(self) -> DataFrame:
        """Per mart its rows and the sum of its last column."""
        result = None
        for name, schema in GOLD.items():
            row = self.mart(name).agg(F.count(F.lit(1)).alias("row_count"), F.sum(schema.fieldNames()[-1]).cast("double").alias("total")).select(F.lit(name).alias("table_name"), "row_count", "total")
            result = row if result is None else result.unionByName(row)
        return result
