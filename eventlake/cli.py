"""Command line: run one stage of the lake, as ``spark-submit`` or ``python -m eventlake``.

    ingest          one topic into its bronze log (continuous, or --available-now)
    silver          the seven silver tables (--batch refresh, or the streaming layer)
    gold            the eight marts from stored silver
    dashboards      the three chart datasets from stored gold and silver
    sql-models      the SQL route: staging views over bronze, marts as catalog tables
    full-refresh    four ingests, silver and gold, bounded to the messages available
    register        name the auth, listen and page-view bronze logs as catalog tables
    serve           serve the stored daily counts mart under its declared types
    quality         per-topic payload validation of a topic source
    lag             per-topic lateness of messages behind their event time
    log-quality     per-log validation of the lake's bronze logs

Every stage takes ``--lake ROOT``; topics come from Kafka (``--servers``) or from an
archive of broker messages in Parquet (``--archive``). Stages that report print one
row per table written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake
from eventlake.operators.quality import ingest_lag, log_quality, topic_payload_quality
from eventlake.plans.catalog import SOURCE_LOGS, register_bronze_sources, serve_daily_user_listen_counts
from eventlake.plans.dashboards import refresh_dashboards
from eventlake.plans.full_refresh import full_refresh
from eventlake.plans.refresh import read_bronze, refresh_gold, refresh_silver
from eventlake.plans.sql_models import refresh_sql_models
from eventlake.schemas import TOPICS
from eventlake.sources.tables import read_table
from eventlake.sources.topics import read_topic, read_topic_archive
from eventlake.streaming.ingest import start_ingest
from eventlake.streaming.runner import await_all
from eventlake.streaming.silver import run_silver


def _topic_stream(spark: SparkSession, args: argparse.Namespace, topic: str) -> DataFrame:
    if args.archive:
        return read_topic_archive(spark, args.archive, topic)
    if not args.servers:
        raise SystemExit("give --servers for Kafka or --archive for an archived feed")
    return read_topic(spark, args.servers, topic)


def _bronze_paths(lake: Lake) -> dict[str, str]:
    return {name: lake.bronze(name) for name in SOURCE_LOGS}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlake",
        description=__doc__.split("\n\n")[0],
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog=__doc__.split("\n\n", 1)[1],
    )
    parser.add_argument("stage", choices=[
        "ingest", "silver", "gold", "dashboards", "sql-models", "full-refresh", "register", "serve", "quality",
        "lag", "log-quality",
    ])
    parser.add_argument("--lake", required=True, help="lake root, any Hadoop-compatible URI")
    parser.add_argument("--topic", choices=sorted(TOPICS), help="topic to ingest")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--archive", help="Parquet archive of broker messages, instead of Kafka")
    parser.add_argument("--available-now", action="store_true", help="consume what is there, then stop")
    parser.add_argument("--batch", action="store_true", help="silver as one batch refresh")
    parser.add_argument("--state-partitions", type=int, help="state partitions of a stream's first start")
    parser.add_argument("--database", default="gold", help="catalog database of the SQL route's marts")
    return parser


def run(spark: SparkSession, argv: list[str]) -> DataFrame | None:
    """Run the stage named in ``argv``; return its report, if it has one."""
    return execute(spark, build_parser().parse_args(argv))


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one parsed stage; return its report, if it has one."""
    lake = Lake(args.lake)

    if args.stage == "ingest":
        if not args.topic:
            raise SystemExit("give --topic")
        query = start_ingest(_topic_stream(spark, args, args.topic), args.topic, lake, args.available_now)
        await_all([query])
        return None
    if args.stage == "silver":
        if args.batch:
            return refresh_silver(read_bronze(spark, _bronze_paths(lake)), lake)
        run_silver(spark, _bronze_paths(lake), lake, args.available_now, args.state_partitions)
        return None
    if args.stage == "gold":
        return refresh_gold(spark, lake)
    if args.stage == "dashboards":
        return refresh_dashboards(spark, lake)
    if args.stage == "sql-models":
        return refresh_sql_models(read_bronze(spark, _bronze_paths(lake)), lake, args.database)
    if args.stage == "full-refresh":
        return full_refresh({t: _topic_stream(spark, args, t) for t in TOPICS}, lake)
    if args.stage == "register":
        return register_bronze_sources(spark, _bronze_paths(lake))
    if args.stage == "serve":
        return serve_daily_user_listen_counts(spark, lake.gold("daily_user_listen_counts"))
    if args.stage == "log-quality":
        return log_quality({name: read_table(spark, lake.bronze(name), schema) for name, schema in TOPICS.items()})
    if args.archive:
        messages = read_topic_archive(spark, args.archive, streaming=False)
    else:
        if not args.servers:
            raise SystemExit("give --servers for Kafka or --archive for an archived feed")
        messages = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", args.servers)
            .option("subscribePattern", "|".join(TOPICS))
            .load()
        )
    if args.stage == "lag":
        return ingest_lag(messages)
    return topic_payload_quality(messages)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("eventlake").getOrCreate()
    report = execute(spark, args)
    if report is not None:
        report.show(100, truncate=False)


if __name__ == "__main__":
    main()
