"""Batch refreshes: bronze logs to silver tables, silver tables to gold marts.

Each table is written in full, replacing its earlier files. The dimensions pick
their rows deterministically, so a rerun over the same input stores the same
rows. Gold reads silver back from storage under declared schemas, so the marts
see exactly what silver committed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake
from eventlake.operators.gold import gold_marts
from eventlake.operators.silver import silver_tables
from eventlake.plans.report import stored_rows
from eventlake.schemas import AUTH_EVENTS, GOLD, LISTEN_EVENTS, PAGE_VIEW_EVENTS, SILVER
from eventlake.sources.sinks import overwrite_table
from eventlake.sources.tables import read_table

SILVER_ORDER = list(SILVER)
GOLD_ORDER = list(GOLD)

# Tables of one layer are independent, so their writes are submitted as
# concurrent Spark jobs; small tables then fill the slots a large one leaves.
DEFAULT_PARALLELISM = 8


def run_concurrently(actions, parallelism: int = DEFAULT_PARALLELISM) -> None:
    """Run independent Spark actions, up to ``parallelism`` at once; raise the first failure."""
    if parallelism <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(action) for action in actions]
        for future in futures:
            future.result()


def write_tables(tables: dict[str, tuple[DataFrame, str]], parallelism: int = DEFAULT_PARALLELISM) -> None:
    """Replace each table's files at its path; up to ``parallelism`` writes at once."""
    run_concurrently(
        [lambda df=df, path=path: overwrite_table(df, path) for df, path in tables.values()], parallelism
    )


def read_bronze(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The three bronze logs silver is built from, under their declared schemas."""
    return {
        "auth_events": read_table(spark, paths["auth_events"], AUTH_EVENTS),
        "listen_events": read_table(spark, paths["listen_events"], LISTEN_EVENTS),
        "page_view_events": read_table(spark, paths["page_view_events"], PAGE_VIEW_EVENTS),
    }


def _refuse_streamed(spark: SparkSession, paths: list[str]) -> None:
    """A stream's commit log would be lost with the old files, and its next run would leave a table nobody can read."""
    for path in paths:
        log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
        if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
            raise ValueError(f"{path} is written by a stream; rebuild it in batch under another lake root")


def refresh_silver(
    bronze: dict[str, DataFrame], lake: Lake, parallelism: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Write the seven silver tables into ``lake``; report the rows stored.

    Nothing is written if a stream keeps any of them.
    """
    _refuse_streamed(bronze["auth_events"].sparkSession, [lake.silver(n) for n in SILVER_ORDER])
    tables = silver_tables(
        bronze["auth_events"], bronze["listen_events"], bronze["page_view_events"]
    )
    write_tables({n: (tables[n], lake.silver(n)) for n in SILVER_ORDER}, parallelism)
    return stored_rows(bronze["auth_events"].sparkSession, {n: lake.silver(n) for n in SILVER_ORDER})


def read_silver(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The seven stored silver tables, under their declared schemas."""
    return {name: read_table(spark, lake.silver(name), SILVER[name]) for name in SILVER_ORDER}


def refresh_gold(spark: SparkSession, lake: Lake, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Recompute the eight marts from stored silver, replace each; report the rows stored."""
    marts = gold_marts(read_silver(spark, lake))
    write_tables({n: (marts[n], lake.gold(n)) for n in GOLD_ORDER}, parallelism)
    return stored_rows(spark, {n: lake.gold(n) for n in GOLD_ORDER})
