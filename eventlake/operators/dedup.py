"""One row per key.

In batch the kept row is fixed: lowest ``ts`` (NULL last), then the smallest in
the other kept columns, in order, each ascending with NULL first. It is found
with ``min`` over a struct, which Spark combines map-side before the shuffle, so
a key that holds a large share of the rows costs one small row per task. A
stream keeps the first row to arrive for each key and remembers every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "ts"
) -> DataFrame:
    """Keep one whole row per key, chosen deterministically; output ``columns``."""
    rest = [c for c in columns if c not in keys]
    best = F.min(
        F.struct(
            F.col(order).isNull().alias("__order_missing"),
            F.col(order).alias("__order"),
            *[F.col(c) for c in rest],
        )
    ).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(c) if c in keys else F.col("__best")[c].alias(c) for c in columns]
    )


STREAM_SPREAD = 8


def dedup_stream(
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    spread: int = STREAM_SPREAD,
) -> DataFrame:
    """Emit the first row seen for each key, across micro-batches and restarts.

    There is no watermark: state keeps every key, and a late row for a
    new key is still emitted. A streaming deduplication shuffles every row to the
    task that owns its key, so a key with a large share of the rows would load one
    task in every batch. The rows are therefore first deduplicated on the key plus
    one of ``spread`` salt values (a hash of the row), then on the key alone: the
    hot key's rows are spread over ``spread`` tasks, and at most ``spread`` rows
    per key ever reach the second step. ``spread=1`` keeps a single step.

    Only ``columns`` are kept (all by default). The salt is taken before the others go, so
    pass a stream that still has columns which differ among a key's rows.
    """
    keys, columns = list(keys), list(columns or stream.columns)
    if spread <= 1:
        return stream.select(*columns).dropDuplicates(keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in stream.columns]), F.lit(spread))
    salted = stream.select(*columns, salt.alias("__spread"))
    return salted.dropDuplicates(keys + ["__spread"]).dropDuplicates(keys).drop("__spread")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``, NULL equal to NULL."""
    return df.select(*columns).distinct()
