"""Joins of event rows with a per-key table that stay balanced when one key is hot.

An account, a second or a payload can hold a large share of all rows. A plain
shuffle join sends all rows of that key to one task. Here the keys holding the
most rows are found first (a distributed top-k, so at most ``limit`` keys, which
makes the set safe to broadcast). Rows of those keys are spread over salt
values, chosen by a hash of the row so a retried task picks the same ones: the
hottest key gets ``buckets`` of them and every other hot key a share in
proportion to its rows. Only those keys' per-key rows are replicated, once per
salt value. Every other key joins as usual, so the result is exactly that of
the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_KEYS = 1000
SALT = "__salt"
SPREAD = "__spread"
COUNT = "__rows"


def top_keys(counts: DataFrame, keys: Sequence[str], count: str, limit: int = HOT_KEYS) -> DataFrame:
    """The ``limit`` keys with the largest ``count``: at most ``limit`` rows of ``keys``
    and their count, named ``__rows``.

    Ties are broken by the keys, so the set is the same however often it is
    computed: the rows and the per-key side of a salted join must agree on it.
    """
    order = [F.col(count).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return counts.orderBy(*order).limit(limit).select(*keys, F.col(count).alias(COUNT))


def hot_keys(rows: DataFrame, keys: Sequence[str], limit: int | None = None) -> DataFrame:
    """The ``limit`` keys with the most rows, with their row counts.

    By default as many as there are shuffle partitions, and at least ``HOT_KEYS``: any key outside
    them has less than one partition's share of the rows.

    Counts are combined map-side; the top-k keeps ``limit`` rows per task.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))
    return top_keys(counts, keys, COUNT, limit or max(HOT_KEYS, _salt_buckets(rows)))


def _salt_buckets(rows: DataFrame) -> int:
    return max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``rows.join(per_key, keys, how)``, with the hottest keys of ``rows`` spread out.

    ``per_key`` must hold few rows per key (a dimension or an aggregate). ``hot``
    may name the keys to spread with their row counts (as ``top_keys`` returns
    them), few enough to broadcast; by default they are found from ``rows``.
    ``how`` is ``inner`` or ``left_semi``.
    """
    keys = list(keys)
    buckets = buckets or _salt_buckets(rows)
    hot = hot if hot is not None else hot_keys(rows, keys)
    # The hot set is small, and so is the window over all of it.
    share = F.col(COUNT) / F.max(COUNT).over(Window.partitionBy())
    spreads = F.broadcast(
        hot.select(*keys, F.greatest(F.lit(1), F.ceil(share * F.lit(buckets))).cast("int").alias(SPREAD))
    )
    spread = F.coalesce(F.col(SPREAD), F.lit(1))
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), spread).cast("int")
    salted_rows = rows.join(spreads, keys, "left").withColumn(SALT, row_salt).drop(SPREAD)
    copies = F.sequence(F.lit(0), spread - F.lit(1))
    salted_keys = per_key.join(spreads, keys, "left").withColumn(SALT, F.explode(copies)).drop(SPREAD)
    return salted_rows.join(salted_keys, keys + [SALT], how).drop(SALT)
