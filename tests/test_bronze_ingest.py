"""Bronze ingest over the real feed, checked against a brute-force Python decoder.

The decoder restates the decoding rules row by row: the payload is read as
UTF-8 (malformed bytes replaced), the whole text must be one JSON object, field
names match exactly, and each field keeps its value only if the JSON type fits.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from eventlake.jobs import streams
from eventlake.schemas import TOPICS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _field(value, kind):
    if value is None:
        return None
    if isinstance(kind, LongType):
        if isinstance(value, int) and not isinstance(value, bool) and LONG_MIN <= value <= LONG_MAX:
            return value
        return None
    if isinstance(kind, DoubleType):
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return float(value)
        return None
    if isinstance(kind, BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(kind, StringType):
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (int, float)):
            return str(value)
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    raise TypeError(kind)


def _not_json(constant: str):
    raise ValueError(constant)


def brute_force_decode(payload: bytes | None, schema) -> tuple:
    empty = tuple(None for _ in schema.fields)
    if payload is None:
        return empty
    text = payload.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=_not_json)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    return tuple(_field(obj.get(f.name), f.dataType) for f in schema.fields)


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize(
    "topic,job",
    [
        ("auth_events", streams.bronze_auth_ingest),
        ("listen_events", streams.bronze_listen_ingest),
        ("page_view_events", streams.bronze_page_view_ingest),
        ("status_change_events", streams.bronze_status_change_ingest),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder, topic, job):
    tables = f"{data_root}/{folder}"
    feed = pq.read_table(f"{tables}/topic_messages.parquet", columns=["topic", "value"]).to_pylist()
    schema = TOPICS[topic]
    want = Counter(_norm(brute_force_decode(m["value"], schema)) for m in feed if m["topic"] == topic)
    got = Counter(_norm(tuple(r)) for r in job(spark, tables).collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want
