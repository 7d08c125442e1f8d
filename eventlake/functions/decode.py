"""Decoding of raw topic payloads.

A payload is read as UTF-8 text and parsed as one JSON object against a fixed
schema. It is read as the first element of an array whose second is a mark with the payload's own hash, so that any
text after the object makes it malformed, and without the reader's leniency for single quotes and NaN.
Spark's permissive JSON reader gives the rest of what the bronze logs need: field names match case-sensitively, unknown fields are dropped, a missing or
mistyped field becomes NULL on its own, a number or boolean read into a text
field keeps its JSON text, and a payload that is NULL, empty, malformed or not
an object yields a row of NULLs. Every message therefore gives exactly one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

MARK = "__end"
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def payload_text(value: Column | str = "value") -> Column:
    """The message payload as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_payload(value: Column | str, schema: StructType) -> Column:
    """Parse a binary or text payload into a struct of ``schema``."""
    text = payload_text(value)
    mark = F.xxhash64(text)
    marked = StructType([*schema.fields, StructField(MARK, LongType())])
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":'), mark.cast("string"), F.lit("}]")), ArrayType(marked), STRICT)
    whole = lambda objects: (F.size(objects) == 2) & (F.get(objects, F.lit(1))[MARK] == mark)
    fields = lambda payload: F.struct(*[payload[f.name].alias(f.name) for f in schema.fields])
    # The lambda names the result, so that the payload is parsed once and not once per use.
    return F.transform(F.array(found), lambda objects: F.when(whole(objects), fields(objects[0])))[0]


def all_fields_null(parsed: Column, schema: StructType) -> Column:
    """True when a parsed payload holds none of the schema's fields."""
    return reduce(lambda a, b: a & b, [parsed[f.name].isNull() for f in schema.fields])
