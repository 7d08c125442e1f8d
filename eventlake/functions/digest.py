"""One short value that stands for a whole row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, *also: Column) -> Column:
    """SHA-256 of all columns of ``df``, and of ``also``, as 32 bytes.

    Rows equal in every column, NULL equal to NULL, have the same digest. The values go in as text, byte for byte. A hash of them and
    of where NULLs are goes in too, as it tells apart what looks the same in one line: a NULL and its stand-in, or texts that hold the separator.
    """
    texts = [*also]
    for name, kind in df.dtypes:
        value = df[name]
        # 0.0 and -0.0 are equal but print differently.
        texts.append(F.when(value == 0, F.lit(0).cast(kind)).otherwise(value) if kind in ("double", "float") else value)
    line = F.concat_ws("\0", *[F.coalesce(text.cast("string"), F.lit("\1")) for text in texts], F.xxhash64(*texts, *[text.isNull() for text in texts]).cast("string"))
    return F.unhex(F.sha2(line, 256))
