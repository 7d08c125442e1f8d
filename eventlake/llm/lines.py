"""Line deduplication: later copies of repeated runs of lines are deleted.

A text is a sequence of line ids. Runs of one line up to ``min_words`` lines get names, a longer
run's name being made of the names of two shorter ones, and equal names are grouped: the
first in document order is the copy that stays. Only the names travel, never the lines.

The longest repeated runs are not looked for, as deletion does not need them: any line has a
word, so a run of ``min_words`` lines always qualifies, and such runs cover every longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlake.llm.storage import stored

GAPS = " \t\x0b\x0c\r"
#: The document's place in the order of copies: by id, then by text, so that equal rows are one document.
KEY = ("doc_id", "text_hash")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.coalesce(text_column, F.lit("")).alias("text"))


def _joined(left: Column, right: Column, lines: int) -> Column:
    """The windows made of one in ``left``, which has ``lines`` lines, and the one in ``right`` that follows it."""

    def joined(x: Column, i: Column) -> Column:
        y = F.get(right, i + lines)
        return F.struct(
            F.xxhash64(x["name"], y["name"]).alias("name"),
            (x["words"] + y["words"]).alias("words"),
            (x["size"] + y["size"]).alias("size"),
            x["first"].alias("first"),
            y["last"].alias("last"),
            (x["short"] | y["short"]).alias("short"),
        )

    return F.transform(F.slice(left, 1, F.greatest(F.size(right) - lines, F.lit(0))), joined)


def line_windows(keyed: DataFrame, min_words: int) -> DataFrame:
    """Runs of up to ``min_words`` lines that hold ``min_words`` words: their names, places and last lines.

    Lines without a word are passed over. A run of lines that all qualify alone is left out,
    for each of them is looked at by itself.
    """
    clean = lambda x: F.btrim(x, F.lit(GAPS))
    counted = lambda x: F.size(F.array_remove(F.split(F.replace(x, F.lit("\t"), F.lit(" ")), " "), ""))
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(clean(x).alias("line"), i.alias("at")))
    rows = keyed.select(*KEY, F.filter(lines, lambda x: x["line"] != "").alias("lines"))
    level = F.transform(
        "lines",
        lambda x: F.struct(F.xxhash64(x["line"]).alias("name"), counted(x["line"]).alias("words"), F.length(x["line"]).alias("size"), x["at"].alias("first"), x["at"].alias("last"), (counted(x["line"]) < min_words).alias("short")),
    )
    rows = stored(rows.select(*KEY, level.alias("lines1")), "line-names")
    for n in range(2, min_words + 1):
        half = 1 << ((n - 1).bit_length() - 1)  # the longest doubled name that is shorter
        rows = rows.withColumn(f"lines{n}", _joined(F.col(f"lines{half}"), F.col(f"lines{n - half}"), half))
    every = F.concat(F.col("lines1"), *(F.filter(f"lines{n}", lambda x: x["short"]) for n in range(2, min_words + 1)))
    wanted = F.filter(every, lambda x: x["words"] >= min_words)
    return rows.select(*KEY, F.explode(wanted).alias("w")).select(*KEY, "w.name", "w.size", "w.first", "w.last")


def later_copies(windows: DataFrame) -> DataFrame:
    """The windows whose lines occur earlier, in document order or in the same document."""
    place = F.struct(*KEY, "first")
    names = windows.groupBy("name", "size").agg(F.count("*").alias("copies"), F.min(place).alias("kept"))
    repeated = stored(names.where("copies > 1").select("name", "size", "kept"), "repeated-lines")
    return windows.join(repeated, ["name", "size"]).where(~place.eqNullSafe(F.col("kept")))


def removed_lines(copies: DataFrame) -> DataFrame:
    """For each document with ``copies``: ``removed``, a flag for each line up to the last one that goes, and ``lines_removed``.

    Overlapping and touching runs are merged in one sweep over the document's runs.
    """
    sweep = Window.partitionBy(*KEY).orderBy("first", "last")
    before = F.coalesce(F.max("last").over(sweep.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = copies.select(*KEY, "first", "last", before.alias("before"))
    runs = runs.withColumn("run", F.sum((F.col("first") > F.col("before") + 1).cast("int")).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("before").alias("before"))
    size = F.col("last") - F.col("first") + 1
    flags = F.concat(F.array_repeat(F.lit(False), F.greatest(F.col("first") - F.col("before") - 1, F.lit(0))), F.array_repeat(F.lit(True), size))
    parts = F.sort_array(F.collect_list(F.struct("first", flags.alias("flags"))))
    return merged.groupBy(*KEY).agg(F.flatten(F.transform(parts, lambda x: x["flags"])).alias("removed"), F.sum(size).alias("lines_removed"))


def without_repeated_lines(docs: DataFrame, *, min_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text, and ``lines_removed``.

    A run is deleted if it occurs earlier (by document id, then line) and holds at least
    ``min_words`` words; lines compare without white space at their ends. Every document stays, if
    need be with an empty text; texts without copies stay as they are, null ones too. Rows with
    equal id and text count as one document and get the same result. Null ids come first.
    Other columns are kept unchanged; ``lines_removed`` replaces a column of that name.
    """
    keyed = _keyed(docs, id_column, text_column)
    removed = removed_lines(later_copies(line_windows(keyed, min_words)))
    same = [keyed["text_hash"] == removed["text_hash"], keyed["doc_id"].eqNullSafe(removed["doc_id"])]
    joined = keyed.drop("text").join(removed, same, "left").select("doc", "removed", "lines_removed")
    whole = F.col("doc")[text_column]
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda x, i: ~F.coalesce(F.get("removed", i), F.lit(False))), "\n")
    text = F.when(F.col("removed").isNull(), whole).otherwise(kept)
    columns = [text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"))
