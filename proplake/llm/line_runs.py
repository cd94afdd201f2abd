"""Remove runs of lines and long lines that a corpus has seen before, found by fingerprints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept

#: The lines of a text.
LINES = r"split(text, '\n', -1)"
#: Lines of so many words are compared by themselves; shorter ones repeat by chance, so they count in runs only.
LONG = 10


def fingerprints(docs: DataFrame, run: int, window: int, words: int) -> DataFrame:
    """(print, doc_id, at, length, before, after): the selected runs of `run` lines of each document, and its long lines.

    Of every `window` neighbouring runs, the one with the smallest hash is
    selected, the last of equal ones.  Each line of `words` words or more is
    selected by itself.  `before` and `after` hold the hashes of the next
    `window` lines in either direction.
    """
    long = rf"^\\s*+(?:\\S++\\s++){{{words - 1}}}\\S"
    filled = F.expr(f"transform(filter({LINES}, line -> line rlike '\\\\S'), line -> struct(xxhash64(line) as hash, line rlike '{long}' as long))")
    hashed = docs.select("doc_id", filled.alias("filled")).where("size(filled) > 0").select("doc_id", F.col("filled.hash").alias("lines"), F.col("filled.long").alias("long"))
    parts = ", ".join(f"get(lines, i + {k})" for k in range(run))
    runs = hashed.withColumn(
        "runs", F.expr(f"transform(sequence(0, greatest(0, size(lines) - {run})), i -> struct(xxhash64({parts}) as print, -i as back))")
    )
    least = f"transform(sequence(1, greatest(1, size(runs) - {window - 1})), i -> array_min(slice(runs, i, {window})))"
    selected = f"transform(filter(array_distinct({least}), x -> size(lines) >= {run}), x -> struct(x.print as print, -x.back as at, {run} as length))"
    alone = "transform(filter(sequence(0, size(lines) - 1), i -> long[i]), i -> struct(lines[i] as print, i as at, 1 as length))"
    return (
        runs.select("doc_id", "lines", F.explode(F.expr(f"concat({selected}, {alone})")).alias("found"))
        .select("doc_id", "lines", "found.*")
        .select(
            "print",
            "doc_id",
            "at",
            "length",
            F.expr(f"transform(sequence(1, {window}), k -> get(lines, at - k))").alias("before"),
            F.expr(f"transform(sequence(1, {window}), k -> get(lines, at + length - 1 + k))").alias("after"),
        )
    )


def repeated_lines(docs: DataFrame, run: int = 2, window: int = 1, words: int = LONG) -> DataFrame:
    """(doc_id, lines): which of each document's filled lines, counted from 0, repeat an earlier run or long line."""
    prints = kept(fingerprints(docs, run, window, words))
    place = F.struct("doc_id", "at", "before", "after")
    first = prints.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = prints.join(first, "print").where("doc_id <> first.doc_id or at <> first.at")
    # How many neighbouring lines are equal, too, until the first that differs.
    same = "aggregate(sequence(0, {0} - 1), 0, (n, k) -> if(n = k and {1}[k] = first.{1}[k], n + 1, n))"
    spans = later.select(
        "doc_id",
        (F.col("at") - F.expr(same.format(window, "before"))).alias("start"),
        (F.col("at") + F.col("length") - 1 + F.expr(same.format(window, "after"))).alias("end"),
    )
    lines = spans.select("doc_id", F.explode(F.sequence("start", "end")).alias("line")).distinct()
    return lines.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once a row, also where lambdas within name it again."""
    return F.transform(F.array(value), use)[0]


def _filled(lines: Column) -> Column:
    """The places of the lines that are not blank."""
    return F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())


def _without(lines: Column, removed: Column) -> Column:
    """The text of `lines` without the filled ones that `removed` counts, joined from the slices between those."""

    def joined(ends: Column) -> Column:
        part = lambda k: F.slice(lines, ends[k - 1] + 2, ends[k] - ends[k - 1] - 1)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size(ends) - 1), part)), "\n")

    places = lambda filled: F.concat(F.array(F.lit(-1)), F.transform(removed, lambda k: filled[k]), F.array(F.size(lines)))
    return _once(_once(_filled(lines), places), joined)


def without_repeated_runs(docs: DataFrame, run: int = 2, window: int = 1, words: int = LONG) -> DataFrame:
    """`docs` with `text` cut by the lines that occurred before, n_removed, their number, and n_left.

    Order is that of doc_id, then of the lines.  Lines go in runs of `run` or
    more equal ones, those of `words` words or more also alone; a shorter line
    that repeats alone stays.  Blank lines neither break a run nor are removed.
    Any run of run + window - 1 lines or more is found, so with a window of 1
    every run.  With a wider one, which keeps fewer fingerprints, up to
    window - 1 lines may stay at either end of a run, where the first document
    with the same fingerprint goes on differently.  n_left is
    the number of lines with words that a cut text keeps, null for others.
    Null texts and rows without doc_id pass unchanged, as do all other columns,
    but for any that `docs` has by the names of the new ones.
    """
    found = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null and text is not null"), run, window, words)
    found = found.select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    marked = docs.join(found, docs["doc_id"] == found["_id"], "left")
    removed, lines = found["_lines"], F.expr(LINES)
    text = F.when(removed.isNull(), docs["text"]).otherwise(_once(lines, lambda all_lines: _without(all_lines, removed)))
    return marked.select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns if c not in ("n_removed", "n_left")),
        F.when(removed.isNull(), 0).otherwise(F.size(removed)).alias("n_removed"),
        F.when(removed.isNotNull(), F.size(_filled(lines)) - F.size(removed)).alias("n_left"),
    )


def documents_without_repeated_runs(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the runs of lines and the long lines that occurred before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return without_repeated_runs(docs).select("doc_id", "text", "n_removed")
