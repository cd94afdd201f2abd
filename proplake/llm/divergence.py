"""Audit how the sources of a corpus differ in the words that they use, language by language.

The frequency that a source gives a term depends on the term's count alone.  So
for each source and count, one bitset holds the terms with that count.  Where
two sources' bitsets overlap, they have the same pair of frequencies: the
number of common bits times the divergence of the two is what those terms add.
Terms that a source lacks are the complement of all its bitsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proplake.llm.tables import kept
from proplake.llm.words import blocks, joined

#: Bytes of terms: ASCII letters and anything beyond ASCII.
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
#: Terms of a language that are compared in one task.
BLOCK_TERMS = 1024
#: What a frequency of 1 becomes.
WHOLE = 1_000_000_000


def _counted(batches):
    """(lang, source, term, n, documents): how often a block's texts have a term, and how many of them."""
    for block in blocks(batches, size=1 << 20):
        data, text_at = joined(block.column("text"), lower=True)
        inside = LETTERS[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        places = pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)]))
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, places, pa.py_buffer(data[inside])]).dictionary_encode()
        names = pa.array([f"{len(a)} {a}{b}" for a, b in zip(block.column("lang").to_pylist(), block.column("source").to_pylist())])
        _, text, group = np.unique(names.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
        term, of_text = terms.indices.to_numpy().astype(np.int64), np.searchsorted(text_at, starts, "right") - 1
        in_text, n = np.unique(term * block.num_rows + of_text, return_counts=True)
        term, of_text = np.divmod(in_text, block.num_rows)
        key, first, of_key = np.unique(term * len(text) + group[of_text], return_index=True, return_inverse=True)
        a_text = pa.array(text[key % len(text)])
        yield pa.RecordBatch.from_arrays(
            [
                block.column("lang").take(a_text),
                block.column("source").take(a_text),
                terms.dictionary.take(pa.array(term[first])).cast(pa.string()),
                pa.array(np.bincount(of_key, n, len(key)).astype(np.int64)),
                pa.array(np.bincount(of_key, minlength=len(key))),
            ],
            ["lang", "source", "term", "n", "documents"],
        )


def frequency(n: str, total: str, terms: str) -> Column:
    """The smoothed share of `n` in `total` over all terms, a whole number above 0."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * {WHOLE}) div cast(greatest(1, {total} + 2 * {terms}) as decimal(20,0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compared(key: tuple, table: pa.Table) -> pa.Table:
    """(lang, a, b, value): what one block of terms adds to the divergence of each pair of sources.

    Rows without `bits` give a source's frequency for the terms that it lacks.
    """
    names, source = np.unique(table["source"].to_numpy(), return_inverse=True)
    p = table["p"].to_numpy()
    absent = table["bits"].is_null().to_numpy()
    lacking = np.zeros(len(names), np.int64)
    lacking[source[absent]] = p[absent]
    source, p = source[~absent], p[~absent]
    bits = table["bits"].drop_null().to_numpy().view(np.uint64)
    word = table["word"].drop_null().to_numpy()
    order = np.lexsort((source, word))
    sums = np.zeros((len(names), len(names)), np.int64)
    for part in np.split(order, np.flatnonzero(np.diff(word[order])) + 1) if len(order) else []:
        present = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(present, source[part], bits[part])
        # All levels of all sources, the terms with a count of 0 included, source by source.
        own = np.concatenate([source[part], np.arange(len(names))])
        by_source = np.argsort(own, kind="stable")
        level_bits = np.concatenate([bits[part], np.bitwise_or.reduce(present) & ~present])[by_source]
        level_p = np.concatenate([p[part], lacking])[by_source]
        first = np.searchsorted(own[by_source], np.arange(len(names) + 1))
        for a in range(len(names) - 1):
            rows, others = slice(first[a], first[a + 1]), slice(first[a + 1], None)
            common = np.bitwise_count(level_bits[rows, None] & level_bits[None, others]).astype(np.int64)
            apart = level_p[rows, None] - level_p[None, others]
            cells = (common * (apart * apart // (level_p[rows, None] + level_p[None, others]))).sum(0)
            sums[a, a + 1 :] += np.add.reduceat(cells, first[a + 1 : -1] - first[a + 1])
    a, b = np.triu_indices(len(names), 1)
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table([lang, pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(sums[a, b])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of `docs` (text, lang, source) apart.

    Terms are runs of ASCII letters, A-Z folded, and of characters beyond
    ASCII; a language keeps those in at least `least` of its rows.  Each source
    gives each kept term a smoothed frequency p, in billionths.  The divergence
    of frequencies p and q is (p - q)² / (p + q), rounded down.

    Part `pair` has each other source of the language, with the divergence
    summed over all kept terms, the greatest first.  Part `term` has the `top`
    terms that the source uses more than its language does.  Ties go by item.
    Nulls count as empty strings and repeated rows as further documents.  A
    source without terms is compared like any other; where no term is kept,
    values are 0.  Further columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, documents bigint")
    counts = kept(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    common = kept(common.drop("documents"))
    langs = docs.select("lang").distinct().join(common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
    langs = kept(langs.na.fill(0))

    # Terms are dealt to blocks by their hash.  Within one they are counted from the most frequent, so that neighbours have few counts.
    blocks_of = F.expr(f"greatest(1, ceil(terms / {BLOCK_TERMS}))")
    placed = common.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks_of))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("lang_n"), "term")) - 1
    placed = placed.withColumn("place", place)
    used = kept(counts.drop("documents").join(placed, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = kept(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(langs, "lang"))

    levels = used.groupBy("lang", "block", "source", "n", F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
    levels = levels.join(groups, ["lang", "source"]).select("lang", "block", "source", frequency("n", "total", "terms").alias("p"), "word", "bits")
    lacking = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks_of - 1)).alias("block"), "source", frequency("0", "total", "terms").alias("p")
    ).select("*", F.lit(None).cast("bigint").alias("word"), F.lit(None).cast("bigint").alias("bits"))
    pairs = levels.union(lacking).groupBy("lang", "block").applyInArrow(_compared, "lang string, a string, b string, value bigint")
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", "value", F.inline(both))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = used.join(groups.select("lang", "source", "total"), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), frequency("n", "total", "terms").alias("p"), frequency("lang_n", "lang_total", "terms").alias("q")
    )
    terms = terms.where("p > q").select("lang", "source", "item", divergence("p", "q").alias("value")).withColumn("rank", ranked).where(F.col("rank") <= top)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", ranked).select(*columns("pair")).union(terms.select(*columns("term")))


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each of them."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
