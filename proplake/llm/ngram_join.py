"""Find documents with similar texts by an exact Jaccard join of word n-grams.

All n-grams get one global order: by hash, with the most frequent ones last.
Cut into fragments, that order splits each document's set into parts.  Two
similar documents share one of the first n-grams of their sets, which finds
the pairs to look at; for these, overlaps are counted fragment by fragment and
summed per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proplake.llm.components import components
from proplake.llm.tables import kept, may_hold, member_filter
from proplake.llm.words import blocks, distinct_per_text, mix, shingles, split_words

#: The order is cut into four fragments, by the two top bits of the hashes.
FRAGMENTS = 4
#: So many of the most frequent n-grams go last in the global order; any number gives the same links.
FREQUENT = 100_000
#: A sketch of a set has so many words of 64 bits; any number gives the same links.  Sets with nearly twice as many
#: n-grams as a sketch has bits are too long for it to rule out a link.
SKETCH_WORDS = 16
SKETCH = [f"sketch_{k}" for k in range(SKETCH_WORDS)]


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: document ids, their distinct n-grams in rising order, where each document's begin."""
    for block in blocks(batches):
        grams, first = distinct_per_text(*shingles(split_words(block.column("text"), lower=True), size))
        yield block.column("doc_id").to_numpy(zero_copy_only=False), grams, first


def _digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each document's whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sketches(grams: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The words of each document's sketch: a bit is set if an odd number of its n-grams have that place.

    Sketches differ in no more bits than the sets differ in n-grams.
    """
    filled = np.diff(first) > 0
    bit = np.uint64(1) << (grams & np.uint64(63))
    word = (grams >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    out = []
    for k in range(SKETCH_WORDS):
        found = np.zeros(len(filled), np.uint64)
        if filled.any():
            found[filled] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), first[:-1][filled])
        out.append(found.view(np.int64))
    return out


def _described(size: int) -> Callable:
    """(doc_id, n_shingles, digest, *SKETCH) of each document's set."""

    def run(batches):
        for ids, grams, first in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.diff(first), pa.int64()), pa.array(_digests(grams, first)), *map(pa.array, _sketches(grams, first))],
                ["doc_id", "n_shingles", "digest", *SKETCH],
            )

    return run


def _repeated(size: int) -> Callable:
    """(gram, documents) of the n-grams that several documents of a block share."""

    def run(batches):
        for _, grams, _ in _sets(batches, size):
            grams, count = np.unique(grams, return_counts=True)
            many = count > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[many].view(np.int64)), pa.array(count[many].astype(np.int64))], ["gram", "documents"]
            )

    return run


def _prefixes(size: int, percent: int, frequent) -> Callable:
    """(gram, doc_id, n_shingles, place) of the n-grams of which similar documents must share one.

    Documents that link miss at most (100 - percent) % of each other's n-grams,
    so one more than that, from the start of the global order, is enough.
    Of equal sets in a block only the document with the smallest id is looked at.
    """

    def run(batches):
        known, rank = frequent.value
        for ids, grams, first in _sets(batches, size):
            n = np.diff(first)
            by_id = np.argsort(ids, kind="stable")
            _, own = np.unique(_digests(grams, first)[by_id], return_index=True)
            alone = np.zeros(len(n), bool)
            alone[by_id[own]] = True
            owner = np.repeat(np.arange(len(n)), n)
            order = np.zeros(len(grams), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                order = np.where(known[at] == grams, rank[at] + 1, 0)
            for i in np.unique(owner[order > 0]).tolist():  # the others are in order
                part = slice(first[i], first[i + 1])
                grams[part] = grams[part][np.argsort(order[part], kind="stable")]
            wanted = n - -(-n * percent // 100) + 1
            place = np.arange(len(grams)) - first[owner]
            take = alone[owner] & (place < wanted[owner])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[take].view(np.int64)),
                    pa.array(ids[owner[take]], pa.int64()),
                    pa.array(n[owner[take]], pa.int64()),
                    pa.array(place[take], pa.int64()),
                ],
                ["gram", "doc_id", "n_shingles", "place"],
            )

    return run


def _fragments(size: int, wanted, chosen: list[int]) -> Callable:
    """(doc_id, fragment, grams): the sets of documents that `wanted` lets pass, as far as they lie in the chosen fragments."""

    def those(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))

    def run(batches):
        for ids, grams, first in _sets(those(batches), size):
            n = np.diff(first)
            fragment = (grams >> np.uint64(62)).astype(np.int64)
            own = np.isin(fragment, chosen)
            grams, key = grams[own], (np.repeat(np.arange(len(n)), n) * FRAGMENTS + fragment)[own]
            at = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]]) if len(key) else np.zeros(1, int)
            head = key[at[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[head // FRAGMENTS], pa.int64()),
                    pa.array((head % FRAGMENTS).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(grams.view(np.int64))),
                ],
                ["doc_id", "fragment", "grams"],
            )

    return run


def _near(x: str, y: str, percent: int) -> Column:
    """Whether an n-gram of documents x and y can be the first of enough that they share.

    Those that follow it in either set bound the overlap.  The first common
    n-gram of documents that link always passes, so nothing is lost.
    """
    n_x, n_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    most = F.least(n_x - F.col(f"{x}.place"), n_y - F.col(f"{y}.place"))
    return most * (100 + percent) >= (n_x + n_y) * percent


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether the sketches of documents x and y let them share enough n-grams; always true for documents that link."""
    both = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{x}.{word}").bitwiseXOR(F.col(f"{y}.{word}"))) for word in SKETCH), F.lit(0))
    return (both - apart) * (100 + percent) >= both * (2 * percent)


def _pairs(matches: DataFrame) -> DataFrame:
    """Distinct pairs (a, n_a, b, n_b), a < b, of rows that hold two documents x and y."""
    x, y = F.struct("x.doc_id", "x.n_shingles"), F.struct("y.doc_id", "y.n_shingles")
    ends = matches.select(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    return ends.select(
        F.col("low.doc_id").alias("a"), F.col("low.n_shingles").alias("n_a"), F.col("high.doc_id").alias("b"), F.col("high.n_shingles").alias("n_b")
    ).distinct()


def _overlaps(docs: DataFrame, pairs: DataFrame, size: int, chosen: list[int]) -> DataFrame:
    """(a, b, in_a, in_b, n): for each pair, its n-grams in the chosen fragments, and those that both have."""
    wanted = member_filter(pairs.select("a").union(pairs.select("b")))
    fragments = docs.mapInArrow(_fragments(size, wanted, chosen), "doc_id bigint, fragment int, grams array<bigint>")
    side = lambda name: fragments.select(F.col("doc_id").alias(name), "fragment", F.col("grams").alias(f"grams_{name}"))
    count = lambda column: F.coalesce(F.when(F.col(column).isNotNull(), F.size(column)), F.lit(0))
    both = F.when(F.col("grams_a").isNotNull() & F.col("grams_b").isNotNull(), F.size(F.array_intersect("grams_a", "grams_b"))).otherwise(0)
    return (
        pairs.select("a", "b", F.explode(F.array(*map(F.lit, chosen))).alias("fragment"))
        .join(side("a"), ["a", "fragment"], "left")
        .join(side("b"), ["b", "fragment"], "left")
        .select("a", "b", "fragment", count("grams_a").alias("in_a"), count("grams_b").alias("in_b"), both.alias("n"))
        .distinct()  # for repeated rows
        .groupBy("a", "b")
        .agg(*(F.sum(c).alias(c) for c in ("in_a", "in_b", "n")))
    )


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlaps, summed over the fragments, suffice.

    After the first fragment, only pairs go on that the others can still bring there.
    """
    enough = lambda n: n * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    most = F.col("n") + F.least(F.col("n_a") - F.col("in_a"), F.col("n_b") - F.col("in_b"))
    begun = kept(pairs.join(_overlaps(docs, pairs, size, [0]), ["a", "b"]).where(enough(most)).withColumnRenamed("n", "n_first"))
    others = _overlaps(docs, begun, size, list(range(1, FRAGMENTS))).select("a", "b", "n")
    return begun.join(others, ["a", "b"]).where(enough(F.col("n") + F.col("n_first"))).select("a", "b")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, linked_to) for every row of `docs` (doc_id, text).

    A document's set holds its distinct runs of `size` words, A-Z folded; one
    with fewer words has its whole sequence.  Documents link when they share at
    least `percent` % of their n-grams; component_id is the smallest doc_id
    that links lead to.  Texts that are null or without words link with nothing
    and have component_id = doc_id.  linked_to is the smallest doc_id that the
    document was found to link with, null without any: these links alone show
    why each document belongs to its group, and a group of copies never becomes
    a list of all its pairs.  Further columns of
    `docs` are ignored, rows without doc_id are left out, and repeated rows count once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    described = kept(docs.mapInArrow(_described(size), ", ".join(f"{c} bigint" for c in ("doc_id", "n_shingles", "digest", *SKETCH))).distinct())
    first = described.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("a"))
    copies = described.join(first, ["digest", "n_shingles"]).select("a", F.col("doc_id").alias("b"))

    found = docs.mapInArrow(_repeated(size), "gram bigint, documents bigint").groupBy("gram").agg(F.sum("documents").alias("n"))
    top = found.orderBy(F.desc("n"), "gram").limit(frequent).toPandas()
    top["rank"] = range(len(top), 0, -1)
    top["gram"] = top["gram"].astype("int64").to_numpy().view(np.uint64)
    top = top.sort_values("gram")
    last = spark.sparkContext.broadcast((top["gram"].to_numpy(), top["rank"].to_numpy()))

    prefixes = docs.mapInArrow(_prefixes(size, percent, last), "gram bigint, doc_id bigint, n_shingles bigint, place bigint")
    together = Window.partitionBy("gram")
    shared = prefixes.withColumn("documents", F.count("*").over(together)).where("documents > 1").drop("documents")
    shared = kept(shared.join(first.select(F.col("a").alias("doc_id")), "doc_id"))

    # First compare each document with one other: of those that have one of its
    # n-grams earliest, which in a group of edited copies are the least edited,
    # that with which it shares most.  So there are no more pairs than documents.
    heads = shared.groupBy("gram").agg(F.min(F.struct("place", "doc_id", "n_shingles")).alias("y"))
    near = shared.alias("x").join(heads, "gram").where("x.doc_id <> y.doc_id").where(_near("x", "y", percent))
    best = near.groupBy("x.doc_id", "x.n_shingles", "y.doc_id", "y.n_shingles").agg(F.count("*").alias("n")).toDF("id", "size", "other", "other_size", "n")
    best = best.groupBy("id", "size").agg(F.max_by(F.struct(F.col("other").alias("doc_id"), F.col("other_size").alias("n_shingles")), F.struct("n", -F.col("other"))).alias("y"))
    stars = kept(_pairs(best.select(F.struct(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles")).alias("x"), "y")))
    links = kept(_linked(docs, stars, size, percent))

    # What is left are links between different groups.  In each n-gram's list,
    # the group with most documents is only compared with the others.  Families of
    # documents that share much, but too little to link, meet in many lists; their
    # sketches tell most of them apart before they become pairs.
    group = components(links)
    member = shared.join(group, shared["doc_id"] == group["node"], "left").select(
        *shared.columns, F.coalesce("component", "doc_id").alias("group")
    )
    sizes = member.groupBy("gram", "group").agg(F.count("*").alias("n"))
    most = sizes.groupBy("gram").agg(F.max(F.struct("n", "group")).alias("most"), F.count("*").alias("groups")).where("groups > 1")
    mixed = member.join(most.select("gram", F.col("most.group").alias("largest")), "gram")
    mixed = kept(mixed.join(described.select("doc_id", *SKETCH), "doc_id"))
    other = mixed.where(F.col("group") != F.col("largest"))
    across = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") != F.col("y.group"))
    rest = _pairs(other.alias("x").join(mixed.alias("y"), across & _near("x", "y", percent) & _alike("x", "y", percent)))
    rest = kept(rest.join(stars, ["a", "b"], "left_anti"))
    links = kept(links.union(_linked(docs, rest, size, percent)).union(copies.where("a <> b")))
    ends = links.select(F.col("a").alias("node"), "b").union(links.select(F.col("b").alias("node"), "a"))
    group = components(links).join(ends.groupBy("node").agg(F.min("b").alias("linked_to")), "node")
    return described.join(group, described["doc_id"] == group["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "linked_to"
    )


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
