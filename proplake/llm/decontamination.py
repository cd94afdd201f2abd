"""Find short benchmark items inside long documents by MinHash containment search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept, may_hold, member_filter
from proplake.llm.words import blocks, distinct_per_text, shingles, split_words


def _sketches(size: int, percent: int) -> Callable:
    """(item_id, n_shingles, gram, in_sketch) for the distinct n-grams of each item.

    Items are partitioned by size, each class holding up to twice as many
    n-grams as the one before.  A class has one sketch length: the number of
    smallest hashes of which a document that contains `percent` % of the item
    cannot miss all.
    """

    def run(batches):
        for block in blocks(batches):
            ids = block.column("item_id").to_numpy(zero_copy_only=False)
            grams, first = distinct_per_text(*shingles(split_words(block.column("text"), lower=True), size))
            n = np.diff(first)
            largest = 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64)
            length = largest * (100 - percent) // 100 + 1
            owner = np.repeat(np.arange(len(n)), n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[owner], pa.int64()),
                    pa.array(n[owner], pa.int64()),
                    pa.array(grams.view(np.int64)),
                    pa.array(np.arange(len(grams)) - first[owner] < length[owner]),
                ],
                ["item_id", "n_shingles", "gram", "in_sketch"],
            )

    return run


def _hits(size: int, sketched, whole) -> Callable:
    """(doc_id, gram): what documents that meet a sketch may share with the items."""

    def run(batches):
        for block in blocks(batches):
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            grams, first = shingles(split_words(block.column("text"), lower=True), size)
            owner = np.repeat(np.arange(len(ids)), np.diff(first))
            candidate = np.zeros(len(ids), bool)
            candidate[owner[may_hold(sketched.value, grams)]] = True
            chosen = np.flatnonzero(candidate[owner])
            chosen = chosen[may_hold(whole.value, grams[chosen])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner[chosen]], pa.int64()), pa.array(grams[chosen].view(np.int64))], ["doc_id", "gram"]
            )

    return run


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared) where a document holds `percent` % of an item's n-grams or more.

    `docs` has doc_id and text, `items` item_id and text; A-Z are folded and
    other columns ignored.  Sketches pick the candidates without loss; the
    shared n-grams of each are then counted exactly.  An item with fewer than
    `size` words is found only in a document that is equal to it.  Null and
    empty texts match nothing, repeated rows count once, and rows without an
    id are left out.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).dropna()
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).dropna()
    sketches = kept(
        items.mapInArrow(_sketches(size, percent), "item_id bigint, n_shingles bigint, gram bigint, in_sketch boolean").distinct()
    )
    sketched, whole = member_filter(sketches.where("in_sketch").select("gram")), member_filter(sketches.select("gram"))
    hits = docs.mapInArrow(_hits(size, sketched, whole), "doc_id bigint, gram bigint").distinct()
    return (
        hits.join(sketches, "gram")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"), F.max("in_sketch").alias("found"))
        .where(F.col("found") & (F.col("n_shared") * 100 >= F.col("n_shingles") * percent))
        .drop("found")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of the benchmark, with how much of each they hold."""
    return contained_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
