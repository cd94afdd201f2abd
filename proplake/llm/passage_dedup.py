"""Remove passages that repeat across a corpus, by hashes of lines and parts of lines.

A repeated passage may begin and end anywhere in a line.  So long lines are cut
into phrases at places that their own words choose, which are the same wherever
the passage stands.  Two neighbouring phrases share a digest.  The first
occurrence of a digest in the corpus stays; a long enough row of phrases that
occurred before goes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept
from proplake.llm.words import Words, blocks, mix, split_words

#: A phrase ends with a line, or with a word whose hash is the smallest among so many on either side.
REACH = 3
#: Words of the longest phrase.
LONGEST = 12
SPANS = "array<struct<start:bigint,end:bigint>>"


def phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each phrase, and where the phrases of each text begin."""
    n = len(words.hashes)
    line = np.cumsum(words.data == 10)[words.starts]
    own, last = mix(words.hashes), np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        apart = line[k:] != line[:-k]
        last[:-k] &= apart | (own[:-k] < own[k:])
        last[k:] &= apart | (own[k:] < own[:-k])
    begins = np.ones(n, bool)
    begins[1:] = last[:-1] | (line[1:] != line[:-1])
    # Where none of many words is smallest, as in one word over and over, phrases have equal lengths.
    place = np.arange(n)
    begins |= (place - np.maximum.accumulate(np.where(begins, place, 0))) % LONGEST == 0
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, words.first)


def _digests(words: Words, starts: np.ndarray) -> np.ndarray:
    """A hash of each phrase, from its words' hashes in order."""
    ends = np.append(starts[1:], len(words.hashes))
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(LONGEST):
        more = np.flatnonzero(starts + k < ends)
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts[more] + k])
    return hashes


def _pairs(batches):
    """(digest, doc_id, at): each two neighbouring phrases of a text; `at` counts phrases from 0."""
    for block in blocks(batches):
        words = split_words(block.column("text"), lower=True)
        starts, first = phrases(words)
        hashes, count = _digests(words, starts), np.diff(first)
        pairs = np.maximum(count - 1, 0)
        at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        own = np.repeat(first[:-1], pairs) + at
        digest = mix(hashes[own] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[own + 1]) if len(own) else hashes[:0]
        ids = np.repeat(block.column("doc_id").to_numpy(zero_copy_only=False), pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest.view(np.int64)), pa.array(ids, pa.int64()), pa.array(at, pa.int32())], ["digest", "doc_id", "at"]
        )


def _spans(text: str, repeated: list[int], least: int) -> list[dict[str, int]]:
    """The characters of each row of repeated phrases with `least` words or more."""
    words = split_words(pa.array([text]), lower=True)
    starts, _ = phrases(words)
    ends = np.append(starts[1:], len(words.starts))
    gone = np.zeros(len(starts) + 1, np.int8)
    gone[repeated] = 1
    gone[np.array(repeated) + 1] = 1
    edges = np.flatnonzero(np.diff(gone, prepend=0, append=0))
    character = np.cumsum((words.data & 0xC0) != 0x80)  # characters up to and with each byte
    out = []
    for a, b in zip(edges[::2], edges[1::2]):
        begin, end = starts[a], ends[b - 1]
        if end - begin >= least:
            out.append({"start": int(character[words.starts[begin]]) - 1, "end": int(character[words.ends[end - 1] - 1])})
    return out


def _cut(least: int) -> Callable:
    """Leave the repeated passages out of each text."""

    def run(batches):
        for block in blocks(batches):
            texts, removed = [], []
            for text, repeated in zip(block.column("text").to_pylist(), block.column("repeated").to_pylist()):
                spans = _spans(text, repeated, least) if text is not None and repeated else []
                parts, at = [], 0
                for span in spans:
                    parts.append(text[at : span["start"]])
                    at = span["end"] + text[span["end"] : span["end"] + 1].isspace()
                texts.append(text if not spans else "".join([*parts, text[at:]]))
                removed.append(spans or None)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, kind)], ["doc_id", "text", "removed"])

    return run


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text, removed) for each document: its text without passages that occur earlier.

    Words are compared, A-Z folded, whatever white space lies between them.
    Whole phrases are found, so a passage of `min_words` words is recognised by
    what is left without the phrases cut at its ends, and a few words may stay
    there.  Nothing goes that repeats fewer than `min_words` - 2 * (LONGEST - 1)
    words in a row.  The occurrence with the smallest (doc_id, place) stays;
    `removed` lists the character offsets of the others in the original text,
    null without any.  Null texts stay null and null ids are left out; further
    columns are ignored.  Rows that repeat a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    pairs = kept(docs.where("text is not null").mapInArrow(_pairs, "digest bigint, doc_id bigint, at int"))
    place = F.struct("doc_id", "at")
    first = pairs.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = pairs.join(first, "digest").where(place != F.col("first"))
    repeated = later.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("repeated"))
    least = max(1, min_words - 2 * (LONGEST - 1))
    return docs.join(repeated, "doc_id", "left").mapInArrow(_cut(least), f"doc_id bigint, text string, removed {SPANS}")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that an earlier document or passage has, and where those were."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
