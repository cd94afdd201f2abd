"""Decide which documents to keep by statistics of their words, lines and symbols.

Two plain rules turn away fragments and texts that repeat themselves.  For the
rest, gradient-boosted trees weigh the statistics; they can only judge a text
worse, never better, for more symbols or repeats.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept
from proplake.llm.words import SPACES, blocks, distinct_per_text, hash_spans, mix, shingles, split_words

SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks"]

#: What the trees look at, and whether more of it may only help (1) or only harm (-1).
FEATURES = {
    "log(n_words)": 0,
    "word_chars / n_words": 0,
    "n_symbols / n_words": -1,
    "n_dup_lines / n_lines": -1,
    "n_repeat_words / n_words": -1,
    "n_distinct_words / n_words": 0,
    "n_upper / word_chars": 0,
    "n_digits / word_chars": 0,
    "n_marks / n_words": 0,
    "n_words / n_lines": 0,
}


def _statistics(batches):
    """(doc_id, *COUNTS) of each whole text."""
    for block in blocks(batches):
        words = split_words(block.column("text"))
        data, at, first = words.data, words.text_at, words.first
        per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[at])
        ends = np.flatnonzero(data[: at[-1]] == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        line_first = np.searchsorted(starts, at)
        n_lines = np.diff(line_first)
        distinct = lambda hashes, begin: np.diff(distinct_per_text(hashes, begin)[1])
        grams, gram_first = shingles(words)
        owner = np.repeat(np.arange(len(at) - 1), np.diff(gram_first))
        keys = grams ^ mix(owner.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        covered = np.zeros(len(words.hashes) + 5, bool)
        for k in range(5):
            covered[again - gram_first[owner[again]] + first[owner[again]] + k] = True
        repeated = np.diff(np.concatenate([[0], np.cumsum(covered)])[first])
        head = (data & 0xC0) != 0x80
        columns = [
            np.diff(first),
            per_text(head & ~SPACES[data]),
            per_text(SYMBOL[data]),
            n_lines - distinct(hash_spans(data, starts, ends), line_first),
            repeated,
            n_lines,
            distinct(words.hashes, first),
            per_text((data >= 65) & (data <= 90)),
            per_text((data >= 48) & (data <= 57)),
            per_text((data == 44) | (data == 46)),
        ]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").cast(pa.int64()), *(pa.array(c.astype(np.int64)) for c in columns)], ["doc_id", *COUNTS]
        )


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, *COUNTS) for every row of `docs` (doc_id, text); a null text has no words."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _statistics, ", ".join(f"{c} bigint" for c in ["doc_id", *COUNTS])
    )


class Trees(NamedTuple):
    """Complete binary trees as arrays: the children of node i are 2 i + 1 and 2 i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each row of x, all trees and rows at once."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.value))[None, :]
        at = np.zeros((len(x), len(self.value)), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return self.start + self.value[trees, at].sum(1)


def train(x: np.ndarray, y: np.ndarray, direction: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boost trees for the log-odds of y (0 or 1); direction: 1 or -1 where a feature may only raise or lower them."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    mean = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(mean / (1 - mean)))
    odds, nodes = np.full(len(y), start), 2 ** (depth + 1) - 1
    out = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), depth, start)

    def grow(tree: int, node: int, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, left: int) -> None:
        own = float(np.clip(g[rows].sum() / (h[rows].sum() + 1), low, high))
        out.value[tree, node] = own * rate
        if not left:
            odds[rows] += own * rate
            return
        best = 1e-6, None
        for f, way in enumerate(direction):
            if not len(edges[f]):
                continue
            sums = [np.cumsum(np.bincount(binned[rows, f], w[rows], len(edges[f]) + 1)) for w in (g, h)]
            (gl, hl), (gr, hr) = [s[:-1] for s in sums], [s[-1] - s[:-1] for s in sums]
            vl, vr = np.clip(gl / (hl + 1), low, high), np.clip(gr / (hr + 1), low, high)
            gain = gl * vl - (hl + 1) * vl**2 / 2 + gr * vr - (hr + 1) * vr**2 / 2
            gain -= g[rows].sum() * own - (h[rows].sum() + 1) * own**2 / 2
            gain[(way * (vr - vl) < 0) | (hl < 1) | (hr < 1)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = gain[at], (f, at, (vl[at] + vr[at]) / 2)
        halves, bounds = (rows, rows[:0]), ((low, high), (low, high))
        if best[1]:
            f, at, middle = best[1]
            out.feature[tree, node], out.threshold[tree, node] = f, edges[f][at]
            right = binned[rows, f] > at
            halves = rows[~right], rows[right]
            if direction[f]:
                bounds = ((low, middle), (middle, high)) if direction[f] > 0 else ((middle, high), (low, middle))
        for k in (0, 1):
            grow(tree, 2 * node + 1 + k, halves[k], g, h, *bounds[k], left - 1)

    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        grow(tree, 0, np.arange(len(y)), y - p, p * (1 - p), -np.inf, np.inf, depth)
    return out


def features(rows) -> np.ndarray:
    """A column for each of FEATURES, of a pandas frame with COUNTS."""
    c = {name: np.asarray(rows[name], float) for name in COUNTS}
    over = lambda a, b: c[a] / np.maximum(c[b], 1)
    ratios = [over(*name.split(" / ")) for name in FEATURES if " / " in name]
    return np.stack([np.log(np.maximum(c["n_words"], 1)), *ratios], 1)


def learn(counted: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees | None:
    """Trees that tell quality 1 from 0, from about `sample` labelled documents at most, drawn by a hash of doc_id.

    None if the labels do not hold both.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int")).dropna().where("quality in (0, 1)").distinct()
    n = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * n < sample * (1 << 30))
    rows = counted.join(drawn, "doc_id").orderBy("doc_id").limit(2 * sample).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    return train(features(rows), rows["quality"].to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, labels: DataFrame, least: float = 0.2) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, quality) for every row of `docs`.

    base_failed: fewer than 10 words, or more than a fifth of them in repeated
    runs of five.  The others are kept if the trees, learned from `labels`
    (doc_id, quality), give them a chance of `least` or more to be good; that
    chance is `quality`.  Without usable labels all of the others are kept and
    quality is null.  Null and empty texts fail; further columns are ignored.
    """
    counted = kept(statistics(docs))
    trees = docs.sparkSession.sparkContext.broadcast(learn(counted, labels))

    def score(batches):
        for batch in batches:
            model = trees.value
            found = None if model is None else 1 / (1 + np.exp(-model.scores(features(batch.to_pandas()))))
            yield batch.append_column("quality", pa.array([None] * len(batch) if found is None else found, pa.float64()))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = counted.mapInArrow(score, ", ".join(f"{c} bigint" for c in ["doc_id", *COUNTS]) + ", quality double")
    verdict = ~failed & (F.coalesce("quality", F.lit(1.0)) >= least)
    return scored.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), verdict.alias("kept"), "quality")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are good enough to train on."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
