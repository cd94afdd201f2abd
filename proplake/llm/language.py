"""Tell the language of texts by cross-parsing them against labelled samples.

A text is cut into the longest phrases that also occur in a language's sample.
The better the sample fits, the fewer phrases it takes.  A suffix automaton of
each sample finds the phrases in one walk over the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.words import blocks

SYMBOLS = 64  # 0: anything but letters; the last: letters that no sample has
#: Texts are parsed in pieces of so many symbols, all pieces of a block at once.
PIECE = 512
UNKNOWN = "und"


class Samples(NamedTuple):
    languages: list[str]
    symbol: np.ndarray  # of each code point
    step: np.ndarray  # step[state * SYMBOLS + symbol] is the next state, 0 for none
    root: np.ndarray  # the start state of each language
    size: np.ndarray  # symbols in each sample
    bits: np.ndarray  # of each state: what naming its phrase costs


def _automaton(codes: list[int]) -> tuple[list[dict[int, int]], np.ndarray]:
    """The suffix automaton of a sequence: steps from each state, and how often each state's phrases occur."""
    steps, link, length, seen = [{}], [-1], [0], [0]
    last = 0
    for code in codes:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        seen.append(1)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at >= 0:
            to = steps[at][code]
            if length[to] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                seen.append(0)
                while at >= 0 and steps[at].get(code) == to:
                    steps[at][code] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    for state in sorted(range(1, len(steps)), key=length.__getitem__, reverse=True):
        seen[link[state]] += seen[state]
    return steps, np.maximum(np.array(seen), 1)


def _symbols(text: str, symbol: np.ndarray) -> np.ndarray:
    """The text's symbols, with runs of anything but letters as one."""
    codes = symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    return codes[(codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)]


def learn(labelled: DataFrame, passages: int = 80, length: int = 300) -> Samples:
    """Suffix automata of a sample of `labelled` (doc_id, text, lang).

    Each language's sample holds `passages` passages of up to `length`
    characters, each from another document and from anywhere in it, picked by
    hashes of doc_id.  Of all languages' letters the SYMBOLS - 2 most frequent
    ones are told apart.  Rows with a null are left out.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - length + 1, F.lit(1))) + 1
    passage = F.substring("text", place.cast("int"), length).alias("text")  # before any row is shuffled
    rows = labelled.select("doc_id", passage, "lang").dropna().where("lang <> ''")
    counts = rows.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = (
        rows.join(counts, F.col("lang") == F.col("_lang"))
        .where(draw * F.col("_n") < 3 * passages * (1 << 30))
        .select("lang", "text", draw.alias("draw"), "doc_id")
        .toPandas()
        .sort_values(["lang", "draw", "doc_id"])
        .drop_duplicates(["lang", "text"])
    )
    texts = {lang: "\n".join(part["text"].head(passages)) for lang, part in drawn.groupby("lang")}
    letters = Counter(c for text in texts.values() for c in text.lower() if c.isalpha())
    known = {c: i for i, (c, _) in enumerate(sorted(letters.most_common(SYMBOLS - 2)), 1)}
    symbol = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            symbol[code] = known.get(c.lower()[0], SYMBOLS - 1)
    tables, bits, roots, sizes = [np.zeros(SYMBOLS, np.int32)], [np.zeros(1, np.float32)], [], []
    first = 1
    for text in texts.values():
        codes = _symbols(text, symbol)
        steps, seen = _automaton(codes.tolist())
        table = np.zeros((len(steps), SYMBOLS), np.int32)
        for state, to in enumerate(steps):
            for code, target in to.items():
                table[state, code] = first + target
        table[:, SYMBOLS - 1] = 0
        tables.append(table.ravel())
        bits.append(np.log2((len(codes) + 1) / seen).astype(np.float32))
        roots.append(first)
        sizes.append(len(codes))
        first += len(steps)
    return Samples(list(texts), symbol, np.concatenate(tables), np.array(roots, np.int32), np.array(sizes), np.concatenate(bits))


def parse(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, samples: Samples) -> tuple[np.ndarray, np.ndarray]:
    """For each language and piece of the symbols: the number of phrases, and the bits that name them."""
    order = np.argsort(starts - ends, kind="stable")
    starts, length = starts[order], (ends - starts)[order]
    shape = len(samples.languages), len(order)
    phrases, bits = np.zeros(shape, np.int32), np.zeros(shape, np.float32)
    root = samples.root[:, None]
    state = np.repeat(root, len(order), 1)
    for at in range(length[0] if len(length) else 0):
        n = int(np.searchsorted(-length, -at))  # pieces that go on
        code = codes[starts[:n] + at].astype(np.int32)
        now = state[:, :n]
        to = samples.step[now * SYMBOLS + code]
        ended = to == 0
        phrases[:, :n] += ended
        bits[:, :n] += np.where(ended, samples.bits[now], 0)
        again = samples.step[root * SYMBOLS + code]
        state[:, :n] = np.where(ended, np.where(again == 0, root, again), to)
    phrases += 1
    bits += samples.bits[state]
    back = np.argsort(order)
    return phrases[:, back], bits[:, back]


def _predicted(samples) -> Callable:
    def run(batches):
        model = samples.value
        for block in blocks(batches, size=8 << 20):
            texts = [_symbols(text or "", model.symbol) for text in block.column("text").to_pylist()]
            lettered = np.array([bool(x.any()) for x in texts])
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model.languages and lettered.any():
                chosen = np.flatnonzero(lettered)
                length = np.array([len(texts[i]) for i in chosen])
                pieces = -(-length // PIECE)
                begin = np.cumsum(length) - length
                inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(begin, pieces) + inner * PIECE
                ends = np.minimum(starts + PIECE, np.repeat(begin + length, pieces))
                phrases, bits = parse(np.concatenate([texts[i] for i in chosen]), starts, ends, model)
                at = np.cumsum(pieces) - pieces
                phrases = np.add.reduceat(phrases, at, axis=1) * np.log2(model.size + 1)[:, None] / length
                bits = np.add.reduceat(bits, at, axis=1) / length
                ranked = np.lexsort([bits, phrases], axis=0)
                best, own = ranked[0], np.arange(len(chosen))
                names[chosen] = np.array(model.languages, object)[best]
                if len(model.languages) > 1:
                    scores[chosen] = 1 - phrases[best, own] / phrases[ranked[1], own]
                else:
                    scores[chosen] = 1
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return run


def predict(docs: DataFrame, samples: Samples) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text); no other column is looked at.

    The language whose sample parses the whole text into the fewest phrases
    wins, their number being weighted by the sample's size; of equal ones that
    with the more frequent phrases.  score is how much fewer phrases it needs
    than the next: 0 for a tie, towards 1 for a clear case.  A null text or one
    without letters is `und` with score 0, as is everything if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _predicted(shared), "doc_id bigint, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = predict(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
