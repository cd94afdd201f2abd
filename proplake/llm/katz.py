"""Score texts with a Katz back-off model of the corpus.

Counts of word pairs are discounted by Good-Turing estimates; what that frees
goes to the pairs not seen, in proportion to the frequency of the second word.
Pairs are counted, kept and looked up in shards by word, so a text's score is
the sum of what the shards say about its tokens.  What each history passes on
to unseen pairs is a table by the history's hash, joined to those pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.tables import kept
from proplake.llm.words import blocks, mix, split_words

END = np.uint64(1)  # also the history of a text's first word
CUTOFF = 5  # counts above it are reliable
#: The share that reliable counts give up, so that every history has something to pass on.
RESERVE = 0.01
#: Bytes of text that a task turns into pairs at once; sorting these takes some thirty times as much memory.
TEXT_BYTES = 5 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, an end after each, and where those of each text begin."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _counts(batches):
    for block in blocks(batches, size=TEXT_BYTES):
        tokens, n = np.unique(_tokens(block.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])


def _packed(*parts: np.ndarray) -> bytes:
    """Whole numbers below 2^31, most of them small, compressed by their first bytes, second bytes and so on."""
    values = np.concatenate(parts).astype("<i4")
    return pa.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _named(hashes: np.ndarray, names: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Rising hashes as gaps between their places in `names`, also rising, and those that it lacks.

    A gap takes a byte or two, a hash eight.
    """
    at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
    known = names[at] == hashes
    return _packed(known, np.diff(at[known], prepend=0)), hashes[~known].view(np.int64)


def _hashes(data: bytes, size: int, others: np.ndarray, names: np.ndarray) -> np.ndarray:
    values = _unpacked(data, 2 * size - len(others))
    known = values[:size] > 0
    out = np.empty(size, np.uint64)
    out[known] = names[np.cumsum(values[size:])]
    out[~known] = others.view(np.uint64)
    return out


def _sharded(shards: int, frequent, names) -> Callable:
    """Rows of arrays: for each shard and block of texts, its tokens with their histories and texts."""

    def run(batches):
        known, _ = frequent.value
        for wide in blocks(batches, size=TEXT_BYTES):
            for at in range(0, wide.num_rows, 30_000):
                block = wide.slice(at, 30_000)
                tokens, first = _tokens(block.column("text"))
                text = np.repeat(np.arange(block.num_rows), np.diff(first))
                distinct, word = np.unique(tokens, return_inverse=True)
                # Each text ends with END, so that is what comes before the next one.
                events, n = np.unique((word << 39) | (np.roll(word, 1) << 15) | text, return_counts=True)
                word, history, text = events >> 39, (events >> 15) & 0xFFFFFF, events & 0x7FFF
                # Pairs of a frequent word are spread over all shards.
                spread = np.isin(distinct, known)[word]
                key = mix(distinct[word] + np.where(spread, mix(distinct)[history], np.uint64(0))) % np.uint64(shards)
                order = np.argsort(key, kind="stable")
                cuts = np.searchsorted(key[order], np.arange(shards + 1, dtype=np.uint64))
                rows = []
                for shard in range(shards):
                    own = order[cuts[shard] : cuts[shard + 1]]
                    if len(own):
                        own_words, length = np.unique(word[own], return_counts=True)
                        histories, own_history = np.unique(history[own], return_inverse=True)
                        texts, own_text = np.unique(text[own], return_inverse=True)
                        named = *_named(distinct[own_words], names.value), *_named(distinct[histories], names.value)
                        sizes = len(own_words), len(histories), len(own)
                        rows.append((shard, *named, *sizes, _packed(length, own_history, own_text, n[own]), texts))
                ids, learns = block.column("doc_id").to_numpy(zero_copy_only=False), block.column("learns").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int32()),
                        *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.binary(), pa.list_(pa.int64())] * 2, 1)),
                        *(pa.array([r[k] for r in rows], pa.int32()) for k in (5, 6, 7)),
                        pa.array([r[8] for r in rows], pa.binary()),
                        pa.array([ids[r[9]] for r in rows], pa.list_(pa.int64())),
                        pa.array([learns[r[9]] for r in rows], pa.list_(pa.bool_())),
                    ],
                    ["shard", "words", "rare_words", "histories", "rare_histories", "n_words", "n_histories", "events", "packed", "ids", "learns"],
                )

    return run


#: words and histories are hashes as _named writes them.  packed holds the number of events of each word, then for all events the places of history and text in their lists, and n.
SHARD = (
    "shard int, words binary, rare_words array<bigint>, histories binary, rare_histories array<bigint>, "
    "n_words int, n_histories int, events int, packed binary, ids array<bigint>, learns array<boolean>"
)
#: Of a text (id): its tokens, the known ones, sums of log10, and how many have a pair seen 1, 2, ... times or more than
#: CUTOFF.  Of a history: how many pairs were seen 1, 2, ... CUTOFF + 1 times, how often those above CUTOFF were seen in
#: all (known), and the frequency of the words of all its pairs (base).  Of a text and history: the unseen pairs (n).
LEVELS = [f"n{r}" for r in range(1, CUTOFF + 2)]
FOUND = "kind int, id bigint, history bigint, often boolean, n bigint, known bigint, base double, seen double, " + ", ".join(f"{c} int" for c in LEVELS)
TEXT, HISTORY, UNSEEN = range(3)


def _looked_up(frequent, names, tokens: int, distinct: int) -> Callable:
    """Count the pairs of one shard and say what they mean for each text and history."""

    def run(table: pa.Table) -> pa.Table:
        known, counts = frequent.value
        flat = lambda name: np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks])
        counts_of = {
            "words": table.column("n_words").to_numpy().astype(np.int64),
            "histories": table.column("n_histories").to_numpy().astype(np.int64),
            "ids": np.concatenate([c.value_lengths().to_numpy() for c in table.column("ids").chunks]).astype(np.int64),
        }

        def hashes(name):
            rows = zip(table.column(name), counts_of[name].tolist(), table.column(f"rare_{name}"))
            return np.concatenate([_hashes(data.as_py(), size, others.values.to_numpy(zero_copy_only=False), names.value) for data, size, others in rows])

        events = table.column("events").to_numpy().astype(np.int64)
        parts = [[], [], [], []]
        for data, own_words, own_events in zip(table.column("packed"), counts_of["words"], events):
            values = _unpacked(data.as_py(), own_words + 3 * own_events)
            for part, piece in zip(parts, np.split(values, own_words + own_events * np.arange(3))):
                part.append(piece)
        length, history, text, n = map(np.concatenate, parts)
        del parts, part, piece, values

        def in_all(places, name):
            """The places in the lists of all rows together."""
            size = counts_of[name]
            return places + np.repeat(np.cumsum(size) - size, events)

        words, word = np.unique(hashes("words"), return_inverse=True)
        word = np.repeat(word, length)
        ids, text_of = np.unique(flat("ids"), return_inverse=True)
        histories, history_of = np.unique(hashes("histories").view(np.int64), return_inverse=True)
        text = in_all(text, "ids")
        learnt = n * flat("learns")[text]
        text = text_of.astype(np.int32)[text]
        history = history_of.astype(np.int32)[in_all(history, "histories")]

        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        count = np.where(known[place] == words, counts[place], np.bincount(word, learnt, len(words)))
        base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
        pairs, pair = np.unique((word << 32) | history, return_inverse=True)
        seen = np.bincount(pair, learnt, len(pairs)).astype(np.int64)
        del learnt

        def rows(kind, text, history, **sums):
            """One row for each distinct text and history with the sums of the other columns, each made when its turn comes."""
            packed, at = np.unique((np.int64(1 << 32) * text) | history, return_inverse=True)
            out = {name: np.bincount(at, value(), len(packed)) for name, value in sums.items()}
            zero = np.zeros(len(packed))
            own = histories[packed & 0xFFFFFFFF]
            columns = [zero + kind, ids[packed >> 32], own, np.isin(own, known.view(np.int64))]
            columns += [out.get(name, zero) for name in ("n", "known", "base", "seen", *LEVELS)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), *[pa.int32()] * len(LEVELS)]
            names = ["kind", "id", "history", "often", "n", "known", "base", "seen", *LEVELS]
            return pa.table([pa.array(c).cast(k, safe=False) for c, k in zip(columns, kinds)], names)

        old = seen > 0
        new = ~old[pair]
        of_level = np.minimum(seen, CUTOFF + 1).astype(np.int8)[pair]
        # Each token is a history once, the end standing for the start, so its own count divides the pair that follows it.
        gain = lambda: np.where(new, base[word], np.log10(np.maximum(seen, 1))[pair]) - np.log10(np.maximum(count, 1))[word]
        learnt_pairs, times = pairs[old], seen[old]
        return pa.concat_tables(
            [
                rows(
                    TEXT, text, 0, n=lambda: n, known=lambda: n * (count > 0)[word], base=lambda: n * base[word], seen=lambda: n * gain(),
                    **{name: lambda r=r: n * (of_level == r) for r, name in enumerate(LEVELS, 1)},
                ),
                rows(
                    HISTORY, 0, learnt_pairs & 0xFFFFFFFF, known=lambda: times * (times > CUTOFF), base=lambda: 10 ** base[learnt_pairs >> 32],
                    **{name: lambda r=r: times == r for r, name in enumerate(LEVELS, 1)},
                ),
                rows(UNSEEN, text[new], history[new], n=lambda: n[new]),
            ]
        )

    return run


def kept_shares(pairs_with: dict[int, int]) -> dict[int, float]:
    """The part of each count that Good-Turing discounting leaves, by count; CUTOFF + 1 stands for all above.

    Where a corpus is too small for the estimate, a count loses half of one.
    """
    n = lambda r: pairs_with.get(r, 0)
    rest = (CUTOFF + 1) * n(CUTOFF + 1) / n(1) if n(1) else 1.0
    out = {}
    for r in range(1, CUTOFF + 1):
        share = ((r + 1) * n(r + 1) / (r * n(r)) - rest) / (1 - rest) if n(r) and rest < 1 else 0.0
        out[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return out | {CUTOFF + 1: 1 - RESERVE, CUTOFF + 2: 1 - RESERVE}


def log_probabilities(docs: DataFrame, learns: Column, frequent: int = 8_000, named: int = 300_000, shard_chars: int = 8_000_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs` (doc_id, text).

    The model learns from the rows where `learns` holds.  Tokens are words, A-Z
    folded, and an end of text.  score is the log10 probability of the whole
    text, each token given the one before; base_score that of its tokens alone.
    Every word is a history of its own; after one that was not learnt, a token
    has its probability alone.  For each history the probabilities of all
    words, an unknown one included, add up to 1.  Null texts are empty ones;
    rows without doc_id are left out.  Rows that repeat a doc_id are one text
    in several parts.  The pairs of the `frequent` most frequent words are
    spread over all tasks, and up to `named` frequent ones are shuffled by
    their place in a list that every task has; any numbers give the same scores.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), learns.alias("learns")).where("doc_id is not null")
    counts = kept(docs.where("learns").select("text").mapInArrow(_counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct, texts = counts.agg(F.sum("n"), F.count("*"), F.max(F.when(F.col("token") == int(END), F.col("n")))).first()
    total, texts = total or 0, texts or 0
    top = counts.where(F.col("token") != int(END)).orderBy(F.desc("n"), "token").limit(frequent).toPandas()
    known = np.concatenate([top["token"].to_numpy(np.int64).view(np.uint64), [END]])
    often = np.concatenate([top["n"].to_numpy(np.int64), [texts]])
    order = np.argsort(known)
    hot = spark.sparkContext.broadcast((known[order], often[order]))

    # The most frequent words, down to the last level of counts that still fits.
    level = F.floor(8 * F.log2("n"))
    by_level = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fit = [row.level for row, words in zip(by_level, np.cumsum([row["count"] for row in by_level])) if words <= named]
    often_used = counts.where(level >= fit[-1] if fit else F.lit(False)).select("token").toPandas()["token"].to_numpy(np.int64)
    names = spark.sparkContext.broadcast(np.unique(np.append(often_used.view(np.uint64), END)))

    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    events = docs.mapInArrow(_sharded(max(1, -(-size // shard_chars)), hot, names), SHARD)
    found = kept(events.groupBy("shard").applyInArrow(_looked_up(hot, names, total, distinct), FOUND))

    histories, unseen = found.where(f"kind = {HISTORY}"), found.where(f"kind = {UNSEEN}")
    levels = histories.agg(*(F.sum(name) for name in LEVELS)).first()
    share = kept_shares({r: n or 0 for r, n in enumerate(levels, 1)})
    # What the counts of a history give up, over the frequency of the words that it leaves to share that.
    freed = sum((F.col(name) * (r * (1 - share[r])) for r, name in enumerate(LEVELS[:CUTOFF], 1)), F.col("known") * (1 - share[CUTOFF + 1]))
    weight = F.log10(F.sum(freed) / F.greatest(1 - F.sum("base"), F.lit(1e-12))).alias("weight")
    passed_on = lambda which: histories.where(which).groupBy("history").agg(weight)
    backed_off = unseen.where("often").join(F.broadcast(passed_on("often")), "history", "left").select("id", "n", "weight").union(
        unseen.where("not often").join(passed_on("not often"), "history", "left").select("id", "n", "weight")
    )
    discounted = sum((F.col(name) * float(np.log10(share[r])) for r, name in enumerate(LEVELS, 1)), F.col("seen"))
    sums = ["n", "known", "base"]
    parts = found.where(f"kind = {TEXT}").select("id", *sums, discounted.alias("score")).union(
        backed_off.select("id", *(F.lit(0).alias(c) for c in sums), F.col("n") * F.coalesce("weight", F.lit(0.0)))
    )
    return parts.groupBy(F.col("id").alias("doc_id")).agg(
        F.sum("n").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("base").alias("base_score"),
        F.sum("score").alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    found = log_probabilities(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
