"""Encode whole texts with a published BPE vocabulary, and decode them.

The encoding of any prefix of a word is settled by its last token: that token
ends the prefix, and it fits the last token of what is before it.  Words in
sorted order form a trie, so each shared prefix is worked out once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache, cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proplake.llm.words import blocks

#: Remembered encodings and fits of a Python worker, at most.
REMEMBERED = 200_000
#: Chunks of printable ASCII and Latin-1 letters, and the words that the
#: vocabulary's own split pattern finds in them once they are in lower case.
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class Vocabulary:
    """The vocabulary and merges of a tokenizers file with word-end tokens."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        self.definition = definition
        self.made: dict[str, list[tuple[str, str]]] = {}
        for pair in self.rank:
            self.made.setdefault("".join(pair), []).append(pair)
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.texts = [""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for text, i in [*self.ids.items(), *self.special.items()]:
            self.texts[i] = text
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, symbols: list[str], until: int = 1) -> list[str]:
        """The symbols after all merges, the earliest learned first, or until so many are left."""
        while len(symbols) > until:
            best = min(zip(symbols, symbols[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(symbols):
                if i + 1 < len(symbols) and (symbols[i], symbols[i + 1]) == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and len(token) > len(self.end):
            token = token.removesuffix(self.end)
            return [*token[:-1], token[-1] + self.end]
        return list(token)

    def parts(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes this one; None for a single symbol."""
        pairs = self.made.get(token)
        if pairs and len(pairs) > 1:
            made = self.merged(self.symbols(token), until=2)
            self.made[token] = pairs = [tuple(made)] if len(made) == 2 else pairs[:1]
        return pairs[0] if pairs else None

    def apart(self, left: str, right: str) -> bool:
        """Whether no merge ever spans the border between two neighbouring tokens.

        Their merges are undone one by one, the latest first.  At each step, the
        pieces at the border must not have had an earlier merge of their own.
        Equal merges go from left to right.
        """
        rank, undone = self.rank, float("inf")
        while True:
            if rank.get((left, right), undone) < undone:
                return False
            of_left, of_right = self.parts(left), self.parts(right)
            when_left, when_right = rank.get(of_left, -1), rank.get(of_right, -1)
            if of_left and when_left > when_right:
                left, undone = of_left[1], when_left
            elif of_right:
                right, undone = of_right[0], when_right + 0.5
            else:
                return True

    def fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when they follow each other; after "", whether the token is ever made."""
        if len(self.fitting) > REMEMBERED:
            self.fitting.clear()
        found = self.fits("", right) and self.apart(left, right) if left else self.merged(self.symbols(right)) == [right]
        self.fitting[left, right] = found
        return found

    def last_token(self, word: str, size: int, before: list[str], end: str) -> str:
        """The last token of word[:size] + end; before[i] is that of word[:i].

        Only one token fits, so the likeliest are tried first: the last one
        with a character more, and that character alone.
        """
        likely = size - 1 - len(before[size - 1])
        for start in (likely, size - 1, *range(max(0, size - self.longest), size - 1)):
            token = word[start:size] + end
            if token in self.ids:
                pair = before[start], token
                if self.fitting[pair] if pair in self.fitting else self.fits(*pair):
                    return token
        raise ValueError(f"the vocabulary lacks a symbol of {word!r}")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The token ids of each word, by a depth-first walk over the trie of the words."""
        out: dict[str, bytes] = {}
        last, path = "", [""]  # path[i]: the last token of the prefix with i characters
        for word in sorted(words):
            shared, most = 0, min(len(path) - 1, len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del path[shared + 1 :]
            token, size = self.end_token(word, path), len(word)
            ids = [self.ids[token]]
            size -= len(token) - len(self.end)
            while size:
                ids.append(self.ids[path[size]])
                size -= len(path[size])
            out[word] = pack(f"<{len(ids)}I", *reversed(ids))
            last = word
        return out

    def end_token(self, word: str, path: list[str]) -> str:
        """The last token of the whole word; path grows by the prefixes that are new."""
        for size in range(len(path), len(word)):
            path.append(self.last_token(word, size, path, ""))
        return self.last_token(word, len(word), path, self.end)

    def split_chunk(self, chunk: str) -> list[str | int]:
        """The words of a text without white space; special tokens as their ids."""
        if "<|" in chunk:
            parts = self.special_parts.split(chunk)
            return [x for part in parts if part for x in ([self.special[part]] if part in self.special else self.split_plain(part))]
        return self.split_plain(chunk)

    def split_plain(self, chunk: str) -> list[str]:
        if LATIN.fullmatch(chunk):
            words = LATIN_WORDS.findall(chunk.lower())
            return words if chunk.isascii() else [word.translate(self.latin) for word in words]
        return self.split_any(chunk)

    def split_any(self, text: str) -> list[str]:
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    @cached_property
    def latin(self) -> dict[int, str]:
        """What the vocabulary writes for the bytes of each small Latin-1 letter."""
        return {ord(c): self.split_any(c)[0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}

    @cached_property
    def library(self) -> Tokenizer:
        """For what comes before the tokens: its normal forms and word boundaries."""
        return Tokenizer.from_str(self.definition)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The token ids of each of the chunks between white space, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [chunk for chunk in chunks if chunk not in self.known]
        plain = {chunk: chunk.lower() for chunk in new if chunk.isascii() and chunk.isalpha()}
        mixed = {chunk: self.split_chunk(chunk) for chunk in new if chunk not in plain}
        ids = self.encode_words({*plain.values(), *(word for words in mixed.values() for word in words if isinstance(word, str))})
        self.known.update((chunk, ids[word]) for chunk, word in plain.items())
        for chunk, words in mixed.items():
            self.known[chunk] = b"".join([ids[w] if isinstance(w, str) else pack("<I", w) for w in words])
        return [self.known[chunk] for chunk in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, with a space between them."""
        return " ".join(map(self.texts.__getitem__, ids.tolist()))


@cache
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The token ids of each text."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    chunks = split.flatten().dictionary_encode()
    ids = vocabulary.encode_chunks(chunks.dictionary.to_pylist())
    size = np.array([*map(len, ids)], np.int64) // 4
    begin, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), "<u4")
    at = chunks.indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        own = at[a:b]
        n = size[own]
        yield flat[np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) for every row of `docs` (doc_id, text).

    `definition` is the content of a tokenizers file.  tokens holds the ids as
    little-endian unsigned 32-bit integers.  Special tokens are only those that
    the text spells out.  A null text is an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for block in blocks(batches, size=8 << 20):
            ids = list(encode_texts(block.column("text"), vocabulary))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([*map(len, ids)], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "n_tokens", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, tokens binary"
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """`encoded` (doc_id, n_tokens, tokens) with the column decoded: the tokens as text, with a space between them."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for block in blocks(batches, "tokens"):
            texts = [vocabulary.decode(np.frombuffer(x or b"", "<u4")) for x in block.column("tokens").to_pylist()]
            yield block.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "n_tokens", "tokens").mapInArrow(run, "doc_id bigint, n_tokens bigint, tokens binary, decoded string")


def definition_file(folder: str | None = None) -> str:
    """The content of the vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = definition_file()
    found = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), definition), definition)
    return found.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
