"""Whole texts as flat numpy arrays of word and shingle hashes.

Python tasks read Arrow batches of texts.  Splitting and hashing a batch with
a few array operations costs tens of nanoseconds a word, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 4 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Words(NamedTuple):
    """Words of a block of texts; those of text i are first[i]:first[i + 1]."""

    data: np.ndarray  # the bytes of all texts, each followed by a line break
    text_at: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of text each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset :][: len(lengths) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; data must go on for 8 bytes after the last."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    length = ends - starts
    hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _WEIGHTS[0])
    more, done = np.flatnonzero(length > 8), 8
    while len(more):
        piece = eights[starts[more] + done] & _FIRST_BYTES[np.minimum(length[more] - done, 8)]
        hashes[more] = mix(hashes[more] * _WEIGHTS[1] + piece)
        done += 8
        more = more[length[more] > done]
    return hashes


def joined(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each followed by a line break, and where each begins.  A null is an empty text."""
    parts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"\n".join([*parts, bytes(8)]), np.uint8)
    text_at = np.cumsum([0, *(len(x) + 1 for x in parts)])
    return (LOWER[data] if lower else data), text_at


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of anything but ASCII white space; `lower` folds A-Z."""
    data, text_at = joined(texts, lower)
    inside = ~SPACES[data]
    inside[text_at[-1] :] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, text_at, starts, ends, np.searchsorted(starts, text_at), hash_spans(data, starts, ends))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where those of each text begin.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = np.full(len(at), size, np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size):
        hashes += padded[at + k] * weights[k]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = count[short].astype(np.uint64)
        for k in range(size - 1):
            own += np.where(count[short] > k, padded[words.first[short] + k] * weights[k], np.uint64(0))
        hashes[first[short]] = own
    return mix(hashes), first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text in rising order, and where those of each text begin."""
    if not len(hashes):
        return hashes, first
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][np.diff(first) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]
