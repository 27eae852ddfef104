"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks that look at every word of a corpus (shingles, n-gram counts, repetition,
word weights) share this: one pass over the joined bytes of a slice of texts finds
the words and hashes them eight bytes at a time, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """The words of some texts in order. ``text[i]`` numbers the text that word i is
    from, ``first[t]`` the first word of text t (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _ODD2
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span."""
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    left = ends - starts
    out = left.astype(np.uint64) * _ODD
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        part = windows[at].view("<u8").ravel()
        short = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        value = (out[todo] ^ (part & (np.uint64(0xFFFFFFFFFFFFFFFF) >> short))) * _ODD
        value = (value ^ (value >> np.uint64(29))) * _ODD2
        out[todo] = value ^ (value >> np.uint64(32))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def split_words(texts: list[bytes], separators: np.ndarray = WHITESPACE) -> Words:
    """Words of each text: runs of bytes that are no separator."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = np.concatenate([[True], separators[data]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, hash_spans(data, starts, ends), text, first)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; the run at i covers words i to i + n - 1."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _ODD + hashes[i : i + count]
    return mix(out)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices with about ``limit`` bytes of text, so that the
    arrays made from a slice stay small; a longer text gets a slice of its own. NULL
    texts count as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
