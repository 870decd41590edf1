"""Words and word shingles of text columns as 64-bit hashes, a whole Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_FOLD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of at most about ``most`` bytes of the column ``text``,
    unless one text is longer; this bounds the memory that their words take."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
        first = np.flatnonzero(np.diff(size // most, prepend=-1)) if len(size) else []
        for a, b in zip(first, [*first[1:], len(size)]):
            yield batch.slice(a, b - a)
    # The worker waits for its next task with what it holds now.
    pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (and the last end)."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    coded = words.values.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object),
                               categorize=False).astype(np.uint64)
    offsets = words.offsets.to_numpy()
    codes = coded.indices.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    # An empty text splits into one empty word.
    full = (pc.binary_length(words.values).to_numpy(zero_copy_only=False) > 0)[offsets[0]:offsets[-1]]
    ends = np.concatenate([[0], np.cumsum(full)])
    return (known[codes] if len(known) else np.zeros(0, np.uint64))[full], ends[offsets - offsets[0]]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text with fewer words has one shingle of them all; one without words has none."""
    length = np.diff(bounds)
    left = np.repeat(bounds[1:], length) - np.arange(len(words))  # words from here to the end
    first = np.zeros(len(words), bool)
    first[bounds[:-1][length > 0]] = True
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = words.copy()
    for k in range(1, size):
        total = total * _FOLD + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    keep = (left >= size) | first
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different values in ascending order, how often each occurs, and bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):  # short runs sort faster than the whole column
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(values)))
    return values[at], count, np.concatenate([[0], np.cumsum(new)])[bounds]
