"""Hashing of words and byte strings over whole Arrow batches of texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. All texts of a batch are hashed in a few vectorised
passes over their joined UTF-8 bytes; no Python loop touches single words.

The hash of a byte string is a polynomial modulo 2**64 over a random 64-bit
value per byte, so equal strings have equal hashes wherever they stand, and
the hash of any slice follows from two prefix sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Random odd multiplier of the polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 2 << 20

_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown by doubling and kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, (n - 1).bit_length())
        have = np.ones(size, np.uint64)
        have[1] = base
        done = 2
        while done < size:
            more = min(done, size - done)
            have[done:done + more] = have[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any slice of them is usable as a bucket number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums of value * BASE**position before each position, and after the last."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], independent of where the slices stand."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the offset of each text in them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(batch: pa.RecordBatch, text: str = "text", size: int = RUN_BYTES, rows: int = 1 << 30):
    """Cut a batch into slices of about ``size`` text bytes and at most ``rows`` texts; a longer text is a slice of its own."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = min(start + rows, max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1))
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each text (with one more at the end)."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~SPACES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    end = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return start, end, np.searchsorted(start, offsets)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of the first word of each text; ``lower`` folds A-Z to a-z."""
    data, offsets = text_bytes(column)
    start, end, first = word_spans(data, offsets)
    return slice_hashes(prefix_sums(data, LOWER_VALUES if lower else BYTE_VALUES), start, end), first


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n successive words, by its first word; the last n - 1 words have none."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + words[i:i + count]
    return mix(out)


def within_texts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For n-grams over joined texts: which start n words before their text's end or earlier, and the text of each."""
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(first[-1]) - first[:-1][text]
    count = max(0, int(first[-1]) - n + 1)
    return (place + n <= sizes[text])[:count], text[:count]


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's whole sequence of words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return slice_hashes(sums, first[:-1], first[1:])


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of n words of each text: hash and text of each, in text order; then each text's id and word count.

    A text of fewer than n words has one shingle, all its words; a text without
    words has none. A text's id is the hash of its words in order.
    """
    words, first = word_hashes(column)
    sizes, ids = np.diff(first), sequence_hashes(words, first)
    inside, text = within_texts(first, n)
    grams, text = gram_hashes(words, n)[inside], text[inside]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        grams, text = np.append(grams, ids[short]), np.append(text, short)
        order = np.argsort(text, kind="stable")
        grams, text = grams[order], text[order]
    return grams, text, ids, sizes
