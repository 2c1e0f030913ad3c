"""Vectorised word splitting and hashing over Arrow text columns.

Works on the UTF-8 bytes of many texts at once: each word gets a 64-bit hash
from one running sum over the bytes, so no text is ever cut into Python
strings.  Upper-case A-Z is folded to lower case; other letters keep their
case.  Batches are cut into pieces of bounded size, so memory does not grow
with the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_COMBINE = np.random.default_rng(7).integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)


def _inside(spans: str) -> bytes:
    """Translation table: 0 for the separator bytes in ``spans``, 1 for all others."""
    flags = bytearray(b"\1" * 256)
    for low, high in (span.split("-") for span in spans.split()):
        for byte in range(int(low, 16), int(high, 16) + 1):
            flags[byte] = 0
    return bytes(flags)


#: Bytes that end a word: ASCII white space only.
BLANKS = _inside("09-0D 20-20")
#: Bytes that end a word: every ASCII character but letters and digits.
PUNCTUATION = _inside("00-2F 3A-40 5B-60 7B-7F")

_FOLDED = bytes(range(256)).lower()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        values = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        values[0] = 1
        known = _powers[base] = np.multiply.accumulate(values)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Words of some texts, in order: hash, text number, and byte span in ``data``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefixes(self, n: int) -> np.ndarray:
        """Hash of each word's first ``n`` bytes; 0 for shorter words."""
        ends = self.starts + n
        long = ends <= self.ends
        found = self.sums[np.where(long, ends, self.starts)] - self.sums[self.starts]
        return np.where(long, mix(found * _powers_of(_INVERSE, len(self.data) + 1)[self.starts]), np.uint64(0))

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``PIECE_BYTES`` of text, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, separators: bytes = BLANKS) -> Words:
    """Every word of every text with its hash, in text order."""
    data, offsets = text_bytes(texts)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, data, offsets, np.zeros(1, np.uint64))
    raw = data.tobytes()
    inside = np.frombuffer(raw.translate(separators), bool)
    edges = offsets[(offsets > 0) & (offsets < size)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(size + 1, np.uint64)
    values = np.frombuffer(raw.translate(_FOLDED), np.uint8).astype(np.uint64)
    values += np.uint64(1)
    values *= _powers_of(_BASE, size)
    np.cumsum(values, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, size)[starts])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(hashes, rows, starts, ends, data, offsets, sums)


def word_hash(word: str) -> int:
    """The hash that ``split_words`` gives this one word."""
    return int(split_words(pa.array([word]), b"\1" * 256).hashes[0])


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and each run's first word."""
    total = len(words.hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.rows[:total] == words.rows[n - 1:])
    combined = np.zeros(total, np.uint64)
    for j in range(n):
        combined += words.hashes[j:j + total] * _COMBINE[j]
    return mix(combined[first]), first


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Per text: its distinct ``n``-word runs, ascending; a shorter text is one run."""
    hashes, first = grams(words, n)
    bounds = np.searchsorted(words.rows[first], np.arange(len(words.offsets)))
    word_bounds = np.searchsorted(words.rows, np.arange(len(words.offsets)))
    for row in range(len(words.offsets) - 1):
        low, high = word_bounds[row], word_bounds[row + 1]
        if high - low >= n:
            yield distinct(hashes[bounds[row]:bounds[row + 1]])
        elif high > low:
            whole = (words.hashes[low:high] * _COMBINE[:high - low]).sum(dtype=np.uint64)
            yield mix(np.array([whole ^ np.uint64(high - low)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
