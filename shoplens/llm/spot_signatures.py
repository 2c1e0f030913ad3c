"""Fingerprint texts by what follows their common words.

Common words stand everywhere in prose but hardly in menus, lists and other
page furniture.  Each place of a common word (an anchor) therefore starts a
signature: the anchor and the chain of the next content words, common words
between them left out.  The set of a text's signatures is its fingerprint.
Copies keep most signatures whatever is added around them.

Two fingerprints are compared by the Jaccard similarity of their sets; a pair
whose lengths alone rule the asked similarity out is never intersected.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import PUNCTUATION, mix, pieces, split_words

#: Most frequent words taken as anchors; about forty are function words of the main language, the rest of others.
ANCHORS = 64
#: Content words in a signature.
CHAIN = 3
#: Words are counted in this many slots, so the counts of a task have a fixed size whatever its texts hold.
SLOTS = 1 << 16
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, CHAIN + 1, dtype=np.uint64) | np.uint64(1)


def common_words(docs: DataFrame, anchors: int = ANCHORS) -> np.ndarray:
    """Slots of the most frequent words over all whole texts, ascending; ties go to the smaller slot.

    A word belongs to the slot of its hash.  The few rare words that share a
    slot with a common one act as anchors too, in every text alike.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                hashes = split_words(piece.column(0), PUNCTUATION).hashes
                total += np.bincount((hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "words": total[used]})

    top = (docs.select("text").mapInArrow(counted, "slot long, words long").groupBy("slot").agg(F.sum("words").alias("n"))
           .orderBy(F.desc("n"), "slot").limit(anchors))
    return np.sort(np.array([r.slot for r in top.collect()], np.int64))


def signature_sets(texts: pa.Array, common: np.ndarray) -> Iterator[np.ndarray]:
    """Per text: its distinct signatures, ascending.

    A text with words but without a full chain has one signature for all its
    words.  A null text and one without words have none.
    """
    words = split_words(texts, PUNCTUATION)
    anchor = np.isin((words.hashes & np.uint64(SLOTS - 1)).astype(np.int64), common)
    content = np.flatnonzero(~anchor)
    first = np.cumsum(~anchor)
    starts = np.flatnonzero(anchor & (first + CHAIN <= len(content)))
    starts = starts[words.rows[content[first[starts] + CHAIN - 1]] == words.rows[starts]] if len(starts) else starts
    mixed = words.hashes[starts] * _PLACES[0]
    for step in range(CHAIN):
        mixed += words.hashes[content[first[starts] + step]] * _PLACES[step + 1]
    keys = np.unique(words.rows[starts].astype(np.uint64) << np.uint64(32) | mix(mixed) >> np.uint64(32))
    rows = np.arange(len(texts) + 1)
    bounds = np.searchsorted(keys, rows.astype(np.uint64) << np.uint64(32))
    spans = np.searchsorted(words.rows, rows)
    signatures = keys.astype(np.uint32)
    for row in range(len(texts)):
        if bounds[row] < bounds[row + 1] or spans[row] == spans[row + 1]:
            yield signatures[bounds[row]:bounds[row + 1]]
        else:
            whole = words.hashes[spans[row]:spans[row + 1]].tobytes()
            yield np.frombuffer(hashlib.blake2b(whole, digest_size=4).digest(), np.uint32)


def with_fingerprints(rows: DataFrame, common: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to the new column's name.

    A fingerprint is the sorted set of 32-bit signatures in base64.  Equal texts have equal
    fingerprints; texts without words have an empty one.  Other columns stay as they are.
    """
    kept = [f for f in rows.schema.fields if f.name not in columns]
    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, next(iter(columns))):
                arrays = [piece.column(f.name) for f in kept]
                for column in columns:
                    arrays.append(pa.array([base64.b64encode(s.tobytes()).decode()
                                            for s in signature_sets(piece.column(column), common)], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return rows.mapInArrow(printed, schema)


def jaccard(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Similarity of two ascending sets, 0 if it is below ``least``; two empty sets are equal."""
    small, large = sorted((len(left), len(right)))
    if small < least * large:
        return 0.0
    if not large:
        return 1.0
    shared = len(np.intersect1d(left, right, assume_unique=True)) if small else 0
    alike = shared / (small + large - shared)
    return alike if alike >= least else 0.0


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Similarity of two fingerprint columns from 0 to 1; pairs below ``least`` get 0, null counts as empty."""
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = ([np.frombuffer(base64.b64decode(p or ""), np.uint32) for p in side] for side in (a, b))
        return pd.Series([jaccard(x, y, least) for x, y in zip(*sets)], dtype=float)
    return compared(left, right)
