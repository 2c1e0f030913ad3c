"""Text quality without gold labels: heuristic votes, a label model and a linear scorer.

Simple heuristics vote good, bad or nothing on every text.  Votes of all
texts are counted per pattern, and expectation-maximisation estimates from
these counts how accurate each heuristic is and how likely each pattern means
a good text.  These posteriors label a bounded sample, on which a linear
scorer over hashed character triples is trained; it then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import broadcast_value
from shoplens.llm.words import BLANKS, Words, distinct, pieces, split_words

SLOTS = 1 << 11

#: Heuristics: share measured, good at most this, bad from this on.  Between the two they abstain.
HEURISTICS = {"symbols": (0.02, 0.10), "capitals": (0.25, 0.60), "stutter": (0.03, 0.15),
              "repeated_runs": (0.10, 0.40), "marked_words": (0.02, 0.30), "bars": (0.01, 0.10)}


def _flags(characters: bytes) -> bytes:
    return bytes(b in characters for b in range(256))


_SYMBOLS, _CAPITALS = _flags(b"%$&#*|<>{}=~^\\"), _flags(bytes(range(65, 91)))
_SMALL = _flags(bytes(range(97, 123)))


def measures(words: Words) -> np.ndarray:
    """The shares that the heuristics look at (texts, heuristics); 0 for texts without words."""
    n = len(words.offsets) - 1
    raw = words.data.tobytes()

    def per_text(table: bytes) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.frombuffer(raw.translate(table), np.uint8), dtype=np.int64)])
        return np.diff(sums[words.offsets])

    def per_word(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[chosen], minlength=n)

    counts = np.maximum(words.counts(), 1)
    capitals = per_text(_CAPITALS)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    bounds = np.searchsorted(words.rows, np.arange(n + 1))
    # Runs of three words that occurred before in the same text.
    runs = words.hashes.copy()
    runs[:-2] += 3 * words.hashes[1:-1] + 7 * words.hashes[2:]
    again = np.array([max(0, b - a - 2 - len(distinct(runs[a:b - 2]))) if b - a > 2 else 0
                      for a, b in zip(bounds, bounds[1:])])
    last = words.data[words.ends - 1] if len(words.ends) else words.data[:0]
    before = words.data[np.maximum(words.ends - 2, words.starts)] if len(words.ends) else last
    marked = np.isin(last, list(b"!%$&#*")) & np.isin(before, list(b"!%$&#*"))
    bars = np.isin(last, list(b"|")) & (words.ends - words.starts == 1)
    size = np.maximum(np.diff(words.offsets), 1)
    return np.stack([per_text(_SYMBOLS) / size, capitals / np.maximum(capitals + per_text(_SMALL), 1),
                     per_word(same) / counts, again / counts, per_word(marked) / counts, per_word(bars) / counts], axis=1)


def votes(shares: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, -1 for no vote."""
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(shares >= bad, 0, np.where(shares <= good, 1, -1)).astype(np.int8)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of a good text for each pattern of votes (patterns, heuristics).

    Expectation-maximisation with one accuracy for each heuristic and class;
    votes are taken as independent given the class.  It starts from the
    share of good votes in each pattern.
    """
    weight = counts.astype(float)
    cast = patterns >= 0
    good = np.where(cast.any(axis=1), ((patterns == 1).sum(axis=1) + 0.5) / (cast.sum(axis=1) + 1), 0.5)
    good = np.clip((good - 0.6) * 4, 0.02, 0.98)
    for _ in range(rounds):
        before, logs = good, []
        for share in (good, 1 - good):
            mass = weight * share
            says_good = (((patterns == 1) * mass[:, None]).sum(axis=0) + 1) / ((cast * mass[:, None]).sum(axis=0) + 2)
            logs.append(np.log(mass.sum() + 1) + np.where(
                patterns == 1, np.log(says_good), np.where(patterns == 0, np.log(1 - says_good), 0)).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def _triples(words: Words) -> np.ndarray:
    """Slot of the character triple that starts at each byte; the last two of a text have slot 0."""
    data = words.data.astype(np.int64)
    slots = np.zeros(len(data), np.int64)
    if len(data) > 2:
        mixed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) & 0xFFFFFFFF
        slots[:-2] = 1 + ((mixed * 0x27D4EB2F & 0xFFFFFFFF) >> 12) % (SLOTS - 1)
    for back in (1, 2):
        slots[np.maximum(words.offsets[1:] - back, 0)[np.diff(words.offsets) >= back]] = 0
    return slots


def features(words: Words) -> np.ndarray:
    """Share of each slot among a text's character triples (texts, slots)."""
    n = len(words.offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(words.offsets))
    table = np.bincount(rows * SLOTS + _triples(words), minlength=n * SLOTS).reshape(n, SLOTS).astype(np.float32)
    return table / np.maximum(np.diff(words.offsets), 1)[:, None]


def fit_linear(x: np.ndarray, target: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with soft targets; returns weights for raw features and the bias."""
    if not len(x):
        return np.zeros(SLOTS), 0.0
    scale = 1 / (x.std(axis=0) + 1e-4)
    middle = x.mean(axis=0)
    x = (x - middle) * scale
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed = np.zeros_like(w)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - target
        speed = 0.9 * speed + x.T @ error.astype(np.float32) / len(x) + 1e-3 * w
        w -= 0.02 * speed
        b -= 0.2 * error.mean()
    weights = w * scale
    return weights.astype(float), float(b - middle @ weights)


def score_quality(docs: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """Score every whole text's quality: doc_id, score (0 to 1, higher is better) and keep (score of 0.5 or more).

    ``docs`` needs doc_id and text; other columns are ignored.  The vote
    counts cover all texts; the scorer is fitted on about ``sample_rows``
    texts chosen by a hash of their ids, or of the text without an id.  Null and empty texts score 0.  One
    row comes back for every row, repeated rows and null ids included.
    """
    spark: SparkSession = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, int] = {}
            for piece in pieces(batch):
                for pattern in votes(measures(split_words(piece.column("text"), BLANKS))):
                    found[pattern.tobytes()] = found.get(pattern.tobytes(), 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                             names=["pattern", "texts"])

    # At most 3 ** heuristics patterns.
    counted = (docs.select("text").mapInArrow(count, "pattern binary, texts long")
               .groupBy("pattern").agg(F.sum("texts").alias("texts")).orderBy("pattern").collect())
    patterns = np.array([np.frombuffer(r.pattern, np.int8) for r in counted]).reshape(len(counted), len(HEURISTICS))
    texts = np.array([r.texts for r in counted], np.int64)
    good = fit_label_model(patterns, texts) if len(counted) else np.zeros(0)
    posterior = {p.tobytes(): g for p, g in zip(patterns, good, strict=True)}

    share = min(1.0, sample_rows / max(1, int(texts.sum())))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), BLANKS)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([v.tobytes() for v in votes(measures(words))], pa.binary()),
                     pa.array([v.astype(np.float16).tobytes() for v in features(words) * 64], pa.binary())],
                    names=["doc_id", "pattern", "features"])

    sample = (docs.where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
              .select("doc_id", "text").mapInArrow(describe, "doc_id long, pattern binary, features binary")
              .toArrow().sort_by("doc_id"))
    x = np.frombuffer(b"".join(sample.column("features").to_pylist()), np.float16).reshape(-1, SLOTS)
    target = np.array([posterior[p] for p in sample.column("pattern").to_pylist()])
    weights, bias = fit_linear(x.astype(np.float32) / 64, target)
    shared = broadcast_value(spark, (weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), BLANKS)
                sums = np.concatenate([[0], np.cumsum(weights[_triples(words)])])
                length = np.diff(words.offsets)
                value = np.diff(sums[words.offsets]) / np.maximum(length, 1) + bias
                value = np.where(words.counts() > 0, 1 / (1 + np.exp(-np.clip(value, -30, 30))), 0.0)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(value)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").withColumn(
        "keep", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
