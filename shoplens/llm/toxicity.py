"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as evidence from the word itself and from its first
characters: how much more often toxic training texts hold them.  The network
reads overlapping windows of words in both directions, attention pools each
window, and a text scores as high as its worst window.  It is trained in numpy
on a bounded sample of labelled texts and then applied to every whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import broadcast_value
from shoplens.llm.words import PUNCTUATION, Words, distinct, pieces, split_words

WINDOW, STEP = 32, 24
PREFIXES = (3, 4, 5, 6, 7, 8)
SLOTS = 1 << 21


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _slots(words: Words) -> np.ndarray:
    """Table slots of each word and of its prefixes (words, inputs); slot 0 means none."""
    slots = np.empty((len(words.hashes), 1 + len(PREFIXES)), np.int32)
    for i, n in enumerate((0, *PREFIXES)):
        keys = words.prefixes(n) if n else words.hashes
        slots[:, i] = np.where(keys == 0, 0, (keys + np.uint64(i * 0x9E3779B9)) >> np.uint64(43))
    return slots


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of so many words: word numbers (time, windows), which are real, and each one's text."""
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    rows = np.repeat(np.arange(len(counts)), each)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(each) - each, each)
    starts = (np.cumsum(counts) - counts)[rows] + place * STEP
    at = starts[None, :] + np.arange(WINDOW)[:, None]
    real = at < np.cumsum(counts)[rows][None, :]
    return np.where(real, at, 0), real, rows


class Network:
    """Two gated recurrent layers (forwards and backwards), attention pooling and a logistic output."""

    def __init__(self, inputs: int, hidden: int, seed: int = 5):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"v": start(2 * hidden), "o": start(2 * hidden), "c": np.zeros(1, np.float32)}
        for side in "fb":
            self.weights |= {f"W{side}": start(inputs, 3 * hidden), f"U{side}": start(hidden, 3 * hidden),
                             f"b{side}": np.zeros(3 * hidden, np.float32)}

    def _read(self, x: np.ndarray, side: str, steps: list | None) -> np.ndarray:
        w, u, b = (self.weights[k + side] for k in "WUb")
        size = len(u)
        state = np.zeros((x.shape[1], size), np.float32)
        states = np.empty((*x.shape[:2], size), np.float32)
        gates = x @ w + b
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            own = state @ u
            zr = _sigmoid(gates[t, :, :2 * size] + own[:, :2 * size])
            z, r = zr[:, :size], zr[:, size:]
            new = np.tanh(gates[t, :, 2 * size:] + r * own[:, 2 * size:])
            if steps is not None:
                steps.append((t, state, z, r, new, own[:, 2 * size:]))
            state = new + z * (state - new)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, real: np.ndarray, kept: dict | None = None) -> np.ndarray:
        steps = {"f": [], "b": []} if kept is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, side, steps[side]) for side in "fb"], axis=2)
        scores = np.where(real, states @ self.weights["v"], -np.inf)
        weight = np.exp(scores - scores.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if kept is not None:
            kept.update(steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.weights["o"] + self.weights["c"][0]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(x, real, kept)) - labels) / len(labels)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        out = {"o": error @ kept["pooled"], "c": error.sum(keepdims=True)}
        pool = error[:, None] * self.weights["o"]
        by_weight = np.einsum("nh,tnh->tn", pool, states)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["v"] = np.einsum("tn,tnh->h", by_score, states)
        by_state = weight[:, :, None] * pool + by_score[:, :, None] * self.weights["v"]
        size = states.shape[2] // 2
        for side, part in (("f", by_state[:, :, :size]), ("b", by_state[:, :, size:])):
            u = self.weights["U" + side]
            gates = np.zeros((*x.shape[:2], 3 * size), np.float32)
            by_u, after = np.zeros_like(u), np.zeros_like(part[0])
            for t, before, z, r, new, own in reversed(kept["steps"][side]):
                now = after + part[t]
                by_new = now * (1 - z) * (1 - new ** 2)
                by_z = now * (before - new) * z * (1 - z)
                by_r = by_new * own * r * (1 - r)
                gates[t] = np.concatenate([by_z, by_r, by_new], axis=1)
                inner = np.concatenate([by_z, by_r, by_new * r], axis=1)
                by_u += before.T @ inner
                after = now * z + inner @ u.T
            out |= {"U" + side: by_u, "W" + side: np.einsum("tni,tnh->ih", x, gates), "b" + side: gates.sum(axis=(0, 1))}
        return out


class ToxicityModel:
    """Evidence table and network, with the share of toxic texts among the labelled ones."""

    def __init__(self, evidence: np.ndarray, network: Network, shift: float):
        self.evidence, self.network, self.shift = evidence, network, shift

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each whole text; texts without words score as the common text does."""
        words = split_words(texts, PUNCTUATION)
        at, real, rows = _windows(words.counts())
        best = np.full(len(texts), -np.inf)
        if len(rows):
            inputs = self.evidence[_slots(words)]
            for i in range(0, len(rows), 4096):
                cut = slice(i, i + 4096)
                x = inputs[at[:, cut]] * real[:, cut, None]
                np.maximum.at(best, rows[cut], self.network.logits(x, real[:, cut]))
        return _sigmoid(np.where(np.isfinite(best), best, 0.0) + self.shift)


def train(texts: list[str] | pa.Array, labels: np.ndarray, toxic_share: float, hidden: int = 8, steps: int = 240,
          batch: int = 512, seed: int = 5) -> ToxicityModel:
    """Fit the evidence table and the network on labelled texts."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    parts = [piece.column("text") for piece in pieces(pa.RecordBatch.from_arrays([texts], names=["text"]))]
    counts = np.concatenate([np.zeros(0, np.int64), *(split_words(part, PUNCTUATION).counts() for part in parts)])
    counts = counts.astype(np.int64)
    slots, done, row = np.empty((int(counts.sum()), 1 + len(PREFIXES)), np.int32), 0, 0
    toxic, clean = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    for part in parts:
        new = _slots(split_words(part, PUNCTUATION))
        slots[done:done + len(new)] = new
        done += len(new)
        word_rows = np.repeat(np.arange(row, row + len(part)), counts[row:row + len(part)])
        row += len(part)
        for column in new.T:
            pairs = distinct(word_rows * SLOTS + column)
            for count, label in ((toxic, 1), (clean, 0)):
                count += np.bincount(pairs[labels[pairs // SLOTS] == label] % SLOTS, minlength=SLOTS)
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()

    def evidence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ratio = np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_clean + 1))
        return (ratio * (a + b) / (a + b + 3)).astype(np.float32)

    table = evidence(toxic, clean)
    table[0] = 0
    # A training text must not see the evidence that it gave itself.
    own = np.repeat(labels.astype(np.float32), counts)
    inputs = slots.view(np.float32)  # takes the place of the slots, column by column
    for i in range(slots.shape[1]):
        column = slots[:, i].copy()
        inputs[:, i] = evidence(np.maximum(toxic[column] - own, 0), np.maximum(clean[column] - (1 - own), 0))
        inputs[column == 0, i] = 0
    at, real, rows = _windows(counts)
    rng = np.random.default_rng(seed)
    network = Network(inputs.shape[1], hidden, seed)
    value = (inputs.max(axis=1)[at] * real).max(axis=0) if len(rows) else np.zeros(0)
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    for step in range(steps if len(rows) else 0):
        if step % 60 == 0:
            if step:
                value = np.concatenate([network.logits(inputs[at[:, i:i + 4096]] * real[:, i:i + 4096, None],
                                                       real[:, i:i + 4096]) for i in range(0, len(rows), 4096)])
            order = np.lexsort((-value, rows))
            worst = order[np.r_[True, np.diff(rows[order]) > 0]]
        chosen = rng.choice(worst, min(batch, len(worst)), replace=False)
        x = inputs[at[:, chosen]] * real[:, chosen, None]
        for key, slope in network.gradients(x, real[:, chosen], labels[rows[chosen]]).items():
            mean[key] += 0.1 * (slope - mean[key])
            square[key] += 0.01 * (slope ** 2 - square[key])
            late = step + 1
            network.weights[key] -= (0.02 * (mean[key] / (1 - 0.9 ** late))
                                     / (np.sqrt(square[key] / (1 - 0.99 ** late)) + 1e-7)).astype(np.float32)
    share = np.clip(toxic_share, 1e-4, 1 - 1e-4)
    return ToxicityModel(table, network, float(np.log(share / (1 - share)) - np.log((n_toxic + 0.5) / (n_clean + 0.5))))


def held_out(column: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> ToxicityModel:
    """Train on at most about ``sample_rows`` labelled texts outside the held-out fifth, half of them toxic if possible.

    One task trains, so the driver holds the fitted model only and never the texts or their words.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(1.0, sample_rows / 2 / n) for k, n in totals.items()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    toxic_share = totals.get(1, 0) / max(1, sum(totals.values()))
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int64()})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema).sort_by("doc_id")
        model = train(pa.concat_arrays([pa.array([], pa.string()), *rows.column("text").chunks]),
                      rows.column("toxic").to_numpy(), toxic_share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # ``chosen`` has about sample_rows rows at any size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted.model) if fitted else train([], np.zeros(0, np.int64), toxic_share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).

    ``docs`` needs doc_id and text; other columns are ignored.  Null and
    empty texts get the score of a text without evidence.  One row comes
    back for every row, repeated rows and null ids included.
    """
    shared = broadcast_value(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(shared.value.scores(piece.column("text")), pa.float64())],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""
    shared = broadcast_value(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield piece.filter(pa.array(shared.value.scores(piece.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
