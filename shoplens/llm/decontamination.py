"""Find training passages that copy benchmark items, edited copies included.

Pairs of neighbouring words of the items are seeds.  A copy that still reaches
the threshold can't have lost more than a known number of its pairs, so an
item needs only that many seeds and one more, and takes the rarest in the
corpus.  One pass over the documents cuts out the passages around seed hits, as
wide as the item that was hit allows.  Every passage is aligned with each item
that shares a seed with it by the Smith-Waterman method, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch, broadcast_value
from shoplens.llm.words import PUNCTUATION, Words, grams, pieces, split_words

MATCH, MISMATCH, GAP = 2, -1, -1
#: Seeds that a passage must share with an item, if the item is long enough for a copy to keep as many.
HITS = 3
#: Slots of the table that tells seeds from other words; its size doesn't depend on the number of items.
SLOTS = 1 << 20


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, 1.0 when the whole item occurs unchanged."""
    if not len(item) or not len(passage):
        return 0.0
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap in the item costs the same for each word, so the best start is a running maximum.
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _pairs(words: Words, alone: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word pairs and their first words; with ``alone`` also of all single words."""
    hashes, first = grams(words, 2)
    if alone:
        single, at = grams(words, 1)
        hashes, first = np.concatenate([hashes, single]), np.concatenate([first, at])
    return hashes.astype(np.int64), first


def _seeds(items: DataFrame) -> DataFrame:
    """(item, seed, size): the different word pairs of every item, and its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), PUNCTUATION)
                sizes = words.counts()
                hashes, first = _pairs(words, True)
                rows = words.rows[first]
                # An item of one word has no pair and is its own seed.
                kept = (np.arange(len(first)) < len(grams(words, 2)[0])) | (sizes[rows] == 1)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("item").take(pa.array(rows[kept])), pa.array(hashes[kept]), pa.array(sizes[rows[kept]])],
                    names=["item", "seed", "size"])

    return items.select("item", "text").mapInArrow(run, "item long, seed long, size long").distinct()


class _Reach:
    """Per hash slot the size of the largest item with a seed there, 0 without one, and the fewest hits that any needs."""

    def __init__(self, seeds: DataFrame):
        hits = F.min("hits") if "hits" in seeds.columns else F.lit(1)
        known = (seeds.groupBy(F.col("seed").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
                 .agg(F.max("size").alias("size"), F.min("size").alias("least"), hits.alias("hits")).toArrow())
        self.sizes = np.zeros(SLOTS, np.int32)
        self.sizes[known.column("slot").to_numpy()] = known.column("size").to_numpy()
        self.hits = np.zeros(SLOTS, np.int8)
        self.hits[known.column("slot").to_numpy()] = known.column("hits").to_numpy()
        self.alone = 1 in known.column("least").to_pylist()

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.sizes[hashes & (SLOTS - 1)].astype(np.int64)


def _rarest(seeds: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Of every item, as many seeds as a copy can lose and one more, the rarest in the documents first."""
    known = broadcast_value(docs.sparkSession, _Reach(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, _ = _pairs(split_words(piece.column("text"), PUNCTUATION), known.value.alone)
                found, uses = np.unique(hashes[known.value.of(hashes) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses)], names=["seed", "uses"])

    uses = (docs.select("text").mapInArrow(run, "seed long, uses long").groupBy("seed").agg(F.sum("uses").alias("uses")))
    # A replaced word costs 3 of 2 * size points and breaks two pairs.
    lost = 2 * F.floor(2 * F.col("size") * (1 - threshold) / 3)
    item = Window.partitionBy("item")
    return (seeds.join(uses, "seed", "left")
            .withColumn("hits", F.greatest(F.lit(1), F.least(F.lit(HITS), F.count("*").over(item) - lost)).cast("int"))
            .withColumn("rank", F.row_number().over(item.orderBy(F.coalesce("uses", F.lit(0)), "seed")))
            .where((F.col("rank") <= lost + F.col("hits")) & F.col("uses").isNotNull())
            .select("item", "seed", "size", "hits"))


def _passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Runs of words around seed hits: doc_id, first word, text and the seeds in it.

    A copy reaching half of an item's points is at most twice as long as the item, so that much is taken on each side.
    """
    known = broadcast_value(docs.sparkSession, _Reach(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), PUNCTUATION)
                hashes, first = _pairs(words, known.value.alone)
                reach = known.value.of(hashes)
                hit = np.flatnonzero(reach)
                if not len(hit):
                    continue
                at, wide, row = first[hit], 2 * reach[hit], words.rows[first[hit]]
                bounds = np.searchsorted(words.rows, np.arange(len(words.offsets)))
                low, high = np.maximum(at - wide, bounds[row]), np.minimum(at + wide, bounds[row + 1])
                order = np.argsort(low, kind="stable")
                hit, low, high, row = hit[order], low[order], np.maximum.accumulate(high[order]), row[order]
                starts = np.flatnonzero(np.r_[True, low[1:] >= high[:-1]])
                # Chance hits stand alone; a copy has at least as many different seeds as its item needs.
                cuts = np.r_[starts, len(hit)]
                enough = [len(np.unique(hashes[hit[a:b]])) >= known.value.hits[hashes[hit[a:b]] & (SLOTS - 1)].min()
                          for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                kept = np.repeat(enough, np.diff(cuts))
                starts = (np.cumsum(kept) - kept)[starts[enough]]
                hit, low, high, row = hit[kept], low[kept], high[kept], row[kept]
                if not len(hit):
                    continue
                owner, ends = row[starts], np.r_[starts[1:], len(hit)] - 1
                texts = [words.data[words.starts[a]:words.ends[b - 1]].tobytes().decode()
                         for a, b in zip(low[starts], high[ends], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(owner)), pa.array(low[starts] - bounds[owner]), pa.array(texts),
                     pa.ListArray.from_arrays(np.r_[starts, len(hit)].astype(np.int32), pa.array(hashes[hit]))],
                    names=["doc_id", "first_word", "text", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, first_word long, text string, seeds array<long>")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items that they copy: doc_id, item_id, first_word, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are runs of letters and digits with A-Z in lower case.
    ``score`` is the best alignment of a passage with the item, from
    ``threshold`` (0.5 at least) to 1; ``first_word`` is where that passage starts.
    Whatever words are replaced or cut off, every copy that reaches the threshold is found; only
    one with new words in most of its gaps can be missed.  Null and
    empty texts match nothing.  Repeated rows give one pair.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark, "decontamination")
    items = scratch.store(items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    seeds = scratch.store(_rarest(scratch.store(_seeds(items)), docs, threshold))
    passages = scratch.store(_passages(docs, seeds))
    hits = passages.select("doc_id", "first_word", F.explode(F.array_distinct("seeds")).alias("seed"))
    pairs = (hits.distinct().join(seeds, "seed").groupBy("doc_id", "first_word", "item", "hits").count()
             .where("count >= hits").select("doc_id", "first_word", "item"))
    item_texts = items.select("item", "item_id", F.col("text").alias("item_text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sides = [split_words(part.column(c), PUNCTUATION) for c in ("item_text", "text")]
                cuts = [np.searchsorted(s.rows, np.arange(part.num_rows + 1)) for s in sides]
                scores = [alignment_score(*(s.hashes[c[i]:c[i + 1]] for s, c in zip(sides, cuts, strict=True)))
                          for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("item_id"), part.column("first_word"), pa.array(scores)],
                    names=["doc_id", "item_id", "first_word", "score"])

    same = (F.col("p.doc_id").eqNullSafe(F.col("q.doc_id")) & (F.col("p.first_word") == F.col("q.first_word")))
    aligned = (pairs.alias("q").join(passages.select("doc_id", "first_word", "text").distinct().alias("p"), same)
               .select("q.doc_id", "q.item", "q.first_word", "p.text").join(item_texts, "item")
               .select("doc_id", "item_id", "first_word", "text", "item_text")
               .mapInArrow(align, "doc_id long, item_id long, first_word long, score double"))
    return (aligned.where(F.col("score") >= threshold).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", -F.col("first_word"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.score").alias("score")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its alignment score."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
