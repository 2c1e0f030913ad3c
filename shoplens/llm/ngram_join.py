"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The global order of shingles puts common ones last and sorts the rest by
hash.  Every document contributes the short start of its ordered set; two
sets that are similar enough must meet there.  Shared starts are counted per
pair, and pairs that can still reach the threshold are compared in full:
the order is cut into fragments (hash ranges), each fragment's overlaps are
counted on their own, and the partial counts are summed per pair.

Exact copies form one class and are compared once.  Documents are first
compared with one hub per shared shingle; the second search looks only for
links between components that are still apart.  There, shingles with few
holders give pairs.  Holders of crowded shingles are packed into blocks of
similar sets instead, and two blocks are compared at once by a matrix product
per fragment.  So no large group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import IdFilter, Scratch, broadcast_value
from shoplens.llm.words import mix, pieces, shingle_sets, split_words

FLUSH_TOKENS = 1 << 21
#: Most holders of a shingle whose pairs are listed; with more, blocks are compared.
CROWD = 64
#: Sets and shingles that a block holds on average, and shingles that one group of pairs compares.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
#: Shingles of one fragment in a block comparison.
FRAGMENT_COLUMNS = 1 << 12


def _pack(values: np.ndarray) -> bytes:
    """Steps between ascending 32-bit values, low bytes first, so that the zero bytes compress away."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _class_of(one: np.ndarray) -> int:
    """Fingerprint of a set."""
    return int(mix(mix(one).sum(keepdims=True) + np.uint64(len(one))).astype(np.int64)[0])


def _common_shingles(docs: DataFrame, words: int, common_at: int, most: int) -> tuple[np.ndarray, int]:
    """The most frequent shingles with at least ``common_at`` documents, counted over all documents.

    Only the order of comparison depends on them, never the result, so the
    list may be cut to ``most`` entries.  Shingles are cut to a fragment
    number and a rest, about 64 values for each shingle that is there; the
    second result is the number of bits cut off.
    """
    size_bits = max(6, (docs.count() >> 11).bit_length())
    bits = min(16, size_bits)
    rest = min(32, 24 + size_bits - bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            tokens = np.sort(np.concatenate(held))
            bounds = np.searchsorted(tokens >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            short = ((tokens >> np.uint64(64 - bits - rest)) & np.uint64((1 << rest) - 1)).astype(np.uint32)
            full = np.flatnonzero(np.diff(bounds))
            return pa.RecordBatch.from_pydict({
                "fragment": pa.array(full, pa.int32()),
                "shingles": pa.array([_pack(short[bounds[f]:bounds[f + 1]]) for f in full], pa.binary())})

        for batch in batches:
            for piece in pieces(batch):
                for one in shingle_sets(split_words(piece.column("text")), words):
                    held.append(one)
                    size += len(one)
                if size > FLUSH_TOKENS:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def count(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        shingles, found = np.unique(np.concatenate([_unpack(b) for b in blobs["shingles"]]), return_counts=True)
        often = found >= common_at
        return pd.DataFrame({"shingle": (np.int64(key[0]) << rest) | shingles[often].astype(np.int64),
                             "docs": found[often]})

    rows = (docs.select("text").mapInArrow(cut, "fragment int, shingles binary")
            .groupBy("fragment").applyInPandas(count, "shingle long, docs long")
            .orderBy(F.desc("docs"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64)).astype(np.uint64), 64 - bits - rest


def _least_overlap(percent: int, total: np.ndarray | int):
    """Smallest overlap o with 100 o >= percent (total - o), for set sizes that sum to ``total``."""
    return -(-percent * total // (100 + percent))


def _starts(docs: DataFrame, words: int, percent: int, common, cut_off: int) -> DataFrame:
    """Per document: set size, class (fingerprint of the set) and the start of its ordered set.

    A task gives the start only for the first document of a class that it
    meets, so that many copies of one text do not crowd its shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, met = common.value, set()
        for batch in batches:
            for piece in pieces(batch):
                sizes, classes, starts = [], [], []
                named = piece.column("doc_id").is_valid().to_pylist()
                for known, one in zip(named, shingle_sets(split_words(piece.column("text")), words), strict=True):
                    n = len(one)
                    sizes.append(n)
                    classes.append(_class_of(one))
                    if not known or classes[-1] in met:
                        starts.append(np.zeros(0, np.int64))
                        continue
                    met.add(classes[-1])
                    if len(often) and n:
                        short = one >> np.uint64(cut_off)
                        at = np.minimum(np.searchsorted(often, short), len(often) - 1)
                        late = often[at] == short
                        one = np.concatenate([one[~late], one[late]])
                    starts.append(one[:n - -(-percent * n // 100) + 1].astype(np.int64) if n else one.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, starts)]).astype(np.int32),
                                              pa.array(np.concatenate(starts)))],
                    names=["doc_id", "n", "class", "start"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, class long, start array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, words: int, fragments: int) -> DataFrame:
    """Join ``wanted`` (doc_id, class and more) with the sets of these documents, cut into hash ranges."""
    ids = broadcast_value(docs.sparkSession, IdFilter(wanted, "doc_id"))
    edges = (np.arange(1, fragments) * (2 ** 64 / fragments)).astype(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = ids.value
        for batch in batches:
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(known & keep.has(batch.column("doc_id").fill_null(0).to_numpy())))
            for piece in pieces(batch):
                rows = [(doc_id, _class_of(one), part, values.tobytes())
                        for doc_id, one in zip(piece.column("doc_id").to_pylist(),
                                               shingle_sets(split_words(piece.column("text")), words), strict=True)
                        for part, values in enumerate(np.split(one, np.searchsorted(one, edges)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                    names=["doc_id", "class", "fragment", "shingles"])

    return (docs.select("doc_id", "text")
            .mapInArrow(cut, "doc_id long, class long, fragment int, shingles binary")
            .join(wanted, ["doc_id", "class"]))


def _links(pairs: DataFrame, chosen: DataFrame, docs: DataFrame, words: int, percent: int,
           fragments: int, scratch: Scratch) -> DataFrame:
    """Those pairs (a, b, n_a, n_b, place) of classes whose sets overlap enough, compared in full.

    Pairs of one place are compared together, so that sets travel few times;
    a place with many pairs is dealt over several groups.
    """
    pairs = scratch.store(pairs)
    groups = 1 + (pairs.agg(F.sum("n_a")).first()[0] or 0) // BLOCK_SHINGLES
    load = pairs.groupBy("place").agg(F.expr(f"1 + sum(n_a) div {BLOCK_SHINGLES}").alias("shares"))
    group = F.pmod(F.xxhash64("place", F.expr("pmod(xxhash64(a), shares)")), F.lit(groups))
    pairs_in = scratch.store(pairs.join(load, "place").select(group.alias("g"), "a", "b"))
    wanted = scratch.store(pairs_in.select("g", F.explode(F.array("a", "b")).alias("class")).distinct()
                           .join(chosen, "class"))

    def overlaps(sets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        values = {c: np.frombuffer(b, np.uint64) for c, b in zip(sets["class"], sets["shingles"], strict=True)}
        found = np.zeros(len(pairs), np.int64)
        a_before, marks = None, None
        order = np.argsort(pairs["a"].to_numpy(), kind="stable")
        left, right = pairs["a"].to_numpy(), pairs["b"].to_numpy()
        for i in order:
            if left[i] != a_before:
                a_before, marks = left[i], values[left[i]]
            other = values[right[i]]
            if len(marks) and len(other):
                found[i] = (marks[np.minimum(np.searchsorted(marks, other), len(marks) - 1)] == other).sum()
        return pd.DataFrame({"a": left, "b": right, "common": found})

    sets = _sets(docs, wanted, words, fragments).select("g", "fragment", "class", "shingles")
    cuts = pairs_in.select("g", "a", "b", F.explode(F.lit(list(range(fragments)))).alias("fragment"))
    partial = (sets.groupBy("g", "fragment").cogroup(cuts.groupBy("g", "fragment"))
               .applyInPandas(overlaps, "a long, b long, common long"))
    total = partial.groupBy("a", "b").agg(F.sum("common").alias("common")).join(pairs, ["a", "b"])
    return scratch.store(total.where(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b"))


def _crowd_links(crowd: DataFrame, chosen: DataFrame, docs: DataFrame, words: int, percent: int,
                 scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all similar sets among the holders of crowded shingles.

    ``crowd`` has shingle, holders, class and n.  Each class goes to a block of
    its most crowded shingle; two blocks that share a crowded shingle are
    compared whole.  Of the links found there, only enough to connect the same
    sets are returned, at most one for each set.
    """
    crowd = scratch.store(crowd)
    homes = crowd.groupBy("class", "n").agg(F.max(F.struct("holders", "shingle")).alias("home"))
    loads = homes.groupBy("home").agg(F.expr(
        f"1 + greatest(count(*) div {BLOCK_SETS}, sum(n) div {BLOCK_SHINGLES})").alias("shares"))
    blocks = scratch.store(homes.join(loads, "home").select(
        "class", F.xxhash64("home.shingle", F.expr("pmod(xxhash64(class), shares)")).alias("block")))
    held = scratch.store(crowd.join(blocks, "class").select("shingle", "block").distinct())
    meet = (held.withColumnRenamed("block", "p").join(held.withColumnRenamed("block", "q"), "shingle")
            .where("p <= q").select("p", "q").distinct())
    sides = meet.select("p", "q", F.explode(F.array_distinct(F.array("p", "q"))).alias("block"))
    wanted = scratch.store(sides.join(blocks, "block").join(chosen, "class"))

    def compare(sets: pd.DataFrame) -> pd.DataFrame:
        sets = sets.drop_duplicates("class")
        left, right = sets[sets["block"] == sets["p"]], sets[sets["block"] == sets["q"]]
        values = [[np.frombuffer(b, np.uint64) for b in side["shingles"]] for side in (left, right)]
        sizes = [np.array([len(v) for v in side], np.int64) for side in values]
        tokens = [np.concatenate([*side, np.zeros(0, np.uint64)]) for side in values]
        owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
        both = np.intersect1d(*tokens)
        common = np.zeros((len(left), len(right)), np.int64)
        for at in range(0, len(both), FRAGMENT_COLUMNS):
            part, marks = both[at:at + FRAGMENT_COLUMNS], []
            for n, token, owner in zip(sizes, tokens, owners, strict=True):
                column = np.minimum(np.searchsorted(part, token), len(part) - 1)
                inside = part[column] == token
                mark = np.zeros((len(n), len(part)), np.float32)
                mark[owner[inside], column[inside]] = 1
                marks.append(mark)
            common += (marks[0] @ marks[1].T).astype(np.int64)
        near = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        a, b = left["class"].to_numpy(np.int64), right["class"].to_numpy(np.int64)
        last = np.iinfo(np.int64).max
        low_a, low_b, before = a, b, None
        while before is None or (low_a != before).any():
            before = low_a
            low_b = np.minimum(low_b, np.where(near, low_a[:, None], last).min(0, initial=last))
            low_a = np.minimum(low_a, np.where(near, low_b, last).min(1, initial=last))
        found = pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([low_a, low_b])})
        return found[found["a"] != found["b"]].drop_duplicates()

    return scratch.store(_sets(docs, wanted, words, 1).select("p", "q", "block", "class", "shingles")
                         .groupBy("p", "q").applyInPandas(compare, "a long, b long"))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, common_at: int = 50,
                       most_common: int = 1 << 20, fragments: int = 4) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, n_shingles, class_id (equal for equal sets)
    and component_id, the smallest doc_id reachable over links, itself
    included.  Words are parted by ASCII white space, with A-Z in lower
    case.  A shorter text is one shingle; null and empty texts have none and
    link with nothing.  Repeated rows come back repeated; rows without a
    doc_id take part in links only through their copies.  Shingles and
    classes are compared by 64-bit hashes.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    common, cut_off = _common_shingles(docs, words, common_at, most_common)
    table = scratch.store(_starts(docs, words, percent, broadcast_value(spark, common), cut_off))
    # One document stands for each class.
    chosen = scratch.store(table.where("n > 0 AND doc_id IS NOT NULL").groupBy("class")
                           .agg(F.min("doc_id").alias("doc_id")))

    # Both uses read the same columns, so Spark shuffles the postings once.
    postings = table.select(F.explode("start").alias("shingle"), "class", "n").repartition("shingle")
    shared = (postings.groupBy("shingle")
              .agg(F.min(F.struct("class", "n")).alias("hub"), F.max("class").alias("last"))
              .where("hub.class != last").select("shingle", F.col("hub.class").alias("hub"), F.col("hub.n").alias("n_b")))
    met = scratch.store(postings.join(shared, "shingle").distinct())

    close = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    to_hub = (met.where("class != hub").withColumnRenamed("n", "n_a").where(close)
              .groupBy("class", "n_a", "hub", "n_b").agg(F.count("*").alias("seen")).where("10 * seen >= n_a")
              .select(F.col("class").alias("a"), F.col("hub").alias("b"), "n_a", "n_b", F.col("hub").alias("place")))
    first = _links(to_hub, chosen, docs, words, percent, fragments, scratch)
    joined = components(first, scratch)

    apart = met.drop("hub", "n_b").join(joined.withColumnRenamed("node", "class"), "class", "left").select(
        "shingle", "class", "n", F.coalesce("component", "class").alias("component"))
    mixed = (apart.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count("*").alias("holders"))
             .where("low != high").select("shingle", "holders"))
    apart = scratch.store(apart.join(mixed, "shingle"))
    crowded = _crowd_links(apart.where(f"holders > {CROWD}").drop("component"), chosen, docs, words, percent, scratch)
    few = apart.where(f"holders <= {CROWD}")
    left = few.select("shingle", F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("c_a"))
    right = few.select("shingle", F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("c_b"))
    # What two sets can share beyond the compared starts is bounded by the longer rest.
    # Pairs that share a crowded shingle too were compared with the blocks.
    rest = f"cast(ceil({percent} * greatest(n_a, n_b) / 100) AS long) - 1"
    across = (left.join(right, "shingle").where("a > b AND c_a != c_b").where(close)
              .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("seen"), F.min("shingle").alias("place"))
              .where(f"100 * (seen + {rest}) >= {percent} * (n_a + n_b - seen - ({rest}))")
              .select("a", "b", "n_a", "n_b", "place"))
    second = _links(across, chosen, docs, words, percent, fragments, scratch)

    found = components(first.unionByName(second).unionByName(crowded), scratch)
    named = (chosen.withColumnRenamed("doc_id", "least")
             .join(found.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(smallest, "component").select("class", "component_id")
    return table.join(labels, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("class").alias("class_id"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each linked group the one with the smallest doc_id stays.

    Rows without a doc_id come after all others, so they stay only if their group has none with
    one.  Of rows that share doc_id and text one stays.  All columns are kept.
    """
    # Copies without an id get one number from their text, above all real ids.
    hidden = F.lit(1 << 62) + F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 61) - 1))
    rows = docs.select(F.coalesce("doc_id", hidden).alias("row_id"), F.struct("*").alias("row"))
    groups = jaccard_components(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_id"))
    # Usually empty, so that only the few rows with a repeated id are compared by text.
    repeated = rows.groupBy("row_id").count().where("count > 1").select("row_id")
    single = rows.join(copies.unionByName(repeated), "row_id", "left_anti")
    first = (rows.join(repeated, "row_id", "left_semi").join(copies, "row_id", "left_anti")
             .groupBy("row_id", F.xxhash64("row.text")).agg(F.min("row").alias("row")))
    return single.select("row.*").unionByName(first.select("row.*"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return jaccard_components(docs).select("doc_id", "n_shingles", "component_id")
