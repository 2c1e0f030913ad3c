"""Near-duplicate search over embeddings with an inverted product-quantisation index.

Every vector is stored in the list of its nearest coarse centroid, as codes of
its residual in several subspaces.  Members near the centroid form the list's
core, the others its rest.  As a query a vector visits the lists of its nearest
centroids, and every core that is near enough to hold a linked vector, so
clusters and large groups of copies lose nothing.  A pair is found if either
vector visits the other's list; then it counts for both.

Table look-ups give approximate cosines; adding the stored vector's known
coding error makes them upper bounds, so the exact double-precision cosine is
taken of every visited pair that can reach the threshold.

Lists are cut into blocks of bounded size.  A block returns one row per
vector: how many links it has there and one link towards the smallest id of
its linked group, so large groups of copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import Scratch, broadcast_value


#: Members up to this far from their centroid form a list's core.  Vectors without clusters lie further off.
CORE = 0.6
#: Lists whose vectors are compared in one call.
SHELF = 16
#: Distances between vectors and centroids that are held at once, 32 MB in double precision.
DISTANCES = 1 << 22


class Index(NamedTuple):
    """Coarse centroids (lists, dimensions) and codewords (subspaces, words, their dimensions)."""

    centroids: np.ndarray
    codewords: np.ndarray

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """(subspaces, rows, dimensions of a subspace), the last one filled up with zeros."""
        parts, _, width = self.codewords.shape
        wide = np.zeros((len(vectors), parts * width))
        wide[:, :vectors.shape[1]] = vectors
        return wide.reshape(len(vectors), parts, width).transpose(1, 0, 2)

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (rows, subspaces) of the residuals, and how far each coded vector is off."""
        residuals = self.split(vectors - self.centroids[lists])
        codes = np.stack([_nearest(r, w) for r, w in zip(residuals, self.codewords, strict=True)], axis=1)
        coded = np.stack([w[c] for w, c in zip(self.codewords, codes.T, strict=True)])
        return codes.astype(np.uint8), np.sqrt(((residuals - coded) ** 2).sum(axis=(0, 2)))


def _rows_at_once(centres: np.ndarray) -> int:
    return min(2048, max(1, DISTANCES // len(centres)))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half, step = (centres ** 2).sum(axis=1) / 2, _rows_at_once(centres)
    found = np.zeros(len(points), np.int64)
    for at in range(0, len(points), step):
        found[at:at + step] = np.argmax(points[at:at + step] @ centres.T - half, axis=1)
    return found


def _k_means(points: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        order = np.argsort(own, kind="stable")
        found, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(points[order], starts, axis=0)
        centres[found] = sums / np.diff([*starts, len(points)])[:, None]
    return centres


def _separate(points: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors of which no two are as near as ``cosine``, and which are that near to all others."""
    kept = points[:0]
    for at in range(0, len(points), 512):
        part = points[at:at + 512]
        part = part[(part @ kept.T).max(axis=1, initial=-1) < cosine]
        near, fresh = part @ part.T >= cosine, np.zeros(len(part), bool)
        for i in range(len(part)):
            fresh[i] = not (near[i] & fresh).any()
        kept = np.concatenate([kept, part[fresh]])
    return kept


def _unit(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compared, and their vectors scaled to length one, in double precision."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.flatnonzero((lengths == dimensions) & ~vectors.is_null().to_numpy(zero_copy_only=False))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(len(rows), dimensions)
    good = np.isfinite(values).all(axis=1)
    largest = np.where(good, np.abs(np.where(np.isfinite(values), values, 0)).max(axis=1, initial=0), 0)
    good &= largest > 0
    values = values[good] / largest[good, None]
    return rows[good], values / np.linalg.norm(values, axis=1)[:, None]


def fit_index(vectors: DataFrame, dimensions: int, rows: int, list_rows: int = 64, sample_rows: int = 30_000,
              most_lists: int = 1 << 13, subspaces: int = 16, codewords: int = 64, seed: int = 3) -> Index | None:
    """Fit centroids and codewords on about ``sample_rows`` vectors, chosen by a hash of their ids."""
    share = min(1.0, sample_rows / max(rows, 1))
    sample = (vectors.where(F.size("embedding") == dimensions)
              .where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
              .select("vec_id", "embedding").toArrow().combine_chunks().sort_by("vec_id"))
    column = sample.column("embedding").combine_chunks() if sample.num_rows else None
    points = _unit(column, dimensions)[1] if column is not None else np.zeros((0, dimensions))
    if not len(points):
        return None
    rng = np.random.default_rng(seed)
    # Large groups of copies would otherwise take most of the centroids.
    apart = _separate(points, 0.9)
    lists = int(min(most_lists, max(1, rows // list_rows), max(1, len(apart) // 4)))
    centroids = _k_means(apart, lists, 8, rng)
    width = -(-dimensions // subspaces)
    index = Index(centroids, np.zeros((-(-dimensions // width), 1, width)))
    residuals = index.split(points - centroids[_nearest(points, centroids)])
    words = [_k_means(r, codewords, 8, rng) for r in residuals]
    return Index(centroids, np.stack(words))


def _raw(vectors: pd.Series, number: str) -> np.ndarray:
    """Stored vectors scaled to length one, in double precision."""
    values = np.frombuffer(b"".join(vectors), number).reshape(len(vectors), -1).astype(float)
    values /= np.abs(values).max(axis=1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


def _compare(index: Index, threshold: float, number: str, stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Per vector of one block of lists: its number of links, and the smallest id of its linked group."""
    found = [pd.DataFrame({"vec_id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64),
                           "root": np.zeros(0, np.int64)})]
    asked = dict(list(queries.groupby("list"))) if len(stored) else {}
    for name, members in stored.groupby("list"):
        if name in asked:
            found.append(_compare_list(index, threshold, number, members, asked[name]))
    return pd.concat(found)


def _compare_list(index: Index, threshold: float, number: str, stored: pd.DataFrame,
                  queries: pd.DataFrame) -> pd.DataFrame | None:
    x, q = _raw(stored["vector"], number), _raw(queries["vector"], number)
    codes = np.frombuffer(b"".join(stored["codes"]), np.uint8).reshape(len(stored), -1)
    x_ids, q_ids = stored["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    linked = np.zeros((len(q), len(x)), bool)
    for at in range(0, len(q), 256):
        some = q[at:at + 256]
        centroid = index.centroids[stored["list"].iloc[0] >> 1]
        bounds = (some @ centroid)[:, None] + stored["error"].to_numpy()[None, :] + 1e-9
        for part, words, code in zip(index.split(some), index.codewords, codes.T, strict=True):
            bounds += (part @ words.T)[:, code]
        linked[at:at + 256] = bounds >= threshold
    linked &= q_ids[:, None] != x_ids[None, :]
    rows, columns = np.nonzero(linked)
    for at in range(0, len(rows), 1 << 15):
        r, c = rows[at:at + (1 << 15)], columns[at:at + (1 << 15)]
        linked[r, c] = np.einsum("ij,ij->i", q[r], x[c]) >= threshold
    if not linked.any():
        return None
    some_q, some_x = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    q_links = linked.sum(axis=1)
    linked = linked[np.ix_(some_q, some_x)]
    # A stored vector that visits the query's list counts the link there; otherwise it is counted here.
    visits = [np.frombuffer(stored["visits"].iloc[i], np.int32) for i in some_x]
    lists, owners = np.concatenate(visits), np.repeat(np.arange(len(some_x)), [len(v) for v in visits])
    homes = queries["home"].to_numpy()[some_q]
    x_links = np.zeros(len(x), np.int64)
    for home in np.unique(homes):
        away = np.ones(len(some_x), bool)
        away[owners[lists == home]] = False
        x_links[some_x[away]] += linked[homes == home][:, away].sum(axis=0)
    most = np.iinfo(np.int64).max
    q_root, x_root = q_ids.copy(), x_ids.copy()
    while True:
        q_new = np.minimum(q_root[some_q], np.where(linked, x_root[some_x][None, :], most).min(axis=1))
        x_new = np.minimum(x_root[some_x], np.where(linked, q_new[:, None], most).min(axis=0))
        same = (q_new == q_root[some_q]).all() and (x_new == x_root[some_x]).all()
        q_root[some_q], x_root[some_x] = q_new, x_new
        if same:
            break
    out = pd.DataFrame({"vec_id": np.concatenate([q_ids, x_ids]), "links": np.concatenate([q_links, x_links]),
                        "root": np.concatenate([q_root, x_root])})
    return out[(out["links"] > 0) | (out["root"] != out["vec_id"])]


def _links(vectors: DataFrame, dimensions: int, rows: int, threshold: float, visits: int | None, scratch: Scratch,
           block_rows: int, fit: dict) -> DataFrame | None:
    """(vec_id, links, root) of the vectors with this many dimensions, several rows a vector."""
    spark: SparkSession = vectors.sparkSession
    index = fit_index(vectors, dimensions, rows, **fit)
    if index is None:
        return None
    number = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    shared = broadcast_value(spark, index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                batch = batch.filter(batch.column("vec_id").is_valid())
                rows, unit = _unit(pa.concat_arrays([batch.column("embedding")]), dimensions)
                if not len(rows):
                    continue
                home = _nearest(unit, index.centroids)
                codes, errors = index.encode(unit, home)
                distance = np.linalg.norm(unit - index.centroids[home], axis=1)
                kept = batch.take(pa.array(rows))
                raw = kept.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(number)
                yield pa.RecordBatch.from_arrays(
                    [kept.column("vec_id"), pa.array((2 * home + (distance > CORE)).astype(np.int32)),
                     pa.array(distance), pa.array([v.tobytes() for v in raw.reshape(len(rows), -1)], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    names=["vec_id", "home", "distance", "vector", "codes", "error"])

    indexed = scratch.store(vectors.mapInArrow(
        assign, "vec_id long, home int, distance double, vector binary, codes binary, error double"))
    # Unit vectors of that cosine are this far apart; a little more covers rounding.
    apart = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    reaches = np.full((2, len(index.centroids)), -np.inf)
    for home, radius in indexed.groupBy("home").agg(F.max("distance")).collect():
        if visits is None or home % 2 == 0:
            reaches[home % 2, home // 2] = radius + apart
    reach = broadcast_value(spark, reaches)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value.centroids
        squares = (centroids ** 2).sum(axis=1)
        nearest, step = min(visits or 1, len(centroids)), _rows_at_once(centroids)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                unit = _raw(batch.column("vector").to_pandas(), number)
                far = np.sqrt(np.maximum(1 + squares - 2 * unit @ centroids.T, 0))
                limit = np.partition(far, nearest - 1, axis=1)[:, nearest - 1:nearest]
                going = np.stack([(far <= limit) | (far <= reach.value[part]) for part in (0, 1)], axis=2)
                home = batch.column("home").to_numpy()
                going = going.reshape(len(home), -1)
                going[np.arange(len(home)), home] = True
                lists = [np.flatnonzero(row).astype(np.int32).tobytes() for row in going]
                yield batch.append_column("visits", pa.array(lists, pa.binary()))

    indexed = scratch.store(indexed.drop("distance").mapInArrow(
        visit, "vec_id long, home int, vector binary, codes binary, error double, visits binary"))

    @F.pandas_udf("array<int>")
    def numbers(packed: pd.Series) -> pd.Series:
        return packed.map(lambda lists: np.frombuffer(lists, np.int32))

    # One row per list that isn't empty, so at most twice ``most_lists`` rows.
    sizes = indexed.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("rows"))
    queries = indexed.select("vec_id", "home", "vector", F.explode(numbers("visits")).alias("list"))
    asked = (indexed.select(F.explode(numbers("visits")).alias("list")).groupBy("list")
             .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("queries")))
    blocks = F.broadcast(scratch.store(sizes.join(asked, "list")))

    def spread(column: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(column)).cast("int")

    def every(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    shelf = F.expr(f"list div {SHELF}").alias("shelf")
    stored = (indexed.withColumn("list", F.col("home")).join(blocks, "list")
              .select(shelf, "list", spread("rows").alias("block"), every("queries").alias("part"),
                      "vec_id", "vector", "codes", "error", "visits"))
    queries = queries.join(blocks, "list").select(
        shelf, "list", every("rows").alias("block"), spread("queries").alias("part"), "vec_id", "home", "vector")
    queries = queries.toDF(*queries.columns)  # own column identities, as a cogroup of one table with itself needs
    key = ["shelf", "block", "part"]
    return scratch.store(
        stored.groupBy(*key).cogroup(queries.groupBy(*key))
        .applyInPandas(lambda left, right: _compare(shared.value, threshold, number, left, right),
                       "vec_id long, links long, root long"))


def link_vectors(vectors: DataFrame, threshold: float = 0.9, visits: int | None = 16, block_rows: int = 4096,
                 **fit) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and group them by links.

    ``vectors`` needs vec_id and embedding (an array of numbers); other
    columns are ignored.  Returns one row per input row: vec_id, n_links,
    component_id (the smallest vec_id reachable over links, itself included)
    and kept (true for that smallest one).  Vectors that are null, zero, or hold
    null or non-finite components link with nothing, and vectors link only with
    others of their length.  Rows that repeat a vec_id don't link with each other.

    Every vector visits the lists of its ``visits`` nearest centroids and all
    cores in reach.  Links between scattered vectors can be missed, a few in a thousand at 16
    visits.  With None it visits every list in reach: no link is lost, but scattered
    vectors are then all compared with each other.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-dedup")
    number = vectors.schema["embedding"].dataType.elementType.typeName()
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(
        "array<float>" if number == "float" else "array<double>"))
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().collect()
    found = None
    for n, rows in sorted(lengths):
        links = _links(vectors, n, rows, threshold, visits, scratch, block_rows, fit) if rows > 1 else None
        found = links if found is None else found.unionByName(links) if links is not None else found
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linked groups among all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
