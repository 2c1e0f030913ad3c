"""Merkle manifest of a dataset: which rows belong to the version that was signed off.

Every row becomes a leaf digest.  The leaves of each tree (one per language,
source or any other column) are hashed in pairs, level by level, up to one
digest a tree, and these likewise up to one root.  Whoever holds the root can
later check any row with a handful of sibling digests.

The built levels are stored as node rows, each linked to a node above it.
One link passes up to ``LINK_LEVELS`` levels and holds the siblings met on the
way, so that a billion rows take four links instead of thirty.  A recursive
query climbs from every node to the root along these links.  The many leaves
below a node share its path, so they are joined to it once and don't climb
themselves: what is shuffled stays in proportion to the rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch

LINK_LEVELS = 8
ROOT = "root"


class Manifest(NamedTuple):
    """What ``build_manifest`` stored.

    leaves: ``row`` (the source row), ``tree``, ``digest``, ``parent`` and ``siblings``.
    nodes: ``node``, ``parent`` and ``siblings`` of the nodes above the leaves.
    subroots: the digest of each tree.  root: the digest over all trees.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of a row; each value is prefixed by its length, so no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _placed(level: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds each row's ``place`` in its tree by ``key``, from 0, and the tree's ``size``, by a distributed sort."""
    placed = scratch.store(
        level.orderBy(*(F.col(c).asc_nulls_first() for c in ("tree", "key", "digest")))
        .select("row", "tree", "digest", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().alias("at")))
    whole = Window.partitionBy("run_tree")
    before = whole.orderBy("run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(F.col("part").alias("run_part"), F.col("tree").alias("run_tree"))
            .agg(F.count("*").alias("n"), F.min("at").alias("first"))
            .select("run_part", "run_tree", F.sum("n").over(whole).alias("size"),
                    (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(runs, (F.col("part") == F.col("run_part")) & F.col("tree").eqNullSafe(F.col("run_tree")))
            .select("row", "tree", "digest", (F.col("at") + F.col("shift")).alias("place"), "size"))


def _linked(level: DataFrame, height: int, top: Column) -> DataFrame:
    """Hash runs of neighbouring nodes up to one node each and link every node to it.

    ``level`` holds row, tree, digest, place and size; ``top`` names a tree's
    last node.  Adds ``parent`` and ``siblings``, the digests beside the path
    to the parent from below, null where a node is hashed alone, and replaces
    place and size by the parent's.
    """
    size = F.shiftright(F.col("size") - 1, LINK_LEVELS) + 1
    runs = (level.groupBy("tree", "size", F.shiftright("place", LINK_LEVELS).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
            .withColumn("steps", F.expr(
                f"slice(sequence(0, {LINK_LEVELS - 1}), 1, if(size = 1, 0, length(bin(size - 1))))"))
            .withColumn("levels", F.expr("""
        aggregate(steps, array(members.digest), (built, step) -> concat(built, array(
            transform(sequence(0, (size(element_at(built, -1)) - 1) div 2), i -> sha2(concat(
                element_at(built, -1)[2 * i], coalesce(get(element_at(built, -1), 2 * i + 1), '')), 256)))))""")))
    return (runs.withColumn("member", F.explode(F.expr("""
        transform(members, (m, at) -> struct(m.row, m.digest, transform(steps, step -> struct(
            shiftright(at, step) % 2 = 1 AS left,
            unhex(get(levels[step], shiftright(at, step) ^ 1)) AS digest)) AS siblings))""")))
        .select("tree", "member.*", "place", size.alias("size"), F.element_at("levels", -1)[0].alias("parent_digest"),
                F.when(size == 1, top).otherwise(F.concat_ws("/", F.lit(height), "place", "tree")).alias("parent")))


def _grown(level: DataFrame, top: Column, scratch: Scratch) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Links of ``level``, links of each level above it, and (tree, node, digest) of every tree's last node."""
    first, above, tops, height = None, [], None, 0
    while first is None or not level.isEmpty():
        height += LINK_LEVELS
        linked = scratch.store(_linked(level, height, top))
        raised = linked.select(F.struct(F.col("parent").alias("node")).alias("row"), "tree",
                               F.col("parent_digest").alias("digest"), "place", "size").distinct()
        done = raised.where("size = 1").select("tree", "row.node", "digest")
        if first is None:
            first, tops = linked, done
        else:
            above.append(linked.select("row.node", "parent", "siblings"))
            tops = tops.unionByName(done)
        level = raised.where("size > 1")
    return first, above, tops


def build_manifest(rows: DataFrame, tree: str, order: str, digest: str = "leaf") -> Manifest:
    """Build the trees over ``rows`` and store their nodes.

    ``digest`` names the column with each row's leaf digest.  Leaves of a tree
    ascend by ``order``, then by digest, nulls first, so repeated rows and
    repeated or missing ids give one defined root.  A null ``tree`` is a tree
    of its own, and trees ascend by name in byte order.  An empty table has no root.
    Other columns of ``rows`` may have any name; they are stored with the leaves.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    placed = _placed(rows.select(F.struct("*").alias("row"), F.col(tree).alias("tree"), F.col(order).alias("key"),
                                 F.col(digest).alias("digest")), scratch)
    alone = placed.where("place = 0").count() <= 1
    leaves, above, tops = _grown(placed, F.lit(ROOT) if alone else F.concat_ws("/", F.lit("tree"), "tree"), scratch)
    subroots = roots = scratch.store(tops)
    if not alone:
        upper = _placed(subroots.select(F.struct("node").alias("row"), F.lit("above").alias("tree"),
                                        F.col("tree").alias("key"), "digest"), scratch)
        lowest, higher, roots = _grown(upper, F.lit(ROOT), scratch)
        above += [lowest.select("row.node", "parent", "siblings"), *higher]
    nodes = rows.sparkSession.createDataFrame(
        [], "node string, parent string, siblings array<struct<left: boolean, digest: binary>>")
    for links in above:
        nodes = nodes.unionByName(links)
    root = roots.first()
    return Manifest(leaves.select("row", "tree", "digest", "parent", "siblings"), nodes,
                    subroots.select("tree", F.col("digest").alias("subroot")), root and root.digest)


def _paths(manifest: Manifest) -> DataFrame:
    """(start, above): all siblings between a node and the root, from below."""
    return manifest.nodes.sparkSession.sql(f"""
        WITH RECURSIVE climbing(start, node, above) AS (
            SELECT node, parent, siblings FROM {{links}}
            UNION ALL
            SELECT start, link.parent, concat(above, link.siblings)
            FROM climbing JOIN {{links}} AS link ON climbing.node = link.node)
        SELECT start, above FROM climbing WHERE node = '{ROOT}' LIMIT ALL""", links=manifest.nodes)


def climb(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Fold every leaf's digest with its siblings up to the root.

    ``leaves`` are rows of ``manifest.leaves`` whose ``digest`` is the one to
    test.  Returns ``row``, ``tree``, ``folded``, which equals the manifest's
    root only for an unchanged row, and ``proof``, the bytes of all siblings
    from the leaf to the root.
    """
    # Leaves right below the root have no path above their own siblings.
    siblings = F.expr("concat(siblings, coalesce(above, array()))")
    return (leaves.join(_paths(manifest), F.col("parent") == F.col("start"), "left")
            .select("row", "tree", "digest", siblings.alias("siblings"))
            .select("row", "tree", F.expr("""
        aggregate(siblings, digest, (below, beside) -> sha2(CASE
            WHEN beside.left THEN concat(lower(hex(beside.digest)), below)
            ELSE concat(below, coalesce(lower(hex(beside.digest)), '')) END, 256))""").alias("folded"), F.expr("""
        aggregate(siblings, X'', (gone, beside) -> concat(gone, coalesce(beside.digest, X'')))""").alias("proof")))
