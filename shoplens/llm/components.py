"""Connected components of a link table, by alternating star contractions.

Each step links every node's neighbours to the smallest of them, so long
chains shrink by about half a step and a hub with very many links costs one
partially aggregated minimum.  Nothing is collected but one checksum a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch


def _star(links: DataFrame, large: bool) -> DataFrame:
    """``links`` holds (a, b) with a > b.  Large: over all neighbours; small: over smaller ones."""
    sides = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        sides = sides.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    met = sides.join(least, "u")
    if large:
        return met.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    return (met.select(F.col("v").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .where("a > b").distinct())


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node with links; the component is its smallest node.

    ``links`` has long columns a and b in either order; loops, repeats and
    null ends are ignored.  Nodes without links are absent, an empty table
    gives an empty result.
    """
    now = scratch.store(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        after = scratch.store(_star(_star(now, True), False))
        scratch.drop(now)
        now = after
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
