"""Near-duplicate vectors, found with a forest of random-projection trees.

A tree splits the vectors again and again at the median along a random
direction; those within a margin of the cut go to both sides (a spill tree, Liu et
al., 2004).  Close vectors nearly always share a leaf of some tree.  Vectors are
compared within leaves only, and every pair found is checked by its exact cosine.

The trees are fitted on a sample; all vectors pass through them.  Exact copies go
through as one vector.  Leaves report, for each vector, how many others it is
linked to and the smallest id it is connected with, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.cells import common, in_cells, map_cells, smallest_linked
from adsift.llm.vectors import matrix, unit_rows, usable_vectors
from adsift.operators.identity import component_roots
from adsift.session import stored

LEAF_ROWS = 4000
BLOCK_ROWS = 1500
SAMPLE_ROWS = 100_000
MARGIN = 0.02


class Forest:
    """Trees of random splits; leaves are numbered through from the first tree to the last."""

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: float):
        self._rng = np.random.default_rng(0)
        self._sample, self._leaf_rows, self.leaves = sample, max(leaf_rows, 16.0), 0
        self._roots = [self._grow(np.arange(len(sample))) for _ in range(trees)]
        del self._sample

    def _grow(self, rows: np.ndarray):
        """A leaf's number, or (direction, cut, low side, high side)."""
        for _ in range(5 if len(rows) > self._leaf_rows else 0):
            direction = self._rng.normal(size=self._sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = self._sample[rows] @ direction
            cut = float(np.median(along))
            low, high = rows[along < cut + MARGIN], rows[along > cut - MARGIN]
            # A cut through a dense group puts most of it on both sides; try another, and
            # leave the group whole if none is better.
            if len(low) + len(high) < 1.3 * len(rows):
                return direction, cut, self._grow(low), self._grow(high)
        self.leaves += 1
        return self.leaves - 1

    def leaves_of(self, units: np.ndarray) -> list[np.ndarray]:
        """The leaves that each vector falls into, in ascending order."""
        found, open_nodes = [], [(root, np.arange(len(units))) for root in self._roots]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                found.append((np.full(len(rows), node), rows))
                continue
            direction, cut, low, high = node
            along = units[rows] @ direction
            open_nodes += [(low, rows[along < cut + MARGIN]), (high, rows[along > cut - MARGIN])]
        leaves, rows = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaves, rows))
        return np.split(leaves[order], np.searchsorted(rows[order], np.arange(1, len(units))))


def _link(cell: dict, cosine: float) -> dict | None:
    """The links between the two blocks of a cell, summed up for each vector."""
    first, second = cell["first"][0], cell["second"][0]
    sides = [np.flatnonzero(cell["block"] == block) for block in (first, second)]
    if not len(sides[0]) or not len(sides[1]):
        return None
    units = unit_rows(np.stack(cell["vector"]).astype(np.float64))
    links = units[sides[0]] @ units[sides[1]].T >= cosine
    if first == second:
        np.fill_diagonal(links, False)
    near = links.any(axis=1), links.any(axis=0)
    if not near[0].any():
        return None
    links, sides = links[near[0]][:, near[1]], [side[n] for side, n in zip(sides, near)]
    # A pair counts in the first leaf that both vectors fall into.
    earlier = [[leaves[leaves < cell["leaf"][0]] for leaves in cell["leaves"][side]] for side in sides]
    counted = (links & (common(*earlier) == 0)).astype(np.float64)
    ids, copies = ([cell[name][side] for side in sides] for name in ("id", "copies"))
    numbers, roots = [counted @ copies[1], copies[0] @ counted], smallest_linked(links, *ids)
    use = slice(1) if first == second else slice(2)
    return {name: np.concatenate(values[use]).astype(np.int64)
            for name, values in (("id", ids), ("n", numbers), ("root", roots))}


def vector_groups(vectors: DataFrame, cosine: float = 0.93, trees: int = 6) -> DataFrame:
    """Links vectors of equal `label` whose cosine, in double precision, is `cosine` or more.

    Takes `vec_id` (unique), `embedding` and `label`; returns one row per row: `vec_id`,
    `n_links` (other vectors linked directly), `component_id` (the smallest id reachable by
    links, itself included) and `kept` (whether that is its own).  Rows with a null id or
    label, and vectors that are null, zero, not finite or of another length than most, link
    with nothing and are kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    usable = usable_vectors(rows) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = stored(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    sample = distinct.select("embedding").where(
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE_ROWS // max(total, 1)) \
        .limit(SAMPLE_ROWS).toPandas()["embedding"]
    points = unit_rows(matrix(sample)) if len(sample) else np.zeros((0, 1))
    forest = spark.sparkContext.broadcast(  # its size is bounded by that of the sample
        Forest(points, trees, LEAF_ROWS * len(points) / max(total, 1)))

    @F.pandas_udf("array<int>")
    def leaves_of(column: pd.Series) -> pd.Series:
        return pd.Series(forest.value.leaves_of(unit_rows(matrix(column))) if len(column) else [])

    placed = stored(distinct.select("id", "label", "copies", F.col("embedding").alias("vector"),
                                    leaves_of("embedding").alias("leaves"))
                    .withColumn("leaf", F.explode("leaves")), "vectors-in-leaves")
    found = stored(map_cells(in_cells(placed, ["leaf", "label"], "id", BLOCK_ROWS), ["leaf", "label"],
                             lambda cell: _link(cell, cosine), "id bigint, n bigint, root bigint"),
                   "vector-links")
    roots = component_roots(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("n").alias("n")).join(
        roots.withColumnRenamed("node", "id"), "id", "left")
    groups = stored(distinct.join(linked, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id")), "vector-groups")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return rows.where(usable).join(groups, ["label", "embedding"]) \
        .select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
