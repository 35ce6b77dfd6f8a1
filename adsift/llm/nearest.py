"""Approximate nearest neighbours with cross-polytope hashing.

Each hash table turns all vectors by a pseudo-random rotation (three rounds of
sign flips and a fast Hadamard transform) and files a vector under the signed
axis that it then lies closest to (Andoni et al., 2015).  A query looks into the
buckets of its `probes` closest axes in every table, and ranks what it finds there
by exact distance on the original vectors.  A query that finds too few rows there looks into
every bucket of one table, which holds each vector once.

The tables go by direction, so they suit vectors of similar length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.llm.vectors import matrix, unit_rows, usable_vectors
from adsift.session import stored

BUCKET_ROWS = 20_000


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in log2(width) steps."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows, half = rows.reshape(n, width), half * 2
    return rows / np.sqrt(width)


def closest_axes(units: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The `probes` signed axes closest to each unit vector after the rotation of `table`,
    closest first.  Axis 2k is the negative and 2k + 1 the positive direction of k."""
    width = 1 << max(1, units.shape[1] - 1).bit_length()
    turned = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = _hadamard(turned * flips)
    both = np.stack([-turned, turned], axis=2).reshape(len(units), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """`slot, id, vector`: every vector once for each bucket that it goes to."""
    @F.pandas_udf("array<int>")
    def slots(column: pd.Series) -> pd.Series:
        units = unit_rows(matrix(column)) if len(column) else np.zeros((0, 1))
        axes = [closest_axes(units, t, probes) + t * 4 * units.shape[1] for t in range(tables)]
        return pd.Series(list(np.concatenate(axes, axis=1).astype(np.int32)))

    return vectors.select(F.explode(slots("vector")).alias("slot"), "id", "vector")


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's `k` nearest rows by exact distance, ties to the smaller id."""
    out = []
    ids, points = rows["id"].to_numpy(), matrix(rows["vector"])
    lengths = (points ** 2).sum(axis=1)
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked = matrix(part["vector"])
        rough = lengths - 2 * asked @ points.T
        for query, point, near in zip(part["id"], asked, rough):
            near[ids == query] = np.inf
            last = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
            # Rounding may swap what lies this close; the exact distance decides.
            slack = 1e-9 * (1 + float(point @ point) + float(lengths.max()))
            found = np.flatnonzero((near <= last + slack) & (near < np.inf))
            exact = np.sqrt(((points[found] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[found], exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8,
            probes: int = 20) -> DataFrame:
    """For each row of `queries`, its `k` nearest rows of `vectors` by Euclidean distance.

    Both have `vec_id` (unique) and `embedding`.  Returns `query_id`, `rank` (from 1),
    `vec_id` and `score`, the distance in double precision; ties go to the smaller id, and a
    query never finds its own id.  Rows without an id take no part, nor do vectors that are
    null, zero, not finite, or of another length than most.
    """
    usable = usable_vectors(vectors)
    rows, asked = (df.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"))
        for df in (vectors, queries))
    filed = stored(_filed(rows, tables, 1), "filed-vectors")
    # A bucket that holds very many vectors is searched in parts, each by every query.
    parts = stored(filed.groupBy("slot").agg(
        F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts")), "bucket-parts")
    filed = filed.join(parts, "slot").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(probing: DataFrame, filed: DataFrame) -> DataFrame:
        probing = probing.join(
            parts.select(F.col("slot").alias("slot"), F.sequence(F.lit(0), F.col("parts") - 1).alias("all")),
            "slot").select("slot", "id", "vector", F.explode("all").alias("part"))
        found = probing.groupBy("slot", "part").cogroup(filed.groupBy("slot", "part")).applyInPandas(
            lambda q, r: _closest(q, r, k), "query_id bigint, vec_id bigint, score double")
        return found.distinct().withColumn("rank", F.row_number().over(order)) \
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    near = stored(search(_filed(asked, tables, probes), filed), "nearest-rows")
    full = near.where(F.col("rank") == k).select("query_id")
    short = stored(asked.join(full, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
    if short.isEmpty():
        return near
    in_first_table = F.col("slot") < 4 * F.size("vector")
    everywhere = short.crossJoin(parts.select("slot")).where(in_first_table)
    return near.join(full, "query_id", "left_semi").unionByName(search(everywhere, filed.where(in_first_table)))
