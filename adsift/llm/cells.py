"""Comparing all rows of a group with each other, however large the group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.session import stored


def in_cells(rows: DataFrame, keys: list[str], id_column: str, block_rows: int) -> DataFrame:
    """Deals rows with equal `keys` to cells in which every two of them meet exactly once.

    A group is split by `id_column` into blocks of about `block_rows`; each two blocks, and
    each block with itself, form a cell (`first`, `second`).  `block` tells a row's own
    block.  Most groups are one cell; a huge one becomes many cells of bounded size, which
    is also how its work spreads over the cluster.  Rows alone in their group are left out.
    """
    # Stored, so that the join is between plain shuffles and a huge group can be split there.
    sizes = stored(rows.groupBy(*keys).count().where("count > 1"), "group-sizes")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    dealt = rows.join(sizes, keys).withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64(id_column), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("first", F.least("block", "other")) \
        .withColumn("second", F.greatest("block", "other")).drop("count", "blocks", "other")


CELL = ["first", "second"]


def map_cells(rows: DataFrame, keys: list[str], function: Callable[[dict], dict | None],
              schema: str) -> DataFrame:
    """Calls `function` with each cell's columns as arrays; it returns columns or None.

    Like a grouped map, but without its cost for each group: most cells hold two or three
    rows, and there are as many cells as there are groups of near copies.
    """
    keys = [*keys, *CELL]

    def run(frames):
        rest = None
        for frame in _with_last(frames):
            if frame is not None and rest is not None:
                frame = pd.concat([rest, frame], ignore_index=True)
            done = rest if frame is None else frame
            if done is None or not len(done):
                continue
            changed = np.zeros(len(done), bool)
            changed[0] = True
            for key in keys:
                column = done[key].to_numpy()
                changed[1:] |= column[1:] != column[:-1]
            edges = np.flatnonzero(changed).tolist()
            if frame is None:
                edges.append(len(done))
            columns = {name: done[name].to_numpy() for name in done}
            found = [out for start, end in zip(edges, edges[1:]) if (out := function(
                {name: column[start:end] for name, column in columns.items()})) is not None]
            if found:
                yield pd.DataFrame({name: np.concatenate([out[name] for out in found])
                                    for name in found[0]})
            rest = done.iloc[edges[-1]:]

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _with_last(frames):
    """The frames, then None to tell that there are no more."""
    yield from frames
    yield None


def common(left: list, right: list) -> np.ndarray:
    """How many numbers every two lists of distinct numbers, one of each side, share."""
    sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes)]
    values = [np.concatenate(side) if len(side) else np.zeros(0, np.int64) for side in (left, right)]
    both = np.intersect1d(*values)
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 4_000_000 // (len(left) + len(right) + 1))
    places = [np.searchsorted(both, v) for v in values]
    hits = [both[np.minimum(p, len(both) - 1)] == v if len(both) else np.zeros(len(v), bool)
            for p, v in zip(places, values)]
    for start in range(0, len(both), width):  # so many numbers at a time bound the memory
        members = []
        for n, row, place, hit in zip((len(left), len(right)), rows, places, hits):
            use = hit & (place >= start) & (place < start + width)
            member = np.zeros((n, min(width, len(both) - start)), np.float32)
            member[row[use], place[use] - start] = 1
            members.append(member)
        total += members[0] @ members[1].T
    return total


def smallest_linked(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row's links lead to within a matrix of links between the
    ids of its rows (`left`) and of its columns (`right`)."""
    far = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(links, right, far).min(axis=1, initial=far))
        new_right = np.minimum(right, np.where(links, new_left[:, None], far).min(axis=0, initial=far))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
