"""Packing documents into training sequences of a fixed number of tokens.

How full the sequences get depends only on how many pieces of each length there
are, and there are no more lengths than tokens in a sequence.  So the plan is
made on that small table of counts, whatever the number of documents, and every
piece then looks up its place: the k-th piece of a length takes the k-th slot
that the plan has for that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.llm.subwords import encoded_batches
from adsift.session import stored


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int,
                 capacity: int) -> DataFrame:
    """The ids of every whole text, closed with `end_id`, in pieces of at most `capacity`.

    Only longer documents are cut; their first piece takes what the full pieces leave.
    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it), `length`
    and `ids` (little-endian unsigned 32-bit integers).  A null text counts as empty.
    """
    def cut(batches):
        for batch, ids in encoded_batches(batches, tokenizer_path, end_id):
            rows = []
            for doc, x in zip(batch["doc_id"].to_pylist(), ids):
                first = (len(x) - 1) % capacity + 1
                starts = [0, *range(first, len(x), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(x)])):
                    rows.append((doc, piece, start, end - start, x[start:end].tobytes()))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """`(lengths, copies)` of sequences that hold `counts[n]` pieces of each length n.

    From the longest length down, the gap that a piece leaves is looked up among the
    single lengths, the sums of two and the sums of three still available; a hit is used
    as often as the counts allow.  What finds no exact complement is placed best-fit.
    Every step uses up a length or a kind of open sequence, so the plan stays small.
    """
    left = counts.astype(np.int64).copy()
    plan, rest = [], np.zeros_like(left)

    def pair(gap: int) -> tuple[int, int] | None:
        """The two available lengths with this sum that lie furthest apart."""
        if gap < 2:
            return None
        low = np.arange(1, gap // 2 + 1)
        fits = np.flatnonzero((left[low] > 0) & (left[gap - low] > (low == gap - low)))
        return (int(gap - low[fits[0]]), int(low[fits[0]])) if len(fits) else None

    def complement(gap: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if left[gap]:
            return (gap,)
        if two := pair(gap):
            return two
        for longest in np.flatnonzero(left[1:gap - 1])[::-1] + 1:
            if longest * 3 < gap:
                break
            left[longest] -= 1
            two = pair(gap - int(longest))
            left[longest] += 1
            if two:
                return (int(longest), *two)
        return None

    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            found = complement(capacity - length)
            left[length] += 1
            if found is None:
                rest[length], left[length] = left[length], 0
                break
            lengths = (length, *found)
            copies = min(int(left[n]) // lengths.count(n) for n in set(lengths))
            for n in lengths:
                left[n] -= copies
            plan.append((lengths, copies))

    open_sequences: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(rest)[::-1].tolist():
        n = int(rest[length])
        while n:
            gap = min((g for g in open_sequences if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                lengths, copies = (length,) * each, n // each
                used, gap = copies * each, capacity - length * each
            else:
                lengths, there = open_sequences[gap].pop()
                copies = used = min(n, there)
                if there > copies:
                    open_sequences[gap].append((lengths, there - copies))
                if not open_sequences[gap]:
                    del open_sequences[gap]
                lengths, gap = (*lengths, length), gap - length
            open_sequences.setdefault(gap, []).append((lengths, copies))
            n -= used
    return plan + [entry for entries in open_sequences.values() for entry in entries]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan by length: from the `first`-th piece of a `length` on, pieces go to
    consecutive sequences from `sequence_id` on, at `offset`."""
    slots, sequence, taken = [], 0, {}
    for lengths, copies in plan:
        offset = 0
        for n in lengths:
            slots.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + copies
            offset += n
        sequence += copies
    return pd.DataFrame(slots, columns=["length", "first", "sequence_id", "offset"]) \
        .sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that have a `length` from 1 to `capacity`.

    The pieces of a sequence lie side by side from offset 0 on.  All other columns stay;
    columns with the two new names are replaced.  Which of several pieces of equal length
    gets which place is arbitrary.
    """
    own = pieces.drop("sequence_id", "offset")
    rows = stored(own.select(F.struct("*").alias("own"), F.col("length").cast("bigint"),
                             F.monotonically_increasing_id().alias("row")), "pieces") \
        .withColumn("part", F.shiftright("row", 33))
    by_part = rows.groupBy("length", "part").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    slots = _slots(plan_sequences(counts, capacity))
    # Slots in one ascending order: by length, then by the number of the piece.
    starts = slots["length"].to_numpy(np.int64) * (1 << 48) + slots["first"].to_numpy(np.int64)
    sequences, offsets = (slots[c].to_numpy(np.int64) for c in ("sequence_id", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy(np.int64) * (1 << 48) + number.to_numpy(np.int64)
        k = np.searchsorted(starts, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[k] + wanted - starts[k],
                             "offset": offsets[k]})

    # Pieces of one length are numbered within each part, then from part to part, so
    # that a very common length is not gathered in one task.
    before = by_part.select("length", "part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    placed = rows.withColumn("number", in_part).join(before, ["length", "part"]) \
        .withColumn("place", place("length", F.col("before") + F.col("number")))
    return placed.select("own.*", "place.sequence_id", "place.offset")
