"""Stretches of text that repeat themselves: `a b c a b c a b c a b c`.

A run is a longest stretch of words in which words one period apart are equal.  At its end
stands a square (one period, twice) that can't be moved on by a word.  Its two halves start
suffixes that agree for exactly one period, so in the suffix array they lie on two sides of
a place where neighbours have that many words in common.  For every such place the suffixes
of the smaller side are tried: has the suffix one period before or after its place on the
other side (Stoye and Gusfield, 2002)?  Each square found is then moved back, word by word,
to the start of its run.

The documents of a batch share one suffix array.  Words are numbered anew in each document,
so that nothing matches across documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.subwords import small_batches

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
BATCH_BYTES = 2_000_000
TRIED_AT_ONCE = 4_000_000


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of an array of numbers in order, and each one's place in that order.

    Suffixes are sorted by their first word, then by twice as many words each time; only
    those that still tie with another are sorted again.
    """
    n = len(words)
    order, place = np.arange(n), np.zeros(n + 1, np.int64)
    place[n] = -1
    slots, keys, width = np.arange(n), words.astype(np.int64), 0
    while len(slots):
        suffixes = order[slots]
        if width:
            keys = place[suffixes] * (n + 1) + place[np.minimum(suffixes + width, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by_key], suffixes[by_key]
        order[slots] = suffixes
        first = np.append(True, keys[1:] != keys[:-1])
        place[suffixes] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        width = max(1, 2 * width)
    return order, place[:n]


def common_lengths(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in order (Kasai et al., 2001)."""
    words = [*words, -1]
    lengths, shared = [0] * len(order), 0
    for i, at in enumerate(place):
        if not at:
            shared = 0
            continue
        j = order[at - 1]
        while words[i + shared] == words[j + shared]:
            shared += 1
        lengths[at] = shared
        shared -= shared > 0
    return lengths


def _sides(lengths: list[int]) -> tuple[np.ndarray, ...]:
    """Every place `at` where neighbours share `depth` words, 1 or more, with its two sides:
    order[left:at] share more than that among themselves, order[at:right] at least that."""
    left, right, open_places = [0] * len(lengths), [len(lengths)] * len(lengths), [0]
    for at, depth in enumerate(lengths):
        while lengths[open_places[-1]] > depth:
            right[open_places.pop()] = at
        left[at] = open_places[-1]
        open_places.append(at)
    depths = np.array(lengths, np.int64)
    at = np.flatnonzero(depths)
    return np.array(left, np.int64)[at], at, np.array(right, np.int64)[at], depths[at]


def _final_squares(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of all squares that end where their period does."""
    order, place = suffix_order(words)
    left, at, right, depth = _sides(common_lengths(words.tolist(), order.tolist(), place.tolist()))
    left_smaller = at - left <= right - at
    start, other = np.where(left_smaller, left, at), np.where(left_smaller, at, left)
    size, other_end = np.minimum(at - left, right - at), np.where(left_smaller, right, at)
    group = (np.cumsum(size) - size) // TRIED_AT_ONCE
    for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(group)) + 1):
        sizes = size[places]
        ends = np.cumsum(sizes)
        tried = np.repeat(places, sizes)
        suffix = order[np.arange(len(tried)) + np.repeat(start[places] - ends + sizes, sizes)]
        for step in (depth[tried], -depth[tried]):
            partner = suffix + step
            inside = (partner >= 0) & (partner < len(words))
            found = place[np.where(inside, partner, 0)]
            hit = inside & (found >= other[tried]) & (found < other_end[tried])
            yield np.minimum(suffix, partner)[hit], depth[tried][hit]


def find_runs(words: np.ndarray, min_repeats: int = 4, min_length: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in an array of numbers, by start and period, with
    at least `min_repeats` (2 or more) periods and `min_length` words."""
    if len(words) < 2:
        return []
    starts, periods = map(np.concatenate, zip(*_final_squares(words)))
    values, runs = words.tolist(), []
    last_end, same_end = -1, []
    for period, start in sorted(zip(periods.tolist(), starts.tolist()), key=lambda s: (s[1] + 2 * s[0], s[0])):
        end = start + 2 * period
        if end != last_end:
            last_end, same_end = end, []
        if any(start >= s for s in same_end):
            continue  # some periods of a run found before
        while start and values[start - 1] == values[start - 1 + period]:
            start -= 1
        same_end.append(start)
        if end - start >= max(min_length, min_repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _describe(texts: list[str | None], min_repeats: int, min_length: int) -> tuple[list, list]:
    """For each text its runs and what is left of it."""
    split = [_WORD.findall(text or "") for text in texts]
    numbers, known = [], 0
    for words in split:
        codes = {word: i for i, word in enumerate(dict.fromkeys(words), known)}
        known += len(codes)
        numbers.extend(map(codes.__getitem__, words))
    ends = np.cumsum([len(words) for words in split])
    runs: list[list] = [[] for _ in texts]
    kept = np.ones(len(numbers), bool)
    for start, length, period in find_runs(np.array(numbers, np.int64), min_repeats, min_length):
        doc = int(np.searchsorted(ends, start, "right"))
        runs[doc].append((start - int(ends[doc]) + len(split[doc]), length, period))
        kept[start + period:start + length] = False
    collapsed = []
    for words, own, end in zip(split, runs, ends.tolist()):
        if own:
            words = [words[i] for i in np.flatnonzero(kept[end - len(words):end]).tolist()]
        collapsed.append(" ".join(words))
    return runs, collapsed


def periodic_runs(documents: DataFrame, min_repeats: int = 4, min_length: int = 6) -> DataFrame:
    """Finds the runs in every whole text of `documents` (`doc_id`, `text`).

    Words are what stands between ASCII white space.  Returns one row per row: `doc_id`,
    `runs` (an array of `start`, `length` and `period` in words, by start, then period) and
    `collapsed`: the text's words with a space between them, each run cut down to its first
    period.  Runs have at least `min_repeats` periods and `min_length` words, and are as long
    as can be.  Null and empty texts have no runs and give an empty text.  Rows without an id
    and rows that repeat one are treated like all others.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least once")
    schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def describe(batches):
        for batch in small_batches(batches, size=BATCH_BYTES):
            runs, collapsed = _describe(batch["text"].to_pylist(), min_repeats, min_length)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "collapsed": pa.array(collapsed, pa.string()),
                "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in own]
                                  for own in runs], run_type)}).select(["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(describe, schema)
