"""Near-duplicate documents: pairs whose sets of word runs overlap enough.

A document is its set of five-word runs (shingles).  MinHash signatures file
similar documents under common band keys.  Within a band, signatures are compared a
few values at a time, and a pair is dropped as soon as the probability that it can
still reach the threshold, given the matches so far, falls below a tolerance (BayesLSH,
Satuluri and Parthasarathy, 2012).  The pairs that are left are verified on
their whole shingle sets.

Documents with equal sets go through as one.  A band reports for each document how many
others it is linked to and the smallest id it is connected with, never the pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.cells import CELL, common, in_cells, map_cells, smallest_linked
from adsift.llm.subwords import small_batches
from adsift.llm.words import WordHashes, ngram_hashes
from adsift.operators.identity import component_roots
from adsift.session import stored

BANDS, BAND_ROWS = 16, 4  # finds 0.9998 of pairs at similarity 0.8, more above
STEP = 8
BLOCK_ROWS = 1000
_HASHES = WordHashes("text groups")
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, BANDS * BAND_ROWS), np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of `words` words as hashes; a shorter text is one run."""
    hashes = _HASHES.of((text or "").split())
    return np.unique(ngram_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each of a set of hash functions, its smallest value over the shingles."""
    low = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(hashes), 1024):
        part = hashes[start:start + 1024, None] * _FACTORS[0] + _FACTORS[1]
        low = np.minimum(low, (part >> np.uint64(32)).min(axis=0))
    return low.astype(np.uint32)


@lru_cache(maxsize=8)
def least_matches(similarity: float, tolerance: float) -> list[int]:
    """After each step of signature values: the fewest matches with which a pair still has
    a probability of `tolerance` or more to reach `similarity`, all similarities being
    equally likely beforehand."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for seen in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        for matches in range(seen + 1):
            log = matches * np.log(grid) + (seen - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= tolerance * density.sum():
                out.append(matches)
                break
    return out


def _promising_pairs(cell: dict, similarity: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell's rows that may reach the threshold and share no earlier band."""
    first, second, band = cell["first"][0], cell["second"][0], int(cell["band"][0])
    signatures = np.stack([np.frombuffer(s, "<u4") for s in cell["signature"]])
    sides = [np.flatnonzero(cell["block"] == block) for block in (first, second)]
    a, b = (x.ravel() for x in np.meshgrid(*sides, indexing="ij"))
    if first == second:
        a, b = a[a < b], b[a < b]
    matches = np.zeros(len(a), np.int16)
    for start, least in zip(range(0, BANDS * BAND_ROWS, STEP), least_matches(similarity, tolerance)):
        for i in range(start, start + STEP):
            matches += signatures[a, i] == signatures[b, i]
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    for start in range(0, band * BAND_ROWS, BAND_ROWS):
        own = slice(start, start + BAND_ROWS)
        new = (signatures[a, own] != signatures[b, own]).any(axis=1)
        a, b = a[new], b[new]
    return a, b


def _verify(cell: dict, similarity: float, tolerance: float) -> dict | None:
    """The links among a cell's rows by exact similarity, summed up for each document."""
    a, b = _promising_pairs(cell, similarity, tolerance)
    if not len(a):
        return None
    left, right = np.unique(a), np.unique(b)
    sets = [np.frombuffer(s, "<u8") for s in cell["shingles"]]
    shared = common([sets[i] for i in left], [sets[i] for i in right])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    a, b = np.searchsorted(left, a), np.searchsorted(right, b)
    overlap = shared[a, b].astype(np.int64)
    # In whole numbers of a millionth, so that a similarity at the threshold counts.
    close = overlap * 1_000_000 >= round(similarity * 1_000_000) * (
        sizes[left[a]] + sizes[right[b]] - overlap)
    if not close.any():
        return None
    links = np.zeros(shared.shape, bool)
    links[a[close], b[close]] = True
    ids, copies = ([cell[name][side] for side in (left, right)] for name in ("id", "copies"))
    roots = smallest_linked(links, *ids)
    linked = links.any(axis=1), links.any(axis=0)
    numbers = links @ copies[1], copies[0] @ links
    return {name: np.concatenate([v[use] for v, use in zip(values, linked)]).astype(np.int64)
            for name, values in (("id", ids), ("n", numbers), ("root", roots))}


def _features(documents: DataFrame, words: int) -> DataFrame:
    def describe(batches):
        for batch in small_batches(batches):
            sets = [shingles(t, words) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "empty": pa.array([not len(s) for s in sets], pa.bool_()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "signature": pa.array([signature(s).tobytes() for s in sets], pa.binary())})

    return documents.mapInArrow(describe, "doc_id bigint, empty boolean, digest binary, signature binary")


def text_groups(documents: DataFrame, similarity: float = 0.8, words: int = 5,
                tolerance: float = 1e-5) -> DataFrame:
    """Links documents whose sets of `words`-word runs have a Jaccard similarity of
    `similarity` or more.

    Takes `doc_id` (unique) and `text`; returns one row per row: `doc_id`, `n_links` (other
    documents linked directly, copies included) and `group_id` (the smallest id reachable by
    links, its own included).  Texts of fewer words are compared as a whole.  Texts without
    words, null ones too, and rows without an id link with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    features = stored(_features(documents, words), "text-features")
    usable = ~F.col("empty") & F.col("doc_id").isNotNull()
    distinct = stored(features.where(usable).groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"),
        F.first("signature").alias("signature")), "distinct-texts")
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.struct(
        band.alias("band"), F.xxhash64(F.substring("signature", band * (4 * BAND_ROWS) + 1,
                                                   F.lit(4 * BAND_ROWS))).alias("key")))
    banded = distinct.select("id", F.inline(keys))
    cells = in_cells(banded, ["band", "key"], "id", BLOCK_ROWS)
    keys = ["band", "key"]

    def promising(cell: dict) -> dict | None:
        rows = np.unique(np.concatenate(_promising_pairs(cell, similarity, tolerance)))
        return {name: cell[name][rows] for name in ("id", *keys, *CELL, "block")} if len(rows) else None

    candidates = stored(map_cells(
        cells.join(distinct.select("id", "signature"), "id"), keys, promising,
        "id bigint, band int, key bigint, first int, second int, block int"), "text-candidates")

    def sets(batches):
        for batch in small_batches(batches):
            yield pa.record_batch({"id": batch["doc_id"], "shingles": pa.array(
                [shingles(t, words).tobytes() for t in batch["text"].to_pylist()], pa.binary())})

    wanted = documents.join(candidates.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    compared = candidates.join(wanted.mapInArrow(sets, "id bigint, shingles binary"), "id") \
        .join(distinct.select("id", "signature", "copies"), "id")
    found = stored(map_cells(compared, keys, lambda cell: _verify(cell, similarity, tolerance),
                             "id bigint, n bigint, root bigint"), "text-links")
    roots = component_roots(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("n").alias("n")).join(
        roots.withColumnRenamed("node", "id"), "id", "left")
    groups = stored(distinct.select("digest", "id", "copies").join(linked, "id", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("group_id")), "text-groups")
    alone = features.where(~usable).select("doc_id", F.lit(0).cast("bigint").alias("n_links"),
                                           F.col("doc_id").alias("group_id"))
    return features.where(usable).select("doc_id", "digest").join(groups, "digest") \
        .select("doc_id", "n_links", "group_id").unionByName(alone)
