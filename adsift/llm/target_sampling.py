"""Drawing the documents whose words are most like those of target texts.

Importance resampling (Xie et al., 2023): the runs of one to three words of a text are its
features, counted in hashed buckets.  A bucket's gain is the logarithm of how much more common
it is in the target than in the documents, and a document's weight is the sum over its features.  Adding
Gumbel noise to the weights and taking the highest draws without replacement, each document
in proportion to its importance.

Buckets are CRC-32 checksums of the features' bytes.  The distinct features of a batch are
grouped by length into matrices of bytes, so that numpy updates all checksums of a length at
once, byte by byte.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.places import with_places
from adsift.llm.subwords import small_batches
from adsift.session import stored

BATCH_BYTES = 4_000_000
MATRIX_BYTES = 8_000_000
LONGEST_IN_MATRIX = 1024
_SPACE = 32
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):  # digits, small letters, beyond ASCII
    _IN_WORD[_first:_last + 1] = True
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ 0xEDB88320, _CRC >> 1).astype(np.uint32)


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of many slices of an array of bytes."""
    out = np.zeros(len(starts), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    sizes, edges = np.unique(lengths[by_length], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(by_length, edges[1:])):
        if size > LONGEST_IN_MATRIX:  # rare, and too few of one length to gain from a matrix
            out[rows] = [zlib.crc32(data[s:s + size]) for s in starts[rows].tolist()]
            continue
        windows, height = sliding_window_view(data, size), MATRIX_BYTES // max(size, 1)
        for i in range(0, len(rows), height):
            part = rows[i:i + height]
            crc = np.full(len(part), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(windows[starts[part]].T):
                crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
            out[part] = ~crc
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and where each number occurs."""
    numbers, distinct = pd.factorize(keys)
    where = np.zeros(len(distinct), np.int64)
    where[numbers] = np.arange(len(numbers))
    return numbers.astype(np.int64), where


def feature_buckets(texts: list[bytes | None], buckets: int, longest: int = 3) -> tuple[list[np.ndarray], np.ndarray]:
    """For each text the buckets of all its features, and its number of words."""
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    in_word = _IN_WORD[data]
    edges = np.diff(in_word, prepend=False, append=False)
    starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
    after_text = np.cumsum([len(text) + 1 for text in texts])
    n_words = np.diff(np.searchsorted(starts, after_text), prepend=0)
    if not len(starts):
        return [np.zeros(0, np.uint16) for _ in texts], n_words
    # The words again, each followed by one space; so every feature is a slice.
    in_word[ends] = True
    words = np.where(_IN_WORD[data], data, _SPACE).astype(np.uint8)[in_word]
    lengths = ends - starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = starts + lengths
    offsets = pa.py_buffer(np.append(starts, len(words)).astype(np.int64))
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(words)])
    single = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    found, owners = [], []
    keys = single
    for n in range(1, longest + 1):
        if n > 1:
            keys = numbers[:-1] * (single.max() + 1) + single[n - 1:]
        numbers, where = _distinct(keys)
        crc = checksums(words, starts[where], ends[where + n - 1] - starts[where])
        within = text_of[:len(numbers)] == text_of[n - 1:]
        found.append((crc % buckets).astype(np.uint16)[numbers[within]])
        owners.append(text_of[:len(numbers)][within])
        if len(numbers) < 2:
            break
    owner = np.concatenate(owners)
    by_text = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[by_text], np.arange(1, len(texts)))
    return np.split(np.concatenate(found)[by_text], ends), n_words


def _featured(texts: DataFrame, buckets: int) -> DataFrame:
    """`buckets` (16-bit numbers), `n_features` and `n_words` beside each row's `doc_id`."""
    def describe(batches):
        for batch in small_batches(batches, size=BATCH_BYTES):
            found, n_words = feature_buckets(batch["text"].cast(pa.binary()).to_pylist(), buckets)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(n_words.astype(np.int64)),
                "n_features": pa.array([len(x) for x in found], pa.int64()),
                "buckets": pa.array([x.astype("<u2").tobytes() for x in found], pa.binary())})

    return texts.mapInArrow(describe, "doc_id bigint, n_words bigint, n_features bigint, buckets binary")


def _bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket.  Each task adds up its own; the driver gets one
    row per bucket."""
    def count(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch["buckets"].to_pylist():
                counts += np.bincount(np.frombuffer(x, "<u2"), minlength=buckets)
        yield pa.record_batch({"bucket": pa.array(np.arange(buckets)), "n": pa.array(counts)})

    totals = featured.select("buckets").mapInArrow(count, "bucket bigint, n bigint") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in totals:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its share in the target over that in
    the documents, rounded down; each bucket counts one more feature than it has."""
    s_total, t_total = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
                     min_words: int = 20, buckets: int = 10_000) -> DataFrame:
    """Draws documents (`doc_id`, `text`) in proportion to their likeness to the `target`'s
    texts (`text`).

    Returns one row per document: `doc_id`, `n_features`, `weight`, `score` (the weight with
    noise that depends only on `seed` and `doc_id`) and `rank`: 1, 2, 3... for those drawn,
    the highest scores first, ties by `doc_id`; null for the others.  Drawn are `percent` in a
    hundred of all documents with `min_words` words or more.

    Words are runs of ASCII letters, digits and characters beyond ASCII; ASCII capitals count
    as small.  Null and empty texts have no features and weight 0.  Rows without an id have
    no score and are not drawn; rows that repeat an id count each.  `buckets` is 65,536 at most.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must lie between 1 and 65,536")
    featured = stored(_featured(documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")), buckets), "text-features")
    aim = _featured(target.select(F.lit(0).cast("bigint").alias("doc_id"), F.col("text").cast("string")), buckets)
    gains = bucket_gains(_bucket_counts(featured, buckets), _bucket_counts(aim, buckets))

    def weigh(batches):
        for batch in batches:
            weights = [int(gains[np.frombuffer(x, "<u2")].sum()) for x in batch["buckets"].to_pylist()]
            yield pa.record_batch({name: batch[name] for name in ("doc_id", "n_features", "n_words")}
                                  | {"weight": pa.array(weights, pa.int64())})

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8),
                   16, 10).cast("double")
    scored = featured.mapInArrow(weigh, "doc_id bigint, n_features bigint, n_words bigint, weight bigint") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))) \
        .withColumn("open", (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull())
    placed = with_places(scored, F.desc("open"), F.desc("score"), F.asc("doc_id"))
    drawn = placed.where("open").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
