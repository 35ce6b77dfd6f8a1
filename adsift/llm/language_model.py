"""Scoring texts with an interpolated word-pair language model of the corpus itself.

The probability of a word mixes how often it follows the word before it with how
often it occurs at all (deleted interpolation, Jelinek and Mercer, 1980).  How
far the pair counts are trusted depends on how often the word before was seen:
one mixture weight per power of two of that count, learned by expectation-
maximisation.  For learning, each training document is held out in turn: its own
counts are taken off the totals before it is scored.

There are about as many distinct word pairs as words of text, so counts are
exchanged in bulk.  Documents are gathered into blocks of some million tokens.
Each block sends its distinct words and pairs, packed and split by hash, to the
tasks that add them up, and gets the totals back in the order it sent them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.subwords import small_batches
from adsift.llm.words import WordHashes, joined
from adsift.session import stored

BLOCK_TOKENS = 1_500_000
KEYS_PER_GROUP = 1_500_000
_END = np.uint64(0)  # ends every text, and is the word before its first
_HASHES = WordHashes("language model")  # of which 56 bits are used
# The learning table: powers of two of a context's count, and eighths of a power of
# two of the ratio between the pair's and the single word's probability.
_LEVELS, _STEPS, _STEP_ZERO = 48, 1024, 512

_BLOCK = ("block bigint, doc_id array<bigint>, train array<boolean>, n_tokens array<bigint>, "
          "train_tokens bigint, words binary, tokens binary")


def _planes(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs, all first bytes first:
    sorted, small or skewed numbers then compress well where Spark shuffles or stores them."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    columns = numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:]
    return bytes([width]) + np.ascontiguousarray(columns.T).tobytes()


def _numbers(planes: bytes, kind=np.int64) -> np.ndarray:
    width = planes[0]
    columns = np.frombuffer(planes, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, 8 - width:] = columns.T
    return out.view(">u8").ravel().astype(kind)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and each key's place there.  As `np.unique`, but
    with half the memory."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], places


def token_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words and its end.  Tasks refer to this function by name, so all
    tasks of a Python worker share its known words; a cache sent along with them would be a new
    one for each."""
    # Lower-casing and splitting bytes touches A-Z and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.append(_HASHES.of(words) >> np.uint64(8), _END)


def _blocks(documents: DataFrame) -> DataFrame:
    """Documents as runs of word numbers, `BLOCK_TOKENS` or a little more to a row."""
    def pack(rows: list[tuple], number: int) -> pa.RecordBatch:
        docs, train, texts = zip(*rows)
        words, tokens = _distinct(joined(texts))
        common_first = np.argsort(-np.bincount(tokens), kind="stable")
        tokens = np.argsort(common_first).astype(np.int32)[tokens]
        lengths = [len(t) for t in texts]
        seen = sum(n for n, t in zip(lengths, train) if t)
        return pa.record_batch({
            "block": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
            "doc_id": pa.array([docs], pa.list_(pa.int64())), "train": pa.array([train], pa.list_(pa.bool_())),
            "n_tokens": pa.array([lengths], pa.list_(pa.int64())), "train_tokens": pa.array([seen], pa.int64()),
            "words": [_planes(words[common_first])], "tokens": [_planes(tokens)]})

    def gather(batches):
        rows, size, number = [], 0, 0
        for batch in small_batches(batches):
            for doc, train, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "train", "text"))):
                rows.append((doc, bool(train), token_hashes(text)))
                size += len(rows[-1][2])
                if size >= BLOCK_TOKENS:
                    yield pack(rows, number)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield pack(rows, number)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("train").cast("boolean"),
                            F.col("text").cast("string")).mapInArrow(gather, _BLOCK)


class _Block:
    """A block's distinct words and pairs in ascending order, and each token's place there."""

    def __init__(self, row):
        words = _numbers(row["words"], np.uint64)
        order = np.argsort(words)
        self.words = words[order]
        self.word_of = np.argsort(order).astype(np.int32)[_numbers(row["tokens"], np.int32)]
        self.lengths = np.asarray(row["n_tokens"], np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.train = np.repeat(np.asarray(row["train"], bool), self.lengths)
        before = np.roll(self.word_of, 1)
        before[self.first] = 0  # the end, whose hash is the smallest
        hashes = self.words[before] * np.uint64(0x9E3779B97F4A7C15)
        hashes += self.words[self.word_of]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes >>= np.uint64(16)
        self.pairs, self.pair_of = _distinct(hashes)

    def own_counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each token's number occurs in the token's own document."""
        keys = np.repeat(np.arange(len(self.lengths)) * (int(numbers.max()) + 1), self.lengths)
        keys += numbers
        places = _distinct(keys)[1]
        return np.bincount(places)[places]


def _counts(blocks: DataFrame, groups: int) -> DataFrame:
    """For every block and kind (1: words, 2: pairs), the corpus counts of its distinct
    keys, in ascending order of the keys over ascending `part`."""
    bits = max(0, int(groups - 1).bit_length())

    def split(frames):
        for frame in frames:
            for row in frame.to_dict("records"):
                block = _Block(row)
                for kind, keys, places, width in ((1, block.words, block.word_of, 56),
                                                  (2, block.pairs, block.pair_of, 48)):
                    own = np.bincount(places[block.train], minlength=len(keys))
                    part_of = keys >> np.uint64(width - bits) if bits else np.zeros(len(keys), np.uint64)
                    edges = np.searchsorted(part_of, np.arange((1 << bits) + 1, dtype=np.uint64))
                    yield pd.DataFrame([
                        (row["block"], kind, part, _planes(keys[a:b]), _planes(own[a:b]))
                        for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a],
                        columns=["block", "kind", "part", "keys", "own"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_numbers(k, np.uint64) for k in rows["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate([_numbers(x) for x in rows["own"]]),
                             minlength=len(distinct)).astype(np.int64)
        out = rows[["block", "kind", "part"]].assign(
            counts=[_planes(c) for c in np.split(totals[inverse], ends[:-1])], known=0)
        if rows["kind"].iat[0] == 1:  # told once for each part
            out.iloc[0, out.columns.get_loc("known")] = int((totals > 0).sum())
        return out

    return blocks.mapInPandas(split, "block bigint, kind int, part int, keys binary, own binary") \
        .groupBy("kind", "part").applyInPandas(
            add_up, "block bigint, kind int, part int, counts binary, known bigint")


_COUNTED = ("doc_id array<bigint>, train array<boolean>, n_tokens array<bigint>, "
            "word_counts binary, pair_counts binary, known bigint, level array<int>, "
            "step array<int>, n array<bigint>")


def _with_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Blocks with the counts of every token and of the pair it ends, and the block's
    share of the learning table."""
    def place(block_rows: pd.DataFrame, count_rows: pd.DataFrame) -> pd.DataFrame:
        row = block_rows.iloc[0]
        block, ordered = _Block(row), count_rows.sort_values(["kind", "part"])
        by_word, by_pair = (np.concatenate([_numbers(c) for c in ordered["counts"][ordered["kind"] == kind]])
                             for kind in (1, 2))
        word, pair = by_word[block.word_of], by_pair[block.pair_of]
        out = {"doc_id": [row["doc_id"]], "train": [row["train"]], "n_tokens": [row["n_tokens"]],
               "word_counts": [_planes(word)], "pair_counts": [_planes(pair)],
               "known": [int(count_rows["known"].sum())]}
        context = _contexts(word, block.first, by_word[0])
        own = block.own_counts(block.word_of)
        word -= own
        context -= _contexts(own, block.first, 1)
        pair -= block.own_counts(block.pair_of)
        use = block.train & (context > 0)
        ratio = pair[use] / context[use] / (word[use] + 0.5)
        with np.errstate(divide="ignore"):
            step = np.clip(np.floor(8 * np.log2(ratio)) + _STEP_ZERO, 0, _STEPS - 1).astype(np.int64)
        cells, times = np.unique(_level(context[use]) * _STEPS + step, return_counts=True)
        return pd.DataFrame(out | {"level": [cells // _STEPS], "step": [cells % _STEPS], "n": [times]})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(place, _COUNTED)


def _contexts(counts: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """The counts of the word before each token."""
    before = np.roll(counts, 1)
    before[first] = at_start
    return before


def _single(count: np.ndarray, n, v: int) -> np.ndarray:
    return (count + 0.5) / (n + 0.5 * (v + 1))


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(np.float64))[1], _LEVELS - 1).astype(np.int64)


def mixture_weights(table: np.ndarray, scale: float = 1.0, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation over the learning table: for each level, the share of
    held-out words that the pair counts explain better than the single counts.  `scale`
    turns the table's ratios into those of probabilities."""
    ratios = scale * 2.0 ** ((np.arange(_STEPS) - _STEP_ZERO + 0.5) / 8)
    ratios[0] = 0.0  # pairs that no other document has
    seen = table.sum(axis=1)
    weights = np.where(seen > 0, 0.5, 0.0)
    for _ in range(rounds):
        mixed = weights[:, None] * ratios
        share = mixed / (mixed + 1 - weights[:, None])
        weights = np.where(seen > 0, np.minimum((table * share).sum(axis=1) / np.maximum(seen, 1), 0.999), 0.0)
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores every whole text of `documents` (`doc_id`, `text`, `train`) with a model
    learned from the rows whose `train` is true.

    Returns one row per row: `doc_id`, `train`, `n_tokens` (words and one end), `n_known`
    (tokens that the training texts have), `train_tokens`, `base_score` (log10 probability
    by single counts with half a count added) and `score` (by the mixture).  A null text
    counts as empty, a null `train` as false.  Without training rows both scores are equal.
    """
    blocks = stored(_blocks(documents), "text-blocks")
    n, size = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)),
                         F.coalesce(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)),
                                    F.lit(0))).first()
    counts = _counts(blocks, 1 + int(size) // KEYS_PER_GROUP)
    counted = stored(_with_counts(blocks, counts), "counted-texts")
    v = counted.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    table = np.zeros((_LEVELS, _STEPS))
    cells = counted.select(F.explode(F.arrays_zip("level", "step", "n")).alias("c")).select("c.*")
    for row in cells.groupBy("level", "step").agg(F.sum("n").alias("n")).collect():
        table[row.level, row.step] = row.n  # a table of fixed size
    weights = mixture_weights(table, n + 0.5 * (v + 1))

    def score(frames):
        for frame in frames:
            for row in frame.to_dict("records"):
                word, pair = (_numbers(row[c])
                              for c in ("word_counts", "pair_counts"))
                lengths = np.asarray(row["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                single = _single(word, n, v)
                # Every text has one end, so the count of ends is that of first words' contexts.
                context = _contexts(word, ends - lengths, int(word[-1]))
                weight = np.where(context > 0, weights[_level(context)], 0.0)
                mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * single
                sums = [np.add.reduceat(x, ends - lengths) for x in
                        (np.log10(single), np.log10(mixed), (word > 0).astype(np.int64))]
                yield pd.DataFrame({
                    "doc_id": pd.array(row["doc_id"], "Int64") if any(pd.isna(row["doc_id"])) else row["doc_id"],
                    "train": row["train"], "n_tokens": lengths, "n_known": sums[2],
                    "train_tokens": n, "base_score": sums[0], "score": sums[1]})

    return counted.select("doc_id", "train", "n_tokens", "word_counts", "pair_counts").mapInPandas(
        score, "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, "
               "train_tokens bigint, base_score double, score double")
