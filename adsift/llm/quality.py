"""Document quality by a support vector machine over naive Bayes features.

A text is the set of its n-grams.  Each n-gram present is scaled by how much
more often it occurs in good than in bad documents (the log ratio of the two
classes' counts), and a linear hinge-loss model is fitted on top by dual
coordinate descent (Wang and Manning, 2012; Hsieh et al., 2008).  The margin
then becomes a probability by a logistic curve fitted on documents that the
model has not seen.

N-grams run over words and over word shapes (`Ab,` for `Hello,`), where a word
equal to the one before has a shape of its own.  Shapes carry layout, shouting,
symbol noise and endless repetition to words never seen before.  Long words, such as whole
texts in scripts without spaces, are cut into pieces that count as words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.llm.words import WordCache, WordHashes, joined, ngram_hashes

FEATURE_BITS = 20
LONGEST_WORD = 64
_REPEATED = np.uint64(1)


class _Signs(dict):
    """For `str.translate`: capitals, other letters and digits as one sign each; the rest as it is."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        sign = self[code] = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return sign


def _shape(signs: str) -> str:
    """Runs of the same sign as one."""
    return re.sub(r"(.)\1+", r"\1", signs)


class _WordsAndShapes(WordCache):
    """Maps words to two 64-bit hashes, of the word and of its shape.

    Texts have many different words but few different shapes, so a new word's shape is mostly known.
    """

    def __init__(self):
        super().__init__("quality")
        self._shapes = WordHashes("quality", _shape)

    def __missing__(self, word: str) -> tuple[int, int]:
        if self.size > self.limit:
            self.clear()
        self.size += len(word) + 200  # with the objects that hold word and hashes
        pair = self[word] = xxhash.xxh3_64_intdigest(word), self._shapes[word.translate(_SIGNS)]
        return pair

    def of(self, words: list[str]) -> np.ndarray:
        """A row of the words' hashes and one of their shapes'."""
        self.claim()
        self._shapes.claim()
        pairs = chain.from_iterable(map(self.__getitem__, words))
        return np.fromiter(pairs, np.uint64, 2 * len(words)).reshape(-1, 2).T


_SIGNS, _WORDS = _Signs(), _WordsAndShapes()


def ngram_set(text: str) -> np.ndarray:
    """The distinct n-grams of a whole text, as numbers of `FEATURE_BITS` bits."""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [word[i:i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]
    hashes, shapes = _WORDS.of(words)
    shapes[1:][hashes[1:] == hashes[:-1]] = _REPEATED
    grams = [ngram_hashes(hashes, 1), ngram_hashes(hashes, 2),
             *(ngram_hashes(shapes, n) ^ np.uint64(n << 40) for n in (1, 2, 3))]
    numbers = (joined(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    numbers.sort()  # several times faster than `np.unique` on arrays this small
    return numbers[np.diff(numbers, prepend=np.int32(-1)) > 0]


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray  # log-count ratio of each n-gram
    weights: np.ndarray  # of the scaled and normalised indicators
    bias: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        x = _scaled(self.ratios, grams)
        return float(x @ self.weights[grams]) + self.bias

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -500, 500))))


def _scaled(ratios: np.ndarray, grams: np.ndarray) -> np.ndarray:
    x = ratios[grams]
    norm = float(np.sqrt(x @ x))
    return x / norm if norm else x


def log_count_ratios(grams: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often each n-gram occurs in documents of label 1 than of label 0."""
    p, q = (np.bincount(joined((g for g, y in zip(grams, labels) if y == side), np.int32),
                        minlength=1 << FEATURE_BITS) + 1.0 for side in (1, 0))
    return np.log((p / p.sum()) / (q / q.sum())).astype(np.float32)


def hinge_weights(rows: list[np.ndarray], grams: list[np.ndarray], labels: np.ndarray,
                  penalty: float = 1.0, passes: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the L2-regularised hinge loss, one dual variable
    at a time in random order."""
    rng = np.random.default_rng(0)
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    signs, alphas = np.where(labels == 1, 1.0, -1.0), np.zeros(len(rows))
    curvature = [float(x @ x) + 1.0 for x in rows]
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (float(rows[i] @ weights[grams[i]]) + bias) - 1
            alpha = min(max(alphas[i] - slack / curvature[i], 0.0), penalty)
            if step := (alpha - alphas[i]) * signs[i]:
                weights[grams[i]] += step * rows[i]
                bias += step
                alphas[i] = alpha
    return weights.astype(np.float32), bias


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margin to probability, by Newton's method.
    Targets are drawn in slightly, so that classes without overlap have a solution."""
    n1, n0 = (labels == 1).sum(), (labels == 0).sum()
    targets = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - targets) + 1e-3 * theta), -2, 2)
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit(texts: list[str], labels: np.ndarray, share_good: float) -> QualityModel:
    """Fits on four fifths of the texts and sets the curve on the others.  `share_good` is
    the share of label 1 to assume for new documents, whatever it is among the texts."""
    grams = [ngram_set(text) for text in texts]
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        flat = np.zeros(1 << FEATURE_BITS, np.float32)
        return QualityModel(flat, flat, 0.0, 1.0, 20.0 if (labels == 1).any() else -20.0 if len(labels) else 0.0)
    order = np.random.default_rng(1).permutation(len(texts))
    unseen = order[:len(texts) // 5] if len(texts) >= 50 else order
    seen = order[len(unseen):] if len(texts) >= 50 else order
    ratios = log_count_ratios([grams[i] for i in seen], labels[seen])
    weights, bias = hinge_weights([_scaled(ratios, grams[i]) for i in seen],
                                  [grams[i] for i in seen], labels[seen])
    model = QualityModel(ratios, weights, bias, 1.0, 0.0)
    slope, offset = _logistic(np.array([model.margin(grams[i]) for i in unseen]), labels[unseen])
    odds = np.log(share_good / (1 - share_good)) - np.log(labels.mean() / (1 - labels.mean()))
    return QualityModel(ratios, weights, bias, slope, offset + float(odds))


def fit_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> QualityModel:
    """Learns from `documents` (`doc_id`, `text`) that `labels` (`doc_id`, `label`) marks as
    good (1) or bad (0); other labels are left out.

    Fits in one task on a random sample of at most `max_documents` distinct texts, half from
    each class.  Only the sample's texts are joined; the classes' shares come from all labels.
    A null text counts as empty.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("label").cast("int").alias("label"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return fit([], np.zeros(0, np.int64), 0.5)
    half = max_documents // 2

    def sample(label: int) -> DataFrame:
        share = min(1.0, 1.5 * half / max(1, totals.get(label, 0)))
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
        return known.where((F.col("label") == label) & drawn).limit(half)

    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    picked = texts.join(F.broadcast(sample(0).unionByName(sample(1))), "doc_id") \
        .select("text", "label").distinct().limit(max_documents)

    def learn(batches):
        table = pd.concat([*batches, pd.DataFrame({"text": [], "label": []})])
        good, bad = totals.get(1, 0), totals.get(0, 0)
        model = fit(table["text"].tolist(), table["label"].to_numpy(np.int64),
                    (good + 1) / (good + bad + 2))
        yield pd.DataFrame({"ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()],
                            "curve": [[model.bias, model.slope, model.offset]]})

    fitted = picked.coalesce(1).mapInPandas(
        learn, "ratios binary, weights binary, curve array<double>").first()
    if fitted is None:  # no labelled document is there
        return fit([], np.zeros(0, np.int64), 0.5)
    return QualityModel(np.frombuffer(fitted.ratios, np.float32),
                        np.frombuffer(fitted.weights, np.float32), *fitted.curve)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a whole text is good; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(ngram_set(t or "")) for t in texts], dtype="float64")

    return score(text.cast("string"))
