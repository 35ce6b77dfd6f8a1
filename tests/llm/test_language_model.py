import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from adsift.llm import language_model, queries
from adsift.llm.words import WordCache


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def expected(rows):
    counts = Counter(t for _, text, train in rows if train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    out = {}
    for doc, text, _ in rows:
        own = tokens(text)
        out[doc] = (len(own), sum(counts[t] > 0 for t in own), n,
                    sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
    return out


def assert_base(rows, got):
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        n_tokens, n_known, n, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert np.isfinite(r.score) and r.score <= 0


# Made-up texts: null, empty, repeated, other white space and letters outside A-Z.
ODD = [(1, None, True), (2, "", False), (3, "The cat the CAT x", True), (4, "the cat\x1cÉ é\n\t the", True),
       (5, "the cat the cat", None), (6, "never seen", False), (7, "the cat the cat", True), (None, "cat", True),
       (9, "word " * 3000, True)]


@pytest.mark.parametrize("block_tokens, group_keys", [(1_000_000, 4_000_000), (6, 3)])
def test_counts_are_exact_whatever_the_blocks(spark, monkeypatch, block_tokens, group_keys):
    monkeypatch.setattr(language_model, "KEYS_PER_GROUP", group_keys)
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string, train boolean").repartition(3)
    assert_base(ODD, language_model.score_texts(docs.withColumn("n_tokens", docs.doc_id)).collect())


def test_tasks_of_a_worker_share_its_known_words(spark):
    def caches(frames):
        for _ in frames:
            pass
        yield pd.DataFrame({"n": [sum(c.owner == "language model" for c in WordCache._filled)]})

    docs = spark.range(0, 400, 1, 40).selectExpr("id AS doc_id", "concat('some words ', id) AS text", "true AS train")
    language_model.score_texts(docs).count()
    assert max(r.n for r in spark.range(0, 40, 1, 40).mapInPandas(caches, "n int").collect()) == 1


def test_without_training_rows_both_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, False)], "doc_id int, text string, train boolean")
    assert all(r.score == r.base_score and r.n_known == 0 for r in language_model.score_texts(docs).collect())
    assert language_model.score_texts(docs.limit(0)).collect() == []


def test_expectation_maximisation_recovers_a_mixture():
    # Three of four words follow the pair counts (ratio 16), the others the pair never explains.
    table = np.zeros((language_model._LEVELS, language_model._STEPS))
    table[5, language_model._STEP_ZERO + 32] = 750
    table[5, 0] = 250
    weight = language_model.mixture_weights(table)[5]
    assert 0.7 < weight < 0.75
    assert language_model.mixture_weights(table)[4] == 0


def test_all_documents(spark, sf):
    got = queries.language_model_scores(spark, sf).collect()
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 5 != 1)
            for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    assert_base(rows, got)
    held_out = [r for r in got if r.held_out]
    assert {r.doc_id for r in held_out} == {doc for doc, _, train in rows if not train}
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
