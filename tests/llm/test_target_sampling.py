import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adsift.llm import queries
from adsift.llm.places import with_places
from adsift.llm.target_sampling import checksums, draw_like_target, feature_buckets


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features_of(text):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(documents, target, percent=5, min_words=20, buckets=10_000):
    """The rules in plain Python: doc_id, n_features, weight, score, rank."""
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features_of(text))
    s, t = counts(text for _, text in documents), counts(target)
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for doc, text in documents:
        found = features_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(found), weight, None if doc is None else score, None])
    able = [r for r, (doc, text) in zip(rows, documents) if doc is not None and len(words_of(text)) >= min_words]
    able.sort(key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(able[:len(able) * percent // 100]):
        row[4] = i + 1
    return sorted(map(tuple, rows), key=str)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aB9 .\té漢-", max_size=30)), max_size=6))
def test_buckets_are_those_of_every_feature(texts):
    found, n_words = feature_buckets([None if t is None else t.encode() for t in texts], 50_000)
    assert n_words.tolist() == [len(words_of(t)) for t in texts]
    for buckets, text in zip(found, texts, strict=bool(texts)):
        assert sorted(buckets.tolist()) == sorted(zlib.crc32(f.encode()) % 50_000 for f in features_of(text))


def test_checksums_of_all_lengths():
    data = np.random.default_rng(0).integers(0, 256, 20_000).astype(np.uint8)
    starts = np.random.default_rng(1).integers(0, 15_000, 500)
    lengths = np.random.default_rng(2).choice([0, 1, 2, 7, 40, 1024, 1025, 5000], 500)
    assert checksums(data, starts, lengths).tolist() == [
        zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, lengths)]


def test_whole_tables(spark, sf):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.documents_like_benchmark(spark, sf).collect()), key=str) == expected(docs, target)


def test_odd_rows(spark):
    """Texts made up for the test: null, empty, equal, very long, and a row without an id."""
    docs = [(1, None), (2, ""), (3, "one two " * 10), (4, "one two " * 10), (None, "three " * 30),
            (5, "x" * 300_000), (6, "Straße 漢字 " * 20_000), (7, "."), (8, "one. two! " * 15), (8, "one. two! " * 15)]
    frame = spark.createDataFrame([(*row, 0.5) for row in docs], "doc_id bigint, text string, score double")
    target = spark.createDataFrame([("one two",), (None,)], "text string")
    got = draw_like_target(frame.repartition(3), target, percent=50).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, ["one two", None], percent=50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert draw_like_target(none, none).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert [r.n_features for r in draw_like_target(one, none).collect()] == [3]


def test_places_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000 / 3).cast("int").alias("x"), "id").repartition(7)
    got = with_places(rows, F.desc("x"), F.asc("id")).collect()
    want = sorted(got, key=lambda r: (-r.x, r.id))
    assert [r.place for r in want] == list(range(1, 5001))
