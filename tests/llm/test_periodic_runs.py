import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adsift.llm.periodic_runs import find_runs, periodic_runs, suffix_order


def brute_runs(words, min_repeats, min_length):
    """For every period, the longest stretches in which words that far apart are equal; of
    equal stretches the one of smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(min_length, min_repeats * p))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(2, 4), st.integers(1, 8))
def test_runs_equal_a_search_of_all_periods(words, min_repeats, min_length):
    assert find_runs(np.array(words, np.int64), min_repeats, min_length) == brute_runs(words, min_repeats, min_length)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffixes_are_sorted(words):
    order, place = suffix_order(np.array(words, np.int64))
    assert order.tolist() == sorted(range(len(words)), key=lambda i: words[i:])
    assert place[order].tolist() == list(range(len(words)))


def test_long_repetition_is_found_whole():
    words = np.array([*range(100), *[1, 2, 3] * 20_000, 1, 9], np.int64)
    assert find_runs(words) == [(100, 60_001, 3)]
    assert find_runs(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]


def test_documents(spark):
    """Odd rows, made up for the test, and neighbours that repeat each other's words."""
    texts = [None, "", " \t\n", "no no no", "no no no no no no", "x y " * 5 + "z", "a b " * 3 + "a b a",
             "end end end", "end end end", "one\ttwo\none  two one\x0btwo one\r\ntwo tail", "w" * 100_000]
    rows = [(i % 9 or None, text, "kept away") for i, text in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(1)).collect()
    assert [r.doc_id for r in got] == [doc for doc, _, _ in rows]
    for r, text in zip(got, texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = brute_runs(words, 4, 6)
        assert [tuple(run) for run in r.runs] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
