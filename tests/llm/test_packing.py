import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adsift.llm import packing, queries

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with the odd cases: null, empty, spaces of all kinds, special tokens as text.
ODD_TEXTS = [None, "", " ", "\n\n  a\tb   c\x1c\x85d  ", "don't  stop<|endoftext|>now", "é" * 40,
             "x" * 5000, " ".join(f"w{i}" for i in range(3000)), "same", "same", "\r\n \r\n", "日本語 テキスト　です"]


def whole_text_ids(texts, path=VOCABULARY):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_lookup_gives_the_ids_of_whole_texts(name):
    from adsift.llm.subwords import SubwordEncoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    alphabet = "ab Zé́'1½ \n\t\r\x0b\x1c\x1d\x85  　​.,!<|>ΣςßİÅ😀"
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    for text, got, want in zip(texts, SubwordEncoder.from_file(path).encode(pa.array(texts)), whole_text_ids(texts, path)):
        assert got.tolist() == want, repr(text)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=40))
def test_plan_uses_every_piece_once_and_never_overfills(counts):
    wanted = np.zeros(65, np.int64)
    for length, n in counts.items():
        wanted[length] = n
    used, sequences = np.zeros(65, np.int64), 0
    for lengths, copies in packing.plan_sequences(wanted, 64):
        assert copies > 0 and sum(lengths) <= 64
        sequences += copies
        for n in lengths:
            used[n] += copies
    assert used.tolist() == wanted.tolist()
    tokens = int((wanted * np.arange(65)).sum())
    assert tokens / 64 <= sequences <= max(1, 2 * tokens / 64 + 1)


def test_plan_fills_gaps_exactly_with_one_two_and_three_pieces():
    counts = np.zeros(101, np.int64)
    for n in (60, 40, 70, 20, 10, 85, 5, 4, 6):
        counts[n] += 1
    assert sorted(sum(lengths) for lengths, _ in packing.plan_sequences(counts, 100)) == [100] * 3


def assert_packed(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return by_sequence


def test_odd_documents_are_cut_and_packed_whole(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, length int")
    pieces = packing.token_pieces(docs, VOCABULARY, 0, 100)
    rows = packing.pack(pieces.withColumnRenamed("piece", "row"), 100).collect()
    assert_packed(rows, 100)
    for doc, want in enumerate(whole_text_ids(ODD_TEXTS)):
        mine = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.row)
        assert [r.row for r in mine] == list(range(len(mine)))
        assert b"".join(r.ids for r in mine) == np.array([*want, 0], "<u4").tobytes()
        assert all(r.length == 100 for r in mine[1:])


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.token_pieces(docs, VOCABULARY, 0, 100), 100).collect() == []


def test_all_documents_fill_their_sequences(spark, sf):
    rows = queries.packed_sequences(spark, sf).collect()
    sequences = assert_packed(rows, 2048)
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 2048 + 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:50]:
        ids = np.array([*whole_text_ids([texts[r.doc_id]])[0], 0], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
