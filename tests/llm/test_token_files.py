import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adsift.llm import queries, token_files
from tests.llm.test_packing import ODD_TEXTS, whole_text_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))), max_size=5))
def test_streams_round_trip_also_when_joined(lists):
    streams = [token_files.pack_values(np.array(x, np.uint32)) for x in lists]
    for x, (control, data) in zip(lists, streams):
        assert len(control) == -(-len(x) // 4)
        assert token_files.unpack_values(control, data)[:len(x)].tolist() == x
    joined = token_files.unpack_values(b"".join(c for c, _ in streams), b"".join(d for _, d in streams))
    assert joined.tolist() == [v for x in lists for v in [*x, *[0] * (-len(x) % 4)]]


def test_files_return_every_document_in_order(spark, scratch):
    rows = [(i * 7 % 12, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5)
    token_files.write_token_files(docs, f"{scratch}/files", VOCABULARY, 2)
    got = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    for r, (doc, _, _), ids in zip(got, want, whole_text_ids([t for _, t, _ in want], VOCABULARY), strict=True):
        assert (r.doc_id, r.start, r.n_tokens) == (doc, start, len(ids) + 1)
        assert r.ids == np.array([*ids, 2], "<u4").tobytes()
        start += r.n_tokens
    ranked = [r.id for r in spark.read.parquet(f"{scratch}/files/ids").orderBy("rank").collect()]
    assert len(ranked) == len(set(ranked))


def test_no_documents_give_empty_files(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, f"{scratch}/files", VOCABULARY, 2)
    assert token_files.read_token_files(spark, f"{scratch}/files").collect() == []


def test_all_documents_match_their_texts(spark, sf):
    rows = queries.token_file_digests(spark, sf).orderBy("doc_id").collect()
    texts = [r.text for r in spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").collect()]
    start = 0
    for r, ids in zip(rows, whole_text_ids(texts, VOCABULARY), strict=True):
        data = np.array([*ids, 2], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) + 1, zlib.crc32(data))
        start += r.n_tokens
