"""All stages over a few documents made up for the test."""

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")
WORDS = "the house by the river was old and quiet so people liked to walk there in summer with their children".split()


def prose(seed, n=120):
    return "\n".join(" ".join(WORDS[(seed * 7 + i * j + j) % len(WORDS)] + ("" if j % 5 else str(seed * 31 + i))
                              for j in range(12)) + "." for i in range(n // 12))


def test_each_stage_keeps_clean_documents_and_their_columns(spark, scratch):
    good = {i: prose(i) for i in range(40)}
    junk = {100 + i: "BUY $$$ NOW!!! " * 30 + f"{i}" for i in range(40)}
    odd = {200: good[3], 201: good[4].replace("river", "lake", 1), 202: None, 203: "",
           204: prose(77) + "\nWrite to Mr. Kowalski, kowalski@mail.example, about this offer of ours today."}
    texts = good | junk | odd
    rows = [(i, t, len(t or ""), 77, 78, 79) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, n_lines int, n_kept int, n_replaced int")
    labels = [(i, int(i < 100)) for i in (*good, *junk)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "n_chars", "n_lines", "n_kept", "n_replaced"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert {(r.n_lines, r.n_kept, r.n_replaced) for r in kept[name].values()} == {(77, 78, 79)}
        assert all(r.n_chars == len(r.text or "") for r in kept[name].values())
        assert set(good) <= set(kept[name])
    assert not set(junk) & set(kept["quality classifier"])
    assert not {200, 201} & set(kept["n-gram Jaccard join"])
    assert "kowalski" in kept["n-gram Jaccard join"][204].text and "owalski" not in kept["PII surrogates"][204].text
    assert all(kept["PII surrogates"][i].text == text for i, text in good.items())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert {r.doc_id for r in pieces} == set(kept["PII surrogates"]) and max(r.offset + r.length for r in pieces) <= 2048


def test_sequences_hold_the_tokens_of_all_documents(spark, scratch):
    texts = {1: prose(1), 2: None, 3: "", 4: prose(2, 6000), 5: "a few words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert all(len(r.ids) == 4 * r.length for r in pieces)
    tokenizer = Tokenizer.from_file(corpus_pipeline.vocabulary_path("byte_bpe_50k.json"))
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r.piece, r.ids) for r in pieces if r.doc_id == doc)
        assert b"".join(x for _, x in own) == np.array(ids, "<u4").tobytes()
