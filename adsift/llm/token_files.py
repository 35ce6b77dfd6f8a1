"""Token files: documents as ids in a compact byte-aligned code.

Ids are renumbered by frequency over all documents, so that the commonest 256
take one byte.  Each value takes one to four bytes in a data stream; its length
is two bits in a separate control stream (the Stream VByte layout of Lemire,
Kurz and Rupp, 2018).  With the lengths apart from the data, numpy decodes
whole batches by table lookup, without a loop over values.

A token-file folder holds two Parquet tables, so any store that Spark can use
will do and a task that is lost leaves no half-written file:

- `ids`: the vocabulary in order of frequency (`rank`, `id`);
- `documents`: one row per document, in ascending `doc_id` order over the part
  files, with `n_tokens` and the `control` and `data` streams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.subwords import encoded_batches, small_batches
from adsift.session import stored

# For each control byte: the four lengths, where each value starts, and their sum.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TOTALS = _LENGTHS.sum(axis=1)
_MASKS = (256 ** _LENGTHS.astype(np.uint64) - 1).astype(np.uint32)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of unsigned 32-bit values.  The last control byte is filled up
    with zeros, which are stored as values too."""
    values = np.pad(values.astype("<u4"), (0, -len(values) % 4))
    extra = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    a, b, c, d = extra.reshape(-1, 4).T
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    return (a | b << 2 | c << 4 | d << 6).tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes) -> np.ndarray:
    """The values of `pack_values`, with the zeros that fill the last control byte.
    Streams may be joined end to end first; each one's values start a new group of four."""
    codes = np.frombuffer(control, np.uint8)
    totals = _TOTALS[codes]
    starts = (np.cumsum(totals) - totals)[:, None] + _OFFSETS[codes]
    padded = bytes(data) + b"\0\0\0"
    at_each_byte = np.ndarray((len(padded) - 3,), "<u4", padded, strides=(1,))
    return (at_each_byte[starts] & _MASKS[codes]).ravel()


def _token_ids(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    def encode(batches):
        for batch, ids in encoded_batches(batches, tokenizer_path, end_id):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(
                [x.astype("<u4").tobytes() if x.max() > 0xFFFF else x.astype("<u2").tobytes()
                 for x in ids], pa.binary()), "wide": pa.array([bool(x.max() > 0xFFFF) for x in ids])})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id bigint, ids binary, wide boolean")


def _values(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4" if wide else "<u2")
            for x, wide in zip(batch["ids"].to_pylist(), batch["wide"].to_pylist())]


def _ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids in use, the commonest first.  One row per id of the vocabulary reaches
    the driver, however many documents there are."""
    def count(batches):
        counts = np.zeros(0, np.int64)
        for batch in small_batches(batches, "ids"):
            more = np.bincount(np.concatenate(_values(batch)))
            counts, more = sorted((counts, more), key=len, reverse=True)
            counts[:len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(counts[used])})

    totals = tokens.select("ids", "wide").mapInArrow(count, "id bigint, n bigint") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return totals.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every whole text of `documents` (`doc_id`, `text`) and writes token files
    to the new folder `path`.

    A null text counts as empty; each document ends with `end_id`.  Every row is kept:
    rows with equal ids stand side by side, rows without an id stand first.
    """
    spark = documents.sparkSession
    tokens = stored(_token_ids(documents, tokenizer_path, end_id), "token-ids")
    ids = _ids_by_frequency(tokens)
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))

    def pack(batches):
        start = 0
        for batch in small_batches(batches, "ids"):
            values = _values(batch)
            streams = [pack_values(ranks[x]) for x in values]
            n = np.fromiter(map(len, values), np.int64, len(values))
            ends = start + np.cumsum(n)
            start = int(ends[-1])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "start_in_part": pa.array(ends - n),
                "n_tokens": pa.array(n), "control": pa.array([c for c, _ in streams], pa.binary()),
                "data": pa.array([d for _, d in streams], pa.binary())})

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        pack, "doc_id bigint, start_in_part bigint, n_tokens bigint, control binary, data binary"
    ).withColumn("part", F.spark_partition_id()) \
        .write.option("compression", "zstd").parquet(f"{path}/documents")
    spark.createDataFrame([(rank, int(i)) for rank, i in enumerate(ids)], "rank int, id bigint") \
        .coalesce(1).write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token-file folder: `doc_id`, `start` (the number of ids of all
    documents before it), `n_tokens` and `ids`, little-endian unsigned 32-bit integers."""
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/ids").orderBy("rank").collect()],
                   "<u4")
    schema = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary"

    def unpack(batches):
        for batch in small_batches(batches, "data"):
            n = batch["n_tokens"].to_numpy()
            values = ids[unpack_values(b"".join(batch["control"].to_pylist()),
                                       b"".join(batch["data"].to_pylist()))]
            padded = -(-n // 4) * 4
            starts = np.cumsum(padded) - padded
            columns = {name: batch[name] for name in batch.schema.names[:4]}
            yield pa.record_batch(columns | {"ids": pa.array(
                [values[s:s + k].tobytes() for s, k in zip(starts, n)], pa.binary())})

    documents = spark.read.parquet(f"{path}/documents")
    # One row per part file, so that only file totals are summed in one place.
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return documents.select("doc_id", "part", "start_in_part", "n_tokens", "control", "data") \
        .mapInArrow(unpack, schema).join(F.broadcast(parts), "part") \
        .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                "n_tokens", "ids")
