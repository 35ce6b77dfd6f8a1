"""From crawled documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as written to Parquet, and
returns those that it keeps, with the columns of `documents`.  The last stage returns the
documents' pieces: their token ids and their places in training sequences.

The folder of the tables also holds `labels`, from which the first stage learns.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm import packing, quality, repeated_lines, surrogates, text_groups
from adsift.llm.queries import vocabulary_path
from adsift.session import stored
from adsift.sources.tables import table


def _with_own(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text`, and all columns but the text together as `own`, out of reach of an
    operator's new columns."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("own"))


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that `docs` had before `_with_own`, with the changed text and, if there,
    its length as `n_chars`."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return changed.select(*(new.get(c, F.col("own")[c]).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier takes for junk.  A null text counts as empty."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that occur earlier, and documents of which nothing is left.  Null and empty
    texts stay."""
    changed = repeated_lines.drop_repeated_lines(_with_own(docs))
    return _as_documents(changed.where("n_kept > 0 or n_lines = 0"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies.  Texts without words, null ones
    too, are no copies of each other."""
    others = text_groups.text_groups(docs).where("doc_id <> group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates, with a key that is kept nowhere.  All documents stay."""
    return _as_documents(surrogates.replace_personal_data(_with_own(docs), secrets.token_hex(32)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into pieces and places them in sequences of 2048 tokens.  A sequence
    is the `ids` of its pieces (little-endian unsigned 32-bit integers) by `offset`.  Null and
    empty texts are one end token."""
    pieces = packing.token_pieces(docs, vocabulary_path("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packing.pack(pieces, 2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("PII surrogates", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents`, each to what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
