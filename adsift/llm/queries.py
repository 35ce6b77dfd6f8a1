"""The operators over whole tables with production settings, each a function of a
session and the folder that holds the tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm import (language_model, nearest, packing, pieces, quality, repeated_lines,
                        surrogates, target_sampling, text_groups, token_files, vector_groups,
                        web_archives)
from adsift.session import work_dir
from adsift.sources.tables import table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and returns, from the files read back, each
    document's place, length and checksum."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  vocabulary_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"),
                                  vocabulary_path("byte_bpe_50k.json"), end_id=0, capacity=2048)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, 2048).withColumn("length", F.col("length").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents for quality, learning from four of five labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out)
    model = quality.fit_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(
        model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a language model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = table(spark, data_dir, "documents").withColumn("train", ~held_out)
    return language_model.score_texts(documents).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all embeddings of equal label whose cosine is 0.93 or more."""
    return vector_groups.vector_groups(table(spark, data_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents whose sets of five-word runs are similar to 0.8 or more."""
    return text_groups.text_groups(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents with a SentencePiece model, verifies the ids and decodes them."""
    return pieces.encode_documents(table(spark, data_dir, "documents"),
                                   vocabulary_path("piece_bpe_32k.model")).select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "verified", "restored")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each line only where it occurs first."""
    return repeated_lines.drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_kept", "text")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.  The key is that of the setting
    `spark.adsift.surrogateKey`; without it, surrogates differ from run to run."""
    key = spark.conf.get("spark.adsift.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), key).select(
        "doc_id", "text", "n_replaced")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a twentieth of all documents, in proportion to their likeness to the benchmark."""
    return target_sampling.draw_like_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and returns, from the files read back, each page's
    size, digest and place of its payload."""
    path = work_dir(spark, "web-archives")
    pages = table(spark, data_dir, "pages")
    web_archives.write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")

    return web_archives.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
