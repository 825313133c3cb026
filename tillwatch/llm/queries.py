"""Corpus queries over a data folder: each reads its tables, runs one operator and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwatch.llm import (class_model, decontamination, exact_search, line_dedup, near_dedup, packing, pieces, quality,
                           substring_dedup, token_counts)
from tillwatch.session import ship_package

#: Documents with a lower score are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    # Texts are long: fewer rows at a time keep the Python workers small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost as boilerplate, and a digest of what is left."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates by runs of four words, and whether it is the one to keep."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words=4)


def _remainder(column: str, modulus: int) -> Column:
    """A fixed split of rows by their id: the checksum of its text form, modulo a number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A model learnt from four fifths of the labelled documents."""
    labels = table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0)
    return quality.train_quality(table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is of good quality, and whether the model could not have learnt from it."""
    score = quality_model(spark, data_dir).score(F.col("text"))
    return table(spark, data_dir, "documents").select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in training sequences of 2048 tokens, with a checksum of its token ids."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), tokenizer_file(packing.TOKENIZER))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return exact_search.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it has more than 512 tokens."""
    tokens = token_counts.token_count(F.col("text"), tokenizer_file(token_counts.TOKENIZER))
    return table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > 512)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many pieces it has, and digests of their ids and of the text decoded from them."""
    found = pieces.encode_texts(table(spark, data_dir, "documents"), tokenizer_file(pieces.TOKENIZER))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it had and lost to earlier documents, and a digest of what is left."""
    cleaned = substring_dedup.drop_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability under a class model and a single-word model of six sevenths of the corpus."""
    held_out = _remainder("doc_id", 7) == 2
    model, scores = class_model.train_and_score(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.words.total).cast("long").alias("train_tokens"), "base_score", "score")
