"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` applies
all of them, writing every stage's result to the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.llm import decontamination, line_dedup, near_dedup, packing, queries
from tillwatch.llm.text import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(queries.quality_model(spark, sf_dir).score(F.col("text")) >= queries.LEAST_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text")))  # never null, and apart for rows that share an id
    found = decontamination.contamination(keyed, queries.table(spark, sf_dir, "benchmark"), id_col="key").where("contaminated").select("key")
    return keyed.join(found, "key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file(packing.TOKENIZER)))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
