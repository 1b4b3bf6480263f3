"""From a raw document table to training sequences, in four stages.

Documents without a recognisable language go; passages that an earlier document
holds are cut out; of near copies one document stays; the rest is packed into
sequences.  Each stage's result is written to the shared folder and read again by
the next, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, language_crf, line_alignment, packing
from shelfwise.session import cut

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words agree on a language; texts without letters and mixtures of many languages go."""
    labelled = language_crf.predict(docs, language_crf.learn(docs))
    return labelled.where((F.col("lang_pred") != language_crf.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; a document that has nothing else goes."""
    cleaned = line_alignment.drop_shared_lines(docs)
    return (cleaned.where("lines_removed = 0 or lines_left > 0")
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents but later near copies: of each component the one with the smallest id stays, and so do rows without an id."""
    copies = jaccard_join.jaccard_components(docs).groupBy("doc_id").agg(F.max("component_id").alias("first")).where("first < doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("known_language", known_language),
    ("without_shared_passages", without_shared_passages),
    ("without_near_copies", without_near_copies),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
