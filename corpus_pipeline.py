"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

``run(spark, folder)`` reads the tables documents, labels and benchmark from a folder of Parquet tables.  Each
stage's result is written to the session's shared checkpoint folder and read again by the next,
so a lost executor costs no more than the stage under way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm import bpe, decontaminate, jaccard, lines, quality
from revmart.llm.queries import training_labels
from revmart.llm.rows import like_input
from revmart.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier takes for good ones."""
    model = quality.fit(training_labels(spark, folder))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, copies counted once; n_chars is counted again."""
    cleaned = lines.drop_common_lines(docs, copies_once=True)
    return like_input(cleaned.withColumn("n_chars", F.length("text")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(decontaminate.leaks(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, in place of its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode_documents(docs, ranks).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
