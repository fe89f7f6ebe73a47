"""Ready-made jobs over a folder of training-data tables (documents, labels, benchmark, embeddings as Parquet).

Each takes ``(spark, folder)``, applies one operator to the whole table and returns a DataFrame.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm import bpe, credentials, decontaminate, embeddings, jaccard, katz, licenses, lines, quality, records, shards
from revmart.session import scratch_path

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``; a missing id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shards.shard_by_size(docs, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded sample of the labelled texts that may be learned from; a quarter of the documents is held out."""
    return quality.training_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(_remainder(4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by compression, and whether it is good enough to keep."""
    model = quality.fit(training_labels(spark, folder))
    scored = _table(spark, folder, "documents").select("doc_id", (_remainder(4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records with an offset index, then read both back."""
    out = scratch_path(spark, "token-records")
    records.write_records(_table(spark, folder, "documents"), f"{out}/records", _tokenizer("byte_bpe_50k.json"))
    records.build_index(spark, f"{out}/records").write.parquet(f"{out}/index")
    index = records.with_starts(spark.read.parquet(f"{out}/index"))
    doc_id = F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id")
    return index.select(doc_id, "start", "n_tokens", "ids_crc32", "file", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode the ids again; digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("coded.token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states or includes."""
    return _table(spark, folder, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the known forms, and all spans with those of random strings."""
    found = credentials.secrets(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        *(credentials.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in credentials.FORMS),
        F.sha2(credentials.spans_text(F.col("found"), credentials.FORMS), 256).alias("base_sha256"),
        credentials.spans_text(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds; clean documents have none."""
    found = decontaminate.leaks(F.col("text"), _table(spark, folder, "benchmark"))
    return _table(spark, folder, "documents").select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold; digests of what stays."""
    cleaned = lines.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    found = embeddings.link_embeddings(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model that learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_remainder(7) == 2).alias("held_out"))
    model = katz.train(docs.where("not held_out").select("text"), scratch_path(spark, "language-model"))
    return katz.score(docs, model).select(
        "doc_id",
        (_remainder(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
