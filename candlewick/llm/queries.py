"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import stored
from candlewick.llm.decontamination import measure_contamination
from candlewick.llm.extraction import extract_main_text
from candlewick.llm.jaccard import jaccard_join
from candlewick.llm.mixing import plan_mix, cyclic_weights
from candlewick.llm.phrase_index import build_index
from candlewick.llm.quality import QualityModel, quality_score, train_quality_model
from candlewick.llm.range_join import cosine_range_join
from candlewick.llm.repeats import remove_repeats
from candlewick.llm.sharding import shard_documents
from candlewick.llm.token_shards import write_token_shards
from candlewick.llm.tokenizing import load_vocabulary
from candlewick.sources.folders import create_scratch_folder
from candlewick.sources.inputs import input_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out for evaluating the classifier."""
    return F.expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)")


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word overlap with the benchmark items, based on matching ten-word passages."""
    index = stored(build_index(read_table(spark, data_dir, "documents")))
    return measure_contamination(index, read_table(spark, data_dir, "benchmark")).drop(
        "item_ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every 100-byte substring that occurred earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at a cosine similarity threshold of 0.9."""
    return cosine_range_join(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids, and return the location of each sequence.

    The shards are written to a scratch directory that exists until the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    return write_token_shards(
        docs, load_vocabulary(VOCABULARY_FILE), create_scratch_folder(spark, "tokens")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix the size of the corpus, capped at three epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(spark, fit_quality_model(docs, data_dir), docs["text"])
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    ``law`` names the metric being balanced. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    assignments = shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
    return assignments.selectExpr(*columns)
