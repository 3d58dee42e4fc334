"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output documents, and the input table directory. All stages but
the last preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows and empty
tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <new folder for the shards>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import queries
from candlewick.llm.corpus import stored
from candlewick.llm.decontamination import drop_contaminated
from candlewick.llm.jaccard import drop_near_duplicates
from candlewick.llm.mixing import apply_mix, plan_mix
from candlewick.llm.quality import filter_by_quality
from candlewick.llm.token_shards import write_token_shards
from candlewick.llm.tokenizing import load_vocabulary
from candlewick.session import build_session
from candlewick.sources.folders import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(
        docs, queries.fit_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target weight."""
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the binary shards and return their index. Without a ``folder``, they are kept only until the application exits."""
    return write_token_shards(
        docs,
        load_vocabulary(queries.VOCABULARY_FILE),
        folder or create_scratch_folder(spark, "tokens"),
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result as Parquet."""
    *transform_stages, (_, write_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and write the index alongside the shards."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new or empty folder for the shards")
    args = parser.parse_args()
    run(build_session(), args.tables, args.out).write.parquet(f"{args.out}/index")


if __name__ == "__main__":
    main()
