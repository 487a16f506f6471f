"""Build a sharded training mix from raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables, and returns the documents for the next stage. The final stage adds
the `shard` and `slot` columns. Extra columns pass through unchanged, and empty input produces
empty output.

    spark-submit corpus_pipeline.py TABLE_FOLDER NEW_OUTPUT_FOLDER [--stage-path FOLDER]
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import drop_leaks, find_leaks
from farelake.llm.expressions import null_to_empty
from farelake.llm.jaccard import JaccardJoin
from farelake.llm.mixing import apply_mix
from farelake.llm.quality_rules import filter_by_quality
from farelake.llm.queries import (
    SHARDS,
    ratio_model_from_labels,
    read_table,
    stored_size,
    word_mix_plan,
)
from farelake.llm.sharding import assign_shards, write_shards
from farelake.llm.tables import load_or_materialise
from farelake.scratch import resolve_output_path
from farelake.session import get_spark_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those dissimilar to documents labelled as good."""
    model = ratio_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest doc_id.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for any doc_id whose text contains a benchmark item. Null texts are kept."""
    return drop_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Null counts as a source."""
    return apply_mix(docs, word_mix_plan(docs))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including repeats, balancing shards by byte size.

    Null text is treated as an empty string.
    """
    size = stored_size("text")
    group_key = null_to_empty("text")
    return assign_shards(
        docs, SHARDS, size=size, group=group_key, order=F.col("doc_id")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str, stage_path: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet.

    Reusing the `stage_path` of an earlier run resumes after its last completed stage, so use a new
    path whenever the input tables change.
    """
    stage_root = resolve_output_path(spark, stage_path, "stages")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_materialise(
            stage_root / name, partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Build a sharded training mix from documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--stage-path", help="keep the stages' results here, to resume from them"
    )
    arguments = parser.parse_args()
    write_shards(
        run(get_spark_session(), arguments.tables, arguments.stage_path),
        arguments.output,
    )
