"""Run the corpus operators with production settings on a folder of Parquet tables.

documents      doc_id, text, source
labels         doc_id, quality (1 for high-quality text)
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.chat import format_conversations
from farelake.llm.classifier import sample_labelled_documents, train_classifier
from farelake.llm.decontamination import find_leaks, flag_leaks
from farelake.llm.expressions import null_to_empty, word_count
from farelake.llm.jaccard import JaccardJoin
from farelake.llm.mixing import assign_cyclic_weights, plan_mix
from farelake.llm.pii import replace_entities
from farelake.llm.quality_rules import RatioModel, fit_ratio_model, evaluate_quality
from farelake.llm.sharding import assign_shards
from farelake.llm.tables import DocumentLookup, materialise
from farelake.llm.token_lengths import length_histogram, length_profile
from farelake.llm.warc import build_page_index, read_archives, write_archives
from farelake.scratch import resolve_output_path
from farelake.sources.paths import LakePath

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5
MIN_GOOD_SCORE = 0.3
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
SURROGATE_KEY_CONF = "spark.farelake.surrogates.secret"
# This key is public, so use it for demos only.
DEMO_KEY = "farelake trial key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (LakePath(spark, folder) / f"{name}.parquet").literal_glob
    )


def stored_size(text_column: str) -> Column:
    """Return a text's size in bytes when stored in a shard, including its terminator."""
    return F.octet_length(null_to_empty(text_column)).cast("long") + 1


def ratio_model_from_labels(documents: DataFrame, labels: DataFrame) -> RatioModel:
    """Fit a likelihood ratio model of the documents labelled high-quality against all documents."""
    texts = documents.select("doc_id", "text")
    trusted_ids = DocumentLookup(
        labels.filter(F.col("quality") == 1).select("doc_id"), ["doc_id"]
    )
    return fit_ratio_model(trusted_ids.joined_to(texts, "left_semi"), texts)


def word_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix with the corpus word count as its budget, assigning SOURCE_WEIGHTS round-robin."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mix(documents, weights, length=word_count("text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in eight shards balanced by bytes, co-locating identical texts."""
    text = null_to_empty("text")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = materialise(metadata)
    sharded = assign_shards(
        rows, SHARDS, size=rows.size, group=rows.text_hash, order=rows.doc_id
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the SOURCE_WEIGHTS mix, with repeats."""
    plan = word_mix_plan(read_table(spark, folder, "documents"))
    doc_id = F.col("id").alias("doc_id")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        doc_id, "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_length_profile(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return a token count histogram with suffix sums. The default vocabulary is in TOKENIZER_DIR."""
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return length_profile(
        length_histogram(read_table(spark, folder, "documents"), tokenizer_path)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    documents = read_table(spark, folder, "documents")
    leaks = find_leaks(documents, read_table(spark, folder, "benchmark"))
    return flag_leaks(documents.select("doc_id"), leaks)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high-quality, holding out one of five folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    model = train_classifier(
        sample_labelled_documents(documents, labels.dropna()), label_column="quality"
    )
    score = model.probabilities(spark, "text")[1].alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key set in SURROGATE_KEY_CONF."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(documents, spark.conf.get(SURROGATE_KEY_CONF, DEMO_KEY))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    ).components()


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, folder, "conversations"))


def archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and build a page index."""
    archive_uri = resolve_output_path(spark, archive_path, "warc").uri
    write_archives(read_table(spark, folder, "pages"), archive_uri)
    return build_page_index(read_archives(spark, archive_uri))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, similarity to the high-quality set and pass/fail flags."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ratio_model_from_labels(documents, read_table(spark, folder, "labels"))
    return evaluate_quality(documents, model).drop("text")
