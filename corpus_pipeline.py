"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Stage outputs are materialized to shared storage, so losing an executor never reruns a whole stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.encoding import round_trip
from wattledger.llm.jaccard import drop_near_duplicates
from wattledger.llm.queries import (
    MIN_QUALITY,
    build_quality_model,
    load_tokenizer_model,
)
from wattledger.llm.secret_scan import find_secrets, mask_secrets
from wattledger.runtime import materialize_as_parquet
from wattledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as an empty string."""
    return docs.filter(build_quality_model(docs, sf_dir).score("text") >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and recompute `n_chars`. Null text stays null."""
    masked_df = docs.withColumn("text", mask_secrets(col("text"), find_secrets("text")))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids` (empty for null text) and flag lossless round trips."""
    encoded_df = docs.withColumn("ids", round_trip("text", load_tokenizer_model(spark)))
    ids = encoded_df["ids"]["ids"]
    decoded = encoded_df["ids"]["decoded"]
    is_lossless = decoded == coalesce("text", lit(""))
    columns = {"ids": ids, "n_tokens": size(ids).cast("long"), "lossless": is_lossless}
    return encoded_df.withColumns(columns).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_near_duplicates", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
