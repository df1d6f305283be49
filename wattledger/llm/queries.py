"""Corpus jobs that take `(spark, data_dir)` and read from a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from wattledger.llm.chat import format_chats
from wattledger.llm.decontamination import find_contamination
from wattledger.llm.encoding import round_trip
from wattledger.llm.jaccard import find_near_duplicate_groups
from wattledger.llm.language_model import train_language_model
from wattledger.llm.main_text import extract_main_text
from wattledger.llm.pieces import read_model
from wattledger.llm.quality import QualityModel, train_quality_model
from wattledger.llm.search import quantize, top_inner_products
from wattledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wattledger.llm.token_counts import count_tokens
from wattledger.operators.joins import lookup
from wattledger.runtime import repartition_if_needed
from wattledger.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.7
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NEIGHBOURS = 5


def load_tokenizer_model(spark: SparkSession, model_dir: str | None = None) -> bytes:
    """Load the SentencePiece model from `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return read_model(
        spark, f"{model_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC-32 of `doc_id`.

    The result is null for a null id, so those rows are also excluded from training.
    """
    return crc32(col("doc_id").cast("string")) % num_folds == HELD_OUT_FOLD


def build_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the document quality classifier on the labels outside the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~held_out(QUALITY_FOLDS)))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping prefixes of longer conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    documents = _read_documents(spark, data_dir)
    return documents.select("doc_id", find_secrets("text").alias("secrets")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = _read_documents(spark, data_dir)
    return documents.select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        build_quality_model(documents, data_dir).score("text").alias("score"),
    ).withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    model = load_tokenizer_model(spark)
    documents = _read_documents(spark, data_dir)
    return documents.select("doc_id", round_trip("text", model).alias("of")).select(
        "doc_id",
        size("of.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("of.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("of.decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    return (
        _read_documents(spark, data_dir)
        .select(
            "doc_id",
            coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
            count_tokens("text", load_tokenizer_model(spark)).alias("n_tokens"),
        )
        .withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model of the corpus."""
    documents = _read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.filter(~is_held_out))
    return documents.select("doc_id", model.score("text").alias("of")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "of.n_tokens",
        "of.n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "of.base_score",
        "of.score",
        "of.perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item ids and minimum edit distance."""
    documents = _read_documents(spark, data_dir)
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    return lookup(documents.select("doc_id"), matches_by_doc, ["doc_id"]).select(
        "doc_id",
        isnotnull("edits").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("edits").alias("fewest_edits"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents linked to it."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))
