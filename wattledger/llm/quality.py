"""A quality classifier based on learned subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps that vector to probabilities for labels 0 and 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from wattledger.llm.tasks import map_texts, prepare_session, text_slices, sanitize_text
from wattledger.llm.words import code_points, hash_strings, split_words

BUCKET_BITS = 19
CHARACTER_NGRAMS = (3, 4)
DIMENSIONS = 8
STEPS = 12_000
OUTPUT_RATE = 0.02
# This learning rate is high because each embedding gets only about 1/1000 of a text's gradient.
EMBEDDING_RATE = 6.0
SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 16 << 20

_WORD_BOUNDARY = ord(" ")
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A trained 2 MB classifier: per-bucket coefficients and a bias for the log-odds of label 1."""

    leanings: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null text or text with no words uses only the bias."""
        broadcast_coefs = SparkSession.active().sparkContext.broadcast(self.leanings)
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                (1 + np.tanh((Features(texts).means(broadcast_coefs.value) + bias) / 2))
                / 2
            )

        return map_texts(text, predict_proba, "double")


@dataclass(frozen=True)
class Network:
    """An embedding per hash bucket, plus the softmax layer's weights and biases for both labels."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def folded(self) -> QualityModel:
        """Fold the weights into the embeddings. Averaging is linear, so scores are unchanged."""
        coefs = self.embeddings @ (self.weights[1] - self.weights[0])
        return QualityModel(coefs, float(self.biases[1] - self.biases[0]))


class Features:
    """Hashed features for a batch of texts. Each distinct word is featurized only once."""

    def __init__(self, texts: pa.Array):
        words, self._offsets = split_words(texts)
        encoded = words.dictionary_encode()
        self._words = encoded.indices.to_numpy()
        hashes = hash_strings(encoded.dictionary)
        self._parts = [(_hash_to_bucket(hashes), np.arange(len(hashes) + 1))]
        self._parts += _character_ngrams(encoded.dictionary)

        # Bigrams use the difference of two hashes, so all repeated-word bigrams share one feature.
        hashes = hashes[self._words]
        prev_hashes = np.append(np.uint64(0), hashes)
        prev_hashes[self._offsets] = 0
        self._pairs = _hash_to_bucket(mix64(hashes - prev_hashes[:-1]))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over each text's features."""
        sums = sum(
            row_sums(values[buckets], offsets) for buckets, offsets in self._parts
        )
        counts = sum(np.diff(offsets) for _, offsets in self._parts) + 1
        total = row_sums(
            sums[self._words].astype(np.float64) + values[self._pairs], self._offsets
        )
        return total / np.maximum(row_sums(counts[self._words], self._offsets), 1)

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct buckets and their counts."""
        word_slice = slice(*self._offsets[text_index : text_index + 2])
        words = self._words[word_slice]
        word_features = [
            buckets[ranges(offsets[words], offsets[words + 1] - offsets[words])]
            for buckets, offsets in self._parts
        ]
        buckets, counts = np.unique(
            np.concatenate([self._pairs[word_slice], *word_features]),
            return_counts=True,
        )
        return buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a classifier to predict `labels` (`doc_id`, `quality`) from the documents' `text`.

    A single task fits the model on a hash-based sample of whole texts, capped at `sample_rows` rows
    and `sample_bytes` bytes. Null ids and labels other than 0 and 1 are ignored, rows are
    deduplicated, and documents with missing or conflicting labels are dropped. With no labels,
    every score is 0.5.
    """
    sample = sample_labelled_documents(documents, labels, sample_rows, sample_bytes)
    prepare_session(documents.sparkSession)
    model_rows = (
        sample.repartition(1)
        .mapInArrow(_fit_sample, "leanings binary, bias double")
        .collect()
    )
    coef_bytes, bias = model_rows[0] if model_rows else (bytes(4 << BUCKET_BITS), 0.0)
    return QualityModel(np.frombuffer(coef_bytes, np.float32), bias)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    """Sample `text` and `quality` by lowest `draw` hash. Only the sampled text is shuffled."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn("draw", xxhash64("doc_id", "text"))
    sample = (
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .filter(col("bytes") <= sample_bytes)
        .distinct()
        .join(valid_labels, "doc_id")
        .orderBy("draw")
        .limit(sample_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes") <= sample_bytes)
    )
    return (
        texts.join(broadcast(sample), "draw")
        .select("draw", "text", "quality")
        .distinct()
    )


def fit(
    texts: pa.Array, labels: np.ndarray, steps: int = STEPS, seed: int = 0
) -> Network:
    """Minimize cross-entropy with SGD, using one text per step and linear learning rate decay."""
    bags = []
    for text_slice in text_slices(texts, _TRAINING_SLICE_BYTES):
        bags += map(
            Features(texts[text_slice]).bag, range(text_slice.stop - text_slice.start)
        )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((2, DIMENSIONS), np.float32)
    biases = np.zeros(2, np.float32)
    row_view = embeddings.view(f"V{4 * DIMENSIONS}").ravel()

    for step, example in enumerate(rng.integers(len(bags), size=steps) if bags else ()):
        buckets, counts = bags[example]
        frequencies = counts.astype(np.float32) / max(int(counts.sum()), 1)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = weights @ hidden + biases
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[labels[example]] -= 1
        gradient *= 1 - step / steps
        vectors -= np.dot(
            frequencies[:, None], EMBEDDING_RATE * (gradient @ weights)[None, :]
        )
        row_view[buckets] = vectors.view(row_view.dtype).ravel()
        weights -= OUTPUT_RATE * np.outer(gradient, hidden)
        biases -= OUTPUT_RATE * gradient
    return Network(embeddings, weights, biases)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        examples = pa.concat_batches(batches).sort_by("draw")
        model = fit(examples["text"], examples["quality"].to_numpy()).folded()
        yield pa.record_batch(
            {"leanings": [model.leanings.tobytes()], "bias": [model.bias]}
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _character_ngrams(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return buckets and per-word offsets for each n-gram length, including word boundaries."""
    chars, offsets = code_points(words)
    chars = np.insert(chars, offsets, _WORD_BOUNDARY)
    starts = offsets[:-1] + np.arange(len(words))
    lengths = np.diff(offsets) + 2
    hashes = np.ones(len(chars) + 1, np.uint64)
    features = []
    for n in range(1, max(CHARACTER_NGRAMS) + 1):
        hashes = (hashes[:-1] + chars[n - 1 :]) * GOLDEN_GAMMA
        if n in CHARACTER_NGRAMS:
            counts = np.maximum(lengths - n + 1, 0)
            features.append(
                (
                    _hash_to_bucket(hashes)[ranges(starts, counts)],
                    lengths_to_offsets(counts),
                )
            )
    return features
