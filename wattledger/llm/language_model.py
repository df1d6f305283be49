"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman).

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Each text is
left-padded with enough BOS tokens to fill a history. All n-grams are counted, without pruning.
Counts are pre-aggregated within tasks and shuffled by the hash of the whole n-gram, so frequent
words and histories do not become hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from wattledger.llm.arrays import (
    hash_columns,
    mix64,
    row_sums,
    run_offsets,
    sort_with_indices,
)
from wattledger.llm.blocks import (
    BLOCKS,
    Columns,
    downcast_unsigned,
    pack_blocks,
    reduce_shards,
    estimate_num_shards,
    unpack_blocks,
)
from wattledger.llm.hash_tables import HashTable
from wattledger.llm.tasks import map_texts, prepare_session, text_slices, sanitize_text
from wattledger.llm.words import hash_strings, split_words
from wattledger.runtime import new_scratch_path
from wattledger.sources.folders import HadoopDirectory

ORDER = 3
SCORING_SLICE_BYTES = 2 << 20

_EOS_HASH = np.uint64(0)
_BEGIN, _FIRST_WORD = 1, 2
# Each n-gram below the highest order stores its count and four statistics about its successors:
# their total count, and the number of successors with a count of 1, 2, and 3 or more.
_NUM_METRICS = 5
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: references to its stored hash tables, plus corpus-level statistics."""

    vocabulary: HashTable
    grams: list[HashTable]
    discounts: list[np.ndarray]
    empty_history: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, text: Column | str) -> Column:
        """Return a struct of metrics for each text. Null or empty text is scored as EOS alone.

        `n_known` is how many of the `n_tokens` were seen in training. `score` is the log10
        probability, treating all out-of-vocabulary words as the same word, and `perplexity` is
        derived from it. `base_score` is a baseline from a unigram model with add-one smoothing.
        """
        return map_texts(text, self._score_texts, _SCORES_SCHEMA, SCORING_SLICE_BYTES)

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        hashes, tokens, offsets = _tokenize(texts)
        ids, counts = self.vocabulary.lookup(hashes)
        baseline_probs = (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        padded_tokens = _prepend_bos_tokens(tokens, offsets, len(self.grams))
        probs = self._probabilities(np.append(ids, _BEGIN), padded_tokens)
        score = row_sums(np.log10(probs[padded_tokens >= 0]), offsets)
        metrics = {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums((counts > 0)[tokens], offsets),
            "base_score": row_sums(np.log10(baseline_probs)[tokens], offsets),
            "score": score,
            "perplexity": 10 ** (-score / np.diff(offsets)),
        }
        return pa.record_batch(metrics).to_struct_array()

    def _probabilities(self, ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Interpolate from the uniform distribution up to the top order. `tokens` index `ids`."""
        metrics = self.grams[0].lookup(mix64(ids))
        uniform = np.full(len(ids), 1 / (self.distinct_tokens + 1))
        unigram = _interpolate(
            metrics[0], self.empty_history[:, None], self.discounts[0], uniform
        )
        probs = unigram[tokens]
        sequence = ids.astype(np.uint64)[tokens]
        keys = mix64(sequence)
        history_stats = metrics[1:, tokens]
        for n, (table, discounts) in enumerate(
            zip(self.grams[1:], self.discounts[1:]), start=1
        ):
            keys = mix64(keys[:-1] + sequence[n:])
            metrics = table.lookup(keys)
            backoff_probs = probs[n:]
            probs[n:] = _interpolate(
                metrics[0], history_stats[:, :-1], discounts, backoff_probs
            )
            history_stats = metrics[1:]
        return probs


def train_language_model(documents: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train on every row's `text`, including duplicates, and write the counts to shared storage.

    Null text is treated as empty. With no input rows, the model assigns every token probability 1.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    shards = estimate_num_shards(documents)
    uri = HadoopDirectory(spark, new_scratch_path(spark, "language-model")).uri
    texts = documents.select(sanitize_text("text").alias("text"))

    vocabulary = HashTable(f"{uri}/vocabulary", shards, width=2, key_bytes=8)
    word_counts = texts.mapInArrow(partial(_count_words, shards), BLOCKS)
    vocab_stats = reduce_shards(
        word_counts,
        shards,
        partial(_write_vocabulary_shard, vocabulary),
        "all long, kinds long",
    )
    vocab_stats = vocab_stats.agg(F.sum("all"), F.sum("kinds")).rdd
    [(train_tokens, distinct_tokens)] = vocab_stats.collect()
    # Free the word-count shuffle files now, or they stay on disk until the n-grams are counted.
    vocab_stats.cleanShuffleDependencies()

    ngram_tables = [
        HashTable(f"{uri}/order-{n}", shards, _NUM_METRICS if n < order else 1)
        for n in range(1, order + 1)
    ]
    counts = texts.mapInArrow(partial(_count_ngrams, vocabulary, order), BLOCKS)
    for n in range(order, 0, -1):
        counts = reduce_shards(
            counts, shards, partial(_write_ngram_shard, ngram_tables[n - 1], n), BLOCKS
        )
    counts.write.format("noop").mode("append").save()

    count_histogram = (
        spark.range(
            shards, numPartitions=min(shards, spark.sparkContext.defaultParallelism)
        )
        .mapInArrow(
            partial(_compute_count_of_counts, ngram_tables),
            "n long, seen long, kinds long",
        )
        .groupBy("n", least("seen", lit(5)))
        .agg(F.sum("kinds"), F.sum(col("kinds") * col("seen")))
    )
    count_of_counts, totals = np.zeros((2, order, 6))
    for n, count_bucket, *sums in count_histogram.collect():
        count_of_counts[n - 1, count_bucket], totals[n - 1, count_bucket] = sums
    return LanguageModel(
        vocabulary,
        ngram_tables,
        discounts=[
            _estimate_discounts(order_counts) for order_counts in count_of_counts
        ],
        empty_history=np.array(
            [
                totals[0].sum(),
                count_of_counts[0, 1],
                count_of_counts[0, 2],
                count_of_counts[0, 3:].sum(),
            ]
        ),
        train_tokens=train_tokens,
        distinct_tokens=distinct_tokens,
    )


def _interpolate(
    counts: np.ndarray,
    history_stats: np.ndarray,
    discounts: np.ndarray,
    backoff_probs: np.ndarray,
) -> np.ndarray:
    """Discount the counts, redistribute that mass by the lower-order model, and normalize."""
    backoff_mass = sum(
        discount * num_types
        for discount, num_types in zip(discounts[1:], history_stats[1:])
    )
    mass = counts - discounts[np.minimum(counts, 3)] + backoff_mass * backoff_probs
    return np.divide(
        mass, history_stats[0], out=backoff_probs.copy(), where=history_stats[0] > 0
    )


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using half the count if out of range."""
    counts = np.arange(4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            counts - (counts + 1) * scale * count_of_counts[1:5] / count_of_counts[:4]
        )
    return np.where((estimate > 0) & (estimate < counts), estimate, counts / 2)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    hashes = np.append(hash_strings(encoded.dictionary), _EOS_HASH)
    tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(hashes) - 1)
    return hashes, tokens, offsets + np.arange(len(offsets))


def _prepend_bos_tokens(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Left-pad each text with BOS tokens. They use index -1, so the BOS id must come last."""
    return np.insert(tokens, np.repeat(offsets[:-1], order - 1), -1)


def _sum_by_key(
    keys: np.ndarray, labels: Columns, metrics: Columns
) -> tuple[np.ndarray, list, list]:
    """Group by key and return the sorted distinct keys, their labels and their summed metrics."""
    keys, sort_indices = sort_with_indices(keys)
    bounds = run_offsets(keys)
    first_indices = sort_indices[bounds[:-1]]
    sums = [
        downcast_unsigned(row_sums(column[sort_indices], bounds)) for column in metrics
    ]
    return keys[bounds[:-1]], [column[first_indices] for column in labels], sums


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (
            _tokenize(batch["text"][text_slice])
            for text_slice in text_slices(batch["text"])
        )
        partial_counts = [
            (hashes, np.bincount(tokens)) for hashes, tokens, _ in tokenized
        ]
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        hashes, _, counts = _sum_by_key(hashes, [], [counts])
        yield pack_blocks(hashes, shards, [hashes, *counts])


def _write_vocabulary_shard(
    vocabulary: HashTable, shard: int, blocks: pa.Table
) -> pa.RecordBatch:
    """Write a vocabulary shard. Frequent words get small ids to keep n-gram blocks compact."""
    hashes, counts = unpack_blocks(blocks, 2)
    hashes, _, [counts] = _sum_by_key(hashes.astype(np.uint64), [], [counts])
    ranks = np.argsort(np.argsort(~counts, kind="stable"))
    ids = downcast_unsigned(_FIRST_WORD + ranks * vocabulary.shards + shard)
    vocabulary.write(shard, hashes, [ids, counts])
    return pa.record_batch({"all": [int(counts.sum())], "kinds": [len(counts)]})


def _count_ngrams(
    vocabulary: HashTable, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            hashes, tokens, offsets = _tokenize(batch["text"][text_slice])
            ids = downcast_unsigned(np.append(vocabulary.lookup(hashes)[0], _BEGIN))
            sequence = ids[_prepend_bos_tokens(tokens, offsets, order)]
            ends = np.flatnonzero(sequence != _BEGIN)
            words = [sequence[ends - lag] for lag in reversed(range(order))]
            yield _build_ngram_blocks(
                words, [np.ones(len(ends), np.uint8)], vocabulary.shards
            )


def _write_ngram_shard(
    table: HashTable, n: int, shard: int, blocks: pa.Table
) -> pa.RecordBatch:
    """Write a shard of n-grams and return partial aggregates for the next lower order.

    Each n-gram adds 1 to its suffix's continuation count and counts as a successor of its prefix.
    """
    columns = unpack_blocks(blocks, n + table.width)
    keys, words, metrics = _sum_by_key(
        hash_columns(columns[:n]), columns[:n], columns[n:]
    )
    table.write(shard, keys, metrics)
    if n == 1:
        return pack_blocks(keys[:0], table.shards, [keys[:0]])
    is_observed = metrics[0] > 0
    counts, words = metrics[0][is_observed], [column[is_observed] for column in words]
    zeros = np.zeros(len(counts), np.uint8)
    suffix_columns = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    prefix_columns = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    lower_order = [np.concatenate(pair) for pair in zip(suffix_columns, prefix_columns)]
    return _build_ngram_blocks(lower_order[: n - 1], lower_order[n - 1 :], table.shards)


def _build_ngram_blocks(
    words: Columns, metrics: Columns, shards: int
) -> pa.RecordBatch:
    """Aggregate by n-gram and pack into blocks, sorted by first word for better compression."""
    keys, words, metrics = _sum_by_key(hash_columns(words), words, metrics)
    _, sort_indices = sort_with_indices(words[0])
    return pack_blocks(
        keys[sort_indices],
        shards,
        [column[sort_indices] for column in (*words, *metrics)],
    )


def _compute_count_of_counts(
    tables: list[HashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for n, table in enumerate(tables, 1):
            metrics, num_ngrams = table.value_counts(shard)
            orders = np.full(len(num_ngrams), n)
            yield pa.record_batch(
                {"n": orders, "seen": metrics[:, 0], "kinds": num_ngrams}
            )
