"""Detect benchmark contamination in documents by word-level approximate matching.

If an item occurs with at most k edits, at least one of any k + 1 segments matches exactly. Segments
are used as exact-match seeds, and only the windows around seed hits are verified, using the
bit-parallel algorithm of Myers (1999). There are no false negatives within the edit budget.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline_outer,
    isnotnull,
    octet_length,
    pmod,
    xxhash64,
)

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    find_matching_indices,
    ranges,
    run_offsets,
    strings_to_buffers,
    strings_from_buffers,
)
from wattledger.llm.tasks import map_texts, sanitize_text
from wattledger.llm.words import hash_strings, split_words
from wattledger.runtime import materialize_as_parquet

ERROR_PERCENT = 20
ITEM_BYTES_PER_PASS = 16 << 20
SEED_WORDS = 8

_FILTER_BITS = 22
_LEAKS = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int64()}))
_SIGN_OR_UNSPACED_LETTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)
_ASCII_SIGNS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SIGNS_TO_SPACES = bytes.maketrans(_ASCII_SIGNS, b" " * len(_ASCII_SIGNS))


def find_contamination(
    documents: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Return `doc_id`, `item_id` and the minimum `edits` for each item found in a document.

    An item (`item_id`, `text`) matches with up to `error_percent` of its words (rounded down)
    substituted, inserted or deleted. Case, punctuation and whitespace are ignored. Texts that are
    null or have no words never match. Rows with the same id, including null, count as one document
    or item.

    Items are broadcast in batches of about `ITEM_BYTES_PER_PASS`. Documents are scanned once per
    batch and never shuffled.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie between 0 and 99")
    items = items.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_passes = item_bytes // ITEM_BYTES_PER_PASS + 1
    batch_id = pmod(xxhash64("item_id", "text"), num_passes)
    batch_matches = (
        _search(documents, items.filter(batch_id == i), error_percent)
        for i in range(num_passes)
    )
    matches = reduce(DataFrame.union, batch_matches)
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    flagged_ids = find_contamination(documents, items, error_percent).select("doc_id")
    return documents.join(
        flagged_ids, documents["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "anti"
    )


def _search(documents: DataFrame, items: DataFrame, error_percent: int) -> DataFrame:
    item_table = items.toArrow()
    index = documents.sparkSession.sparkContext.broadcast(
        ItemIndex(
            item_table["item_id"].to_pylist(),
            item_table["text"].combine_chunks(),
            error_percent,
        )
    )
    matches_col = map_texts(
        "text",
        lambda texts: index.value.search(texts),
        "array<struct<item_id:long,edits:long>>",
    )
    try:
        matches = documents.select("doc_id", inline_outer(matches_col)).filter(
            isnotnull("edits")
        )
        return materialize_as_parquet(matches)
    finally:
        index.destroy()


class ItemIndex:
    """Inverted index of item segments, keyed by the hash of their first `SEED_WORDS` words."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, error_percent: int):
        self._item_ids = item_ids
        self._words, self._offsets = hash_normalized_words(texts)
        lengths = np.diff(self._offsets)
        self._budgets = lengths * error_percent // 100
        num_segments = np.minimum(self._budgets + 1, lengths)
        items = np.repeat(np.arange(len(lengths)), num_segments)
        segment_idx = ranges(0, num_segments)
        starts, ends = (
            (segment_idx + i) * lengths[items] // num_segments[items] for i in (0, 1)
        )
        widths = np.minimum(ends - starts, SEED_WORDS)

        self._seeds = {}
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        for width, hashes in _window_hashes(self._words, set(widths.tolist())):
            seed_items = items[widths == width]
            seeds = hashes[self._offsets[seed_items] + starts[widths == width]]
            order = np.lexsort((seed_items, seeds))
            order = order[run_offsets(seeds[order], seed_items[order])[:-1]]
            self._seeds[width] = seeds[order], seed_items[order]
            self._maybe[_filter_slots(seeds)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with their minimum edit distances."""
        words, offsets = hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, hits in self._hits(words, offsets):
            for item_idx, positions in hits.items():
                edits = self._verify(
                    item_idx,
                    words[offsets[text_idx] : offsets[text_idx + 1]],
                    positions,
                )
                if edits <= self._budgets[item_idx]:
                    matches[text_idx].append((self._item_ids[item_idx], edits))
        return pa.array(matches, _LEAKS)

    def _hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """Yield the index of each text with seed hits, and the hit positions grouped by item."""
        hits_by_text = defaultdict(list)
        for width, hashes in _window_hashes(words, self._seeds):
            seeds = self._seeds[width][0]
            starts = np.flatnonzero(self._maybe[_filter_slots(hashes)])
            starts = starts[
                seeds.take(np.searchsorted(seeds, hashes[starts]), mode="clip")
                == hashes[starts]
            ]
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            bounds = run_offsets(text_indices)
            for text_idx, hit_starts in zip(
                text_indices[bounds[:-1]].tolist(), np.split(starts, bounds[1:-1])
            ):
                hits_by_text[text_idx].append(
                    (width, hashes[hit_starts], hit_starts - offsets[text_idx])
                )
        for text_idx, hits_by_width in hits_by_text.items():
            hits = defaultdict(list)
            for width, hashes, positions in hits_by_width:
                seeds, seed_items = self._seeds[width]
                seed_idx, hit_idx = find_matching_indices(seeds, hashes)
                for item_idx, position in zip(
                    seed_items[seed_idx].tolist(), positions[hit_idx].tolist()
                ):
                    hits[item_idx].append(position)
            yield text_idx, hits

    def _verify(self, item_idx: int, words: np.ndarray, positions: list[int]) -> int:
        pattern = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        radius = len(pattern) + self._budgets[item_idx]
        positions = np.sort(positions)
        clusters = np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
        )
        windows = (
            words[max(0, cluster[0] - radius) : cluster[-1] + radius]
            for cluster in clusters
        )
        return min(fewest_edits(pattern, window.tolist()) for window in windows)


def fewest_edits(pattern: list, text: Iterable) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of `text`.

    The bit vectors `vp` and `vn` mark the positive and negative vertical deltas in a column of the
    distance matrix. `hp` and `hn` mark the horizontal deltas, and `d0` the zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return their hashes and per-text offsets.

    In scripts that are written without spaces, each character is a word.
    """
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SIGN_OR_UNSPACED_LETTER, r" \1 "
    )
    data, offsets = strings_to_buffers(spaced)
    normalized = np.frombuffer(data.tobytes().translate(_SIGNS_TO_SPACES), np.uint8)
    words, offsets = split_words(strings_from_buffers(normalized, offsets))
    return hash_strings(words), offsets


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _window_hashes(
    words: np.ndarray, widths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all word n-grams of that length."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + words[width - 1 :]
        if width in widths:
            yield width, hashes
