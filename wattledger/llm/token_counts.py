"""Counting SentencePiece tokens by merging many words at once, rank by rank, in ragged arrays."""

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from wattledger.llm.arrays import lengths_to_offsets, ranges, row_sums
from wattledger.llm.pieces import Vocabulary
from wattledger.llm.tasks import BATCH_BYTES, map_texts
from wattledger.llm.words import code_points

WINDOW = 512
WORDS_AT_ONCE = 1 << 13

_UNKNOWN = 0


def count_tokens(text: Column | str, model: bytes) -> Column:
    """The number of tokens of a whole text, without begin or end ids; 0 for a null or empty one.

    `model` is a model file, as `read_model` returns it. Special tokens' names are ordinary text.
    """
    return map_texts(
        text, lambda texts: _get_token_counter(model).count(texts), "long", BATCH_BYTES
    )


class TokenCounter:
    """Counts the tokens of batches of texts inside a task.

    Symbols are numbered from 1, and 0 is any character that the model spells in bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        numbers = {piece: number for number, piece in enumerate(vocabulary.ids, 1)}
        self._never = len(numbers)
        self._ranks = np.array(
            [self._never, *map(vocabulary.ranks.get, numbers)], np.int64
        )
        self._widths = np.array([1, *map(len, numbers)])
        self._characters = np.zeros(0x110000, np.int32)
        merges = {}
        for piece, number in numbers.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = number
            for cut in range(1, len(piece)):
                if piece[:cut] in numbers and piece[cut:] in numbers:
                    merges[numbers[piece[:cut]] << 32 | numbers[piece[cut:]]] = number
        self._pairs = pd.Index(list(merges), np.int64)
        self._results = np.array([*merges.values(), _UNKNOWN], np.int32)
        self._window_widths = lru_cache(256)(self._token_widths)

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        words, offsets = self._vocabulary.pre_tokens(texts)
        counts = np.zeros(len(words.dictionary), np.int64)
        for start in range(0, len(counts), WORDS_AT_ONCE):
            some = slice(start, start + WORDS_AT_ONCE)
            counts[some] = self._count_words(words.dictionary[some])
        return pa.array(row_sums(counts[words.indices.to_numpy()], offsets))

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each sequence's lowest-rank pair, in all sequences at once, until none is left.

        Returns how many symbols survive in each, and the symbols of those that finished last.
        """
        survivors = lengths.copy()
        open_rows = np.arange(len(lengths))
        offsets = lengths_to_offsets(lengths)
        results = np.append(self._merged(symbols[:-1], symbols[1:]), _UNKNOWN)
        while True:
            results[offsets[1:] - 1] = _UNKNOWN
            order = self._ranks[results] << 32 | np.arange(len(symbols))
            lowest = np.minimum.reduceat(order, offsets[:-1])
            merging = lowest >> 32 != self._never
            if not merging.any():
                return survivors, symbols
            at = lowest[merging] & 0xFFFFFFFF
            kept = np.repeat(merging, lengths)
            kept[at + 1] = False
            symbols = symbols[kept]
            results = results[kept]
            at = at - offsets[:-1][merging]
            open_rows = open_rows[merging]
            lengths = lengths[merging] - 1
            survivors[open_rows], offsets = lengths, lengths_to_offsets(lengths)
            at += offsets[:-1]
            symbols[at] = results[at]
            results[at - 1] = self._merged(symbols[at - 1], symbols[at])
            results[at] = self._merged(symbols[at], symbols.take(at + 1, mode="clip"))

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._results[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _count_words(self, words: pa.Array) -> np.ndarray:
        points, offsets = code_points(words)
        symbols = self._characters[points]
        lengths = np.diff(offsets)
        further_bytes = np.searchsorted([0x80, 0x800, 0x10000], points, "right")
        counts = row_sums(further_bytes * (symbols == _UNKNOWN), offsets)
        short = np.flatnonzero(lengths <= WINDOW)
        if short.size:
            together = symbols[ranges(offsets[short], lengths[short])]
            counts[short] += self.merge(together, lengths[short])[0]
        for word in np.flatnonzero(lengths > WINDOW):
            counts[word] += self._count_long(
                symbols[offsets[word] : offsets[word + 1]], WINDOW
            )
        return counts

    def _count_long(self, symbols: np.ndarray, window: int) -> int:
        """Count a long word window by window, since merging it whole takes quadratic time.

        Each window starts at a token of the one before. If both agree on that token, all
        neighbours are compatible, which proves the result exact. If not, wider windows are tried.
        """
        count, start, shared = 0, 0, None
        while True:
            widths = self._window_widths(symbols[start : start + window].tobytes())
            if shared not in (None, widths[0]):
                return self._count_long(symbols, 2 * window)
            if start + window >= len(symbols):
                return count + len(widths)
            settled = len(widths) * 7 // 8
            if not settled:
                return self._count_long(symbols, 2 * window)
            count = count + settled
            start = start + sum(widths[:settled])
            shared = widths[settled]

    def _token_widths(self, packed_symbols: bytes) -> list[int]:
        symbols = np.frombuffer(packed_symbols, np.int32)
        return self._widths[self.merge(symbols, np.array([len(symbols)]))[1]].tolist()


@lru_cache(maxsize=2)
def _get_token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(Vocabulary.parse(model))
