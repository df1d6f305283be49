"""SentencePiece decoding and linear-time BPE encoding by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that their concatenated text encodes to the same two tokens. Each prefix of a text therefore
has a unique last token: the piece that ends there and is compatible with the preceding last token.
Building the table of last tokens takes linear time, even for very long words.
"""

import math
import re
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wattledger.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    strings_to_buffers,
    strings_from_buffers,
)
from wattledger.llm.pieces import PieceKind, Vocabulary
from wattledger.llm.tasks import concat_slices, map_texts, prepare_session

IDS_PER_SLICE = 1 << 20
WORDS_AT_ONCE = 1 << 14
# Vectorization doesn't pay off for fewer words, so this many of the longest are encoded one by one.
LONGEST_WORDS = 32

_NO_PIECE = -1
_VERDICT_SLOTS = 4_194_301


def encode(text: Column | str, model: bytes) -> Column:
    """Encode a whole text as token ids, without BOS or EOS. Null or empty text has no tokens.

    `model` is a serialized model, as returned by `read_model`.
    """
    return map_texts(
        text, lambda texts: _get_encoder(model).encode(texts), "array<int>"
    )


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string, and a null or out-of-vocabulary id to the unknown
    piece. Each byte piece that isn't part of a valid UTF-8 sequence produces one U+FFFD.
    """
    prepare_session(SparkSession.active())

    def decode_batch(rows: pa.Array) -> pa.Array:
        starts = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())[:-1]
        bounds = run_offsets(starts // IDS_PER_SLICE).tolist()
        return concat_slices(
            [
                _get_decoder(model).decode(rows[start:end])
                for start, end in pairwise(bounds)
            ]
        )

    return arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, model: bytes) -> Column:
    """Encode and decode a text into a struct of `ids` and `decoded`. Null is treated as empty.

    Selecting both `encode` and `decode` of its result would make Spark encode each text twice.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _get_encoder(model).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_decoder(model).decode(ids)], ["ids", "decoded"]
        )

    return map_texts(text, encode_and_decode, "ids array<int>, decoded string")


class AhoCorasickAutomaton:
    """Array-backed Aho-Corasick automaton over the bytes of vocabulary pieces.

    `steps[state, byte]` is the next state. To enumerate the pieces that end at a state, start at
    `longest[state]` and follow the `shorter` links until `_NO_PIECE`.
    """

    def __init__(self, pieces: dict[bytes, int], size: int):
        states = {b"": 0}
        edges_by_depth = defaultdict(list)
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    edge = states[piece[: end - 1]], piece[end - 1], len(states)
                    edges_by_depth[end].append(
                        (*edge, pieces.get(piece[:end], _NO_PIECE))
                    )
                    states[piece[:end]] = len(states)
        self.steps = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.longest = np.full(len(states), _NO_PIECE)
        self.shorter = np.full(size + 1, _NO_PIECE)
        failure_links = np.zeros(len(states), np.int64)
        for depth in sorted(edges_by_depth):
            parents, labels, children, piece_ids = np.array(edges_by_depth[depth]).T
            failure_links[children] = self.steps[parents, labels]
            self.steps[parents, labels] = children
            self.steps[children] = self.steps[failure_links[children]]
            self.shorter[piece_ids] = suffix_ids = self.longest[failure_links[children]]
            self.longest[children] = np.where(
                piece_ids == _NO_PIECE, suffix_ids, piece_ids
            )


class Encoder:
    """Encodes batches of texts inside a task, with byte fallback wherever no piece ends."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        merge_histories = {
            i: self._history(piece) for piece, i in vocabulary.ids.items()
        }
        self._histories = {
            i: history for i, history in merge_histories.items() if history
        }
        surfaces = vocabulary.surfaces
        self._automaton = AhoCorasickAutomaton(
            {surfaces[i]: i for i in self._histories}, len(surfaces)
        )
        self._widths = np.array([*map(len, surfaces), 1])
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._verdicts = np.zeros(
            _VERDICT_SLOTS, np.min_scalar_type(2 * len(self._widths) ** 2)
        )
        self._compatible = lru_cache(1 << 14)(self._stay_apart)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, offsets = self._vocabulary.pre_tokens(texts)
        starts = range(0, len(words.dictionary) + 1, WORDS_AT_ONCE)
        packed = [
            self._packed_ids(words.dictionary[start : start + WORDS_AT_ONCE])
            for start in starts
        ]
        ids, bounds = strings_to_buffers(pa.concat_arrays(packed).take(words.indices))
        return pa.ListArray.from_arrays(
            (bounds[offsets] // 4).astype(np.int32), ids.view(np.int32)
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Entry 0 of its table is for the empty prefix."""
        data, offsets = strings_to_buffers(words)
        data, offsets = np.insert(data, offsets[:-1], 0), offsets + np.arange(
            len(offsets)
        )
        last_tokens = np.full(len(data), _NO_PIECE)
        is_end = np.zeros(len(data), bool)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts, ends = offsets[order], offsets[order + 1]
        for start, end in zip(starts[:LONGEST_WORDS], ends):
            self._fill_one(
                *(memoryview(array[start:end]) for array in (data, last_tokens, is_end))
            )
        self._fill_many(
            data, last_tokens, is_end, starts[LONGEST_WORDS:], ends[LONGEST_WORDS:]
        )
        end_idx = np.flatnonzero(is_end)
        ids = np.where(
            last_tokens[end_idx] == _NO_PIECE,
            self._byte_ids[data[end_idx]],
            last_tokens[end_idx],
        )
        return strings_from_buffers(
            ids.astype(np.int32), 4 * np.searchsorted(end_idx, offsets)
        )

    def _fill_one(
        self, data: memoryview, last_tokens: memoryview, is_end: memoryview
    ) -> None:
        """Fill the last-token table for one word, then backtrack to mark its token boundaries."""
        automaton, state = self._automaton, 0
        tables = automaton.steps, automaton.longest, automaton.shorter, self._widths
        transitions, longest, shorter, widths = map(memoryview, tables)
        for pos in range(1, len(data)):
            state = transitions[state, data[pos]]
            piece = longest[state]
            while not self._compatible(last_tokens[pos - widths[piece]], piece):
                piece = shorter[piece]
            last_tokens[pos] = piece
        pos = len(data) - 1
        while pos:
            is_end[pos] = True
            pos -= widths[last_tokens[pos]]

    def _fill_many(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        is_end: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Vectorized `_fill_one` across words, which must be sorted by descending length."""
        automaton = self._automaton
        pos = starts
        states = np.zeros(len(starts), np.int64)
        while num_active := np.count_nonzero(pos + 1 < ends[: len(pos)]):
            pos = pos[:num_active] + 1
            states = automaton.steps.take(256 * states[:num_active] + data[pos]).astype(
                np.int64
            )
            pending, pieces = pos, automaton.longest[states]
            while pending.size:
                last_tokens[pending] = pieces
                rejected = np.flatnonzero(
                    self._clash(last_tokens[pending - self._widths[pieces]], pieces)
                )
                pending = pending[rejected]
                pieces = automaton.shorter[pieces[rejected]]
        pos = ends - 1
        while pos.size:
            is_end[pos] = True
            pos = pos - self._widths[last_tokens[pos]]
            pos, starts = pos[pos > starts], starts[pos > starts]

    def _clash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag incompatible pairs. Each cache slot stores its latest pair and the result."""
        pair_keys = (left + 1) * len(self._widths) + (right + 1)
        entries = self._verdicts[
            pair_keys - pair_keys // _VERDICT_SLOTS * _VERDICT_SLOTS
        ]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, first_idx, inverse = np.unique(
            pair_keys[cache_misses], return_index=True, return_inverse=True
        )
        first_idx = cache_misses[first_idx]
        compatible = map(
            self._stay_apart, left[first_idx].tolist(), right[first_idx].tolist()
        )
        self._verdicts[new_keys % _VERDICT_SLOTS] = new_entries = (
            2 * new_keys + ~np.fromiter(compatible, bool)
        )
        entries[cache_misses] = new_entries[inverse]
        return entries & 1

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge rank) for each BPE merge step of a piece.

        Return None if its characters don't merge into it, so it can't appear in any encoding.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            pairs = map(str.__add__, symbols, symbols[1:])
            ranks = [self._vocabulary.ranks.get(pair, math.inf) for pair in pairs]
            pos = ranks.index(min(ranks))
            if ranks[pos] == math.inf:
                return None
            steps.append((symbols[0], symbols[-1], ranks[pos]))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (piece, piece, math.inf)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both merge histories by rank and check that no merge crosses the boundary."""
        if _NO_PIECE in (left, right):
            return True
        left_steps = self._histories[left]
        right_steps = self._histories[right]
        i = 0
        j = 0
        while True:
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._vocabulary.ranks.get(
                left_symbol + right_symbol, math.inf
            )
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


class Decoder:
    """Decodes batches of token id arrays inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        kinds = np.array(vocabulary.kinds)
        dummy_prefix = b" " if vocabulary.leading_space else b""
        initial_surfaces = [
            surface.removeprefix(dummy_prefix) if kind == PieceKind.NORMAL else surface
            for surface, kind in zip(vocabulary.surfaces, vocabulary.kinds)
        ]
        self._surfaces = pa.array(
            vocabulary.surfaces + initial_surfaces, pa.large_binary()
        )
        self._visible = kinds != PieceKind.CONTROL
        self._unknown = vocabulary.kinds.index(PieceKind.UNKNOWN)
        # A UTF-8 sequence can't span a control piece, so a continuation byte after one is invalid.
        self._after_control = np.arange(len(kinds))
        self._after_control[vocabulary.byte_ids[0x80:0xC0]] = vocabulary.byte_ids[0xFF]

    def decode(self, rows: pa.ListArray) -> pa.StringArray:
        """Decode each row, stripping the dummy prefix space from its first non-control piece."""
        vocab_size = len(self._visible)
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int32, copy=False
        )
        is_visible = np.append(self._visible[ids], True)
        after_control = np.flatnonzero(~is_visible[:-2]) + 1
        ids[after_control] = self._after_control[ids[after_control]]
        visible_idx = np.flatnonzero(is_visible)
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, bounds = strings_to_buffers(self._surfaces.take(ids))
        texts = strings_from_buffers(data, bounds[offsets]).cast(pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = [
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            ]
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


@lru_cache(maxsize=2)
def _get_encoder(model: bytes) -> Encoder:
    return Encoder(Vocabulary.parse(model))


@lru_cache(maxsize=2)
def _get_decoder(model: bytes) -> Decoder:
    return Decoder(Vocabulary.parse(model))
