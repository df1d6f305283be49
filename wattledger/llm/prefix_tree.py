"""Task-local part of the Jaccard similarity join: build and probe a trie of sorted sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from wattledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices

MATRIX_CELLS = 1 << 23

type Links = tuple[int, np.ndarray]


@dataclass(slots=True)
class Node:
    """A trie node for sets with a common prefix. Non-branching paths collapse into one node."""

    tokens: np.ndarray
    ending_here: list[int]
    last_set: int
    smallest_size: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """A trie over the entries of `sets` selected by `indexed_ids`.

    Each set is an ascending array of token ids, which index `weights`. Its entry in `sizes` may
    exceed the total weight of its tokens, as it can also count elements unique to that set.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        indexed_ids: range,
    ):
        self._sets = sets
        self._sizes = sizes
        self._weights = weights
        self._roots: list[Node] = []
        paths = {
            set_id: sets[set_id].tolist() for set_id in indexed_ids if len(sets[set_id])
        }
        total_weights = {set_id: int(weights[sets[set_id]].sum()) for set_id in paths}
        stack = [(self._roots, sorted(paths, key=paths.get), 0, 0)]
        while stack:
            siblings, set_ids, depth, parent_weight = stack.pop()
            for _, branch in groupby(set_ids, key=lambda set_id: paths[set_id][depth]):
                subtree_ids = list(branch)
                end = _common_prefix_length(sets[subtree_ids[0]], sets[subtree_ids[-1]])
                tokens = sets[subtree_ids[0]][depth:end]
                prefix_weight = parent_weight + int(weights[tokens].sum())
                terminal_ids = [
                    set_id for set_id in subtree_ids if len(paths[set_id]) == end
                ]
                max_suffix_weight = (
                    max(map(total_weights.get, subtree_ids)) - prefix_weight
                )
                siblings.append(
                    Node(
                        tokens,
                        terminal_ids,
                        max(subtree_ids),
                        int(sizes[subtree_ids].min()),
                        max_suffix_weight,
                    )
                )
                stack.append(
                    (
                        siblings[-1].children,
                        subtree_ids[len(terminal_ids) :],
                        end,
                        prefix_weight,
                    )
                )

    def links(
        self, probes: range, is_anchor: np.ndarray, threshold_pct: int
    ) -> Iterator[Links]:
        """Yield indexed sets with their lower-id probes whose similarity meets `threshold_pct`.

        A pair is only emitted by the tree in which its first common token is an anchor.
        """
        batch_size = max(1, MATRIX_CELLS // len(self._weights))
        for start in range(0, len(probes), batch_size):
            yield from self._search(
                probes[start : start + batch_size], is_anchor, threshold_pct
            )

    def _search(
        self, probes: range, is_anchor: np.ndarray, threshold_pct: int
    ) -> Iterator[Links]:
        """Traverse the trie with a batch of probes, reusing each node's overlaps for its subtree.

        A probe is pruned from a subtree when its overlap plus the smaller remaining weight of the
        two sides is below the overlap required for the subtree's smallest set.
        """
        probe_sets = self._sets[probes.start : probes.stop]
        has_token = np.zeros((len(self._weights) + 1, len(probes)), bool)
        has_token[
            np.concatenate(probe_sets),
            offsets_to_row_indices(
                lengths_to_offsets([len(tokens) for tokens in probe_sets])
            ),
        ] = True
        suffix_weights = (
            has_token * np.append(self._weights, 0).astype(np.int32)[:, None]
        )
        np.cumsum(suffix_weights[::-1], axis=0, out=suffix_weights[::-1])
        token_weights = self._weights.astype(np.float64)
        sizes = self._sizes[probes.start : probes.stop]

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (100 + threshold_pct) * overlaps >= threshold_pct * size_sums

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes)))
            for root in self._roots
        ]
        while stack:
            node, active, overlaps = stack.pop()
            cutoff = active.searchsorted(node.last_set - probes.start)
            active, overlaps = active[:cutoff], overlaps[:cutoff]
            token_matches = has_token[node.tokens].take(active, 1)
            unmatched = np.flatnonzero(overlaps == 0)
            overlaps = overlaps + token_weights[node.tokens] @ token_matches
            upper_bounds = overlaps + np.minimum(
                suffix_weights[node.tokens[-1] + 1, active], node.longest_rest
            )
            is_candidate = meets_threshold(
                upper_bounds, sizes[active] + node.smallest_size
            )
            newly_matched = unmatched[
                is_candidate[unmatched] & (overlaps[unmatched] > 0)
            ]
            is_candidate[newly_matched] = is_anchor[
                node.tokens[token_matches[:, newly_matched].argmax(axis=0)]
            ]
            if not is_candidate.any():
                continue
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            stack.extend((child, active, overlaps) for child in node.children)
            for set_id in node.ending_here:
                is_similar = meets_threshold(
                    overlaps, sizes[active] + self._sizes[set_id]
                )
                similar_ids = active[is_similar] + probes.start
                yield set_id, similar_ids[similar_ids < set_id]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if mismatches.size else length
