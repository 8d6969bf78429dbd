"""Exact Jaccard similarity join over a bounded number of sets, using a prefix tree.

Every set orders its n-grams by descending global frequency, so similar sets share long prefixes.
All probes are processed in a single traversal: each edge's overlap is computed once and shared by
every set below it. A probe is pruned from a subtree as soon as its remaining n-grams, or the
remaining paths, can no longer reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np


@dataclass
class Node:
    """A tree node with its incoming edge's ``ranks`` and the min and max set size in its subtree."""

    ranks: np.ndarray
    smallest: int
    largest: int
    children: dict[int, "Node"] = field(default_factory=dict)
    ending_here: list[int] = field(default_factory=list)

    def insert(self, set_id: int, ranks: np.ndarray) -> None:
        """Insert a set, given as ascending ranks, below this node."""
        node, suffix, size = self, ranks, len(ranks)
        while len(suffix):
            node = node.children.setdefault(int(suffix[0]), Node(suffix, size, size))
            prefix_len = min(len(suffix), len(node.ranks))
            mismatches = np.flatnonzero(suffix[:prefix_len] != node.ranks[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.ranks):
                node.split(prefix_len)
            node.smallest, node.largest = min(node.smallest, size), max(
                node.largest, size
            )
            suffix = suffix[prefix_len:]
        node.ending_here.append(set_id)

    def split(self, length: int) -> None:
        """Split this node's edge after ``length`` ranks, moving the remainder into a new child."""
        tail = self.ranks[length:]
        child = Node(tail, self.smallest, self.largest, self.children, self.ending_here)
        self.ranks, self.children, self.ending_here = (
            self.ranks[:length],
            {int(tail[0]): child},
            [],
        )


class RankedSets:
    """Non-empty sets encoded as ascending ranks, and as bitsets of the ranks in two or more sets."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        _, inverse, counts = np.unique(np.concatenate(sets), False, True, True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.ranks = [
            np.sort(set_ranks)
            for set_ranks in np.split(rank[inverse], np.cumsum(self.sizes)[:-1])
        ]
        self.shared_ranks = int(np.count_nonzero(counts > 1))
        n_words = self.shared_ranks // 64 + 1
        self.bits = np.array(
            [
                _to_bitset(self.matchable(set_ranks), 0, n_words)
                for set_ranks in self.ranks
            ]
        )

    def matchable(self, ranks: np.ndarray) -> np.ndarray:
        """Filter the ascending ``ranks`` to those that occur in more than one set."""
        return ranks[: np.searchsorted(ranks, self.shared_ranks)]

    def along(
        self, probe_ids: np.ndarray, edge: np.ndarray, min_rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each probe's ranks on the edge, and those from ``min_rank`` to the edge's last rank."""
        first_word = min_rank // 64
        last_word = int(edge[-1]) // 64
        bits = self.bits[probe_ids, first_word : last_word + 1]
        bits[:, 0] &= np.uint64(2**64 - 2 ** (min_rank % 64))
        bits[:, -1] &= np.uint64(2 ** (int(edge[-1]) % 64 + 1) - 1)
        return _popcount_rows(
            bits & _to_bitset(edge, first_word, last_word + 1)
        ), _popcount_rows(bits)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set ids with the probes that meet ``threshold``, excluding self-matches."""
    ranked = RankedSets(sets)
    root = Node(np.zeros(0, np.int64), 0, int(ranked.sizes.max()))
    for set_id in indexed_ids.tolist():
        root.insert(set_id, ranked.ranks[set_id])

    def meets_threshold(
        overlap: np.ndarray, active_ids: np.ndarray, size: int
    ) -> np.ndarray:
        union = ranked.sizes[active_ids] + size - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    # The state has one column per probe: its id, overlap so far and remaining matchable rank count.
    initial_state = np.array(
        [probe_ids, np.zeros_like(probe_ids), _popcount_rows(ranked.bits[probe_ids])]
    )
    stack = [(root, 0, 0, initial_state)]
    while stack:
        node, depth, min_rank, state = stack.pop()
        active_ids, overlap, remaining = state
        if len(edge := ranked.matchable(node.ranks)):
            matched, consumed = ranked.along(active_ids, edge, min_rank)
            overlap, remaining, min_rank = (
                overlap + matched,
                remaining - consumed,
                int(edge[-1]) + 1,
            )
        depth += len(node.ranks)
        is_candidate = meets_threshold(
            overlap + np.minimum(remaining, node.largest - depth),
            active_ids,
            node.smallest,
        )
        if not is_candidate.any():
            continue
        for set_id in node.ending_here:
            yield set_id, active_ids[
                meets_threshold(overlap, active_ids, depth) & (active_ids != set_id)
            ]
        if node.children:
            state = np.array([active_ids, overlap, remaining])[:, is_candidate]
            stack += [
                (child, depth, min_rank, state) for child in node.children.values()
            ]


def _to_bitset(ranks: np.ndarray, first_word: int, end_word: int) -> np.ndarray:
    mask = np.zeros(64 * (end_word - first_word), bool)
    mask[ranks - 64 * first_word] = True
    return np.packbits(mask, bitorder="little").view("<u8")


def _popcount_rows(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
