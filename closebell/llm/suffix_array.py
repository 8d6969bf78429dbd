"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some offset smaller than the period shifts both onto sampled positions.
Once the sample is ranked, two suffixes with the same first period can be compared with two rank
lookups, regardless of their common prefix length. Each bucket of suffixes is therefore sorted
independently, and the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebell.llm.words import doubling_steps, run_start_mask

# Difference covers by period: every residue modulo the period is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    4: (0, 1, 2),
    16: (0, 1, 2, 5, 8),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}
SUFFIXES_PER_BUCKET = 2**15


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes. ``depth`` must be at least 2."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        self.period = max(period for period in DIFFERENCE_COVERS if 2 * period <= depth)
        # Rank only the whole periods that stay within `depth` after any shift into the sample.
        self.ranked_depth = (depth // self.period - 1) * self.period
        self.text = np.r_[text, np.zeros(2 * self.period, np.uint8)]
        cover = np.array(DIFFERENCE_COVERS[self.period])
        residues = np.arange(self.period)
        in_cover = np.isin((residues[:, None] + residues) % self.period, cover)
        self.steps = (in_cover[:, None] & in_cover).argmax(axis=2)
        self.cover_column = np.searchsorted(cover, residues)
        self.ranks = self._rank_sample(
            np.arange(0, len(text), self.period)[:, None] + cover
        )

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield suffix array blocks in order, with a mask of entries differing from the previous.

        ``suffixes`` are the start positions to sort; each must have ``depth`` bytes remaining.
        """
        prefixes = self.text[suffixes].astype(np.int32) * 256 + self.text[suffixes + 1]
        bucket_ids = (np.cumsum(np.bincount(prefixes)) // bucket_size)[prefixes]
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by its first period, then by prefix doubling. Row ``n`` is period ``n``."""
        ranks = np.unique(
            self._bytes_at(sample.ravel(), self.period), return_inverse=True
        )[1]
        ranks = ranks.reshape(sample.shape)
        for shift in doubling_steps(self.ranked_depth // self.period):
            rank_pairs = ranks * sample.size
            rank_pairs[:-shift] += ranks[shift:]
            ranks = np.unique(rank_pairs, return_inverse=True)[1].reshape(sample.shape)
        return ranks

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then break ties with a vectorized three-way quicksort."""
        prefixes = self._bytes_at(suffixes, self.period)
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        is_group_start = run_start_mask(prefixes[order])
        tied = np.flatnonzero(~_is_singleton(is_group_start))
        rng = np.random.default_rng(0)
        while len(tied):
            group_starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(group_starts, append=len(tied))
            members = suffixes[tied]
            signs = self._compare(
                members, members[group_starts + rng.integers(sizes)].repeat(sizes)
            )
            partition_keys = 3 * group_starts.repeat(sizes) + signs
            order = np.argsort(partition_keys, kind="stable")
            suffixes[tied], is_group_start[tied] = members[order], run_start_mask(
                partition_keys[order]
            )
            tied = tied[(signs[order] != 0) & ~_is_singleton(is_group_start[tied])]
        return suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first period, returning -1, 0 or 1 for each."""
        step = self.steps[left % self.period, right % self.period]
        signs = np.sign(self._rank_at(left + step) - self._rank_at(right + step))
        tied = np.flatnonzero((signs == 0) & (left != right))
        tail_length = self.depth - self.ranked_depth
        left_tail, right_tail = (
            self._bytes_at(pos[tied] + self.ranked_depth, tail_length)
            for pos in (left, right)
        )
        signs[tied] = (left_tail > right_tail).astype(int) - (left_tail < right_tail)
        return signs

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[
            positions // self.period, self.cover_column[positions % self.period]
        ]

    def _bytes_at(self, starts: np.ndarray, count: int) -> np.ndarray:
        return sliding_window_view(self.text, count)[starts].view(f"S{count}").ravel()


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.r_[is_group_start[1:], True]
