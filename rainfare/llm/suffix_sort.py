"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover modulo ``PERIOD`` is a set of remainders such that any two positions can be
shifted into the set by a common offset below ``PERIOD``. The suffixes at covered positions, about
a fifth of the total, are ranked once. Any two suffixes with the same first ``PERIOD`` bytes can then
be ordered by comparing two ranks, regardless of their common prefix length. This allows the suffix
array to be built one bucket at a time without holding all of it in memory.
"""

from collections.abc import Iterator

import numpy as np

from rainfare.llm.arrays import mark_duplicates, mark_run_starts, sliding_byte_windows

# A perfect difference set: its differences give each remainder from 1 to 30 exactly once.
PERIOD = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

BUCKET_SIZE = 2**16

_REMAINDERS = np.arange(PERIOD)
_SLOT = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)
_IN_COVER = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, DIFFERENCE_COVER)
_SHIFT = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of a byte string lexicographically."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._prefixes = sliding_byte_windows(text, f"S{PERIOD}")
        self._ranks = self._rank_cover_sample()

    def _rank_cover_sample(self) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling; steps of ``PERIOD`` bytes stay in the sample.

        Empty suffixes in the two periods of padding rank lowest, in reverse position order, so
        a suffix sorts before any longer suffix that extends it with zero bytes.
        """
        sample = (
            np.arange(0, self._size + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        num_nonempty = np.searchsorted(sample, self._size)
        ranks = num_nonempty - 1 - np.arange(len(sample))
        prefixes = self._prefixes[sample[:num_nonempty]]
        order = np.argsort(prefixes)
        is_group_start = mark_run_starts(prefixes[order])
        active_indices = np.arange(num_nonempty)
        step = len(DIFFERENCE_COVER)
        while len(active_indices):
            ranks[order] = np.maximum.accumulate(
                np.where(is_group_start, active_indices, 0)
            )
            is_tied = mark_duplicates(is_group_start)
            order = order[is_tied]
            active_indices = active_indices[is_tied]
            next_ranks = ranks[np.minimum(order + step, len(sample) - 1)]
            keys = ranks[order] * len(sample) + next_ranks
            key_order = np.argsort(keys)
            order = order[key_order]
            is_group_start = mark_run_starts(keys[key_order])
            step = 2 * step
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes match, returning -1, 0 or 1 for each."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        periods, remainders = np.divmod(np.stack([left, right]) + shift, PERIOD)
        ranks = self._ranks[periods * len(DIFFERENCE_COVER) + _SLOT[remainders]]
        return np.sign(ranks[0] - ranks[1])

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort distinct suffixes by prefix, then break ties with quicksort."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes)
        positions = positions[order]
        is_group_start = mark_run_starts(prefixes[order])
        active_indices = np.arange(len(positions))
        rng = np.random.default_rng(0)
        while (is_tied := mark_duplicates(is_group_start)).any():
            is_group_start = is_group_start[is_tied]
            active_indices = active_indices[is_tied]
            tied_positions = positions[active_indices]
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            pivots = tied_positions[
                rng.integers(
                    group_starts, np.append(group_starts[1:], len(active_indices))
                )
            ]
            keys = 3 * group_ids + self._compare_tied(tied_positions, pivots[group_ids])
            order = np.argsort(keys)
            positions[active_indices], is_group_start = tied_positions[
                order
            ], mark_run_starts(keys[order])
        return positions

    def _bucket_numbers(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted splitters that precede it."""
        bounds = self._prefixes[splitters]
        prefixes = self._prefixes[positions]
        low, high = (
            np.searchsorted(bounds, prefixes, side) for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_greater = self._compare_tied(positions[unresolved], splitters[mid]) > 0
            low[unresolved[is_greater]], high[unresolved[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low.astype(np.int32)

    def buckets(
        self, positions: np.ndarray, size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in ordered buckets of about ``size``."""
        num_buckets = -(-len(positions) // size)
        if not num_buckets:
            return
        sample = np.random.default_rng(0).choice(
            positions, min(len(positions), 32 * num_buckets), False
        )
        splitters = self.sort(sample)[
            np.arange(1, num_buckets) * len(sample) // num_buckets
        ]
        chunks = np.array_split(positions, num_buckets)
        bucket_ids = np.concatenate(
            [self._bucket_numbers(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(num_buckets):
            if len(bucket := positions[bucket_ids == bucket_id]):
                yield self.sort(bucket)


def min_value_per_substring(
    text: np.ndarray,
    positions: np.ndarray,
    values: np.ndarray,
    length: int,
    bucket_size: int,
) -> np.ndarray:
    """Return, for each position, the minimum value over all positions with the same substring.

    Substrings are ``length`` bytes long, so equal ones are adjacent in the suffix array.
    """
    substrings = sliding_byte_windows(text, f"S{length}")
    group_ids = np.zeros(len(text), np.int32)
    prev_position = None
    for bucket in SuffixSorter(text).buckets(positions, bucket_size):
        extended_bucket = np.append(
            bucket[0] if prev_position is None else prev_position, bucket
        )
        group_ids[bucket] = group_ids[extended_bucket[0]] + np.cumsum(
            mark_run_starts(substrings[extended_bucket])[1:]
        )
        prev_position = bucket[-1]
    group_ids = group_ids[positions]
    min_values = np.full(len(positions), np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values[group_ids]
