"""A hierarchy of word classes, deep enough to give every word its own leaf.

The first two levels select one of ``CELLS`` cells. Within a cell, frequent words have short paths
and rare words longer ones. A word's *code* has one digit per branch on its path. The codes are
canonical, so the tree is fully determined by each cell's histogram of word counts; a cell with
``n`` tokens has fewer than ``sqrt(2 n)`` distinct counts.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from rainfare.llm.arrays import (
    mix64,
    lengths_to_offsets,
    approx_argsort,
    mark_run_starts,
)

WIDTH = 32
CELLS = WIDTH * WIDTH


class Paths(NamedTuple):
    """Root-to-leaf paths for a batch of tokens."""

    starts: np.ndarray
    depths: np.ndarray
    """Per token: the start offset and length of its path."""
    classes: np.ndarray
    members: np.ndarray
    """Per path step: the class (internal node) and the selected member (child)."""
    hashes: np.ndarray
    biases: np.ndarray
    """Per class: a hash of its position in the tree, and the log probability of each member."""


class ClassTree:
    """A class tree over groups of ``sizes[i]`` words in cell ``cells[i]`` with count ``counts[i]``.

    Word ids start at 0 and follow group order. A word's mass is its count plus 0.5.
    Every cell must contain at least one word.
    """

    def __init__(
        self, cells: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.size = int(sizes.sum())
        self._cells = cells
        self._counts = counts
        self._words = lengths_to_offsets(sizes)
        masses = (counts + 0.5) * sizes
        self.cell_masses = np.bincount(cells, masses)
        self._depths = 2 + _depths(
            cells, (counts + 0.5) / self.cell_masses[cells], sizes
        )
        self._spans = WIDTH ** np.arange(self._depths.max(), -1, -1)

        order = np.lexsort((-counts, cells))
        cells = self._cells[order]
        widths = (sizes * self._spans[self._depths])[order]
        offsets = lengths_to_offsets(widths)
        starts = (
            cells * self._spans[2]
            + offsets[:-1]
            - offsets[np.searchsorted(cells, cells)]
        )
        self._codes = starts[np.argsort(order)]

        # Cumulative mass grows linearly within a group and is constant over unused codes.
        self._borders = np.stack([starts, starts + widths], axis=1).ravel()
        self._masses = np.repeat(np.append(0, np.cumsum(masses[order])), 2)[1:-1]

    def _groups(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._words, word_ids, "right") - 1

    def cells_and_counts(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and count of each word."""
        inverse, unique_ids = pd.factorize(word_ids, sort=True)
        groups = self._groups(unique_ids)[inverse]
        return self._cells[groups], self._counts[groups]

    def paths(self, word_ids: np.ndarray) -> Paths:
        """Return the path of each word, materializing only the classes on those paths."""
        order = approx_argsort(word_ids)
        sorted_ids = word_ids[order]
        is_run_start = mark_run_starts(sorted_ids)
        unique_ids = sorted_ids[is_run_start]
        inverse = np.empty(len(word_ids), np.int32)
        inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        groups = self._groups(unique_ids)
        depths = self._depths[groups]
        codes = (
            self._codes[groups]
            + (unique_ids - self._words[groups]) * self._spans[depths]
        )

        starts = lengths_to_offsets(depths)
        hashes = []
        biases = []
        classes = np.empty(starts[-1], np.int32)
        members = np.empty(starts[-1], np.uint8)
        for level, span in enumerate(self._spans[1:]):
            active = np.flatnonzero(depths > level)
            positions = starts[active] + level
            prefixes = codes[active] // span
            is_run_start = mark_run_starts(prefixes // WIDTH)
            classes[positions] = sum(map(len, hashes)) + np.cumsum(is_run_start) - 1
            members[positions], class_codes = (
                prefixes & (WIDTH - 1),
                prefixes[is_run_start] // WIDTH,
            )
            # A leading 1 digit distinguishes classes at different levels.
            hashes.append(
                mix64((WIDTH**level + class_codes).astype(np.uint64)).astype(np.uint32)
            )
            biases.append(self._biases(class_codes * WIDTH * span, span))
        hashes = np.concatenate(hashes)
        biases = np.concatenate(biases)
        return Paths(
            starts.take(inverse), depths.take(inverse), classes, members, hashes, biases
        )

    def _biases(self, start_codes: np.ndarray, span: int) -> np.ndarray:
        """Return member log probabilities for the classes that begin at ``start_codes``.

        Each member covers ``span`` codes. Most classes fall within one group and are uniform.
        """
        biases = np.full((len(start_codes), WIDTH), np.log(1 / WIDTH, dtype=np.float32))
        ends = self._borders[np.searchsorted(self._borders, start_codes, "right")]
        mixed = np.flatnonzero(ends < start_codes + WIDTH * span)
        boundaries = start_codes[mixed, None] + np.arange(WIDTH + 1) * span
        masses = np.diff(np.interp(boundaries, self._borders, self._masses))
        with np.errstate(divide="ignore"):
            biases[mixed] = np.log(
                masses / masses.sum(axis=1, keepdims=True), dtype=np.float32
            )
        return biases


def _depths(cells: np.ndarray, probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each cell's Shannon code lengths, shortened as far as Kraft's inequality allows."""
    ideal_depths = -np.log(probs) / np.log(WIDTH)
    depths = np.zeros(len(cells))
    for slack in np.arange(1, -1, -1 / 64):
        candidate = np.ceil(ideal_depths + slack).clip(0)
        depths = np.where(
            np.bincount(cells, sizes / WIDTH**candidate)[cells] <= 1, candidate, depths
        )
    return depths.astype(np.int64)
