"""A hashed maximum-entropy model of the next token, with a class-factored softmax.

Every word is a leaf in a tree of classes (see ``class_tree``), and its probability is the product
of ``P(member | class, context)`` along its path, so a token costs a few small softmaxes instead of
one large one (Goodman, 2001). Each n-gram or skip-gram feature of the context is hashed, together
with the class, to one row of a fixed-size table, which holds its weight for every member of that
class (Mikolov et al., 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rainfare.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    approx_argsort,
)
from rainfare.llm.class_tree import WIDTH, ClassTree, Paths

FEATURES = ((1,), (1, 2), (2,), (3,))
"""Lookback distances of each feature's words: a bigram, a trigram and two skip bigrams."""
CELL_FEATURES = ((1,), (2,))
"""Additional features over the words' cells, which generalize to unseen n-grams."""

_TOKENS_PER_STEP = 1024
_MAX_ODDS = np.exp(np.float32(40))
# When the odds sum to more than this, clipping them up to 1 / _MAX_ODDS is lost in rounding.
_MIN_STABLE_SUM = 1e-8
# A row's learning rate is 1 / (this + a curvature term that grows with the row's update count).
_PRIOR_PRECISION = 8

_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))
_ROWS_IN_CACHE = 1024
_CHOICES_PER_CHUNK = 2**13
_HASHES_PER_CHUNK = 2**14
_LOOKAHEAD_STEPS = 16
_MIN_ROWS_PER_PASS = 128


def hash_contexts(
    words: np.ndarray, cells: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return a hash per feature and token, given the words, cells and positions of whole texts."""
    features = [(words, lags) for lags in FEATURES] + [
        (cells, lags) for lags in CELL_FEATURES
    ]
    hashes = np.empty((len(features), len(words)), np.uint32)
    max_lag = max(max(lags) for _, lags in features)
    leading = np.flatnonzero(places < max_lag)
    for feature_idx, (values, lags) in enumerate(features):
        for start in range(max_lag, len(words), _HASHES_PER_CHUNK):
            stop = min(start + _HASHES_PER_CHUNK, len(words))
            context = [values[start - lag : stop - lag] for lag in lags]
            hashes[feature_idx, start:stop] = _hash_feature(feature_idx, context)
        context = [
            np.where(places[leading] < lag, -1, values.take(leading - lag, mode="clip"))
            for lag in lags
        ]
        hashes[feature_idx, leading] = _hash_feature(feature_idx, context)
    return hashes


def _hash_feature(number: int, context: list[np.ndarray]) -> np.ndarray:
    state = np.array([number + 1], np.uint64)
    for values in context:
        state = state * GOLDEN_RATIO_64 + values.astype(np.int64, copy=False).view(
            np.uint64
        )
    return mix64(state)


class _Choices(NamedTuple):
    """A batch of branch choices, each with its class, target member and table row per feature."""

    classes: np.ndarray
    members: np.ndarray
    rows: np.ndarray


class _GradientUpdates(NamedTuple):
    """Weight updates, each of which applies the gradient of one source choice to one table row."""

    rows: np.ndarray
    rates: np.ndarray
    sources: np.ndarray

    def changes(
        self, chunk: slice, gradients: np.ndarray, room: np.ndarray
    ) -> np.ndarray:
        """Write the chunk's rate-scaled gradients to the start of ``room`` and return them."""
        deltas = _gather(gradients, self.sources[chunk], room)
        return np.multiply(deltas, self.rates[chunk, None], deltas)


class _SharedRows(NamedTuple):
    """Rows updated more than once in a step, most frequent first, with their learning rates."""

    rows: np.ndarray
    rates: np.ndarray
    turns: list[np.ndarray]
    """Gradient indices per pass: pass n holds each row's nth update, while enough rows have one."""
    rest: _GradientUpdates


_Step = tuple[_Choices, _GradientUpdates, _SharedRows]


@dataclass
class MaxEnt:
    """Parameters of the maximum-entropy model."""

    tree: ClassTree
    """The class tree, whose masses are the unigram weights."""
    weights: np.ndarray
    """The hashed weight table, whose number of rows is a power of two."""
    uses: np.ndarray
    """The number of gradient updates applied to each row."""

    @classmethod
    def unigram(cls, tree: ClassTree, table_bits: int) -> "MaxEnt":
        """Create a model that ignores context and predicts each word in proportion to its mass."""
        num_rows = 2**table_bits
        return cls(tree, np.zeros((num_rows, WIDTH), np.float32), np.zeros(num_rows))

    def copy(self) -> "MaxEnt":
        """Return a task-local copy, whose aligned table is faster to read than an unpickled one."""
        weights = _allocate_aligned_rows(len(self.weights))
        weights[:] = self.weights
        return MaxEnt(self.tree, weights, self.uses.copy())

    def _choices(
        self, paths: Paths, places: np.ndarray, features: np.ndarray
    ) -> _Choices:
        """Return the choices at ``places`` in ``paths``, given their ``hash_contexts`` features."""
        classes = paths.classes.take(places).astype(np.intp)
        rows = features + paths.hashes.take(classes)
        rows &= len(self.weights) - 1
        return _Choices(classes, paths.members.take(places), rows)

    def _fetch(self, rows: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Gather the given table rows into the start of the ``room`` buffer.

        Copying incurs a cache miss on nearly every row. To prefetch, first read each row's two
        middle bytes, which span its two cache lines, in a loop tight enough to overlap many misses.
        """
        midpoint = _ROW_DTYPE.itemsize // 2
        pairs = np.ndarray(
            (self.weights.nbytes - midpoint) // 2, "V2", self.weights, midpoint - 1
        )
        pairs.take(rows * midpoint, mode="clip")
        return _gather(self.weights, rows, room)

    def _predict(
        self, paths: Paths, choices: _Choices, room: np.ndarray, scratch: np.ndarray
    ):
        """Return the odds of each choice, their row sums and the target indices.

        The odds are written to the start of ``room``. Targets index into the flattened odds.
        """
        odds = room[: len(choices.classes)]
        feature_rows = choices.rows.astype(np.intp)
        sums = np.empty(len(odds), np.float32)
        with np.errstate(over="ignore"):
            for chunk in _iter_slices(len(odds), _ROWS_IN_CACHE):
                logits = _gather(paths.biases, choices.classes[chunk], odds[chunk])
                for rows in feature_rows[:, chunk]:
                    logits += self._fetch(rows, scratch)
                np.einsum("ij->i", np.exp(logits, logits), out=sums[chunk])
        if sums.min() < _MIN_STABLE_SUM or sums.max() > _MAX_ODDS:
            sums = odds.clip(1 / _MAX_ODDS, _MAX_ODDS, out=odds).sum(axis=1)
        return odds, sums, np.arange(0, odds.size, WIDTH) + choices.members

    def log10_chances(self, words: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, given its ``hash_contexts`` features.

        Choices are evaluated level by level and class by class, so that a class's table rows
        stay in the CPU cache.
        """
        order = approx_argsort(words.astype(np.int64) << 16 | features[0] >> 16)
        paths = self.tree.paths(words[order])
        features = features.take(order, 1, mode="clip")
        log_probs = np.zeros(len(words))
        buffers = np.split(_allocate_aligned_rows(2 * _CHOICES_PER_CHUNK), 2)
        for level in range(paths.depths.max(initial=0)):
            active_tokens = np.flatnonzero(paths.depths > level)
            for chunk in _iter_slices(len(active_tokens), _CHOICES_PER_CHUNK):
                tokens = active_tokens[chunk]
                positions = paths.starts[tokens] + level
                choices = self._choices(
                    paths, positions, features.take(tokens, 1, mode="clip")
                )
                odds, sums, targets = self._predict(paths, choices, *buffers)
                probs = np.maximum(odds.take(targets), 1 / _MAX_ODDS) / sums
                log_probs[tokens] += np.log10(probs, dtype=np.float64)
        scores = np.empty(len(words))
        scores[order] = log_probs
        return scores

    def learn(self, words: np.ndarray, features: np.ndarray) -> None:
        """Run one epoch of mini-batch gradient descent over the shuffled tokens."""
        order = np.random.default_rng(len(words)).permutation(len(words))
        paths = self.tree.paths(words[order])
        features = features.take(order, 1, mode="clip")
        max_choices = _TOKENS_PER_STEP * paths.depths.max(initial=0)
        gradients = _allocate_aligned_rows(max_choices)
        buffers = np.split(_allocate_aligned_rows(2 * len(features) * max_choices), 2)
        for choices, unique, shared in self._steps(paths, features):
            odds, sums, targets = self._predict(paths, choices, gradients, buffers[0])
            odds /= sums[:, None]
            odds.ravel()[targets] -= 1
            self._move_lone(unique, gradients, *buffers)
            self._move_shared(shared, gradients, *buffers)

    def _steps(self, paths: Paths, features: np.ndarray) -> Iterator[_Step]:
        """Yield the training steps, preparing several at a time while ``uses`` is in cache."""

        def prepare_step(tokens: slice) -> _Step:
            depths = paths.depths[tokens]
            token_idx = lengths_to_run_ids(depths)
            shifts = paths.starts[tokens] - lengths_to_offsets(depths)[:-1]
            positions = shifts.take(token_idx) + np.arange(len(token_idx))
            choices = self._choices(
                paths, positions, features[:, tokens].take(token_idx, 1, mode="clip")
            )
            return choices, *self._plan_moves(choices.rows)

        batches = list(_iter_slices(len(paths.depths), _TOKENS_PER_STEP))
        for chunk in _iter_slices(len(batches), _LOOKAHEAD_STEPS):
            yield from [prepare_step(tokens) for tokens in batches[chunk]]

    def _plan_moves(
        self, feature_rows: np.ndarray
    ) -> tuple[_GradientUpdates, _SharedRows]:
        """Count a step's row accesses and return the updates for single-use and shared rows."""
        rows, sources = _sort_row_accesses(feature_rows, len(self.weights))
        boundaries = np.ones(len(rows) + 1, bool)
        np.not_equal(rows[1:], rows[:-1], out=boundaries[1:-1])
        is_run_start = boundaries[:-1]
        is_run_end = boundaries[1:]

        unique_idx = np.flatnonzero(is_run_start & is_run_end)
        unique_rows = rows.take(unique_idx, mode="clip").astype(np.intp)
        unique = _GradientUpdates(
            unique_rows,
            self._count_uses(unique_rows, 1),
            sources.take(unique_idx, mode="clip"),
        )
        run_starts, run_ends = (
            np.flatnonzero(is_run_start != is_run_end).reshape(-1, 2).T
        )
        return unique, self._plan_shared(
            rows, sources, run_starts, run_ends - run_starts + 1
        )

    def _plan_shared(
        self,
        rows: np.ndarray,
        sources: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> _SharedRows:
        """Plan the updates for runs of sorted row accesses with the given starts and counts."""
        order = approx_argsort(-counts)
        starts, counts = starts[order], counts[order]
        rows = rows[starts].astype(np.intp)
        rates = self._count_uses(rows, counts)
        rows_per_pass = len(rows) - np.bincount(counts).cumsum()
        pass_sizes = rows_per_pass[rows_per_pass >= _MIN_ROWS_PER_PASS].tolist()
        passes = [
            sources[i:].take(starts[:size], mode="clip")
            for i, size in enumerate(pass_sizes)
        ]
        remaining = counts[counts > len(passes)] - len(passes)
        run_ids = lengths_to_run_ids(remaining)
        positions = concat_ranges(starts[: len(remaining)] + len(passes), remaining)
        return _SharedRows(
            rows,
            rates,
            passes,
            _GradientUpdates(rows[run_ids], rates[run_ids], sources[positions]),
        )

    def _count_uses(self, rows: np.ndarray, increment: np.ndarray | int) -> np.ndarray:
        """Increment the update counts of distinct rows and return their negated learning rates."""
        previous = self.uses.take(rows, mode="clip")
        self.uses[rows] = previous + increment
        return (-1 / (_PRIOR_PRECISION + previous * (1 / WIDTH) + increment)).astype(
            np.float32
        )

    def _move_lone(
        self, updates: _GradientUpdates, gradients: np.ndarray, *buffers: np.ndarray
    ) -> None:
        """Apply gradient updates whose rows are all distinct."""
        weight_items = _view_rows_as_items(self.weights)
        delta_items = _view_rows_as_items(buffers[0])
        for chunk in _iter_slices(len(updates.rows), _ROWS_IN_CACHE):
            rows = updates.rows[chunk]
            deltas = updates.changes(chunk, gradients, buffers[0])
            deltas += self._fetch(rows, buffers[1])
            weight_items[rows] = delta_items[: len(rows)]

    def _move_shared(
        self, shared: _SharedRows, gradients: np.ndarray, *buffers: np.ndarray
    ) -> None:
        """Apply gradient updates to repeated rows, fetching each from the table only once.

        NumPy updates whole rows much faster than single weights, but only if the rows are distinct.
        So one pass applies every row's first gradient, the next its second, and so on while enough
        rows remain. All passes over a block of rows run while that block is in cache.
        """
        for chunk in _iter_slices(len(shared.rows), _ROWS_IN_CACHE):
            rows = shared.rows[chunk]
            rates = shared.rates[chunk, None]
            weights = self._fetch(rows, buffers[0])
            for sources in shared.turns:
                if len(sources) <= chunk.start:
                    break
                deltas = _gather(gradients, sources[chunk], buffers[1])
                deltas *= rates[: len(deltas)]
                active_weights = weights[: len(deltas)]
                active_weights += deltas
            _view_rows_as_items(self.weights)[rows] = _view_rows_as_items(weights)
        self._add(
            shared.rest.rows, shared.rest.changes(slice(None), gradients, buffers[1])
        )

    def _add(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Scatter-add each update to its row, two weights at a time as one complex number."""
        pairs = self.weights.view(np.complex64)
        flat_indices = pairs.shape[1] * rows + np.arange(pairs.shape[1])[:, None]
        np.add.at(
            pairs.ravel(), flat_indices.ravel(), updates.view(np.complex64).T.ravel()
        )


def _sort_row_accesses(
    feature_rows: np.ndarray, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort table accesses by row, feature and choice, given the row of each feature and choice.

    Returns the row index and choice index of each access.
    """
    num_features, num_choices = feature_rows.shape
    choice_bits = num_choices.bit_length()
    low_bits = choice_bits + num_features.bit_length()
    dtype = np.uint32 if table_size << low_bits <= 2**32 else np.int64
    keys = np.left_shift(feature_rows, low_bits, dtype=dtype)
    keys |= np.arange(num_features, dtype=dtype)[:, None] << choice_bits
    keys |= np.arange(num_choices, dtype=dtype)
    keys = keys.ravel()
    keys.sort()
    return keys >> low_bits, keys & (2**choice_bits - 1)


def _iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _allocate_aligned_rows(count: int) -> np.ndarray:
    """Allocate ``count`` uninitialized weight rows, each aligned to a cache line."""
    buffer = np.empty((count + 1) * _ROW_DTYPE.itemsize, np.uint8)
    return np.ndarray(
        (count, WIDTH), np.float32, buffer, -buffer.ctypes.data % _ROW_DTYPE.itemsize
    )


def _gather(table: np.ndarray, rows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Copy ``table[rows]`` to the start of ``room``; NumPy's default mode would copy twice."""
    return table.take(rows, 0, room[: len(rows)], "clip")


def _view_rows_as_items(rows: np.ndarray) -> np.ndarray:
    """Return a 1-D view in which each weight row is a single item."""
    return rows.view(_ROW_DTYPE).ravel()
