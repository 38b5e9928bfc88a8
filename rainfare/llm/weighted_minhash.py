"""Weighted MinHash signatures, LSH band keys and exact similarity for sets of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainfare.llm import arrays

_SHINGLES_PER_BATCH = 128
_LAYERS_PER_BATCH = 1024


class Shingles(NamedTuple):
    """Distinct shingles grouped by text, with their occurrence counts within each text."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def extract_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> Shingles:
    """Extract shingles of ``size`` lowercased words. A shorter text yields a single shingle."""
    words = arrays.find_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.counts, size)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1] + size, np.uint64)
    padded_hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(size):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
    text_ids = arrays.lengths_to_run_ids(padded_lengths - size + 1)
    hashes = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(offsets[:-1], padded_lengths - size + 1)]
    )
    distinct_indices, counts = arrays.count_per_text(text_ids, hashes)
    return Shingles(text_ids[distinct_indices], hashes[distinct_indices], counts)


def compute_weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute ``num_samples`` hashes using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets match on a sample equals their weighted Jaccard similarity.
    Each shingle's random variables are derived from its hash, so they are identical across tasks.
    """
    seeds = arrays.GOLDEN_RATIO_64 * np.arange(
        1, (5 * num_samples + 1) // 2 + 1, dtype=np.uint64
    )
    min_log_a = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        bits = arrays.mix64(hashes[batch, None] + seeds).view(np.uint32)
        uniform = (bits >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
        r_1, r_2, c_1, c_2, beta = (
            uniform[:, n * num_samples : (n + 1) * num_samples] for n in range(5)
        )
        r, c = -np.log(r_1 * r_2), -np.log(c_1 * c_2)
        level = np.floor(np.log(weights[batch, None], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_indices = log_a.argmin(axis=0), np.arange(num_samples)
        batch_samples = hashes[batch][min_indices[0]] + level[min_indices].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(log_a[min_indices] < min_log_a, batch_samples, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_indices])
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a signature into ``num_bands`` equal LSH bands and hash each to a signed 64-bit key."""
    positional_hashes = arrays.mix64(
        signature + arrays.GOLDEN_RATIO_64 * np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def weighted_intersection(
    left_hashes, left_weights, right_hashes, right_weights
) -> float:
    """Sum the minimum weight of each shingle common to two sets serialized as bytes."""
    hash_arrays = [
        np.frombuffer(buffer, np.uint64) for buffer in (left_hashes, right_hashes)
    ]
    _, left_indices, right_indices = np.intersect1d(
        *hash_arrays, assume_unique=True, return_indices=True
    )
    left, right = (
        np.frombuffer(buffer, np.float32) for buffer in (left_weights, right_weights)
    )
    return np.minimum(left[left_indices], right[right_indices]).sum(dtype=np.float64)


def pairwise_weighted_intersections(
    sets: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the ``weighted_intersection`` matrix between the sets at ``rows`` and ``columns``.

    Each shingle's weights across the sets are decomposed into layers, one per distinct weight. The
    intersection of two sets is the total weight of their common layers, computed as a matrix product.
    """
    buffer, offsets = arrays.flatten_strings(sets["hashes"])
    hashes = np.frombuffer(buffer, np.uint64)
    set_ids = arrays.lengths_to_run_ids(np.diff(offsets) // 8)
    weights = np.frombuffer(
        arrays.flatten_strings(sets["weights"])[0], np.float32
    ).astype(np.float64)
    order = np.lexsort((weights, hashes))
    order = order[arrays.mark_duplicates(arrays.mark_run_starts(hashes[order]))]
    hashes = hashes[order]
    weights = weights[order]
    set_ids = set_ids[order]

    is_new_shingle = arrays.mark_run_starts(hashes)
    is_new_layer = arrays.mark_run_starts(hashes, weights)
    layer_weights = np.where(is_new_shingle, weights, np.diff(weights, prepend=0))[
        is_new_layer
    ]
    last_layers = np.cumsum(is_new_layer) - 1
    first_layers = np.maximum.accumulate(last_layers * is_new_shingle)
    intersections = np.zeros((len(rows), len(columns)))
    for start in range(0, len(layer_weights), _LAYERS_PER_BATCH):
        batch_weights = layer_weights[start : start + _LAYERS_PER_BATCH]
        batch_entries = slice(
            np.searchsorted(last_layers, start),
            np.searchsorted(first_layers, start + len(batch_weights)),
        )
        layer_starts = np.maximum(first_layers[batch_entries] - start, 0)
        layer_counts = (
            np.minimum(last_layers[batch_entries] - start + 1, len(batch_weights))
            - layer_starts
        )
        membership = np.zeros((len(sets), len(batch_weights)))
        membership[
            np.repeat(set_ids[batch_entries], layer_counts),
            arrays.concat_ranges(layer_starts, layer_counts),
        ] = 1
        intersections += (membership[rows] * batch_weights) @ membership[columns].T
    return intersections
