"""NumPy views of Arrow batches: bytes, words and hashes without a Python object per value."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainfare.llm.corpus import WHITESPACE

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
NOT_WHITESPACE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with up to ``max_bytes`` of text; an oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast integer ``argsort``, discarding enough high bits to pack in the index."""
    index_bits = len(keys).bit_length()
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**index_bits - 1
    return packed


def mark_duplicates(is_run_start: np.ndarray) -> np.ndarray:
    """Flag all elements of runs longer than one, given the mask from ``mark_run_starts``."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and their offsets into it."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at each byte offset from 0 through ``len(data)``, zero-padded."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    blocks = sliding_byte_windows(data, "<u8")

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_span_ids = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = flatten_strings(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts, with the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def find_words(
    texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray = NOT_WHITESPACE
) -> WordSpans:
    """Tokenize each text into maximal runs of bytes for which ``is_word_byte`` is true."""
    data, offsets = flatten_strings(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return WordSpans(data, starts, lengths, np.diff(np.searchsorted(starts, offsets)))


def count_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count for each distinct (text id, hash) pair.

    Results are ordered by text id.
    """
    id_bits = max(1, int(text_ids.max(initial=0)).bit_length())
    order = np.argsort(text_ids.astype(np.uint64) << (64 - id_bits) | hashes >> id_bits)
    run_starts = np.flatnonzero(mark_run_starts(text_ids[order], hashes[order]))
    return order[run_starts], np.diff(run_starts, append=len(order))
