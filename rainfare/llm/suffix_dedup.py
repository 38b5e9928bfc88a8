"""Exact substring deduplication across documents using per-shard suffix arrays.

A *window* is a substring of ``length`` bytes within one document. Its *anchor* (a minimizer) is the
minimum hash of its substrings of about half that length, so equal windows have the same anchor.
Adjacent windows usually share an anchor and are shuffled together as one *segment*.

1. Count anchors across the corpus. A window with a unique anchor cannot be a duplicate and is not
   shuffled.
2. Partition the remaining segments by anchor. Each shard sorts their suffixes one bucket at a time
   (see ``suffix_sort``) and sends each block the spans that also occur in an earlier document.
3. Remove those spans from each block.

Hashes are only used for partitioning; matching compares bytes, so the result is exact. Each block
shuffles only its earliest occurrence of a segment. To avoid skew, segments with a *hot* anchor are
partitioned by content hash, deduplicated to the earliest occurrence in the corpus, and then
reshuffled as individual windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare.llm import arrays
from rainfare.llm.blocks import TextBlocks, get_corpus_counts
from rainfare.llm.corpus import MAX_DOC_ID, doc_id, text_or_empty
from rainfare.llm.suffix_sort import BUCKET_SIZE, min_value_per_substring

_WINDOWS_PER_SCAN = 2**15
_WINDOWS_PER_SEGMENT = 256

# A record refers to the bytes from ``start`` to ``start + size`` in a block. Candidate records store
# those bytes in ``segment``; spans to remove have a null ``segment``. A candidate's ``size`` can be
# derived from its segment, so it is shuffled as 0 to improve compression.
_RECORD_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int32(),
        "size": pa.int32(),
        "doc_id": pa.int64(),
        "hot": pa.bool_(),
        "segment": pa.binary(),
        "address": pa.int32(),
    }
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """The minimum match length, plus tuning parameters that do not affect the result."""

    length: int = 50
    """Minimum length of a duplicate substring, in bytes."""
    block_bytes: int | None = None
    """Target bytes of text per block and in the windows sent to each shard."""
    bucket_size: int = BUCKET_SIZE
    """Target number of suffixes to sort at a time."""
    hot_copies: int = 100_000
    """Occurrence count above which an anchor's segments are spread across all shards."""


def find_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Find each document's spans covered by windows that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets,
    and the ``kept`` bytes, which may end mid-character. Matching uses the original input text.
    Duplicates within a document or between rows with the same id are not removed, and texts
    shorter than a window are unchanged.
    """
    return _deduplicate_substrings(
        docs.select(doc_id(), text_or_empty()), config, whole_characters=False
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``, expanded to character boundaries.

    All rows are retained, even if their text becomes empty. Null text stays null. The other columns
    pass through Arrow, so Spark rejects year-month interval columns.
    """

    def with_text(row: Column, old_text: Column, new_text: Column) -> Column:
        return row.withField("text", F.when(old_text.isNotNull(), new_text)).alias(
            "row"
        )

    input_df = docs.select(
        doc_id(), text_or_empty(), with_text(F.struct("*"), F.col("text"), F.lit(""))
    )
    deduplicated_row = with_text(
        F.col("row"), F.col("row.text"), F.col("kept").cast("string")
    )
    return (
        _deduplicate_substrings(input_df, config, whole_characters=True)
        .select(deduplicated_row)
        .select("row.*")
    )


def _deduplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig, whole_characters: bool
) -> DataFrame:
    if config.length < 1:
        raise ValueError("a repeat must be at least one byte long")
    blocks = TextBlocks(docs, config.block_bytes)
    num_shards = blocks.count
    messages = blocks.count_hashes(
        lambda block: _build_segments(block, config.length).anchors
    )
    messages = blocks.answer(
        messages,
        lambda *args: _route_segments(*args, config, num_shards),
        _RECORD_SCHEMA,
    )
    for _ in ("segments", "windows of hot segments"):
        messages = blocks.relay(
            messages, lambda _, records: _process_shard(records, config, num_shards)
        )
    schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    # Passthrough timestamps arrive in the session time zone and must be returned as UTC.
    arrow_schema = to_arrow_schema(schema)
    return blocks.deliver(
        messages,
        lambda _, block, spans: _remove_spans(block, spans, whole_characters).cast(
            arrow_schema
        ),
        schema,
    )


class _Segments(NamedTuple):
    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def _compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of each ``length``-byte window in ``data``."""
    width = 8 * (length // 16) or min(length, 8)
    chunk_hashes = arrays.mix64(
        arrays.sliding_byte_windows(data, "<u8") & arrays.BYTE_MASKS[min(width, 8)]
    )
    num_substrings = len(data) - width + 1
    min_hashes = np.zeros(num_substrings, np.uint64)
    for offset in range(0, width, 8):
        min_hashes += chunk_hashes[offset : offset + num_substrings]
        min_hashes *= arrays.GOLDEN_RATIO_64
    num_covered = 1
    while step := min(num_covered, length - width + 1 - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes


def _build_segments(block: pa.Table, length: int) -> _Segments:
    """Group a block's consecutive windows into segments that share an anchor and a document."""
    data, offsets = arrays.flatten_strings(block["text"])
    anchor_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for scan_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        window_anchors = _compute_window_anchors(
            data[scan_start : scan_start + _WINDOWS_PER_SCAN + length - 1], length
        )
        run_starts = np.flatnonzero(arrays.mark_run_starts(window_anchors))
        anchor_starts.append(scan_start + run_starts)
        anchors.append(window_anchors[run_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)

    window_stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    boundaries = np.sort(np.concatenate([anchor_starts, offsets, window_stops]))
    boundaries = boundaries[arrays.mark_run_starts(boundaries)]
    row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] < window_stops[row_ids], np.diff(boundaries), 0
    )
    segment_counts = -(-window_counts // _WINDOWS_PER_SEGMENT)
    run_ids = arrays.lengths_to_run_ids(segment_counts)
    offsets_in_run = _WINDOWS_PER_SEGMENT * arrays.concat_ranges(0, segment_counts)
    starts = boundaries[run_ids] + offsets_in_run
    anchors = arrays.mix64(anchors[np.searchsorted(anchor_starts, starts, "right") - 1])
    window_counts = np.minimum(
        window_counts[run_ids] - offsets_in_run, _WINDOWS_PER_SEGMENT
    )
    return _Segments(data, row_ids[run_ids], starts, window_counts, anchors)


def _build_records(
    block_ids, starts, sizes, segments=None, doc_ids=0, is_hot=False
) -> pa.Table:
    """Build candidate records, or spans to remove if ``segments`` is omitted."""

    def to_column(values, dtype) -> np.ndarray:
        return np.broadcast_to(values, len(starts)).astype(dtype)

    return pa.table(
        {
            "block": to_column(block_ids, np.int32),
            "start": to_column(starts, np.int32),
            "size": to_column(sizes, np.int32),
            "doc_id": to_column(doc_ids, np.int64),
            "hot": to_column(is_hot, bool),
            "segment": (
                pa.nulls(len(starts), pa.binary()) if segments is None else segments
            ),
        }
    )


def _columns_to_numpy(records: pa.Table, *names: str) -> list[np.ndarray]:
    return [records[name].to_numpy() for name in names]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    spans = map(slice, starts.tolist(), (starts + sizes).tolist())
    return pa.array(map(buffer.__getitem__, spans), pa.binary(), size=len(starts))


def _find_first_occurrences(
    records: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each record's segment id, and each segment's minimum doc id."""
    encoded = records["segment"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, segment_ids, records["doc_id"].to_numpy())
    return encoded.dictionary, segment_ids, min_doc_ids


def _find_duplicate_segments(records: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return a mask and the spans of records whose segment also occurs under a smaller doc id."""
    _, segment_ids, min_doc_ids = _find_first_occurrences(records)
    is_duplicate = records["doc_id"].to_numpy() > min_doc_ids[segment_ids]
    return is_duplicate, _build_records(
        *_columns_to_numpy(records.filter(is_duplicate), "block", "start", "size")
    )


def _route_records(
    candidates: pa.Table, hashes: np.ndarray, spans: list[pa.Table], num_shards: int
) -> pa.Table:
    """Route candidates to shards by hash, and spans back to their source blocks."""
    source_block_ids = [records["block"].to_numpy() for records in spans]
    destinations = np.concatenate(
        [(hashes % np.uint64(num_shards)).astype(np.int32), *source_block_ids]
    )
    candidates = _with_sizes(candidates, pa.array(np.zeros(len(candidates), np.int32)))
    return pa.concat_tables([candidates, *spans]).append_column(
        "address", pa.array(destinations)
    )


def _with_sizes(records: pa.Table, sizes: pa.Array | pa.ChunkedArray) -> pa.Table:
    return records.set_column(records.column_names.index("size"), "size", sizes)


def _route_segments(
    block_id: int,
    block: pa.Table,
    anchor_counts: pa.Table,
    config: SubstringDedupConfig,
    num_shards: int,
) -> pa.Table:
    data, *fields = block_segments = _build_segments(block, config.length)
    corpus_counts = get_corpus_counts(block_segments.anchors, anchor_counts, num_shards)
    row_ids, starts, window_counts, anchors, corpus_counts = (
        field[corpus_counts > 1] for field in (*fields, corpus_counts)
    )
    sizes = window_counts + config.length - 1
    is_hot = corpus_counts > config.hot_copies
    segments = _extract_substrings(data, starts, sizes)
    anchors[is_hot] = arrays.hash_strings(segments.filter(is_hot))
    doc_ids = block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[row_ids]
    records = _build_records(block_id, starts, sizes, segments, doc_ids, is_hot)
    is_duplicate, spans = _find_duplicate_segments(records)
    return _route_records(
        records.filter(~is_duplicate), anchors[~is_duplicate], [spans], num_shards
    )


def _process_shard(
    records: pa.Table, config: SubstringDedupConfig, num_shards: int
) -> pa.Table:
    """Find a shard's duplicates, reroute hot segments as windows, and forward existing spans."""
    sizes = pc.coalesce(pc.binary_length(records["segment"]), records["size"])
    records = _with_sizes(records, sizes)
    is_span = pc.field("segment").is_null()
    is_hot = pc.field("hot")
    window_spans = _find_duplicate_windows(records.filter(~is_span & ~is_hot), config)
    hot_records = records.filter(is_hot)
    is_duplicate, segment_spans = _find_duplicate_segments(hot_records)
    windows = _explode_windows(hot_records.filter(~is_duplicate), config.length)
    spans = [records.filter(is_span), window_spans, segment_spans]
    return _route_records(
        windows, arrays.hash_strings(windows["segment"]), spans, num_shards
    )


def _explode_windows(records: pa.Table, length: int) -> pa.Table:
    data, offsets = arrays.flatten_strings(records["segment"])
    block_ids, starts, sizes, doc_ids = _columns_to_numpy(
        records, "block", "start", "size", "doc_id"
    )
    record_ids = arrays.lengths_to_run_ids(sizes - length + 1)
    window_offsets = arrays.concat_ranges(0, sizes - length + 1)
    windows = arrays.sliding_byte_windows(data, f"S{length}")[
        offsets[record_ids] + window_offsets
    ]
    segments = arrays.build_byte_strings(
        windows.view(np.uint8), length * np.arange(len(record_ids) + 1)
    )
    return _build_records(
        block_ids[record_ids],
        starts[record_ids] + window_offsets,
        length,
        segments,
        doc_ids[record_ids],
    )


def _find_duplicate_windows(
    records: pa.Table, config: SubstringDedupConfig
) -> pa.Table:
    """Return the spans of windows that also occur in a record with a smaller doc id."""
    segments, segment_ids, min_doc_ids = _find_first_occurrences(records)
    text, offsets = arrays.flatten_strings(segments)
    window_counts = np.diff(offsets) - config.length + 1
    positions = arrays.concat_ranges(offsets[:-1], window_counts)
    window_segment_ids = arrays.lengths_to_run_ids(window_counts)
    window_min_doc_ids = min_value_per_substring(
        text,
        positions,
        min_doc_ids[window_segment_ids],
        config.length,
        config.bucket_size,
    )

    # Group each segment's windows into runs with the same minimum doc id, then expand per record.
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(window_segment_ids, window_min_doc_ids)
    )
    sizes = np.diff(run_starts, append=len(window_segment_ids)) + config.length - 1
    run_offsets = np.searchsorted(
        window_segment_ids[run_starts], np.arange(len(segments) + 1)
    )
    run_counts = np.diff(run_offsets)[segment_ids]
    record_ids = arrays.lengths_to_run_ids(run_counts)
    run_ids = arrays.concat_ranges(run_offsets[segment_ids], run_counts)
    block_ids, starts, doc_ids = _columns_to_numpy(records, "block", "start", "doc_id")
    is_duplicate = window_min_doc_ids[run_starts[run_ids]] < doc_ids[record_ids]
    record_ids = record_ids[is_duplicate]
    run_ids = run_ids[is_duplicate]
    offsets_in_segment = (
        positions[run_starts[run_ids]] - offsets[segment_ids[record_ids]]
    )
    return _build_records(
        block_ids[record_ids], starts[record_ids] + offsets_in_segment, sizes[run_ids]
    )


def _remove_spans(block: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    """Remove spans from a block and return each row with its remaining text and merged spans."""
    data, offsets = arrays.flatten_strings(block["text"])
    starts, sizes = (
        a.astype(np.int64)
        for a in _columns_to_numpy(spans.sort_by("start"), "start", "size")
    )
    stops = starts + sizes
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
    max_stops = np.maximum.accumulate(stops)
    is_span_start = arrays.mark_run_starts(row_ids)
    is_span_start[1:] |= starts[1:] > max_stops[:-1]
    row_ids = row_ids[is_span_start]
    starts = starts[is_span_start]
    stops = max_stops[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(row_ids, np.arange(len(block) + 1))
    cumulative_removed = arrays.lengths_to_offsets(stops - starts)[span_offsets]
    boundaries = np.concatenate(
        [[0], np.stack([starts, stops], axis=1).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    relative_bounds = [starts - offsets[row_ids], stops - offsets[row_ids]]
    result_columns = {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": arrays.build_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]), span_offsets
        ),
        "kept": arrays.build_byte_strings(
            data[keep_mask], offsets - cumulative_removed
        ),
    }
    passthrough_columns = {
        name: block[name]
        for name in block.column_names
        if name not in ("text", "address")
    }
    return pa.table(passthrough_columns | result_columns)
