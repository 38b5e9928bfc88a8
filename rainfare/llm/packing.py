"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into streams of
bounded length, and each stream is packed in one pass, with a fixed number of sequences open. A
stream is processed in batches of about as many pieces as there are open sequences, each sorted
longest first so that short pieces fill the gaps. The result depends only on the pieces, not on
their partitioning or on task retries.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm import arrays
from rainfare.llm.bpe import SLICE_BYTES, Tokenizer
from rainfare.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    get_num_chunks,
    valid_utf8_text,
)
from rainfare.storage.scratch import materialize

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096
PIECES_PER_STREAM = 65_536


class BestFitBins:
    """A best-fit packer with at most ``open_bins`` open bins, indexed by a free-space bitset."""

    def __init__(self, capacity: int, open_bins: int, first_bin_id: int = 0) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._next_number = first_bin_id
        self._spaces = 0
        self._bins_by_space = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it; return the bin id and the offset.

        If none fits, open a new bin, first closing the fullest one if too many are open.
        """
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if not self._vacancies and length < self._capacity:
                self._take_fullest(1)
            bin_id = self._next_number
            free_space = self._capacity
            self._next_number += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        fit_mask = self._spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and its ``ids`` as little-endian 32-bit integers. The last piece may be shorter.
    An empty text yields one piece containing only ``eos_id``.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            encoded = tokenizer.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = arrays.lengths_to_run_ids(piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - capacity * piece_idx, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": capacity * piece_idx,
                    "length": lengths,
                    "ids": arrays.build_byte_strings(
                        ids.view(np.uint8), 4 * arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        limit_arrow_batch_size(docs)
        .select(doc_id(), valid_utf8_text())
        .mapInArrow(tokenize_and_split, schema)
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark does not hash."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*[F.struct("*")[name] for name in names])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_stream: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    The packer sees only lengths. Duplicate rows are placed separately. A piece whose length is null
    or not between 1 and ``capacity`` cannot be placed, and gets null in both columns.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError(
            "packing needs room for one token and one open sequence at least"
        )
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            _row_hash(pieces).alias("turn"),
            "length",
            F.struct("*").alias("row"),
        )
    )
    num_pieces = pieces.count()
    num_streams = get_num_chunks(num_pieces, pieces_per_stream)
    num_sort_batches = num_streams * get_num_chunks(num_pieces, num_streams * open_bins)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            placements = []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = BestFitBins(capacity, open_bins, stream << 32)
                placements.append(
                    bins.place(length)
                    if 0 < (length or 0) <= capacity
                    else (None, None)
                )
            sequence_ids, offsets = (
                pa.array(column, pa.int64()) for column in zip(*placements)
            )
            columns = {
                "number": batch["number"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(columns)

    sort_batch_id = F.pmod("turn", F.lit(num_sort_batches))
    placements_df = (
        pieces.select(
            "number",
            "length",
            "turn",
            (sort_batch_id % num_streams).cast("int").alias("stream"),
        )
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions(
            "stream", sort_batch_id, F.desc("length"), "turn", "number"
        )
        .mapInArrow(pack_partition, "number long, sequence_id long, offset long")
    )
    return pieces.join(placements_df, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id``, and list their ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids.alias("ids"), "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )
