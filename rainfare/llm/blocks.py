"""Partition a corpus into blocks that exchange many small records.

Documents are shuffled once into numbered blocks that fit in memory. Each block sends records
about its texts to addresses (shuffle keys in the same range as the block ids) and receives
responses the same way. Records outnumber documents by hundreds to one, so all records with the
same sender and address are packed into one row, with a typed array per field. Spark shuffles and
compresses the packed rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rainfare.llm.arrays import build_list_array, release_memory, mark_run_starts
from rainfare.llm.corpus import get_num_partitions, get_num_chunks
from rainfare.llm.groups import build_key_filter
from rainfare.storage.scratch import materialize

_LEAST_BLOCK_BYTES = 4 * 2**20
_MOST_BLOCK_BYTES = 16 * 2**20
_TEXT_BYTES_PER_ADDRESS = 4096
_BYTES_PER_ROW = 64
_BLOCKS_PER_PARTITION = 64
_COUNTS = pa.schema(
    {
        "address": pa.int32(),
        "sender": pa.int32(),
        "key": pa.int32(),
        "count": pa.int64(),
    }
)

BlockHandler = Callable[[int, pa.Table, pa.Table], pa.Table]
"""A callback that takes a block id, the block's rows and the records sent to the block."""


def pack_records(records: pa.Table) -> pa.Table:
    """Pack records into one row per ``address``, collecting every other column into an array."""
    records = records.sort_by("address")
    addresses = records["address"].to_numpy()
    payload = records.drop_columns("address")
    run_starts = np.flatnonzero(mark_run_starts(addresses))
    offsets = np.append(run_starts, len(records))
    columns = [
        build_list_array(column.combine_chunks(), offsets) for column in payload.columns
    ]
    return pa.table(
        [addresses[run_starts], *columns], ["address", *payload.column_names]
    )


def unpack_records(packed: pa.Table) -> pa.Table:
    """Flatten rows from ``pack_records`` back into records, dropping the address."""
    payload = packed.drop_columns("address")
    return pa.table(
        [pc.list_flatten(column) for column in payload.columns], payload.column_names
    )


class TextBlocks:
    """Rows with ``doc_id`` and ``text``, partitioned into blocks of about ``block_bytes`` of text.

    A task needs roughly 30 times ``block_bytes`` of memory, and larger blocks pack more records
    per row. The default size scales from 4 to 16 MB with the square root of the corpus size. Rows
    are assigned by a hash of their id and text, so task retries are deterministic. Duplicate rows
    (same id and text) that would overflow a block are spread across all blocks instead, and that
    assignment is materialized.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None) -> None:
        content_hash = F.xxhash64("doc_id", "text").alias("content")
        row_bytes = F.octet_length("text").cast("long") + _BYTES_PER_ROW
        hash_stats = docs.groupBy(content_hash).agg(
            F.count("*").alias("rows"),
            F.sum(row_bytes).alias("bytes"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated_bytes"),
        )
        stats = hash_stats.agg(
            F.sum("rows"), F.sum("bytes"), F.max("repeated_bytes")
        ).fillna(0)
        self.documents, total_bytes, max_duplicate_bytes = stats.first()

        target_bytes = max(
            math.isqrt(total_bytes * _TEXT_BYTES_PER_ADDRESS), _LEAST_BLOCK_BYTES
        )
        block_bytes = block_bytes or min(target_bytes, _MOST_BLOCK_BYTES)
        min_blocks = get_num_chunks(total_bytes, block_bytes)
        self._partitions = get_num_partitions(
            docs.sparkSession, min_blocks, _BLOCKS_PER_PARTITION
        )
        self.count = max(min_blocks, self._partitions)

        assigned = self._deal(docs, content_hash)
        if max_duplicate_bytes > block_bytes:
            skewed_keys = hash_stats.where(
                F.col("repeated_bytes") > block_bytes
            ).select("content")
            is_skewed = build_key_filter(materialize(skewed_keys))(content_hash)
            salted = self._deal(
                docs.where(is_skewed), F.xxhash64(F.monotonically_increasing_id())
            )
            assigned = assigned.where(~is_skewed).union(materialize(salted))
        self._texts = self._by_address(assigned)

    def _deal(self, docs: DataFrame, hash_col: Column) -> DataFrame:
        return docs.withColumn(
            "address", F.pmod(hash_col, F.lit(self.count)).cast("int")
        )

    def _by_address(self, df: DataFrame) -> GroupedData:
        return df.repartition(self._partitions, "address").groupBy("address")

    def relay(
        self, messages: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Call ``handler`` with each address and its records, and pack the results to forward."""

        def forward_records(key: tuple, packed: pa.Table) -> pa.Table:
            return _finalize_result(
                pack_records(handler(key[0].as_py(), unpack_records(packed)))
            )

        return self._by_address(messages).applyInArrow(forward_records, messages.schema)

    def deliver(self, messages: DataFrame, handler: BlockHandler, schema) -> DataFrame:
        """Cogroup each block with its messages and return the rows that ``handler`` produces."""

        def process_block(key: tuple, rows: pa.Table, packed: pa.Table) -> pa.Table:
            return _finalize_result(
                handler(key[0].as_py(), _sort_block_rows(rows), unpack_records(packed))
            )

        return self._texts.cogroup(self._by_address(messages)).applyInArrow(
            process_block, schema
        )

    def answer(
        self, messages: DataFrame, handler: BlockHandler, schema: pa.Schema
    ) -> DataFrame:
        """Call ``handler`` on each block and pack its response records, which match ``schema``."""
        return self.deliver(
            messages,
            lambda *args: pack_records(handler(*args)),
            _get_packed_schema(schema),
        )

    def count_hashes(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count corpus-wide occurrences of the hashes that ``hash_fn`` computes for each block.

        Returns the messages for ``get_corpus_counts``. A block sends each distinct hash once with
        its local count, and receives totals only for non-unique hashes. The address encodes part
        of the hash and another 32 bits are shuffled. Regardless of corpus size, about one hash in
        7,000 therefore collides with another; counts are never underestimated.
        """
        num_blocks = self.count

        def count_block_hashes(key: tuple, rows: pa.Table) -> pa.Table:
            block_id = key[0].as_py()
            keys = _pack_hash_keys(hash_fn(_sort_block_rows(rows)), num_blocks)
            keys, counts = np.unique(keys, return_counts=True)
            return pack_records(
                _build_count_records(keys >> 32, block_id, keys, counts)
            )

        def sum_counts(address: int, records: pa.Table) -> pa.Table:
            senders, keys, counts = _get_count_columns(records)
            key_indices = np.unique(keys, return_inverse=True)[1]
            totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
            repeated = totals > 1
            return _build_count_records(
                senders[repeated], address, keys[repeated], totals[repeated]
            )

        return self.relay(
            self._texts.applyInArrow(count_block_hashes, _get_packed_schema(_COUNTS)),
            sum_counts,
        )


def get_corpus_counts(
    hashes: np.ndarray, records: pa.Table, num_blocks: int
) -> np.ndarray:
    """Look up corpus-wide counts for a block's hashes in its records from ``count_hashes``."""
    senders, keys, counts = _get_count_columns(records)
    repeated_keys = senders.astype(np.uint64) << 32 | keys.view(np.uint32)
    indices = pc.index_in(
        _pack_hash_keys(hashes, num_blocks), pa.array(repeated_keys)
    ).fill_null(len(repeated_keys))
    return np.append(counts, 1)[indices.to_numpy()]


def _get_packed_schema(record_schema: pa.Schema) -> StructType:
    return from_arrow_schema(pack_records(record_schema.empty_table()).schema)


def _finalize_result(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that offsets into its text stay valid."""
    keys = rows.select(["doc_id", "text"])
    return rows.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _pack_hash_keys(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    """Build 64-bit keys with each hash's address in the high half and its low 32 bits below."""
    return ((hashes >> 32) * np.uint64(num_blocks) >> 32) << 32 | hashes & 0xFFFFFFFF


def _build_count_records(
    addresses: np.ndarray, sender: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    senders = np.full(len(keys), sender, np.int32)
    return pa.table(
        [addresses.astype(np.int32), senders, keys.astype(np.int32), counts],
        schema=_COUNTS,
    )


def _get_count_columns(records: pa.Table) -> list[np.ndarray]:
    return [records[name].to_numpy() for name in ("sender", "key", "count")]
