"""Deduplicate lines across documents to remove boilerplate such as headers, menus and footers.

Lines are shuffled as 128-bit hashes. These are range-partitioned and sorted by hash, document and
position, so a line's first occurrence is read first and heavily skewed lines are spread across
many partitions. The result is a run-length encoded keep bitmap per document; duplicate detection
shuffles no text.

Texts are split on line feeds, and an empty text is one empty line. The dedup key is the line with
ASCII whitespace trimmed and A-Z lowercased. For each key, the document with the smallest id keeps
all its occurrences. Rows with the same id are not deduplicated against each other.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import mark_run_starts
from rainfare.llm.corpus import (
    WHITESPACE,
    with_columns_evaluated_once,
    doc_id,
    doc_sort_key,
    evaluate_once,
    get_num_partitions,
    text_or_empty,
)
from rainfare.llm.groups import with_group_totals
from rainfare.operators.frames import null_safe_join
from rainfare.storage.scratch import materialize

MIN_CHARS = 10
_LINES_PER_PARTITION = 2_000_000

# The text hash distinguishes rows that have the same id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
# The row id is the final tiebreaker, so range partitioning can also split duplicate rows.
_SORT_KEYS = ["high", "low", "rank", "position", "row"]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n", -1)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's line count and the position and hash of each dedup key.

    Keys shorter than ``min_chars`` are skipped.
    """

    def trim_line(line: Column, position: Column) -> Column:
        return F.struct(
            position.alias("position"), F.btrim(line, F.lit(WHITESPACE)).alias("line")
        )

    def hash_line(entry: Column) -> Column:
        return evaluate_once(
            F.translate(entry["line"], string.ascii_uppercase, string.ascii_lowercase),
            lambda key: F.struct(
                entry["position"].alias("position"),
                F.xxhash64(key).alias("high"),
                F.xxhash64(F.lit("low"), key).alias("low"),
            ),
        )

    eligible_lines = F.filter(
        F.transform("lines", trim_line),
        lambda entry: F.length(entry["line"]) >= min_chars,
    )
    return docs.select(doc_id(), _text_hash(), _split_lines().alias("lines")).select(
        *_DOCUMENT_KEYS,
        F.size("lines").alias("n_lines"),
        F.transform(eligible_lines, hash_line).alias("keys"),
    )


def _iter_duplicate_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's boundary rows and the lines already seen in an earlier document.

    The first and last hashes may span neighboring partitions. Their first occurrences in this
    partition are emitted with ``border`` set so they can be compared across partitions.
    """

    def with_boundary_flag(rows: pa.RecordBatch, is_boundary: bool) -> pa.RecordBatch:
        return rows.append_column("border", pa.array(np.full(len(rows), is_boundary)))

    carryover_row = first_hash = None
    for batch in batches:
        if carryover_row is not None:
            batch = pa.concat_batches([carryover_row, batch])
        high, low, ranks = (batch[name].to_numpy() for name in ("high", "low", "rank"))
        first_hash = first_hash or (high[0], low[0])
        run_starts = np.maximum.accumulate(
            np.where(mark_run_starts(high, low), np.arange(len(batch)), 0)
        )
        is_duplicate = ranks > ranks[run_starts]
        yield with_boundary_flag(batch.filter(is_duplicate), False)
        yield with_boundary_flag(
            batch.filter(
                ~is_duplicate & (high == first_hash[0]) & (low == first_hash[1])
            ),
            True,
        )
        carryover_row = batch.take(run_starts[-1:])
    if carryover_row is not None:
        yield with_boundary_flag(carryover_row, True)


def _encode_keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Encode sorted ``dropped`` positions as alternating run lengths of kept and dropped lines."""
    run_starts = F.filter(
        dropped, lambda pos, i: ~F.get(dropped, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        dropped, lambda pos, i: ~F.get(dropped, i + 1).eqNullSafe(pos + 1)
    )
    return evaluate_once(
        F.sort_array(
            F.concat(
                run_starts, F.transform(run_ends, lambda pos: pos + 1), F.array(n_lines)
            )
        ),
        lambda ends: F.transform(
            ends, lambda end, i: end - F.nvl(F.get(ends, i - 1), F.lit(0))
        ),
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``keep_runs`` per distinct ``(doc_id, text_hash)``.

    ``keep_runs`` is a run-length encoded bitmap: alternating counts of kept and dropped lines,
    starting with kept. Keys of fewer than ``min_chars`` code points are never dropped.
    """
    with_row_ids = _hash_lines(docs, min_chars).withColumn(
        "row", F.monotonically_increasing_id()
    )
    hashed_docs = materialize(with_row_ids)
    total_lines = hashed_docs.agg(F.sum("n_lines")).first()[0] or 0
    lines = hashed_docs.select(
        *_DOCUMENT_KEYS, "row", doc_sort_key().alias("rank"), F.inline("keys")
    )
    num_partitions = get_num_partitions(
        docs.sparkSession, total_lines, _LINES_PER_PARTITION
    )
    flagged_lines = materialize(
        lines.repartitionByRange(num_partitions, *_SORT_KEYS)
        .sortWithinPartitions(*_SORT_KEYS)
        .mapInArrow(
            _iter_duplicate_lines,
            lines.withColumn("border", F.lit(True)).schema.toNullable(),
        )
    )
    boundary_lines = flagged_lines.filter("border").withColumn(
        "hash", F.struct("high", "low")
    )
    boundary_lines = with_group_totals(
        boundary_lines, "hash", "row", first=(F.min, "rank")
    )
    duplicate_dfs = [
        flagged_lines.filter(~F.col("border")),
        boundary_lines.filter(F.col("rank") > F.col("first")),
    ]
    combined = hashed_docs.select(*_DOCUMENT_KEYS, "n_lines")
    for df in duplicate_dfs:
        combined = combined.unionByName(
            df.select(*_DOCUMENT_KEYS, "position"), allowMissingColumns=True
        )
    per_document = combined.groupBy(*_DOCUMENT_KEYS).agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("positions")
    )
    return with_columns_evaluated_once(
        per_document, dropped=F.sort_array("positions")
    ).select(
        *_DOCUMENT_KEYS,
        F.col("n_lines").cast("long"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _encode_keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text``."""
    keep_mask = F.flatten(
        F.transform("keep_runs", lambda run, i: F.array_repeat(i % 2 == 0, run))
    )
    kept_lines = F.zip_with(
        _split_lines(), keep_mask, lambda line, keep: F.when(keep, line)
    )
    text = F.when(F.col("n_dropped") > 0, F.array_join(kept_lines, "\n")).otherwise(
        F.col("text")
    )
    joined = null_safe_join(
        docs.select(doc_id(), _text_hash(), text_or_empty()), bitmaps, _DOCUMENT_KEYS
    )
    return joined.select("doc_id", "n_lines", "n_dropped", text.alias("text"))
