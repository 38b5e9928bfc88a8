"""Tests for best-fit packing against a naive packer, and for chunking against `tokenizers`."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from rainfare.llm import queries
from rainfare.llm.packing import (
    BestFitBins,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_documents


def expected_pieces(rows, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


@pytest.mark.parametrize("open_bins", [1, 2, 5, 1000])
def test_bitset_placement_matches_naive_best_fit(open_bins):
    rng = random.Random(0)
    bins = BestFitBins(50, open_bins)
    free_space = {}
    num_opened = 0
    for length in rng.choices(range(1, 51), k=3000):
        candidates = [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= length
        ]
        if not candidates and len(free_space) == open_bins and length < 50:
            del free_space[min(reversed(free_space), key=free_space.get)]
        bin_id = min(candidates, key=free_space.get, default=num_opened)
        num_opened += not candidates
        remaining = free_space.pop(bin_id, 50)
        assert bins.place(length) == (bin_id, 50 - remaining)
        if remaining > length:
            free_space[bin_id] = remaining - length


def test_query_packs_every_piece_with_little_unused_capacity(spark, corpus_dir):
    packed = queries.best_fit_packing(spark, corpus_dir).collect()
    pieces = expected_pieces(read_documents(corpus_dir), 2048)
    assert_same_rows(
        [row[:5] for row in packed], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    lengths = sequence_lengths(packed, 2048)
    assert len(lengths) <= 1.01 * sum(lengths) / 2048 + 1


def test_edge_case_rows_round_trip_through_sequences(spark):
    tokenizer = queries.load_tokenizer(queries.PACKING_TOKENIZER)
    packed_df = pack_pieces(
        chunk_documents(create_documents_df(spark, EDGE_CASE_ROWS), tokenizer, 0, 401),
        401,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, piece.tobytes()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    assert_same_rows(
        actual, [(piece[0], piece[4]) for piece in expected_pieces(EDGE_CASE_ROWS, 401)]
    )


def test_multi_stream_packing_is_independent_of_input_partitioning(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    lengths = [*random.Random(0).choices(range(1, 101), k=2000), None, 0, 101]
    pieces_df = spark.createDataFrame(
        pa.table({"stream": range(2003), "length": lengths})
    )
    first, second = (
        pack_pieces(pieces_df.repartition(n), 100, 20, 400).collect() for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert {row.length for row in first if row.sequence_id is None} == {None, 0, 101}
    packed_lengths = sequence_lengths(
        [row for row in first if row.sequence_id is not None], 100
    )
    assert sum(packed_lengths) == sum(lengths[:2000]) > 90 * len(packed_lengths)


def test_packing_preserves_extra_columns_of_any_type(spark):
    extra_columns = (
        "map('id', id) AS tags",
        "parse_json('[1]') AS extras",
        "id AS `a.b`",
    )
    packed = pack_pieces(
        spark.range(1, 5).selectExpr("id AS length", *extra_columns), 5
    ).collect()
    assert sequence_lengths(packed, 5) == [5, 5]
    assert all(
        row.tags == {"id": row.length} and row["a.b"] == row.length for row in packed
    )
