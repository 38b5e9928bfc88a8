"""Tests for serializing records exchanged between blocks as Spark-readable typed arrays."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainfare.llm import arrays
from rainfare.llm.blocks import TextBlocks, pack_records, unpack_records
from rainfare.llm.corpus import doc_id, text_or_empty
from tests.llm.corpora import create_documents_df

FIELDS = pa.schema(
    {
        "address": pa.int32(),
        "a": pa.binary(),
        "id": pa.int64(),
        "hot": pa.bool_(),
        "b": pa.binary(),
    }
)
STRINGS = st.none() | st.binary(max_size=9)
LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), STRINGS, LONGS, st.booleans(), STRINGS)))
def test_pack_and_unpack_round_trip_records_per_address(rows):
    records = pa.Table.from_pylist(
        [dict(zip(FIELDS.names, row)) for row in rows], FIELDS
    )
    packed = pack_records(records)
    assert len(packed) == len({row[0] for row in rows})
    for address in range(4):
        predicate = pc.field("address") == address
        assert unpack_records(packed.filter(predicate)).equals(
            records.filter(predicate).drop_columns("address")
        )


def test_packed_hash_counts_are_readable_by_spark(spark):
    rows = [(n, f"text {min(n, 2)}") for n in range(9)] + [(9, "text 0")]
    blocks = TextBlocks(
        create_documents_df(spark, rows).select(doc_id(), text_or_empty())
    )
    packed_counts = blocks.count_hashes(
        lambda block: arrays.hash_strings(block["text"])
    )
    counts = packed_counts.select(F.inline(F.arrays_zip("key", "count"))).distinct()
    assert sorted(row["count"] for row in counts.collect()) == [2, 7]
