"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm import queries
from rainfare.llm.suffix_dedup import (
    SubstringDedupConfig,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from rainfare.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    id_sort_key,
    read_documents,
)


def brute_force_dedup(rows, length=50):
    """Remove substrings of at least `length` bytes that occur in a document with a smaller id.

    Yield (id, byte count, removed byte count, removed spans, remaining bytes) for each row.
    """
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: id_sort_key(row[0])):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], id_sort_key(doc_id))
    for doc_id, data in encoded_rows:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < id_sort_key(doc_id):
                removed_mask[start : start + length] = b"\x01" * length
        spans = [run.span() for run in re.finditer(b"\x01+", removed_mask)]
        remaining = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        yield doc_id, len(data), sum(removed_mask), spans, remaining


def run_suffix_dedup(spark, rows, config):
    result = find_duplicate_spans(create_documents_df(spark, rows), config).collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD
        for a, b in itertools.product(DIFFERENCE_COVER, DIFFERENCE_COVER)
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a"]), st.integers(1, 90))
    ),
    st.integers(5, 400),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    text = b"".join(pattern * repeats for pattern, repeats in runs)[:900]
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert [start for bucket in buckets for start in bucket] == expected


def test_bucket_size_is_bounded_when_all_suffixes_share_prefix():
    buckets = list(
        SuffixSorter(np.full(50_000, 97, np.uint8)).buckets(np.arange(50_000), 1000)
    )
    assert max(map(len, buckets)) < 2000
    assert np.array_equal(np.concatenate(buckets), np.arange(50_000)[::-1])


def test_query_matches_brute_force(spark, corpus_dir):
    expected = [
        (*counts, len(spans), hashlib.sha256(remaining).hexdigest())
        for *counts, spans, remaining in brute_force_dedup(read_documents(corpus_dir))
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize("hot_copies", [1, 3, 100_000])
def test_result_is_independent_of_tuning_parameters(spark, hot_copies):
    shared = generate_text(9, 12)
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text(100 + n, 9)} {shared} {generate_text(n, 5)}")
        for n in range(60)
    ]
    config = SubstringDedupConfig(
        block_bytes=20_000, bucket_size=50, hot_copies=hot_copies
    )
    assert_same_rows(run_suffix_dedup(spark, rows, config), brute_force_dedup(rows))


def test_row_duplicated_across_blocks_does_not_match_itself(spark):
    duplicate_rows = [(5, f"{generate_text(1, 20)} {generate_text(2, 20)}")] * 100
    rows = [(1, generate_text(1, 20)), *duplicate_rows, (9, generate_text(2, 20))]
    assert_same_rows(
        run_suffix_dedup(spark, rows, SubstringDedupConfig(block_bytes=2000)),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("length", [1, 12, 17, 70])
def test_custom_match_lengths_on_two_character_alphabet(spark, length):
    rng = random.Random(length)
    sizes = enumerate(rng.sample(range(200), 40))
    rows = [(n, "".join(rng.choices("a\0", [12, 1], k=size))) for n, size in sizes]
    assert_same_rows(
        run_suffix_dedup(spark, rows, SubstringDedupConfig(length)),
        brute_force_dedup(rows, length),
    )


def test_matches_require_fifty_bytes_and_do_not_cross_document_boundaries(spark):
    text = "".join(chr(40 + n) for n in range(80))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text[:79]),
        (4, text[:49]),
        (5, f"!{text[30:]}!"),
    ]
    removed_spans = {
        row[0]: row[3] for row in run_suffix_dedup(spark, rows, SubstringDedupConfig())
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 51)]}


def test_remove_duplicate_spans_preserves_columns_and_character_boundaries(spark):
    shared = "x" * 60
    docs = create_documents_df(
        spark, [(1, f"ä{shared}ä"), (2, f"1Ĥ{shared}ö2"), (3, None), (4, shared)]
    )
    deduplicated_df = remove_duplicate_spans(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.drop("text").collect(), docs.drop("text").collect()
    )
    texts = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts == {1: f"ä{shared}ä", 2: "12", 3: None, 4: ""}
