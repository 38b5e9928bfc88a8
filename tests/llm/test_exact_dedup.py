"""Tests for exact document deduplication."""

from collections import Counter

from rainfare.llm import queries
from rainfare.llm.exact_dedup import (
    PREFIX_CHARS,
    _is_duplicate_candidate,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

SHARED_PREFIX = "x" * PREFIX_CHARS
ROWS = [
    (1, f"{SHARED_PREFIX} same"),
    (2, f"{SHARED_PREFIX} same"),
    (2, f"{SHARED_PREFIX} same"),
    (3, f"{SHARED_PREFIX} Same"),
    (4, f"{SHARED_PREFIX} same "),
    (5, None),
    (6, ""),
    (None, ""),
    (None, "no id"),
]


def test_query_matches_sql_spec(spark, corpus_dir):
    result = queries.exact_copies(spark, corpus_dir)
    assert_matches_sql(result, queries.EXACT_COPIES_SQL, corpus_dir)


def test_keeps_one_row_per_text_with_ties_and_nulls(spark):
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 3, False),
        (6, 6, 3, True),
        (None, 6, 3, False),
        (None, None, 1, True),
    ]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, ROWS)).collect(), expected
    )


def test_drop_exact_duplicates_leaves_retained_rows_unchanged(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter([2, 3, 4, 6, None])


def test_prefilter_skips_most_unique_texts_and_keeps_large_group_intact(spark):
    unique_rows = [(n, generate_text(n, 20 + n % 7)) for n in range(2000)]
    docs = create_documents_df(
        spark, unique_rows + [(n, "copy") for n in range(2000, 5000)]
    )
    assert (
        3000 <= docs.filter(_is_duplicate_candidate(docs, PREFIX_CHARS)).count() < 3100
    )
    groups = Counter(
        (row.keep_id, row.group_size) for row in find_exact_duplicates(docs).collect()
    )
    assert groups == {(4999, 3000): 3000} | {(n, 1): 1 for n in range(2000)}
