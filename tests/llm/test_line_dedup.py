"""Tests for line-level deduplication across documents."""

import string

from rainfare.llm import queries
from rainfare.llm.corpus import WHITESPACE
from rainfare.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, id_sort_key

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(WHITESPACE).translate(ASCII_LOWERCASE_TABLE)

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_query_matches_sql_spec(spark, corpus_dir):
    result = queries.repeated_lines(spark, corpus_dir)
    assert_matches_sql(result, queries.REPEATED_LINES_SQL, corpus_dir)


def test_deduplicates_frequent_line_across_batches_and_partitions(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    footer = "the footer of every page"
    rows = EDGE_CASE_ROWS + [
        (500 - n, f"{footer}\nline number {n // 2}\n{footer}") for n in range(200)
    ]
    rows.append((20, "\n".join([footer] * 150)))
    docs = create_documents_df(spark, rows)
    assert_same_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs)).collect(),
        brute_force_line_dedup(rows),
    )


def test_row_duplicated_across_partitions_keeps_its_own_lines(spark):
    earlier_line = "a line of the first document"
    own_line = "a line of the repeated row"
    rows = [
        (1, earlier_line),
        *[(5, f"{own_line}\n{earlier_line}")] * 300,
        (9, own_line),
        *[(None, own_line)] * 100,
    ]
    docs = create_documents_df(spark, rows)
    assert_same_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs)).collect(),
        brute_force_line_dedup(rows),
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    a, b = "first long line", "second long line"
    docs = create_documents_df(
        spark,
        [(1, f"{a}\n{b}\n{a}"), (2, f"{a}\n{b}\nx\ny\n{a}\nz"), (3, b), (4, None)],
    )
    runs = dict(build_keep_bitmaps(docs).select("doc_id", "keep_runs").collect())
    assert runs == {1: [3], 2: [0, 2, 2, 1, 1], 3: [0, 1, 0], 4: [1]}
