"""End-to-end tests for the five-stage pipeline, using a corpus with one test case per stage."""

import pytest

import corpus_pipeline
from rainfare.llm import queries
from rainfare.storage.reports import load_latest_report
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    replace_words,
    create_documents_df,
    generate_text,
    write_data_folder,
)
from tests.llm.test_packing import expected_pieces, sequence_lengths

LONG = generate_text(1, 30_000)
TWICE = generate_text(2, 80)
OTHER = generate_text(3, 80)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, LONG),
    (4, TWICE),
    (4, TWICE),
    (4, OTHER),
    (None, OTHER),
]
EXPECTED_ROWS_BY_STAGE = {
    "toxicity": EDGE_CASE_DOCUMENTS,
    "exact_dedup": [(2, ""), (3, LONG), (4, TWICE), (4, OTHER)],
    "minhash_near_dedup": [(1, None), (3, LONG), (4, TWICE), (4, OTHER)],
    "suffix_array_dedup": [*EDGE_CASE_DOCUMENTS[:-1], (None, "")],
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(500, 70)
    original = generate_text(501, 300)
    rows = {n: generate_text(n, 60) for n in range(40)}
    # Synthetic toxic text, used only as test data.
    rows |= {
        n: f"{generate_text(n, 30)} you worthless idiot {generate_text(-n - 900, 30)}"
        for n in range(40, 50)
    }
    rows |= {50: original, 51: original, 52: replace_words(original, 150), 53: None}
    rows |= {
        54: f"{generate_text(54, 2000)}[{passage}]",
        55: f"{generate_text(55, 50)}({passage})",
    }
    data_dir = write_data_folder(
        tmp_path, list(rows.items()), {n: int(n >= 40) for n in range(10, 47)}
    )

    packed = corpus_pipeline.run(spark, data_dir)

    output_dir = packed.inputFiles()[0].rsplit("/", 2)[0]
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.documents(spark, data_dir).dtypes for df in stage_dfs
    )
    ids = [set(rows), *({row.doc_id for row in df.collect()} for df in stage_dfs)]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        set(range(40, 50)),
        {50},
        {52},
        set(),
    ]

    expected_texts = {n: rows[n] for n in ids[-1]} | {55: f"{generate_text(55, 50)}()"}
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_dfs[-1].collect()} == {
        doc_id: (text, text and len(text)) for doc_id, text in expected_texts.items()
    }
    pieces = packed.collect()
    assert sorted(row[:5] for row in pieces) == sorted(
        expected_pieces(expected_texts.items(), 2048)
    )
    assert sum(sequence_lengths(pieces, 2048)) == sum(row.length for row in pieces)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, empty_corpus, name
):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "map('id', doc_id) AS tags", "NULL AS nothing"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    input_extras = [row[2:] for row in docs.collect()]
    assert_same_rows([row[:2] for row in rows], EXPECTED_ROWS_BY_STAGE[name])
    assert all(row[2:] in input_extras for row in rows)


def test_packing_includes_all_edge_case_rows(spark, empty_corpus):
    pieces = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, EDGE_CASE_DOCUMENTS), empty_corpus
    ).collect()
    assert_same_rows(
        [row[:5] for row in pieces], expected_pieces(EDGE_CASE_DOCUMENTS, 2048)
    )
    assert sum(sequence_lengths(pieces, 2048)) == sum(row.length for row in pieces)


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise OSError("a failure made up for the test")
        return docs.filter("doc_id > 2")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    data_dir = write_data_folder(tmp_path, [(1, "a"), (2, "b"), (3, "c")], {})
    output_dir = f"{tmp_path}/out"
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert [
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ] == ["c"]
    assert calls == ["first", "second", "second"]
    stages = load_latest_report(spark, output_dir, corpus_pipeline.REPORT_NAME)[
        "stages"
    ]
    assert {name: stage["rows"] for name, stage in stages.items()} == {
        "first": 2,
        "second": 1,
    }

    write_data_folder(tmp_path, [(7, "new")], {})
    assert [
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ] == ["new"]
