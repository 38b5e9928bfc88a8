"""Tests for the label model on simulated voters and the toxicity scorer on held-out documents.

All abusive sentences are synthetic test data.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainfare.llm import queries
from rainfare.llm.label_model import fit_label_model
from rainfare.llm.lexicons import MinedLexicon, Terms
from rainfare.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from rainfare.llm.toxicity_voters import VOTERS, VoterEnsemble
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    generate_text,
    read_documents,
)
from tests.rows import create_dataframe as typed_frame

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(100_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.9, 0.7, 0.6, 0.5, 0.5], [0.02, 0.05, 0.01, 0.1, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.hstack([votes, votes[:, 3:4] ^ (rng.random((len(votes), 1)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, int)
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [toxic[fired].mean() for fired in votes.T], abs=0.02
    )
    assert 3 == model.parents[5] or 5 == model.parents[3]
    assert model.correlations[3, 5] > 0.8 > 0.05 > abs(model.correlations[1, 4])
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]], bool)) < 0.05


@pytest.mark.parametrize(
    "text, fired",
    [
        ("You’re an “IDIOT”, shut up", {"insults", "dismissal"}),
        ("f**k this garbage", {"masked_profanity", "contempt"}),
        ("Thanks, the scumble glaze is foolproof", {"courteous", "no_listed_word"}),
        ("", {"no_listed_word"}),
    ],
)
def test_fixed_voters_match_whole_words_and_phrases(text, fired):
    texts = pa.array([text])
    empty_lexicon = MinedLexicon(np.zeros(0, np.int64), np.zeros(0))
    (votes,) = VoterEnsemble(empty_lexicon).vote(texts, Terms(texts))
    assert {name for name, vote in zip(VOTERS, votes) if vote} == fired


def test_query_scores_every_document_and_detects_held_out_toxicity(spark, corpus_dir):
    actual = queries.toxicity_scores(spark, corpus_dir).collect()
    folds = [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n, _ in read_documents(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in actual], folds)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )

    label_columns = (
        pq.read_table(f"{corpus_dir}/labels.parquet").drop_null().to_pydict()
    )
    labels = dict(zip(label_columns["doc_id"], label_columns["toxic"]))
    holdout = [
        (labels[r.doc_id], r.predicted)
        for r in actual
        if r.held_out and r.doc_id in labels
    ]
    if len(holdout) > 50:
        assert 2 * holdout.count((1, 1)) / sum(map(sum, holdout)) > 0.9


def test_learns_new_toxic_terms_from_bounded_sample_and_keeps_edge_case_rows(spark):
    def make_text(doc_id):
        slurs = " ".join(f"grokk{generate_text(doc_id + n, 1)}" for n in range(3))
        return f"{generate_text(doc_id, 40)} {slurs if doc_id % 8 == 0 else ''} {generate_text(-doc_id, 20)}"

    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(100, 900))]
    )
    label_rows = [
        *((n, int(n % 8 == 0)) for n in range(100, 500)),
        (None, 1),
        (3, None),
        (104, 1),
    ]
    model = train_toxicity(
        docs, typed_frame(spark, LABEL_SCHEMA, label_rows), sample_size=200
    )

    non_toxic_rows = [row for row in docs.collect() if "grokk" not in (row.text or "")]
    assert_same_rows(drop_toxic(docs, model).collect(), non_toxic_rows)
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert (scores[0], scores[10]) == (scores[1], scores[11])


def test_benign_words_in_variants_of_toxic_text_are_not_flagged(spark):
    base_text = generate_text(9000, 150)
    rows = [
        (n, f"{generate_text(n, 50)} {'grokk blarg' * (n % 4 == 0)}")
        for n in range(400)
    ]
    rows += [
        (n, f"{replace_words(base_text, *range(n % 9, 150, 9))} grokk")
        for n in range(400, 600, 4)
    ]
    docs = create_documents_df(spark, rows)
    labels = typed_frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n, _ in rows])
    model = train_toxicity(docs, labels)
    retained_ids = {row.doc_id for row in drop_toxic(docs, model).collect()}
    assert retained_ids == {n for n, _ in rows if n % 4}
    assert model.predict(pa.array([base_text])) < 0.1


def test_learns_all_predictive_terms_without_lexicon_size_limit(spark):
    # Each synthetic slur is too short to share a stem, and is the only toxic term in its texts.
    slurs = [f"{n:04}" for n in range(4200)]
    toxic_texts = [f"{slur} {np.base_repr(n, 36)}" for n, slur in enumerate(slurs * 4)]
    rows = list(
        enumerate(
            [*toxic_texts, *(generate_text(-n, 1000) for n in range(20_000, 21_500))]
        )
    )
    labels = typed_frame(
        spark, LABEL_SCHEMA, [(n, int(n < len(toxic_texts))) for n, _ in rows]
    )
    model = train_toxicity(create_documents_df(spark, rows), labels)
    for lexicon in (model.panel.mined, model.lexicon):
        assert len(Terms(pa.array(slurs)).matches(lexicon.terms).owners) == len(slurs)
    assert model.predict(pa.array([f"what a {slur}" for slur in slurs])).min() > 0.9
    assert model.predict(pa.array(["what a day"])) < 0.1


def test_classifier_generalizes_beyond_fixed_voters_without_labels(spark):
    toxic_text = "shut up you stupid worthless snarfblat"
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 30)} {toxic_text * (n % 6 == 0)}")
            for n in range(300)
        ],
    )
    model = train_toxicity(docs, typed_frame(spark, LABEL_SCHEMA, []))
    benign_score, new_word_score, toxic_score = model.predict(
        pa.array(["what a day", "what a snarfblat", toxic_text])
    )
    assert (
        2 * benign_score < new_word_score and benign_score < 0.05 and toxic_score > 0.9
    )
