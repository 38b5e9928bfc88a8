"""Tests for language model scoring: exact counts, normalization and gains on held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from rainfare.llm import lm_scoring, maxent, queries
from rainfare.llm.class_tree import CELLS, WIDTH, ClassTree
from rainfare.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from rainfare.llm.maxent import MaxEnt, hash_contexts
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_documents,
)


def unigram_scores(training_rows, rows):
    """Score rows with a reference unigram model that uses additive smoothing.

    Return (id, token count, in-vocabulary token count, base score) for each row, along with the
    total number of training tokens.
    """

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                base_score,
            )
        )
    return scores, counts.total()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def test_query_has_exact_counts_and_beats_unigram_baseline(spark, corpus_dir):
    rows = read_documents(corpus_dir)
    scores, total_tokens = unigram_scores(
        [row for row in rows if not held_out(row[0])], rows
    )
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    expected = [
        (n, held_out(n), size, known, total_tokens, base)
        for n, size, known, base in scores
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    if len(holdout := [row for row in actual if row.held_out]) > 100:
        assert sum(row.score for row in holdout) > 0.95 * sum(
            row.base_score for row in holdout
        )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[::2], []])
def test_edge_case_counts_are_exact_when_most_tokens_need_vocabulary_join(
    spark, training
):
    model = train_language_model(
        create_documents_df(spark, training), TrainingConfig(head_size=5, table_bits=10)
    )
    assert len(model.head.tokens) <= 5
    actual = score_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert_same_rows(
        [row[:4] for row in actual], unigram_scores(training, EDGE_CASE_ROWS)[0]
    )
    assert all(-math.inf < row.score < 0 for row in actual)


@pytest.mark.parametrize("singles", [1, 983, 40_000])
def test_word_probabilities_sum_to_one_for_any_context(singles):
    rng = np.random.default_rng(0)
    groups = [(800, 300, 9), (800, 7, 30), (800, 1, singles), (CELLS - 1, 2, 31)]
    groups += [(cell, rng.integers(50), 1) for cell in range(CELLS)]
    tree = ClassTree(*np.array(groups).T)
    model = MaxEnt.unigram(tree, 12)
    words = rng.integers(40, size=20_000)
    features = hash_contexts(
        words, tree.cells_and_counts(words)[0], np.arange(len(words)) % 50
    )
    all_words = np.arange(tree.size)
    model.learn(words, features)
    for token in (0, 1, 777):
        probs = 10 ** model.log10_chances(
            all_words, features[:, [token] * len(all_words)]
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_step_matches_gradient_descent_using_mostly_whole_row_updates(monkeypatch):
    tree = ClassTree(np.arange(CELLS), np.ones(CELLS, int), np.ones(CELLS, int))
    words = np.append(np.random.default_rng(0).integers(CELLS, size=950), [7] * 50)
    model = MaxEnt.unigram(tree, 13)
    features = hash_contexts(words, words, np.arange(len(words)))
    add_sizes, original_add = [], model._add

    def spy_add(rows, *args):
        add_sizes.append(rows.size)
        original_add(rows, *args)

    monkeypatch.setattr(model, "_add", spy_add)
    model.learn(words, features)

    paths = tree.paths(words)
    uses = np.zeros(len(model.uses))
    residual_sums = np.zeros(model.weights.shape)
    for token, start in enumerate(paths.starts):
        for choice in range(start, start + paths.depths[token]):
            for row in (features[:, token] + paths.hashes[paths.classes[choice]]) % len(
                uses
            ):
                uses[row] += 1
                residual_sums[row] += (
                    np.arange(WIDTH) == paths.members[choice]
                ) - 1 / WIDTH
    np.testing.assert_array_equal(model.uses, uses)
    np.testing.assert_allclose(
        model.weights, residual_sums / (8 + uses[:, None]), atol=1e-6
    )
    assert 0 < sum(add_sizes) < 0.1 * uses.sum()


def build_deep_tree_and_words(num_tokens):
    """Return a tree with words at several depths, Zipf-distributed word ids and their features."""
    groups = [(800, 9, 40), (800, 1, 3000), *((cell, 5, 1) for cell in range(CELLS))]
    tree = ClassTree(*np.array(groups).T)
    rng = np.random.default_rng(0)
    words = rng.permutation(tree.size)[rng.zipf(1.2, num_tokens) % tree.size]
    return (
        tree,
        words,
        hash_contexts(words, tree.cells_and_counts(words)[0], np.arange(num_tokens)),
    )


def test_step_gathers_each_row_once_for_all_its_updates(monkeypatch):
    tree, words, features = build_deep_tree_and_words(1000)
    model = MaxEnt.unigram(tree, 13)
    gathered_rows = []
    original_gather = maxent._gather

    def spy_gather(table, rows, buffer):
        gathered_rows.extend(rows if table is model.weights else [])
        return original_gather(table, rows, buffer)

    monkeypatch.setattr(maxent, "_gather", spy_gather)
    model.learn(words, features)
    # The forward pass also reads each row once per use.
    assert len(gathered_rows) == model.uses.sum() + np.count_nonzero(model.uses)


def test_repeated_rows_are_updated_in_cache_sized_blocks(monkeypatch):
    tree, words, features = build_deep_tree_and_words(3000)
    reference_model = MaxEnt.unigram(tree, 13)
    model = MaxEnt.unigram(tree, 13)
    reference_model.learn(words, features)
    block_sizes, original_gather = [], maxent._gather

    def spy_gather(table, rows, buffer):
        block_sizes.append(len(rows) if table is model.weights else 0)
        return original_gather(table, rows, buffer)

    monkeypatch.setattr(maxent, "_gather", spy_gather)
    monkeypatch.setattr(maxent, "_ROWS_IN_CACHE", 100)
    model.learn(words, features)
    assert max(block_sizes) == 100
    np.testing.assert_array_equal(model.weights, reference_model.weights)


@pytest.mark.parametrize(
    "distinct, choices", [(1, 50), (200, 3000), (2**13, 3000), (2**13, 1)]
)
def test_batched_updates_round_like_sequential_updates(distinct, choices):
    model = MaxEnt.unigram(build_deep_tree_and_words(1)[0], 13)
    rng = np.random.default_rng(0)
    row_indices = 2**13 - 1 - rng.integers(distinct, size=(6, choices), dtype=np.uint32)
    gradients = rng.standard_normal((choices, WIDTH), np.float32)
    rates = (-1 / (8 + np.bincount(row_indices.ravel()))).astype(np.float32)
    expected = np.zeros_like(model.weights)
    np.add.at(expected, row_indices, rates[row_indices, None] * gradients)

    single_updates, shared_updates = model._plan_moves(row_indices)
    buffers = np.empty((2, row_indices.size, WIDTH), np.float32)
    model._move_lone(single_updates, gradients, *buffers)
    model._move_shared(shared_updates, gradients, *buffers)
    np.testing.assert_array_equal(model.weights, expected)


@pytest.mark.parametrize("first, others", [(30, 0), (-30, 0), (-30, -20), (8, 7)])
def test_extreme_logits_are_clipped_at_forty(first, others):
    tree = ClassTree(np.arange(CELLS), np.ones(CELLS, int), np.ones(CELLS, int))
    model = MaxEnt.unigram(tree, 4)
    all_words = np.arange(CELLS)
    model.weights[:] = [first] + [others] * (WIDTH - 1)
    exp_logits = np.exp((6.0 * model.weights[0] - math.log(WIDTH)).clip(-40, 40))
    log_probs = np.log10(exp_logits / exp_logits.sum())
    scores = model.log10_chances(
        all_words, hash_contexts(all_words, all_words, all_words)
    )
    np.testing.assert_allclose(
        scores, np.add.outer(log_probs, log_probs).ravel(), atol=1e-4
    )


@pytest.mark.parametrize("table_bits", [6, 18])
def test_multi_step_training_and_scores_match_reference_implementation(table_bits):
    tree, words, features = build_deep_tree_and_words(9000)
    model = MaxEnt.unigram(tree, table_bits)
    paths = tree.paths(words)
    weights, uses = np.zeros(model.weights.shape), np.zeros(len(model.uses))

    def predict(token):
        for choice in range(
            paths.starts[token], paths.starts[token] + paths.depths[token]
        ):
            rows = (features[:, token] + paths.hashes[paths.classes[choice]]) % len(
                uses
            )
            exp_logits = np.exp(
                paths.biases[paths.classes[choice]] + weights[rows].sum(axis=0)
            )
            yield rows, exp_logits / exp_logits.sum(), np.arange(
                WIDTH
            ) == paths.members[choice]

    order = np.random.default_rng(len(words)).permutation(len(words))
    for batch in np.split(order, range(1024, len(order), 1024)):
        rows, probs, targets = map(
            np.array, zip(*itertools.chain(*map(predict, batch)))
        )
        batch_uses = np.bincount(rows.ravel(), minlength=len(uses))
        rates = 1 / (8 + uses / WIDTH + batch_uses)
        np.add.at(weights, rows, rates[rows, None] * (targets - probs)[:, None])
        uses += batch_uses
    scores = [
        sum(math.log10(p @ target) for _, p, target in predict(n))
        for n in range(len(words))
    ]

    model.learn(words, features)
    np.testing.assert_array_equal(model.uses, uses)
    np.testing.assert_allclose(model.weights, weights, atol=1e-5)
    np.testing.assert_allclose(model.log10_chances(words, features), scores, atol=1e-5)


def test_counts_are_exact_when_batch_is_split_into_many_slices(spark):
    rows = [
        (doc_id, "Again and " * 30_000 + generate_text(doc_id, 300))
        for doc_id in range(12)
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    model = train_language_model(docs, TrainingConfig(head_size=50, table_bits=10))
    actual = score_documents(docs, model).collect()
    assert_same_rows([row[:4] for row in actual], unigram_scores(rows, rows)[0])


def test_query_looks_up_word_ids_once_per_document(spark, odd_corpus, monkeypatch):
    lookup_counts = []
    original_as_words = lm_scoring._as_words

    def spy_as_words(texts, *args):
        lookup_counts.append(texts.count())
        return original_as_words(texts, *args)

    monkeypatch.setattr(lm_scoring, "_as_words", spy_as_words)
    scored_df = queries.language_model_scores(spark, odd_corpus)
    assert sum(lookup_counts) == scored_df.count() == len(read_documents(odd_corpus))


def test_retained_training_words_score_same_as_raw_text(spark):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *EDGE_CASE_ROWS,
            *((n, generate_text(n, 200)) for n in range(20)),
        ],
    )
    model = train_language_model(
        docs, TrainingConfig(head_size=5, table_bits=10), keep_words=True
    )
    training_scores = lm_scoring.score_training_documents(model).collect()
    assert_same_rows(training_scores, score_documents(docs, model).collect())
    with pytest.raises(ValueError, match="keep_words"):
        lm_scoring.score_training_documents(replace(model, training_words=None))


def test_skip_features_are_learned_across_partitions_and_rounds(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_CHANGES_PER_GROUP", 2)
    rng = random.Random(0)

    def make_text(shift):
        keys = rng.choices(range(8), k=30)
        return " ".join(f"open{key} x y close{(key + shift) % 8}" for key in keys)

    model = train_language_model(
        create_documents_df(spark, [(n, make_text(0)) for n in range(300)]),
        TrainingConfig(3),
    )
    scored_df = score_documents(
        create_documents_df(spark, [(1, make_text(0)), (2, make_text(1))]), model
    )
    matched, mismatched = (row.score for row in sorted(scored_df.collect()))
    # Only the 30 opening words are unpredictable; guessing the closing words doubles the log loss.
    assert (
        matched > 1.5 * 30 * math.log10(1 / 8) > 2 * 30 * math.log10(1 / 8) > mismatched
    )


def test_cell_mass_includes_its_tokens_and_one_unknown_token(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    words = {
        "".join(letters) for letters in itertools.product("abcdefghijkl", repeat=3)
    }
    model = train_language_model(
        create_documents_df(spark, [(1, " ".join(words)), (2, generate_text(1, 500))])
    )
    tree, num_unknown = model.maxent.tree, CELLS // 4
    assert tree.cell_masses.min() > 0
    assert tree.cell_masses.sum() == model.total_tokens + 0.5 * (
        model.distinct_tokens + num_unknown
    )

    word_ids, counts = zip(*sorted(model.vocabulary.select("word", "count").collect()))
    assert word_ids == tuple(range(model.distinct_tokens))
    all_words = np.arange(tree.size)
    masses = np.array([*counts, *[0] * num_unknown]) + 0.5
    probs = 10 ** MaxEnt.unigram(tree, 4).log10_chances(
        all_words, hash_contexts(all_words, all_words, all_words)
    )
    assert probs == pytest.approx(masses / masses.sum(), rel=1e-5)


def test_learns_bigrams_among_thousands_of_words_with_shared_prefix(spark):
    # Synthetic words in a script whose letters all start with the same two UTF-8 bytes.
    def make_text(keys, shift=0):
        return " ".join(f"क{key} ख{(key + shift) % 1500}" for key in keys)

    rng, keys = random.Random(0), range(1500)
    docs = create_documents_df(
        spark, [(n, make_text(rng.sample(keys, len(keys)))) for n in range(30)]
    )
    eval_docs = create_documents_df(
        spark, [(2 * key + n, make_text([key], n)) for key in keys for n in (0, 1)]
    )

    def train_and_score(config):
        scored_df = score_documents(eval_docs, train_language_model(docs, config))
        return np.array([row.score for row in sorted(scored_df.collect())])

    broadcast_scores = train_and_score(TrainingConfig())
    join_scores = train_and_score(TrainingConfig(head_size=5))
    assert (broadcast_scores[::2] > broadcast_scores[1::2]).mean() > 0.99
    assert join_scores == pytest.approx(broadcast_scores)
