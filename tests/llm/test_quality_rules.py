"""Tests for text quality metrics, filter rules and cascade ordering."""

import pytest
from pyspark.sql import functions as F

from rainfare.llm import queries
from rainfare.llm.corpus import read_table
from rainfare.llm.quality_rules import (
    RULES,
    CascadeStep,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

STEPS_IN_RULE_ORDER = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]

# Synthetic texts that each violate exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 9),
    "repeated_words": f"{generate_text(1, 6)} {generate_text(2, 40)} {generate_text(1, 6)}",
    "many_symbols": generate_text(1, 40).replace(" ", "# "),
    "odd_word_length": " ".join(
        generate_text(n, 4).replace(" ", "") for n in range(20)
    ),
    "repeated_lines": "\nMenu\n".join(generate_text(n, 10) for n in range(6)),
    "mostly_capitals": generate_text(1, 40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "mostly_bullets": "\n".join(f"- {generate_text(n, 8)}" for n in range(6)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 8)}..." for n in range(6)),
}


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert_matches_sql(result, queries.QUALITY_VERDICTS_SQL, corpus_dir)


def test_verdicts_match_labels_without_python_udfs_or_shuffle(spark, city_dir):
    evaluated_df = evaluate_quality(
        queries.documents(spark, city_dir), RULES, ["n_words"], STEPS_IN_RULE_ORDER
    )
    plan = evaluated_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "RDD")
    )
    labelled_df = evaluated_df.join(
        read_table(spark, city_dir, "labels"), "doc_id"
    ).filter("n_words >= 10")
    matches_label = F.isnull("rejected_by") == (F.col("quality") == 1)
    assert labelled_df.agg(F.avg(matches_label.cast("int"))).first()[0] > 0.99


@pytest.mark.parametrize("cascade", [STEPS_IN_RULE_ORDER, STEPS_IN_RULE_ORDER[::-1]])
def test_each_rule_rejects_its_failing_text_in_any_order(spark, cascade):
    docs = create_documents_df(
        spark, list(enumerate([*FAILING_TEXT_BY_RULE.values(), generate_text(1, 10)]))
    )
    verdicts = dict(evaluate_quality(docs, cascade=cascade).collect())
    assert verdicts == dict(enumerate([*FAILING_TEXT_BY_RULE, None]))


def test_overlapping_repeats_count_each_word_once(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e y",
        "a b c d x a b c d y",
    ]
    evaluated_df = evaluate_quality(
        create_documents_df(spark, list(enumerate(texts))),
        RULES,
        ["n_repeat_words"],
        [],
    )
    assert [row.n_repeat_words for row in sorted(evaluated_df.collect())] == [
        0,
        6,
        10,
        0,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {"slow": 10.0, "twin": 1.1, "cheap": 1.0, "rare": 1.0}
    outcome_counts = {
        frozenset({"cheap", "twin", "slow"}): 40,
        frozenset({"slow"}): 20,
        frozenset({"rare"}): 6,
        frozenset(): 34,
    }
    steps = order_rules(seconds_by_rule, outcome_counts)
    assert [step.rule for step in steps] == ["cheap", "rare", "slow", "twin"]
    assert [step.rejection_rate for step in steps] == [0.4, 0.1, 20 / 54, 0]


def test_plan_cascade_orders_costly_rule_after_cheap_equivalent(spark):
    def costly_rule(metrics):
        digests = F.transform(
            F.sequence(F.lit(1), F.lit(10_000)),
            lambda n: F.sha2(F.concat(metrics["text"], n.cast("string")), 512),
        )
        return (F.length(F.array_max(digests)) > 0) & RULES["too_short"](metrics)

    docs = create_documents_df(
        spark, [(n, generate_text(n, 5 + n % 10)) for n in range(100)]
    )
    steps = plan_cascade(docs, {"costly": costly_rule, "cheap": RULES["too_short"]})
    assert [(step.rule, step.rejection_rate) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {"short": RULES["too_short"], "fails": lambda m: 1 / m["n_words"] > 1}
    cascade = [CascadeStep(rule, 1.0, 0.0) for rule in rules]
    evaluated_df = evaluate_quality(
        create_documents_df(spark, [(1, ""), (2, generate_text(1, 10))]),
        rules,
        cascade=cascade,
    )
    assert dict(evaluated_df.collect()) == {1: "short", 2: None}


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_rows = drop_low_quality(docs).collect()
    expected_df = (
        evaluate_quality(docs, cascade=STEPS_IN_RULE_ORDER)
        .filter(F.isnull("rejected_by"))
        .select("doc_id")
    )
    assert filtered_rows and set(filtered_rows) <= set(docs.collect())
    assert_same_rows([(row.doc_id,) for row in filtered_rows], expected_df.collect())
