"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a text.

Each rule's runtime and rejections are measured on a sample. The rules are then ordered greedily
by the fraction of the remaining texts that they reject per second, and become the branches of one
``CASE`` expression. The order affects the cost but never whether a text is rejected. Everything
runs as Spark expressions in one pass without a shuffle.

Words are split on ASCII whitespace. An empty text has no words and is rejected as too short.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.corpus import (
    WORD,
    with_columns_evaluated_once,
    doc_id,
    evaluate_once,
    sample_documents,
    text_or_empty,
)
from rainfare.storage.scratch import materialize

Rule = Callable[[Mapping[str, Column]], Column]
"""A rejection predicate over ``text``, ``words`` and the metrics from ``build_text_metrics``."""

SAMPLE_SIZE = 500
_WINDOW_WORDS = 5
_MIN_SECONDS = 1e-3

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "many_symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "odd_word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 20 * m["n_words"]
    ),
    "repeated_lines": lambda m: (m["n_dup_lines"] > 2)
    & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "mostly_capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "few_letters": lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"],
    "mostly_bullets": lambda m: 100 * m["n_bullet_lines"]
    > 90 * F.greatest(m["n_lines"], F.lit(3)),
    "cut_off_lines": lambda m: 100 * m["n_cut_lines"]
    > 30 * F.greatest(m["n_lines"], F.lit(4)),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, i: start - F.get(sorted_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    # If all hashes are distinct then no n-gram repeats, so most texts can skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    duplicate_starts = evaluate_once(
        F.sort_array(F.transform(starts, build_ngram_entry)), find_duplicate_starts
    )
    return (
        F.when(F.size(words) <= _WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - _WINDOW_WORDS + 1, 0)
        .otherwise(evaluate_once(duplicate_starts, count_covered_words))
    )


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the count expressions available to rules. Lines with no words are ignored."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def count_matching(values: Column, pattern: str) -> Column:
        return F.size(F.filter(values, lambda value: value.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(r"[#*$%&|<>]+"),
        "n_lines": F.size(lines),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_letter_words": count_matching(words, r"\p{L}"),
        "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]\s"),
        "n_cut_lines": count_matching(lines, r"(?:\.\.\.|…)\s*$"),
    }
    return {name: count.cast("long") for name, count in counts.items()}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost and rejection rate estimated on the sample."""

    rule: str
    seconds: float
    rejection_rate: float
    """The fraction of texts rejected among those that pass all earlier steps."""


def order_rules(
    seconds: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Order rules by rejection rate per second, given how many texts each set of rules rejects."""
    steps, remaining = [], list(seconds)
    while remaining:
        num_texts = max(1, sum(outcomes.values()))
        rates = {
            rule: sum(count for failed, count in outcomes.items() if rule in failed)
            / num_texts
            for rule in remaining
        }
        best = max(
            remaining, key=lambda rule: (rates[rule] / seconds[rule], -seconds[rule])
        )
        steps.append(CascadeStep(best, seconds[best], rates[best]))
        remaining.remove(best)
        outcomes = {failed: n for failed, n in outcomes.items() if best not in failed}
    return steps


def _with_metrics(
    texts: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the texts with the ``report`` metrics added, and all columns available to rules."""
    text, words = F.col("text"), F.col("words")
    metric_exprs = build_text_metrics(text, words)
    df = with_columns_evaluated_once(
        texts, words=F.regexp_extract_all(text, F.lit(WORD), 0)
    )
    df = with_columns_evaluated_once(
        df, **{name: metric_exprs[name] for name in report}
    )
    return df, metric_exprs | {name: F.col(name) for name in ("text", "words", *report)}


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[CascadeStep]:
    """Choose the rule evaluation order by profiling about ``sample_size`` documents.

    Metrics named in ``report`` are computed for every text anyway, so they add no cost to a rule.
    """
    sample, metrics = _with_metrics(
        sample_documents(docs, sample_size).select(text_or_empty()), report
    )
    sample = materialize(sample)

    def time_predicate(predicate: Column) -> float:
        full_scan = F.sum(F.octet_length("text") + F.size("words"))
        query = sample.agg(F.count_if(predicate), full_scan)
        start_time = time.perf_counter()
        query.collect()
        return time.perf_counter() - start_time

    failed_rules = F.array_compact(
        F.array(*[F.when(rule(metrics), n) for n, rule in rules.items()])
    )
    outcomes = {
        frozenset(names): n
        for names, n in sample.groupBy(failed_rules).count().collect()
    }
    overhead = min(time_predicate(F.lit(False)) for _ in range(2))
    seconds = {
        name: max(time_predicate(rule(metrics)) - overhead, _MIN_SECONDS)
        for name, rule in rules.items()
    }
    return order_rules(seconds, outcomes)


def _first_failed_rule(
    rules: Mapping[str, Rule],
    cascade: Sequence[CascadeStep],
    metrics: Mapping[str, Column],
) -> Column:
    failed_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in cascade:
        failed_rule = failed_rule.when(rules[step.rule](metrics), step.rule)
    return failed_rule


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    cascade: Sequence[CascadeStep] | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``report`` metrics and ``rejected_by`` (null if kept).

    ``rejected_by`` names the first rule of the ``cascade`` that rejects the text. Pass a stored
    cascade to get the same names on every run; by default one is planned for these documents.
    """
    cascade = plan_cascade(docs, rules, report) if cascade is None else cascade
    df, metrics = _with_metrics(docs.select(doc_id(), text_or_empty()), report)
    df = with_columns_evaluated_once(
        df, rejected_by=_first_failed_rule(rules, cascade, metrics)
    )
    return df.select("doc_id", *report, "rejected_by")


def drop_low_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the documents that pass all rules, computing each metric only when a rule needs it."""
    df, metrics = _with_metrics(
        docs.select(F.struct("*").alias("row"), text_or_empty()), ()
    )
    failed_rule = _first_failed_rule(rules, plan_cascade(docs, rules), metrics)
    return df.filter(failed_rule.isNull()).select("row.*")
