"""Tests for word splitting and hashing, skewed aggregation, key filters and cross-block counts."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainfare.llm import arrays
from rainfare.llm.blocks import TextBlocks, get_corpus_counts
from rainfare.llm.corpus import doc_id, text_or_empty
from rainfare.llm.groups import build_key_filter, with_group_totals
from tests.llm.corpora import create_documents_df, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0ä \n\x0b\x85", max_size=40)))
def test_words_match_bytes_split_and_hash_consistently(texts):
    words = arrays.find_words(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    actual = [
        bytes(words.data[start : start + size])
        for start, size in zip(words.starts, words.lengths)
    ]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_slices_respect_size_limit_except_for_oversized_text():
    batch = pa.record_batch({"text": ["aa", "bb", "", "c" * 9, "d"]})
    slices = [rows["text"].to_pylist() for rows in arrays.iter_text_slices([batch], 4)]
    assert slices == [["aa", "bb", ""], ["c" * 9], ["d"]]


def test_group_totals_spread_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    df = spark.range(9000).withColumn("key", F.greatest("id", F.lit(8000)))
    totals = with_group_totals(
        df, "key", "id", size=(F.sum, F.lit(1)), least=(F.min, "id")
    )
    actual = totals.select("key", "size", "least", F.spark_partition_id()).collect()
    actual = Counter(row[1:] for row in actual if row.key == 8000)
    assert {entry[:2] for entry in actual} == {(8001, 0)} and max(
        actual.values()
    ) < 4000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_key_filter(spark.range(0, 50_000, 50))
    matched_ids = {
        row.id for row in spark.range(50_000).filter(might_contain("id")).collect()
    }
    assert matched_ids >= set(range(0, 50_000, 50)) and len(matched_ids) < 2000


def test_each_block_receives_corpus_wide_word_counts(spark):
    rows = [(n, f"{generate_text(n, 9)} everywhere") for n in range(200)]
    blocks = TextBlocks(
        create_documents_df(spark, rows).select(doc_id(), text_or_empty()), 1000
    )
    num_blocks = blocks.count

    def hash_words(block):
        return arrays.find_words(block["text"]).hashes()

    def get_word_counts(_, block, messages):
        words = " ".join(block["text"].to_pylist()).split()
        return pa.table(
            {
                "word": words,
                "n": get_corpus_counts(hash_words(block), messages, num_blocks),
            }
        )

    actual = blocks.deliver(
        blocks.count_hashes(hash_words), get_word_counts, "word string, n long"
    ).collect()
    assert num_blocks > 20
    assert set(actual) == set(
        Counter(" ".join(text for _, text in rows).split()).items()
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [(n, generate_text(n, 9)) for n in range(400)] + [
        (None, generate_text(0, 9))
    ] * 200
    blocks = TextBlocks(
        create_documents_df(spark, rows).select(doc_id(), text_or_empty()),
        block_bytes=4000,
    )
    messages = blocks.count_hashes(lambda block: arrays.hash_strings(block["text"]))
    sizes = blocks.deliver(
        messages, lambda _, block, __: pa.table({"n": [len(block)]}), "n long"
    )
    total_rows, max_block_rows = sizes.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == blocks.documents == 600 and max_block_rows < 60
