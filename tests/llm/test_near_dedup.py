"""Tests for weighted MinHash, connected components and near-duplicate clustering."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rainfare.llm import queries
from rainfare.llm.arrays import mix64
from rainfare.llm.components import connected_components
from rainfare.llm.corpus import WORD
from rainfare.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rainfare.llm.weighted_minhash import (
    compute_weighted_minhash,
    pairwise_weighted_intersections,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    generate_text,
    id_sort_key,
    read_documents,
)


def brute_force_near_dedup(rows):
    """Cluster near-duplicates by computing the weighted Jaccard similarity of every pair.

    Return (id, smallest id in the cluster, cluster size, whether the row is kept) for each row.
    """
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    tokenized = [re.findall(WORD, (text or "").lower()) for _, text in rows]
    bags = [
        Counter(tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4)))
        for w in tokenized
    ]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        s: 1 + math.log((len(rows) + 1) / n, len(rows) + 1) for s, n in doc_freq.items()
    }
    totals = [
        sum(count * idf[shingle] for shingle, count in bag.items()) for bag in bags
    ]
    common = [{shingle for shingle in bag if doc_freq[shingle] > 1} for bag in bags]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        intersection = sum(
            min(bags[a][s], bags[b][s]) * idf[s] for s in common[a] & common[b]
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    sizes = Counter(labels)
    return [
        (rows[n][0], rows[root][0], sizes[root], n == root)
        for n, root in enumerate(labels)
    ]


@pytest.mark.parametrize("size", [1, 3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    hashes = mix64(np.arange(1, size + 1, dtype=np.uint64))
    left, right = np.random.default_rng(size).gamma(2, 1, (2, size)).astype(np.float32)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    collisions = compute_weighted_minhash(
        hashes, left, 6000
    ) == compute_weighted_minhash(hashes, right, 6000)
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_computes_weighted_intersection_for_every_pair_in_tile():
    weights = np.random.default_rng(0).integers(4, size=(30, 900)).astype(np.float32)
    weights[0] = 0
    hashes = mix64(np.arange(900, dtype=np.uint64))
    records = [
        {"hashes": hashes[w > 0].tobytes(), "weights": w[w > 0].tobytes()}
        for w in weights
    ]
    actual = pairwise_weighted_intersections(
        pa.Table.from_pylist(records), np.arange(10), np.arange(10, 30)
    )
    assert np.array_equal(
        actual, np.minimum(weights[:10, None], weights[10:]).sum(axis=2)
    )


def test_connected_components_of_chain_and_star_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(0).sample(range(-50, 250), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["a", "b"])
    ).repartition(8)
    roots = [(n, -50) for n in range(-49, 250)] + [
        (n, 1000) for n in (*range(1001, 1500), 2000)
    ]
    assert sorted(connected_components(edges_df).collect()) == roots


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_near_dedup(read_documents(corpus_dir))
    assert_same_rows(queries.near_copies(spark, corpus_dir).collect(), expected)


def test_no_edges_are_lost_in_lsh_buckets_with_many_clusters(spark):
    rng = random.Random(0)
    base_text = generate_text(7, 200)
    texts = []
    for i in range(150):
        parent = rng.choice([base_text] * 20 + texts)
        positions = rng.sample(range(200), rng.randrange(7))
        texts.append(replace_words(parent, *positions, mark=f"copy{i}at"))
    rows = list(enumerate(texts, 100)) + EDGE_CASE_ROWS
    expected = brute_force_near_dedup(rows)
    assert 20 < len({cluster_id for _, cluster_id, *_ in expected}) < 120
    # With one MinHash sample per band, nearly all of these texts hash to the same buckets.
    config = NearDedupConfig(bands=10, band_rows=1, block_bytes=50_000, tile=25)
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows), config).collect(),
        expected,
    )


def test_row_duplicated_across_blocks_forms_one_cluster(spark):
    rows = [
        (1, generate_text(1, 90)),
        *[(5, generate_text(2, 90))] * 60,
        (9, replace_words(generate_text(2, 90), 0)),
    ]
    clusters_df = find_near_duplicates(
        create_documents_df(spark, rows), NearDedupConfig(block_bytes=3000)
    )
    assert_same_rows(clusters_df.collect(), brute_force_near_dedup(rows))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(4, 80)),
        (30, replace_words(generate_text(4, 80), 79).replace("ka", "KA")),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    expected_ids = [
        (doc_id,) for doc_id, _, _, is_kept in brute_force_near_dedup(rows) if is_kept
    ]
    assert (30,) not in expected_ids
    assert_same_rows([(row.doc_id,) for row in deduplicated], expected_ids)
