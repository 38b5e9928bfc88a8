"""Near-duplicate document clustering by weighted MinHash over TF-IDF shingles.

A shingle's weight is its count in the text times ``1 + log((N + 1) / df) / log(N + 1)``, where
``df`` of all ``N`` documents contain it. This IDF stays between 1 and 2 at any corpus size. An
unscaled IDF would give almost no weight to the text shared by a large group of near-duplicates.

Two documents have an edge if they share an LSH band and their weighted Jaccard similarity reaches
the threshold; a cluster is a connected component of the resulting graph.

No bucket is capped or expanded into all its pairs. Each step below is exact:

1. A text with too much weight in shingles unique to it cannot match, and gets no signature.
2. Texts with equal shingle counts are connected directly, and one becomes their representative.
3. The members of a bucket are compared with its most typical member, the pivot.
4. Where a bucket still spans several clusters, members outside the largest are compared with those
   of other clusters, unless their weights or their distances to the pivot rule out a match. This is
   done in tiles of bounded size, which return only enough edges to connect their clusters.

Words are split on ASCII whitespace, and case is ignored. Texts with no words form one cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.llm import weighted_minhash
from rainfare.llm.blocks import TextBlocks, get_corpus_counts
from rainfare.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from rainfare.llm.corpus import (
    doc_id,
    doc_sort_key,
    materialize_and_release,
    valid_utf8_text,
    text_or_empty,
)
from rainfare.llm.groups import build_key_filter, with_group_totals
from rainfare.operators.frames import null_safe_join
from rainfare.storage.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_WEIGHT_PER_TILE_SLOT = 1000
_DOCUMENT_KEYS = ["doc_id", "text_hash"]

# All null for a text that cannot match. The hashes and weights omit shingles unique to the text.
_PROFILE_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "total": pa.float64(),
        "rarest_df": pa.int64(),
        "rarest_weight": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "hashes": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class NearDedupConfig:
    """The similarity threshold and the LSH settings that determine recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 6
    """With 24 bands of 6 samples, 99.93% of pairs with a similarity of 0.8 share a band."""
    block_bytes: int | None = None
    tile: int = 1000
    """The number of bucket members per side of a comparison tile; fewer for long documents."""

    @property
    def least(self) -> float:
        """The similarity threshold minus the rounding tolerance."""
        return self.threshold - _ROUNDING_TOLERANCE


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each document.

    ``class_id`` is the smallest id in the cluster, and exactly one row with that id is kept.
    """
    return _cluster_documents(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one document per cluster. A bitmap filter lets most documents skip the shuffle."""
    clusters = materialize(
        _cluster_documents(docs, config).where(F.col("class_size") > 1)
    )
    maybe_duplicate = build_key_filter(
        clusters.where(~F.col("kept")).select(*_DOCUMENT_KEYS)
    )(*_DOCUMENT_KEYS)
    dropped_keys = (
        clusters.groupBy(*_DOCUMENT_KEYS)
        .agg(F.max("kept").alias("kept"))
        .where(~F.col("kept"))
    )
    keyed_docs = docs.select(doc_id(), _text_hash(), F.struct("*").alias("row"))
    retained = null_safe_join(
        keyed_docs.where(maybe_duplicate), dropped_keys, _DOCUMENT_KEYS, "left_anti"
    ).dropDuplicates(_DOCUMENT_KEYS)
    return keyed_docs.where(~maybe_duplicate).union(retained).select("row.*")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _cluster_documents(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    profiles = _build_profiles(docs, config)
    one = F.lit(1).cast("long")
    candidates = profiles.where(F.col("fingerprint").isNotNull())
    grouped = materialize(
        with_group_totals(
            candidates.drop("hashes", "weights"),
            "fingerprint",
            "node",
            stand_in=(F.min, "node"),
            copies=(F.sum, one),
        )
    )
    members = _get_bucket_members(
        grouped.where(F.col("node") == F.col("stand_in")), config
    )
    pivot_pairs = members.where(F.col("node") != F.col("pivot")).select("node", "pivot")
    similarities = _compute_similarities(pivot_pairs, candidates)
    edges = similarities.where(F.col("similarity") >= config.least).select(
        "node", "other"
    )
    roots = connected_components(edges.union(grouped.select("node", "stand_in")))
    tile_edges = _find_tile_edges(
        _find_candidate_tiles(members, similarities, roots, config), candidates, config
    )
    if not tile_edges.isEmpty():
        roots = connected_components(roots.union(tile_edges))

    sort_key = F.struct(doc_sort_key().alias("rank"), "text_hash", "node", "doc_id")
    with_roots = grouped.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clustered = with_group_totals(
        with_roots, "root", "node", first=(F.min, sort_key), size=(F.sum, one)
    )
    singletons = profiles.where(F.col("fingerprint").isNull()).withColumns(
        {"first": sort_key, "size": one}
    )
    columns = [
        *_DOCUMENT_KEYS,
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.col("first.node") == F.col("node")).alias("kept"),
    ]
    return singletons.select(*columns).union(clustered.select(*columns))


def _build_profiles(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Materialize one row per document with its ``node`` id, weighted shingles and band keys."""
    texts = docs.select(doc_id(), _text_hash(), valid_utf8_text())
    blocks = TextBlocks(texts, config.block_bytes)
    num_docs = blocks.documents
    num_blocks = blocks.count

    def get_shingles(block: pa.Table) -> weighted_minhash.Shingles:
        return weighted_minhash.extract_shingles(block["text"], config.shingle_words)

    def profile_block(_: int, block: pa.Table, messages: pa.Table) -> pa.Table:
        doc_idx, hashes, counts = get_shingles(block)
        doc_freq = get_corpus_counts(hashes, messages, num_blocks)
        idf = 1 + np.log(np.maximum((num_docs + 1) / doc_freq, 1)) / np.log(
            num_docs + 1
        )
        weights = (counts * idf).astype(np.float32)
        totals = np.bincount(doc_idx, weights)
        offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
        rows = [{}] * len(block)
        for i in np.flatnonzero(
            np.bincount(doc_idx, weights * (doc_freq > 1)) >= config.least * totals
        ):
            span = slice(offsets[i], offsets[i + 1])
            rows[i] = _build_profile(
                hashes[span], weights[span], doc_freq[span], config
            )
        profiles = pa.Table.from_pylist(rows, _PROFILE_SCHEMA)
        return pa.table(
            profiles.columns + block.select(_DOCUMENT_KEYS).columns,
            _PROFILE_SCHEMA.names + _DOCUMENT_KEYS,
        )

    schema = (
        from_arrow_schema(_PROFILE_SCHEMA)
        .add("doc_id", "long")
        .add("text_hash", "long")
    )
    profiles_df = blocks.deliver(
        blocks.count_hashes(lambda b: get_shingles(b).hashes), profile_block, schema
    )
    return materialize_and_release(
        profiles_df.withColumn("node", F.monotonically_increasing_id())
    )


def _build_profile(
    hashes: np.ndarray,
    weights: np.ndarray,
    doc_freq: np.ndarray,
    config: NearDedupConfig,
) -> dict:
    signature = weighted_minhash.compute_weighted_minhash(
        hashes, weights, config.bands * config.band_rows
    )
    return {
        "fingerprint": xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes()),
        "total": weights.sum(dtype=np.float64),
        "rarest_df": doc_freq.min(),
        "rarest_weight": weights[doc_freq == doc_freq.min()].sum(dtype=np.float64),
        "bands": weighted_minhash.compute_band_keys(signature, config.bands),
        "hashes": hashes[doc_freq > 1].tobytes(),
        "weights": weights[doc_freq > 1].tobytes(),
    }


def _get_bucket_members(
    representatives: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the members of buckets of two or more, with their pivot and sharable weight."""
    exclusive_weight = F.when(
        F.col("rarest_df") == F.col("copies"), F.col("rarest_weight")
    ).otherwise(0)
    sharable_ratio = F.col("sharable") / F.col("total")
    members = (
        representatives.withColumn("sharable", F.col("total") - exclusive_weight)
        .where(sharable_ratio >= config.least)
        .select("node", "total", "sharable", F.explode("bands").alias("bucket"))
    )
    members = with_group_totals(
        members,
        "bucket",
        "node",
        best=(F.max, F.struct(sharable_ratio, "node")),
        size=(F.sum, F.lit(1)),
    )
    collisions = members.where(F.col("size") > 1).withColumn(
        "pivot", F.col("best.node")
    )
    return materialize(collisions.drop("best", "size"))


def _compute_similarities(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each distinct (``node``, ``other``) pair."""

    def score_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["own"], batch["theirs"]
            fields = [
                side.field(name) for side in sides for name in ("hashes", "weights")
            ]
            buffers = ([part.as_buffer() for part in pair] for pair in zip(*fields))
            intersection = np.array(
                [weighted_minhash.weighted_intersection(*parts) for parts in buffers]
            )
            union = sum(side.field("total").to_numpy() for side in sides) - intersection
            similarity = pa.array(intersection / union)
            yield batch.select(["node", "other"]).append_column(
                "similarity", similarity
            )

    shingle_sets = profiles.select("node", F.struct("total", "hashes", "weights"))
    joined = (
        pairs.toDF("node", "other")
        .distinct()
        .join(shingle_sets.toDF("node", "own"), "node")
        .join(shingle_sets.toDF("other", "theirs"), "other")
    )
    similarities = joined.mapInArrow(
        score_pairs, "node long, other long, similarity double"
    )
    return materialize_and_release(similarities)


def _find_candidate_tiles(
    members: DataFrame,
    pivot_similarities: DataFrame,
    roots: DataFrame,
    config: NearDedupConfig,
) -> DataFrame:
    """Return the members of each tile that could match a member of another cluster in that tile.

    The rows of a bucket's tiles are the members outside its largest cluster, and the columns are
    all its members except the pivot.
    """
    members = materialize(
        members.join(
            pivot_similarities.toDF("node", "pivot", "similarity"), ["node", "pivot"]
        )
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    slot_count = F.sum(F.ceil(F.col("total") / _WEIGHT_PER_TILE_SLOT)).alias("places")
    largest_cluster = F.max(F.struct("places", "root"))
    split_buckets = materialize(
        members.groupBy("bucket", "root")
        .agg(slot_count)
        .groupBy("bucket")
        .agg(
            largest_cluster["root"].alias("main"),
            F.ceil((F.sum("places") - largest_cluster["places"]) / config.tile).alias(
                "rows"
            ),
            F.ceil(F.sum("places") / config.tile).alias("columns"),
        )
        .where(F.col("rows") > 0)
    )
    members = members.join(split_buckets, "bucket")
    member = F.struct("node", "root", "total", "sharable", "similarity")

    def assign_tiles(
        side: DataFrame, name: str, hash_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_index = F.pmod(F.xxhash64("node"), F.col(hash_axis)).alias(hash_axis)
        all_indices = F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)).alias(
            replicated_axis
        )
        return side.select("bucket", hashed_index, all_indices, member.alias(name))

    def can_match(a: Column, b: Column) -> Column:
        max_intersection = F.least(a["sharable"], b["sharable"])
        return (
            (a["root"] != b["root"])
            & (
                max_intersection
                >= config.least * (a["total"] + b["total"] - max_intersection)
            )
            & (F.abs(a["similarity"] - b["similarity"]) <= 1 - config.least)
        )

    def filter_candidates(side: str, other_side: str) -> Column:
        candidates = F.filter(
            side, lambda a: F.exists(other_side, lambda b: can_match(a, b))
        )
        return F.transform(
            candidates, lambda a: a.withField("is_row", F.lit(side == "strays"))
        )

    tile_keys = ["bucket", "rows", "columns"]
    both_sides = F.concat(
        filter_candidates("strays", "others"), filter_candidates("others", "strays")
    )
    return (
        assign_tiles(
            members.where(F.col("root") != F.col("main")), "strays", "rows", "columns"
        )
        .unionByName(
            assign_tiles(members, "others", "columns", "rows"), allowMissingColumns=True
        )
        .groupBy(*tile_keys)
        .agg(*[F.collect_list(side).alias(side) for side in ("strays", "others")])
        .select(F.xxhash64(*tile_keys).alias("tile"), F.inline(both_sides))
        .select("tile", "node", "root", "is_row")
    )


def _find_tile_edges(
    tiles: DataFrame, profiles: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compare each tile's rows with its columns and return edges between the matching clusters."""

    def find_edges(tile: pa.Table) -> pa.Table:
        is_row, roots, totals = (
            tile[name].to_numpy() for name in ("is_row", "root", "total")
        )
        rows = np.flatnonzero(is_row)
        columns = np.flatnonzero(~is_row)
        intersections = weighted_minhash.pairwise_weighted_intersections(
            tile, rows, columns
        )
        matches = np.nonzero(
            intersections
            >= config.least * (totals[rows, None] + totals[columns] - intersections)
        )
        edges = pa.record_batch(
            {"node": roots[rows[matches[0]]], "root": roots[columns[matches[1]]]}
        )
        return pa.table(to_star_edges([edges]))

    shingle_sets = profiles.select("node", "total", "hashes", "weights")
    grouped_tiles = tiles.join(shingle_sets, "node").groupBy("tile")
    return materialize_and_release(grouped_tiles.applyInArrow(find_edges, EDGE_SCHEMA))
