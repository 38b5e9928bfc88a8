"""Score texts with a maximum-entropy language model trained on the corpus.

Texts are tokenized on ASCII whitespace with A-Z lowercased. Each text gets one end token, so an
empty text has one token. Tokens are identified by 64-bit hashes.

Each distinct training token is assigned a word id (``word``), and the model (see ``maxent``)
predicts each word from the preceding ones. The vocabulary stays in a table. Only its head, a
bounded set of the most frequent tokens, is broadcast; rarer tokens are looked up with a join and
then handled the same way.

Words are grouped into classes called cells and distinguished within them (see ``class_tree``). The
most frequent words each get a dedicated cell. The rest share cells by prefix, and each shared cell
also has one word for out-of-vocabulary (OOV) tokens.

Training uses iterative parameter mixing (McDonald et al., 2010). In each round, every task runs
gradient descent on its partition of the round's documents, and the weight deltas are averaged in a
shuffle.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm import arrays
from rainfare.llm.class_tree import CELLS, WIDTH, ClassTree
from rainfare.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    materialize_and_release,
    get_num_chunks,
    text_or_empty,
)
from rainfare.llm.maxent import MaxEnt, hash_contexts
from rainfare.operators.frames import union_all
from rainfare.storage.files import overwrite_parquet
from rainfare.storage.scratch import create_scratch_folder, temporary_folder

_SLICE_BYTES = 4 * 2**20
_SLICES_PER_AGGREGATION = 16
_SLICE_TOKENS = 2**19
_CACHE_CHUNK_BYTES = 2**19
_RANK_DTYPE = np.dtype("<i4")
_SHARED_CELLS = CELLS // 4
_DEDICATED_CELLS = CELLS - _SHARED_CELLS
_CELL_BY_PREFIX = np.int32(
    _DEDICATED_CELLS + arrays.mix64(np.arange(2**16, dtype="u8")) % _SHARED_CELLS
)
_NUM_STRIPES = 128
_CHANGES_PER_GROUP = 256
_DELTA_SCHEMA = "stripe int, uses binary, change binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training settings."""

    rounds: int = 2
    """Number of weight-averaging rounds. Each document is used in exactly one round."""
    table_bits: int = 17
    """The hashed weight table has ``2**table_bits`` rows of 128 bytes each."""
    head_size: int = 2**18
    """Maximum number of tokens whose word ids are broadcast. Does not affect the result."""


class _Tokens(NamedTuple):
    """Token hashes, their shared cells and per-text token counts for a batch of texts."""

    hashes: np.ndarray
    shared_cells: np.ndarray
    counts: np.ndarray


def _slice_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator:
    """Split ``rows`` into slices whose ``sizes`` sum to roughly ``target_size``."""
    starts = np.flatnonzero(
        arrays.mark_run_starts(arrays.lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return map(rows.slice, starts, np.diff(starts, append=len(rows)))


def _tokenize(texts: pa.Array) -> _Tokens:
    chunks = _slice_by_size(
        texts, pc.binary_length(texts).to_numpy(), _CACHE_CHUNK_BYTES
    )
    return _Tokens(*map(np.concatenate, zip(*map(_tokenize_chunk, chunks))))


def _tokenize_chunk(texts: pa.Array) -> _Tokens:
    data, starts, lengths, counts = arrays.find_words(pc.ascii_lower(texts))
    ends = np.cumsum(counts)
    starts = np.insert(starts, ends, 0)
    lengths = np.insert(lengths, ends, 0)
    masks = arrays.BYTE_MASKS[:3].astype(np.uint16).take(np.minimum(lengths, 2))
    cells = _CELL_BY_PREFIX.take(
        arrays.sliding_byte_windows(data, "<u2")[starts] & masks
    )
    return _Tokens(
        arrays.hash_spans(data, starts, lengths).view(np.int64), cells, counts + 1
    )


class _FrequentTokens(NamedTuple):
    """The most frequent tokens and their word ids."""

    tokens: pd.Index
    words: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary."""

    vocabulary: DataFrame
    """Materialized table of every ``token`` with its ``cell``, ``count`` and ``word`` id."""
    total_tokens: int
    distinct_tokens: int
    head: _FrequentTokens
    maxent: MaxEnt
    training_words: DataFrame | None = None
    """The persisted encoded training texts, if trained with ``keep_words``."""


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), keep_words: bool = False
) -> LanguageModel:
    """Build a vocabulary and train on ``docs``. With no tokens, all cells are equally likely.

    With ``keep_words``, the encoded texts are persisted for ``score_training_documents`` for the
    lifetime of the application. They take about as much space as the compressed texts.
    """
    texts = limit_arrow_batch_size(docs).select(doc_id(), text_or_empty())
    vocabulary = _build_vocabulary(texts)
    histogram = (
        vocabulary.groupBy("cell", "count").agg(F.count("*").alias("size")).toArrow()
    )
    histogram = histogram.sort_by([("cell", "ascending"), ("count", "descending")])
    cells, counts, sizes = (column.to_numpy() for column in histogram.columns)

    desc_order = np.argsort(-counts)
    count_cutoff = counts[desc_order][
        np.cumsum(sizes[desc_order]) > config.head_size
    ].max(initial=0)
    frequent = vocabulary.where(F.col("count") > int(count_cutoff)).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    head = _FrequentTokens(
        pd.Index(frequent["token"].to_numpy()), frequent["word"].to_numpy()
    )

    # The last word ids are OOV words, one for each cell that is not dedicated to a token.
    shared_cells = np.arange(min(sizes.sum(), _DEDICATED_CELLS), CELLS)
    oov_histogram = (
        shared_cells,
        np.zeros_like(shared_cells),
        np.ones_like(shared_cells),
    )
    tree = ClassTree(*map(np.append, (cells, counts, sizes), oov_histogram))
    maxent = MaxEnt.unigram(tree, config.table_bits)
    model = LanguageModel(
        vocabulary, int(counts @ sizes), int(sizes.sum()), head, maxent
    )
    num_learners = get_num_chunks(texts.rdd.getNumPartitions(), config.rounds)
    round_dfs = []
    for round_index in range(config.rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(config.rounds)) == round_index
        )
        with _as_words(round_texts, model, keep_words) as encoded_docs:
            round_dfs.append(encoded_docs.coalesce(num_learners))
            _train_round(maxent, head, round_dfs[-1], num_learners)
    return replace(model, training_words=union_all(round_dfs)) if keep_words else model


def _count_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(rows["text"])
    encoded = pa.array(tokens.hashes).dictionary_encode()
    indices = encoded.indices.to_numpy()
    cells = np.empty(len(encoded.dictionary), np.int32)
    cells[indices] = tokens.shared_cells
    counts = {"token": encoded.dictionary, "cell": cells, "count": np.bincount(indices)}
    return pa.record_batch(counts)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slice_counts = map(_count_slice, arrays.iter_text_slices(batches, _SLICE_BYTES))
    while chunk := list(islice(slice_counts, _SLICES_PER_AGGREGATION)):
        groups = pa.Table.from_batches(chunk).group_by(
            ["token", "cell"], use_threads=False
        )
        sums = groups.aggregate([("count", "sum")])
        yield from sums.rename_columns({"count_sum": "count"}).to_batches()


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Assign each ``token`` a sequential ``word`` id, by ``cell`` and then descending ``count``."""
    token_counts = texts.mapInArrow(_count_tokens, "token long, cell int, count long")
    # Tasks already pre-aggregate their counts, so repartition first to skip map-side aggregation.
    by_token = token_counts.repartition("token").groupBy("token", "cell")
    token_counts = by_token.agg(F.sum("count").alias("count"))
    token_counts = materialize_and_release(token_counts)
    count_order = (F.desc("count"), "token")
    top_tokens = (
        token_counts.orderBy(*count_order).limit(_DEDICATED_CELLS).toArrow()["token"]
    )
    dedicated_cells = pa.table(
        {"token": top_tokens, "own": np.arange(len(top_tokens), dtype=np.int32)}
    )
    sorted_tokens = materialize_and_release(
        token_counts.join(
            F.broadcast(texts.sparkSession.createDataFrame(dedicated_cells)),
            "token",
            "left",
        )
        .select("token", F.coalesce("own", "cell").alias("cell"), "count")
        .orderBy("cell", *count_order)
        .withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_tokens.groupBy("part")
        .agg(F.min("row"), F.count("*"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, min_row_ids, sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    id_offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    id_offsets[partition_ids] = arrays.lengths_to_offsets(sizes)[:-1] - min_row_ids
    word_id = F.col("row") + F.lit(id_offsets)[F.col("part")]
    return sorted_tokens.select("token", "cell", "count", word_id.alias("word"))


@contextmanager
def _as_words(
    texts: DataFrame, model: LanguageModel, keep: bool = False
) -> Iterator[DataFrame]:
    """Encode ``texts`` for ``_iter_word_slices``; the result outlives the block only with ``keep``.

    ``ranks`` holds each token's index in the head, or its cell minus ``CELLS`` if it has none. It
    is packed as four bytes per token because Parquet would encode an array element by element.
    ``rare`` holds the text position and word id of every in-vocabulary token outside the head.
    """
    head = model.head
    num_partitions = max(1, texts.rdd.getNumPartitions())

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_text_slices(batches, _SLICE_BYTES):
            hashes, cells, counts = _tokenize(rows["text"])
            ranks = head.tokens.get_indexer(hashes).astype(_RANK_DTYPE)
            offsets = arrays.lengths_to_offsets(counts)
            rare_indices = np.flatnonzero(ranks < 0)
            ranks[rare_indices] = cells[rare_indices] - CELLS
            rare_offsets = np.searchsorted(rare_indices, offsets)
            positions = (
                rare_indices - offsets[:-1].repeat(np.diff(rare_offsets))
            ).astype(np.int32)
            rare_tokens = pa.StructArray.from_arrays(
                [positions, hashes[rare_indices]], ["place", "token"]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "ranks": arrays.build_byte_strings(
                        ranks.view(np.uint8), offsets * _RANK_DTYPE.itemsize
                    ),
                    "wanted": arrays.build_list_array(rare_tokens, rare_offsets),
                }
            )

    schema = "doc_id long, ranks binary, wanted array<struct<place: int, token: long>>"
    with_row_ids = texts.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    spark = texts.sparkSession
    with (
        nullcontext(create_scratch_folder(spark)) if keep else temporary_folder(spark)
    ) as folder:
        staged_docs = overwrite_parquet(with_row_ids, f"{folder}/rows")
        rare_words = staged_docs.select("row", F.inline("wanted")).join(
            model.vocabulary, "token"
        )
        if keep:
            rare_words = materialize_and_release(
                rare_words.select("row", "place", "word")
            )
        rare_words_by_row = (
            rare_words.repartition(num_partitions, "row")
            .groupBy("row")
            .agg(F.collect_list(F.struct("place", "word")).alias("rare"))
        )
        doc_ranks = staged_docs.drop("wanted").repartition(num_partitions, "row")
        yield doc_ranks.join(rare_words_by_row, "row", "left").sortWithinPartitions(
            "row"
        )


class _TokenizedSlice(NamedTuple):
    """A slice of texts with their tokens concatenated into flat arrays."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    """Each token's frequency in the training corpus."""
    features: np.ndarray


def _iter_word_slices(
    batches: Iterable[pa.RecordBatch], head: _FrequentTokens, tree: ClassTree
) -> Iterator[_TokenizedSlice]:
    """Decode the output of ``_as_words`` into slices of word ids and context features."""
    rank_to_word = np.append(head.words, np.arange(tree.size - CELLS, tree.size))
    rank_lookups = rank_to_word, *tree.cells_and_counts(rank_to_word)
    for batch in batches:
        sizes = pc.binary_length(batch["ranks"]).to_numpy()
        for rows in _slice_by_size(batch, sizes, _SLICE_TOKENS * _RANK_DTYPE.itemsize):
            data, offsets = arrays.flatten_strings(rows["ranks"])
            ranks, offsets = (
                data.view(_RANK_DTYPE).astype(np.intp),
                offsets // _RANK_DTYPE.itemsize,
            )
            words, cells, counts = (lookup.take(ranks) for lookup in rank_lookups)
            positions, rare_words = (
                field.to_numpy() for field in rows["rare"].flatten().flatten()
            )
            indices = (
                offsets[:-1].repeat(
                    rows["rare"].value_lengths().fill_null(0).to_numpy()
                )
                + positions
            )
            words[indices], cells[indices], counts[indices] = (
                rare_words,
                *tree.cells_and_counts(rare_words),
            )
            lengths = np.diff(offsets)
            features = hash_contexts(words, cells, arrays.concat_ranges(0, lengths))
            yield _TokenizedSlice(rows["doc_id"], lengths, words, counts, features)
    arrays.release_memory()


def _pack_delta(stripe: int, uses: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    packed = uses.astype(np.float32).tobytes(), change.astype(np.float16).tobytes()
    columns = [pa.array([stripe], pa.int32()), *([buffer] for buffer in packed)]
    return pa.record_batch(columns, names=["stripe", "uses", "change"])


def _unpack_deltas(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    uses, deltas = (
        arrays.flatten_strings(rows[name])[0].tobytes() for name in ("uses", "change")
    )
    uses = np.frombuffer(uses, np.float32).reshape(len(rows), -1, 1)
    return uses, np.frombuffer(deltas, np.float16).reshape(len(rows), -1, WIDTH)


def _average_deltas(rows: pa.Table) -> pa.Table:
    """Average one stripe's deltas, weighting each learner by how often it used each table row."""
    uses, deltas = _unpack_deltas(rows)
    mean_delta = (uses * deltas).sum(axis=0) / np.maximum(uses.sum(axis=0), 1)
    row = _pack_delta(rows["stripe"][0].as_py(), uses.sum(axis=0), mean_delta)
    return pa.table(row).append_column("learner", rows["learner"][:1])


def _train_round(
    maxent: MaxEnt, head: _FrequentTokens, texts: DataFrame, num_learners: int
) -> None:
    """Train on each partition of ``texts`` and apply the averaged deltas to ``maxent`` in place."""
    num_stripes = min(_NUM_STRIPES, len(maxent.weights))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = maxent.copy()
        for word_slice in _iter_word_slices(batches, head, maxent.tree):
            local_model.learn(word_slice.words, word_slice.features)
        uses = local_model.uses - maxent.uses
        delta = local_model.weights - maxent.weights
        yield from map(
            _pack_delta,
            range(num_stripes),
            *(np.split(a, num_stripes) for a in (uses, delta)),
        )

    deltas = texts.mapInArrow(train_partition, _DELTA_SCHEMA).withColumn(
        "learner", F.spark_partition_id()
    )
    num_groups = num_learners
    while num_groups > 1:
        num_groups = get_num_chunks(num_groups, _CHANGES_PER_GROUP)
        regrouped = deltas.withColumn("learner", F.col("learner") % num_groups)
        deltas = regrouped.groupBy("stripe", "learner").applyInArrow(
            _average_deltas, regrouped.schema
        )
    if len(averaged := materialize_and_release(deltas).toArrow().sort_by("stripe")):
        uses, delta = _unpack_deltas(averaged)
        maxent.weights += delta.reshape(-1, WIDTH)
        maxent.uses += uses.ravel() / num_learners


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the same under a
    unigram model with add-0.5 smoothing, and ``n_known`` counts the tokens seen in training.
    """
    with _as_words(
        limit_arrow_batch_size(docs).select(doc_id(), text_or_empty()), model
    ) as encoded_docs:
        return _score_words(encoded_docs, model)


def score_training_documents(model: LanguageModel) -> DataFrame:
    """Score the training documents like ``score_documents``, without re-encoding them."""
    if model.training_words is None:
        raise ValueError("the model was trained without keep_words")
    return _score_words(model.training_words, model)


def _score_words(encoded_docs: DataFrame, model: LanguageModel) -> DataFrame:
    head, maxent = model.head, model.maxent
    smoothed_total = model.total_tokens + 0.5 * (model.distinct_tokens + 1)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = maxent.copy()
        for doc_ids, lengths, words, counts, features in _iter_word_slices(
            batches, head, maxent.tree
        ):
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            log_probs = local_model.log10_chances(words, features)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + 0.5) / smoothed_total), starts
                    ),
                    "score": np.add.reduceat(log_probs, starts),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return materialize_and_release(encoded_docs.mapInArrow(score_partition, schema))
