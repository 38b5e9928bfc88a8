"""Document toxicity scoring with weak supervision.

1. Lexicon and regex voters (see ``toxicity_voters``) vote on every document. Some lexicons are
   static and others are mined from the labelled documents.
2. A label model (see ``label_model``) estimates voter accuracies and correlations from vote
   pattern counts, and converts each text's votes into a posterior (soft) label.
3. A logistic regression on term and vote features is fitted to the soft labels of a bounded
   sample. This lets it learn terms that no voter covers.

Scores depend only on the text, and texts without words are scored like any other. Without labels,
the model relies on the static voters. Without training documents, every text scores low.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import build_list_array, lengths_to_run_ids, iter_text_slices
from rainfare.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    evaluate_once,
    sample_documents,
    valid_utf8_text,
)
from rainfare.llm.label_model import LabelModel, fit_label_model, sigmoid
from rainfare.llm.lexicons import SLICE_BYTES, MinedLexicon, Terms, mine_lexicon
from rainfare.llm.toxicity_voters import (
    STRONG_EVIDENCE,
    VOTERS,
    WEAK_EVIDENCE,
    VoterEnsemble,
)
from rainfare.storage.scratch import materialize

THRESHOLD = 0.3
SAMPLE_SIZE = 20_000

_TRAINING_STEPS = 400
_NUM_DENSITY_FEATURES = 2
_SHORT_TEXT_WORDS = 50
_SHINGLE_WORDS = 5


class _SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)


def _extract_features(
    texts: pa.Array, ensemble: VoterEnsemble, lexicon: MinedLexicon
) -> _SparseFeatures:
    """Build features from votes, overall weak and strong term densities, and per-term densities."""
    terms = Terms(texts)
    vote_rows, voter_ids = np.nonzero(ensemble.vote(texts, terms))
    match_rows, _, term_ids = terms.matches(lexicon.terms)
    columns = np.concatenate(
        [
            lexicon.evidence[term_ids] >= STRONG_EVIDENCE,
            _NUM_DENSITY_FEATURES + term_ids,
        ]
    )
    cell_keys, counts = np.unique(
        np.tile(match_rows, 2) << 32 | len(VOTERS) + columns, return_counts=True
    )
    density_pct = 100 * counts / (terms.counts[cell_keys >> 32] + _SHORT_TEXT_WORDS)
    cell_keys = np.concatenate([vote_rows << 32 | voter_ids, cell_keys])
    values = np.concatenate([np.ones(len(vote_rows)), np.tanh(density_pct)])
    order = np.argsort(cell_keys)
    return _SparseFeatures(
        cell_keys[order] >> 32, cell_keys[order] & 0xFFFFFFFF, values[order]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size is bounded by the training sample's vocabulary."""

    panel: VoterEnsemble
    label_model: LabelModel
    lexicon: MinedLexicon
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _extract_features(texts, self.panel, self.lexicon)
        return sigmoid(self.intercept + features.times(self.weights, len(texts)))

    def score(self) -> Column:
        """Return a column expression for the probability that a document's ``text`` is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})], SLICE_BYTES)
            return pa.array(
                np.concatenate([self.predict(batch["text"]) for batch in slices] + [[]])
            )

        return toxicity(valid_utf8_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and ``labels`` (``doc_id`` and a 0/1 ``toxic`` column).

    The label model is fitted on the votes for all documents. The lexicons and classifier use up to
    ``sample_size`` labelled documents plus about as many sampled from the corpus, with duplicates
    counted once. Null labels are ignored, and multiple labels for a document are averaged.
    """
    texts = limit_arrow_batch_size(docs).select(doc_id(), valid_utf8_text())
    doc_labels = labels.groupBy(doc_id()).agg(
        F.avg(F.col("toxic").cast("double")).alias("label")
    )
    doc_labels = doc_labels.dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    doc_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    sampled_docs = sample_documents(docs, sample_size).select(
        doc_id(), valid_utf8_text()
    )
    training_df = materialize(
        texts.join(F.broadcast(doc_labels), "doc_id")
        .unionByName(
            sampled_docs.join(F.broadcast(doc_labels), "doc_id", "left_anti"), True
        )
        .groupBy(_min_shingle_hash(), "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )

    ensemble = VoterEnsemble(
        mine_lexicon(training_df.filter(F.col("label").isNotNull()), WEAK_EVIDENCE)
    )
    label_model = _fit_to_votes(
        texts.join(F.broadcast(doc_labels), "doc_id", "left"), ensemble
    )

    def assign_soft_labels(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            probabilities = label_model.posterior(
                ensemble.vote(batch["text"], Terms(batch["text"]))
            )
            yield pa.record_batch(
                {"text": batch["text"], "label": probabilities.round(3)}
            )

    training_df = materialize(
        training_df.mapInArrow(assign_soft_labels, "text string, label double")
    )
    lexicon = mine_lexicon(training_df, WEAK_EVIDENCE)
    classifier_params = _fit_classifier(
        training_df, ensemble, lexicon, label_model.prior
    )
    return ToxicityModel(ensemble, label_model, lexicon, *classifier_params)


def _min_shingle_hash() -> Column:
    """Compute a single MinHash of ``text``, shared by exact duplicates and most near duplicates."""

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            words, lambda _, i: F.xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
        )

    return F.array_min(evaluate_once(F.split("text", " "), hash_shingles))


def _fit_to_votes(texts: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Fit the label model on counts per vote pattern and label.

    The number of voters bounds the number of patterns collected to the driver.
    """
    voter_bits = 1 << np.arange(len(VOTERS))

    def encode_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            votes = ensemble.vote(batch["text"], Terms(batch["text"]))
            yield pa.record_batch(
                {"votes": votes @ voter_bits, "label": batch["label"]}
            )

    votes_df = texts.select("text", "label").mapInArrow(
        encode_votes, "votes long, label double"
    )
    pattern_counts = (
        votes_df.groupBy("votes", F.round("label", 1).alias("label")).count().toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = (patterns[:, None] & voter_bits) > 0
    return fit_label_model(votes, counts, labels, np.array([*VOTERS.values()]))


def _fit_classifier(
    training_df: DataFrame, ensemble: VoterEnsemble, lexicon: MinedLexicon, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on soft labels and return its weights and intercept."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            batch_features = _extract_features(batch["text"], ensemble, lexicon)
            offsets = np.searchsorted(batch_features.rows, np.arange(len(batch) + 1))
            output_arrays = [
                build_list_array(batch_features.columns, offsets),
                build_list_array(batch_features.values, offsets),
                batch["label"],
            ]
            yield pa.record_batch(output_arrays, names=["columns", "values", "label"])

    schema = "columns array<long>, values array<double>, label double"
    feature_table = training_df.mapInArrow(featurize, schema).toArrow()
    columns, values = (
        feature_table[name].combine_chunks() for name in ("columns", "values")
    )
    rows = lengths_to_run_ids(columns.value_lengths().to_numpy())
    labels = feature_table["label"].to_numpy()
    features = _SparseFeatures(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    num_features = len(VOTERS) + _NUM_DENSITY_FEATURES + len(lexicon.terms)

    def transpose_multiply(row_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            features.columns, features.values * row_values[rows], num_features
        )
        return np.append(sums, row_values.sum())

    # Accelerated gradient descent, with per-weight step sizes derived from a curvature bound.
    initial_weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    curvature = (
        1
        + transpose_multiply(1 + features.times(np.ones(num_features), len(labels))) / 4
    )
    weights = lookahead = initial_weights
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(lookahead[-1] + features.times(lookahead, len(labels))) - labels
        )
        new_weights = (
            lookahead
            - (transpose_multiply(errors) + lookahead - initial_weights) / curvature
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:-1], weights[-1].item()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per document."""
    scored_df = limit_arrow_batch_size(docs).select(
        doc_id(), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    return limit_arrow_batch_size(docs).filter(model.score() < threshold)
