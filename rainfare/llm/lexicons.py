"""Match lexicons of words and stems against texts, and mine lexicons from labelled texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm import arrays
from rainfare.storage.scratch import materialize

SLICE_BYTES = 2 * 2**20

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_EVIDENCE_RATIO = 0.25
_UNICODE_PUNCTUATION = r"[\xA0-\xBF\x{2000}-\x{206F}]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Terms:
    """Term hashes for the words in a batch of texts, lowercased and stripped of punctuation.

    A word's terms are the word itself and its stems (prefixes of four to seven bytes).
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        words = arrays.find_words(normalized, _IS_WORD_BYTE)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.counts = words.counts
        self.owners = arrays.lengths_to_run_ids(words.counts)
        self.words = encoded.indices.to_numpy()

        sample_indices = np.empty(len(encoded.dictionary), np.int64)
        sample_indices[self.words] = np.arange(len(self.words))
        prefixes = arrays.sliding_byte_windows(words.data, "<u8")[
            words.starts[sample_indices]
        ]
        word_hashes = encoded.dictionary.to_numpy()
        lengths = words.lengths[sample_indices]
        stems = [
            np.where(
                lengths >= size,
                arrays.mix64(prefixes & arrays.BYTE_MASKS[size]),
                word_hashes,
            )
            for size in _STEM_LENGTHS
        ]
        self.of_word = np.stack([word_hashes, *stems], axis=1).view(np.int64)

    def matches(self, lexicon: np.ndarray) -> "Matches":
        """Return the words that have a term in ``lexicon``, each with its first matching entry."""
        term_indices = pc.index_in(self.of_word.ravel(), pa.array(lexicon)).fill_null(
            len(lexicon)
        )
        entries = (
            term_indices.to_numpy().reshape(self.of_word.shape).min(axis=1)[self.words]
        )
        matched = np.flatnonzero(entries < len(lexicon))
        return Matches(self.owners[matched], self.words[matched], entries[matched])


class Matches(NamedTuple):
    """Lexicon matches as parallel arrays of text index, word id and lexicon entry index."""

    owners: np.ndarray
    words: np.ndarray
    entries: np.ndarray


class MinedLexicon(NamedTuple):
    """Terms associated with label 1, sorted by descending evidence."""

    terms: np.ndarray
    evidence: np.ndarray
    """Log-likelihood ratio against the null hypothesis that term and label are independent."""


def build_word_lexicon(words: Iterable[str]) -> np.ndarray:
    """Build an exact-match lexicon from lowercase words."""
    return arrays.hash_strings(pa.array(list(words), pa.string())).view(np.int64)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
        parsed = Terms(batch["text"])
        distinct, _ = arrays.count_per_text(
            parsed.owners, parsed.of_word[parsed.words, 0].view(np.uint64)
        )
        terms = parsed.of_word[parsed.words[distinct]]
        is_term = terms != terms[:, :1]
        is_term[:, 0] = True
        labels = np.repeat(
            batch["label"].to_numpy()[parsed.owners[distinct]], is_term.sum(axis=1)
        )
        encoded = pa.array(terms[is_term]).dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy())
        label_sums = np.bincount(encoded.indices.to_numpy(), labels).astype(np.float64)
        yield pa.record_batch(
            {"term": encoded.dictionary, "uses": counts, "marked": label_sums}
        )


def mine_lexicon(labelled_df: DataFrame, min_evidence: float) -> MinedLexicon:
    """Mine the terms that occur mostly with a ``label`` of 1. Labels may be probabilities.

    Within a text, a term is counted once per distinct word that has it. Long texts contain more
    terms, so the base rate is computed over all term occurrences rather than over all texts.
    """
    partial_counts = labelled_df.select("text", "label").mapInArrow(
        _count_terms, "term long, uses long, marked double"
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "marked")]
    term_counts = materialize(
        partial_counts.groupBy("term").agg(*sums).filter(F.col("uses") > 1)
    )
    total_count, total_positive = term_counts.agg(*sums).fillna(0).first()
    base_rate = (total_positive + 0.5) / (total_count + 1)
    positive_rate = F.col("marked") / F.col("uses")
    kl_divergence = sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in (
            (positive_rate, base_rate),
            (1 - positive_rate, 1 - base_rate),
        )
    )
    significant_terms = (
        term_counts.filter(positive_rate > (1 + base_rate) / 2)
        .select("term", F.round(F.col("uses") * kl_divergence, 6).alias("evidence"))
        .filter(F.col("evidence") >= min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    lexicon = MinedLexicon(*(column.to_numpy() for column in significant_terms.columns))
    return _prune_spurious_terms(lexicon, labelled_df.filter(F.col("label") >= 0.5))


def _prune_spurious_terms(
    lexicon: MinedLexicon, positive_df: DataFrame
) -> MinedLexicon:
    """Keep terms that reach ``_MIN_EVIDENCE_RATIO`` of the top evidence in some positive text.

    Neutral words in a positive text with many near-duplicates also look predictive, but they
    always co-occur with a term that explains the label far better.
    """

    def find_top_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            text_indices, _, entries = Terms(batch["text"]).matches(lexicon.terms)
            evidence = lexicon.evidence[entries]
            max_evidence = np.zeros(len(batch))
            np.maximum.at(max_evidence, text_indices, evidence)
            top_entries = entries[
                evidence >= _MIN_EVIDENCE_RATIO * max_evidence[text_indices]
            ]
            yield pa.record_batch({"entry": np.unique(top_entries)})

    top_entries_df = positive_df.select("text").mapInArrow(
        find_top_entries, "entry int"
    )
    (entries,) = top_entries_df.agg(F.sort_array(F.collect_set("entry"))).first()
    return MinedLexicon(lexicon.terms[entries], lexicon.evidence[entries])
