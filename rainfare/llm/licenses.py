"""Detect license notices in documents using MinHash LSH followed by an exact containment check.

Texts and templates are split into word shingles, ignoring case, punctuation and line breaks. Text
windows overlap by half, while template windows start at every shingle. Windows whose MinHash
signatures collide in a band form a candidate, which is a match if the text contains enough of the
template's shingles.

Each template uses the strictest banding its length allows (see ``LicenseScanConfig.band_rows``).
Windows with no template shingles cannot match, so their signatures are skipped. Everything runs as
Spark expressions; only the shingles that candidates share with the templates are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.corpus import (
    with_columns_evaluated_once,
    doc_id,
    evaluate_once,
    text_or_empty,
)
from rainfare.llm.license_templates import TEMPLATES, LicenseTemplate

# Bounds the broadcast index, which has up to one row per hash function and template shingle.
MAX_TEMPLATE_CHARS = 500_000

_WORD = r"[\p{L}\p{N}]+"
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and LSH recall settings for a license scan."""

    containment: float = 0.8
    """Minimum fraction of a template's shingles that a text must contain."""
    shingle_words: int = 3
    window: int = 8
    """Number of shingles per window."""
    hashes: int = 72
    """Number of hashes in a MinHash signature."""
    miss_chance: float = 1e-4
    """Maximum probability that LSH banding misses a matching passage."""

    @property
    def stride(self) -> int:
        """Number of shingles between the starts of consecutive text windows."""
        return max(1, self.window // 2)

    def least_similarity(self, num_shingles: int) -> float:
        """Return a lower bound on the Jaccard similarity of a matching passage's best window pair.

        The passage is a template of ``num_shingles`` shingles with some words changed. Adjacent
        text windows cover it, so one of them has at least the average number of intact shingles.
        """
        num_windows = math.ceil((num_shingles + self.stride - 1) / self.window)
        num_shared = math.ceil(
            math.ceil(self.containment * num_shingles - 1e-9) / num_windows
        )
        return num_shared / (self.window + min(num_shingles, self.window) - num_shared)

    def band_rows(self, num_shingles: int) -> int:
        """Return the most rows per band that keep the false negative rate within ``miss_chance``."""
        similarity = self.least_similarity(num_shingles)
        for rows in (4, 3, 2, 1):
            if (1 - similarity**rows) ** (self.hashes // rows) <= self.miss_chance:
                return rows
        raise ValueError(
            f"{self.hashes} hashes are too few for a template of {num_shingles} shingles"
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _build_shingles(words: Column, config: LicenseScanConfig) -> Column:
    def shingle_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(config.shingle_words)]
        )

    last_start = F.size(words) - config.shingle_words
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), shingle_at)
    ).otherwise(F.array())


def _compute_minhash_signature(window: Column, config: LicenseScanConfig) -> Column:
    def min_hash(hashes: Column, seed: Column) -> Column:
        return F.array_min(F.transform(hashes, lambda value: F.xxhash64(value, seed)))

    seeds = F.sequence(F.lit(1), F.lit(config.hashes))
    return evaluate_once(
        F.transform(window, lambda shingle: F.xxhash64(shingle)),
        lambda hashes: F.transform(seeds, lambda seed: min_hash(hashes, seed)),
    )


def _hash_lsh_bands(signature: Column, band_rows: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(signature) - band_rows + 1, band_rows)
    return F.transform(
        starts, lambda start: F.xxhash64(start, F.slice(signature, start, band_rows))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    structs = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in template._asdict().items()]
        )
        for template in templates
    ]
    df = spark.range(1, numPartitions=1).select(F.posexplode(F.array(*structs)))
    df = with_columns_evaluated_once(df, words=_words(F.col("col.text")))
    df = with_columns_evaluated_once(
        df, wording=_build_shingles(F.col("words"), config)
    )
    return df.select(
        F.col("pos").alias("template"), "col.license", "col.family", "wording"
    )


def _build_band_index(
    templates_df: DataFrame, band_rows: list[int], config: LicenseScanConfig
) -> DataFrame:
    """Build an LSH index of the band hashes of every window of every template."""
    last_start = F.greatest(F.size("wording") - config.window + 1, F.lit(1))
    windows = templates_df.select(
        "template", "wording", F.explode(F.sequence(F.lit(1), last_start))
    )
    signatures = with_columns_evaluated_once(
        windows,
        signature=_compute_minhash_signature(
            F.slice("wording", "col", config.window), config
        ),
    )
    bands = _hash_lsh_bands(F.col("signature"), F.lit(band_rows)[F.col("template")])
    return signatures.select("template", F.explode(bands).alias("band")).distinct()


def _compute_window_bands(
    docs: DataFrame,
    known_shingles: set[str],
    band_rows: set[int],
    config: LicenseScanConfig,
) -> DataFrame:
    """Return each document's window bands and ``hits`` (its shingles in ``known_shingles``)."""
    df = with_columns_evaluated_once(
        docs.select(doc_id(), text_or_empty()), words=_words(F.col("text"))
    )
    df = df.select("doc_id", F.xxhash64("text").alias("text_hash"), "words")
    df = with_columns_evaluated_once(
        df, shingles=_build_shingles(F.col("words"), config)
    ).drop("words")
    shingles = F.col("shingles")

    in_list = ", ".join(f"'{shingle}'" for shingle in sorted(known_shingles))
    hit_positions = F.expr(
        f"filter(sequence(0, size(shingles)), i -> get(shingles, i) IN ({in_list}))"
    )
    df = with_columns_evaluated_once(df, places=hit_positions).filter(
        F.size("places") > 0
    )

    def get_window_starts(position: Column) -> Column:
        last_start = position - position % config.stride
        min_start = F.greatest(position - config.window + 1, F.lit(0))
        return F.sequence(last_start, min_start, F.lit(-config.stride))

    def compute_bands(start: Column) -> Column:
        return evaluate_once(
            _compute_minhash_signature(
                F.slice(shingles, start + 1, config.window), config
            ),
            lambda signature: F.concat(
                *[_hash_lsh_bands(signature, F.lit(n)) for n in sorted(band_rows)]
            ),
        )

    starts = F.array_distinct(F.flatten(F.transform("places", get_window_starts)))
    hits = F.array_distinct(F.transform("places", lambda position: shingles[position]))
    bands = F.array_distinct(F.flatten(F.transform(starts, compute_bands)))
    return with_columns_evaluated_once(df, hits=hits, bands=bands).select(
        *_DOCUMENT_KEYS, "hits", "bands"
    )


def _find_candidates(doc_bands: DataFrame, band_index: DataFrame) -> DataFrame:
    """Return the candidate (document, template) pairs that share an LSH band.

    A document's hits are stored on one extra null-band row to avoid copying them to every band.
    """
    band = F.explode(F.array_append("bands", F.lit(None).cast("long"))).alias("band")
    candidates = (
        doc_bands.select(*_DOCUMENT_KEYS, "hits", band)
        .withColumn("hits", F.when(F.col("band").isNull(), F.col("hits")))
        .join(F.broadcast(band_index), "band", "left")
        .filter(F.col("band").isNull() | F.col("template").isNotNull())
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.any_value("hits", True).alias("hits"),
            F.collect_set("template").alias("templates"),
        )
    )
    return candidates.select(
        *_DOCUMENT_KEYS, "hits", F.explode("templates").alias("template")
    )


def _select_best_matches(matches: Column) -> Column:
    """Keep the best match per license, dropping matches subsumed by another in their family.

    Templates in a family differ by a few words, so one passage tends to match several. A match is
    subsumed when a higher-scoring match in the same family covers all of its matched shingles.
    """

    def supersedes(other: Column, match: Column) -> Column:
        covers = F.size(F.array_except(match["shared"], other["shared"])) == 0
        subsumes = (other["family"] == match["family"]) & covers
        return (other["merit"] > match["merit"]) & (
            (other["license"] == match["license"]) | subsumes
        )

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: supersedes(other, match)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Detect license notices, producing one row per document and detected license.

    Returns ``doc_id``, ``license``, the ``matched_shingles`` and ``template_shingles`` of the best
    template, and their ratio, ``containment``. Texts with no license notice, including empty ones,
    produce no rows. Duplicate rows with the same id and text are reported once.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, config)
    template_shingles = [row.wording for row in sorted(templates_df.collect())]
    if not all(template_shingles):
        raise ValueError(f"a template needs at least {config.shingle_words} words")
    band_rows = [config.band_rows(len(shingles)) for shingles in template_shingles]
    doc_bands = _compute_window_bands(
        docs, set().union(*template_shingles), set(band_rows), config
    )
    candidates = _find_candidates(
        doc_bands, _build_band_index(templates_df, band_rows, config)
    )

    shared = F.array_intersect("wording", "hits")
    num_matched = F.size(shared)
    template_size = F.size(F.array_distinct("wording"))
    containment = (num_matched / template_size).alias("containment")
    score = F.struct(
        containment,
        num_matched.alias("matched"),
        template_size.alias("size"),
        "template",
    )
    match = F.struct("license", "family", shared.alias("shared"), score.alias("merit"))
    matches = (
        candidates.join(F.broadcast(templates_df), "template")
        .filter(containment >= config.containment)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list(match).alias("matches"))
    )
    return matches.select(
        "doc_id", F.inline(_select_best_matches(F.col("matches")))
    ).select(
        "doc_id",
        "license",
        F.col("merit.matched").alias("matched_shingles"),
        F.col("merit.size").alias("template_shingles"),
        "merit.containment",
    )
