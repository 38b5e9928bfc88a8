"""Queries that run each operator on the ``documents`` table, hashing large output columns.

The SQL constants are unoptimized DuckDB reference implementations of some of the queries.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality_rules,
    suffix_dedup,
    toxicity,
)
from rainfare.llm.corpus import assign_fold, read_table, text_or_empty

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
ROUND_TRIP_TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )


def _sha256(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)


def _size(column: str, alias: str) -> Column:
    return F.size(column).cast("long").alias(alias)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of at most 2,048 token ids and add a checksum per chunk."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(docs, tokenizer, END_OF_DOCUMENT_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of at most 2,048 tokens."""
    chunks = training_pieces(documents(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(chunks.drop("ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = load_tokenizer(ROUND_TRIP_TOKENIZER, tokenizer_dir)
    return bpe.encode_documents(
        documents(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        _size("token_ids", "n_tokens"),
        _sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), "ids_sha256"
        ),
        _sha256("decoded", "decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicates(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 80% of the corpus."""
    docs = documents(spark, data_dir)
    is_held_out = assign_fold(5).eqNullSafe(1)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out), keep_words=True)
    held_out_scores = lm_scoring.score_documents(docs.filter(is_held_out), model)
    return held_out_scores.union(lm_scoring.score_training_documents(model)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped as duplicates of earlier documents and hash the remaining text."""
    docs = documents(spark, data_dir)
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept_sha256")
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the retained document."""
    return exact_dedup.find_exact_duplicates(
        documents(spark, data_dir), _sha256(text_or_empty(), "text_sha256")
    )


def _label_is_held_out() -> Column:
    return assign_fold(4).eqNullSafe(2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the 25% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_label_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = documents(spark, data_dir)
    model = toxicity.train_toxicity(docs, load_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spans of 50 or more bytes duplicated from earlier documents and hash the rest."""
    return suffix_dedup.find_duplicate_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size("spans", "n_spans"),
        _sha256("kept", "kept_sha256"),
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, [word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                           lead(word, 3) OVER text, lead(word, 4) OVER text] AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY start) QUALIFY five[5] IS NOT NULL
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * n_symbols > 25 * n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR n_dup_lines > 2 AND 10 * n_dup_lines > 3 * len(lines)
            OR 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars
            OR 100 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 60 * n_words
            OR 100 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')])
               > 90 * greatest(len(lines), 3)
            OR 100 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')])
               > 30 * greatest(len(lines), 4)) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes all quality rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = F.greatest(
        *[rule(metrics) for rule in quality_rules.BASE_RULES.values()]
    )
    return quality_rules.evaluate_quality(
        documents(spark, data_dir), report=metric_names
    ).select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in documents and report how much of the standard license text matches."""
    return licenses.scan_licenses(documents(spark, data_dir))
