"""Exact deduplication of documents by progressive refinement.

Texts are grouped by length, then by a hash of their prefix, and only those that still share a
group are hashed in full. Each stage passes its candidates to the next as a bitmap filter applied
at scan time, so finding duplicates shuffles no text. A false positive costs one unnecessary hash
and ends up in a singleton group.

Texts are compared byte for byte, with null treated as empty. Among duplicates, the row with the
largest id is kept, and exactly one row is kept on ties. A row with a null id is kept only if all
of its duplicates also have null ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.corpus import doc_id, text_or_empty
from rainfare.llm.groups import build_key_filter, with_group_totals
from rainfare.storage.scratch import materialize

PREFIX_CHARS = 256


def _is_duplicate_candidate(docs: DataFrame, prefix_chars: int) -> Column:
    """Return a predicate for documents that may share their length and prefix with another."""
    length = F.octet_length(text_or_empty()).alias("length")
    prefix_hash = F.xxhash64(F.substring(text_or_empty(), 1, prefix_chars)).alias(
        "prefix"
    )
    candidates = materialize(docs.select(length, prefix_hash))
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            candidates.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
        )
        key_filter = build_key_filter(materialize(duplicate_keys))
        candidates = candidates.filter(key_filter(*keys))
    return key_filter(length, prefix_hash)


def _full_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    ``keep_id`` is the id of the retained copy. ``extra_cols`` are evaluated on each document and
    appended to the output.
    """
    rows = materialize(
        docs.select(
            doc_id(),
            F.monotonically_increasing_id().alias("row"),
            F.when(_is_duplicate_candidate(docs, prefix_chars), _full_hash()).alias(
                "hash"
            ),
            *[
                column.alias(f"carried_{index}")
                for index, column in enumerate(extra_cols)
            ],
        )
    )
    row_key = F.struct("doc_id", "row")
    one = F.lit(1).cast("long")
    singletons = rows.filter(F.col("hash").isNull()).withColumns(
        {"keeper": row_key, "size": one}
    )
    hashed = rows.filter(F.col("hash").isNotNull())
    grouped = with_group_totals(
        hashed, "hash", "row", keeper=(F.max, row_key), size=(F.sum, one)
    )
    extra_names = docs.select(*extra_cols).columns
    return singletons.unionByName(grouped).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        *[
            F.col(f"carried_{index}").alias(name)
            for index, name in enumerate(extra_names)
        ],
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate documents by text. Only candidates are shuffled, one per text from each task."""
    is_candidate = _is_duplicate_candidate(docs, prefix_chars)
    precedence = F.struct(
        doc_id(), F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    )
    candidates = docs.filter(is_candidate).select(
        _full_hash(), F.struct("*"), precedence
    )
    deduplicated = (
        candidates.toDF("hash", "row", "precedence")
        .groupBy("hash")
        .agg(F.max_by("row", "precedence").alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))
