"""Corpus readers, column expressions and sizing helpers shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.storage.scratch import materialize

MAX_DOC_ID = 2**63 - 1
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the ``<name>.parquet`` file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.coalesce("doc_id", F.lit(MAX_DOC_ID))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless a limit is already set, and return ``docs``.

    Spark's default suits short rows. Several copies of each batch live outside the executor heap.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, "4000k")
    return docs


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id; a null id yields a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Spark inlines an ordinary projection into the filters and array lambdas that reference it,
    re-evaluating it for every reference or element. Using a generator prevents this.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields)))) if fields else rows


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a single expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_num_chunks(total: int, max_chunk_size: int) -> int:
    """Return the number of chunks needed to hold ``total``, with a minimum of one."""
    return max(1, -(-total // max_chunk_size))


def get_num_partitions(spark: SparkSession, total: int, max_partition_size: int) -> int:
    """Return the session's shuffle partition count, increased if needed to fit ``total``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, get_num_chunks(total, max_partition_size))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark clean up the shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` documents by hashing id and text length."""
    bucket = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), F.lit(max(1, docs.count()))
    )
    return docs.filter(bucket < sample_size)
