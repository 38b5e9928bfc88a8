"""List Parquet files and read their schemas from the file footers."""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rainfare.parallel import run_in_parallel
from rainfare.storage.files import HadoopFileSystem, base_name


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs of non-hidden files at or under the paths matching a glob."""
    if not HadoopFileSystem(spark).matching(pattern):
        return []
    listing = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    return sorted(
        normalize_uri(uri) for uri in listing.inputFiles() if base_name(uri)[0] != "_"
    )


def normalize_uri(uri: str) -> str:
    """Normalize ``scheme:///`` to ``scheme:/``; Spark returns both for URIs without a host."""
    return uri.replace(":///", ":/", 1)


def exact_path(uri: str) -> str:
    """Decode ``uri`` and escape glob metacharacters so that it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def total_bytes(spark: SparkSession, files: Sequence[str]) -> int:
    """Return the total size in bytes of the files at the given URIs."""
    return sum(
        run_in_parallel(
            spark, [exact_path(file) for file in files], HadoopFileSystem(spark).size
        ).values()
    )


def read_file_schemas(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, StructType]:
    """Return the schema of each file, keyed by URI.

    One distributed job reads the footers to identify files with the same schema. Spark then infers
    the schema from one sample file per group, and individually for any file PyArrow cannot open.
    """
    digests = _read_schema_digests(spark, files) if len(files) > 1 else {}
    sample_by_digest = {}
    sample_by_file = {
        file: sample_by_digest.setdefault(digests.get(file) or file, file)
        for file in files
    }
    schemas = run_in_parallel(
        spark,
        sample_by_digest.values(),
        lambda f: spark.read.parquet(exact_path(f)).schema,
    )
    return {file: schemas[sample] for file, sample in sample_by_file.items()}


def _read_schema_digests(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str | None]:
    """Map each file to a digest of its schema, or to None if PyArrow cannot read its footer."""

    def read_footer_schema(uri: str) -> str | None:
        try:
            footer = pq.read_metadata(re.sub("^s3[an]:", "s3:", uri))
        except (OSError, pa.ArrowException):
            return None
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        )
        return repr([*footer.schema, spark_schema])

    def add_footer_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(
                map(read_footer_schema, batch["file"].to_pylist()), pa.string()
            )
            yield batch.append_column("footer", schemas)

    files_df = spark.createDataFrame(pa.table({"file": files}))
    footers_df = files_df.mapInArrow(add_footer_column, "file string, footer string")
    return dict(footers_df.selectExpr("file", "md5(footer)").collect())
