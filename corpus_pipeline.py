"""From a raw corpus to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return documents and preserve the input columns, regardless of column names or null values.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    suffix_dedup,
    toxicity,
)
from rainfare.llm.corpus import table_path
from rainfare.session import build_session
from rainfare.storage.files import fingerprint, overwrite_parquet, unique_name
from rainfare.storage.reports import load_latest_report, store_report
from rainfare.storage.scratch import resolve_output_folder

REPORT_NAME = "corpus_stages"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``, then drop toxic documents.

    Null text is scored as empty. Identical texts get the same score, so all are kept or dropped.
    """
    model = toxicity.train_toxicity(docs, queries.load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest non-null id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near duplicates, choosing the smallest non-null id.

    Texts with no words, including nulls, form a single cluster.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text spans that also occur in an earlier document, and recompute ``n_chars``.

    No rows are dropped, and null text stays null. Rows with the same id are not deduplicated
    against each other, and null ids are ordered last.
    """
    deduplicated = suffix_dedup.remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token ids, to a training sequence.

    Null or empty text yields one piece containing the end token. Duplicate rows are all packed.
    """
    return packing.pack_pieces(queries.training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage is checkpointed to a new directory under ``output_dir`` (by default, a directory in
    ``spark.checkpoint.dir``) and read back, so losing an executor never recomputes an earlier
    stage. The ``corpus_stages`` report records each stage's path and row count. A rerun with the
    same ``output_dir`` resumes after the last completed stage, unless an input has changed.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    docs = queries.documents(spark, sf_dir)
    input_fingerprint = fingerprint(
        spark, table_path(sf_dir, "documents"), table_path(sf_dir, "labels")
    )
    last_report = load_latest_report(spark, output_dir, REPORT_NAME)
    completed = (
        last_report["stages"]
        if last_report and last_report["inputs"] == input_fingerprint
        else {}
    )
    attempt_dir = f"{output_dir}/{unique_name('attempt')}"
    for name, stage in STAGES:
        if name not in completed:
            stage_dir = f"{attempt_dir}/{name}"
            row_count = overwrite_parquet(stage(spark, docs, sf_dir), stage_dir).count()
            completed[name] = {"folder": stage_dir, "rows": row_count}
            store_report(
                spark,
                output_dir,
                REPORT_NAME,
                {"inputs": input_fingerprint, "stages": completed},
            )
        docs = spark.read.parquet(completed[name]["folder"])
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder of the results and the progress"
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data, args.output)
        for name, result in load_latest_report(spark, args.output, REPORT_NAME)[
            "stages"
        ].items():
            print(f"{name:<20}{result['rows']:>15,}  {result['folder']}")


if __name__ == "__main__":
    main()
