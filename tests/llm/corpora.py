"""Small synthetic test corpora and helpers for loading them into Spark."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address block band bands count hash hits kept key label length lines node offset position "
    "prefix rank row salt score shingles size stream template text_hash words"
).split()

_TYPED_COLUMNS = (
    "TIMESTAMP '2023-11-05 01:30:00.5' AS fetched_at",
    "named_struct('price', 1.50, 'on', DATE '2023-01-01') AS offer",
)

_SYLLABLES = "ka lo mi nu pe ra si to vu zé ön ßa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables, so that different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Return ``text`` with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


_PASSAGE = generate_text(1, 60)

EDGE_CASE_TEXTS: list[Document] = [
    (-7, f"{_PASSAGE}\nA Shared Line Of Text\nshort\n"),
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c"),
    (3, "one"),
    (4, f"{generate_text(2, 30)}\n\t a shared line of TEXT \r\nshort\n{_PASSAGE}"),
    (5, "Ünïcode 日本語のテキスト 🙂🙂 é ΟΔΟΣ İstanbul x y \x00 \x1c\x85 it's 12,5"),
    (6, "again and " * 200),
    (7, "a" * 3000),
    (8, "a" * 120),
    (9, generate_text(3, 40_000) + "\n" + _PASSAGE),
    (10, generate_text(4, 80)),
    (11, generate_text(4, 80)),
    (12, "ÄÄÄÄÄÄÄÄÄÄ\nääääääääää\n123456789\n1234567890\n1234567890"),
    (2**40, "ääääääääää\n123456789\n1234567890\n1234567890\n\n# | <b> & 100% $5 *"),
]
"""Edge-case texts with unique IDs."""

EDGE_CASE_ROWS: list[Document] = [
    *EDGE_CASE_TEXTS,
    (11, generate_text(4, 80)),
    (4, f"another text under the same id\n{generate_text(2, 30)}"),
    (None, f"{_PASSAGE}\nwithout an id"),
    (None, None),
]
"""The edge-case texts plus rows with duplicate or null IDs."""


def table(rows: Sequence[Document], extra_columns: Sequence[str] = ()) -> pa.Table:
    """Build an Arrow table of documents, with extra string columns that are null in odd rows."""
    filler = pa.array(
        [None if n % 2 else f"row {n}" for n in range(len(rows))], pa.string()
    )
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return pa.table(
        {"doc_id": ids, "text": texts} | dict.fromkeys(extra_columns, filler)
    )


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, with conflicting extra columns."""
    docs = spark.createDataFrame(
        table(rows, [*CONFLICTING_COLUMNS, "a.dotted name"])
    ).coalesce(3)
    return docs.selectExpr("*", *_TYPED_COLUMNS)


def write_data_folder(
    data_dir: Path, rows: Sequence[Document], toxic_by_id: dict[int, int | None]
) -> str:
    """Write the ``documents`` and ``labels`` tables to ``data_dir`` and return its path."""
    char_counts = pa.array([text and len(text) or 0 for _, text in rows], pa.int64())
    documents = table(rows, ["lang", "source"]).append_column("n_chars", char_counts)
    labels = [
        pa.array(list(toxic_by_id), pa.int64()),
        pa.array(list(toxic_by_id.values()), pa.int32()),
    ]
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(pa.table(labels, ["doc_id", "toxic"]), data_dir / "labels.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[Document]:
    """Read the (doc_id, text) pairs from ``data_dir``."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs with nulls last."""
    return float("inf") if doc_id is None else doc_id
