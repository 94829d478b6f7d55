"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña ör".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id label row key value count tokens draw block node component term stratum bucket start "
    "length score kept weight epoch secrets sections hits n_words n_tokens fingerprint class_id "
    "offset a.b"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)

    def generate_word() -> str:
        separator = rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + separator

    return "".join(generate_word() for _ in range(num_words)).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "naïve 😀 日本語 İx é\x00\n\nnaïve 😀\n",
    "same same same same same same same same",
    "x" * 30_000,
    generate_text(99, 40_000),
]


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build rows with edge-case texts, a duplicate row, a reused ID, and nulls in every column."""
    rows = [document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [document(20, generate_text(20))] * 2 + [
        document(21, generate_text(21)),
        document(21, generate_text(22)),
    ]
    return [*rows, document(None, generate_text(23), None, None)]


def table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, [document(doc_id, text) for doc_id, text in enumerate(texts)])


def make_labels_df(
    spark: SparkSession, label_column: str, pairs: list[tuple]
) -> DataFrame:
    rows = [{"doc_id": doc_id, label_column: label} for doc_id, label in pairs]
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: list[dict], output_columns: set[str]) -> None:
    """Assert that, of the conflicting columns, exactly `output_columns` were overwritten."""
    assert rows
    assert {
        name for row in rows for name in CONFLICTING_COLUMNS if row[name] != "mine"
    } == output_columns


def records(df: DataFrame, order_by: str | None = "doc_id") -> list[dict]:
    arrow_table = df.toArrow()
    assert len(set(arrow_table.column_names)) == len(arrow_table.column_names)
    return (arrow_table.sort_by(order_by) if order_by else arrow_table).to_pylist()


def stored(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str | Path) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in stored(data_dir, "documents")}


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with full (unbanded) dynamic programming."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def known_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
