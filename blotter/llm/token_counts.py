"""Count tokens and attribute them to the fields or sections of a document.

Each document is tokenized once, in full, to match what a model will see. Tokenizing sections
separately would produce different tokens at their boundaries, and the counts would not add up.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)

from blotter.llm.encoding import broadcast_encoder
from blotter.llm.expressions import let, prefix_scan
from blotter.llm.rows import add_struct_fields, make_row_udf, text_of

BOUNDARY_RULES = ("first", "last", "largest", "proportional")

_ATTRIBUTION_SCHEMA = """struct<n_tokens long, n_crossing long, n_unassigned long,
    sections array<struct<name string, start long, end long, tokens double, crossing long>>>"""


def count_tokens(
    docs: DataFrame, *, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text (0 if null or empty)."""
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def make_count_fn():
        encoder = load_encoder()
        return lambda text: len(encoder.ids(text))

    return add_struct_fields(
        docs,
        struct(
            make_row_udf(make_count_fn, "long")(text_of(text_column)).alias("n_tokens")
        ),
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    *,
    rule: str = "largest",
    tokenizer_path: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``n_tokens``, and its ``sections`` with per-section ``tokens`` counts.

    ``sections`` is an array of ``(name, start, end)`` in code points, with ``end`` exclusive. A
    token that overlaps several sections is counted in each one's ``crossing`` and once in
    ``n_crossing``. ``rule`` assigns it to the ``first`` or ``last`` section, to the one with the
    ``largest`` overlap (ties go to the first), or to all of them ``proportional`` to overlap.
    ``n_unassigned`` counts tokens in no section; it and the section counts sum to ``n_tokens``.

    Sections may overlap, leave gaps or extend past the text. Null or empty texts and sections have
    no tokens, and long texts are never truncated. Duplicate rows are counted independently. Empty
    input gives empty output, and existing columns with an output column's name are replaced.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def make_attribution_fn():
        encoder = load_encoder()
        return lambda text, doc_sections: _assign_tokens_to_sections(
            *encoder.spans(text), doc_sections or [], rule
        )

    typed_sections = array_compact(
        sections.cast("array<struct<name string, start long, end long>>")
    )
    sectioned_df = add_struct_fields(docs, struct(typed_sections.alias("sections")))
    attribution_udf = make_row_udf(make_attribution_fn, _ATTRIBUTION_SCHEMA)
    return add_struct_fields(
        sectioned_df, attribution_udf(text_of(text_column), col("sections"))
    )


def line_sections(text_column: str = "text") -> Column:
    """Return one section per line, newline included: ``lead`` for the first, then ``body``."""
    lines = split(text_of(text_column), r"(?<=\n)(?!\z)")
    return let(
        lines,
        lambda parts: _build_sections(
            parts, lambda i: when(i == 0, "lead").otherwise("body")
        ),
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add ``sections`` named after them.

    Each separator belongs to the preceding field. Null fields are treated as empty strings.
    """
    *leading, last = map(text_of, fields)
    parts = array(*(concat(field, lit(separator)) for field in leading), last)

    def build_document(parts: Column) -> Column:
        sections = _build_sections(parts, lambda i: lit(list(fields))[i])
        return struct(array_join(parts, "").alias("text"), sections.alias("sections"))

    return add_struct_fields(df, let(parts, build_document))


def _build_sections(parts: Column, get_name) -> Column:
    def build_from_offsets(ends: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return struct(
                get_name(i).alias("name"), start.alias("start"), end.alias("end")
            )

        return transform(ends, build_section)

    return let(
        prefix_scan(transform(parts, lambda part: length(part)), lambda a, b: a + b),
        build_from_offsets,
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, sections: list[dict], rule: str
) -> tuple:
    bounds = [
        (s["start"], s["end"]) if None not in (s["start"], s["end"]) else (0, 0)
        for s in sections
    ]
    section_starts, section_ends = np.array(bounds, dtype=np.int64).reshape(-1, 2).T

    # Interval join: tokens are sorted, so those overlapping a section form a contiguous range.
    first_token = np.searchsorted(ends, section_starts, side="right")
    n_overlapping = np.where(
        section_ends > section_starts,
        np.searchsorted(starts, section_ends) - first_token,
        0,
    ).clip(0)
    section_idx = np.repeat(np.arange(len(sections)), n_overlapping)
    token_idx = np.arange(len(section_idx)) + np.repeat(
        first_token - (np.cumsum(n_overlapping) - n_overlapping), n_overlapping
    )

    sections_per_token = np.bincount(token_idx, minlength=len(starts))
    is_crossing = sections_per_token[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    n_crossing = np.bincount(section_idx, minlength=len(sections))
    token_counts = (n_overlapping - n_crossing).astype(float)
    if len(token_idx):
        overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
            starts[token_idx], section_starts[section_idx]
        )
        token_counts += np.bincount(
            section_idx, _shares(token_idx, section_idx, overlap, rule), len(sections)
        )

    section_counts = zip(sections, token_counts.tolist(), n_crossing.tolist())
    section_rows = [
        (s["name"], s["start"], s["end"], *counts) for s, *counts in section_counts
    ]
    return (
        len(starts),
        np.count_nonzero(sections_per_token > 1),
        np.count_nonzero(sections_per_token == 0),
        section_rows,
    )


def _shares(
    token_idx: np.ndarray, section_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token assigned to the section for each (token, section) pair."""
    if rule == "proportional":
        widths = overlap.clip(1)
        return widths / np.bincount(token_idx, widths)[token_idx]
    sort_key = {"first": section_idx, "last": -section_idx, "largest": -overlap}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    fractions = np.zeros(len(token_idx))
    fractions[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return fractions
