import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from blotter.llm.encoding import DEFAULT_TOKENIZER, Encoder
from blotter.llm.jobs import line_token_counts
from blotter.llm.token_counts import (
    BOUNDARY_RULES,
    attribute_tokens,
    concat_fields,
    line_sections,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    records,
    read_texts_by_id,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([" ", "\n", "'s", "😀", " the", "<|endoftext|>"])
    )
)
def test_encoder_ids_and_offsets_match_reference_tokenizer(both, parts):
    encoder, tokenizer = both
    text = "".join(parts)
    expected = tokenizer.encode(text, add_special_tokens=False)
    assert encoder.ids(text).tolist() == expected.ids
    assert list(zip(*encoder.spans(text))) == expected.offsets


def test_encoder_handles_very_long_whitespace_run(both):
    encoder, tokenizer = both
    text = " " * 1_100_000 + "end"
    assert (
        encoder.ids(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def reference_token_attribution(
    offsets: list[tuple], sections: list[dict], rule: str
) -> list[float]:
    token_counts = [0.0] * len(sections)
    for start, end in offsets:
        overlaps = {
            i: min(end, s["end"]) - max(start, s["start"])
            for i, s in enumerate(sections)
        }
        positive_overlaps = {i: width for i, width in overlaps.items() if width > 0}
        selectors = {
            "first": min,
            "last": max,
            "largest": lambda widths: max(widths, key=widths.get),
        }
        for i, width in positive_overlaps.items():
            token_counts[i] += (
                i == selectors[rule](positive_overlaps)
                if rule in selectors
                else width / sum(positive_overlaps.values())
            )
    return token_counts


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_attribution_matches_reference_implementation(spark, tokenizer, rule):
    rng = random.Random(1)

    def generate_sections() -> list[tuple]:
        starts = [rng.randrange(-5, 150) for _ in range(rng.randrange(12))]
        return [("part", start, start + rng.randrange(-2, 30)) for start in starts]

    rows = [
        (n, f"{EDGE_CASE_TEXTS[4]} {generate_text(n, 20)}", generate_sections())
        for n in range(80)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, parts array<struct<a string, b int, c int>>"
    )
    for row in records(attribute_tokens(docs, col("parts"), rule=rule)):
        offsets = tokenizer.encode(row["text"], add_special_tokens=False).offsets
        token_counts = [section["tokens"] for section in row["sections"]]
        assert token_counts == pytest.approx(
            reference_token_attribution(offsets, row["sections"], rule)
        )
        assert sum(token_counts) + row["n_unassigned"] == pytest.approx(len(offsets))
        assert row["n_tokens"] == len(offsets)


def test_token_spanning_two_fields_follows_boundary_rule(spark):
    fields_df = spark.sql(
        "SELECT 'hel' AS title, string(NULL) AS note, 'lo world' AS body"
    )
    concatenated_df = concat_fields(fields_df, ["title", "note", "body"], separator="")
    expected = {"first": 1, "last": 0, "largest": 1, "proportional": 0.6}
    for rule, title_share in expected.items():
        [row] = attribute_tokens(concatenated_df, col("sections"), rule=rule).collect()
        assert (row.text, row.n_tokens, row.n_crossing) == ("hello world", 2, 1)
        actual = {section.name: section.tokens for section in row.sections}
        assert actual == pytest.approx(
            {"title": title_share, "note": 0, "body": 2 - title_share}
        )


def test_handles_edge_case_rows(odd_docs, no_docs, tokenizer):
    rows = records(attribute_tokens(odd_docs, line_sections()))
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = row["text"] or ""
        assert "".join(text[s["start"] : s["end"]] for s in row["sections"]) == text
        expected_count = len(tokenizer.encode(text, add_special_tokens=False))
        assert (
            sum(s["tokens"] for s in row["sections"])
            == row["n_tokens"]
            == expected_count
        )
    assert_columns_preserved(rows, {"sections", "n_tokens"})
    assert records(attribute_tokens(no_docs, line_sections())) == []
    for invalid_sections in ("NULL", "array(NULL, struct('open', 0, int(NULL)))"):
        unassigned_rows = records(attribute_tokens(odd_docs, expr(invalid_sections)))
        assert all(row["n_unassigned"] == row["n_tokens"] for row in unassigned_rows)


def test_job_accounts_for_every_token(spark, small_corpus, tokenizer):
    result = line_token_counts(spark, small_corpus)
    texts = read_texts_by_id(small_corpus)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    for row, doc_id in zip(records(result), sorted(texts), strict=True):
        expected_count = len(tokenizer.encode(texts[doc_id], add_special_tokens=False))
        assert row["n_tokens"] == sum(row["line_tokens"]) == expected_count
        assert row["lead_tokens"] + row["body_tokens"] == expected_count
