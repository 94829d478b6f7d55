import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from blotter.llm.binomial import binomial_cdf
from blotter.llm.jobs import quality_verdicts
from blotter.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    calibrate_cutoffs,
)
from blotter.llm.text_signals import add_text_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    document,
    make_labels_df,
    generate_text,
    records,
    stored,
    table,
    read_texts_by_id,
    make_texts_df,
)
from tests.support import get_executed_plan


def reference_quality_signals(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_signals_match_reference_implementation(spark):
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join(
        unique_words[:15] + unique_words[15:45] + unique_words[:15]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "x\n\n \nx\nx\r\n#<>|",
        " ".join(unique_words),
        half_repeated,
    ]
    texts += [" ".join(unique_words[:49]), f"{half_repeated} w15"]
    for row in records(add_text_signals(make_texts_df(spark, texts))):
        assert reference_quality_signals(row["text"] or "").items() <= row.items()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 59),
        (3, 20),
        (1, 21),
        (21, 21),
        (40, 1000),
        (60, 1000),
        (5, 3000),
    ]
    cases_df = spark.sql(f"VALUES {', '.join(map(str, cases))} t(k, n)")
    for k, n, actual in cases_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9, abs=0)


def test_cutoffs_bound_false_rejection_rate_in_every_stratum(spark):
    """Good rows are uniform on (0, 1), so the true false rejection rate is 1 - cutoff."""
    uniform_expr = "pmod(xxhash64(id, 'value'), 1000000) / 1e6"
    labelled_df = spark.range(200_000).selectExpr(
        "id",
        "string(id % 100) AS stratum",
        "int(id % 700 >= 200) AS label",
        "false AS base_failed",
        f"if(label = 1, {uniform_expr}, 1.02 - 0.069 * pow({uniform_expr}, 3)) AS x",
    )
    cutoffs = calibrate_cutoffs(
        labelled_df, [QualityRule("x", "x", 1.1, 0.9)], 0.04, 0.95
    ).collect()
    assert len(cutoffs) == 100
    assert all(
        1 - row.x <= 0.04 and row.p_value <= 0.05 / 100 + 1e-12 for row in cutoffs
    )
    assert all(row.bad_rejected > 200 for row in cutoffs)
    aggressive_cutoffs = calibrate_cutoffs(
        labelled_df, [QualityRule("x", "x", 1.1, 0.9)], 0.2, 0.95
    ).collect()
    assert sum(0.04 < 1 - row.x <= 0.2 for row in aggressive_cutoffs) > 50


@pytest.mark.parametrize("limit", ["33554432", "-1"])
def test_cutoffs_apply_only_to_strata_with_enough_labels(spark, configure, limit):
    configure("spark.blotter.maxBroadcastBytes", limit)
    languages = ["en"] * 200 + [None] * 200 + ["rare"] * 20

    def make_text(doc_id: int) -> str:
        return generate_text(doc_id).replace(" ", " ## " if doc_id % 5 == 0 else " ")

    docs = table(
        spark, [document(n, make_text(n), lang) for n, lang in enumerate(languages)]
    )
    labels = make_labels_df(
        spark, "quality", [(n, int(n % 5 > 0)) for n in range(len(languages))]
    )
    for row in records(apply_quality_rules(docs, labels)):
        assert row["kept"] == (row["doc_id"] % 5 > 0 or row["lang"] == "rare")
        assert ("symbols" in row["failed_rules"]) == (not row["kept"])


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels = make_labels_df(
        spark, "quality", [(20, 1), (20, 1), (21, 0), (21, 1), (3, None), (None, 1)]
    )
    rows = records(apply_quality_rules(odd_docs, labels))
    assert [row["doc_id"] for row in rows if row["kept"]] == [7, 20, 20, 21, 21, None]
    assert_columns_preserved(rows, {"n_words", "kept"})
    assert records(apply_quality_rules(no_docs, labels.limit(0))) == []


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, corpus):
    result = quality_verdicts(spark, corpus)
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange hash" not in get_executed_plan(result)
    texts = read_texts_by_id(corpus)
    rows = {row["doc_id"]: row for row in records(result)}
    assert rows.keys() == texts.keys()
    assert all(
        reference_quality_signals(texts[doc_id]).items() <= row.items()
        for doc_id, row in rows.items()
    )
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]]) for label in stored(corpus, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
