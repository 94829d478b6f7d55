"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import hashlib
import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from blotter.llm.jobs import secret_findings
from blotter.llm.secret_scans import (
    ALLOW_LIST,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    SECRET_PATTERNS,
    assert_columns_preserved,
    known_spans,
    generate_text,
    records,
    read_texts_by_id,
    make_texts_df,
)
from tests.support import get_executed_plan


def random_key(
    seed: int, alphabet: str = string.ascii_letters + string.digits, length=40
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def entropy_findings(spark, texts: list[str], **options) -> list[list[str]]:
    return [
        [
            row["text"][s["start"] : s["end"]]
            for s in row["secrets"]
            if s["kind"] == "entropy"
        ]
        for row in records(scan_secrets(make_texts_df(spark, texts), **options))
    ]


def test_pattern_findings_match_reference_implementation(spark):
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "x",
    ]
    fragments += ["0123abcd", "DEADBEEF1234567", "abcdefghijk", "token=", "f"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    kind_counts = Counter()
    for row in records(scan_secrets(make_texts_df(spark, texts))):
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if s["kind"] != "entropy"
        ]
        assert actual == known_spans(row["text"])
        kind_counts.update(kind for kind, *_ in actual)
    assert min(kind_counts[kind] for kind, *_ in SECRET_PATTERNS) > 20


def test_sliding_window_entropy_matches_brute_force(spark):
    texts = [random_key(n, string.hexdigits[: 1 + n % 22], 20 + n) for n in range(60)]
    entropy_df = make_texts_df(spark, texts).select(
        "text", max_window_entropy(col("text"), string.hexdigits, 20)
    )
    for text, actual in entropy_df.collect():
        window_counts = (
            Counter(text[i : i + 20]).values() for i in range(len(text) - 19)
        )
        expected = max(
            -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
        )
        assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_keys_without_keywords(spark):
    alphabets = ["0123456789ABCDEF", string.ascii_uppercase + "234567"]
    alphabets += [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ]
    keys = [random_key(n, alphabets[n % 5]) for n in range(200)]
    findings = entropy_findings(
        spark, [f"ünï {key}. {generate_text(1, 20)}" for key in keys]
    )
    assert sum(spans == [key] for spans, key in zip(findings, keys)) >= 196


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "A1" * 200 + random_key(3) + "A1" * 200
    assert entropy_findings(spark, [padded, "A1" * 200]) == [[padded], []]


def test_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaenwitwe",
        "AbstractSingletonProxyFactoryBeanQuickJumps",
        "docs/getting-started/2024/quick_review-v2",
        "3f2b8c1e-9a47-4d05-b6e3-71c0d5a9f824",
        "Zk8qEXAMPLE3vN1xW7pL0dR5tY",
    ]
    assert entropy_findings(spark, non_secrets) == [[]] * 5
    assert all(entropy_findings(spark, non_secrets[1:], allow_list=[]))
    custom_allow_list = [*ALLOW_LIST, "^sha256-"]
    assert entropy_findings(
        spark, [f"sha256-{random_key(1)}"], allow_list=custom_allow_list
    ) == [[]]


def test_redaction_replaces_secrets_and_rescan_finds_none(spark):
    digest = random_key(1, "0123456789abcdef")
    key = random_key(2)
    cases = {
        f'😀 token = "{digest}" and {key}.': '😀 token = "[SECRET]" and [SECRET].',
        digest: "[SECRET]",
        f"{digest} é " * 3000: "[SECRET] é " * 3000,
        "password: short": "password: short",
        None: None,
    }
    redacted_df = redact_secrets(scan_secrets(make_texts_df(spark, list(cases))))
    rescanned = records(scan_secrets(redacted_df))
    assert [(row["text"], row["secrets"]) for row in rescanned] == [
        (text, []) for text in cases.values()
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = records(redact_secrets(scan_secrets(odd_docs)))
    assert [(row["text"], row["secrets"]) for row in rows] == [
        (r["text"], []) for r in records(odd_docs)
    ]
    assert_columns_preserved(rows, {"secrets"})
    assert records(scan_secrets(no_docs)) == []


def test_job_reports_spans_and_their_hash(spark, corpus):
    result = secret_findings(spark, corpus)
    texts = read_texts_by_id(corpus)
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    rows = records(result)
    assert len(rows) == len(texts) and any("entropy" in row["spans"] for row in rows)
    for row in rows:
        spans = [":".join(map(str, span)) for span in known_spans(texts[row["doc_id"]])]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("entropy")
        ] == spans
        assert bool(row["spans"]) == bool(spans)
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in spans)
            for kind, *_ in SECRET_PATTERNS
        )
