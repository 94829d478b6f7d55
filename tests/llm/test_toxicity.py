"""Tests for toxicity scoring. All insults are synthetic test data and target no one."""

import random

import numpy as np
import pytest

from blotter.llm.fuzzy_lexicon import FuzzyLexicon
from blotter.llm.jobs import toxicity_scores
from blotter.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import (
    assert_columns_preserved,
    edit_distance,
    make_labels_df,
    generate_text,
    records,
    stored,
    make_texts_df,
)


def get_toxicity_scores(spark, model: ToxicityModel, texts: list[str]) -> list[float]:
    return [
        row["score"]
        for row in records(score_toxicity(make_texts_df(spark, texts), model))
    ]


def test_fuzzy_lexicon_matches_brute_force_search():
    rng = random.Random(1)

    def generate_word() -> str:
        return "".join(rng.choices("abcé", k=rng.randrange(9)))

    max_edits = {generate_word(): rng.randrange(3) for _ in range(60)}
    lexicon = FuzzyLexicon(max_edits)
    for query in [generate_word() for _ in range(600)]:
        distances = ((edit_distance(query, term), term) for term in max_edits)
        assert lexicon.nearest(query) == min(
            (m for m in distances if m[0] <= max_edits[m[1]]), default=None
        )
    assert FuzzyLexicon({}).nearest("anything") is None


def test_detects_misspelled_terms_with_spans(spark):
    text = "İ 😀 you 1diot, STUPD m*ron! A scam is no oxymoron."
    [row] = records(
        score_toxicity(make_texts_df(spark, [text]), ToxicityModel.from_terms())
    )
    actual = [
        (text[hit["start"] : hit["end"]], hit["term"], hit["distance"])
        for hit in row["hits"]
    ]
    assert actual == [
        ("1diot", "idiot", 1),
        ("STUPD", "stupid", 1),
        ("m*ron", "moron", 1),
    ]
    assert row["score"] > 0.9


def test_distinguishes_quotes_and_mentions_from_abuse(spark):
    abusive_texts = [
        "You are a stupid idiot.",
        'He left a "note". You stupid idiot, read it.',
    ]
    mentions = [
        'The note read "you stupid idiot" in red.',
        "> you stupid idiot\nPlease do not.",
    ]
    mentions += ["The word idiot once meant a private citizen."]
    scores = get_toxicity_scores(
        spark, ToxicityModel.from_terms(), abusive_texts + mentions
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False, False]


@pytest.fixture(scope="module")
def examples(spark):
    """Return docs and labels where the made-up word "grobnak" is toxic and "grobnik" is not."""
    texts = [
        f"{generate_text(n)} {'grobnak grobnak' if n % 5 == 0 else 'grobnik'}"
        for n in range(150)
    ]
    texts += [f"{generate_text(n)} snarfle snarfle" for n in range(150, 170)]
    labels = [(n, int(n % 5 == 0 or n >= 150)) for n in range(170)]
    return make_texts_df(spark, texts), make_labels_df(spark, "toxic", labels)


def test_training_learns_toxic_terms_and_excludes_benign_fuzzy_matches(spark, examples):
    model = train_toxicity_model(*examples)
    suffixes = [
        "grobnak grobnak",
        "snarfel snarle snarfl3 snarffle",
        "grobnik grobnik grobnik",
        "",
    ]
    scores = get_toxicity_scores(
        spark, model, [f"{generate_text(500)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]

    docs, labels = examples
    assert (
        train_toxicity_model(docs.union(docs).repartition(7), labels.union(labels))
        == model
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels = make_labels_df(
        spark, "toxic", [(0, 1), (1, 0), (7, 0), (21, 0), (21, 1), (3, None), (None, 1)]
    )
    rows = records(score_toxicity(odd_docs, train_toxicity_model(odd_docs, labels)))
    assert len(rows) == odd_docs.count() and all(0 < row["score"] < 0.5 for row in rows)
    assert_columns_preserved(rows, {"hits", "score"})
    assert train_toxicity_model(no_docs, labels) == ToxicityModel.from_terms()
    assert records(score_toxicity(no_docs, ToxicityModel.from_terms())) == []


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    rows = {row["doc_id"]: row for row in records(toxicity_scores(spark, corpus))}
    assert len(rows) == len(stored(corpus, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows.values())
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        class_rows = [
            rows[r["doc_id"]] for r in stored(corpus, "labels") if r["toxic"] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            > min_recall
        )
