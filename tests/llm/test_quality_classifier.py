import zlib

import numpy as np
import pytest

from blotter.llm.jobs import quality_scores
from blotter.llm.labels import sample_training_data
from blotter.llm.quality_classifier import score_quality, train_quality_model
from blotter.llm.subword_model import SubwordModel, SubwordConfig
from tests.llm.support import (
    assert_columns_preserved,
    make_labels_df,
    generate_text,
    records,
    stored,
    make_texts_df,
)


def spammy(seed: int) -> str:
    """Generate spam identifiable only by a word suffix. Suffixed words are unique to each seed."""
    return " ".join(
        f"{word}{seed}qx" if i % 3 == 0 else word
        for i, word in enumerate(generate_text(seed).split())
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_texts_df(
        spark, [generate_text(n) if n % 2 else spammy(n) for n in range(60)]
    )
    return docs, make_labels_df(spark, "quality", [(n, n % 2) for n in range(60)])


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, steps_per_merge=500)


def test_character_ngrams_generalize_to_unseen_words(spark, model):
    unseen_docs = make_texts_df(
        spark, [generate_text(n) if n % 2 else spammy(n) for n in range(100, 120)]
    )
    assert [
        round(row["score"]) for row in records(score_quality(unseen_docs, model))
    ] == [0, 1] * 10


def test_score_is_softmax_of_projected_mean_embedding(odd_docs, model):
    scored = records(score_quality(odd_docs, model))
    for row in scored:
        vectors = model.embeddings[model.subwords.buckets(row["text"] or "")]
        exp_logits = np.exp(vectors.mean(axis=0, dtype=float) @ model.output)
        assert row["score"] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert len(scored) == odd_docs.count()
    assert_columns_preserved(scored, {"score"})


def test_scoring_does_not_truncate_long_text(spark, model):
    texts = [
        generate_text(1, 3000),
        f"{generate_text(1, 3000)} " + " ".join(map(spammy, range(200, 400))),
    ]
    scored = records(score_quality(make_texts_df(spark, texts), model))
    assert [round(row["score"]) for row in scored] == [1, 0]


def test_gradient_descent_updates_both_layers():
    model = SubwordModel.untrained(SubwordConfig(bucket_bits=10), 4, seed=0)
    initial_weights = model.output.copy()
    model.descend([generate_text(1), spammy(2)], [1, 0], np.full(20, 0.5), seed=0)
    assert model.embeddings.any() and not np.allclose(model.output, initial_weights)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels = examples
    invalid_labels = make_labels_df(spark, "quality", [(1, None), (None, 0), (999, 1)])
    retrained = train_quality_model(
        docs.union(docs).repartition(5),
        labels.union(labels).union(invalid_labels),
        steps_per_merge=500,
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_training_sample_size_is_capped(examples):
    assert sample_training_data(*examples, "quality", 25).count() == 25


def test_empty_training_set_gives_neutral_scores(spark, no_docs, odd_docs):
    model = train_quality_model(no_docs, make_labels_df(spark, "quality", []))
    assert {row["score"] for row in records(score_quality(odd_docs, model))} == {0.5}
    assert records(score_quality(no_docs, model)) == []


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    rows = {row["doc_id"]: row for row in records(quality_scores(spark, corpus))}
    assert len(rows) == len(stored(corpus, "documents"))
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        class_rows = [
            rows[r["doc_id"]] for r in stored(corpus, "labels") if r["quality"] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            > 0.93
        )
