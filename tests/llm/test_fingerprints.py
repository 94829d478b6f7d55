import hashlib
import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.llm.corpus import read_documents
from blotter.llm.fingerprints import (
    MIN_BAND_SHARE,
    NUM_SUBSETS,
    SUBSET_DECAY_RATE,
    build_lexicon,
    fingerprint_documents,
    likeness,
)
from blotter.llm.jobs import document_fingerprints
from tests.llm.support import records, read_texts_by_id, make_texts_df
from tests.support import get_executed_plan


def extract_terms(text: str) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


@pytest.mark.parametrize("limit", ["33554432", "-1"])
def test_fingerprint_hashes_sorted_terms_of_each_subset(
    spark, small_corpus, configure, limit
):
    configure("spark.blotter.maxBroadcastBytes", limit)
    terms_by_id = {
        doc_id: extract_terms(text)
        for doc_id, text in read_texts_by_id(small_corpus).items()
    }
    texts = set(read_texts_by_id(small_corpus).values())
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    lexicon = {
        row.term: row.subsets
        for row in build_lexicon(read_documents(spark, small_corpus)).collect()
        if row.in_band
    }
    assert lexicon.keys() == {
        t for t, n in doc_freqs.items() if 2 <= math.log(len(texts) / n) <= 7
    }
    common_terms = {
        term for term, n in doc_freqs.items() if math.log(len(texts) / n) < 2
    }

    result_df = document_fingerprints(spark, small_corpus)
    assert "Python" not in get_executed_plan(result_df)
    rows = records(result_df)
    assert [row["doc_id"] for row in rows] == sorted(terms_by_id)
    selected_terms = [
        sorted(terms_by_id[row["doc_id"]] & lexicon.keys()) for row in rows
    ]
    for row, terms in zip(rows, selected_terms):
        assert row["n_terms"] == len(terms)
        out_of_band = terms_by_id[row["doc_id"]] - lexicon.keys()
        if len(terms) < MIN_BAND_SHARE * len(terms_by_id[row["doc_id"]]):
            terms[:] = sorted(
                [
                    *terms,
                    *max(
                        out_of_band - common_terms, out_of_band & common_terms, key=len
                    ),
                ]
            )
        assert (
            not terms
            or row["signature"] == hashlib.md5(" ".join(terms).encode()).hexdigest()
        )
    all_terms_df = build_lexicon(read_documents(spark, small_corpus), max_idf=math.inf)
    bitmasks = dict(all_terms_df.select("term", "subsets").collect())
    for subset in range(NUM_SUBSETS):
        members = {term for term, subsets in lexicon.items() if subsets >> subset & 1}
        assert len(members) == pytest.approx(
            len(lexicon) * SUBSET_DECAY_RATE**subset, rel=0.1, abs=40
        )
        members |= {
            term
            for term in bitmasks.keys() - lexicon.keys()
            if bitmasks[term] >> subset & 1
        }
        pairs = {
            (
                row["fingerprint"][8 * subset : 8 * subset + 8],
                frozenset(members.intersection(terms)),
            )
            for row, terms in zip(rows, selected_terms)
            if terms
        }
        assert len(pairs) == len(dict(pairs)) == len({terms for _, terms in pairs})


def score_pair_similarity(
    spark, pairs: list[tuple[str, str]], **idf_bounds: float
) -> list[float]:
    docs_df = make_texts_df(spark, [text for pair in pairs for text in pair])
    fingerprints_df = fingerprint_documents(
        docs_df, build_lexicon(docs_df, **idf_bounds)
    )
    pairs_df = fingerprints_df.groupBy(expr("doc_id div 2 AS pair")).agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    scored_df = pairs_df.select(
        "pair", likeness(col("one"), col("other")).alias("likeness")
    )
    return [row["likeness"] for row in records(scored_df, "pair")]


def test_ignores_word_order_case_stop_words_and_typos(spark):
    pairs = [
        ("the quick brown fox", "FOX, brown: quick quick xqzt"),
        ("the lazy dog", "the dog lazy"),
    ]
    pairs += [("the unmatched", "the singular"), (None, "")]
    assert score_pair_similarity(spark, pairs, min_idf=1.0, max_idf=1.5) == [1, 1, 0, 1]


def test_similarity_approximates_jaccard_index(spark):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(start, start + 120))

    shifts = [13, 40, 80, 120]
    pairs = [(make_text(n, 0), make_text(n, shifts[n % 4])) for n in range(240)]
    mean_scores = np.reshape(score_pair_similarity(spark, pairs), (-1, 4)).mean(axis=0)
    assert mean_scores == pytest.approx(
        [(120 - shift) / (120 + shift) for shift in shifts], abs=0.08
    )
    assert mean_scores[-1] == 0


def test_large_duplicate_group_stays_similar_to_its_near_duplicates(spark):
    def make_text(prefix: str) -> str:
        return " ".join(f"{prefix}w{i}" for i in range(60))

    pairs = [(make_text("exact"), make_text("exact") + " typo")]
    pairs += [
        (f"{make_text('near')} one{n}", f"{make_text('near')} other{n}")
        for n in range(10)
    ]
    pairs += [(make_text("exact"), make_text("exact"))] * 15
    pairs += [(make_text(f"a{n}"), make_text(f"b{n}")) for n in range(15)]
    scores = score_pair_similarity(spark, pairs)
    assert min(scores[:11]) > 0.7 and max(scores[-15:]) == 0


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = records(
        fingerprint_documents(
            odd_docs, build_lexicon(odd_docs), keys=["doc_id", "term"]
        )
    )
    assert [row["doc_id"] for row in rows] == [*range(8), 20, 21, 21, None]
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]
    assert len({row["fingerprint"] for row in rows}) == len(rows) - 1
    assert {(row["term"], len(row["fingerprint"])) for row in rows} == {
        ("mine", 8 * NUM_SUBSETS)
    }
    assert records(fingerprint_documents(no_docs, build_lexicon(no_docs))) == []
