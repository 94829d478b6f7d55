import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from blotter.llm.alignment import are_similar
from blotter.llm.corpus import read_documents
from blotter.llm.differencing import fill_windows
from blotter.llm.encoding import Encoder
from blotter.llm.html_extraction import main_text
from blotter.llm.order_minhash import OrderMinHash
from blotter.llm.subword_model import SubwordModel
from blotter.llm.term_spotting import TermMatcher
from blotter.storage.scratch import stage
from tests.llm.support import known_spans, records, read_texts_by_id


def run_stages(spark, docs, corpus_dir: str) -> dict[str, list[dict]]:
    results = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, corpus_dir))
        assert (
            name == "packing" or docs.schema == read_documents(spark, corpus_dir).schema
        )
        results[name] = records(docs)
    return results


def test_each_stage_consumes_previous_stage_output(spark, small_corpus, tokenizer):
    results = run_stages(spark, read_documents(spark, small_corpus), small_corpus)
    *stage_outputs, chunks = results.values()
    filtered, deduped, redacted, mixed = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )
    assert filtered.items() < read_texts_by_id(small_corpus).items()
    assert min(len(text.split()) for text in filtered.values()) >= 50
    assert deduped.items() < filtered.items() and len(set(deduped.values())) == len(
        deduped
    )

    assert redacted.keys() == deduped.keys() and not any(
        map(known_spans, redacted.values())
    )
    ids_with_secrets = {doc_id for doc_id, text in deduped.items() if known_spans(text)}
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in redacted if redacted[doc_id] != deduped[doc_id]
    }
    assert all(row["n_chars"] == len(row["text"]) for row in results["secret_scans"])

    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in redacted.items()
    }
    assert mixed.items() < redacted.items() and len(mixed) == len(results["mixing"])
    token_share = sum(len(token_ids[doc_id]) for doc_id in mixed) / sum(
        map(len, token_ids.values())
    )
    assert token_share == pytest.approx(corpus_pipeline.BUDGET_SHARE, abs=0.02)

    unpacked = {doc_id: [] for doc_id in mixed}
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        unpacked[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert unpacked == {doc_id: [*token_ids[doc_id], 1] for doc_id in mixed}

    pipeline_rows = records(corpus_pipeline.run(spark, small_corpus))
    assert Counter(tuple(row.values()) for row in pipeline_rows) == Counter(
        tuple(c.values()) for c in chunks
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, odd_docs, small_corpus, name, apply):
    output_ids = [
        row["doc_id"] for row in records(apply(spark, odd_docs, small_corpus))
    ]
    input_ids = [*range(8), 20, 20, 21, 21, None]
    if name == "mixing":
        assert {7, None} <= set(output_ids) and not Counter(output_ids) - Counter(
            input_ids[2:]
        )
    elif name == "packing":
        assert set(output_ids) == set(input_ids)
    else:
        assert (
            output_ids
            == {
                "quality_rules": input_ids[7:],
                "near_dedup": [0, *range(3, 8), 20, 21, 21, None],
                "secret_scans": input_ids,
            }[name]
        )


def test_all_stages_handle_empty_input(spark, no_docs, small_corpus):
    assert not any(run_stages(spark, no_docs, small_corpus).values())


def test_executor_code_unpickles_without_importing_package():
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'blotter' not in sys.modules"
    executor_objects = [
        are_similar,
        fill_windows,
        Encoder,
        main_text,
        OrderMinHash(),
        SubwordModel,
        TermMatcher,
    ]
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
