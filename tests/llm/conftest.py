import os

import pytest
from tokenizers import Tokenizer

from blotter.llm.encoding import DEFAULT_TOKENIZER
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns


@pytest.fixture(scope="session")
def small_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, make_edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
