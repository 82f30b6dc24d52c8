import os
from pathlib import Path

import pytest

from tests.llm import made_up
from tickwright.llm.jobs import PIECE_MODEL


@pytest.fixture(scope="session")
def odd_texts():
    return made_up.make_edge_case_texts()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return made_up.create_documents_df(spark, odd_texts)


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.create_documents_df(spark, {})


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def piece_model_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / PIECE_MODEL)
