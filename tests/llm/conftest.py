import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import LARGE_SCALE_CONF, settings
from wardlight.llm.tokenizing import Encoder


@pytest.fixture
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def empty(spark):
    return documents(spark, [])


@pytest.fixture
def at_scale(spark):
    """Disable broadcast joins, lower the hot-key threshold, and shrink Arrow batches so that groups span batches."""
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture
def encoder(tokenizer_path):
    return Encoder(tokenizer_path)


@pytest.fixture(scope="session")
def whole_text_ids(tokenizer_path):
    """A function that returns the token IDs of a text encoded without chunking."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
