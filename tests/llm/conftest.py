import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of the tokenizers' files", False)
    return os.environ["TOKENIZER_DIR"]
