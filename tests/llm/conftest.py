import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.fixture
def bound_rows(monkeypatch):
    """Return a helper that patches a module's function to fail if one call receives more than ``max_rows`` rows."""

    def set_row_limit(module, func_name, max_rows):
        original_func = getattr(module, func_name)

        def wrapper(rows, *args):
            if len(rows) > max_rows:
                raise MemoryError(f"{func_name} got {len(rows)} rows")
            return original_func(rows, *args)

        monkeypatch.setattr(module, func_name, wrapper)

    return set_row_limit
