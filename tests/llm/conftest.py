import pytest
from tokenizers import Tokenizer

from triplake.llm.queries import TOKENIZER_FILE
from triplake.llm.tokenizer import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a function that encodes a full text to token IDs using `tokenizers` directly."""
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
