import pytest
from tokenizers import Tokenizer

from ranklake.llm.tokenization import tokenizer_path


@pytest.fixture(scope="session")
def library():
    """Load the reference tokenizer from the `tokenizers` library, used to verify token ids."""
    return Tokenizer.from_file(tokenizer_path())
