"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from stopclock.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from stopclock.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes text directly with the tokenizer and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
