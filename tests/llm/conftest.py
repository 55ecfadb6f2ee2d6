from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from pledgelake.llm.tokens import broadcast_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return broadcast_tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    local_tokenizer = Tokenizer.from_str(tokenizer.value)
    return lambda text: local_tokenizer.encode(text or "", add_special_tokens=False).ids
