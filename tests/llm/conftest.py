import pytest
from tokenizers import Tokenizer

from tablewright.llm.jobs import VOCABULARY_FILE
from tablewright.llm.tokens import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def corpus_dir(shop_dir):
    return shop_dir


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder from text to token IDs, bypassing the library's optimizations."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(VOCABULARY_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
