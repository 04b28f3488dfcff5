import pytest
from tokenizers import Tokenizer

from starloom.llm.tokens import resolve_tokenizer_path
from tests.support import rows_of, run_sql


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def stored_texts(small_dir):
    """Return the texts of the smallest stored corpus, keyed by doc_id."""
    return dict(
        sorted(rows_of(run_sql("SELECT doc_id, text FROM documents", small_dir)))
    )
