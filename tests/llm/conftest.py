import pytest
from tokenizers import Tokenizer

from creditlake.llm import recipe


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(recipe.get_tokenizer_path())
