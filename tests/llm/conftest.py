import pytest
import tiktoken
from tokenizers import Tokenizer

from staycast.llm import queries
from staycast.llm.pretokens import SPLIT_PATTERN
from staycast.llm.vocabularies import read_ranks, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_tokenizer_path(queries.RANKS_FILE)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def rank_encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
