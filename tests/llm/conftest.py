import base64
import os
from pathlib import Path

import pytest
import tiktoken

from hangarcast.llm.byte_pairs import SPLIT_PATTERN
from hangarcast.llm.corpus import VOCABULARY_FILE, load_production_vocabulary


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
