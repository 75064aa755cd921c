"""Fixtures for the corpus operators."""

import base64
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from costbook.llm import bpe


@pytest.fixture(scope="session")
def ranks_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def vocabulary(ranks_file):
    return bpe.Vocabulary.load(ranks_file)


@pytest.fixture(scope="session")
def tiktoken_encoding(ranks_file):
    lines = ranks_file.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "multilingual",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture
def data_dir(tmp_path):
    """Return a function that writes Arrow tables as Parquet inputs and returns their directory."""

    def write_tables(**tables):
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=64)
        return str(tmp_path)

    return write_tables
