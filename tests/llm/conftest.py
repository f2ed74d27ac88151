from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from offerlens.llm.queries import WORD_TOKENIZER
from offerlens.llm.tokenizing import load_encoder, tokenizer_file

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def encoder():
    return load_encoder(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that passes the full text to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Yield a function that runs DuckDB SQL against the sample documents."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        yield lambda sql: connection.sql(sql).to_arrow_table()
