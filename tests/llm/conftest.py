from __future__ import annotations

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables_dir: str) -> str:
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return connection
