import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    """Return a function that runs DuckDB SQL against the sample corpus."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()
