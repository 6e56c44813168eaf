"""Test the queries on edge-case rows with extra columns whose names collide with output columns."""

import hashlib

import duckdb
import pytest

from plotmill.llm import queries, sql
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows_equal, create_df

TEXTS = [*EDGE_CASE_TEXTS, *[" \n".join(f"word{i}" for i in range(70))] * 2]
EMPTY_SHA256 = hashlib.sha256().hexdigest()


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(TEXTS)]
    tables = {
        "documents": create_df(
            spark,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            rows,
        ),
        "pages": create_df(
            spark, "page_id bigint, html string, url string", [row[:3] for row in rows]
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(10, "ONE"), (9, "one!"), (8, None)]
        ),
        "labels": create_df(
            spark, "doc_id bigint, quality int", [(0, 1), (1, 0), (3, None)]
        ),
    }
    for name, df in tables.items():
        add_conflicting_columns(
            df, "n_words", "n_tokens", "kept", "payload"
        ).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.decontamination, sql.DECONTAMINATION),
        (queries.jaccard_join, sql.JACCARD_CLASSES),
        (queries.warc_round_trip, sql.WARC_RECORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, odd_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{odd_dir}/{name}.parquet/*.parquet").create_view(name)
    assert_rows_equal(query(spark, odd_dir), connection.sql(statement).fetchall())


def test_null_and_empty_texts_have_no_tokens_and_no_words(spark, odd_dir):
    assert_rows_equal(
        queries.bpe_round_trip(spark, odd_dir).where("doc_id < 2"),
        [(doc_id, 0, EMPTY_SHA256, EMPTY_SHA256) for doc_id in (0, 1)],
    )
    quality_df = queries.line_quality(spark, odd_dir).where("doc_id < 2")
    assert_rows_equal(
        quality_df, [(doc_id, 0, 0, 0, 0, 0, True, False, 0.0) for doc_id in (0, 1)]
    )
