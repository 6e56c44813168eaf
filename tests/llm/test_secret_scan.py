"""Tests for secret scanning. All credentials in this file are synthetic."""

import random
import re
import string

import pytest

from plotmill.llm import queries
from plotmill.llm.secret_examples import generate_synthetic_findings
from plotmill.llm.secret_forest import SecretForest
from plotmill.llm.secret_scan import MASK, extract_candidates, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    is_jvm_only_without_shuffle,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

RNG = random.Random(7)


def generate_random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(RNG.choices(alphabet, k=length))


def generate_random_hex(length: int) -> str:
    return generate_random_string(length, "0123456789abcdef")


@pytest.fixture(scope="module")
def forest(spark):
    return SecretForest.fit(generate_synthetic_findings(spark))


def test_forest_classifies_held_out_findings_accurately(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 6000).subtract(
        generate_synthetic_findings(spark)
    )
    assert (
        held_out_df.selectExpr(
            f"avg(int(({forest.score_sql()} >= 0.5) = is_secret))"
        ).first()[0]
        > 0.97
    )


def test_masks_secrets_and_preserves_non_secret_candidates(spark, forest):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{generate_random_string(64)}\n{generate_random_string(64)}==\n-----END RSA PRIVATE KEY-----"
    secret_cases = [
        ("🌱 set service_token = '{}' first", generate_random_hex(40), "generic"),
        (
            "curl -H 'Authorization: Bearer {}' host",
            generate_random_string(48),
            "generic",
        ),
        ("MAIL_PASSWORD={}\nMAIL_PORT=25", "Zq7!vK2#pW9x", "generic"),
        ("mysql://root:{}@db.invalid/shop", generate_random_string(14), "generic"),
        (
            "someone pasted {} in the chat",
            f"AKIA{generate_random_string(16).upper()}",
            "aws_access_key",
        ),
        ("use {}.", f"ghp_{generate_random_string(36)}", "github_token"),
        ("my key:\n{}\nthanks", private_key, "private_key"),
    ]
    non_secret_texts = [
        f"fixed in commit {generate_random_hex(40)} last week",
        f'sha256 = "{generate_random_hex(64)}"',
        'api_key = "your_api_key_here"',
        "token = self.session.token",
        "password: ${DATABASE_PASSWORD}",
        "call getDefaultRequestHandler2 on card 4000123412341234",
    ]
    texts = [
        template.format(value) for template, value, _ in secret_cases
    ] + non_secret_texts
    scanned_rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in scanned_rows] == [
        template.format(MASK) for template, _, _ in secret_cases
    ] + non_secret_texts
    assert all(row.n_candidates > 0 for row in scanned_rows)
    detected_secrets = [
        (text[s.start : s.start + s.length], s.kind)
        for text, row in zip(texts, scanned_rows)
        for s in row.secrets
    ]
    assert detected_secrets == [(value, kind) for _, value, kind in secret_cases]


def test_handles_edge_case_rows_and_text_with_thousands_of_candidates(spark, forest):
    secret_values = [generate_random_hex(40) for _ in range(1500)]
    long_text = "plain words " * 100_000 + "".join(
        f'é token = "{value}" and {generate_random_hex(40)}\n'
        for value in secret_values
    )
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, "one"),
        (50, "A1" * 300_000),
    ]
    docs_df = create_documents_df(spark, [*unchanged_rows, (99, long_text)]).selectExpr(
        "*", "string(NULL) AS source"
    )
    docs_df = add_conflicting_columns(
        docs_df, "secrets", "value", "path", "hits", "n", "features", "finding"
    )
    scanned_df = scan_secrets(docs_df, forest, "source")
    assert_rows_equal(
        scanned_df.where("n_secrets = 0").select("doc_id", "text", "value"),
        [(*row, "mine") for row in unchanged_rows],
    )
    assert [
        long_text[s.start : s.start + s.length]
        for s in scanned_df.where("doc_id = 99").first().secrets
    ] == secret_values
    assert scan_secrets(docs_df.limit(0), forest).isEmpty()


def test_forest_learns_file_path_features_from_reviewed_findings(spark, forest):
    docs_df = create_documents_df(
        spark,
        [(doc_id, f'token = "{generate_random_hex(40)}"') for doc_id in range(200)],
    )
    docs_df = docs_df.selectExpr(
        "*", "if(doc_id % 2 = 0, 'app/main.py', 'tests/data.py') AS file"
    )
    findings_df = extract_candidates(docs_df.where("doc_id < 100"), forest, "file")
    reviewed_df = findings_df.selectExpr("*", "doc_id % 2 = 0 AS is_secret")
    rescanned_df = scan_secrets(
        docs_df.where("doc_id >= 100"), SecretForest.fit(reviewed_df), "file"
    )
    assert_rows_equal(
        rescanned_df.select("file", "n_secrets").distinct(),
        [("app/main.py", 1), ("tests/data.py", 0)],
    )
    with pytest.raises(ValueError, match="Training needs"):
        SecretForest.fit(reviewed_df.where("is_secret"))


def test_query_detects_corpus_secrets_in_jvm_without_shuffle(spark, data_dir):
    scanned_df = queries.secret_scan(spark, data_dir)
    assert is_jvm_only_without_shuffle(scanned_df)
    docs = read_sample_rows(data_dir, "documents")
    expected = [
        (doc["doc_id"], len(re.findall(r'(?i)token = "\w{40}"', doc["text"] or "")))
        for doc in docs
    ]
    assert_rows_equal(scanned_df.select("doc_id", "n_secrets"), expected)
