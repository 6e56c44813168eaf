"""Synthetic labelled findings for training an initial forest until manually reviewed findings are available.

Every value is generated from a hash of its row number. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plotmill.functions.text import literal
from plotmill.llm.expressions import let
from plotmill.llm.secret_forest import DICTIONARY

# Text that can precede a value.
_PROSE_PREFIXES = (
    "",
    "and then it showed ",
    "la valeur est ",
    "siehe auch den Eintrag ",
    "as follows.\n",
    "NOTE!! ",
    "| ",
)
_CREDENTIAL_PREFIXES = (
    'token = "',
    "API_KEY=",
    '"client_secret": "',
    "password: ",
    "export DB_PASSWORD='",
    "Authorization: Bearer ",
    "aws_secret_access_key = ",
    "?access_token=",
    'apiKey: "',
    "pwd=",
    "AccountKey=",
    'SECRET_KEY = "',
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"integrity": "',
    "request_id=",
    'etag: "',
    ";base64,",
    "md5 ",
    "uuid: ",
)
_SETTING_PREFIXES = (
    'name = "',
    "class: ",
    "handler=",
    '"type": "',
    "url = '",
    "order number: ",
    "return ",
    "import ",
    "note: ",
)
_LOGIN_PREFIXES = (
    "postgres://app:",
    "https://deploy:",
    "mongodb://admin:",
    "amqp://worker:",
)

_PATHS = (
    None,
    "web",
    "crawl",
    "src/app.py",
    "lib/client.js",
    "notes.txt",
    "config/settings.yml",
)
_SECRET_PATHS = (*_PATHS, *_PATHS, ".env", "deploy/main.tf", "tests/conftest.py")
_HARMLESS_PATHS = (
    *_PATHS,
    *_PATHS,
    "package-lock.json",
    "docs/setup.md",
    "tests/fixtures.py",
)

# Value generators, as SQL over random strings (hex, mixed, digits, letters), words (a, b, c) and a length n.
_RANDOM_VALUES = (
    "left(hex, 32)",
    "left(hex, 40)",
    "upper(left(hex, 40))",
    "left(hex, 64)",
    "left(mixed, n + 8)",
    "base64(unhex(left(hex, 64)))",
    r"regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
)
_PASSWORD_VALUES = (
    "left(mixed, n div 2)",
    "concat(left(mixed, 5), '!', right(mixed, n div 3))",
)
_KNOWN_FORMAT_VALUES = (
    "concat('AKIA', upper(left(mixed, 16)))",
    "concat('ghp_', left(mixed, 36))",
    "concat('glpat-', left(mixed, 20))",
    "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
    "concat('sk_live_', left(mixed, 24))",
    "concat('AIza', left(mixed, 35))",
    "concat('eyJ', left(mixed, 33), '.eyJ', reverse(mixed), '.', right(mixed, 43))",
    r"concat('-----BEGIN PRIVATE KEY-----\n', repeat(concat(mixed, '\n'), n div 8), '-----END PRIVATE KEY-----')",
)
_PLACEHOLDER_VALUES = (
    "concat('your_', a, '_', b, '_here')",
    "upper(concat('<', a, '_', b, '>'))",
    "upper(concat('$', '{', a, '_', b, '}'))",
    "repeat('x', n)",
    "repeat('0', n)",
    "repeat('*', n)",
    "concat(a, '.', b, '.', c)",
    "concat(a, initcap(b), initcap(c))",
    "concat('ghp_', repeat('x', 36))",
    "concat('AKIA', repeat('X', 16))",
    "concat(a, b)",
)
_HARMLESS_VALUES = (
    "left(digits, 16)",
    "left(digits, n)",
    "left(letters, n)",
    "upper(left(letters, n))",
    "initcap(left(letters, n))",
    "concat(initcap(a), initcap(b), initcap(c), left(digits, 1))",
    "concat('/', a, '/', left(letters, 6), '/', left(digits, 4))",
    "concat(left(letters, 7), '-', a, '-', right(letters, 5), '-', left(digits, 4))",
    "upper(concat_ws('_', a, b, c))",
)

# Each template is (is_secret, prefixes, value expressions).
_EXAMPLE_TEMPLATES = (
    (True, _CREDENTIAL_PREFIXES, _RANDOM_VALUES),
    (True, _CREDENTIAL_PREFIXES, _RANDOM_VALUES + _PASSWORD_VALUES + _PASSWORD_VALUES),
    (
        True,
        _PROSE_PREFIXES + _SETTING_PREFIXES + _CREDENTIAL_PREFIXES,
        _KNOWN_FORMAT_VALUES,
    ),
    (True, _LOGIN_PREFIXES, _PASSWORD_VALUES + _RANDOM_VALUES[:1]),
    (
        False,
        _CREDENTIAL_PREFIXES + _LOGIN_PREFIXES + _PROSE_PREFIXES[:2],
        _PLACEHOLDER_VALUES,
    ),
    (False, _DIGEST_PREFIXES + _PROSE_PREFIXES, _RANDOM_VALUES),
    (False, _PROSE_PREFIXES, _HARMLESS_VALUES),
    (False, _SETTING_PREFIXES, _HARMLESS_VALUES + _PLACEHOLDER_VALUES),
)


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4000
) -> DataFrame:
    """Generate findings labelled ``is_secret``: credentials in typical contexts, and common false positives."""
    bindings = {
        "hex": "sha2(string(id), 512)",
        "mixed": "regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9]', '')",
        "digits": "translate(hex, 'abcdef', '')",
        "letters": "lower(translate(mixed, '0123456789', 'aeioueaeio'))",
        **{name: _text_choice_sql(DICTIONARY, name) for name in "abc"},
        "n": "16 + pmod(hash(id), 17)",
    }
    when_clauses = " ".join(
        f"""WHEN {index} THEN struct({is_secret} AS is_secret, {_text_choice_sql(prefixes, "lead")} AS lead,
            {_choice_sql(value_exprs, "value")} AS value)"""
        for index, (is_secret, prefixes, value_exprs) in enumerate(_EXAMPLE_TEMPLATES)
    )
    examples = spark.range(n_findings).selectExpr(
        "id",
        f"inline(array({let(bindings, f'CASE id % {len(_EXAMPLE_TEMPLATES)} {when_clauses} END')}))",
    )
    return examples.selectExpr(
        f"concat({_text_choice_sql(_PROSE_PREFIXES, 'before')}, lead) AS before",
        "value",
        f"if(contains(lead, '://'), '@db.invalid/main', concat(' ', {_text_choice_sql(_PROSE_PREFIXES, 'after')})) AS after",
        f"if(is_secret, {_text_choice_sql(_SECRET_PATHS, 'path')}, {_text_choice_sql(_HARMLESS_PATHS, 'path')}) AS path",
        "is_secret",
    )


def _choice_sql(choices: Sequence[str], salt: str) -> str:
    """Build SQL that selects one of the given expressions by a salted hash of the row's ``id``."""
    return f"array({', '.join(choices)})[pmod(hash(id, '{salt}'), {len(choices)})]"


def _text_choice_sql(choices: Sequence[str | None], salt: str) -> str:
    return _choice_sql(
        ["NULL" if text is None else literal(text) for text in choices], salt
    )
