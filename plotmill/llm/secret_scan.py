"""Detect and mask credentials using only built-in SQL functions.

A high-recall regex extracts candidates, and a random forest filters out false positives such as
digests, identifiers, numbers and placeholders. Each row is processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.text import literal, quoted
from plotmill.llm.batches import with_struct_fields
from plotmill.llm.expressions import let
from plotmill.llm.secret_forest import CONTEXT_CHARS, KNOWN_FORMATS, SecretForest

MASK = "[SECRET]"

_TOKEN = "[A-Za-z0-9_+/-]"
_ASSIGNMENT = r"[=:][ \t]{0,3}"

CANDIDATE_PATTERN = "|".join(
    [
        # A PEM private key, including its END line if present.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[^-]{0,100}+(?:-[^-]{1,100}+){0,6}+[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|[\w+/=\r\n]*+)",
        # The right-hand side of an assignment, quoted or unquoted.
        rf"""{_ASSIGNMENT}(?:["'][^\s"']{{8,}}+(?=["'])|(?!//)[\w+/.~!#$%^*{{}}<>-]{{8,}}+={{0,2}})""",
        # A long token that is not a plain word, with optional dot-separated segments.
        rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?![A-Z]?[a-z-]*+(?!{_TOKEN}))"
        rf"{_TOKEN}++(?:\.{_TOKEN}{{16,}}+){{0,4}}={{0,2}}",
    ]
)

# Offsets are summed in blocks to avoid quadratic cost on texts with many candidates.
_BLOCK_SIZE = 256


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Mask the secrets in ``text``, and add ``n_candidates``, ``n_secrets`` and ``secrets``.

    A candidate is a secret if the fraction of trees voting for it is at least ``min_score``. Each
    element of ``secrets`` has ``start`` (a zero-based code point offset in the original text),
    ``length``, ``kind`` and ``score``, but not the value. ``path_column`` names the column holding
    each document's source path.

    Null and empty texts have no candidates and are left unchanged. A null path provides no signal.
    Duplicate rows produce identical results.
    """
    kind_cases = " ".join(
        f"WHEN finding.value RLIKE {literal(f'^({pattern})')} THEN '{kind}'"
        for kind, pattern in KNOWN_FORMATS.items()
    )
    secret_sql = f"""named_struct('start', finding.start, 'length', length(finding.value),
        'kind', CASE {kind_cases} ELSE 'generic' END, 'score', finding.score)"""
    is_secret = f"finding.score >= {float(min_score)}"
    masked_sql = f"""array_join(zip_with(gaps, findings, (gap, finding) ->
        concat_ws('', gap, finding.lead, if({is_secret}, {literal(MASK)}, finding.value))), '')"""
    result_sql = let(
        {
            "secrets": f"transform(filter(findings, finding -> {is_secret}), finding -> {secret_sql})"
        },
        f"struct(if(size(secrets) = 0, text, {masked_sql}), bigint(size(findings)), bigint(size(secrets)), secrets)",
    )
    result_struct = expr(_with_findings(result_sql, forest, path_column))
    return with_struct_fields(
        docs, result_struct, ["text", "n_candidates", "n_secrets", "secrets"]
    )


def extract_candidates(
    docs: DataFrame, forest: SecretForest, path_column: str | None = None
) -> DataFrame:
    """Return one row per candidate, including its raw value, to label and pass to ``SecretForest.fit``."""
    findings = docs.selectExpr(
        "doc_id", f"inline({_with_findings('findings', forest, path_column)})"
    )
    return findings.drop("lead")


def _with_findings(body: str, forest: SecretForest, path_column: str | None) -> str:
    """Build SQL that evaluates ``body`` with the scored ``findings`` and surrounding ``gaps`` in scope.

    ``text`` is split into repeating (gap, lead, value) parts, where ``lead`` is the assignment prefix.
    """

    def sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0, (so_far, number) -> so_far + number)"

    end_sql = f"""{sum_sql(f"slice(block_lengths, 1, int(n / {_BLOCK_SIZE}))")}
        + {sum_sql(f"slice(lengths, n - n % {_BLOCK_SIZE} + 1, n % {_BLOCK_SIZE} + 1)")}"""
    finding_sql = let(
        {
            "lead": f"""regexp_extract(hit, {literal(f'''^{_ASSIGNMENT}["']?''')}, 0)""",
            "value": "substring(hit, length(lead) + 1)",
            "before": f"right(concat_ws('', get(hits, n - 1), gaps[n], lead), {CONTEXT_CHARS})",
            "after": f"left(gaps[n + 1], {CONTEXT_CHARS})",
        },
        f"struct({end_sql} - length(value) AS start, lead, before, value, after, path, {forest.score_sql()} AS score)",
    )
    return let(
        {
            "path": f"string({quoted(path_column) if path_column else 'NULL'})",
            "hits": f"regexp_extract_all(coalesce(text, ''), {literal(CANDIDATE_PATTERN)}, 0)",
            "gaps": f"if(size(hits) = 0, array(), split(text, {literal(CANDIDATE_PATTERN)}))",
            "lengths": "transform(hits, (hit, n) -> length(gaps[n]) + length(hit))",
            "block_lengths": f"""transform(sequence(0, size(hits), {_BLOCK_SIZE}),
                n -> {sum_sql(f"slice(lengths, n + 1, {_BLOCK_SIZE})")})""",
            "findings": f"transform(hits, (hit, n) -> {finding_sql})",
        },
        body,
    )
