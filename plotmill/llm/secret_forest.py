"""A random forest classifier that separates credentials from false positives.

A *finding* is a candidate ``value`` with the text ``before`` and ``after`` it and the ``path`` of its
document. The features are SQL expressions over those four fields, and the trained trees are also
compiled to SQL, so a scan needs neither a shuffle nor a Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from plotmill.functions.text import literal
from plotmill.llm.expressions import let
from plotmill.storage import checkpoint

FINDING_FIELDS = ("before", "value", "after", "path")

# Number of context characters on each side of a value.
CONTEXT_CHARS = 40

# Words that are common in identifiers and placeholders, but not in random strings.
DICTIONARY = tuple(
    """abstract access account admin api application auth base build cache change client code config
    connection content context controller create current data default demo dummy element enter env
    error event example factory fake false field file format from generate get handler header here
    html http image index input insert instance item json key length list load local main manager
    message method model name none null number object option output page param pass password path
    placeholder private provider public read redacted replace request required resource response
    sample secret server service session set setting source static store string system test text the
    this time todo token true type undefined update user util value variable version view with word
    write xxx your""".split()
)

# Keywords before a value that indicate a credential or a harmless value, respectively.
CREDENTIAL_WORDS = "secret|token|passw|pwd|passphrase|credential|bearer|auth|(api|access|private|signing|account).?key"
HARMLESS_WORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|u?u?id|version|base64|name|number"

# Path patterns for files with dummy values or digests, and for files with live configuration.
HARMLESS_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|\.md$|lock|\.sum$"
SETTINGS_PATHS = (
    r"\.env|config|settings|credential|secret|deploy|\.(ya?ml|properties|ini|tf|pem)$"
)

# Prefix patterns of well-known credential formats, by credential type.
KNOWN_FORMATS = {
    "private_key": "-----BEGIN",
    "aws_access_key": "A[KS]IA[A-Z0-9]{16}",
    "github_token": "gh[opsur]_|github_pat_",
    "gitlab_token": "glpat-",
    "slack_token": "xox[abprs]-",
    "stripe_key": "[rs]k_live_",
    "google_api_key": "AIza",
    "json_web_token": r"eyJ[\w-]+\.eyJ",
}


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions that predict 0 or 1 from a ``features`` array."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_findings: int = 50_000,
        n_trees: int = 15,
        max_depth: int = 8,
    ) -> SecretForest:
        """Train on at most ``max_findings`` findings labelled ``is_secret``, sampled by hash.

        Findings without a label or a value are skipped. Null context and paths are treated as empty.
        """
        sample = checkpoint(
            findings.where("is_secret IS NOT NULL AND value != ''")
            .select(*FINDING_FIELDS, "is_secret")
            .orderBy(xxhash64(*FINDING_FIELDS, "is_secret"))
            .limit(max_findings)
            .select(
                array_to_vector(expr(_features_sql(dictionary))).alias("features"),
                expr("double(boolean(is_secret)) AS label"),
            )
        )
        if sample.select("label").distinct().count() < 2:
            raise ValueError(
                "Training needs findings that are secrets and findings that are not."
            )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        tree_dumps = (
            tree.toDebugString.splitlines()[1:] for tree in classifier.fit(sample).trees
        )
        return cls(
            tuple(_tree_sql(iter(debug_lines)) for debug_lines in tree_dumps),
            tuple(dictionary),
        )

    def score_sql(self) -> str:
        """Build SQL for the fraction of trees that classify the finding in scope as a secret."""
        return let(
            {"features": _features_sql(self.dictionary)},
            f"({' + '.join(self.trees)}) / {len(self.trees)}",
        )


def _features_sql(dictionary: Sequence[str]) -> str:
    def match_ratio_sql(pattern: str, text_sql: str = "value") -> str:
        return f"1 - length(regexp_replace({text_sql}, {literal(pattern)}, '')) / length(value)"

    def matches_sql(text_sql: str, pattern: str) -> str:
        return f"if({text_sql} RLIKE {literal(pattern)}, 1, 0)"

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    char_class_pattern = literal("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
    left_context = f"lower(right(before, {CONTEXT_CHARS}))"
    features = [
        "length(value)",
        # Character transitions and composition.
        f"(regexp_count(value, {char_class_pattern}) - 1) / length(value)",
        match_ratio_sql(r"(.)(?=\1)"),
        match_ratio_sql("[0-9]"),
        match_ratio_sql("[A-Z]"),
        match_ratio_sql("[^a-zA-Z0-9]"),
        matches_sql("value", f"^({'|'.join(KNOWN_FORMATS.values())})"),
        # Dictionary coverage.
        match_ratio_sql(dictionary_pattern, text_sql="lower(value)"),
        # File path.
        matches_sql("lower(path)", HARMLESS_PATHS),
        matches_sql("lower(path)", SETTINGS_PATHS),
        # Surrounding keywords and punctuation.
        matches_sql(left_context, rf"({CREDENTIAL_WORDS})\w*\W*$"),
        matches_sql(left_context, CREDENTIAL_WORDS),
        matches_sql(left_context, rf"(?<![a-z])({HARMLESS_WORDS})\W*$"),
        matches_sql(left_context, r"""[=:]\s*["']?$"""),
        f"{matches_sql(left_context, r'://[^\s/:]+:$')} * {matches_sql('after', '^@')}",
        matches_sql(
            f"lower(left(after, {CONTEXT_CHARS}))",
            "example|placeholder|dummy|fake|replace",
        ),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _tree_sql(debug_lines: Iterator[str]) -> str:
    """Consume the next subtree from MLlib's ``toDebugString`` lines and compile it to SQL."""
    line = next(debug_lines).strip()
    if line.startswith("Predict"):
        return str(round(float(line.split()[-1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_sql(debug_lines)
    next(debug_lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left_sql}, {_tree_sql(debug_lines)})"
