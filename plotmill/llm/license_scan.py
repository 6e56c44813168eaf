"""Detect licenses by sentence matching, using only built-in SQL functions.

Each text is split into sentences. Sentences containing a legal keyword are normalized and mapped to
the identifiers of the sentence patterns they match. Rules are then matched in order against the
resulting sequence (German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files", 2010). Each row is processed independently.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.text import literal
from plotmill.llm.batches import with_struct_fields
from plotmill.llm.expressions import let
from plotmill.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    KEYWORDS,
    RULES,
    SENTENCES,
    Rule,
)

UNKNOWN = "unknown"

# Split sentences at terminal punctuation followed by whitespace (except after an abbreviation), at
# lines with no words, and around SPDX tag lines.
_SENTENCE_END = r"[.!?](?=\s)(?<!\b(?:v|ver|inc|ltd)\.)|\n[^\p{L}\p{N}\n]*+\n"
_TAG_LINE = r"spdx-license-identifier:[^\n]*"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``licenses``, ``license_category`` and ``license_sentences`` to each document.

    ``licenses`` is sorted and uses SPDX identifiers where available. ``license_sentences`` is the
    identifier sequence the rules are matched against, with ``unknown`` for an unrecognized legal
    sentence. Such a sentence interrupts a rule match, since it may add a condition.
    ``license_category`` is the most restrictive category among the detected licenses. If no license
    is detected, it is ``unknown`` when the text has legal sentences and ``none`` otherwise.

    Null and empty texts have no sentences. Duplicate rows get identical results.
    """
    categories_sql = ", ".join(map(literal, CATEGORIES))
    result_sql = f"""struct(
        array_sort(array_distinct(stated.license)),
        coalesce(get(array({categories_sql}), array_max(stated.rank)), if(size(found) > 0, '{UNKNOWN}', 'none')),
        found)"""
    # A multi-word keyword may span a line break, so prefilter the text on its longest word only.
    prefilter_terms = {max(keyword.split(), key=len) for keyword in keywords}
    prefilter_sql = " OR ".join(
        f"contains(lowered, {literal(term)})" for term in sorted(prefilter_terms)
    )
    scan_sql = let(
        {
            "found": _identifiers_sql(sentences, keywords),
            "stated": _matching_rules_sql(rules),
        },
        result_sql,
    )
    record_sql = let(
        {"lowered": "lower(text)"}, f"if({prefilter_sql}, {scan_sql}, NULL)"
    )
    default_sql = "struct(array() AS col1, 'none' AS col2, array() AS found)"
    return with_struct_fields(
        docs,
        expr(f"coalesce({record_sql}, {default_sql})"),
        ["licenses", "license_category", "license_sentences"],
    )


def _identifiers_sql(sentences: Mapping[str, str], keywords: Sequence[str]) -> str:
    """Build SQL that extracts the sentence identifiers from ``lowered``, in order of appearance."""
    keyword_pattern = "|".join(re.sub(r"\W+", " ", keyword) for keyword in keywords)
    positions_sql = ", ".join(
        rf"struct(regexp_instr(sentence, {literal(rf'\b(?:{pattern})\b')}) AS place, {literal(name)} AS name)"
        for name, pattern in sentences.items()
    )
    matches_sql = (
        f"array_sort(filter(array({positions_sql}), hit -> hit.place > 0)).name"
    )
    ids_sql = let(
        {"known": matches_sql},
        f"if(size(known) = 0 OR sentence RLIKE {literal(NEGATION_PATTERN)}, array('{UNKNOWN}'), known)",
    )
    split_sql = rf"split(regexp_replace(lowered, {literal(_TAG_LINE)}, '. $0. '), {literal(_SENTENCE_END)})"
    normalized_sql = rf"replace(trim(regexp_replace(raw, {literal(r'[^\p{L}\p{N}]+')}, ' ')), 'licence', 'license')"
    candidates_sql = f"filter(transform({split_sql}, raw -> {normalized_sql}), sentence -> sentence RLIKE {literal(keyword_pattern)})"
    return f"flatten(transform({candidates_sql}, sentence -> {ids_sql}))"


def _matching_rules_sql(rules: Sequence[Rule]) -> str:
    """Build SQL that returns the rules matching the identifiers in ``found``. Each match consumes its sentences."""
    rules_sql = ", ".join(
        f"""struct({literal(_sequence_pattern(rule))} AS pattern, {literal(rule.license)} AS license,
            {CATEGORIES.index(rule.category)} AS rank, {rule.fallback} AS fallback,
            {literal(next(name for name in rule.sentences if not name.endswith("?")))} AS needs)"""
        for rule in rules
    )
    return let(
        {
            "possible": f"filter(array({rules_sql}), rule -> array_contains(found, rule.needs))"
        },
        """aggregate(
            possible,
            named_struct('rest', concat('<', array_join(found, '><'), '>'), 'held', slice(possible, 1, 0)),
            (state, rule) -> if(
                state.rest RLIKE rule.pattern AND NOT (rule.fallback AND size(state.held) > 0),
                named_struct(
                    'rest', regexp_replace(state.rest, rule.pattern, '<>'), 'held', concat(state.held, array(rule))),
                state),
            state -> state.held)""",
    )


def _sequence_pattern(rule: Rule) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>){'?' if name.endswith('?') else ''}"
        for name in rule.sentences
    )
