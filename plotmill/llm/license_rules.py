"""License sentence patterns, and the rules that map sentence sequences to licenses.

Patterns are matched against normalized sentences: lowercased, with "licence" replaced by "license" and
each run of non-alphanumeric characters replaced by one space. "Version 2.0" becomes "version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: every known sentence contains one of these, so sentences and texts without any are skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "permission",
    "redistribution",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "software",
    "advertising",
    "later version",
    "notice",
    "liable",
)

_GRANT = r"(?:licensed|released|distributed|available|provided|published|offered|covered|governed|subject|modify it)"
_UNDER = rf"(?:{_GRANT}(?: \w+){{0,4}} (?:under|by|to)|^license|license identifier)(?: \w+){{0,7}}"
_VERSION = "(?:version |v ?)?"

# GNU licenses as (identifier, name pattern, versions).
_GNU = (
    ("AGPL", "(?:affero general public license|agpl)", ("3.0",)),
    (
        "LGPL",
        "(?:(?:lesser|library) general public license|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    (
        "GPL",
        "(?:(?<!affero |lesser |library )general public license|gpl)",
        ("3.0", "2.0"),
    ),
)

# Creative Commons license terms, their combinations and their versions.
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
}
_CC_CATEGORIES = {"NC": "non_commercial", "SA": "copyleft", "ND": "no_derivatives"}
_CC_KINDS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Licenses identifiable by name in a single sentence, as (identifier, name pattern, category).
_NAMED_LICENSES = (
    (
        "MIT",
        "(?:mit(?: style)? licen[sc]e|(?<=identifier |license |under |the )mit(?=$| or | and ))",
        "permissive",
    ),
    ("Apache-2.0", f"apache (?:software )?(?:license )?{_VERSION}2", "permissive"),
    (
        "BSD-3-Clause",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
        "permissive",
    ),
    ("BSD-2-Clause", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    ("ISC", "isc", "permissive"),
    ("Zlib", "zlib", "permissive"),
    ("BSL-1.0", "(?:boost software license|bsl 1 0)", "permissive"),
    ("MPL-2.0", f"(?:mozilla public license|mpl) {_VERSION}2", "copyleft"),
    ("EPL-2.0", f"(?:eclipse public license|epl) {_VERSION}2", "copyleft"),
    ("EPL-1.0", f"(?:eclipse public license|epl) {_VERSION}1", "copyleft"),
    ("Unlicense", "unlicense", "public_domain"),
    ("CC0-1.0", "(?:cc0|creative commons zero)", "public_domain"),
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# A negated sentence grants no license, even if it names one.
NEGATION_PATTERN = rf"\b(?:not|never|no longer|isn t|aren t) (?:be |been )?{_GRANT}\b"


class Rule(NamedTuple):
    """A rule that detects a license when ``sentences`` occur consecutively. A ``?`` suffix marks one as optional.

    A ``fallback`` rule applies only if the text matches no other license.
    """

    license: str
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?(?! [1-9]\\b)" if minor == "0" else f"{major} {minor}"


def _one_sentence_licenses() -> list[tuple[str, str, str]]:
    """Return (identifier, sentence pattern, category) for every license that is granted by name."""
    licenses = [
        (name, f"{_UNDER} {pattern}", category)
        for name, pattern, category in _NAMED_LICENSES
    ]
    for family, name, versions in _GNU:
        separator = f"(?: as published by the free software foundation)?(?: either)? ?{_VERSION}"
        for version in versions:
            version_regex = _version_pattern(version)
            pattern = f"{_UNDER} (?:{name}{separator}{version_regex}|version {version_regex} of the (?:gnu )?{name})"
            licenses.append(
                (
                    f"{family}-{version}",
                    f"{pattern}|^gnu {name} version {version_regex}",
                    "copyleft",
                )
            )
        licenses.append(
            (
                family,
                rf"{_UNDER} (?<!\d of the |\d of the gnu ){name}(?!{separator}\d)",
                "copyleft",
            )
        )
    for terms in _CC_KINDS:
        family = "-".join(["CC-BY", *terms])
        category = max(
            map(_CC_CATEGORIES.get, terms), key=CATEGORIES.index, default="permissive"
        )
        name = " ".join(
            [
                "(?:cc by|creative commons attribution|creativecommons org licenses by)",
                *map(_CC_TERMS.get, terms),
            ]
        )
        separator = f"(?: license)? {_VERSION}"
        licenses += [
            (
                f"{family}-{version}",
                f"{name}{separator}{version.replace('.', ' ')}",
                category,
            )
            for version in _CC_VERSIONS
        ]
        licenses.append(
            (
                family,
                rf"{_UNDER} {name}(?!{separator}\d| (?:{'|'.join(_CC_TERMS.values())})\b)",
                category,
            )
        )
    return licenses


# Patterns for the distinctive phrases in license texts and notices, keyed by sentence identifier.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"copyright notice and this permission notice(?: \w+){0,4} shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the(?: above)? copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_acknowledgement": "this product includes software developed by",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_foundation": "licenses this file to you under the apache license version 2",
    "later_version": r"any later version|(?<=gpl|license)(?: ?v| version)?(?: ?\d){1,2} or (?:later|newer|higher)",
    "public_domain": r"(?:dedicated to|placed in|released into|this \w+ is in) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright(?: c)? \d{4}",
    "no_warranty": "provided(?: by [a-z ]{1,80})? as is|on an as is basis|without any warranty",
    "no_liability": "in no event (?:shall|will) [a-z ]{1,80} liable",
    "compliance": "you may not use this file except in compliance with the license",
    "license_copy": "you (?:may obtain|should have received) a copy of the|see the [a-z ]{0,40}license for",
} | {name: pattern for name, pattern, _ in _one_sentence_licenses()}

# Order matters: rules consume the sentences they match, so a license does not also match a shorter one it contains.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        (
            "bsd_grant",
            "bsd_source",
            "bsd_binary",
            "bsd_advertising",
            "bsd_acknowledgement?",
            "bsd_endorsement",
        ),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "no_warranty"),
    ),
    Rule("MIT", "permissive", ("mit_grant", "mit_condition", "no_warranty")),
    Rule("ISC", "permissive", ("isc_grant", "no_warranty")),
    Rule("BSL-1.0", "permissive", ("boost_grant",)),
    Rule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    Rule("Unlicense", "public_domain", ("unlicense_grant", "public_domain")),
    Rule("Apache-2.0", "permissive", ("apache_title",)),
    Rule("Apache-2.0", "permissive", ("apache_foundation",)),
    *(
        Rule(
            f"{family}-{version}-or-later",
            "copyleft",
            (f"{family}-{version}", "later_version"),
        )
        for family, _, versions in _GNU
        for version in versions
    ),
    *(Rule(name, category, (name,)) for name, _, category in _one_sentence_licenses()),
    Rule("Public-Domain", "public_domain", ("public_domain",)),
    Rule("All-Rights-Reserved", "proprietary", ("rights_reserved",), fallback=True),
)
