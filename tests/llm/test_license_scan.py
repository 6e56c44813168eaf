from plotmill.llm import queries
from plotmill.llm.license_rules import RULES, SENTENCES
from plotmill.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    is_jvm_only_without_shuffle,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

BSD_HEADER = """/* Copyright (c) 2020 A. Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation.
"""
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software must display
 *    the following acknowledgement: This product includes software developed by the holder.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */'
)
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it.
"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all
copies of the Software.
"""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

CASES = [
    (BSD_HEADER + BSD_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_CONDITION + BSD_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_CONDITION + MIT_GRANT + BSD_DISCLAIMER, [], "unknown"),
    (
        MIT_GRANT
        + MIT_CONDITION
        + "The Software shall be used for Good, not Evil.\n"
        + BSD_DISCLAIMER,
        [],
        "unknown",
    ),
    (GPL.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (GPL.format("Affero ", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "Released under the GPLv3. Parts are distributed under the MIT Licence.",
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    (
        "Distributed under the terms of the GNU General Public License.",
        ["GPL"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint zlib = 1;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    ("menu | about |\nLicensed under CC BY-NC-ND", ["CC-BY-NC-ND"], "non_commercial"),
    ("See https://creativecommons.org/licenses/by/3.0/", ["CC-BY-3.0"], "permissive"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    ("© 2021 Someone. ALL RIGHTS\nRESERVED", ["All-Rights-Reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("The software was published by MIT researchers.", [], "unknown"),
    ("Wir kommen mit dem Zug.", [], "none"),
]


def test_identifies_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
        )
    )
    assert [tuple(row[1:4]) for row in scanned_df.orderBy("doc_id").collect()] == CASES


def test_rules_use_known_sentences():
    assert {
        name.removesuffix("?") for rule in RULES for name in rule.sentences
    } <= SENTENCES.keys()


def test_handles_edge_case_rows(spark):
    long_text = "Some more words. " * 200_000 + "Licensed under CC BY 4.0.\n" * 300
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, (9, long_text)]),
        "Licenses",
        "found",
        "sentence",
        "rule",
    )
    scanned_df = scan_licenses(docs_df).selectExpr(
        "doc_id", "licenses", "size(license_sentences)", "found"
    )
    assert_rows_equal(
        scanned_df,
        [
            (9, ["CC-BY-4.0"], 300, "mine"),
            *((doc_id, [], 0, "mine") for doc_id, _ in rows),
        ],
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_query_detects_corpus_licenses_in_jvm_without_shuffle(spark, data_dir):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    scanned_df = queries.license_scan(spark, data_dir)
    assert is_jvm_only_without_shuffle(scanned_df)
    docs = read_sample_rows(data_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            [
                license_by_notice[notice]
                for notice in license_by_notice
                if notice in (doc["text"] or "")
            ],
        )
        for doc in docs
    ]
    assert_rows_equal(scanned_df.select("doc_id", "licenses"), expected)
