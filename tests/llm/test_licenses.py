from __future__ import annotations

import pytest

from offerlens.llm import queries
from offerlens.llm.licenses import scan_licenses
from tests.compare import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, collect_records

# Abridged license notices with fictitious copyright holders.
MIT = """# Copyright (c) 2020 Example Ltd
#
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be
# included in all copies. THE SOFTWARE IS PROVIDED "AS IS"."""
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Our name may not be used to endorse or promote products derived from this software.",
]
GNU = """You can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation; either version {} of the License, or any later one."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS"."""
NOTICE_RETENTION_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"
ZLIB = """Permission is granted to anyone to use this software for any purpose:
1. The origin of this software must not be misrepresented. An acknowledgment would be appreciated.
2. Altered source versions must be plainly marked as such."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization to use it.
The copyright notices in the Software and this entire statement must be included."""
UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software."""

CASES = {
    "wrapped comment": (MIT, ["MIT"]),
    "three clauses": ("\n".join(BSD), ["BSD-3-Clause"]),
    "two clauses": ("\n".join(BSD[:3]), ["BSD-2-Clause"]),
    "clauses out of order": ("\n".join(BSD[::-1]), []),
    "with a condition": (ISC.format(NOTICE_RETENTION_CLAUSE), ["ISC"]),
    "without that condition": (ISC.format(""), ["0BSD"]),
    "other sentence between clauses": (ZLIB, ["Zlib"]),
    "opening like another": (BOOST, ["BSL-1.0"]),
    "more than a dedication": (UNLICENSE, ["Unlicense"]),
    "version joined to v": (
        "Made available under the Eclipse Public License v2.0.",
        ["EPL-2.0"],
    ),
    "data": ("The map is available under the Open Database License.", ["ODbL-1.0"]),
    "general": (GNU.format("General Public License", 2), ["GPL-2.0"]),
    "lesser": (GNU.format("Lesser General Public License", 2.1), ["LGPL-2.1"]),
    "affero": (GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    "short name": ("It is released under GPLv3.", ["GPL-3.0"]),
    "dot in version": (
        "It is subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    "tag of two": (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x",
        ["Apache-2.0", "MIT"],
    ),
    "british": ("PUBLISHED UNDER THE MIT LICENCE", ["MIT"]),
    "commons": ("Licensed under CC BY 4.0.", ["CC-BY"]),
    "commons terms": ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]),
    "grant first": (
        "All rights\nreserved. Shared under CC0.",
        ["CC0-1.0", "All-Rights-Reserved"],
    ),
    "said twice": (
        "Tous droits réservés. All rights reserved.",
        ["All-Rights-Reserved"],
    ),
    "denied": ("This is not licensed under the MIT License.", []),
    "only mentioned": ("She wrote an essay on the Apache License 2.0.", []),
    "after a long text": (
        f"{generate_text(1, 25_000)}\nPlaced in the public domain",
        ["Public-Domain"],
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(
        spark, [(1, text, case) for case, (text, _) in CASES.items()], "case"
    )
    return {row["case"]: row for row in collect_records(scan_licenses(docs))}


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_licenses(scanned, case):
    assert scanned[case]["licenses"] == CASES[case][1]


def test_reports_primary_license_and_matched_sentences(scanned):
    expected_sentences = ["Copyright", "MitPermission", "MitKeepNotice", "AsIs"]
    assert scanned["wrapped comment"]["license_sentences"] == expected_sentences
    primary_licenses = [
        scanned[case]["license"] for case in ("grant first", "only mentioned", "denied")
    ]
    assert primary_licenses == ["CC0-1.0", "Unknown", None]


def test_handles_edge_cases_and_empty_input(spark):
    records = collect_records(
        scan_licenses(corpora.add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    )
    corpora.assert_other_columns_preserved(records, "license")
    actual = [
        (row["license"], row["licenses"], row["license_sentences"]) for row in records
    ]
    assert actual == [(None, [], [])] * len(EDGE_CASE_ROWS)
    assert collect_records(scan_licenses(documents(spark, []))) == []


def test_query_detects_licenses_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_sql
):
    result = queries.stated_licenses(spark, sample_dir)
    expected = sample_sql(
        "FROM documents WHERE regexp_matches(text, '(?i)(licensed|released) under|rights reserved')"
    )
    licensed_doc_ids = {
        row["doc_id"] for row in collect_records(result) if row["licenses"]
    }
    assert licensed_doc_ids and licensed_doc_ids == set(expected["doc_id"].to_pylist())
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
