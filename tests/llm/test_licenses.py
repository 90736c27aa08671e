"""Test license detection on one-line notices and full headers. Works and holders are fictional."""

from __future__ import annotations

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.rows import get_physical_plan, values

BSD_CLAUSES = (
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Example Inc. nor the names of its contributors may\n"
    " *    be used to endorse or promote products derived from this software.\n",
)

LICENSES_BY_STATEMENT = {
    "Released under the MIT License.": ["MIT"],
    "LICENCED UNDER THE APACHE LICENCE,\nVERSION 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
    "You can modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
    "later version.": ["LGPL-2.1-or-later"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "A Creative Commons Attribution-ShareAlike 3.0 work.": ["CC-BY-SA-3.0"],
    "Dual licensed under the MIT license or the GPL version 2.": ["GPL-2.0", "MIT"],
    "© Example Ltd. All rights reserved. Licensed under CC BY.": [
        "CC-BY",
        "All-Rights-Reserved",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "".join(BSD_CLAUSES[:3]): ["BSD-2-Clause"],
    "".join(BSD_CLAUSES[2::-1]): [],
    "This is not licensed under the MIT License.": [],
    "She studied the GPL under MIT professors and has a driving licence.": [],
}


def test_detects_licenses_from_wording_and_clause_order(spark):
    licenses_df = scan_licenses(
        create_corpus_df(spark, list(enumerate(LICENSES_BY_STATEMENT)))
    )
    actual = [licenses for _, licenses in values(licenses_df, "doc_id", "licenses")]
    assert dict(zip(LICENSES_BY_STATEMENT, actual)) == LICENSES_BY_STATEMENT


def test_detects_license_at_end_of_long_text_and_none_in_edge_cases(spark):
    licensed_row = (1, generate_text(1, 200_000) + "\nLicensed under CC BY-NC 4.0.")
    licenses_df = scan_licenses(
        create_corpus_df(
            spark,
            [*[(None, text) for text in EDGE_CASE_TEXTS], licensed_row, licensed_row],
        )
    )
    expected_row = (1, "CC-BY-NC-4.0", "restricted", ["CC-BY-NC-4.0"], ["cc_by_nc:4"])
    assert (
        values(licenses_df)
        == [(None, None, None, [], [])] * len(EDGE_CASE_TEXTS) + [expected_row] * 2
    )


def test_detects_all_sample_licenses_without_python_udfs_or_shuffle(spark, medium_dir):
    licenses_df = queries.document_licenses(spark, medium_dir)
    expected_df = queries.read_corpus(spark, medium_dir).filter(
        "text RLIKE '(?i)licen|reserved'"
    )
    assert values(licenses_df.dropna(), "doc_id") == values(expected_df, "doc_id") != []
    assert not any(
        operator in get_physical_plan(licenses_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
