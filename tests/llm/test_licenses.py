"""Tests for licence detection by ordered clause matching. Copyright holders are fictional."""

import re

from orderhouse.llm import licenses
from tests.llm.corpus import create_documents_df, generate_prose

BSD_HEADER = """/* Copyright (c) 2020 Example Co. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NO_ENDORSEMENT_CLAUSE = """ * 3. The name of Example Co. may not be used to endorse or promote
 *    products derived from this software.
"""
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND WITHOUT WARRANTY. */'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE_CLAUSE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
GPL_NOTICE = """# You can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the License."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no stop here\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (GPL_NOTICE, ["GPL-2.0"], "copyleft"),
    (
        "Released under MIT. Released under GPLv3. Released under MIT.",
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    (BSD_HEADER + WARRANTY_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + NO_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (f"{MIT_GRANT} {MIT_NOTICE_CLAUSE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE_CLAUSE} {MIT_GRANT}", [], "none"),
    (f"{MIT_GRANT} {generate_prose(100, 1)} {MIT_NOTICE_CLAUSE}", [], "none"),
    (
        f"{generate_prose(50_000, 1)} ALL RIGHTS RESERVED",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "This is not licensed under the MIT License. I lost my licence at MIT.",
        [],
        "none",
    ),
    ("Released under mitigating circumstances.", [], "none"),
    (None, [], "none"),
    ("", [], "none"),
]


def test_scans_notices_full_texts_and_edge_case_rows(spark):
    rows = [(None, text) for text, _, _ in CASES] * 2
    scanned_df = licenses.scan_licenses(create_documents_df(spark, rows))
    actual = scanned_df.collect()
    assert [
        (row.text, row.licenses, row.license_category) for row in actual
    ] == CASES * 2
    sentences = " ".join(actual[8].license_sentences)
    assert sentences == "RIGHTS_RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS"
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_keyword_filter_matches_every_known_clause():
    assert all(
        re.search(licenses._LICENSE_KEYWORDS, clause)
        for clause in licenses._CLAUSES.values()
    )
