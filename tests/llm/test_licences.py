"""The test notices quote standard licence wording; copyright holders and surrounding text are synthetic."""

import pytest

from tabwright.llm.licences import scan_licences
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n"
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright\n   notice in the documentation.\n"
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.\n"""
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
LGPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no full stop before\nLICENCED  UNDER THE\nApache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under GPLv2. Parts are available under the GNU GPL.",
        ["GPL-2.0", "GPL"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (LGPL_NOTICE, ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "All rights reserved.\nReleased under the MIT License.\n" * 2,
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (
        "Copyright (c) 2001 Example. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Copyright 2001 Example.\nAll rights reserved.\n\n"
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER, [], None),
    (MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT + "This license ends if you sell it.\n" + MIT_CONDITION, [], None),
    (
        "This is not licensed under the MIT License. She studied at MIT and lost her driving licence.",
        [],
        None,
    ),
    (
        generate_text(0, 100_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(table):
    return sorted(
        scan_licences(
            table(DOCS_SCHEMA, enumerate(text for text, _, _ in CASES))
        ).collect()
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licences_by_sentence_sequence(scanned, case):
    assert (scanned[case].licences, scanned[case].category) == CASES[case][1:]


def test_modified_notice_reports_matched_and_unmatched_sentences(scanned):
    assert scanned[17][3:] == (["mit_grant", "mit_condition"], 1)


def test_edge_case_rows_have_no_licence(table):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "x")]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    result = scan_licences(docs)
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, [(doc_id, [], None, [], 0) for doc_id, _ in rows])
    assert scan_licences(docs.limit(0)).count() == 0
