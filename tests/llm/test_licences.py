import random
import textwrap

import pytest

from tests.llm import corpus
from triplake.llm.licence_notices import templates
from triplake.llm.licences import fit_licence_model, scan_licences

# Synthetic notices with wording that the model was not trained on.
NOTICES = {
    "Our project is offered under the MIT License, see the file for details": "mit",
    "(c) 2019 Example Ltd. All rights reserved. Use is governed by a BSD-style license.": "bsd",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "You get this code under the GNU General Public License (any version)": "gpl",
    "The library falls under the GNU LESSER GENERAL PUBLIC LICENSE": "lgpl",
    "Server code: GNU Affero General Public License or a commercial one": "agpl",
    "Photo by a reader, licensed under CC BY 4.0": "cc-by",
    "Photo by a reader, licensed under CC BY-NC 4.0": "cc-by-nc",
    "Photo by a reader, licensed under CC BY-NC-SA 4.0": "cc-by-nc",
    "Our wiki uses the Creative Commons Attribution-ShareAlike License throughout": "cc-by-sa",
    "Covered by the Mozilla Public License since last year": "mpl",
    "© 2021 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Copyright 1999 Example Press. ALL RIGHTS RESERVED": "proprietary",
}
HEADERS = {
    "Anyone may pass on this library, changed or not, under the terms of the GNU Lesser General"
    " Public License as published by the Free Software Foundation.": "lgpl",
    "The photos and drawings shown here are licensed under the Creative Commons Attribution"
    " NonCommercial 4.0 International License.": "cc-by-nc",
}
MULTI_LICENCE_NOTICES = {
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
    "Use it under the MIT License or the GNU General Public License.": ["gpl", "mit"],
    "All rights reserved. Pick the BSD License, the MIT License or the Apache License.": [
        "apache",
        "bsd",
        "mit",
    ],
    "Code is released under the MIT License, and the manual under the Creative Commons"
    " Attribution-ShareAlike License.": ["cc-by-sa", "mit"],
}
UNKNOWN = [
    "Licensed under the Frobnicator Community License, Version 2.0.",
    "This work is licensed under the Velmora Public License.",
    "SPDX-License-Identifier: Sleepycat",
]
NON_LICENCE_TEXTS = [
    "He showed his license to the officer.",
    "The Apache crossed the river.",
    "MIT released a study of the general public.",
    "Human rights are for all.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        corpus.prose(rng, 200) + "\nReleased under the MIT License." for _ in range(100)
    ]
    return fit_licence_model(corpus.documents(spark, list(enumerate(texts))))


def scan(spark, model, texts):
    docs = corpus.documents(spark, list(enumerate(texts)))
    return scan_licences(docs, model).orderBy("doc_id").collect()


@pytest.mark.parametrize("separator", ["\n", " "])
def test_detects_unseen_notices_at_end_of_long_text(spark, model, separator):
    prefix = corpus.prose(random.Random(2), 5000) + separator
    results = scan(spark, model, [prefix + notice for notice in NOTICES])
    assert [row.licences for row in results] == [
        [family] for family in NOTICES.values()
    ]
    assert {row.findings[0].paragraph for row in results} == {prefix.count("\n")}


@pytest.mark.parametrize(("margin", "line_end"), [("", "\n"), (" * ", "\r\n")])
def test_notice_is_one_paragraph_regardless_of_line_wrapping(
    spark, model, margin, line_end
):
    texts = [
        line_end.join(
            ["A title", "", *(margin + line for line in textwrap.wrap(header, width))]
        )
        for header in HEADERS
        for width in range(60, 98)
    ]
    actual = [
        [
            (finding.paragraph, finding.family, finding.confirmed)
            for finding in row.findings
        ]
        for row in scan(spark, model, texts)
    ]
    assert actual == [
        [(2, family, True)] for family in HEADERS.values() for _ in range(60, 98)
    ]


def test_paragraphs_do_not_span_documents(spark, model):
    truncated_notice = (
        "The library that is described on this page falls under the GNU Lesser"
    )
    assert scan(spark, model, [truncated_notice, "GNU General Public License"])[
        1
    ].licences == ["gpl"]


def test_flags_unknown_licences_for_review(spark, model):
    for row in scan(spark, model, UNKNOWN):
        assert (row.licences, row.needs_review) == ([], True)
        assert [finding.family for finding in row.findings] == ["unknown"]


def test_detects_multiple_licences_in_one_document(spark, model):
    (row,) = scan(
        spark, model, ["License: MIT\n\nText\r\nLicensed under GPL-3.0\nLicense: MIT"]
    )
    assert row.licences == ["gpl", "mit"]
    assert [finding.paragraph for finding in row.findings] == [0, 3, 4]


def test_detects_multiple_licences_in_one_paragraph(spark, model):
    assert [row.licences for row in scan(spark, model, MULTI_LICENCE_NOTICES)] == list(
        MULTI_LICENCE_NOTICES.values()
    )


def test_each_template_matches_only_its_own_licence_family(spark, model):
    family_by_template = {
        text: family for family, texts in templates().items() for text in texts
    }
    results = scan(spark, model, family_by_template)
    assert [row.licences for row in results] == [
        [family] for family in family_by_template.values()
    ]


def test_non_licence_and_edge_case_texts_have_no_findings(spark, model):
    rows = [*enumerate(NON_LICENCE_TEXTS), *corpus.edge_case_rows()]
    results = scan_licences(corpus.documents(spark, rows), model).collect()
    assert [row.findings for row in results] == [[]] * len(rows)
    assert [row.findings for row in scan(spark, model, [None, ""])] == [[], []]


def test_handles_empty_input(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_licence_model(empty_df)
    assert scan_licences(empty_df, model).isEmpty()
    assert scan(spark, model, ["Released under the MIT License."])[0].licences == [
        "mit"
    ]
