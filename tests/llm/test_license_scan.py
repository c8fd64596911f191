"""Tests for license detection, including wordings unseen in training. Notices and copyright holders are fictional."""

from collections import Counter

import pytest

from kopeck.llm.corpus import read_documents
from kopeck.llm.license_model import train_license_model
from kopeck.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import get_executed_plan, collect_row_counts

HELD_OUT = {
    "This package is made available under the MIT license.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "# Permission is hereby granted, free of charge, to any person\n"
    "# obtaining a copy of this software and associated\n"
    '# documentation files (the "Software"), to deal in the Software without restriction': "MIT",
    "You may share it under the GNU General Public License v2 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License.": "LGPL",
    "Our server code is AGPLv3.": "AGPL",
    "Covered by a BSD-style license that can be found in the root folder.": "BSD",
    "Files are subject to the Mozilla Public License 1.1.": "MPL",
    "Photo by A. Sample, CC BY 2.0": "CC-BY",
    "Content may be reused under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "Figure 2: CC BY-ND.": "CC-BY-ND",
    "The data are offered under CC0.": "public-domain",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "An MIT professor renewed her fishing license.": "unknown",
    "The Apache people have rights to this land.": "unknown",
    "Er kam mit dem Zug.": "unknown",
    "This work is licensed under the Example Community Terms.": "unknown",
    "Tables are reserved for all guests.": "unknown",
    "The general was a public figure.": "unknown",
}
SAMPLE_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "MIT License": "MIT",
    "CC BY-NC": "CC-BY-NC",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_license_model(
        read_documents(spark, tiny_dir).unionByName(
            make_edge_case_corpus(spark), allowMissingColumns=True
        )
    )


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    rows = [
        doc(n, f"{generate_text(n, 24)}\n{notice}\n\n{generate_text(n, 5)}")
        for n, notice in enumerate(HELD_OUT)
    ]
    result = sorted(scan_licenses(corpus(spark, rows), model).collect())
    assert dict(zip(HELD_OUT, [row.license for row in result])) == HELD_OUT
    assert {notice.paragraph for row in result for notice in row.notices} == {2}


def test_drops_predictions_below_min_template_coverage(spark, model):
    docs = corpus(
        spark,
        [
            doc(
                1,
                "Redistribution and use in source and binary forms, with or without modification",
            )
        ],
    )
    assert collect_row_counts(
        scan_licenses(docs, model, min_coverage=0), "license"
    ) == Counter([("BSD",)])
    assert collect_row_counts(scan_licenses(docs, model), "license") == Counter(
        [("unknown",)]
    )


def test_detects_all_sample_notices_without_shuffle_or_python_udfs(
    spark, small_dir, model
):
    docs = read_documents(spark, small_dir)
    expected = {
        row.doc_id: sorted(
            family for text, family in SAMPLE_NOTICES.items() if text in row.text
        )
        for row in docs.collect()
    }
    result = scan_licenses(docs, model).select("doc_id", "families")
    assert dict(result.collect()) == expected
    assert not any(
        node in get_executed_plan(result) for node in ("Exchange", "Python", "Arrow")
    )


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark, model):
    text = (
        generate_text(1, 100_000).replace("\n", " ")
        + " Released under the MIT License.\nAll rights reserved.\n" * 2
    )
    docs = make_edge_case_corpus(spark).unionByName(
        corpus(spark, [doc(None, text)] * 2), allowMissingColumns=True
    )
    result = scan_licenses(docs, model).collect()
    assert Counter(
        (row.doc_id, *row.families, len(row.notices)) for row in result
    ) == Counter(
        [
            *[(row[0], 0) for row in EDGE_CASE_DOCS],
            *[(None, "MIT", "proprietary", 4)] * 2,
        ]
    )
    for row in result:
        top_notice = max(
            row.notices, key=lambda notice: notice.probability, default=None
        )
        assert (row.license, row.probability) == (
            (top_notice.family, top_notice.probability)
            if top_notice
            else ("unknown", None)
        )


def test_detects_notice_present_in_every_training_document(spark):
    docs = corpus(
        spark,
        [
            doc(n, f"{generate_text(n, 12)} Released under the MIT License.")
            for n in range(300)
        ],
    )
    assert collect_row_counts(
        scan_licenses(docs, train_license_model(docs)), "license"
    ) == {("MIT",): 300}
