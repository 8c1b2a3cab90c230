import pytest

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.licences import (
    fit_licence_model,
    find_paragraph_spans,
    scan_licences,
)

# Synthetic notices, none of which exactly matches a training example.
NOTICES = {
    "Our code is made available to everybody under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a\n"
    "# copy of this software and associated documentation files (the Software).": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License").': "Apache",
    "You may share it under the terms of the GNU General Public License, v2 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License.": "LGPL",
    "Provided under the GNU Affero General Public License, version 3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are shared under CC BY 4.0.": "CC-BY",
    "Photos are shared under CC BY-SA 3.0.": "CC-BY-SA",
    "Photos are shared under CC BY-NC 4.0.": "CC-BY-NC",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Frobnicator License, version 2.0.": "unknown",
    "My fishing license ran out while I was teaching at MIT.": "unknown",
    "The general public has rights, and all tables were reserved.": "unknown",
    generate_text(300, "plain"): "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(40, seed) for seed in range(200)] + [
        "Released under the MIT License."
    ] * 100
    return fit_licence_model(documents(spark, texts))


def test_wrapped_lines_form_one_paragraph():
    data = b"one\ntwo.\r\nthree\n \n\nfour!\n"
    paragraphs = [
        data[start:stop].strip() for start, stop in find_paragraph_spans(data)
    ]
    assert paragraphs == [b"one\ntwo.", b"three", b"four!"]


def test_classifies_unseen_notices_and_labels_other_text_unknown(spark, model):
    predictions = collect_by_doc_id(
        scan_licences(documents(spark, list(NOTICES)), model), "text", "licence"
    )
    assert dict(predictions) == NOTICES


def test_reports_notice_offsets_throughout_long_document(spark, model):
    first = "Released under the MIT License."
    last = "Licensed under the Mozilla Public License."
    text = "\n".join(
        [
            generate_text(9, 0, "de"),
            first,
            *(generate_text(50, seed) for seed in range(2000)),
            last,
        ]
    )
    row, null_row = scan_licences(documents(spark, [text, None]), model).collect()
    spans = [
        text.encode()[finding.start : finding.stop].decode() for finding in row.findings
    ]
    assert (spans, row.licences, row.n_paragraphs) == (
        [first, last],
        ["MIT", "MPL"],
        2003,
    )
    assert (
        null_row.n_paragraphs,
        null_row.findings,
        null_row.licences,
        null_row.licence,
    ) == (0, [], [], "unknown")


def test_unconfirmed_prediction_is_reported_but_does_not_set_licence(spark, model):
    docs = documents(
        spark, ["Redistribution and use in source and binary forms, with or without"]
    )
    (row,) = scan_licences(docs, model).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("BSD", False)
    ]
    assert row.licence == "unknown"


def test_query_finds_expected_licences_in_sample_corpus(spark, snapshots):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = collect_by_doc_id(
        queries.read_documents(spark, snapshots["medium"]), "text"
    )
    expected = [
        ",".join(family for family in phrases if phrases[family] in text)
        for text in texts
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(queries.licence_scan(spark, snapshots["medium"]), "licences")
        == expected
    )
