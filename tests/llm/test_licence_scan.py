"""Test the licence scan on held-out notices. All copyright holders are fictional."""

import random

import pytest

from spanline.llm.licence_scan import scan_licences, train_classifier
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text

HELD_OUT = [
    ("MIT", "Widgetlib is released under the MIT licence, see the file COPYING."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of "
        'this software and associated documentation\n * files (the "Software"), to deal in it.',
    ),
    (
        "Apache",
        '# Licensed under the Apache License, Version 2.0 (the "License");\n'
        "# you may not use this file except in compliance with the License.",
    ),
    ("BSD", "// SPDX-License-Identifier: BSD-3-Clause"),
    (
        "GPL",
        "This program is free software; you can redistribute it and/or\nmodify it under the "
        "terms of the GNU General Public License\nas published by the Free Software Foundation.",
    ),
    (
        "LGPL",
        "The library is available under the GNU Lesser General Public License or later.",
    ),
    ("AGPL", "OUR SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE."),
    ("MPL", "The parser is distributed under the terms of the Mozilla Public License."),
    ("CC-BY", "Photo by A. Nobody, licensed under CC BY 4.0."),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    (
        "CC-BY-NC",
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for the terms.",
    ),
    (
        "public-domain",
        "To help others, this work is dedicated to the public domain worldwide.",
    ),
    ("proprietary", "© 2031 Nonesuch Ltd. All Rights Reserved."),
]
NO_NOTICE = [
    "My fishing license expires in May.",
    "A team at MIT released the study under embargo.",
    "We compared the MIT License with others in class.",
    "The general public has rights, and all tables are reserved.",
    "Apache helicopters, version 2, were licensed for export.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    rows = [
        (k, random_text(rng, 30) if k % 4 else "All rights reserved.")
        for k in range(400)
    ]
    return train_classifier(documents(spark, rows + edge_case_rows(500, "text")))


def families(spark, model, rows):
    results = scan_licences(documents(spark, rows), model).collect()
    return row_multiset((row.doc_id, *row.families) for row in results)


def test_classifies_held_out_notices_and_ignores_mentions(spark, model):
    rng = random.Random(19)
    cases = [((family,), text) for family, text in HELD_OUT] + [
        ((), text) for text in NO_NOTICE
    ]
    rows = [
        (k, f"{random_text(rng, 40)}.\n{text}\n\n{random_text(rng, 40)}")
        for k, (_, text) in enumerate(cases)
    ]
    assert families(spark, model, rows) == row_multiset(
        (k, *case[0]) for k, case in enumerate(cases)
    )


def test_notice_offsets_are_in_code_points(spark, model):
    text = "Ünï 😀.\r\nReleased under the MIT License.\r\nMore.\n\nAll rights reserved."
    row = scan_licences(
        documents(spark, [(0, "é"), (1, text)]).coalesce(1), model
    ).collect()[1]
    assert [
        (n.family, text[n.start : n.end].strip(), n.similarity) for n in row.notices
    ] == [
        ("MIT", "Released under the MIT License.", 1),
        ("proprietary", "All rights reserved.", 1),
    ]
    assert all(
        notice.confirmed and 0.9 < notice.probability <= 1 for notice in row.notices
    )


def test_handles_edge_case_rows_and_long_documents(spark, model):
    long_line = (
        random_text(random.Random(20), 400_000) + " Licensed under CC BY-NC 4.0."
    )
    rows = [(1, long_line), (2, "\n\n\r\n"), *edge_case_rows(3, "License: MIT License")]
    expected = [
        (1, "CC-BY-NC"),
        (2,),
        (3,),
        (4,),
        (5,),
        (6, "MIT"),
        (6, "MIT"),
        (None, "MIT"),
    ]
    assert families(spark, model, rows) == row_multiset(expected)


def test_training_and_scanning_handle_empty_corpus(spark):
    model = train_classifier(documents(spark, []))
    assert families(spark, model, []) == row_multiset([])
    assert families(spark, model, [(1, None)]) == row_multiset([(1,)])
    assert families(spark, model, [(1, "All rights reserved.")]) == row_multiset(
        [(1, "proprietary")]
    )
