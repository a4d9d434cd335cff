"""Tests for license detection. All files and copyright holders are synthetic."""

import re
import textwrap

import pytest

from chartloom.llm import jobs
from chartloom.llm.license_templates import (
    LICENSE_HEADINGS,
    LICENSE_PARAGRAPHS,
    LICENSE_TEXTS,
    STANDARD_TEMPLATES,
)
from chartloom.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, executed_plan, make_df, random_text
from tests.support.compare import assert_same_rows

PARAGRAPHS = {name: " ".join(text.split()) for name, text in LICENSE_PARAGRAPHS}
TEMPLATE_BIGRAMS = [(name, plain.bigrams(text)) for name, text in STANDARD_TEMPLATES]


def as_comment(paragraph):
    wrapped = textwrap.fill(
        paragraph, 50, initial_indent=" * ", subsequent_indent=" * "
    )
    return f"/* Copyright 2020 Nobody\n *\n{wrapped}\n */\n{random_text(1, 500)}"


EXPECTED_LICENSES = {
    as_comment(PARAGRAPHS["MIT"].replace("any person", "anyone")): ["MIT"],
    as_comment(PARAGRAPHS["GPL-2.0"]).replace("\n", "\r\n"): ["GPL-2.0"],
    PARAGRAPHS["LGPL-3.0"].upper(): ["LGPL-3.0"],
    f"{random_text(2, 50)}. This work is LICENCED under CC BY-NC 4.0! {random_text(3, 50)}": [
        "CC-BY-NC-4.0"
    ],
    "(c) Nobody. All rights reserved.\n# SPDX-License-Identifier: ISC": [
        "ISC",
        "LicenseRef-All-Rights-Reserved",
    ],
    "Licensed under the Made-up License": [],
    "We reserved all seats, and all rights reserved for guests were explained under the MIT dome.": [],
}


def collect_matches(scanned_df):
    return [
        (row.doc_id, [tuple(match) for match in row.matches])
        for row in scanned_df.collect()
    ]


def test_detects_reworded_wrapped_and_commented_licenses_without_false_positives(spark):
    rows = (
        scan_licenses(make_df(spark, enumerate(EXPECTED_LICENSES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == list(EXPECTED_LICENSES.values())
    assert 0.8 < rows[0].dice < 1 and (rows[4].license, rows[4].dice) == ("ISC", 1.0)


def test_identifies_full_license_files_and_headers_without_blank_lines(spark):
    files = [
        (name, f"Copyright (c) 2020 Nobody\n\n{text}") for name, text in LICENSE_TEXTS
    ]
    files += [
        (name, as_comment(text.replace("the copyright holder", "Nobody Ltd")))
        for name, text in LICENSE_TEXTS
    ]
    files += [
        (name, f"\n{textwrap.indent(title, ' ' * 20)}\n\n{random_text(4, 900)}")
        for name, title in LICENSE_HEADINGS
    ]
    docs_df = make_df(spark, enumerate(text for _, text in files))
    assert [
        row.licenses for row in scan_licenses(docs_df).orderBy("doc_id").collect()
    ] == [[name] for name, _ in files]


@pytest.mark.parametrize("min_dice", [0.3, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    truncated = [
        " ".join(text.split()[:num_words])
        for text in PARAGRAPHS.values()
        for num_words in range(2, 60, 3)
    ]
    docs = list(
        enumerate(
            [
                *EXPECTED_LICENSES,
                *truncated,
                *(f"{text} {random_text(1, 9)}" for text in truncated),
            ]
        )
    )
    expected = [
        (doc_id, plain.license_matches(text, TEMPLATE_BIGRAMS, min_dice))
        for doc_id, text in docs
    ]
    assert_same_rows(
        collect_matches(scan_licenses(make_df(spark, docs), min_dice=min_dice)),
        expected,
    )


def test_custom_templates_break_ties_by_name_and_invalid_templates_never_match(spark):
    docs_df = make_df(spark, [(1, "Use it ${freely}"), (2, "use")])
    templates = [
        ("b", "use it freely"),
        ("a's", "Use it, freely."),
        ("short", "use"),
        ("none", None),
    ]
    assert_same_rows(
        scan_licenses(docs_df, templates).select("doc_id", "license"),
        [(1, "a's"), (2, None)],
    )
    assert_same_rows(scan_licenses(docs_df, []).select("licenses"), [([],), ([],)])


def test_scans_edge_case_and_empty_input_without_shuffle_or_python_udfs(
    odd_docs, no_docs
):
    assert_same_rows(
        scan_licenses(odd_docs),
        [(doc_id, None, None, [], []) for doc_id, _ in EDGE_CASE_DOCUMENTS],
    )
    assert not re.search(
        "Python|Arrow|Exchange|Join", executed_plan(scan_licenses(odd_docs))
    )
    assert scan_licenses(no_docs).collect() == []


def test_job_matches_unpruned_scan_on_sample_data(spark, sample, sample_texts):
    expected = [
        (doc_id, plain.license_matches(text, TEMPLATE_BIGRAMS, 0.8))
        for doc_id, text in sample_texts.items()
    ]
    assert len({matches[0][0] for _, matches in expected if matches}) >= 4
    assert_same_rows(collect_matches(jobs.document_licenses(spark, sample)), expected)
