"""Licence scan tests. Notices are synthetic and worded differently from the training examples."""

import pyarrow as pa
import pytest

from spanloom.llm.corpus import read_corpus
from spanloom.llm.licence_model import MIN_TEMPLATE_SHARE
from spanloom.llm.licences import scan_licences, train_licence_model
from spanloom.llm.queries import licence_scan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

NOTICES = {
    "We publish this tool under the MIT licence.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    'software and associated\ndocumentation files (the "Software").': "mit",
    "// covered by the Apache License 2.0": "apache",
    "It comes under version 2 of the GNU General Public License.": "gpl",
    "See the GNU Lesser General Public License for details.": "lgpl",
    "Server code: GNU Affero General Public License v3.": "agpl",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our add-on uses the Mozilla Public License.": "mpl",
    "Photo by A. Person, CC BY 4.0": "cc-by",
    "Text: Creative Commons Attribution-ShareAlike License; other terms may apply.": "cc-by-sa",
    "Shared as CC BY-NC-ND 4.0.": "cc-by-nc-nd",
    "Licensed under CC BY-NC 2.5": "cc-by-nc",
    "CC BY-SA 2.0": "cc-by-sa",
    "It is no longer under the GNU GPL but under the MIT License.": "mit",
    "GNU GENERAL PUBLIC LICENSE\n\nThe GNU General Public License is a free license.\n"
    "Use with the GNU Affero General Public License.\nFor a library, use the GNU Lesser General "
    "Public License.\nSee the GNU General Public License for more details.": "gpl",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Data released as CC0 1.0.": "public-domain",
}
NOT_NOTICES = [
    "Licensed under the Example Community License, version 7.",
    "This is not licensed under the MIT License",
    "He lost his license after the crash.",
    "Sie kam mit dem Zug.",
    "An Apache helicopter flew by.",
    "These rights are reserved to all states.",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"It is one of the {generate_text(8, n)}, and all by this.")
        for n in range(200)
    ]
    return train_licence_model(
        documents(spark, [*rows, (0, "All rights reserved."), *EDGE_CASE_ROWS])
    )


def test_classifies_unseen_notices_by_family_and_other_text_as_unknown(spark, model):
    expected = NOTICES | dict.fromkeys(
        [*NOT_NOTICES, *(text for _, text in EDGE_CASE_ROWS)], "unknown"
    )
    rows = [*enumerate([*NOTICES, *NOT_NOTICES]), *EDGE_CASE_ROWS]
    scanned = scan_licences(documents(spark, rows), model).collect()
    assert {row.text: row.licence for row in scanned} == expected
    assert [row.key for row in scanned] == ["extra"] * len(rows)


def test_dual_licence_notice_returns_both_licences(spark, model):
    expected = {
        "MIT OR Apache-2.0": ["apache", "mit"],
        "SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": ["bsd", "gpl"],
        "Take it under the Mozilla Public License or the GNU LGPL.": ["lgpl", "mpl"],
        "She studied at MIT or nearby.": [],
    }
    scanned = scan_licences(documents(spark, enumerate(expected)), model).collect()
    assert {row.text: row.licences for row in scanned} == expected


def test_model_is_independent_of_partitioning(spark, tiny_dir):
    docs = read_corpus(spark, tiny_dir)
    notices = pa.array(list(NOTICES))
    base_model, repartitioned_model = (
        train_licence_model(df, max_examples=30) for df in (docs, docs.repartition(5))
    )
    assert (
        base_model.classify(notices)[1].tolist()
        == repartitioned_model.classify(notices)[1].tolist()
    )


def test_locates_notices_in_long_text(spark, model):
    lines = [
        "Ünï 😀.",
        "All rights reserved.",
        generate_text(50_000, 1) + ".",
        "Released under GPLv3.",
    ]
    (row,) = scan_licences(documents(spark, [(1, "\r\n".join(lines))]), model).collect()
    confirmed_notices = [
        row.text[n.start : n.end].strip() for n in row.notices if n.confirmed
    ]
    assert confirmed_notices == [lines[1], lines[3]]
    assert (row.licence, row.licences) == ("gpl", ["gpl", "proprietary"])


def test_confidence_matches_accuracy_on_unseen_paragraphs(model):
    paragraphs = [f"{generate_text(6, n)} {notice}" for n, notice in enumerate(NOTICES)]
    labels = list(NOTICES.values()) + ["unknown"] * 50
    paragraphs += [generate_text(20, n) for n in range(50)]
    predictions, probabilities, template_shares = model.classify(pa.array(paragraphs))
    correct = [
        model.classes[prediction] == label
        for prediction, label in zip(predictions, labels, strict=True)
    ]
    assert probabilities.mean() == pytest.approx(sum(correct) / len(correct), abs=0.1)
    assert template_shares[len(NOTICES) :].max() < MIN_TEMPLATE_SHARE


def test_training_and_scanning_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, train_licence_model(empty_df)).collect() == []


def test_report_detects_licence_notices_in_corpus(spark, small_dir):
    names = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC 4.0",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = (
        licence_scan(spark, small_dir)
        .join(read_corpus(spark, small_dir), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.licences == [
            family for family, name in names.items() if name in row.text
        ]
    assert any(row.licences for row in rows)
