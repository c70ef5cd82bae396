from __future__ import annotations

import numpy as np
import pytest

from starkpi.llm import jobs
from starkpi.llm.license_model import calibrate, train_license_model
from starkpi.llm.license_notices import build_training_notices
from starkpi.llm.license_scan import sample_background_paragraphs, scan_licenses
from starkpi.llm.tables import read
from tests.llm.corpora import BLANK_TEXTS, collect_by_id, documents, generate_text

pytestmark = [pytest.mark.side_by_side, pytest.mark.usefixtures("jvm_only")]

# Synthetic examples, none of which appear in the training notices.
HELD_OUT_EXAMPLES = {
    "The library is released under the MIT license, so do as you like.": "mit",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Copyright 2019 Acme, all rights reserved; licensed under the Apache\nLicense, Version 2.0.": "apache",
    "Our maps are available under the CC BY-SA 4.0 terms.": "cc-by-sa",
    "Photo by a reader, licensed under CC BY-NC-SA 4.0": "cc-by-nc",
    "Figures are licensed under CC BY 4.0 unless noted.": "cc-by",
    "The plugin is distributed under the terms of the GNU Lesser General Public License.": "lgpl",
    "THE SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "agpl",
    "Everything here is licensed under the GNU GPL, as usual.": "gpl",
    "The author has said that this work is in the public domain worldwide.": "public-domain",
    "© 2024 Acme Ltd, all rights reserved": "proprietary",
    "Licensed under the Frobnicate Community License.": "unknown",
    "An Apache helicopter landed near MIT.": "unknown",
    "Der Hund spielt mit dem Ball.": "unknown",
    "The general public may apply for a fishing license.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    background_df = documents(
        spark,
        [f"{generate_text(30, n)} mit {generate_text(5, -n)}." for n in range(50)],
    )
    return train_license_model(
        spark, build_training_notices(), sample_background_paragraphs(background_df)
    )


def test_classifies_held_out_examples(spark, model, either_join):
    assert not set(HELD_OUT_EXAMPLES) & {
        notice.text for notice in build_training_notices()
    }
    result = collect_by_id(scan_licenses(documents(spark, HELD_OUT_EXAMPLES), model))
    assert {
        text: result[doc_id].license for doc_id, text in enumerate(HELD_OUT_EXAMPLES)
    } == HELD_OUT_EXAMPLES


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    (row,) = scan_licenses(
        documents(spark, ["Affero, GNU, AGPL: jargon!"]), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ]
    assert (row.license, row.families) == ("unknown", [])


def test_handles_blank_long_and_duplicate_rows(spark, model):
    long_text = f"All rights reserved.\n{generate_text(100_000, 'long')}\n\nReleased under the MIT License."
    rows = sorted(
        scan_licenses(
            documents(spark, [*BLANK_TEXTS, long_text], repeated=[3]), model
        ).collect()
    )
    assert [tuple(row) for row in rows[:3]] == [
        (doc_id, "unknown", [], []) for doc_id in range(3)
    ]
    assert rows[3] == rows[4] and rows[3].families == ["mit", "proprietary"]
    assert [
        (finding.paragraph, finding.template, finding.similarity)
        for finding in rows[3].findings
    ] == [
        (0, "All rights reserved.", 1.0),
        (2, "Released under the MIT License.", 1.0),
    ]


def test_empty_table(spark, model):
    empty_df = documents(spark, [])
    assert (
        scan_licenses(empty_df, model).collect() == []
        and sample_background_paragraphs(empty_df).collect() == []
    )


def test_background_sample_is_bounded_and_excludes_legal_text(spark):
    corpus_df = documents(
        spark,
        [
            f"{generate_text(9, n)}.\nAll rights reserved.\n{generate_text(9, -n)}"
            for n in range(200)
        ],
    )
    sample = sample_background_paragraphs(corpus_df, max_paragraphs=20).collect()
    assert 0 < len(sample) <= 20 and not any("rights" in row.text for row in sample)


def test_calibration_corrects_overconfidence_and_unknown_class_bias():
    rng = np.random.default_rng(1)
    true_logits = rng.normal(0, 2, (5000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    assert calibrate(2 * (true_logits - [1, 0, 0]), labels) == pytest.approx((2, 1))


def test_sample_corpus(spark, sample_dir):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    result = collect_by_id(jobs.license_findings(spark, sample_dir))
    for doc in read(spark, sample_dir, "documents").collect():
        assert result[doc.doc_id].families == [
            family for phrase, family in family_by_phrase.items() if phrase in doc.text
        ]
