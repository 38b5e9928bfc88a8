"""Tests for license detection, checked against a brute-force comparison with every template."""

import random
import re

import pytest

from rainfare.llm import queries
from rainfare.llm.license_templates import TEMPLATES, LicenseTemplate
from rainfare.llm.licenses import LicenseScanConfig, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    generate_text,
    read_documents,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_query_detects_notices_without_false_positives(spark, corpus_dir):
    rows = read_documents(corpus_dir)
    result = queries.license_matches(spark, corpus_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "RDD", "NestedLoop")
    )
    required_matches = {
        (n, NOTICES[line])
        for n, text in rows
        for line in NOTICES
        if line in (text or "")
    }
    license_shingles = [
        (template.license, shingles(template.text)) for template in TEMPLATES
    ]
    allowed_matches = {
        (doc_id, license_id)
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for license_id, template_shingles in license_shingles
        if len(template_shingles & doc_shingles) / len(template_shingles) >= 0.8
    }
    assert (
        required_matches
        <= {(row.doc_id, row.license) for row in result.collect()}
        <= allowed_matches
    )


def test_each_template_matches_its_license_at_every_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)}\n * {template.text.upper()}\n{generate_text(doc_id, 3 * offset)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    matches = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "license", "containment"
    )
    assert_same_rows(
        matches.collect(), [(n, t.license, 1.0) for n, (t, _) in enumerate(cases)]
    )


def test_edited_passages_match_iff_containment_meets_threshold(spark):
    templates = [
        LicenseTemplate(f"L{n}", f"F{n}", generate_text(n, n))
        for n in (3, 7, 12, 20, 45, 150)
    ]
    rng = random.Random(0)
    rows, expected = [], []
    for doc_id in range(300):
        template = rng.choice(templates)
        num_words = len(template.text.split())
        positions = rng.sample(range(num_words), rng.randint(0, 1 + num_words // 12))
        text = f"{generate_text(1000 + doc_id, doc_id % 9)} {replace_words(template.text, *positions)} {generate_text(0, 9)}"
        rows.append((doc_id, text))
        overlap = len(shingles(template.text) & shingles(text))
        if overlap / (num_words - 2) >= 0.8:
            expected.append(
                (
                    doc_id,
                    template.license,
                    overlap,
                    num_words - 2,
                    overlap / (num_words - 2),
                )
            )
    assert 100 < len(expected) < 280
    assert_same_rows(
        scan_licenses(create_documents_df(spark, rows), templates).collect(), expected
    )


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark):
    mit = "Released under the MIT License."
    dual_gpl = " or ".join(
        f"licensed under the GNU General Public License, version {n}" for n in "23"
    )
    rows = [
        (None, mit),
        (20, mit),
        (20, mit),
        (21, f"{generate_text(1, 50_000)} {dual_gpl}. {mit} {mit}"),
    ]
    matches = scan_licenses(create_documents_df(spark, EDGE_CASE_ROWS + rows)).select(
        "doc_id", "license"
    )
    expected = [
        (None, "MIT"),
        (20, "MIT"),
        (21, "MIT"),
        (21, "GPL-2.0"),
        (21, "GPL-3.0"),
    ]
    assert_same_rows(matches.collect(), expected)


def test_lsh_bands_meet_false_negative_bound_or_raise():
    config = LicenseScanConfig()
    for size in range(1, 500):
        band_rows = config.band_rows(size)
        assert (1 - config.least_similarity(size) ** band_rows) ** (
            config.hashes // band_rows
        ) <= 1e-4
    assert config.band_rows(1) < config.band_rows(400)
    with pytest.raises(ValueError, match="too few"):
        LicenseScanConfig(hashes=16).band_rows(1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("X", "X", "two words")]
        )
