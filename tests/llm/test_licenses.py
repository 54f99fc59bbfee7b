"""Tests for the license scan, validated against a brute-force search of every passage for every template."""

import random
import re

import pytest

from blocktime.errors import JobSetupError
from blocktime.llm import queries
from blocktime.llm.license_templates import TEMPLATES, Template
from blocktime.llm.licenses import scan_licenses
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

FINDING_COLUMNS = ("doc_id", "license", "containment", "start_word", "end_word")


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_findings(doc_id: int, text: str) -> list[tuple]:
    doc_shingles, best_matches = shingles(text), {}
    for template in TEMPLATES:
        template_shingles, window_size = set(shingles(template.text)), int(
            1.25 * len(shingles(template.text)) + 3
        )
        match_positions = [
            pos
            for pos, shingle in enumerate(doc_shingles)
            if shingle in template_shingles
        ]
        for start in match_positions:
            window_positions = [
                pos for pos in match_positions if 0 <= pos - start < window_size
            ]
            containment = len({doc_shingles[pos] for pos in window_positions}) / len(
                template_shingles
            )
            if containment >= 0.8:
                best_matches[template.license] = max(
                    best_matches.get(template.license, ()),
                    (containment, -start, window_positions[-1] + 3),
                )
    findings = [
        (doc_id, name, containment, -neg_start, end)
        for name, (containment, neg_start, end) in best_matches.items()
    ]
    return [
        f
        for f in findings
        if not any(
            other[2] > f[2] and other[3] < f[4] and f[3] < other[4]
            for other in findings
        )
    ]


def assert_matches_brute_force(findings_df, rows) -> list[tuple]:
    expected = [
        finding
        for doc_id, text in rows
        for finding in brute_force_findings(doc_id, text)
    ]
    assert sorted(values(findings_df, *FINDING_COLUMNS)) == sorted(expected)
    return expected


def test_corpus_scan_uses_only_built_in_functions(spark, corpus_dir, capsys):
    findings_df = queries.document_licenses(spark, corpus_dir)
    expected = assert_matches_brute_force(
        findings_df, values(queries.read_documents(spark, corpus_dir), "doc_id", "text")
    )
    assert {finding[1] for finding in expected} == {
        "MIT",
        "Apache-2.0",
        "GPL-3.0",
        "CC-BY-NC-4.0",
        "Reserved",
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD",
        get_query_plan(findings_df, capsys),
    )


def test_detects_exact_and_edited_templates_at_any_offset(spark):
    rng, rows = random.Random(0), []
    for template in TEMPLATES:
        edited_words = template.text.upper().split()
        edited_words.insert(rng.randrange(len(edited_words)), "inserted")
        for notice in [template.text] * 5 + [
            "*** ".join(edited_words),
            " ".join(edited_words[: len(edited_words) // 2]),
        ]:
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng.randrange(90), len(rows))} {notice} {generate_text(rng.randrange(9), 0)}",
                )
            )
    expected = assert_matches_brute_force(scan_licenses(documents(spark, rows)), rows)
    assert len(expected) > 5 * len(TEMPLATES) and any(
        finding[2] < 1 for finding in expected
    )


def test_handles_edge_cases_similar_licenses_and_repeated_notices(spark):
    gpl_prefix = "under the GNU General Public License, version"
    rows = [
        (20, f"{LONG_TEXT} All rights reserved"),
        (21, f"{gpl_prefix} 3"),
        (22, f"{gpl_prefix} 2 {generate_text(30, 0)} {gpl_prefix} 3"),
        *[(None, "under the MIT License. " * 3000)] * 2,
    ]
    findings_df = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + rows))
    )
    assert sorted(values(findings_df, "doc_id", "license", "start_word"), key=str) == [
        (20, "Reserved", 60_000),
        (21, "GPL-3.0", 0),
        (22, "GPL-2.0", 0),
        (22, "GPL-3.0", 38),
        (None, "MIT", 0),
    ]


def test_detects_template_with_multiple_rows_per_band(spark):
    custom_templates = [
        Template(
            "House",
            "restricted",
            "for use inside this house and nowhere else at any time",
        )
    ]
    docs = documents(
        spark,
        [
            (offset, f"{generate_text(offset, 0)} {custom_templates[0].text}")
            for offset in range(12)
        ],
    )
    assert sorted(
        values(scan_licenses(docs, custom_templates, rows_per_band=2), "start_word")
    ) == list(range(12))


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [Template("Short", "permissive", "two words")]]
)
def test_rejects_missing_or_too_short_templates(no_docs, templates):
    with pytest.raises(JobSetupError):
        scan_licenses(no_docs, templates)
