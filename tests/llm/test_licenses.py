import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeseal.llm.license_templates import standard_templates
from lakeseal.llm.licenses import (
    WINNOWING_WINDOW,
    TemplateIndex,
    license_findings,
    scan_licenses,
    winnow,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.rows import tuples

NOTICES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "the MIT License",
}


def collect_matches(spark, texts, **options):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    rows = sorted(tuples(scan_licenses(documents(spark, enumerate(texts)), **options)))
    return [
        [
            (m["license"], m["coverage"], texts[id][m["start"] : m["end"]])
            for m in matches
        ]
        for id, _, matches in rows
    ]


def count_aligned_words(template, words):
    """Count matching words in the best local alignment, using full Smith-Waterman."""
    best, prev_row = (0, 0), [(0, 0)] * (len(words) + 1)
    for template_word in template:
        row = [(0, 0)]
        for i, word in enumerate(words):
            score, count = prev_row[i]
            diag = (
                (score + 2, count + 1) if word == template_word else (score - 1, count)
            )
            cell = max(
                diag,
                *((score - 1, count) for score, count in (prev_row[i + 1], row[i])),
            )
            row.append(cell if cell[0] > 0 else (0, 0))
        best, prev_row = max(best, *row), row
    return best[1]


def test_corpus_licenses_match_regex_search(spark, corpus):
    patterns = {
        name: r"\W+".join(re.findall(r"\w+", notice))
        for name, notice in NOTICES.items()
    }
    docs = tuples(
        pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = {
        id: [n for n, p in patterns.items() if re.search(p, text)] for id, text in docs
    }
    assert any(expected.values())
    assert dict(tuples(license_findings(spark, corpus).drop("matches"))) == expected


def test_distinguishes_similar_templates_regardless_of_formatting(spark):
    names, templates = zip(*standard_templates(), strict=True)
    reformatted = [
        text.upper().replace("\n", "\n * ").rstrip("./:") for text in templates
    ]
    texts = [
        f"\U0001f600 {' '.join(generate_words(0, 50))} “{text}” and so on"
        for text in reformatted
    ]
    expected = [
        [(name, 1.0, text)] for name, text in zip(names, reformatted, strict=True)
    ]
    assert collect_matches(spark, texts) == expected


def test_edited_text_coverage_matches_full_alignment(spark):
    rng = random.Random(0)
    template = generate_words("template", 90)
    edited = []
    for case in range(60):
        words = list(template)
        for _ in range(case // 4):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = generate_words(
                rng.random(), rng.randrange(4)
            )
        edited.append(generate_words(case, case) + words + generate_words(-case, 9))
    results = collect_matches(
        spark, list(map(" ".join, edited)), templates=[("Own", " ".join(template))]
    )
    coverages = [
        count_aligned_words(template, words) / len(template) for words in edited
    ]
    assert min(coverages) < 0.8
    actual = [[coverage for _, coverage, _ in matches] for matches in results]
    assert actual == [[coverage] if coverage >= 0.7 else [] for coverage in coverages]


def test_edge_cases_fragments_and_near_misses_do_not_match(spark):
    fragment = standard_templates()[0][1][:300]
    near_misses = ["under the BSD License", "all rights", "reserved", "CC BY-NC 5.0"]
    texts = [*EDGE_CASE_TEXTS, fragment, *near_misses]
    assert collect_matches(spark, texts) == [[]] * len(texts)


def test_finds_all_repeated_notices_at_end_of_long_text(spark):
    text = f"{' '.join(generate_words(0, 200_000))} {'All rights reserved. ' * 50}"
    result_df = scan_licenses(documents(spark, [(None, text), (1, text), (1, text)]))
    assert [len(matches) for *_, matches in tuples(result_df)] == [50] * 3


def test_winnowing_selects_fingerprint_in_every_window():
    positions, _ = winnow(np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64))
    assert np.diff(positions).max() <= WINNOWING_WINDOW and len(positions) < 1100


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs"):
        TemplateIndex.of([("Own", "two words")])
