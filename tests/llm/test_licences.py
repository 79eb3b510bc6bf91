"""Tests for licence matching against a brute-force comparison of passages and templates."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from kilnhouse.llm.licence_templates import TEMPLATES
from kilnhouse.llm.licences import MIN_DICE, LicenceMatcher, normalised_words
from kilnhouse.llm.queries import document_licences
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
    write_corpus,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
MATCHER = LicenceMatcher(TEMPLATES, MIN_DICE)


def test_detects_every_template_embedded_in_text():
    for template in TEMPLATES:
        template_text = template.text.strip()
        [(licence, category, dice, start, end)] = MATCHER.matches(
            f"🙂 kalo {template_text} miren"
        )
        assert (licence, category, dice, start) == (
            template.licence,
            template.category,
            1,
            7,
        )
        assert end - start >= len(template_text) - 2


def test_matching_tolerates_case_wrapping_spelling_and_small_edits():
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    edited_text = (
        mit_text.replace("AUTHORS OR", "MADE-UP COMPANY OR")
        .replace(" ", "\n * ")
        .upper()
    )
    matches = MATCHER.matches(
        f"{generate_text(1, 20_000)}\nALL  RIGHTS\nRESERVED. {edited_text} released under the ISC licence"
    )
    assert [match[0] for match in matches] == [
        "MIT",
        "ISC",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert MIN_DICE < matches[0][2] < 1


@pytest.mark.parametrize(
    "text",
    ["Licensed under the Made-Up License", "the MIT campus", "all rights are reserved"],
)
def test_similar_phrases_do_not_cause_false_positives(text):
    assert MATCHER.matches(text) == []


def test_size_bound_pruning_matches_brute_force():
    rng = random.Random(0)
    short_templates = [template for template in TEMPLATES if len(template.text) < 90]
    confusion_matrix = Counter()
    for template in short_templates * 3:
        words = normalised_words(
            f"{rng.choice(short_templates).text} {template.text} {rng.choice(short_templates).text}"
        )
        words = [
            word for word in words for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0])
        ]
        template_bigrams = set(pairwise(normalised_words(template.text)))
        passage_bigrams = (
            set(pairwise(words[start:end]))
            for start, end in combinations(range(len(words) + 1), 2)
        )
        should_match = any(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            >= 0.8
            for bigrams in passage_bigrams
        )
        confusion_matrix[
            should_match, bool(LicenceMatcher([template], 0.8).matches(" ".join(words)))
        ] += 1
    assert set(confusion_matrix) == {(True, True), (False, False)}


def test_query_detects_exactly_the_expected_notices(spark, medium_dir, tmp_path):
    rows = (
        EDGE_CASE_ROWS + read_sample_rows(medium_dir) + [(None, " ".join(NOTICES))] * 2
    )
    result_rows = document_licences(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(
        (row.doc_id, frozenset(match.licence for match in row.matches))
        for row in result_rows
    ) == Counter(
        (
            doc_id,
            frozenset(
                name for notice, name in NOTICES.items() if notice in (text or "")
            ),
        )
        for doc_id, text in rows
    )
    assert all(
        row.licence == (row.matches[0].licence if row.matches else None)
        for row in result_rows
    )
