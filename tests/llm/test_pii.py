"""Tests for keyed permutations and PII pseudonymization. All addresses, numbers, dates and keys are synthetic."""

import re
from collections import Counter
from datetime import datetime
from ipaddress import IPv4Address

import pytest

from kilnhouse.llm.feistel import FeistelPermutation
from kilnhouse.llm.pii import pseudonymize, rewrite_text, with_pseudonyms
from kilnhouse.llm.queries import (
    PSEUDONYM_KEY_SETTING,
    get_pseudonym_key,
    pseudonymized_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    corpus,
    read_sample_rows,
)
from tests.support import settings

PSEUDONYM_KEY = b"a key for the tests"
PII_SAMPLES = {
    "email": ["Jo.Doe_7+x@mail.example.org", "a@b.co", "zoë@example.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ipv4": ["192.0.2.17", "8.80.200.0"],
    "ssn": ["219-09-9999"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "29/02/1984",
        "February 29, 1984",
        "29 February 1984",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+44 20 7946 0958",
        "+442079460958",
    ],
}


def pseudonym(value, key=PSEUDONYM_KEY):
    return rewrite_text(value, key)[0]


def shape(value):
    return re.sub(
        "[A-Z]",
        "A",
        re.sub("[a-z]", "a", re.sub("[à-öø-ÿ]", "à", re.sub("[0-9]", "9", value))),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 1024])
def test_feistel_network_permutes_any_range(size):
    permutation = FeistelPermutation(PSEUDONYM_KEY, "tweak", size)
    values = list(range(size))
    assert sorted(map(permutation.encrypt, values)) == values
    assert [
        permutation.decrypt(permutation.encrypt(value)) for value in values
    ] == values
    assert size == 1 or all(permutation.advance(value, 1) != value for value in values)


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    for key in (PSEUDONYM_KEY + bytes([suffix]) for suffix in range(30)):
        text, [(detected_kind, start, end)] = rewrite_text(
            f"🙂 see {value}, then.", key
        )
        assert (detected_kind, text[:start], text[end:]) == (kind, "🙂 see ", ", then.")
        assert text[start:end] != value
        assert "February" in value or shape(text[start:end]) == shape(value)
        assert rewrite_text(text, key, undo=True)[0] == f"🙂 see {value}, then."


@pytest.mark.parametrize(
    "name", ["Юлия@почта", "Οδυσσέας@ταχυδρομείο", "山田太郎@会社", "İpek.Weiß@örnek"]
)
def test_pseudonymizes_non_ascii_email_addresses(name):
    for key in (PSEUDONYM_KEY + bytes([suffix]) for suffix in range(30)):
        pseudonymized_email = pseudonym(f"{name}.example", key)
        assert len(pseudonymized_email) == len(f"{name}.example")
        assert not any(part in pseudonymized_email for part in name.split("@"))
        assert rewrite_text(pseudonymized_email, key, undo=True)[0] == f"{name}.example"
    assert pseudonym("ЮЛИЯ@почта.example").lower() == pseudonym("юлия@почта.example")


def test_pseudonyms_pass_independent_validation():
    digits = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (
        sum(digits[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[::2])
    ) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    assert IPv4Address(pseudonym("192.0.2.17"))


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys():
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "February 29, 1984": "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym(value), date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )
    assert pseudonym("4111 1111 1111 1111").replace(" ", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+1 202-555-0143") == "+1 " + pseudonym("202-555-0143")
    assert pseudonym("JO@EXAMPLE.ORG").lower() == pseudonym("jo@example.org")
    assert pseudonym("jo@example.org") != pseudonym("jo@example.org", b"another key")


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "999.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "2023-02-29",
        "DE00370400440532013000",
        "v2.0 @ 5",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, PSEUDONYM_KEY) == (text, [])


def test_adjacent_values_are_all_replaced():
    values = [value for values in PII_SAMPLES.values() for value in values]
    for first in values:
        for second in values:
            assert (
                pseudonym(f"{first} {second}")
                == f"{pseudonym(first)} {pseudonym(second)}"
            )


def passes_luhn_check(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def test_corpus_round_trips_and_texts_without_pii_are_unchanged(spark, small_dir):
    with settings(spark, {PSEUDONYM_KEY_SETTING: PSEUDONYM_KEY.decode()}):
        pseudonymized_df = pseudonymized_documents(spark, small_dir)
    original_texts = dict(read_sample_rows(small_dir))
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for row in pseudonymized_df.collect():
        candidates = pii_pattern.findall(original_texts[row.doc_id])
        false_positives = [
            value
            for value in candidates
            if value.isdigit() and not passes_luhn_check(value)
        ]
        pii_values = [value for value in candidates if value not in false_positives]
        assert all(value in row.text for value in false_positives)
        assert row.n_pseudonyms == len(pii_values)
        assert (
            not any(value in row.text for value in pii_values)
            if pii_values
            else row.text == original_texts[row.doc_id]
        )
    assert (
        dict(
            pseudonymize(pseudonymized_df, PSEUDONYM_KEY, undo=True)
            .select("doc_id", "text")
            .collect()
        )
        == original_texts
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [*EDGE_CASE_ROWS, (60, "x" * 200_000 + " on 1 May 1990 jo@example.org")]
    documents_df = corpus(spark, rows)
    pseudonymized_df = with_pseudonyms(
        documents_df, PSEUDONYM_KEY, length_column="n_chars"
    )
    expected = [(doc_id, text and pseudonym(text)) for doc_id, text in rows]
    assert pseudonymized_df.columns == documents_df.columns
    assert collect_row_counts(
        pseudonymized_df.filter("n_chars <=> length(text)"), "doc_id", "text"
    ) == Counter(expected)


def test_warns_when_using_default_key(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_pseudonym_key(spark)
