"""Tests for quality rules against reference metrics and labelled data."""

from collections import Counter

import pytest

from kilnhouse.llm.corpus import read_corpus_table
from kilnhouse.llm.quality import Rule, filter_by_quality, evaluate_quality
from kilnhouse.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    corpus,
    generate_text,
    read_sample_rows,
    split_words,
    write_corpus,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, small_dir, tmp_path):
    rows = EDGE_CASE_ROWS + read_sample_rows(small_dir)
    quality_df = quality_verdicts(spark, write_corpus(tmp_path, rows))
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_low_quality_texts_fail_corresponding_rules(spark):
    # Synthetic texts, each built to violate a specific rule.
    words = generate_text(1).split()
    five_word_lines = [
        " ".join(words[start : start + 5]) for start in range(0, len(words), 5)
    ]
    texts_by_rule = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:30] * 3),
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": " | ".join(words),
        "capitals": generate_text(1).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "short_lines": "\n".join(words),
        "duplicate_lines": generate_text(1) + "\nhome" * 20,
        "bullet_lines": "\n".join(f"- {line}" for line in five_word_lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in five_word_lines),
    }
    quality_df = evaluate_quality(
        corpus(
            spark,
            enumerate(
                [*texts_by_rule.values(), generate_text(1), " ".join(words[:50])]
            ),
        )
    )
    *low_quality_rows, clean_row, boundary_row = quality_df.orderBy("doc_id").collect()
    assert [
        name
        for name, row in zip(texts_by_rule, low_quality_rows, strict=True)
        if row.kept or name not in row.broken_rules
    ] == []
    assert clean_row.kept and boundary_row.kept


@pytest.mark.parametrize(
    ("rules", "kept"), [((), 3), ((Rule("long", "n_words", at_most=1),), 2)]
)
def test_filter_applies_custom_rules(spark, rules, kept):
    assert (
        filter_by_quality(
            corpus(spark, enumerate([None, "one", "two words"])), rules
        ).count()
        == kept
    )


def test_verdicts_agree_with_labels(spark, medium_dir):
    labelled_df = quality_verdicts(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        labelled_df.filter("n_words >= 50"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_filter_preserves_columns_without_shuffle_or_python_udf(spark, tmp_path):
    documents_df = read_corpus_table(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    filtered_df = filter_by_quality(documents_df)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
    assert filtered_df.columns == documents_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == collect_row_counts(
        evaluate_quality(documents_df).filter("kept"), "doc_id"
    )


def test_counts_ellipses_only_at_end_of_line(spark):
    text = "one...\ntwo… \t\r\nthree... and more\nfour..\n...\n"
    assert evaluate_quality(corpus(spark, [(1, text)])).first().n_ellipsis_lines == 3
