"""Quality rules: a table of thresholds compiled into one column expression.

All rules use row-level built-in functions, so evaluating a corpus takes one scan, with no
shuffle or Python worker. The metrics follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.corpus import WORD, document_id, sanitize_text
from kilnhouse.operators.relations import alias_columns

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
WHITE_SPACE = " \t\n\v\f\r"

# The most frequent function words of each language that the default rules target.
FUNCTION_WORDS = {
    "en": "the of and to a in is that for it was on as with be by are this at from",
    "de": "der die und in den von das zu mit sich des auf für ist nicht im dem eine ein als",
    "es": "de la que el en y los del se las por un su con no una para es al lo",
    "fr": "de la le et les des en un du une que pour est par dans qui pas sur au avec",
}
STOP_WORDS = frozenset(" ".join(FUNCTION_WORDS.values()).split())

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_stop_words", "n_capitals", "n_lines", "n_bullet_lines", "n_ellipsis_lines"),
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the `COUNT_COLUMNS`, or on its ratio to the `per` column."""

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. A ratio with a zero denominator always passes."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(~value.between(self.at_least, self.at_most), F.lit(False))


# Language-independent rules.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Rule("short_lines", "n_words", "n_lines", at_least=3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, its `COUNT_COLUMNS`, the names of its `broken_rules` and a `kept` flag.

    Rows are evaluated independently, so duplicates and null ids need no special handling. All counts
    are zero for null or empty text, bounds are inclusive, and a long text costs one sort of its
    words. Other columns are ignored; empty input gives empty output.
    """
    evaluated_df = documents.select(
        document_id().alias("doc_id"),
        verdict(sanitize_text(), rules, stop_words).alias("verdict"),
    )
    return evaluated_df.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    return documents.filter(verdict(sanitize_text(), rules, stop_words)["kept"])


def verdict(text: Column, rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """Compile the rules into a struct of the `COUNT_COLUMNS`, `broken_rules` and `kept`."""

    def apply_rules(counts: Column) -> Column:
        rule_results = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        broken_rules = F.array_compact(rule_results)
        fields = {name: counts[name].cast("long") for name in COUNT_COLUMNS}
        return F.struct(
            *alias_columns(
                fields
                | {"broken_rules": broken_rules, "kept": F.size(broken_rules) == 0}
            )
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    parts = F.struct(
        *alias_columns({"text": text, "words": _split_words(text), "lines": lines})
    )
    return _evaluate_once(
        _evaluate_once(
            parts, lambda bound_parts: _build_counts_struct(bound_parts, stop_words)
        ),
        apply_rules,
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass the result to `func`.

    A named column is not enough: the optimizer inlines its expression into pushed-down filters and
    lambdas, where the text would be split again for every word.
    """
    return F.transform(F.array(expr), func)[0]


def _split_words(text: Column) -> Column:
    """Split text into the matches of `WORD`. Splitting on a literal is much cheaper than a regex match per word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _build_counts_struct(parts: Column, stop_words: Collection[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_trigram_words(words)
        ).otherwise(0),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*alias_columns(counts))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(WHITE_SPACE))
    return (line.contains("...") & trimmed.endswith("...")) | (
        line.contains("…") & trimmed.endswith("…")
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. Integers sort much faster than strings, so each trigram is first packed into a
    long (hash in the high 32 bits, position in the low), and only trigrams with equal hashes are compared as strings.
    """

    def encode_trigram(idx: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[idx], words[idx + 1], words[idx + 2]), 32
        ).bitwiseOR(idx.cast("long"))

    def decode_trigram(encoded: Column) -> Column:
        idx = encoded.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[idx], words[idx + 1], words[idx + 2]).alias(
                "triple"
            ),
            idx.alias("at"),
        )

    encoded_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), encode_trigram
    )
    candidates = _filter_duplicate_elements(
        encoded_trigrams, lambda encoded: F.shiftright(encoded, 32)
    )
    duplicates = _filter_duplicate_elements(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["triple"]
    )
    positions = F.transform(
        duplicates,
        lambda trigram: F.array(trigram["at"], trigram["at"] + 1, trigram["at"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `key` occurs more than once. `key` must be the elements' primary sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(element: Column, idx: Column) -> Column:
            return (key(element) == key(F.get(sorted_values, idx - 1))) | (
                key(element) == key(F.get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return _evaluate_once(F.sort_array(values), filter_adjacent_duplicates)
