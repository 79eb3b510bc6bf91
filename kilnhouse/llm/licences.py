"""Detect licences in text using the Dice coefficient over word bigrams.

A licence is usually a small part of its document, so every passage is a candidate, regardless of
position or line wrapping. A size filter prunes nearly all of them: sets of a and t bigrams reach
a coefficient d only if a lies between t * d / (2 - d) and t * (2 - d) / d, and their overlap is at least
that lower bound. A template is therefore compared only against texts with that minimum overlap, and
only against passages within those bounds. The scan is a single pass with no shuffle.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kilnhouse.llm.batches import iter_text_chunks
from kilnhouse.llm.corpus import select_id_and_text
from kilnhouse.llm.licence_templates import TEMPLATES, Template

MIN_DICE = 0.85

_WORD = re.compile(r"[^\W_]+")
_MATCH_FIELDS = {
    "licence": pa.string(),
    "category": pa.string(),
    "dice": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)

Bigram = tuple[str, str]


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's `doc_id`, the `licence`, `category` and `dice` of its best match, and all its `matches`.

    Each match has those three fields plus `start` and `end` in code points. Overlaps are resolved by highest
    score (shared bigrams times Dice coefficient); ties go to the earlier passage, then the earlier template.
    Unmatched text, including null or empty text, gets nulls and an empty list. Rows are scanned independently,
    including duplicates and null ids. Other columns are ignored; empty input gives empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates, min_dice)
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    list(map(matcher.matches, chunk["text"].to_pylist())),
                ],
                _RESULT_SCHEMA,
            )

    scanned = select_id_and_text(documents).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    best_match_columns = (
        F.get("matches", 0)[name].alias(name)
        for name in ("licence", "category", "dice")
    )
    return scanned.select("doc_id", *best_match_columns, "matches")


def normalised_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens, normalising case, ligatures (NFKC) and the British spelling "licence"."""
    words = unicodedata.normalize("NFKC", "\n".join(_WORD.findall(text)))
    return words.lower().replace("licenc", "licens").split("\n")


class _Passage(NamedTuple):
    """A span of bigrams from `first` to `last` inclusive. `weakness` is the negated score, so the best sorts first."""

    weakness: float
    first: int
    template: int
    last: int
    dice: float


class LicenceMatcher:
    def __init__(self, templates: Sequence[Template], min_dice: float):
        self._templates = templates
        self._min_dice = min_dice
        self._bigrams = [
            frozenset(pairwise(normalised_words(template.text)))
            for template in templates
        ]
        ratio = min_dice / (2 - min_dice) * (1 - 1e-12)
        self._least = [math.ceil(len(bigrams) * ratio) for bigrams in self._bigrams]
        self._most = [math.floor(len(bigrams) / ratio) for bigrams in self._bigrams]
        self._holders = defaultdict(list)
        for template_idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)
        self._known = frozenset(self._holders)

    def matches(self, text: str) -> list[tuple[str, str, float, int, int]]:
        words = normalised_words(text)
        known_bigrams = self._known.intersection(pairwise(words))
        overlaps = Counter(
            template_idx
            for bigram in known_bigrams
            for template_idx in self._holders[bigram]
        )
        candidates = [
            template_idx
            for template_idx, count in overlaps.items()
            if count >= self._least[template_idx]
        ]
        if not candidates:
            return []
        bigrams = list(pairwise(words))
        spans = [word.span() for word in _WORD.finditer(text)]
        matches, matched_positions = [], set()
        for passage in sorted(
            passage for idx in candidates for passage in self._passages(bigrams, idx)
        ):
            if matched_positions.isdisjoint(
                positions := range(passage.first, passage.last + 1)
            ):
                matched_positions.update(positions)
                template = self._templates[passage.template]
                start = spans[passage.first][0]
                end = spans[passage.last + 1][1]
                matches.append(
                    (template.licence, template.category, passage.dice, start, end)
                )
        return matches

    def _passages(self, bigrams: list[Bigram], template_idx: int) -> Iterator[_Passage]:
        """Yield the best passage per start if it meets `min_dice`. Starting on a non-template bigram scores worse."""
        template_bigrams = self._bigrams[template_idx]
        for first in (
            position
            for position, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        ):
            seen = set()
            overlap = 0
            best = _Passage(0.0, first, template_idx, first, 0.0)
            # Duplicate bigrams do not grow the set, so also cap the passage length at twice the maximum set size.
            for last in range(
                first, min(first + 2 * self._most[template_idx], len(bigrams))
            ):
                overlap += (
                    bigrams[last] in template_bigrams and bigrams[last] not in seen
                )
                seen.add(bigrams[last])
                if len(seen) > self._most[template_idx]:
                    break
                if (
                    bigrams[last] in template_bigrams
                    and (dice := 2 * overlap / (len(seen) + len(template_bigrams)))
                    >= best.dice
                ):
                    best = _Passage(-overlap * dice, first, template_idx, last, dice)
            if best.dice >= self._min_dice:
                yield best
