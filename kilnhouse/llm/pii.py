"""Format-preserving pseudonymization of personally identifiable information (PII).

Email addresses, IBANs, card, phone and social security numbers, IPv4 addresses and dates are
validated and then replaced with another valid value of the same format, chosen by a keyed Feistel
permutation. The mapping is one-to-one and consistent across documents, with no lookup table
to build, shuffle or leak. Anyone with the key can reverse it.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kilnhouse.llm.corpus import document_id, sanitize_text
from kilnhouse.llm.feistel import FeistelPermutation
from kilnhouse.llm.pii_formats import FORMATS, PiiFormat, Permute

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
# Every PII format fits on a single line and contains a digit or an at sign.
_PII_HINT_PATTERN = "[0-9@]"
_PII_CANDIDATE_LINE = re.compile(f"^[^\n0-9@]*+{_PII_HINT_PATTERN}.*", re.MULTILINE)


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and pseudonym `spans` (kind, start, end) in code points.

    Values that fail validation are left unchanged, as are null texts and texts without PII. Rows are
    processed independently, so duplicates and null ids need no special handling. When matches overlap,
    the earlier format takes precedence. Other columns are ignored; empty input gives empty output.
    With `undo`, pseudonyms generated with this key are restored to their original values.
    """
    rewritten_df = documents.select(
        document_id().alias("doc_id"),
        "text",
        _build_rewrite_column(key, formats, undo).alias("new"),
    )
    return rewritten_df.select(
        "doc_id", F.coalesce("new.text", "text").alias("text"), "new.spans"
    )


def with_pseudonyms(
    documents: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = FORMATS,
    length_column: str | None = None,
) -> DataFrame:
    """Replace `text` as in `pseudonymize`, keeping all rows and columns and adjusting `length_column` if present."""
    text = F.coalesce(_build_rewrite_column(key, formats, undo=False)["text"], "text")
    updates = {"text": text}
    if length_column in documents.columns:
        updates[length_column] = F.col(length_column) + F.zeroifnull(
            F.length(text) - F.length("text")
        )
    return documents.withColumns(updates)


def rewrite_text(
    text: str, key: bytes, formats: Sequence[PiiFormat] = FORMATS, undo: bool = False
) -> tuple[str, list]:
    """Return the text with its PII replaced, and the (kind, start, end) of each replacement in the new text."""

    def permute(number: int, domain_size: int, tweak: str) -> int:
        return FeistelPermutation(key, tweak, domain_size).advance(
            number, -1 if undo else 1
        )

    replacements = (
        item
        for line in _PII_CANDIDATE_LINE.finditer(text)
        for item in _find_replacements(text, *line.span(), formats, permute)
    )
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, pseudonym in replacements:
        parts += [text[cursor:start], pseudonym]
        spans.append((kind, start + offset, start + offset + len(pseudonym)))
        cursor = end
        offset = offset + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _find_replacements(
    text: str, start: int, end: int, formats: Sequence[PiiFormat], permute: Permute
) -> Iterator[tuple]:
    """Yield (start, end, kind, pseudonym) for each valid PII value between `start` and `end`, in order.

    Later formats search only the gaps between earlier matches, so a greedy pattern cannot consume an adjacent value.
    """
    if not formats:
        return
    pii_format, *remaining_formats = formats
    for match in pii_format.pattern.finditer(text, start, end):
        if pseudonym := pii_format.rewrite(match, permute):
            yield from _find_replacements(
                text, start, match.start(), remaining_formats, permute
            )
            yield *match.span(), pii_format.kind, pseudonym
            start = match.end()
    yield from _find_replacements(text, start, end, remaining_formats, permute)


def _build_rewrite_column(
    key: bytes, formats: Sequence[PiiFormat], undo: bool
) -> Column:
    """Build the UDF column. Only texts that may contain PII are sent to Python, and only changed ones are returned."""
    if not key:
        raise ValueError("pseudonyms need a key")

    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        results = (rewrite_text(text.as_py(), key, formats, undo) for text in texts)
        return pa.array(
            [(text if spans else None, spans) for text, spans in results],
            _REWRITE_RESULT_TYPE,
        )

    return rewrite(
        F.when(F.col("text").rlike(_PII_HINT_PATTERN), sanitize_text()).otherwise("")
    )
