"""Normalization of personal data fields for record linkage."""

import unicodedata
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value the source systems use for an unknown birthday.
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)

# Maps precomposed Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0x00C0, 0x0500))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase a string column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def normalize_and_strip_accents(col_name: str) -> Column:
    """Normalize a string column and strip accents from both precomposed and decomposed characters."""
    translated = F.translate(
        normalize_text(col_name),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def nullify_placeholder_birthday(col_name: str) -> Column:
    """Replace the placeholder birthday with null."""
    return F.nullif(F.col(col_name), F.lit(PLACEHOLDER_BIRTHDAY))
