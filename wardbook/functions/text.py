"""Trim text and build comparison keys that ignore case, accents or punctuation.

The keys are plain strings rather than collated ones, so Spark can hash-aggregate on them,
store them in streaming state and compute edit distances between them.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName


def fold_literal(text: str) -> str:
    """Apply the `fold` normalization to a Python string, such as a rule pattern."""
    return "".join(_strip_accents(letter) for letter in text.lower().upper())


def _strip_accents(letter: str) -> str:
    decomposed = unicodedata.normalize("NFD", letter)
    stripped = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return letter if stripped == decomposed or len(stripped) > 1 else stripped


# Precomposed accented letters (uppercase or caseless), from Latin-1 through Katakana.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x3100))
    if letter.isalpha()
    and letter == letter.upper()
    and _strip_accents(letter) != letter
)
_UNACCENTED = "".join(map(_strip_accents, _ACCENTED))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def fold(text: ColumnOrName) -> Column:
    """Convert text to uppercase and strip both precomposed and combining accents."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(F.upper(F.lower(text)), _ACCENTED, _UNACCENTED)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.regexp_replace(translated, r"\p{Mn}", "")
    )


def remove_spaces(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(" "))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Fold case and accents, and keep only Unicode letters and digits."""
    return F.regexp_replace(fold(text), r"[^\p{L}\p{Nd}]+", "")


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\P{Nd}+", "")
