"""Language-agnostic text statistics that require no word lists."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from wardbook.functions.columns import ColumnOrName
from wardbook.llm.support.arrays import (
    byte_parts,
    splitmix64,
    parent_indices,
    struct_array,
    segment_sums,
    value_counts,
)
from wardbook.llm.support.words import CharacterClassifier, Words, is_continuation
from wardbook.llm.support.workers import map_texts

STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "punctuated_line_share",
)

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
# Unicode classifies these as punctuation, but they are rare in prose, so count them as symbols.
_MARKUP_CHARACTERS = "#%&*/@\\_{}"
_SHORT_WORD_BYTES = 3
_HASH_BITS = 44


def text_statistics(spark: SparkSession, text: ColumnOrName) -> Column:
    """Return a struct of `STATISTICS` for each full text; all are 0 for null or empty text.

    `stutter_share` measures consecutive duplicate words, and `repeated_phrase_share` measures
    duplicate word trigrams.
    """
    return map_texts(
        spark,
        _compute_statistics,
        text,
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _PUNCTUATION
        if category[0] == "P" and character not in _MARKUP_CHARACTERS
        else _SYMBOL
    )


_CHARACTER_CLASSES = CharacterClassifier(_classify_character)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    byte_offsets, data = byte_parts(texts)
    char_classes = _CHARACTER_CLASSES.of_bytes(data)
    lead_byte_classes = char_classes * ~is_continuation(data)
    lower, upper, digits, punctuation, symbols = (
        segment_sums(lead_byte_classes == char_class, byte_offsets)
        for char_class in (_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
    )
    n_visible = lower + upper + digits + punctuation + symbols

    words = Words.split(byte_offsets, data, char_classes != _SPACE)
    lines = Words.split(byte_offsets, data, (data != ord("\n")) & (data != ord("\r")))
    has_letter = np.logical_or.reduceat(
        (char_classes == _LOWER) | (char_classes == _UPPER), words.starts
    )
    is_punctuated = char_classes[lines.ends - 1] == _PUNCTUATION

    hashes = words.hashes()
    text_ids = parent_indices(words.offsets)
    consecutive_repeats = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    is_trigram = text_ids[2:] == text_ids[:-2]
    trigrams = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    repeated_words, top_word_repeats = _count_repeats(hashes, text_ids, len(texts))
    repeated_trigrams, _ = _count_repeats(
        trigrams[is_trigram], text_ids[2:][is_trigram], len(texts)
    )
    repeated_lines, _ = _count_repeats(
        lines.hashes(), parent_indices(lines.offsets), len(texts)
    )

    n_words, n_lines = words.counts, lines.counts
    return struct_array(
        words=n_words.astype(float),
        characters_per_word=_ratio(n_visible, n_words),
        words_per_line=_ratio(n_words, n_lines),
        letter_share=_ratio(lower + upper, n_visible),
        upper_case_share=_ratio(upper, lower + upper),
        digit_share=_ratio(digits, n_visible),
        punctuation_share=_ratio(punctuation, n_visible),
        symbol_share=_ratio(symbols, n_visible),
        short_word_share=_ratio(
            segment_sums(words.sizes <= _SHORT_WORD_BYTES, words.offsets), n_words
        ),
        letterless_word_share=_ratio(segment_sums(~has_letter, words.offsets), n_words),
        stutter_share=_ratio(
            np.bincount(consecutive_repeats, minlength=len(texts)), n_words
        ),
        top_word_share=_ratio(top_word_repeats, n_words),
        repeated_word_share=_ratio(repeated_words, n_words),
        repeated_phrase_share=_ratio(repeated_trigrams, n_words - 2),
        repeated_line_share=_ratio(repeated_lines, n_lines),
        punctuated_line_share=_ratio(
            segment_sums(is_punctuated, lines.offsets), n_lines
        ),
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeats of an earlier hash, in total and for its most frequent hash."""
    truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    keys, counts = value_counts(text_ids << _HASH_BITS | truncated_hashes)
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, keys >> _HASH_BITS, counts - 1)
    return np.bincount(keys >> _HASH_BITS, counts - 1, texts), max_repeats


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
