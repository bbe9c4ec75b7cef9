"""Extract language signals from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName

# Matches scripts, styles, comments, tags and character references.
# An unclosed script, style or comment extends to the end of the input.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_ROOT_TAG_PATTERN = r"(?i)<html\s[^<>]*+"
_LANGUAGE_ATTRIBUTE_PATTERN = r"""(?i)[\s:]lang\s*+=\s*+["']?\s*+([\w-]++)"""
_HOST_PATTERN = r"^\s*+(?:[A-Za-z][\w+.-]*+:(?=//))?+(?://)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"


def extract_visible_text(html: ColumnOrName) -> Column:
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: ColumnOrName) -> Column:
    """Return the root element's `lang` or `xml:lang` attribute, or an empty string if absent."""
    return F.regexp_extract(
        F.regexp_extract(html, _ROOT_TAG_PATTERN, 0), _LANGUAGE_ATTRIBUTE_PATTERN, 1
    )


def extract_host(url: ColumnOrName) -> Column:
    """Return the host of a URL, tolerating a missing scheme or malformed parts after the host."""
    return F.regexp_extract(url, _HOST_PATTERN, 1)
