"""Tokenize and normalize hospital names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName
from wardbook.functions.text import fold

# Common abbreviations in hospital names.
ABBREVIATIONS = {
    "CNTR": "CENTER",
    "COMM": "COMMUNITY",
    "CTR": "CENTER",
    "FT": "FORT",
    "GEN": "GENERAL",
    "HLTH": "HEALTH",
    "HOSP": "HOSPITAL",
    "INFIRM": "INFIRMARY",
    "INST": "INSTITUTE",
    "MED": "MEDICAL",
    "MEM": "MEMORIAL",
    "MT": "MOUNT",
    "PAV": "PAVILION",
    "REG": "REGIONAL",
    "ST": "SAINT",
    "SYS": "SYSTEM",
    "UNIV": "UNIVERSITY",
}

# Words that sources include inconsistently.
STOP_WORDS = ("AND", "AT", "CORP", "INC", "LLC", "OF", "THE")

# Words that describe the facility type, which change when a hospital is renamed.
FACILITY_TYPE_WORDS = (
    "CARE",
    "CENTER",
    "CHILDRENS",
    "CLINIC",
    "COMMUNITY",
    "GENERAL",
    "HEALTH",
    "HEALTHCARE",
    "HOSPITAL",
    "INFIRMARY",
    "INSTITUTE",
    "MEDICAL",
    "MEMORIAL",
    "PAVILION",
    "REGIONAL",
    "SURGICAL",
    "SYSTEM",
    "UNIVERSITY",
    "WOMENS",
)

_SITE = r"(?:CAMPUS|SITE|DIVISION|ANNEX)"
_NAME_END = r"(?:HOSPITAL|CENTER|CLINIC|INFIRMARY|INSTITUTE|PAVILION|SYSTEM|INC)"
_SITE_SUFFIX = (
    rf"(?<= {_NAME_END})\.? +[-–] .*"
    rf"| +[-–] +[^-–]*\b{_SITE}\b.*"
    rf"|(?: +(?:MAIN|NORTH|SOUTH|EAST|WEST))? +{_SITE}(?: +\w| *#?\d+)?\W*\z"
)


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into normalized tokens, expanding abbreviations and removing stop words."""
    abbreviation_map = F.str_to_map(
        F.lit(",".join(map(":".join, ABBREVIATIONS.items())))
    )
    tokens = F.regexp_extract_all(
        F.translate(fold(name), "'’", ""), F.lit(r"(\p{L}+|\p{Nd}+)")
    )
    return F.transform(
        F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS)),
        lambda token: F.coalesce(F.try_element_at(abbreviation_map, token), token),
    )


def distinctive_words(tokens: ColumnOrName) -> Column:
    """Remove generic facility type words from the output of `tokenize_name`."""
    return F.filter(tokens, lambda token: ~token.isin(*FACILITY_TYPE_WORDS))


def strip_site_suffix(name: ColumnOrName) -> Column:
    """Fold case and accents, and remove a site suffix such as "Campus 2" or "- Riverside"."""
    return F.regexp_replace(fold(name), _SITE_SUFFIX, "")
