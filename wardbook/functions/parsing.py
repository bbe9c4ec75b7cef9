"""Parse raw text into typed values. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column
from wardbook.schemas import MONEY

# Failed casts throw costly exceptions inside Spark, so the patterns reject most invalid dates first.
_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(1[0-2]|0?[1-9])"
_DAY = r"([12]\d|3[01]|0?[1-9])"
_ISO_DATE = rf"\A *{_YEAR}-{_MONTH}-{_DAY} *\z"
_US_DATE = rf"\A *{_MONTH}/{_DAY}/{_YEAR} *\z"
_LEADING_INTEGER = r"\A\s*[+-]?\d+"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in year-month-day or month/day/year format, with a four-digit year."""
    text = as_column(text)
    iso_text = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return iso_text.try_cast("date")


def parse_leading_integer(text: ColumnOrName) -> Column:
    """Parse the leading integer, e.g. 120 from "120 +" or 41 from "41.7"."""
    return F.regexp_substr(text, F.lit(_LEADING_INTEGER)).try_cast("bigint")


def strip_currency_formatting(text: ColumnOrName) -> Column:
    """Remove dollar signs, thousands separators, and leading and trailing spaces."""
    return F.trim(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal, rounding half away from zero to two places. Return null on overflow."""
    text = as_column(text)
    amount = text.try_cast(MONEY)
    # Guard against extreme exponents, which the decimal cast would expand to that many digits.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY)).when(
        magnitude < 1e11, amount
    )
    return F.when(text.rlike(_NUMBER + r"\z"), amount).when(
        text.rlike(_NUMBER + r"[eE][+-]?\d++\z"), scientific
    )
