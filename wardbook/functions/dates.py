"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the period from {start_date} to {end_date} is empty")
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
