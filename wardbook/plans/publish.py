"""Jobs that publish summaries for analysts and compact warehouse tables."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.diagnoses import monthly_diagnosis_totals
from wardbook.functions.dates import utc_date
from wardbook.schemas import FACT_TABLE, FACT_SORT_COLUMNS, YEAR_COLUMN
from wardbook.sources.warehouse import Warehouse

MONTHLY_TABLE = "monthly_diagnosis_summary"


def publish_summary(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Publish a DataFrame as a summary table, overwriting any existing one, and read it back."""
    warehouse.publish({name: warehouse.stage(name, df)})
    return warehouse.read(name)


def compact(warehouse: Warehouse, name: str) -> DataFrame:
    """Compact a table into evenly sized files, merging its revisions, and read it back.

    The fact table is range-partitioned by year, gender, race and date, so filters on those columns
    can skip whole files. The id is the last sort key, which lets a large group span many files.
    """
    table = warehouse.table(name)
    if name == FACT_TABLE:
        df = table.read().repartitionByRange(
            YEAR_COLUMN, *FACT_SORT_COLUMNS, "discharge_id"
        )
    else:
        df = table.read().hint("rebalance")
    warehouse.publish({name: warehouse.stage(name, df, table.file_format)})
    return warehouse.read(name)


def merge_into_monthly_summary(
    warehouse: Warehouse, new_stays: DataFrame, load_id: str
) -> None:
    """Merge a load into the monthly diagnosis summary, reading only the new stays and the summary.

    A load that has already been merged is skipped.
    """
    merged_load_ids = warehouse.note(MONTHLY_TABLE, "loads", [])
    if load_id in merged_load_ids:
        return
    existing_summary = (
        warehouse.read(MONTHLY_TABLE) if MONTHLY_TABLE in warehouse else None
    )
    staged = warehouse.stage(
        MONTHLY_TABLE, monthly_diagnosis_totals(new_stays, existing_summary)
    )
    warehouse.publish(
        {MONTHLY_TABLE: staged}, {MONTHLY_TABLE: {"loads": [*merged_load_ids, load_id]}}
    )


def loads_by_year(stays: DataFrame) -> dict[str, DataFrame]:
    """Split stays by the UTC year of `created_at`, in ascending order."""
    years = stays.select(F.year(utc_date("created_at"))).distinct().collect()
    created_at = F.col("created_at")
    year_start = partial(datetime, month=1, day=1, tzinfo=timezone.utc)
    return {
        str(year): stays.filter(
            (created_at >= year_start(year)) & (created_at < year_start(year + 1))
        )
        for (year,) in sorted(years)
    }
