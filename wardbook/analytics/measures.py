"""Additive measures for stays, and the averages derived from them.

Extracts keep sums and counts until the final step. Unlike averages, these can be regrouped, rolled
up and merged into stored summaries without changing the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import rounded_ratio
from wardbook.schemas import MONEY_TOTAL

STAY_TOTALS = ("admissions", "charges_sum", "charges_count", "los_sum", "los_count")


def stay_totals() -> dict[str, Column]:
    return {
        "admissions": F.count("*"),
        "charges_sum": F.sum("total_charges"),
        "charges_count": F.count("total_charges"),
        "los_sum": F.sum("length_of_stay"),
        "los_count": F.count("length_of_stay"),
    }


def total_charges() -> Column:
    return F.col("charges_sum").cast(MONEY_TOTAL).alias("total_charges")


def avg_charges() -> Column:
    return rounded_ratio("charges_sum", "charges_count", 2).alias("avg_charges")


def avg_los() -> Column:
    return rounded_ratio("los_sum", "los_count", 1).alias("avg_los")
