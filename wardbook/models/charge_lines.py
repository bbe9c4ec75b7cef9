"""Estimate a base charge and a per-day charge for each diagnosis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import to_cents, comoment, ratio
from wardbook.functions.columns import alias_columns
from wardbook.operators.grouping import totals_by_label


def fit_charges_per_day(stays: DataFrame, min_stays: int = 30) -> DataFrame:
    """Regress charges on length of stay for each diagnosis whose stays vary in length.

    The least-squares fit needs only five sums, so all diagnoses are fitted in one aggregation.
    """
    points = stays.filter("total_charges >= 0 AND length_of_stay >= 0").select(
        "primary_diagnosis",
        *alias_columns(
            x=F.col("length_of_stay").cast("decimal(10,0)"), y=to_cents("total_charges")
        ),
    )
    sums = {
        name: F.expr(f"sum({' * '.join(name)})")
        for name in ("x", "y", "xx", "xy", "yy")
    }
    comoments = {a + b: comoment("stays", a, b, a + b) for a, b in ("xx", "xy", "yy")}
    slope = F.col("xy") / F.col("xx")
    return (
        totals_by_label(points, ["primary_diagnosis"], stays=F.count("*"), **sums)
        .withColumns(comoments)
        .filter((F.col("stays") >= min_stays) & (F.col("xx") > 0))
        .select(
            "primary_diagnosis",
            "stays",
            *alias_columns(
                base_charges=(ratio("y", "stays") - slope * ratio("x", "stays")) / 100,
                charges_per_day=slope / 100,
                r_squared=ratio(slope * F.col("xy"), "yy"),
            ),
        )
    )
