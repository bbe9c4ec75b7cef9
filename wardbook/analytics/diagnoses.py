"""Admissions, charges and length of stay by diagnosis.

Diagnoses that differ only in case or accents are grouped under the spelling that sorts first in
byte order. Stays with a null diagnosis form their own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.analytics.measures import (
    STAY_TOTALS,
    avg_charges,
    avg_los,
    stay_totals,
    total_charges,
)
from wardbook.functions.arithmetic import ratio
from wardbook.functions.columns import alias_columns
from wardbook.operators.grouping import merge_label_variants, totals_by_label
from wardbook.operators.lookup import lookup
from wardbook.operators.ordering import descending_ranks
from wardbook.operators.pinning import pin

DIAGNOSIS = ["primary_diagnosis"]
TOP_DIAGNOSES = 50
_RANK_BUCKET_WIDTH = 1_000


def diagnosis_totals(stays: DataFrame) -> DataFrame:
    return totals_by_label(stays, DIAGNOSIS, **stay_totals())


def diagnosis_ranking(stays: DataFrame, limit: int | None = TOP_DIAGNOSES) -> DataFrame:
    """Rank diagnoses by admissions, with average charges and length of stay.

    Return all diagnoses if `limit` is None.
    """
    return rank_diagnoses(diagnosis_totals(stays), limit)


def rank_diagnoses(totals: DataFrame, limit: int | None) -> DataFrame:
    """Rank the output of `diagnosis_totals` by admissions.

    Ties share a rank. At the `limit` cutoff, the diagnoses whose names sort first are kept.
    """
    diagnoses = totals.select(
        "primary_diagnosis",
        F.col("admissions").alias("total_admissions"),
        avg_charges(),
        avg_los(),
    )
    admissions_desc = F.desc("total_admissions")
    if limit is None:
        ranked = descending_ranks(
            diagnoses, _RANK_BUCKET_WIDTH, diagnosis_rank="total_admissions"
        )
    else:
        # Limiting before ranking is safe: rows outside the top N cannot affect ranks within it.
        top_n = diagnoses.orderBy(admissions_desc, "primary_diagnosis").limit(limit)
        rank = F.rank().over(Window.orderBy(admissions_desc))
        ranked = top_n.withColumn("diagnosis_rank", rank.cast("bigint"))
    return ranked.orderBy("diagnosis_rank", "primary_diagnosis")


def diagnosis_cost_profile(stays: DataFrame, min_admissions: int = 5) -> DataFrame:
    """Rank diagnoses by average charges and by average length of stay.

    Diagnoses below `min_admissions` are excluded because their averages are unstable. Ranking high
    on charges but low on length of stay suggests costly procedures or billing issues.
    """
    profiles = (
        diagnosis_totals(stays)
        .filter(F.col("admissions") >= min_admissions)
        .select("primary_diagnosis", "admissions", avg_charges(), avg_los())
    )
    return descending_ranks(
        profiles, _RANK_BUCKET_WIDTH, charges_rank="avg_charges", los_rank="avg_los"
    )


def diagnosis_disparities(stays: DataFrame) -> DataFrame:
    """Return admission, charge and length-of-stay ratios per diagnosis, gender and race.

    Admissions are compared with the count expected from the demographic group's share of all stays.
    Mean charges and length of stay are compared with the overall means for the diagnosis.
    """
    demographic_cols = ["gender", "race_ethnicity"]
    join_keys = [f"{name}_key" for name in demographic_cols]
    group_sizes = totals_by_label(stays, demographic_cols, group_stays=F.count("*"))
    pinned_sizes = pin(
        group_sizes.select(*join_keys, "group_stays"), stays=F.sum("group_stays")
    )
    # Aggregating first avoids window skew: each diagnosis has only one row per gender and race.
    diagnosis_window = Window.partitionBy("primary_diagnosis_key")
    totals = totals_by_label(
        stays, DIAGNOSIS + demographic_cols, **stay_totals()
    ).withColumns(
        {
            f"all_{measure}": F.sum(measure).over(diagnosis_window)
            for measure in STAY_TOTALS
        }
    )
    expected = F.col("all_admissions") * ratio(
        "group_stays", F.lit(pinned_sizes.metrics["stays"])
    )
    mean_ratios = {
        f"{name}_ratio": ratio(
            ratio(f"{name}_sum", f"{name}_count"),
            ratio(f"all_{name}_sum", f"all_{name}_count"),
        )
        for name in ("charges", "los")
    }
    return lookup(totals, pinned_sizes, join_keys, match_nulls=True).select(
        "primary_diagnosis",
        *demographic_cols,
        "admissions",
        *alias_columns(
            expected_admissions=expected, admission_ratio=ratio("admissions", expected)
        ),
        *alias_columns(**mean_ratios),
    )


def monthly_diagnosis_totals(
    stays: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Return totals and averages per admission month and diagnosis.

    Pass a previous result as `prior_totals` to update it incrementally with new stays.
    """
    month = F.trunc("admission_date", "month").alias("admission_month")
    totals = stays.groupBy(month, "primary_diagnosis").agg(
        *alias_columns(**stay_totals())
    )
    columns = totals.columns
    if prior_totals is not None:
        totals = totals.union(prior_totals.select(*columns))
    merged = merge_label_variants(totals, DIAGNOSIS, ["admission_month"], STAY_TOTALS)
    return merged.withColumn("charges_sum", total_charges()).select(
        *columns, avg_charges(), avg_los()
    )
