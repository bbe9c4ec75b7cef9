"""Admissions and hospital burden by county.

Stays are assigned to their facility's county. Those with no matching facility or county are
excluded. Where the measures allow, stays are aggregated per facility before joining the dimension
tables, so the join has one row per hospital regardless of its volume.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.dimensions.duplicates import dedupe_facilities
from wardbook.dimensions.facilities import facility_counties, with_county
from wardbook.functions.arithmetic import percentage, rounded_ratio
from wardbook.functions.columns import alias_columns
from wardbook.operators.grouping import totals_by_label
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import checkpoint
from wardbook.schemas import MONEY_TOTAL


def county_burden(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return each county's admissions per active hospital and percentile rank, highest first."""
    return rank_counties(admissions_per_facility(stays), facilities, counties)


def rank_counties(
    admissions: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `county_burden` from per-facility admission counts, within each `by` group."""
    return _with_percentile(_compute_burden(admissions, facilities, counties, by), by)


def county_burden_by_period(
    stays_by_period: Mapping[str, DataFrame], facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute `county_burden` for each named period. Periods may overlap."""
    admissions = (
        admissions_per_facility(stays).withColumn("period_name", F.lit(name))
        for name, stays in stays_by_period.items()
    )
    return rank_counties(
        reduce(DataFrame.union, admissions), facilities, counties, ["period_name"]
    )


def top_burden(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top counties by admissions per hospital, as a post-load sanity check."""
    return top_counties_by_burden(
        admissions_per_facility(stays), facilities, counties, limit
    )


def top_counties_by_burden(
    admissions: DataFrame, facilities: DataFrame, counties: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute `top_burden` from per-facility admission counts."""
    return (
        _compute_burden(admissions, facilities, counties)
        .withColumnRenamed("admissions_per_hospital", "adm_per_hosp")
        .orderBy(F.desc("adm_per_hosp"), "county_name")
        .limit(limit)
    )


def deduplicated_county_burden(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute `county_burden` after deduplicating spelling variants of hospital names.

    `listed_hospitals` is the hospital count before deduplication.
    """
    totals = (
        admissions_per_facility(stays)
        .join(facility_counties(facilities, counties), "facility_id")
        .join(dedupe_facilities(facilities), "facility_id")
        .groupBy("county_name")
        .agg(
            *alias_columns(
                total_admissions=F.sum("admissions"),
                listed_hospitals=F.count("*"),
                hospital_count=F.count_distinct("canonical_facility_id"),
            )
        )
    )
    return _with_percentile(_with_admissions_per_hospital(totals))


def county_totals(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return admissions and total charges per county for the county map."""
    return (
        stays.groupBy("facility_id")
        .agg(*alias_columns(admissions=F.count("*"), charges=F.sum("total_charges")))
        .join(facility_counties(facilities, counties), "facility_id")
        .groupBy("county_name")
        .agg(
            *alias_columns(
                admissions=F.sum("admissions"), total_charges=F.sum("charges")
            )
        )
        .withColumn("total_charges", F.col("total_charges").cast(MONEY_TOTAL))
    )


def top_diagnoses_by_county(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each county's top diagnoses by admissions, breaking ties by ascending name."""
    return top_per_county(_count_county_diagnoses(stays, facilities, counties), limit)


def top_per_county(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Compute `top_diagnoses_by_county` from admission counts per county and diagnosis.

    Spark applies the window group limit before the shuffle, so a county's long tail of rare
    diagnoses is never shuffled to a single task.
    """
    sort_cols = [F.desc("admissions"), "primary_diagnosis"]
    row_number = F.row_number().over(
        Window.partitionBy("county_name").orderBy(*sort_cols)
    )
    return (
        counts.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .select("county_name", "primary_diagnosis", "admissions")
        .orderBy("county_name", *sort_cols)
    )


def hospital_concentration(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Measure admission concentration across each county's hospitals, which the mean hides.

    `effective_hospitals` is the number of equal-volume hospitals with the same concentration:
    the inverse of the Herfindahl-Hirschman index (the sum of squared shares).
    """
    total_admissions = F.sum("admissions")
    return (
        admissions_per_facility(stays)
        .join(facility_counties(facilities, counties), "facility_id")
        .groupBy("county_name")
        .agg(
            *alias_columns(
                total_admissions=total_admissions,
                hospital_count=F.count("*"),
                busiest_facility_id=F.expr(
                    "min(struct(-admissions, facility_id)).facility_id"
                ),
                pct_at_busiest=percentage(F.max("admissions"), total_admissions),
                effective_hospitals=F.pow(total_admissions, 2)
                / F.sum(F.pow("admissions", 2)),
            )
        )
    )


def county_diagnoses_for_release(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame, min_count: int = 11
) -> DataFrame:
    """Count admissions per county and diagnosis, suppressing small cells for patient privacy.

    A county's diagnoses below `min_count` are pooled into one row flagged `is_pooled`. Other
    extracts publish county and diagnosis totals. Where subtracting the released counts from those
    totals would reveal a small count, the smallest released cell is also pooled (complementary
    suppression). A county with fewer than `min_count` stays in total has a null count.
    """
    stays_with_county = lookup(
        stays, facility_counties(facilities, counties), "facility_id"
    )
    cells = checkpoint(
        totals_by_label(
            stays_with_county,
            ["primary_diagnosis"],
            ["county_name"],
            admissions=F.count("*"),
        )
    )
    has_county = F.isnotnull("county_name")
    is_small = F.col("admissions") < min_count
    cell = F.struct("admissions", "county_name", "primary_diagnosis")

    def has_small_residual(is_suppressed: Column) -> Column:
        return F.sum(F.when(is_suppressed, F.col("admissions"))) < min_count

    # Check both cases: a diagnosis total may include or exclude stays without a county.
    has_disclosure_risk = has_small_residual(
        is_small & has_county
    ) | has_small_residual(is_small | ~has_county)
    complementary_cell = F.when(
        has_disclosure_risk, F.min(F.when(has_county & ~is_small, cell))
    )
    county_cells = cells.filter(has_county)
    is_pooled = is_small
    for margin_col in ("county_name", "primary_diagnosis_key"):
        suppressions = cells.groupBy(margin_col).agg(
            complementary_cell.alias(f"{margin_col}_cover")
        )
        county_cells = lookup(
            county_cells, suppressions, margin_col, match_nulls=True, keys_from=cells
        )
        is_pooled |= cell.eqNullSafe(F.col(f"{margin_col}_cover"))
    return (
        county_cells.withColumn("is_pooled", is_pooled)
        .withColumn(
            "primary_diagnosis", F.expr("if(is_pooled, NULL, primary_diagnosis)")
        )
        .groupBy("county_name", "is_pooled", "primary_diagnosis")
        .agg(
            F.when(F.sum("admissions") >= min_count, F.sum("admissions")).alias(
                "admissions"
            )
        )
    )


def admissions_per_facility(stays: DataFrame) -> DataFrame:
    return stays.groupBy("facility_id").agg(F.count("*").alias("admissions"))


def _count_county_diagnoses(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    stays_with_county = with_county(stays, facilities, counties)
    return totals_by_label(
        stays_with_county,
        ["primary_diagnosis"],
        ["county_name"],
        admissions=F.count("*"),
    )


def _compute_burden(
    admissions: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    return _with_admissions_per_hospital(
        admissions.join(facility_counties(facilities, counties), "facility_id")
        .groupBy(*by, "county_name")
        .agg(
            *alias_columns(
                total_admissions=F.sum("admissions"), hospital_count=F.count("*")
            )
        )
    )


def _with_admissions_per_hospital(totals: DataFrame) -> DataFrame:
    per_hospital = rounded_ratio("total_admissions", "hospital_count", 2)
    return totals.withColumn("admissions_per_hospital", per_hospital)


def _with_percentile(burden: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `burden_percentile` and sort by burden. The window is small, with one row per county."""
    percentile = F.percent_rank().over(
        Window.partitionBy(*by).orderBy("admissions_per_hospital")
    )
    return burden.withColumn("burden_percentile", percentile).orderBy(
        *by,
        F.desc("admissions_per_hospital"),
        F.desc("total_admissions"),
        "county_name",
    )
