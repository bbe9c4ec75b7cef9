"""Admission rates relative to county population. Codes and labels are matched exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import ratio
from wardbook.functions.columns import alias_columns
from wardbook.functions.labels import age_group
from wardbook.operators.lookup import lookup

PER_RESIDENTS = 100_000
_COUNTY_YEAR = ("county_code", "census_year")


def county_admission_rates(
    stays: DataFrame, facilities: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute crude and age-adjusted admissions per 100,000 residents by county and year.

    The adjusted rate weights each age band's rate by that band's share of all counties' residents,
    so counties with different age distributions are comparable. Stays without an age count only
    toward the crude rate.
    """
    banded_stays = stays.withColumn("age_band", age_group("age"))
    residents = F.sum("residents")
    standard_share = ratio(
        residents.over(Window.partitionBy("census_year", "age_band")),
        residents.over(Window.partitionBy("census_year")),
    )
    age_band_counts = (
        _count_residents(population, "age_band")
        .withColumn("standard_share", standard_share)
        .join(
            _count_admissions(banded_stays, facilities, "age_band"),
            [*_COUNTY_YEAR, "age_band"],
            "full",
        )
        .fillna(0, ["admissions"])
    )
    rate = F.when(
        F.col("residents") > 0, ratio(F.col("admissions") * PER_RESIDENTS, "residents")
    )
    return (
        age_band_counts.groupBy(*_COUNTY_YEAR)
        .agg(
            *alias_columns(
                residents=residents,
                admissions=F.sum("admissions"),
                age_adjusted_rate=F.sum(rate * F.col("standard_share")),
            )
        )
        .filter("residents IS NOT NULL")
        .withColumn("crude_rate", rate)
        .select(
            *_COUNTY_YEAR, "residents", "admissions", "crude_rate", "age_adjusted_rate"
        )
    )


def demographic_representation(
    stays: DataFrame, facilities: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute the ratio of admission share to resident share by county, year and race/ethnicity."""
    admissions = _count_admissions(stays, facilities, "race_ethnicity")
    county_year_window = Window.partitionBy(*_COUNTY_YEAR)
    shares = {
        "admission_share": ratio(
            "admissions", F.sum("admissions").over(county_year_window)
        ),
        "resident_share": ratio(
            "residents", F.sum("residents").over(county_year_window)
        ),
    }
    return (
        _count_residents(population, "race_ethnicity")
        .join(admissions, [*_COUNTY_YEAR, "race_ethnicity"], "left")
        .fillna(0, ["admissions"])
        .withColumns(shares)
        .withColumn("representation_ratio", ratio("admission_share", "resident_share"))
    )


def _count_residents(population: DataFrame, group_column: str) -> DataFrame:
    """Sum residents by county, year and group. Suppressed small counts (null) count as zero."""
    grouped = population.groupBy(*_COUNTY_YEAR, group_column)
    return grouped.agg(F.zeroifnull(F.sum("residents")).alias("residents"))


def _count_admissions(
    stays: DataFrame, facilities: DataFrame, group_column: str
) -> DataFrame:
    county_stays = lookup(
        stays, facilities.select("facility_id", "county_code"), "facility_id", "inner"
    )
    grouped = county_stays.groupBy(
        "county_code", F.year("admission_date").alias("census_year"), group_column
    )
    return grouped.agg(F.count("*").alias("admissions"))
