"""Dashboard extracts and other analytical queries on the discharges fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import (
    charges,
    demographics,
    diagnoses,
    estimates,
    geography,
    population,
    trends,
)
from wardbook.analytics.filter_cube import filter_cube
from wardbook.analytics.filters import slice_by_admission_period, slice_by_demographics
from wardbook.facts import spellings
from wardbook.plans.publish import publish_summary
from wardbook.queries.trial import DISCHARGE_LOCATION_TABLES, create_trial_warehouse
from wardbook.sources.tables import read_table, read_tables

_STAY_AND_POPULATION_TABLES = ("discharges", "facilities", "county_population")


def diagnosis_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 diagnoses by admissions, with average charges and length of stay."""
    return diagnoses.diagnosis_ranking(_stays(spark, data_dir))


def county_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's admissions per hospital and its percentile among all counties."""
    return geography.county_burden(*_read_discharge_location_tables(spark, data_dir))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and their share of the total by gender and race/ethnicity."""
    return demographics.demographic_breakdown(_stays(spark, data_dir))


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and their share of the total by payer."""
    return demographics.payer_mix(_stays(spark, data_dir))


def top_diagnoses_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's top five diagnoses by admissions."""
    return geography.top_diagnoses_by_county(
        *_read_discharge_location_tables(spark, data_dir)
    )


def age_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission volume and cost by age group."""
    return demographics.age_group_profile(_stays(spark, data_dir))


def demographic_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down admissions separately by gender, race/ethnicity and age group."""
    return demographics.demographic_splits(_stays(spark, data_dir))


def county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and total charges per county for the county map."""
    return geography.county_totals(*_read_discharge_location_tables(spark, data_dir))


def diagnosis_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diagnoses with at least five stays by average charges and by average length of stay."""
    return diagnoses.diagnosis_cost_profile(_stays(spark, data_dir))


def diagnosis_ranking_for_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all diagnoses with the dashboard filtered to Black and Hispanic women."""
    filtered_stays = slice_by_demographics(
        _stays(spark, data_dir),
        ["Female"],
        ["Black/African American", "Hispanic/Latino"],
    )
    return diagnoses.diagnosis_ranking(filtered_stays, limit=None)


def county_burden_for_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county burden for admissions in 2022 and in the winter of 2021-22."""
    stays, facilities, counties = _read_discharge_location_tables(spark, data_dir)
    stays_by_period = {
        "year_2022": slice_by_admission_period(stays, years=[2022]),
        "winter": slice_by_admission_period(
            stays, start=date(2021, 11, 15), end=date(2022, 2, 15)
        ),
    }
    return geography.county_burden_by_period(stays_by_period, facilities, counties)


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the diagnosis, payer and county views for every gender and race filter."""
    cube = filter_cube(*_read_discharge_location_tables(spark, data_dir))
    return publish_summary(
        create_trial_warehouse(spark, data_dir), "dashboard_filter_cube", cube
    )


def county_burden_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county burden after deduplicating spelling variants of hospital names."""
    return geography.deduplicated_county_burden(
        *_read_discharge_location_tables(spark, data_dir)
    )


def county_hospital_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hospital's share and the effective hospital count for each county."""
    return geography.hospital_concentration(
        *_read_discharge_location_tables(spark, data_dir)
    )


def county_diagnoses_for_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by county and diagnosis for a public dashboard, pooling counts below 11."""
    return geography.county_diagnoses_for_release(
        *_read_discharge_location_tables(spark, data_dir)
    )


def county_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crude and age-adjusted admission rates per 100,000 residents by county and year."""
    return population.county_admission_rates(
        *read_tables(spark, data_dir, *_STAY_AND_POPULATION_TABLES)
    )


def demographic_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race/ethnicity's share of a county's admissions with its population share."""
    tables = read_tables(spark, data_dir, *_STAY_AND_POPULATION_TABLES)
    return population.demographic_representation(*tables)


def diagnosis_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admissions, charges and length of stay by gender and race for each diagnosis."""
    return diagnoses.diagnosis_disparities(_stays(spark, data_dir))


def cluster_diagnosis_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled diagnosis descriptions under their most frequent spelling."""
    return spellings.cluster_diagnosis_spellings(_stays(spark, data_dir))


def monthly_admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly county admissions with year-over-year change and a rolling 12-month total."""
    return trends.monthly_admission_trend(
        *_read_discharge_location_tables(spark, data_dir)
    )


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily inpatient census per county and per active hospital for 2020 to 2022."""
    period = (date(2020, 1, 1), date(2022, 12, 31))
    return trends.daily_bed_census(
        *_read_discharge_location_tables(spark, data_dir), *period
    )


def diagnosis_average_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag average charges by county and diagnosis that have a small sample or high variance."""
    return charges.average_reliability(
        *_read_discharge_location_tables(spark, data_dir)
    )


def diagnosis_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles and p95 of charges, and median length of stay, per diagnosis."""
    return charges.diagnosis_charge_percentiles(_stays(spark, data_dir))


def high_charge_outlier_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays of moderate length whose charges are high outliers for their diagnosis."""
    return charges.high_charge_outliers(_stays(spark, data_dir))


def case_mix_adjusted_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's charges with those expected for its diagnosis and age mix."""
    return charges.case_mix_adjusted_charges(_stays(spark, data_dir))


def charge_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of charges from the most expensive 1%, 2%, etc. of stays."""
    return charges.charge_concentration(_stays(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, p90 and p99 of charges, per hospital and overall."""
    return estimates.charge_quantiles(_stays(spark, data_dir))


def approx_hospital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hospitals per diagnosis, by year and overall, from yearly sketches."""
    sketches = estimates.hospital_sketches(_stays(spark, data_dir))
    stored = publish_summary(
        create_trial_warehouse(spark, data_dir), "hospital_sketches", sketches
    )
    return estimates.hospital_counts(stored)


def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses that appear in at least 0.2% of staging rows, using bounded memory."""
    return estimates.frequent_diagnoses(read_table(spark, data_dir, "stg_discharges"))


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "discharges")


def _read_discharge_location_tables(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
