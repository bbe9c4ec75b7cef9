"""Queries that show the output of each cleaning rule, with one row per staging row."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import read_table
from wardbook.staging import cleaning


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse admission and discharge dates in ISO or US format; other values become null."""
    return cleaning.clean_dates(_read_staging(spark, data_dir)).select(
        "source_row_id",
        "admission_date_raw",
        "discharge_date_raw",
        "admission_date",
        "discharge_date",
    )


def clean_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse length of stay, deriving it from the dates if the raw value is missing or invalid."""
    cleaned = cleaning.clean_length_of_stay(_read_staging(spark, data_dir))
    return cleaned.select(
        "source_row_id", "length_of_stay_raw", "length_of_stay", "stay_source"
    )


def clean_age_and_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each patient's age, accepting 0 to 120, and assign an age group."""
    cleaned = cleaning.clean_age(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "age_raw", "age", "age_group")


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text gender labels to Male, Female, Other or Unknown."""
    cleaned = cleaning.normalize_gender(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "gender_raw", "gender")


def normalize_race_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text race/ethnicity to one of eight labels using ordered substring rules."""
    cleaned = cleaning.normalize_race_ethnicity(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "race_ethnicity_raw", "race_ethnicity")


def normalize_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw payer labels to Medicare, Medicaid, Commercial, Other or Unknown."""
    cleaned = cleaning.normalize_payer(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "payer_raw", "payer")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim source ids and diagnoses, converting blank values to null."""
    cleaned = cleaning.clean_text(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "primary_diagnosis_raw", "primary_diagnosis")


def clean_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse charge strings with dollar signs and thousands separators into decimals."""
    cleaned = cleaning.clean_charges(_read_staging(spark, data_dir))
    return cleaned.select("source_row_id", "total_charges_raw", "total_charges")


def clean_discharge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to produce typed, standardised stays."""
    return cleaning.clean_rows(_read_staging(spark, data_dir)).select(
        *cleaning.CLEANED_COLUMNS
    )


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_discharges")
