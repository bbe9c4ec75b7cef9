"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

RAW_VALUE_COLUMNS = (
    "county_code_raw",
    "county_name_raw",
    "facility_name_raw",
    "admission_date_raw",
    "discharge_date_raw",
    "length_of_stay_raw",
    "age_raw",
    "gender_raw",
    "race_ethnicity_raw",
    "primary_diagnosis_raw",
    "payer_raw",
    "total_charges_raw",
)
STAGING_TEXT_COLUMNS = ("source_row_id", *RAW_VALUE_COLUMNS)

# Business columns of a fact row, excluding row identifiers and audit timestamps.
STAY_VALUE_COLUMNS = (
    "facility_id",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "age",
    "gender",
    "race_ethnicity",
    "primary_diagnosis",
    "payer",
    "total_charges",
)

# Source lineage of a fact row, populated where available to the job that wrote it.
LINEAGE_COLUMNS = ("load_id", "file_name", "line_no", "received_at")

FACT_TABLE = "discharges"
# The fact table is partitioned by year and sorted within files on common filter columns.
YEAR_COLUMN = "admission_year"
FACT_SORT_COLUMNS = ("gender", "race_ethnicity", "admission_date")
WAREHOUSE_TABLES = ("counties", "facilities", "payers", FACT_TABLE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAGING_TEXT_SCHEMA = _build_schema(**dict.fromkeys(STAGING_TEXT_COLUMNS, TEXT))

SCHEMAS = {
    "stg_discharges": _build_schema(
        **dict.fromkeys(STAGING_TEXT_COLUMNS, TEXT), batch_no=INT, received_at=TIMESTAMP
    ),
    "discharge_file_lines": _build_schema(
        file_name=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    "counties": _build_schema(county_code=TEXT, county_name=TEXT, created_at=TIMESTAMP),
    "facilities": _build_schema(
        facility_id=BIGINT,
        facility_code=TEXT,
        facility_name=TEXT,
        county_code=TEXT,
        created_at=TIMESTAMP,
    ),
    "payers": _build_schema(payer_code=TEXT, display_name=TEXT, created_at=TIMESTAMP),
    "discharges": _build_schema(
        discharge_id=BIGINT,
        facility_id=BIGINT,
        admission_date=DATE,
        discharge_date=DATE,
        length_of_stay=INT,
        age=INT,
        gender=TEXT,
        race_ethnicity=TEXT,
        primary_diagnosis=TEXT,
        payer=TEXT,
        total_charges=MONEY,
        source_row_id=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "discharge_corrections": _build_schema(
        correction_id=BIGINT,
        discharge_id=BIGINT,
        corrected_at=TIMESTAMP,
        length_of_stay=INT,
        primary_diagnosis=TEXT,
        payer=TEXT,
        total_charges=MONEY,
    ),
    "facility_changes": _build_schema(
        change_id=BIGINT, change_kind=TEXT, facility_id=BIGINT, new_facility_id=BIGINT
    ),
    "county_changes": _build_schema(
        change_id=BIGINT, change_kind=TEXT, county_code=TEXT, new_county_code=TEXT
    ),
    "county_population": _build_schema(
        county_code=TEXT,
        census_year=INT,
        gender=TEXT,
        race_ethnicity=TEXT,
        age_band=TEXT,
        residents=BIGINT,
    ),
    "facility_name_pairs": _build_schema(
        pair_id=BIGINT,
        name_a=TEXT,
        name_b=TEXT,
        same_hospital=BooleanType(),
        reviewed_on=DATE,
    ),
}

STORED_FACT_SCHEMA = StructType([*SCHEMAS[FACT_TABLE], StructField(YEAR_COLUMN, INT)])
