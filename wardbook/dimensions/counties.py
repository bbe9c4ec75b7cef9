"""Build the county dimension from raw staging values."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.dimensions.seeds import seed_counties
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold, fold_literal, trim_to_null, remove_spaces
from wardbook.operators.grouping import max_row_per_key, merge_label_variants
from wardbook.vocabulary import UNKNOWN, UNKNOWN_CODE

COUNTY_COLUMNS = ("county_code_raw", "county_name_raw")
RAW_SOURCE_COLUMNS = (*COUNTY_COLUMNS, "facility_name_raw")
DERIVED_CODE_LENGTH = 6


def count_raw_sources(
    staging: DataFrame, columns: tuple[str, ...] = RAW_SOURCE_COLUMNS
) -> DataFrame:
    """Count the `staging_rows` for each distinct combination of raw county and facility.

    This is all that the dimensions need from staging, so a load scans it once for all of them.
    """
    return staging.groupBy(*columns).agg(F.count("*").alias("staging_rows"))


def derive_counties(raw_sources: DataFrame) -> DataFrame:
    """Return the distinct (code, name) pairs, deriving missing codes from the name."""
    code = trim_to_null("county_code_raw")
    name = trim_to_null("county_name_raw")
    derived_code = F.substring(F.upper(remove_spaces(name)), 1, DERIVED_CODE_LENGTH)
    cleaned = raw_sources.select(
        *alias_columns(
            county_code=F.coalesce(code, derived_code, F.lit(UNKNOWN_CODE)),
            county_name=F.coalesce(name, F.lit(UNKNOWN)),
            coded=code.isNotNull().cast("int"),
        ),
        "staging_rows",
    )
    pairs = merge_label_variants(
        cleaned, ["county_code", "county_name"], [], ["coded", "staging_rows"]
    )
    return pairs.selectExpr(
        "county_code", "county_name", "coded > 0 AS has_raw_code", "staging_rows"
    )


def upsert_counties(
    counties: DataFrame, raw_sources: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert incoming counties and return the full dimension with each row's `outcome`.

    Existing codes are updated with the incoming name, and new codes are inserted. Codes and names
    both stay unique: an incoming name that already belongs to another code is skipped. The
    fallback row is never updated.
    """
    join_keys = {"code_key": fold("county_code"), "name_key": fold("county_name")}
    existing = seed_counties(counties, run_time).withColumns(join_keys)
    deduped_by_name = (
        derive_counties(raw_sources)
        .withColumns(join_keys)
        .groupBy("name_key")
        .agg(
            F.expr(
                "min(struct(NOT has_raw_code, county_code, county_name, code_key)) AS best"
            )
        )
        .select("name_key", "best.county_code", "best.county_name", "best.code_key")
        .filter(
            (F.col("name_key") != fold_literal(UNKNOWN))
            & (F.col("code_key") != UNKNOWN_CODE)
        )
    )
    existing_names = existing.selectExpr("name_key AS held_name", "code_key AS holder")
    non_conflicting = deduped_by_name.join(
        existing_names, F.expr("name_key = held_name AND code_key <> holder"), "anti"
    )
    updates = max_row_per_key(
        non_conflicting,
        "code_key",
        alias_columns(
            new_name="county_name", new_code="county_code", new_key="name_key"
        ),
    )
    is_renamed = F.col("new_key") != F.col("name_key")
    is_inserted = F.coalesce("is_new", F.lit(True))
    name = F.coalesce(F.when(is_renamed, F.col("new_name")), "county_name", "new_name")
    outcome = (
        F.when(is_inserted, "inserted")
        .when(is_renamed, "renamed")
        .otherwise("unchanged")
    )
    merged_columns = {
        "county_code": F.coalesce("county_code", "new_code"),
        "county_name": name,
        "created_at": F.coalesce("created_at", F.lit(run_time)),
        "outcome": outcome,
    }
    joined = existing.join(updates, "code_key", "full")
    return joined.withColumns(merged_columns).select(*counties.columns, "outcome")
