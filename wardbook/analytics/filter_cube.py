"""Precompute dashboard views for every combination of the gender and race filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.measures import STAY_TOTALS, avg_charges, avg_los, stay_totals
from wardbook.dimensions.facilities import facility_counties
from wardbook.functions.arithmetic import percentage
from wardbook.functions.columns import alias_columns
from wardbook.operators.grouping import merge_label_variants
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import checkpoint


def filter_cube(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Build the diagnosis, payer and county views with each filter set to one label or disabled.

    A disabled filter has a null label and its `all_genders` or `all_races` flag set, to distinguish
    it from a stored null. Each view is aggregated before the filter combinations are exploded.
    """
    filter_cols = ["gender", "race_ethnicity"]
    agg_exprs = alias_columns(**stay_totals())
    diagnoses = stays.groupBy(
        *filter_cols, F.col("primary_diagnosis").alias("label")
    ).agg(*agg_exprs)
    # Payer and county have low cardinality, so aggregate them together and then unpivot.
    views = (
        lookup(stays, facility_counties(facilities, counties), "facility_id")
        .groupBy(*filter_cols, "payer", F.col("county_name").alias("county"))
        .agg(*agg_exprs)
        .unpivot(
            [*filter_cols, *STAY_TOTALS], ["payer", "county"], "view_name", "label"
        )
        .filter("view_name = 'payer' OR label IS NOT NULL")
        .unionByName(diagnoses.withColumn("view_name", F.lit("diagnosis")))
    )
    for flag_col, filter_col in (
        ("all_genders", "gender"),
        ("all_races", "race_ethnicity"),
    ):
        views = views.withColumn(flag_col, F.expr("explode(array(false, true))"))
        views = views.withColumn(
            filter_col, F.expr(f"if({flag_col}, NULL, {filter_col})")
        )
    group_cols = ["view_name", "all_genders", "all_races"]
    cube = checkpoint(
        merge_label_variants(views, [*filter_cols, "label"], group_cols, STAY_TOTALS)
    )
    selection_keys = [*group_cols, "gender_key", "race_ethnicity_key"]
    selection_totals = cube.groupBy(*selection_keys).agg(
        F.sum("admissions").alias("selected")
    )
    return lookup(cube, selection_totals, selection_keys, match_nulls=True).select(
        "view_name",
        "all_genders",
        "gender",
        "all_races",
        "race_ethnicity",
        "label",
        "admissions",
        percentage("admissions", "selected").alias("pct_of_selection"),
        avg_charges(),
        avg_los(),
    )
