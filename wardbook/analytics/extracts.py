"""Build the five dashboard extracts in three groups, each scanning the stays once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.demographics import demographic_breakdown, payer_mix
from wardbook.analytics.diagnoses import DIAGNOSIS, TOP_DIAGNOSES, rank_diagnoses
from wardbook.analytics.geography import county_burden, top_per_county
from wardbook.analytics.measures import STAY_TOTALS, stay_totals
from wardbook.dimensions.facilities import facility_counties
from wardbook.operators.grouping import merge_label_variants, totals_by_label
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import checkpoint

Extracts = dict[str, DataFrame]

EXTRACT_NAMES = (
    "diagnosis_ranking",
    "county_burden",
    "demographic_breakdown",
    "payer_mix",
    "top_diagnoses_by_county",
)


def hospital_extracts(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> Extracts:
    return {"county_burden": county_burden(stays, facilities, counties)}


def patient_extracts(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> Extracts:
    counts = checkpoint(stays.groupBy("gender", "race_ethnicity", "payer").count())
    return {
        "demographic_breakdown": demographic_breakdown(counts, F.col("count")),
        "payer_mix": payer_mix(counts, F.col("count")),
    }


def diagnosis_extracts(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> Extracts:
    stays_with_county = lookup(
        stays, facility_counties(facilities, counties), "facility_id"
    )
    by_county = checkpoint(
        totals_by_label(stays_with_county, DIAGNOSIS, ["county_name"], **stay_totals())
    )
    overall = merge_label_variants(by_county, DIAGNOSIS, [], STAY_TOTALS)
    return {
        "diagnosis_ranking": rank_diagnoses(overall, TOP_DIAGNOSES),
        "top_diagnoses_by_county": top_per_county(
            by_county.filter("county_name IS NOT NULL")
        ),
    }


EXTRACT_GROUPS = (hospital_extracts, patient_extracts, diagnosis_extracts)
