"""Fast approximate aggregations using bounded-size sketches with known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold
from wardbook.schemas import MONEY

_PERCENTS = (50, 90, 99)


def charge_quantiles(stays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of charges per hospital and overall.

    Each estimate is an observed charge whose rank is off by at most `rank_error` * group size.
    """
    charged_stays = stays.filter("total_charges IS NOT NULL")
    quantiles = F.percentile_approx(
        F.col("total_charges").cast("double"),
        [percent / 100 for percent in _PERCENTS],
        round(1 / rank_error),
    )
    agg_exprs = alias_columns(charged_stays=F.count("*"), quantiles=quantiles)
    by_hospital = (
        charged_stays.groupBy("facility_id")
        .agg(*agg_exprs)
        .selectExpr("false AS is_overall", "*")
    )
    overall = (
        charged_stays.agg(*agg_exprs)
        .filter("charged_stays > 0")
        .selectExpr("true", "NULL", "*")
    )
    percentile_cols = {
        f"charges_p{percent}": F.col("quantiles")[index].cast(MONEY)
        for index, percent in enumerate(_PERCENTS)
    }
    return by_hospital.union(overall).withColumns(percentile_cols).drop("quantiles")


def hospital_sketches(stays: DataFrame, precision: int = 13) -> DataFrame:
    """Return admissions and a HyperLogLog sketch of hospitals per diagnosis and year.

    A sketch takes at most 2 ** `precision` bytes; the default has a standard error near 1%.
    """
    # Group by the normalised key up front, since merging sketches later would reduce accuracy.
    return (
        stays.dropna(subset=["facility_id", "admission_date"])
        .groupBy(
            *alias_columns(
                diagnosis_key=fold("primary_diagnosis"),
                admission_year=F.year("admission_date"),
            )
        )
        .agg(
            *alias_columns(
                primary_diagnosis=F.min("primary_diagnosis"),
                admissions=F.count("*"),
                hospitals=F.hll_sketch_agg("facility_id", precision),
            )
        )
    )


def hospital_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hospitals per diagnosis and year. A null year marks the all-years rollup."""
    all_years = sketches.groupBy("diagnosis_key").agg(
        *alias_columns(
            primary_diagnosis=F.min("primary_diagnosis"),
            admissions=F.sum("admissions"),
            hospitals=F.hll_union_agg("hospitals"),
        )
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "primary_diagnosis",
        "admission_year",
        "admissions",
        F.hll_sketch_estimate("hospitals").alias("hospital_count"),
    )


def frequent_diagnoses(staging: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return normalised raw diagnoses that make up at least `min_share` of non-blank values.

    The first pass uses a fixed number of counters per task to find heavy-hitter candidates, with
    no false negatives. The second pass counts only those candidates. Neither pass holds the long
    tail in memory, and the final counts are exact.
    """
    keys = staging.filter("trim(primary_diagnosis_raw) <> ''").select(
        fold(F.trim("primary_diagnosis_raw")).alias("key")
    )
    keys = keys.withColumn("key_hash", F.xxhash64("key"))
    candidates = keys.freqItems(["key_hash"], support=min_share / 2).first()[0]
    is_candidate = F.expr(
        f"key_hash IN ({', '.join(['NULL', *map('{}L'.format, candidates)])})"
    )
    counts = keys.groupBy(
        F.when(is_candidate, F.col("key")).alias("diagnosis_key")
    ).count()
    return (
        counts.withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", F.expr("sum(estimated_rows) OVER ()"))
        .filter("diagnosis_key IS NOT NULL")
        .filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
