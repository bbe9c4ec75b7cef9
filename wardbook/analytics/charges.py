"""Charge distributions by stay, diagnosis and hospital, computed without approximation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.dimensions.facilities import with_county
from wardbook.functions.arithmetic import to_cents, comoment, ratio
from wardbook.functions.columns import alias_columns
from wardbook.functions.labels import age_group
from wardbook.functions.text import fold
from wardbook.operators.grouping import totals_by_label
from wardbook.operators.lookup import join_on, lookup
from wardbook.operators.percentiles import exact_percentiles
from wardbook.operators.pinning import checkpoint
from wardbook.schemas import MONEY_TOTAL

_DIAGNOSIS_KEY = "primary_diagnosis_key"

# Bucket width in dollars. Each bucket holds at most 100,000 distinct amounts.
_BUCKET_WIDTH = 1_000
# Log-scale buckets, each 0.1% wide. Fewer than 28,000 cover one cent to the maximum amount.
_BUCKETS_PER_LOG_UNIT = 1_000


def diagnosis_charge_percentiles(stays: DataFrame) -> DataFrame:
    """Return charge percentiles (25, 50, 75, 95) and median length of stay per diagnosis."""
    specs = {
        f"charges_p{percent}": ("total_charges", percent)
        for percent in (25, 50, 75, 95)
    }
    specs["los_p50"] = ("length_of_stay", 50)
    percentiles = exact_percentiles(
        _with_diagnosis_key(stays), _DIAGNOSIS_KEY, specs, _BUCKET_WIDTH
    )
    diagnoses = totals_by_label(stays, ["primary_diagnosis"], admissions=F.count("*"))
    return join_on(diagnoses, percentiles, [_DIAGNOSIS_KEY], "left").select(
        "primary_diagnosis", "admissions", *specs
    )


def high_charge_outliers(stays: DataFrame, min_stays: int = 30) -> DataFrame:
    """Return high-charge outliers per diagnosis that are not explained by a long stay.

    An outlier has charges above Q3 + 1.5 * IQR and a length of stay at or below Q3. Diagnoses with
    fewer than `min_stays` complete records are skipped because their quartiles are unreliable.
    """
    required_cols = ["primary_diagnosis", "length_of_stay", "total_charges"]
    complete_stays = _with_diagnosis_key(stays.dropna(subset=required_cols))
    specs = {
        "low": ("total_charges", 25),
        "high": ("total_charges", 75),
        "los_limit": ("length_of_stay", 75),
    }
    thresholds = exact_percentiles(
        complete_stays, _DIAGNOSIS_KEY, specs, _BUCKET_WIDTH, min_stays
    )
    thresholds = thresholds.selectExpr(
        _DIAGNOSIS_KEY, "high + 1.5 * (high - low) AS fence", "los_limit"
    )
    return (
        lookup(complete_stays, thresholds, _DIAGNOSIS_KEY, "inner")
        .filter("total_charges > fence AND length_of_stay <= los_limit")
        .selectExpr(
            "discharge_id",
            "facility_id",
            *required_cols,
            "double(fence) AS charges_limit",
            "los_limit",
        )
    )


def average_reliability(
    stays: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    min_stays: int = 30,
    max_relative_error: float = 0.1,
) -> DataFrame:
    """Return mean charges and standard error per county and diagnosis, flagging unstable means."""
    charged_stays = with_county(
        stays.filter("total_charges IS NOT NULL"), facilities, counties
    )
    totals = totals_by_label(
        charged_stays.withColumn("cents", to_cents("total_charges")),
        ["primary_diagnosis"],
        ["county_name"],
        charged_stays=F.count("*"),
        cents=F.sum("cents"),
        squares=F.expr("sum(cents * cents)"),
    )
    count = F.col("charged_stays")
    variance = ratio(comoment("charged_stays", "cents", "cents", "squares"), count - 1)
    mean = ratio("cents", count)
    std_error = F.sqrt(variance / count)
    return totals.select(
        "county_name",
        "primary_diagnosis",
        "charged_stays",
        *alias_columns(
            avg_charges=mean / 100,
            std_error=std_error / 100,
            is_unstable=(count < max(min_stays, 2))
            | (std_error > F.abs(mean) * max_relative_error),
        ),
    )


def case_mix_adjusted_charges(stays: DataFrame) -> DataFrame:
    """Return each hospital's ratio of observed to expected charges.

    Expected charges use the overall mean for each diagnosis and age band.
    """
    charged_stays = _with_diagnosis_key(
        stays.dropna(subset=["facility_id", "total_charges"])
    )
    charged_stays = charged_stays.withColumn("age_band", age_group("age"))
    stratum_keys = [_DIAGNOSIS_KEY, "age_band"]
    agg_exprs = {"stays": F.count("*"), "paid": F.sum("total_charges")}
    strata = totals_by_label(
        charged_stays, ["primary_diagnosis"], ["age_band"], **agg_exprs
    )
    stratum_means = strata.select(
        *stratum_keys, ratio("paid", "stays").alias("expected")
    )
    return (
        lookup(charged_stays, stratum_means, stratum_keys, match_nulls=True)
        .groupBy("facility_id")
        .agg(
            *alias_columns(
                stays=F.count("*"),
                observed_charges=F.sum("total_charges"),
                expected_charges=F.sum("expected"),
            )
        )
        .withColumn("charges_ratio", ratio("observed_charges", "expected_charges"))
    )


def charge_concentration(stays: DataFrame, bands: int = 100) -> DataFrame:
    """Aggregate stays with positive charges into quantile bands, highest charges first.

    The first pass aggregates narrow buckets of amounts, most of which fall within a single band.
    The second pass counts each distinct amount in the few buckets that span a band boundary and
    splits ties across the boundary arithmetically. Only aggregated rows are shuffled.
    """

    def build_band_expr(position: str) -> str:
        return f"int(({bands} * ({position}) + all_stays - 1) DIV all_stays)"

    first_band = build_band_expr("above + 1")
    last_band = build_band_expr("above + stays")
    bucketed_charges = stays.filter("total_charges > 0").select(
        F.col("total_charges").alias("amount"),
        F.floor(F.log("total_charges") * _BUCKETS_PER_LOG_UNIT).alias("bucket"),
    )
    buckets = checkpoint(
        bucketed_charges.groupBy("bucket")
        .agg(
            *alias_columns(stays=F.count("*"), paid=F.sum("amount")),
            *alias_columns(low=F.min("amount"), high=F.max("amount")),
        )
        .selectExpr(
            "*",
            "sum(stays) OVER (ORDER BY bucket DESC) - stays AS above",
            "sum(stays) OVER () AS all_stays",
        )
    )
    single_band_buckets = buckets.filter(f"{first_band} = {last_band}")
    boundary_buckets = buckets.filter(f"{first_band} < {last_band}").select(
        "bucket", "above", "all_stays"
    )
    band_overlap_expr = (
        f"least(above + stays, cost_band * all_stays DIV {bands})"
        f" - greatest(above, (cost_band - 1) * all_stays DIV {bands})"
    )
    running_count = F.sum("stays").over(
        Window.partitionBy("bucket").orderBy(F.desc("amount"))
    )
    # Safe to broadcast: there are fewer boundary buckets than bands.
    boundary_splits = (
        bucketed_charges.join(F.broadcast(boundary_buckets), "bucket")
        .groupBy(*boundary_buckets.columns, "amount")
        .agg(F.count("*").alias("stays"))
        .withColumn("above", F.col("above") + running_count - F.col("stays"))
        .withColumn(
            "cost_band", F.expr(f"explode(sequence({first_band}, {last_band}))")
        )
        .withColumn("stays", F.expr(band_overlap_expr))
        .filter("stays > 0")
    )
    band_totals = (
        single_band_buckets.selectExpr(
            f"{first_band} AS cost_band", "stays", "low", "high", "paid"
        )
        .union(
            boundary_splits.selectExpr(
                "cost_band", "stays", "amount", "amount", "amount * stays"
            )
        )
        .groupBy("cost_band")
        .agg(
            *alias_columns(
                stays=F.sum("stays"),
                min_charges=F.min("low"),
                max_charges=F.max("high"),
            ),
            F.sum("paid").cast(MONEY_TOTAL).alias("total_charges"),
        )
    )
    running_window = Window.orderBy("cost_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    charges_sum = F.sum("total_charges")
    return band_totals.withColumn(
        "cumulative_pct",
        ratio(charges_sum.over(running_window), charges_sum.over(full_window)) * 100,
    )


def _with_diagnosis_key(stays: DataFrame) -> DataFrame:
    return stays.withColumn(_DIAGNOSIS_KEY, fold("primary_diagnosis"))
