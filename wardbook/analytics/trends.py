"""Admissions and occupied beds per county over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.dimensions.facilities import facility_counties, with_county
from wardbook.functions.arithmetic import percentage, rounded_ratio
from wardbook.functions.columns import alias_columns
from wardbook.functions.dates import explode_date_range


def monthly_admission_trend(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute monthly admissions per county, year-over-year change and a trailing 12-month total.

    The windows use range frames over calendar months, so months without stays need no gap filling.
    """
    monthly_admissions = (
        with_county(stays.filter("admission_date IS NOT NULL"), facilities, counties)
        .groupBy(
            "county_name", F.trunc("admission_date", "month").alias("admission_month")
        )
        .agg(F.count("*").alias("admissions"))
    )
    month_number = F.year("admission_month") * 12 + F.month("admission_month")
    county_window = Window.partitionBy("county_name").orderBy(month_number)
    prior_year = F.zeroifnull(
        F.sum("admissions").over(county_window.rangeBetween(-12, -12))
    )
    yoy_change = F.expr("admissions - prior_year_admissions")
    return (
        monthly_admissions.withColumn("prior_year_admissions", prior_year)
        .withColumn("pct_change", percentage(yoy_change, "prior_year_admissions"))
        .withColumn(
            "trailing_12_months",
            F.sum("admissions").over(county_window.rangeBetween(-11, 0)),
        )
    )


def daily_bed_census(
    stays: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count inpatients and active hospitals for every county and day in the date range.

    A stay occupies a bed from admission through the day before discharge. Each stay produces a +1
    and a -1 event instead of a row per day, and running sums give the census. A hospital likewise
    gets +1 when it becomes occupied and -1 when it empties, so the distinct hospital count is also
    a running sum. Window partitions hold at most one row per day in the range.
    """
    stay_intervals = stays.filter("admission_date < discharge_date").select(
        "facility_id",
        F.greatest("admission_date", F.lit(start_date)).alias("arrival"),
        F.col("discharge_date").alias("departure"),
    )
    occupied_beds = F.sum("arrived").over(
        Window.partitionBy("facility_id").orderBy("census_date")
    )
    daily_deltas = (
        stay_intervals.filter("arrival < departure")
        .selectExpr(
            "facility_id",
            "stack(2, arrival, 1, departure, -1) AS (census_date, arrived)",
        )
        .filter(F.col("census_date") <= end_date)
        .groupBy("facility_id", "census_date")
        .agg(F.sum("arrived").alias("arrived"))
        .withColumn("occupied", occupied_beds)
        .withColumn("opened", F.expr("int(occupied > 0) - int(occupied - arrived > 0)"))
        .join(facility_counties(facilities, counties), "facility_id")
        .select("county_name", "census_date", "arrived", "opened")
    )
    date_spine = counties.select(
        "county_name", explode_date_range(start_date, end_date), F.lit(0), F.lit(0)
    )
    running_window = Window.partitionBy("county_name").orderBy("census_date")
    return (
        daily_deltas.union(date_spine)
        .groupBy("county_name", "census_date")
        .agg(*alias_columns(arrived=F.sum("arrived"), opened=F.sum("opened")))
        .select(
            "county_name",
            "census_date",
            F.sum("arrived").over(running_window).alias("patients"),
            F.sum("opened").over(running_window).alias("active_hospitals"),
        )
        .withColumn(
            "patients_per_hospital", rounded_ratio("patients", "active_hospitals", 2)
        )
    )
