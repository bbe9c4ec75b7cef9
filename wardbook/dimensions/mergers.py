"""Resolve chains of hospital mergers to the surviving facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.operators.graphs import resolve_chain_ends
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import checkpoint


def resolve_mergers(
    changes: DataFrame, facilities: DataFrame, stays: DataFrame
) -> DataFrame:
    """Map each facility to its surviving facility, with the merged system's size and admissions.

    A facility's latest valid merge request determines its successor. If requests form a cycle,
    the lowest id in the cycle survives and `ends_in_loop` flags the system for correction.
    """
    facility_ids = facilities.select("facility_id")
    merge_requests = changes.filter(
        "change_kind = 'merge' AND facility_id <> new_facility_id"
    )
    # Requests from nonexistent facilities need no filtering: no valid request points to them.
    successors = (
        lookup(
            merge_requests,
            facility_ids.toDF("new_facility_id"),
            "new_facility_id",
            "semi",
        )
        .groupBy("facility_id")
        .agg(F.max_by("new_facility_id", "change_id").alias("successor"))
    )
    members = checkpoint(
        facility_ids.join(
            resolve_chain_ends(successors), F.expr("facility_id = id"), "left"
        )
        .join(stays.groupBy("facility_id").count(), "facility_id", "left")
        .selectExpr(
            "facility_id",
            "coalesce(`end`, facility_id) AS surviving_facility_id",
            "coalesce(ends_in_loop, false) AS ends_in_loop",
            "coalesce(count, 0) AS own_admissions",
        )
    )
    system_totals = members.groupBy("surviving_facility_id").agg(
        *alias_columns(
            system_facilities=F.count("*"), system_admissions=F.sum("own_admissions")
        )
    )
    return lookup(members, system_totals, "surviving_facility_id")
