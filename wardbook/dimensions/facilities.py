"""Build the facility dimension from raw staging values, and look up facilities."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.dimensions.seeds import max_facility_id, seed_facilities
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold, fold_literal, trim_to_null, remove_spaces
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.grouping import max_row_per_key
from wardbook.operators.lookup import lookup
from wardbook.operators.ordering import number_rows
from wardbook.operators.packing import packed_lookup
from wardbook.operators.pinning import Pinned, pin
from wardbook.vocabulary import UNKNOWN, UNKNOWN_CODE, UNKNOWN_FACILITY

_MATCH_TIERS = ("name", "no_spaces", "fallback")


def map_facility_county(senders: DataFrame, counties: DataFrame) -> DataFrame:
    """Count the staging rows for each pair of facility name and resolved county."""
    pairs = (
        _resolve_county(senders, counties)
        .groupBy("name_key", "county")
        .agg(*alias_columns(name=F.min("name"), staging_rows=F.sum("staging_rows")))
    )
    # Each window partition has only one row per county reported for the facility.
    canonical_name = F.min("name").over(Window.partitionBy("name_key"))
    return pairs.select(
        *alias_columns(facility_name_clean=canonical_name, county_code_clean="county"),
        "staging_rows",
    )


def upsert_facilities(
    facilities: DataFrame, senders: DataFrame, counties: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert incoming facilities and return the full dimension with each row's `outcome`.

    `counties` must be upserted first. A facility reported in several counties gets the highest
    code, with the fallback ranked last. An existing facility keeps its id and spelling and is
    updated to that county; if several share the name, only the lowest id is updated. New
    facilities are assigned ids in name order.
    """

    def seed_dimension() -> tuple[DataFrame, int]:
        seeded = seed_facilities(facilities, run_time)
        return seeded, max_facility_id(seeded)

    tasks = {
        "seed": seed_dimension,
        "locate": partial(_resolve_county, senders, counties),
    }
    (existing, max_id), resolved_sources = run_concurrently(
        senders.sparkSession, tasks
    ).values()
    incoming = max_row_per_key(
        resolved_sources,
        "name_key",
        [(fold("county") != UNKNOWN_CODE).alias("is_located"), "county"],
        name=F.min("name"),
    )
    incoming_with_ids = number_rows(
        incoming.join(
            _min_facility_id_by_key(existing, fold("facility_name"), "name_key"),
            "name_key",
            "left",
        ),
        order=[F.isnotnull("facility_id"), "name"],
        name="new_id",
        after=max_id,
    )
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("county") != F.col("county_code"), "moved")
        .otherwise("unchanged")
    )
    updated = existing.join(
        incoming_with_ids.select("facility_id", "county"), "facility_id", "left"
    ).withColumns(
        {"county_code": F.coalesce("county", "county_code"), "outcome": outcome}
    )
    inserted = incoming_with_ids.filter("facility_id IS NULL").select(
        *alias_columns(
            facility_id="new_id", facility_name="name", county_code="county"
        ),
        *alias_columns(created_at=F.lit(run_time), outcome=F.lit("inserted")),
    )
    return updated.drop("is_new", "county").unionByName(
        inserted, allowMissingColumns=True
    )


def resolve_facility(
    staging: DataFrame, facilities: DataFrame, senders: DataFrame | None = None
) -> DataFrame:
    """Add `facility_id` and `match_tier`: match by name, then ignoring spaces, then fall back.

    Each distinct raw name is matched once, so the staging rows need only one join. Pass `senders`
    (the output of `count_raw_sources`) to avoid scanning staging for those names.
    """
    raw_names = (
        (staging if senders is None else senders).select("facility_name_raw").distinct()
    )
    name_key = fold("facility_name")
    ids_by_name = _min_facility_id_by_key(facilities, name_key, "name_key", "by_name")
    ids_by_spaceless_name = _min_facility_id_by_key(
        facilities, remove_spaces(name_key), "tight_key", "by_letters"
    )
    tier = (
        F.when(F.isnotnull("by_name"), "name")
        .when(F.isnotnull("by_letters"), "no_spaces")
        .otherwise("fallback")
    )
    matches = (
        raw_names.withColumn("name_key", fold(trim_to_null("facility_name_raw")))
        .withColumn("tight_key", remove_spaces("name_key"))
        .join(ids_by_name, "name_key", "left")
        .join(ids_by_spaceless_name, "tight_key", "left")
        .select(
            "facility_name_raw",
            F.coalesce("by_name", "by_letters", fallback_facility(facilities)).alias(
                "facility_id"
            ),
            tier.alias("match_tier"),
        )
    )
    return _with_matches(staging, pin(matches))


def fallback_facility(facilities: DataFrame) -> Column:
    """Return the fallback (unknown) facility's id as a scalar subquery; null if it is absent."""
    fallbacks = facilities.filter(
        fold("facility_name") == fold_literal(UNKNOWN_FACILITY)
    )
    return fallbacks.agg(F.min("facility_id")).scalar()


def facility_counties(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Map each `facility_id` to its `county_name`, dropping facilities with no matching county.

    The county table is small, so Spark broadcasts it automatically based on its size.
    """
    code_key = fold("county_code").alias("code_key")
    return (
        facilities.select("facility_id", code_key)
        .join(counties.select("county_name", code_key), "code_key")
        .select("facility_id", "county_name")
    )


def with_county(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Add `county_name`, dropping stays with no matching facility or county."""
    return lookup(
        stays, facility_counties(facilities, counties), "facility_id", "inner"
    )


def _with_matches(staging: DataFrame, matches: Pinned) -> DataFrame:
    """Join `matches` on the raw name, using a packed numeric lookup if too large to broadcast."""
    if matches.fits_broadcast:
        return lookup(staging, matches, "facility_name_raw", match_nulls=True)
    tiers = F.array(*map(F.lit, _MATCH_TIERS))
    tier = F.col("match_tier")
    encoded = matches.rows.withColumn(
        "match_tier", F.array_position(tiers, tier).cast("tinyint")
    )
    matched = packed_lookup(
        staging, replace(matches, rows=encoded), "facility_name_raw"
    )
    return matched.withColumn("match_tier", F.element_at(tiers, tier.cast("int")))


def _resolve_county(senders: DataFrame, counties: DataFrame) -> DataFrame:
    """Resolve `county` by code, then by name, for source rows that have a facility name."""
    county_lookup = pin(
        counties.select(
            "county_code",
            *alias_columns(
                code_key=fold("county_code"), county_key=fold("county_name")
            ),
        ),
        fallback=F.min(F.when(F.col("code_key") == UNKNOWN_CODE, F.col("county_code"))),
    )
    join_keys = {
        "name_key": fold("name"),
        "code_key": fold(trim_to_null("county_code_raw")),
        "county_key": fold(F.coalesce(trim_to_null("county_name_raw"), F.lit(UNKNOWN))),
    }
    county = F.coalesce(
        "by_code", "by_name", F.lit(county_lookup.metrics["fallback"] or UNKNOWN_CODE)
    )
    return (
        senders.withColumn("name", F.trim("facility_name_raw"))
        .filter("name <> ''")
        .withColumns(join_keys)
        .transform(
            lookup,
            county_lookup.renamed(code_key="code_key", by_code="county_code"),
            "code_key",
        )
        .transform(
            lookup,
            county_lookup.renamed(county_key="county_key", by_name="county_code"),
            "county_key",
        )
        .select("name", "name_key", county.alias("county"), "staging_rows")
    )


def _min_facility_id_by_key(
    facilities: DataFrame, key: Column, key_alias: str, id_alias: str = "facility_id"
) -> DataFrame:
    return facilities.groupBy(key.alias(key_alias)).agg(
        F.min("facility_id").alias(id_alias)
    )
