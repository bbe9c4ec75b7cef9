"""Tests for grouping facilities into hospital systems, using synthetic names."""

from tests.made_up import records, collect_sorted_rows, table
from wardbook.dimensions.duplicates import cluster_facilities
from wardbook.dimensions.systems import group_into_systems
from wardbook.sources.tables import read_table


def test_groups_campuses_abbreviations_typos_and_renames_into_one_system(spark):
    systems = [
        [
            "St. Alder General Hospital",
            "Saint Alder Gen. Hosp.",
            "St Alder General Hospital Campus 2",
            "St. Alder General Hospital - Riverside Division",
            "St. Aldeer Genral Hospital",
            "The St. Alder Medical Center, Inc.",
        ],
        [
            "Mount Birch Infirmary",
            "Mt Birch Infirmary North Campus",
            "Mt Birch Infirmary - Docks",
        ],
        ["St. Cedar Hospital", "S. Cedarr Hospital"],
        ["Clinic 12"],
        ["Clinic 13"],
        ["General Hospital"],
        ["Community Medical Center"],
        ["--"],
        ["..."],
    ]
    expected = [
        (name, "01", system[0], len(system)) for system in systems for name in system
    ]
    expected.append(("Mount Birch Infirmary", "02", "Mount Birch Infirmary", 1))
    rows = [
        (facility_id, name, county)
        for facility_id, (name, county, *_) in enumerate(expected)
    ]
    facilities = table(
        spark, "facilities", records("facility_id facility_name county_code", *rows)
    )
    columns = "facility_name county_code system_name system_facilities"
    assert collect_sorted_rows(group_into_systems(facilities), columns) == sorted(
        expected
    )


def test_name_clusters_are_not_split_across_systems(spark, sample_dir):
    facilities = read_table(spark, sample_dir, "facilities")
    joined = cluster_facilities(facilities).join(
        group_into_systems(facilities), "facility_id"
    )
    pairs = collect_sorted_rows(joined, "cluster_id system_id")
    assert len(pairs) == facilities.count()
    assert len(set(dict(pairs).values())) < len(dict(pairs)) == len(set(pairs))
