"""Check that each query with a reference SQL definition returns exactly the same result."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_reference_sql
from tests.made_up import generate_edge_case_tables, write_tables
from wardbook.queries.catalog import get_all_queries, has_sql_definition
from wardbook.schemas import SCHEMAS

QUERIES = get_all_queries()

# Queries that assign arbitrary ids to new stays, mapped to (reference SQL name, new-row predicate).
QUERIES_WITH_NEW_IDS = {
    "clean_and_load_discharges": ("loaded_stays", "is_new"),
    "upsert_resubmitted_discharges": ("upserted_stays", "outcome = 'inserted'"),
    "stream_load_discharges": ("streamed_stays", "true"),
}

# Queries whose output doesn't flag new stays, so ids are excluded from the comparison.
QUERIES_WITHOUT_IDS = {
    "maintain_fact_by_year": "maintained_stays",
    "audit_fact_writes": "audited_stays",
}

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql_definition(name)] + [
    *QUERIES_WITH_NEW_IDS,
    *QUERIES_WITHOUT_IDS,
]


@pytest.fixture(scope="module")
def unseeded_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("unseeded"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []), files=1
    )


def assert_query_matches_reference(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_NEW_IDS:
        name, is_new_expr = QUERIES_WITH_NEW_IDS[name]
        id_rows = result.selectExpr("discharge_id", is_new_expr).collect()
        new_ids = [discharge_id for discharge_id, is_new in id_rows if is_new]
        max_existing_id = max(
            (discharge_id for discharge_id, is_new in id_rows if not is_new), default=0
        )
        assert len(set(new_ids)) == len(new_ids)
        assert all(discharge_id > max_existing_id for discharge_id in new_ids)
        result = result.withColumn(
            "discharge_id", F.expr(f"if({is_new_expr}, NULL, discharge_id)")
        )
    if name in QUERIES_WITHOUT_IDS:
        name = QUERIES_WITHOUT_IDS[name]
        result = result.drop("discharge_id")
    assert_matches_reference_sql(result, name, data_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_reference(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_case_tables(spark, awkward_dir, name):
    assert_query_matches_reference(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["clean_and_load_discharges", "assign_discharge_ids", "cluster_facility_names"],
)
def test_matches_reference_when_shuffle_output_is_lost(
    spark, sample_dir, without_broadcast, failing_executors, name
):
    assert_query_matches_reference(spark, name, sample_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_without_fallback_rows_or_broadcasts(
    spark, unseeded_dir, without_broadcast, name
):
    assert_query_matches_reference(spark, name, unseeded_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_query_matches_reference(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).count() == (
            25 if name == "create_warehouse" else 0
        )
