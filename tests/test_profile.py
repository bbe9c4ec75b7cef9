"""Test that raw column profiling is exact when distributed across many tasks."""

from pyspark.sql import functions as F

from tests.made_up import records, collect_sorted_rows, table
from wardbook.quality import staging_reports


def test_column_profile_is_exact_with_bounded_partition_size(spark, capsys):
    rows = [(1, f"s{n}", " 7" if n % 3 else "") for n in range(3_000)]
    staging_df = table(
        spark, "stg_discharges", records("batch_no source_row_id age_raw", *rows)
    )
    profile_df = staging_reports.profile_columns(staging_df, rows_per_task=100)
    assert collect_sorted_rows(
        profile_df.filter("column_name IN ('age_raw', 'payer_raw', 'source_row_id')")
    ) == [
        (1, "age_raw", 3_000, 0, 1_000, 2_000, 2, 2, " 7", 2_000),
        (1, "payer_raw", 3_000, 3_000, 0, 0, 0, None, None, None),
        (1, "source_row_id", 3_000, 0, 0, 0, 3_000, 5, "s0", 1),
    ]
    value_counts_df = staging_reports._value_counts(staging_df, 100)
    assert (
        max(
            size
            for _, size in value_counts_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 150
    )
    # Shuffles inserted by the planner use a fixed partition count regardless of table size.
    value_counts_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
