"""Parse numbered CSV lines into staging rows, using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.csv_lines import (
    unescape_field,
    split_fields,
    strip_byte_order_mark,
)
from wardbook.operators.lookup import lookup
from wardbook.operators.projection import computed_once
from wardbook.schemas import STAGING_TEXT_COLUMNS

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines after each file's header, with `line_status` and the staging columns added.

    The status is the first match among no_header, empty, repeated_header, malformed and ok.
    Only ok lines are populated; empty fields and columns missing from the file are null.
    """
    status = (
        F.when(F.isnull("field_count"), "no_header")
        .when(F.expr("line_text = ''"), "empty")
        .when(F.expr("line_text = header_text"), "repeated_header")
        .when(F.expr("array_size(fields) = field_count"), "ok")
        .otherwise("malformed")
    )
    field_exprs = {
        name: F.expr(f"get(fields, positions[{index}])")
        for index, name in enumerate(STAGING_TEXT_COLUMNS)
    }
    values = (
        F.when(F.col(name) != "", unescape_field(name)).alias(name)
        for name in field_exprs
    )
    return (
        lookup(lines_df.filter("line_no <> 1"), _parse_headers(lines_df), "file_name")
        .transform(computed_once, {"fields": split_fields("line_text")})
        .withColumn("line_status", status)
        .withColumn("fields", F.expr("if(line_status = 'ok', fields, NULL)"))
        .withColumns(field_exprs)
        .select(*LINE_COLUMNS, "line_status", *values)
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return staging column positions per file: -1 if missing, null if the header is malformed."""
    column_names = F.transform(
        split_fields(strip_byte_order_mark("line_text")),
        lambda field: F.lower(F.trim(field)),
    )
    positions = (
        f"int(array_position(names, '{name}')) - 1" for name in STAGING_TEXT_COLUMNS
    )
    return (
        lines_df.filter("line_no = 1")
        .withColumn("names", column_names)
        .selectExpr(
            "file_name",
            "line_text AS header_text",
            "array_size(names) AS field_count",
            f"array({', '.join(positions)}) AS positions",
        )
    )
