"""Test data and helpers. All texts are synthetic, including the corrupt and offensive ones."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.llm.queries import sql_definition
from wardbook.llm.tables import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "Ünï\N{NO-BREAK SPACE}cöde 病院 \N{FACE WITH THERMOMETER} e\N{COMBINING ACUTE ACCENT}\0",
    "z" * 70_000,
    " ".join(f"long{i % 7_919}" for i in range(250_000)),
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioulmnrst"
) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    return frame(
        spark, "doc_id long, text string", list(zip(ids or range(len(texts)), texts))
    )


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "a.`b"]}
    )


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named query's reference SQL against the given tables in DuckDB."""
    with duckdb.connect() as conn:
        for table_name, df in tables.items():
            conn.register(table_name, df.toArrow())
        return conn.sql(sql_definition(name)).to_arrow_table()


def write_corpus_tables(spark: SparkSession, data_dir, **tables: DataFrame) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        df = tables[name] if name in tables else frame(spark, schema, [])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
