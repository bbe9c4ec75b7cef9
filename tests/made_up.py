"""Input tables for tests. All patients, hospitals and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.plans.setup import adopt_tables
from wardbook.schemas import SCHEMAS, STAGING_TEXT_COLUMNS, WAREHOUSE_TABLES
from wardbook.sources.warehouse import Warehouse

DEFAULT_TIMESTAMP = datetime(2019, 1, 1, tzinfo=timezone.utc)
NOW = datetime(2024, 1, 1, tzinfo=timezone.utc)

_DEFAULTS = {
    "created_at": DEFAULT_TIMESTAMP,
    "received_at": DEFAULT_TIMESTAMP,
    "batch_no": 1,
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema; missing fields use `_DEFAULTS` or are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([{**_DEFAULTS, **row} for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(base_dir: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    for name, rows in tables.items():
        (base_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            path = base_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(arrow_table(name, rows[part::files]), path)
    return str(base_dir)


def create_test_warehouse(
    spark: SparkSession, base_dir: Path, **tables: list[dict]
) -> Warehouse:
    """Create a warehouse from the given rows, three files per table; other tables are empty."""
    input_dir = write_tables(
        base_dir / "given", {**dict.fromkeys(WAREHOUSE_TABLES, []), **tables}
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    adopt_tables(warehouse, input_dir)
    return warehouse


def collect_sorted_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    values = df.select(*columns.split()).toArrow().to_pydict().values()
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


_BLANKS = [None, "", "  "]
_COUNTIES = [("01", "Alder"), ("bí", "Birch Hollow"), ("03", "Cédar"), ("04", "Idle")]
_HOSPITALS = [
    "Alder General",
    "ALDER GÉNERAL",
    "AlderGeneral",
    "Alder Genral",
    "Aldr Gnrl",
    "Alder General Campus 1",
    "Alder General Campus 2",
    "St. Mary",
    "St Mary",
    "St Mark",
    " St Mary",
    "Больница №1",
    "БОЛЬНИЦА 1",
    "--",
    "...",
    "A",
    "B",
]
_DIAGNOSES = [
    "Sepsis",
    "SEPSIS",
    "Sépsis",
    "Se\N{COMBINING ACUTE ACCENT}psis",
    "Sepsis\t",
    "Sepsi",
    "Seps",
    "Asthma",
    "asthma",
    'Fracture, "open"',
    "Burn grade 1",
    "Burn grade 2",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{FACE WITH THERMOMETER}",
    "x" * 255,
    "é" * 256,
    "",
    None,
]
_RAW_VALUES = {
    "county_code_raw": ["01", " 01 ", "1", "BI", "03", "77", "78", "unk", *_BLANKS * 2],
    "county_name_raw": [
        *(
            "Alder",
            "ALDER ",
            "Birch Hollow",
            "Birch Heights",
            "Cedar",
            "New Cedar",
            "Washington",
        ),
        *("Washing Creek", "St. Élmo", "unknown", *_BLANKS),
    ],
    "facility_name_raw": [
        *_HOSPITALS,
        "Al der General",
        "New One",
        "new öne ",
        *_BLANKS,
    ],
    "length_of_stay_raw": [
        "3",
        "0",
        "-3",
        "120 +",
        "4.9",
        "\t7",
        "+2",
        "65535",
        "65536",
        "x",
        None,
    ],
    "age_raw": [
        "0",
        "17",
        "18",
        "41.7",
        "65",
        "120",
        "121",
        "-5",
        "90+",
        "<1",
        "9" * 22,
        *_BLANKS,
    ],
    "gender_raw": [
        "M",
        " male ",
        "Fémale",
        "f",
        "F\t",
        "Non Binary",
        "nonbinary",
        "O",
        *_BLANKS,
    ],
    "race_ethnicity_raw": [
        *(
            "Whíte",
            "Non-Hispanic White",
            "Caucasian",
            "African American",
            "Black Hispanic",
        ),
        *(
            "Native Hawaiian",
            "Pacific Islander",
            "american  indian",
            "Latino",
            "Unknown",
            "\t",
        ),
        *_BLANKS,
    ],
    "primary_diagnosis_raw": [*_DIAGNOSES, " Sepsis ", "  "],
    "payer_raw": [
        "medicare",
        " Médicaid ",
        "hmo",
        "Self-Pay",
        "unknown",
        "Plan é",
        "plan E",
        *_BLANKS,
    ],
    "total_charges_raw": [
        *(
            "$1,234.50",
            " $ 5 ",
            "1.005",
            "-1.005",
            "-0.004",
            "1.2E+04",
            ".5",
            "5.",
            "(5.00)",
        ),
        *("5 USD", "9999999999.99", "9999999999.995", "$", "NaN", "1e400", *_BLANKS),
    ],
}
_RAW_DATES = [
    *(
        "2023-01-05",
        "2023-1-9",
        "01/08/2023",
        " 3/1/2023 ",
        "2023-02-29",
        "2024-02-29",
        "1/5/23",
    ),
    *(
        "13/01/2023",
        "2023-01-05 10:00",
        "0000-01-01",
        "1582-10-10",
        "1900-01-01",
        "2203-05-06",
    ),
    *("2023-01-05\n", *_BLANKS),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with ties, nulls, duplicates, spelling variants and conflicting changes.

    The data is skewed: a third of rows share one hospital and diagnosis. Even seeds omit the fallback rows.
    """
    rng = random.Random(seed)
    choice = rng.choice
    has_fallbacks = seed % 2 == 1

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def generate_timestamp(year: int) -> datetime:
        return datetime(year, 1, 1, tzinfo=timezone.utc) + timedelta(
            hours=choice([0, 1, 23, 1_585])
        )

    def generate_correctable_fields() -> dict:
        amounts = ["0", "-5.01", "100.00", "100.01", "9999999999.99"]
        amount = choice(
            [None, choice(amounts), *[f"{rng.lognormvariate(8, 1):.2f}"] * 8]
        )
        return {
            "length_of_stay": choice([None, -1, 0, 1, 1, 2, 3, 8, 9, 65_535, 70_000]),
            "primary_diagnosis": skewed_choice(_DIAGNOSES),
            "payer": choice(
                [
                    "Medicare",
                    "medicare",
                    "Medicaid",
                    "Other",
                    "Unknown",
                    "HMO",
                    "",
                    None,
                ]
            ),
            "total_charges": amount and Decimal(amount),
        }

    counties = [*_COUNTIES, *[("unk", "UNKNOWN")] * has_fallbacks]
    facility_names = [
        *_HOSPITALS * 2,
        *["unknown facility", "Unknown Facility"] * has_fallbacks,
    ]
    facility_ids = rng.sample(range(1, 90), len(facility_names))
    county_codes = ["01", "01", "01", "BI", "bí", "03", "99", "UNK"]

    discharges = []
    for discharge_id in rng.sample(range(1, 2_000), 700):
        admitted = choice(
            [None, date(1900, 1, 1), date(2021, 11, 15), date(2022, 2, 15)]
        )
        if rng.random() < 0.8:
            admitted = date(2019, 12, 20) + timedelta(days=rng.randrange(1_120))
        stay_days = choice([None, -2, 0, 1, 5, 40])
        discharge = {
            "facility_id": skewed_choice(
                [*facility_ids[:-6], *facility_ids[-2:], 999, None]
            ),
            "admission_date": admitted,
            "discharge_date": (
                None
                if None in (admitted, stay_days)
                else admitted + timedelta(stay_days)
            ),
            "age": choice([None, -1, 0, 17, 18, 29, 30, 44, 45, 64, 65, 120, 121]),
            "gender": choice(
                ["Female", "Female", "FEMALE", "Male", "unknown", "Not disclosed", None]
            ),
            "race_ethnicity": choice(
                ["Hispanic/Latino", "White", "whíte", "Unknown", None]
            ),
            "source_row_id": choice(
                [None, "", " 1", "y" * 65, *[str(rng.randrange(300))] * 6]
            ),
            **generate_correctable_fields(),
        }
        if discharges and rng.random() < 0.1:
            discharge = choice(discharges[:20])
        audit = {
            "created_at": generate_timestamp(choice([2021, 2022])),
            "updated_at": choice([None, DEFAULT_TIMESTAMP]),
        }
        discharges.append({**discharge, "discharge_id": discharge_id, **audit})

    staging = [
        {
            **{name: skewed_choice(values) for name, values in _RAW_VALUES.items()},
            "source_row_id": choice(
                [*_BLANKS, "1 ", *[str(rng.randrange(200, 400))] * 8]
            ),
            "admission_date_raw": skewed_choice(_RAW_DATES),
            "discharge_date_raw": choice(_RAW_DATES),
            "batch_no": choice([1, 2, 10]),
            "received_at": generate_timestamp(2023),
        }
        for _ in range(choice([60, 500]) if seed > 2 else 500)
    ]
    corrections = [
        {
            "correction_id": correction_id,
            "discharge_id": skewed_choice(
                [
                    *(discharge["discharge_id"] for discharge in discharges[:40]),
                    0,
                    9_999,
                ]
            ),
            "corrected_at": generate_timestamp(2022),
            **generate_correctable_fields(),
        }
        for correction_id in range(120)
    ]
    corrections.append(
        {**discharges[50], "correction_id": 500, "corrected_at": DEFAULT_TIMESTAMP}
    )
    change_kinds = ["merge", "merge", "rekey", "delete", "REKEY"]
    csv_lines = [",".join(STAGING_TEXT_COLUMNS), "," * 12, "", '"open', "short"]

    return {
        "counties": records("county_code county_name", *counties),
        "facilities": [
            {
                "facility_id": facility_id,
                "facility_name": name,
                "county_code": choice(county_codes),
            }
            for facility_id, name in zip(facility_ids, facility_names)
        ],
        "payers": records(
            "payer_code display_name", ("MEDICARE", "Federal"), ("UNK", "ünknown")
        ),
        "discharges": discharges,
        "stg_discharges": staging + staging[:30],
        "discharge_corrections": corrections + corrections[:15],
        "facility_changes": [
            {
                "change_id": change_id,
                "change_kind": kind,
                "facility_id": choice([*facility_ids, 999]),
                "new_facility_id": choice(
                    [None, *facility_ids, *range(100, 160 if kind == "rekey" else 102)]
                ),
            }
            for change_id, kind in enumerate(rng.choices(change_kinds, k=140))
        ],
        "county_changes": [
            {
                "change_id": change_id,
                "change_kind": choice(["rekey", "rekey", "delete"]),
                "county_code": choice([*county_codes, "04", "88"]),
                "new_county_code": choice(
                    [None, "03", "Bi", "né", "NE", "elevenchars", "51", "52", "99"]
                ),
            }
            for change_id in range(20)
        ],
        "county_population": records(
            "county_code census_year gender race_ethnicity age_band residents",
            *(
                (*stratum, None if stratum[0] == "03" else choice([None, 0, 10, 5_000]))
                for stratum in product(
                    ["01", "BI", "03", "04"],
                    [2021, 2022],
                    ["Female"],
                    ["White", "Hispanic/Latino"],
                    ["0–17", "30–44", "65+"],
                )
            ),
        ),
        "discharge_file_lines": [
            {"file_name": "a.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines, start=1)
        ],
        "facility_name_pairs": [
            {
                "pair_id": pair_id,
                "name_a": choice([*_HOSPITALS, None]),
                "name_b": choice([*_HOSPITALS, None]),
                "same_hospital": choice([True, False, None]),
                "reviewed_on": choice([date(2021, 12, 31), date(2022, 1, 1), None]),
            }
            for pair_id in range(80)
        ],
    }
