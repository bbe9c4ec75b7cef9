"""Tests for the cleaning rules on synthetic, deliberately malformed values."""

import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.made_up import table
from wardbook.functions.arithmetic import rounded_ratio
from wardbook.functions.text import fold, fold_literal, normalize_alphanumeric
from wardbook.schemas import STAGING_TEXT_COLUMNS
from wardbook.staging import cleaning
from wardbook.vocabulary import EXTENDED_RACE_RULES


def apply_cleaning_rule(spark, rule, raw_column, cases, column, **fixed_values):
    staging = table(
        spark, "stg_discharges", [{raw_column: raw, **fixed_values} for raw in cases]
    )
    return dict(rule(staging).select(raw_column, column).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_dates(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_dates = ["2022-01-05", "2022-1-5", "01/05/2022", " 1/5/2022 "]
    invalid_dates = [
        *(
            None,
            "",
            "2022-02-30",
            "1900-02-29",
            "13/01/2022",
            "1/5/22",
            "2022-01-05 10:00",
        ),
        *(
            "0000-01-05",
            "1/5/0000",
            "2022-00-05",
            "2022/01/05",
            "\t2022-01-05",
            "2022-01-05\n",
        ),
        *("2022", "2022-01", "٢٠٢٢-01-05", "+2022-01-05", "2022-001-05"),
    ]
    cases = {
        **dict.fromkeys(valid_dates, date(2022, 1, 5)),
        **dict.fromkeys(invalid_dates),
        "2/29/2000": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001-1-1": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    parsed = apply_cleaning_rule(
        spark, cleaning.clean_dates, "admission_date_raw", cases, "admission_date"
    )
    assert parsed == cases


@pytest.mark.parametrize(
    ("discharged", "from_dates"),
    [
        ("2022-01-08", 3),
        ("2022-01-05", 0),
        ("2022-01-01", 0),
        ("soon", None),
        ("2203-01-01", None),
    ],
)
def test_clean_length_of_stay(spark, discharged, from_dates):
    cases = {"7": 7, "120 +": 120, "\t+4.9": 4, "65535": 65_535, "0" * 30 + "2": 2}
    cases |= dict.fromkeys([None, "", "0", "-3", "abc", "65536", "9" * 22], from_dates)
    dates = {"admission_date_raw": "2022-01-05", "discharge_date_raw": discharged}
    rule = cleaning.clean_length_of_stay
    assert (
        apply_cleaning_rule(
            spark, rule, "length_of_stay_raw", cases, "length_of_stay", **dates
        )
        == cases
    )


def test_out_of_range_age_is_null_but_keeps_age_group(spark):
    ages = {
        "0": 0,
        "120": 120,
        "3.7": 3,
        "121": None,
        "-5": None,
        "unk": None,
        "9" * 22: None,
    }
    groups = {"-5": "0–17", "17": "0–17", "18": "18–29", "44": "30–44", "45": "45–64"}
    groups |= {
        "65": "65+",
        "130": "65+",
        str(2**63 - 1): "65+",
        str(2**63): None,
        "": None,
    }
    assert (
        apply_cleaning_rule(spark, cleaning.clean_age, "age_raw", ages, "age") == ages
    )
    assert (
        apply_cleaning_rule(spark, cleaning.clean_age, "age_raw", groups, "age_group")
        == groups
    )


def test_gender_and_payer_match_whole_labels(spark):
    genders = {" male ": "Male", "Fémale": "Female", "non-binary": "Other"}
    genders |= dict.fromkeys(["Non Binary", "F\t", "", None], "Unknown")
    payers = {" medicaid ": "Medicaid", "hmo": "Commercial", "unknown": "Unknown"}
    payers |= dict.fromkeys(
        ["Self-Pay", "Medicaid HMO", "Blue  Cross", "", None], "Other"
    )
    assert (
        apply_cleaning_rule(
            spark, cleaning.normalize_gender, "gender_raw", genders, "gender"
        )
        == genders
    )
    assert (
        apply_cleaning_rule(
            spark, cleaning.normalize_payer, "payer_raw", payers, "payer"
        )
        == payers
    )


@pytest.mark.parametrize(
    ("rules", "cases"),
    [
        (
            cleaning.RACE_RULES,
            {
                "Hispanic, Black": "Black/African American",
                "Non-Hispanic White": "Hispanic/Latino",
                "Caucasian": "Asian",
                "Native Hawaiian": "American Indian/Alaska Native",
                "Unknown": "Other",
                " ": "Unknown",
                None: "Unknown",
            },
        ),
        (EXTENDED_RACE_RULES, {"Non-Hispanic White": "White", "Caucasian": "White"}),
        ([("Māori", ["māori"])], {"NZ MAORI": "Māori", "White": "Other"}),
        ([], {"White": "Other"}),
    ],
)
def test_first_matching_race_rule_takes_precedence(spark, rules, cases):
    def normalize_race(staging):
        return cleaning.normalize_race_ethnicity(staging, rules)

    assert (
        apply_cleaning_rule(
            spark, normalize_race, "race_ethnicity_raw", cases, "race_ethnicity"
        )
        == cases
    )


def test_clean_charges(spark):
    amounts = {
        "$1,234.50": "1234.50",
        " $ 5 ": "5",
        "1.005": "1.01",
        "-$1.005": "-1.01",
        "1.2E+04": "12000",
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e99999999999999": "0",
        "1." + "0" * 2 + "4" + "9" * 60: "1.00",
        "9999999999.994": "9999999999.99",
    }
    invalid_amounts = [
        None,
        "",
        "$",
        "(5.00)",
        "5 USD",
        "1 000",
        "NaN",
        "5d",
        "\t5",
        ".",
        "1e",
    ]
    overflow_amounts = ["9999999999.995", "1e10", "1e999999999", "9" * 60]
    cases = {raw: Decimal(amount) for raw, amount in amounts.items()}
    cases |= dict.fromkeys(invalid_amounts + overflow_amounts)
    parsed = apply_cleaning_rule(
        spark, cleaning.clean_charges, "total_charges_raw", cases, "total_charges"
    )
    assert parsed == cases


def reference_parse_amount(text):
    text = text.replace("$", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if abs(float(text)) > 1e11:
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if 0 <= amount < 10**10 else None


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0159.,$-+e/ ", max_size=9) | st.text(max_size=5),
        min_size=60,
        max_size=99,
    )
)
def test_clean_rows_handles_arbitrary_text(spark, texts):
    rows = [dict.fromkeys(STAGING_TEXT_COLUMNS, text) for text in texts]
    cleaned = cleaning.clean_rows(table(spark, "stg_discharges", rows)).collect()
    assert [row.total_charges for row in cleaned] == [
        reference_parse_amount(text) for text in texts
    ]


def test_fold_ignores_case_and_composed_or_decomposed_accents(spark):
    words = [
        "Café",
        "ÅNGSTRÖM",
        "Straße",
        "İstanbul",
        "Nguyễn",
        "Ἀθῆναι",
        "Йошкар",
        "病院",
        "병원",
    ]
    variants = [
        (word, variant)
        for word in words
        for variant in (
            word,
            word.lower(),
            word.upper(),
            unicodedata.normalize("NFD", word),
        )
        if word != "병원" or variant == word
    ]
    df = spark.createDataFrame(variants, "word string, variant string")
    for word, key in df.select("word", fold("variant")).collect():
        assert key == fold_literal(word)
    assert [fold_literal(word) for word in words[:3]] == ["CAFE", "ANGSTROM", "STRASSE"]


def test_normalize_alphanumeric_keeps_unicode_letters_and_digits(spark):
    names = spark.createDataFrame([("St. Zoë's 病院 #2\t",)], "name string")
    assert names.select(normalize_alphanumeric("name")).first()[0] == "STZOES病院2"


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    pairs = [
        ("200.01", 2),
        ("-200.01", 2),
        ("0.01", 3),
        ("-0.01", 3),
        ("50000000", 10_000_000_001),
    ]
    df = spark.createDataFrame(
        [(Decimal(total), count) for total, count in [*pairs, ("1", 0)]],
        "n decimal(22,2), d long",
    )
    expected = [
        floor(abs(exact) * 100 + Fraction(1, 2)) / (100 if exact > 0 else -100)
        for exact in (Fraction(total) / count for total, count in pairs)
    ]
    ratios = df.select(rounded_ratio("n", "d", 2)).collect()
    assert [ratio for (ratio,) in ratios] == [*expected, None]
