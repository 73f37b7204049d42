"""Tests for column expressions, with manually calculated expected values."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from carestrata.functions import codes, dates, numbers, text
from carestrata.functions.quoting import identifier, to_sql_literals
from tests.support import evaluate_expression, table


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}a  b\N{IDEOGRAPHIC SPACE}\r\n"
    non_whitespace = "\N{ZERO WIDTH SPACE}a"
    check(
        spark,
        text.trim_whitespace("x"),
        {padded: "a  b", " ": "", non_whitespace: non_whitespace, None: None},
    )


def test_missing_markers_must_match_exactly(spark):
    cases = dict.fromkeys(text.MISSING_MARKERS) | {
        " NA": " NA",
        "na": "na",
        "0": "0",
        None: None,
    }
    check(spark, text.missing_as_null("x"), cases)


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    unescaped = "it's a \\ `mess`.%s"
    df = table(spark, "x string", [("value",)]).toDF(unescaped)
    assert tuple(
        df.selectExpr(identifier(unescaped), to_sql_literals(unescaped)).first()
    ) == ("value", unescaped)


def test_labels_match_by_priority_not_text_position(spark):
    label = text.first_matching_label("x", {"first": ["o'b"], "second": ["a"]}, "none")
    check(spark, label, {"a o'b": "first", "bar": "second", "z": "none", None: "none"})
    check(spark, text.first_matching_label("x", {}, "none"), {"a": "none"})


def test_parses_dates_with_first_matching_format(spark):
    cases = {
        "2023-5-9": date(2023, 5, 9),
        "01/02/2023": date(2023, 1, 2),
        "13/02/2023": date(2023, 2, 13),
        "01-02-2023": date(2023, 2, 1),
        "2024-02-29": date(2024, 2, 29),
        "1/1/1500": date(1500, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    }
    check(spark, dates.parse_feed_date("x"), cases)
    check(
        spark,
        dates.detect_date_format("x"),
        {"01/02/2023": "M/D/Y", "13/02/2023": "D/M/Y", "soon": None},
    )


def test_invalid_or_partial_dates_parse_to_null(spark):
    invalid_dates = [
        "05-29-2023",
        "02/30/2023",
        "2025-02-29",
        "1/2/23",
        "2023-05-29 10:00:00",
        "2023-05-29\n",
        " 2023-05-29",
    ]
    invalid_dates += [
        "20230529",
        "2023/05/29",
        "2023-05",
        "0000-01-01",
        "12023-01-01",
        "1-2/2023",
        "",
        None,
    ]
    check(spark, dates.parse_feed_date("x"), dict.fromkeys(invalid_dates))


def test_numbers_are_parsed_strictly(spark):
    cases = {"57.0": 57.0, "+2e1": 20.0, ".5": 0.5, "7.": 7.0, "-1": -1.0}
    cases |= dict.fromkeys(["1,250", "30x", "30d", "NaN", "inf", "0x10", "", None])
    check(spark, numbers.parse_number(col("x")), cases)


def test_statistics_round_half_to_even_despite_floating_point_error(spark):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        0.12500000000000003: 0.12,
        0.13499999999999998: 0.14,
        0.12501: 0.13,
    }
    check(spark, numbers.round_statistic(col("x"), 2), cases, "double")


def test_formats_numbers_without_scientific_notation(spark):
    cases = {
        840.0: "840.0",
        0.0005: "0.0005",
        1.25e7: "12500000.0",
        0.1 + 0.2: "0.30000000000000004",
        0.0: "0.0",
    }
    check(spark, numbers.format_plain_decimal(col("x")), cases, "double")


def test_standardize_sex_never_returns_null(spark):
    check(
        spark,
        codes.standardize_sex("x"),
        {"MALE": "M", "m": "M", "f": "F", "x": "Unknown", None: "Unknown"},
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            codes.standard_icd10,
            {
                "e119": "E11.9",
                "E 11 9": "E11.9",
                "I10": "I10",
                "E1.165": "E1.165",
                None: None,
            },
        ),
        (
            codes.icd10_category,
            {
                "E11.9": "E11",
                "P8B": "P8B",
                "250.0": None,
                "EE1": None,
                "E1": None,
                None: None,
            },
        ),
    ],
)
def test_standardizes_and_categorizes_icd10_codes(spark, function, cases):
    check(spark, function("x"), cases)
