import math
from datetime import date

from fieldtoll.functions import dates, numbers, text
from tests.support import build


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame(
        build.table({"x": data_type}, [(value,) for value in inputs])
    )
    return build.values(df.selectExpr(f"{expression} AS result"), "result")


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_sheet_label_trims_outer_whitespace_and_preserves_inner(spark):
    cases = {"\xa0dueñas\t\n": "DUEÑAS", "\u3000a  b\u2003": "A  B", "Banana": "BANANA"}
    assert_expression_results(
        spark, text.sheet_label("x"), {**cases, " nan ": None, " ": None, None: None}
    )


def test_strip_code_prefix_removes_only_first_prefix(spark):
    cases = {
        "01 - Rice": "RICE",
        "7-": None,
        "1-2-Corn": "2-CORN",
        "\t3-nan": None,
        "4x4": "4X4",
    }
    assert_expression_results(
        spark, text.sheet_label(text.strip_code_prefix("x")), cases
    )


def test_literal_escapes_quotes_backslashes_and_variable_syntax(spark):
    raw_text = "it's a \\n \\ ${spark.app.name} % _ \\% \n"
    assert evaluate(spark, text.literal(raw_text), [None]) == [raw_text]


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid = {" 12.5\xa0": 12.5, "+.5": 0.5, "-5.": -5.0, "1e3": 1000.0}
    invalid = [
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "(5)",
        "1,250",
        "1e999",
        "-",
        ".",
        "",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, numbers.to_number("x"), {**valid, **dict.fromkeys(invalid)}
    )
    assert_expression_results(
        spark, numbers.to_grouped_number("x"), {"1,234.50": 1234.5, ",": None}
    )


def test_nearest_integer_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 1e19: None}
    assert_expression_results(spark, numbers.nearest_integer("x"), cases, "double")


def test_non_finite_values_become_null_and_are_not_positive(spark):
    inputs = [1.5, -1.5, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.finite_or_null("x"), inputs, "double") == [
        1.5,
        -1.5,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, numbers.is_positive("x"), inputs, "double")
        == [True] + [False] * 4
    )


def test_percentage_requires_positive_denominator_and_is_not_capped(spark):
    cases = {120: 250.0, 7: 4285.71, 240_000: 0.13, 0: None, -1: None}
    assert_expression_results(spark, numbers.percentage("300", "x"), cases, "bigint")


def test_plain_decimal_avoids_scientific_notation(spark):
    cases = {5.0: "5.0", 0.0: "0.0", 1e7: "10000000.0", -1.5e-7: "-0.00000015"}
    assert_expression_results(
        spark,
        numbers.plain_decimal("x"),
        {**cases, 0.1 + 0.2: repr(0.1 + 0.2)},
        "double",
    )


def test_iso_date_parsing_is_strict(spark):
    valid = dict.fromkeys(["2020-02-29", "2020-02-29 23:59:59"], date(2020, 2, 29))
    invalid = [
        "2021-02-29",
        "2020-2-9",
        "2020",
        "2020-02-29 24:00:00",
        "0000-01-01",
        None,
    ]
    assert_expression_results(
        spark, dates.parse_iso_date("x"), {**valid, **dict.fromkeys(invalid)}
    )
