"""Test scalar functions against pure-Python reference implementations on generated strings."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand, made_up
from tillhouse.functions import identifiers, numbers, retail, text, times
from tillhouse.functions.formulas import formula_to_sql
from tillhouse.functions.sql import literal
from tillhouse.sources.tables import create_small_df

property_test_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def text_list_strategy(pattern):
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=30, max_size=60)


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_small_df(spark, zip(values), f"v {data_type}")
        .selectExpr(expression)
        .collect()
    ]


def assert_cast_matches(spark, expression, contract, values):
    assert evaluate(spark, expression, values) == [
        by_hand.cast_value(contract, value) for value in values
    ]


@property_test_settings
@given(
    text_list_strategy(
        r"[ \t]?[-+$]?[0-9]{0,11}\.?[0459]{0,20}([eE][-+]?[0-9]{1,3})?[ x]?"
    )
)
def test_numbers_are_parsed_exactly(spark, values):
    values = values + made_up.NUMBERS + made_up.BLANKS
    assert_cast_matches(
        spark, numbers.to_integer("v"), {"data_type": "integer"}, values
    )
    assert_cast_matches(
        spark,
        numbers.to_decimal("v", 12),
        {"data_type": "decimal", "max_digits": 12},
        values,
    )


LONG_NUMBERS = r"[-+]?(0{0,40}|[19]|10{1,12}|9{1,12})\.(0{1,40}|9{1,40})[019]?([eE][-+]?[012]?[0-9])?"


@property_test_settings
@given(
    text_list_strategy(LONG_NUMBERS),
    st.sampled_from(
        ["0", "0.01", "-1", "10", "9.99999999999999999999", "1E+12", "-0.99"]
    ),
)
def test_high_precision_numbers_are_truncated_and_compared_exactly(
    spark, values, limit
):
    values = [
        *values,
        limit,
        "0." + "0" * 400 + "1",
        "-0." + "0" * 400 + "1",
        "0.00" + "9" * 60,
        "10",
    ]
    assert_cast_matches(
        spark, numbers.to_integer("v"), {"data_type": "integer"}, values
    )
    below_min = numbers.is_number_out_of_range("v", Decimal(limit), None)
    above_max = numbers.is_number_out_of_range("v", None, Decimal(limit))
    expected = [
        [Decimal(value) < Decimal(limit), Decimal(value) > Decimal(limit)]
        for value in values
    ]
    assert evaluate(spark, f"array({below_min}, {above_max})", values) == expected


def test_to_uuid_enforces_requested_version(spark):
    uuid_v1, uuid_v4, invalid_variant = (
        made_up.uuid(1).replace("4ef0-8", fragment)
        for fragment in ("1ef0-8", "4ef0-8", "1ef0-c")
    )
    expected_by_version = {
        0: [uuid_v1, uuid_v4, invalid_variant],
        1: [uuid_v1, None, None],
        4: [None, uuid_v4, None],
    }
    for version, expected in expected_by_version.items():
        assert (
            evaluate(
                spark,
                identifiers.to_uuid("v", version),
                [uuid_v1.upper(), uuid_v4, invalid_variant],
            )
            == expected
        )


def test_clamping_invalid_batch_stamps_preserves_order(spark):
    date_parts = (
        "00000101",
        "20250015",
        "20250200",
        "20250228",
        "20250230",
        "20251301",
    )
    time_parts = ("000000", "126100", "250000")
    stamps = sorted(
        [
            f"{date_part}_{time_part}"
            for date_part in date_parts
            for time_part in time_parts
        ]
        + ["20250228_120099", "20250301_000000"]
    )
    clamped = evaluate(spark, times.parse_batch_stamp_clamped("v"), stamps)
    assert clamped == sorted(clamped)
    assert clamped[stamps.index("20250230_126100")] == datetime(2025, 2, 28, 23, 59, 59)


@property_test_settings
@given(
    text_list_strategy(
        r" ?20[0-2][04]-[01][0-3]-[0-3][019]([T ][012][034]:[056][09](:[056]0(\.[0-9]{0,7})?)?Z?)?\n?"
    )
)
def test_only_valid_iso_timestamps_are_parsed(spark, values):
    assert_cast_matches(
        spark,
        times.to_timestamp("v"),
        {"data_type": "timestamp"},
        values + made_up.TIMES,
    )


@property_test_settings
@given(
    text_list_strategy(
        r" ?(urn:uuid:|URN:UUID:)?\{?[0aF]{8}-?[1b]{4}-{0,2}[41][2C]{3}-?[8Bc][3d]{3}-?[9e]{11,12}\}?\t?"
    )
)
def test_uuids_are_normalized(spark, values):
    assert_cast_matches(spark, identifiers.to_uuid4("v"), {"data_type": "uuid"}, values)
    normalized = identifiers.normalize_uuid("v")
    assert evaluate(spark, identifiers.normalize_uuid(normalized), values) == evaluate(
        spark, normalized, values
    )


@property_test_settings
@given(text_list_strategy("[aBéÑжЖ' \t\u00a0\u2003\u200b~3-]{0,8}"))
def test_text_is_trimmed_and_title_cased(spark, values):
    assert evaluate(spark, text.trim("v"), values) == list(map(by_hand.trim, values))
    assert evaluate(spark, text.is_blank("v"), values) == [
        not by_hand.trim(value) for value in values
    ]
    assert evaluate(spark, text.title_case("v"), values) == [
        value.title() for value in values
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "\\'; --",
        "${env:HOME}",
        "\\u0041\\n\n%_\\%",
        -5,
        Decimal("-1E+3"),
        date.max,
        datetime.max,
        True,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), [None]) == [value]


def test_custom_timestamp_format_falls_back_to_iso(spark):
    values = [" 09.03.2025 02:30", "2025-03-09", "30.02.2025 10:00", "soon"]
    expected = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9), None, None]
    assert (
        evaluate(spark, times.to_timestamp("v", "dd.MM.yyyy HH:mm"), values) == expected
    )


def test_only_valid_dates_are_accepted_as_date_keys(spark):
    keys = list(range(20230000, 20250200))
    days = [date(2023, 12, 1) + timedelta(n) for n in range(397)]
    expression = f"if({times.is_date_key_between('v', days[0], days[-1])}, {times.date_from_key('v')}, NULL)"
    actual = {
        key: day
        for key, day in zip(keys, evaluate(spark, expression, keys, "int"), strict=True)
        if day
    }
    assert actual == {int(f"{day:%Y%m%d}"): day for day in days}


def test_percent_avoids_double_rounding(spark):
    numerators = [1_249_999_999, 1_250_000_000, -1_250_000_000]
    expected = [Decimal("0.12"), Decimal("0.13"), Decimal("-0.13")]
    assert (
        evaluate(spark, numbers.percent("v", str(10**12)), numerators, "bigint")
        == expected
    )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    days = [date(2025, 2, 28), date(2025, 3, 1)]
    assert evaluate(
        spark, retail.age_group("DATE '2000-02-29'", "v"), days, "date"
    ) == ["18-24", "25-34"]


def test_formulas_accept_only_supported_syntax(spark):
    formula = formula_to_sql(
        "max(x, 2) == 2 and not len('a b') < abs(min(x, 0))", {"x": "v"}
    )
    assert evaluate(spark, formula, [1, 3, -4], "int") == [True, False, False]
    formula = formula_to_sql("0.1 < 0.3 / x <= 0.3 or x in (7, -8)", {"x": "v"})
    assert evaluate(spark, formula, [0, 1, 3, -8], "int") == [None, True, False, True]
    for invalid_formula in ("x; DROP", "x -- note", "current_user()", "`y` > 1"):
        with pytest.raises(ValueError):
            formula_to_sql(invalid_formula, {"x": "v"})
