from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import calendar, metrics, values
from shelfcast.settings import Period, Settings
from tests.building import make_df


def evaluate(spark, column_fn, inputs):
    return [
        row[0]
        for row in make_df(spark, "x", [(x,) for x in inputs])
        .select(column_fn(F.col("x")))
        .collect()
    ]


def test_calendar_features(spark):
    expected = {
        date(2023, 11, 23): (2023, 11, 5, 327, False, False),
        date(2023, 11, 28): (2023, 11, 3, 332, False, True),
        date(2024, 12, 31): (2024, 12, 3, 366, False, True),
        date(2025, 1, 4): (2025, 1, 7, 4, True, False),
        date(2025, 1, 5): (2025, 1, 1, 5, True, False),
    }
    actual = evaluate(
        spark, lambda day: F.struct(*calendar.calendar_features(day).values()), expected
    )
    assert actual == list(expected.values())


def test_us_holiday_handles_floating_holidays_and_ignores_observed_dates(spark):
    expected = {
        date(2023, 11, 23): "thanksgiving",
        date(2023, 11, 30): None,
        date(2021, 5, 24): None,
        date(2021, 5, 31): "memorial_day",
        date(2020, 6, 19): None,
        date(2021, 6, 19): "juneteenth",
        date(2021, 7, 4): "independence_day",
        date(2021, 7, 5): None,
    }
    assert evaluate(spark, calendar.us_holiday, expected) == list(expected.values())


def test_parse_date_accepts_only_valid_iso_dates(spark):
    # Intentionally malformed test inputs.
    invalid_inputs = [
        "2025-02-29",
        "2025-1-02",
        "20250102",
        " 2025-01-02",
        "2025-01-02\n",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, values.parse_date, ["2024-02-29", *invalid_inputs])
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"3": 3.0, " -1.5 ": -1.5, "2e-1": 0.2, ".5": 0.5}
    # Intentionally malformed test inputs.
    invalid_cases = dict.fromkeys(
        ["3,5", "NaN", "inf", "1e999", "1d", "0x1p3", "1 2", "", None]
    )
    assert evaluate(spark, values.parse_number, valid_cases | invalid_cases) == list(
        (valid_cases | invalid_cases).values()
    )


def test_rounds_half_up_despite_floating_point_error(spark):
    assert evaluate(spark, metrics.two_decimals, [1.005, 1.0049999999999, 1.0049]) == [
        1.01,
        1.01,
        1.0,
    ]


def test_periods_are_derived_from_cutoff():
    assert Settings().context == Period(date(2024, 7, 5), date(2024, 12, 31))
    assert Settings().validation.first == date(2024, 12, 4)
    custom_settings = Settings(cutoff=date(2024, 6, 30), horizon=14)
    assert (custom_settings.ranking_year, custom_settings.holdout) == (
        2023,
        Period(date(2024, 7, 1), date(2024, 7, 14)),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"quantiles": (0.1, 0.9)},
        {"quantiles": (0.9, 0.5)},
        {"horizon": 0},
        {"cutoff": date(2019, 1, 1)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
