"""Calendar features and the two holiday calendars.

The fact table flags eight fixed-date retail holidays. The per-series models use the US federal holidays,
several of which are floating holidays. The two calendars are intentionally separate.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, THURSDAY, SATURDAY = 1, 2, 5, 7
WEEKDAYS = range(SUNDAY, SATURDAY + 1)
DAYS_PER_YEAR = 365.25
_COMMON_YEAR, _LEAP_YEAR = 2023, 2024

# Fixed-date retail holidays, as (month, day).
FIXED_HOLIDAYS = (
    (1, 1),
    (2, 14),
    (7, 4),
    (10, 31),
    (11, 28),
    (12, 24),
    (12, 25),
    (12, 31),
)

# Fixed-date US federal holidays, as (month, day).
US_FIXED_DATE_HOLIDAYS = {
    "new_year": (1, 1),
    "juneteenth": (6, 19),
    "independence_day": (7, 4),
    "veterans_day": (11, 11),
    "christmas": (12, 25),
}
# Floating US federal holidays, as (month, earliest day of the month, weekday).
US_FLOATING_HOLIDAYS = {
    "mlk_day": (1, 15, MONDAY),
    "presidents_day": (2, 15, MONDAY),
    "memorial_day": (5, 25, MONDAY),
    "labor_day": (9, 1, MONDAY),
    "columbus_day": (10, 8, MONDAY),
    "thanksgiving": (11, 22, THURSDAY),
}
JUNETEENTH_START_YEAR = 2021


def _month_day(day: Column) -> Column:
    return F.month(day) * 100 + F.dayofmonth(day)


def is_fixed_holiday(
    day: Column, holidays: Iterable[tuple[int, int]] = FIXED_HOLIDAYS
) -> Column:
    """Return whether the date matches one of the (month, day) pairs, regardless of year and weekday."""
    return _month_day(day).isin(
        [month * 100 + day_of_month for month, day_of_month in holidays]
    )


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the fact table's calendar columns. ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday)."""
    return {
        "sale_year": F.year(day).cast("long"),
        "sale_month": F.month(day).cast("long"),
        "day_of_week": F.dayofweek(day).cast("long"),
        "day_of_year": F.dayofyear(day).cast("long"),
        "is_weekend": F.dayofweek(day).isin(SATURDAY, SUNDAY),
        "is_holiday": is_fixed_holiday(day),
    }


def _build_us_holiday_lookup() -> dict[tuple[int, int, int], str]:
    """Map every (month, day, weekday) on which a US holiday can fall to the holiday's name."""
    lookup = {
        (month, dom, weekday): name
        for name, (month, dom) in US_FIXED_DATE_HOLIDAYS.items()
        for weekday in WEEKDAYS
    }
    for name, (month, earliest_dom, weekday) in US_FLOATING_HOLIDAYS.items():
        lookup |= {
            (month, dom, weekday): name for dom in range(earliest_dom, earliest_dom + 7)
        }
    return lookup


def _encode_holiday_key(
    month: Column | int, day_of_month: Column | int, weekday: Column | int
) -> Column | int:
    """Encode (month, day, weekday) as an integer key, such as 11285 for Thursday, November 28."""
    return month * 1000 + day_of_month * 10 + weekday


def _holiday_key_for_date(day: Column) -> Column:
    return _encode_holiday_key(F.month(day), F.dayofmonth(day), F.dayofweek(day))


def us_holiday(day: Column) -> Column:
    """Return the name of the date's US federal holiday, or null. Weekend holidays are not shifted to observed dates.

    The expression works for any year and avoids a join with a calendar table.
    """
    entries = ", ".join(
        f"{_encode_holiday_key(*key)}, '{name}'"
        for key, name in _build_us_holiday_lookup().items()
    )
    name = F.try_element_at(F.expr(f"map({entries})"), _holiday_key_for_date(day))
    is_juneteenth = is_fixed_holiday(day, [US_FIXED_DATE_HOLIDAYS["juneteenth"]])
    return F.when((day >= date(JUNETEENTH_START_YEAR, 1, 1)) | ~is_juneteenth, name)


def may_be_near_us_holiday(day: Column, offsets: Iterable[int]) -> Column:
    """Build a cheap prefilter for dates at any of the given day offsets from a US holiday. Allows false positives."""
    candidate_keys = set()
    for offset, (month, dom, weekday), year in product(
        offsets, _build_us_holiday_lookup(), (_COMMON_YEAR, _LEAP_YEAR)
    ):
        shifted_date = date(year, month, dom) + timedelta(offset)
        candidate_keys.add(
            _encode_holiday_key(
                shifted_date.month, shifted_date.day, (weekday + offset - 1) % 7 + 1
            )
        )
    return _holiday_key_for_date(day).isin(sorted(candidate_keys))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` through ``end_date``, and no rows for a reversed range."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def year_angle(day: Column) -> Column:
    """Return the day of year as an angle in radians."""
    return F.dayofyear(day) * (2 * F.pi() / DAYS_PER_YEAR)
