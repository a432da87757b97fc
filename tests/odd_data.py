"""Edge-case test data for a small retail chain. All data, including the malformed strings, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.settings import Period
from shelfcast.sources.schemas import SCHEMAS_BY_TABLE

NAN, INF = float("nan"), float("inf")
RUN_DATES = [date(2024, 12, 18), date(2025, 1, 1), date(2025, 1, 15)]
END_DATE = date(2025, 2, 10)
QUANTILE_LEVELS = [0.1, 0.5, 0.9]

Tables = dict[str, list[dict]]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS_BY_TABLE[name])), path
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write one Parquet file per input table and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS_BY_TABLE:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_sale(
    store: str, sku: str, day: date, units: int | None, delay: int = 1, **overrides
) -> dict:
    return {
        "sale_date": day,
        "store_id": store,
        "sku_id": sku,
        "units_sold": units,
        "net_revenue": None if units is None else Decimal(2 * units),
        "price": Decimal(2),
        "weather_temp_f": 50.0,
        "promo_flag": 0,
        "loaded_at": datetime.combine(day + timedelta(delay), time(2)),
        **overrides,
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, rate: float = 0.04):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _make_stores() -> list[dict]:
    regions = ["North", "South", None, "North ", "north"]
    store_ids = [f"S{i:02}" for i in range(33)] + [
        "S_1",
        "Sé",
        "S\U0001f600",
        "S～",
        "closed",
    ]
    return [
        {
            "store_id": store,
            "region": regions[i % 5],
            "store_format": ["flagship", "satellite", None][i % 3],
        }
        for i, store in enumerate(store_ids)
    ]


def _make_skus() -> list[dict]:
    return [
        {
            "sku_id": f"K{i:03}",
            "sku_name": 'a "quoted"\nname',
            "category": ["Drinks", "Toys", None, "drinks"][i % 4],
            "brand": [*(f"Brand {n}" for n in range(15)), "", None][i % 17],
            "regular_price": [Decimal(4), Decimal("2.5"), Decimal(9), None, Decimal(0)][
                i % 5
            ],
            "lifecycle": ["steady", "launched", None][i % 3],
        }
        for i in range(230)
    ]


def _make_dense_series(
    rng: random.Random, store: str, sku: str, period: Period
) -> list[dict]:
    base_demand, rows = rng.uniform(2, 30), []
    for day in period.dates():
        is_promo = (day.toordinal() // 7 + len(rows) // 900) % 4 == 0
        mean = (
            base_demand * (1.4 if day.weekday() >= 5 else 1) * (1.8 if is_promo else 1)
        )
        for _ in range(_maybe_edge_case(rng, 1, 0, 0, 2, 3, rate=0.1)):
            row = make_sale(
                store,
                sku,
                day,
                _maybe_edge_case(
                    rng, max(int(rng.gauss(mean, mean**0.5)), 0), None, -3, 0, 200
                ),
                delay=_maybe_edge_case(rng, 1, 0, 2, 9, 70, rate=0.1),
                price=_maybe_edge_case(
                    rng,
                    Decimal("3.2" if is_promo else "4"),
                    None,
                    Decimal(0),
                    Decimal(-1),
                ),
                weather_temp_f=_maybe_edge_case(
                    rng, rng.randint(200, 900) / 10, None, NAN, INF, -INF, -0.0
                ),
                promo_flag=_maybe_edge_case(rng, int(is_promo), None, 2, 10, -1),
            )
            row["net_revenue"] = _maybe_edge_case(
                rng, row["net_revenue"], None, Decimal("-0.0001")
            )
            rows += [row] * _maybe_edge_case(rng, 1, 2)
    return rows


def _sales(rng: random.Random) -> list[dict]:
    rows = _make_dense_series(rng, "S00", "K000", Period(date(2019, 11, 1), END_DATE))
    for i in range(1, 14):
        rows += _make_dense_series(
            rng,
            f"S{i % 6:02}",
            f"K{i % 5:03}",
            Period.ending(END_DATE, rng.randint(75, 420)),
        )
    rows += _make_dense_series(
        rng, "S01", "K010", Period(date(2024, 3, 1), date(2024, 9, 30))
    )
    rows += _make_dense_series(rng, "S01", "K011", Period(date(2025, 1, 5), END_DATE))
    recent_dates = Period(date(2024, 9, 1), END_DATE).dates()
    for sku, units in (("K012", 7), ("K013", 0), ("K014", None), ("K015", -2)):
        rows += [
            make_sale("S02", sku, day, units, net_revenue=Decimal(5))
            for day in recent_dates
        ]
    # Widely separated observations, a series that resumes after a multi-year gap, and one heavily duplicated key.
    rows += [
        make_sale("S03", "K016", date(2022, 6, 1), 1),
        make_sale("S03", "K016", date(2024, 12, 20), 90),
    ]
    rows += [
        make_sale("S07", "K000", date(2020, 2, 29), 4),
        make_sale("S07", "K000", date(2025, 1, 3), 6),
    ]
    rows += [
        make_sale("S00", "K000", date(2025, 1, 2), 11 + i % 2, delay=3)
        for i in range(300)
    ]
    # Revenue ties at every top-N cutoff, plus null revenue.
    store_ids = [store["store_id"] for store in _make_stores()][8:-1]
    for i in range(20, 223):
        rows.append(
            make_sale(store_ids[i % len(store_ids)], f"K{i:03}", date(2024, 5, 27), 3)
        )
    rows += [make_sale("S06", "K225", date(2024, 7, 4), 3, net_revenue=None)]
    unmatched_keys = (
        ("s00", "K000"),
        ("S00 ", "K000"),
        ("S00", "K999"),
        ("nowhere", "nothing"),
    )
    rows += [
        make_sale(store, sku, date(2025, 1, 7), 5) for store, sku in unmatched_keys
    ]
    return sorted(rows, key=lambda row: row["loaded_at"])


def _generate_forecast_days(rng: random.Random, series_keys: list[tuple[str, str]]):
    for run_date in RUN_DATES:
        for store, sku in rng.sample(series_keys, len(series_keys) - 3):
            start = _maybe_edge_case(
                rng, run_date, date(2024, 9, 20), run_date - timedelta(3), rate=0.1
            )
            for day in Period.starting(start, 30).dates():
                yield {
                    "run_date": run_date,
                    "store_id": store,
                    "sku_id": sku,
                }, day, rng.randint(-100, 2500) / 100


def _make_arima_feed(
    rng: random.Random, series_keys: list[tuple[str, str]]
) -> list[dict]:
    rows = []
    for key, day, value in _generate_forecast_days(rng, series_keys):
        for hour in _maybe_edge_case(rng, [0], [], [0, 13], [23]):
            row = {
                **key,
                "forecast_timestamp": datetime.combine(day, time(hour)),
                "forecast_value": _maybe_edge_case(
                    rng, value + hour, None, NAN, INF, 0.0, 0.5, rate=0.1
                ),
                "prediction_interval_lower_bound": _maybe_edge_case(
                    rng, value - 6 + hour, None, NAN, -INF, 99.0, 7.0
                ),
                "prediction_interval_upper_bound": _maybe_edge_case(
                    rng, value + 6 + hour, None, NAN, INF, 7.0
                ),
            }
            rows += [row] * _maybe_edge_case(rng, 1, 3)
    return rows


def _make_tft_feed(
    rng: random.Random, series_keys: list[tuple[str, str]]
) -> list[dict]:
    edge_case_values = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "3,5",
        "1e999",
        "0x1p3",
        "2d",
        "4\n",
    ]
    edge_case_values += [" 4.5 ", "+.5", "6.", "-1E-1"]
    rows = []
    for key, day, value in _generate_forecast_days(rng, series_keys):
        malformed_dates = [
            f"{day:%m/%d/%Y}",
            f"{day} ",
            f"{day}\n",
            f"{day}T00:00",
            f"{day.year}-{day.month + 12}-{day:%d}",
        ]
        quantiles = [value - 4, value, value + 4]
        edge_case_quantiles = [
            None,
            [],
            quantiles[:2],
            quantiles[::-1],
            [1.0, None, 3.0],
            [NAN, 1.0, INF],
            [2.0, 2.0, 2.0],
        ]
        edge_case_levels = [
            None,
            [],
            QUANTILE_LEVELS[::-1],
            [0.1, 0.1, 0.9],
            [0.9, None, 0.1],
            [0.25, 0.5, NAN],
        ]
        forecast = {
            "value": _maybe_edge_case(rng, str(value), *edge_case_values, rate=0.1),
            "quantile_predictions": _maybe_edge_case(
                rng, quantiles, *edge_case_quantiles, rate=0.15
            ),
            "quantile_values": _maybe_edge_case(
                rng, QUANTILE_LEVELS, *edge_case_levels, rate=0.15
            ),
        }
        row = {
            **key,
            "series_id": f"{key['store_id']}_{key['sku_id']}",
            "sale_date": _maybe_edge_case(rng, str(day), *malformed_dates),
            "predicted_units_sold": _maybe_edge_case(rng, forecast, None),
        }
        rows += [row] * _maybe_edge_case(rng, 1, 0, 3)
    return rows


def _make_corrections(rng: random.Random, sales: list[dict]) -> list[dict]:
    targets = rng.sample(sales, 40)
    targets += [
        make_sale("S00", "K000", date(2025, 1, 2), 1),
        make_sale("new", "K000", date(2018, 1, 1), 1),
    ]
    rows = []
    for change_id in rng.sample(range(1000), 150):
        target = rng.choice(targets)
        change = {
            **{name: target[name] for name in ("sale_date", "store_id", "sku_id")},
            "change_id": change_id,
            "changed_at": datetime(2025, 2, rng.randint(1, 4)),
            "voided": rng.random() < 0.3,
        }
        if not change["voided"]:
            change |= {
                "units_sold": _maybe_edge_case(rng, rng.randint(0, 40), None, rate=0.2),
                "weather_temp_f": NAN,
            }
        rows += [change] * _maybe_edge_case(rng, 1, 2, rate=0.2)
    return rng.sample(rows, len(rows))


def _make_custom_holidays() -> list[dict]:
    events = [
        ("Fête", None, date(2023, 12, 30), date(2024, 1, 3)),
        ("Fête", None, date(2024, 12, 30), date(2025, 1, 3)),
        ("Fête", None, date(2024, 12, 30), date(2025, 1, 3)),
        ("Fête", "North", date(2025, 1, 2), date(2025, 1, 6)),
        ("Fair", "North", date(2024, 10, 5), date(2024, 10, 13)),
        ("fair", "South", date(2024, 10, 5), date(2024, 10, 6)),
        ("Sale", None, date(2024, 10, 12), date(2024, 10, 12)),
        ("Never before", None, date(2025, 1, 20), date(2025, 1, 21)),
        ("Reversed", None, date(2024, 11, 9), date(2024, 11, 2)),
    ]
    return [
        dict(zip(SCHEMAS_BY_TABLE["custom_holidays"].names, event)) for event in events
    ]


def _make_promo_plan(
    rng: random.Random, series_keys: list[tuple[str, str]]
) -> list[dict]:
    rows = []
    for store, sku in [*series_keys[2:], ("S20", "K229")]:
        for day in Period(date(2025, 1, 1), date(2025, 3, 31)).dates():
            issued_at = datetime.combine(day.replace(day=1) - timedelta(15), time(9))
            for delay in _maybe_edge_case(
                rng, [0], [], [0, 5], [0, 20], [20], rate=0.2
            ):
                is_promo = rng.random() < 0.25
                row = {
                    "planned_at": issued_at + timedelta(delay),
                    "store_id": store,
                    "sku_id": sku,
                    "sale_date": day,
                    "promo_flag": _maybe_edge_case(rng, int(is_promo), None, 2),
                    "price": _maybe_edge_case(
                        rng, Decimal("3.2" if is_promo else "4"), None, Decimal(0)
                    ),
                    "weather_temp_f": _maybe_edge_case(rng, 50.0, None, NAN),
                }
                rows += [row] * _maybe_edge_case(rng, 1, 3)
    return rng.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 7) -> Tables:
    rng = random.Random(seed)
    sales = _sales(rng)
    series_keys = sorted(
        {
            (row["store_id"], row["sku_id"])
            for row in sales
            if row["sale_date"] >= date(2024, 9, 1)
        }
    )
    return {
        "sales_facts_raw": sales,
        "stores": _make_stores(),
        "skus": _make_skus(),
        "sales_corrections": _make_corrections(rng, sales),
        "custom_holidays": _make_custom_holidays(),
        "arima_feed": _make_arima_feed(rng, series_keys),
        "tft_feed": _make_tft_feed(rng, series_keys),
        "promo_plan": _make_promo_plan(rng, series_keys),
    }
