"""Check queries against hand-computed results on small tables, covering an edge case for each query."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import log, nan, sqrt

import pytest

from basketline.queries.catalogue import all_queries
from basketline.queries.maintenance import index_history_all_rules
from tests.support import assert_rows, day, assign_quote_ids, make_quote, write_tables

FOOD = 1000000
GRAIN = 1010000
GADGETS = 2000000
PHONES = 2010000
D1, D2, D3, D4 = map(day, (1, 2, 3, 4))
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))

# Products 1 to 4 have effective weights 0.3, 0.3, 0.4 and 0.2. Product 1 is listed twice, and product 5 has no weight.
BASE_TABLES = {
    "categories": [
        (FOOD, "食品", 1, 0.6, None, None),
        (GRAIN, "粮油", 2, 0.6, None, FOOD),
        (GADGETS, "电子", 1, 0.4, None, None),
        (PHONES, "手机", 2, 0.4, None, GADGETS),
    ],
    "products": [
        (1, GRAIN, "米", 0.25, 1.0, 2),
        (1, GRAIN, "米", 0.25, 1.0, None),
        (2, GRAIN, "油", 0.5, 1.0, None),
        (3, PHONES, "甲", 1.0, 1.0, 1),
        (4, PHONES, "乙", 0.5, 1.0, 0),
        (5, PHONES, "丙", None, 1.0, 0),
    ],
    "price_quotes": [
        make_quote(1, 1, 5.0, sales_volume=3),
        make_quote(1, 1, 20.0),
        make_quote(1, 2, 20.0),
        make_quote(1, 3, 100.0),
        make_quote(2, 1, 12.0),
        # Boundary cases: exactly 4x the previous price is not a jump, and exactly 01:00 the next day is late.
        make_quote(2, 2, 80.0, received_at=datetime(2025, 5, 19, 1)),
        make_quote(2, 4, 50.0, platform="app"),
        make_quote(2, 9, 7.0),
        make_quote(3, 1, None),
        make_quote(4, 1, 60.0),
        make_quote(4, 3, 90.0),
        make_quote(4, 4, 55.0, platform="app"),
        make_quote(4, 5, 3.0, category_id=GRAIN),
    ],
    "quote_corrections": [
        (1, 3, False, D1, 2, 40.0, datetime(2025, 6, 1)),
        (2, 10, True, D4, None, None, datetime(2025, 6, 1)),
    ],
}
LAST_DAY_INDEX = (0.3 * 600 + 0.4 * 90) / 0.7

MULTI_SHOP_OVERRIDES = {
    "price_quotes": [
        *(
            make_quote(1, 1, price, shop_id=shop)
            for shop, price in (("b", 10.0), ("a", 30.0), ("a", 10.0), ("c", 80.0))
        ),
        make_quote(1, 1, 1.0, shop_id=None),
        make_quote(1, 2, 5.0, shop_id="a"),
    ]
}

# Category n rises by n% a month online and half that in the official CPI. One revision arrives too late to be used.
INFLATION_RATES = range(1, 6)
INFLATION_OVERRIDES = {
    "price_quotes": [
        make_quote(
            month, rate, (1 + rate / 100) ** month.month, category_id=rate * FOOD + 7
        )
        for rate in INFLATION_RATES
        for month in (JANUARY, FEBRUARY, MARCH, APRIL)
    ],
    "official_cpi": [
        *(
            (rate * FOOD, FEBRUARY, 100 + rate / 2, date(2025, 3, 31))
            for rate in INFLATION_RATES
        ),
        *(
            (rate * FOOD, MARCH, 100 + rate / 2, date(2025, 4, 30))
            for rate in INFLATION_RATES
        ),
        *(
            (rate * FOOD, APRIL, 100.25 + rate / 2, date(2025, 5, 10))
            for rate in INFLATION_RATES
        ),
        (FOOD, MARCH, 150.0, date(2025, 5, 1)),
    ],
}


def override_quotes(*quotes: dict) -> dict:
    return {"price_quotes": quotes}


def formulas(dt: date, keys: tuple, values: tuple, *coverage: float) -> list[tuple]:
    return [
        (dt, *keys, name, value, D1, *coverage)
        for name, value in zip(("laspeyres", "paasche", "fisher"), values)
    ]


PRODUCT_1_KEYS = [("category", FOOD, None), ("category", GRAIN, None), ("sku", None, 1)]

# Maps each query name to its BASE_TABLES overrides and expected rows.
EXAMPLES = {
    "load_audit": (
        {},
        [(D1, 1, 4, 3, 3), (D2, 2, 4, 4, 7), (D3, 3, 1, 0, 7), (D4, 4, 4, 4, 11)],
    ),
    "daily_quality_metrics": (
        {},
        [
            (D1, 4, 1, 4, 3, 0, 0),
            (D2, 4, 2, 4, 4, 0, 1),
            (D3, 1, 1, 0, 0, 0, 5),
            (D4, 4, 2, 4, 4, 1, 3),
        ],
    ),
    "base_basket": (
        {},
        [
            (1, GRAIN, FOOD, D1, 10, 0.3, 0.3),
            (2, GRAIN, FOOD, D1, 20, 0.3, 0.3),
            (3, PHONES, GADGETS, D1, 100, 0.4, 0.4),
        ],
    ),
    "category_index_any_level": (
        {},
        [
            *(
                (dt, FOOD, 1, *metrics)
                for dt, *metrics in ((D1, 100, 3), (D2, 260, 3), (D4, 600, 2))
            ),
            *(
                (dt, GRAIN, 2, *metrics)
                for dt, *metrics in ((D1, 100, 3), (D2, 260, 3), (D4, 600, 2))
            ),
            *(
                (D1, GADGETS, 1, 100, 1),
                (D4, GADGETS, 1, 90, 1),
                (D1, PHONES, 2, 100, 1),
                (D4, PHONES, 2, 90, 1),
            ),
        ],
    ),
    "screened_index": (
        {},
        [(D1, 100, 100, 0), (D2, 260, 260, 0), (D4, LAST_DAY_INDEX, 90, 2)],
    ),
    "platform_index": (
        {},
        [
            *(
                ("p", D1, D1, 100, 4),
                ("p", D2, D1, 260, 3),
                ("p", D4, D1, LAST_DAY_INDEX, 3),
            ),
            *(("app", D2, D2, 100, 1), ("app", D4, D2, 110, 1)),
        ],
    ),
    "merge_rule_sensitivity": (
        {},
        [
            *(
                ("geometric", D1, 100),
                ("geometric", D2, 260),
                ("geometric", D4, LAST_DAY_INDEX),
            ),
            *(("plain", D1, 100), ("plain", D2, 248), ("plain", D4, 180 / 0.7)),
            *(
                ("volume", D1, 100),
                ("volume", D2, 600 / 8.75 + 200),
                ("volume", D4, (1800 / 8.75 + 36) / 0.7),
            ),
        ],
    ),
    "late_data_revisions": (
        {},
        [(D1, 100, 100, 0), (D2, 120, 260, 1), (D4, LAST_DAY_INDEX, LAST_DAY_INDEX, 0)],
    ),
    "correction_impact": (
        {},
        [
            (D1, 100, 100, 0),
            (D2, 260, 160, -100),
            (D4, LAST_DAY_INDEX, 90, 90 - LAST_DAY_INDEX),
        ],
    ),
    "category_contributions": (
        {},
        [
            *((D1, FOOD, 0.6, 0), (D1, GADGETS, 0.4, 0), (D2, FOOD, 1, 160)),
            *((D4, FOOD, 3 / 7, 1500 / 7), (D4, GADGETS, 4 / 7, -40 / 7)),
        ],
    ),
    "top_sku_contributors": (
        {},
        [(D2, 1, 2, 20, 80, 150), (D2, 2, 1, 10, 12, 10), (D4, 1, 1, 12, 60, 1440 / 7)],
    ),
    "basket_coverage": (
        {},
        [
            *(
                (D1, FOOD, 3, 3, 1),
                (D2, FOOD, 3, 3, 1),
                (D3, FOOD, 3, 0, 0),
                (D4, FOOD, 3, 2, 0.5),
            ),
            *(
                (D1, GADGETS, 1, 1, 1),
                (D2, GADGETS, 1, 0, 0),
                (D3, GADGETS, 1, 0, 0),
                (D4, GADGETS, 1, 1, 1),
            ),
        ],
    ),
    "price_change_counts": (
        {},
        [
            *(
                (1, 3, 2, 0, log(6) / 2, 2),
                (2, 2, 1, 0, log(4), 0),
                (3, 2, 0, 1, log(10 / 9), 1),
            ),
            *(
                (4, 2, 1, 0, log(1.1), 0),
                (5, 1, 0, 0, None, 0),
                (9, 1, 0, 0, None, None),
            ),
        ],
    ),
    "quote_catalog_audit": (
        {},
        [
            *((D1, "used", 4, 3, 0), (D3, "invalid", 1, 1, 0)),
            *(
                (D2, "used", 2, 2, 0),
                (D2, "not_in_basket", 1, 1, 0),
                (D2, "unknown_product", 1, 1, 0),
            ),
            *(
                (D4, "used", 2, 2, 0),
                (D4, "not_in_basket", 1, 1, 0),
                (D4, "no_weight", 1, 1, 1),
            ),
        ],
    ),
    "latest_category_ranking": (
        override_quotes(
            make_quote(1, 1, 10.0),
            make_quote(1, 3, 10.0),
            make_quote(2, 1, 11.0),
            make_quote(2, 3, 12.0),
            make_quote(3, 4, 5.0),
        ),
        [(1, "电子", D2, 120), (2, "食品", D2, 110)],
    ),
    "daily_average_price": (
        override_quotes(
            make_quote(1, 1, 10.0, sales_volume=3),
            make_quote(1, 1, 20.0, shop_id="S"),
            make_quote(1, 1, 99.0, sales_volume=-1),
            make_quote(1, 2, 4.0, sales_volume=None, shop_id=None),
            make_quote(1, 2, 8.0, sales_volume=0),
        ),
        [(D1, 1, 15, 12.5, 4, 50, 2, 2), (D1, 2, 6, 6, 0, 0, 2, 1)],
    ),
    "sales_weights": (
        override_quotes(
            make_quote(1, 1, 10.0, sales_volume=3),
            make_quote(1, 9, 30.0),
            make_quote(2, 1, 10.0, sales_volume=None),
        ),
        [
            (D1, 1, 3, 30, 0.5, 0.75),
            (D1, 9, 1, 30, 0.5, 0.25),
            (D2, 1, 0, 0, None, None),
        ],
    ),
    "index_with_coverage": (
        override_quotes(
            make_quote(1, 1, 10.0),
            make_quote(1, 9, 10.0, sales_volume=3),
            make_quote(2, 1, 20.0, sales_volume=0),
            make_quote(2, 9, 30.0),
        ),
        [
            *formulas(D1, ("overall", None, None), (100, 100, 100), 2, 40),
            *formulas(D2, ("overall", None, None), (275, 300, sqrt(275 * 300)), 2, 40),
            *formulas(D1, ("sku", None, 9), (100, 100, 100), 1, 30),
            *formulas(D2, ("sku", None, 9), (300, 300, 300), 1, 30),
            *(
                row
                for keys in PRODUCT_1_KEYS
                for row in formulas(D1, keys, (100, 100, 100), 1, 10)
            ),
            *(
                row
                for keys in PRODUCT_1_KEYS
                for row in formulas(D2, keys, (200, None, None), 1, 10)
            ),
        ],
    ),
    "chained_daily_index": (
        override_quotes(
            make_quote(1, 1, 10.0),
            make_quote(2, 1, 20.0),
            make_quote(2, 2, 10.0),
            make_quote(3, 2, 30.0),
            make_quote(4, 3, 1.0),
        ),
        [
            (D1, None, 100, 100),
            (D2, 2, 200, 200),
            (D3, 3, 600, None),
            (D4, None, 600, None),
        ],
    ),
    "multilateral_fisher_index": (
        override_quotes(
            make_quote(JANUARY, 1, 10.0),
            make_quote(FEBRUARY, 1, 20.0),
            make_quote(FEBRUARY, 2, 10.0),
            make_quote(MARCH, 2, 30.0),
        ),
        [(JANUARY, 100, 2), (FEBRUARY, 200, 2), (MARCH, 600, 1)],
    ),
    "monthly_inflation": (
        override_quotes(
            *(make_quote(JANUARY, 3, 10.0), make_quote(date(2025, 1, 31), 3, 30.0)),
            *(
                make_quote(date(2025, 12, 9), 3, 40.0),
                make_quote(date(2026, 1, 9), 3, 50.0),
            ),
        ),
        [
            (name, *month_row)
            for name in ("__ALL__", "电子")
            for month_row in (
                (JANUARY, 2, 200, None, None),
                (date(2025, 12, 1), 1, 400, None, None),
                (date(2026, 1, 1), 1, 500, 125, 250),
            )
        ],
    ),
    # The price rises for 40 days, then falls. Smoothing flattens the peak into a plateau starting four days earlier.
    "category_turning_points": (
        override_quotes(
            *(
                make_quote(offset + 1, 3, 140.0 - abs(offset - 40))
                for offset in range(81)
            )
        ),
        [(PHONES, day(37), "peak", 136)],
    ),
    "basket_turnover": (
        override_quotes(
            *(make_quote(date(2024, 12, 30), product, 5.0) for product in (1, 2)),
            *(
                make_quote(FEBRUARY, 1, 5.0),
                make_quote(FEBRUARY, 3, 5.0),
                make_quote(MARCH, 2, 5.0),
            ),
        ),
        [
            (FEBRUARY, FOOD, "kept", 1, 0.3),
            (FEBRUARY, FOOD, "left", 1, 0.3),
            (FEBRUARY, GADGETS, "entered", 1, 0.4),
        ],
    ),
    "shop_price_dispersion": (MULTI_SHOP_OVERRIDES, [(D1, 1, 3, 10, 10, 80, "a")]),
    "shop_price_level": (
        MULTI_SHOP_OVERRIDES,
        [
            (date(2025, 5, 1), shop, 1, 1, level)
            for shop, level in (("a", sqrt(1250)), ("b", sqrt(1250)), ("c", 800))
        ],
    ),
    "price_diffusion": (
        override_quotes(
            *(make_quote(1, 1, 10.0), make_quote(1, 2, 10.0), make_quote(2, 3, 10.0)),
            *(
                make_quote(31, product, price, category_id=GRAIN)
                for product, price in ((1, 11.0), (2, 10.0), (3, 5.0))
            ),
        ),
        [(day(31), FOOD, 1, 0, 1, 75)],
    ),
    # Day 33 is 18 June. Its baseline window runs from 30 to 10 days earlier.
    "promotion_effects": (
        override_quotes(
            *(
                make_quote(2, 1, 99.0),
                make_quote(3, 1, 10.0, sales_volume=2),
                make_quote(23, 1, 14.0, sales_volume=4),
            ),
            *(
                make_quote(24, 1, 15.0),
                make_quote(33, 1, 6.0, sales_volume=9),
                make_quote(24, 2, 5.0),
                make_quote(33, 2, 5.0),
            ),
        ),
        [(day(33), 1, 12, 0.5, 3, True)],
    ),
    # The median is 20, so 5 is on the inclusive lower bound and 81 is excluded as an outlier.
    "price_elasticity": (
        override_quotes(
            *(
                make_quote(1, 1, price, sales_volume=n)
                for price, n in ((5, 64), (10, 16), (20, 4), (40, 1), (81, 5))
            )
        ),
        [(GRAIN, 4, 1, -2)],
    ),
    "cpi_nowcast": (
        INFLATION_OVERRIDES,
        [
            (rate * FOOD, month, 100 + rate, training_rows, predicted)
            for rate in INFLATION_RATES
            for month, training_rows, predicted in (
                (FEBRUARY, 0, None),
                (MARCH, 5, None),
                (APRIL, 10, 100 + rate / 2),
            )
        ],
    ),
    "nowcast_accuracy": (
        INFLATION_OVERRIDES,
        [
            (rate * FOOD, 1, 0.25, rate / 2 - 0.25, rate / 2 + 0.25)
            for rate in INFLATION_RATES
        ],
    ),
    # Exactly half the baseline quote count is not flagged as "thin".
    "delivery_shortfalls": (
        override_quotes(
            *[make_quote(1, 1, None)] * 4,
            *[make_quote(2, 1, 1.0)] * 2,
            make_quote(3, 1, 1.0),
            make_quote(4, 1, 1.0, platform="app"),
        ),
        [("p", D3, 1, 3, "thin"), ("p", D4, 0, 7 / 3, "missing")],
    ),
    "daily_file_deliveries": (
        {
            "source_files": [
                (
                    "a/daily_price/daily_prices_20250517.csv",
                    datetime(2025, 5, 18, 0, 59),
                    b"",
                ),
                (
                    "a/daily_price/daily_prices_20250519.csv",
                    datetime(2025, 5, 20, 1),
                    b"",
                ),
                ("b/daily_price/daily_prices_20250518.csv", datetime(2025, 5, 18), b""),
                ("b/daily_price/daily_prices_20250532.csv", datetime(2025, 5, 18), b""),
            ]
        },
        [(D1, 1, 0, 1, 0), (D2, 2, 1, 1, 0), (D3, 1, 0, 1, 1)],
    ),
    "weight_sum_audit": (
        {
            "categories": [
                (FOOD, "甲", 1, 0.6, None, None),
                (GRAIN, "乙", 2, 0.60005, None, FOOD),
                (PHONES, "丙", 3, None, None, GRAIN),
                (3010000, "丁", 2, 0.1, None, 3000000),
            ],
            "products": [
                *(
                    {"category_id": GRAIN, "weight": weight}
                    for weight in (0.5, 0.5002, nan)
                ),
                {"category_id": PHONES, "weight": 1.0},
            ],
        },
        [
            (FOOD, 0, None, 1, 0.60005, None, True, "root"),
            (GRAIN, 3, 1.0002, 1, None, False, None, "ok"),
            (PHONES, 1, 1, 0, None, True, None, "other_branch"),
            (3010000, 0, None, 0, None, None, None, "unknown"),
        ],
    ),
}


def write_input_tables(folder, overrides: dict) -> str:
    tables = {**BASE_TABLES, **overrides}
    return write_tables(
        folder, **{**tables, "price_quotes": assign_quote_ids(tables["price_quotes"])}
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool, since each is too small to keep the cores busy."""
    folder = tmp_path_factory.mktemp("examples")
    queries = all_queries()

    def run_query(name: str):
        return queries[name](
            spark, write_input_tables(folder / name, EXAMPLES[name][0])
        ).toArrow()

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.callspec.params["name"]: pool.submit(
            run_query, item.callspec.params["name"]
        )
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][1])


def test_history_across_year_boundary_with_new_product_correction_review_gap_and_blocked_day(
    spark, tmp_path
):
    first_day, year_end, new_year, gap_day, spike_day = (
        JANUARY + timedelta(days=offset) for offset in range(-2, 3)
    )
    overrides = {
        "price_quotes": [
            *(
                make_quote(first_day, 1, 10.0),
                make_quote(year_end, 1, 99.0),
                make_quote(new_year, 1, 14.0),
                make_quote(spike_day, 1, 42.0),
            ),
            *(
                make_quote(year_end, 3, 20.0),
                make_quote(new_year, 3, 20.0),
                make_quote(new_year, 3, 2000.0),
            ),
            *(make_quote(gap_day, 3, 30.0), make_quote(spike_day, 3, 60.0)),
        ],
        "quote_corrections": [(1, 2, False, year_end, 1, 12.0, datetime(2025, 2, 1))],
        "quote_reviews": [(1, 7, True, datetime(2025, 2, 1))],
    }
    history = index_history_all_rules(spark, write_input_tables(tmp_path, overrides))
    columns = (
        "dt",
        "laspeyres",
        "chained_laspeyres",
        "laspeyres_chained_from",
        "filled_count",
        "blocked",
    )
    expected_overall = [
        (first_day, 100, 100, first_day, 0, False),
        (year_end, 120, 120, first_day, 0, False),
        (new_year, 100, 140, first_day, 0, False),
        (gap_day, 4400 / 34, 1.4 * 4400 / 34, first_day, 1, False),
        (spike_day, 300, 420, first_day, 0, True),
    ]
    assert_rows(
        history.filter("index_level = 'overall'").select(*columns), expected_overall
    )
    index_by_date = {new_year: 100, gap_day: 150, spike_day: 300}
    expected_new_product = [
        (dt, value, value, new_year, 0, dt == spike_day)
        for dt, value in index_by_date.items()
    ]
    assert_rows(
        history.filter(f"product_id = 3 OR category_id = {GADGETS}").select(*columns),
        expected_new_product * 2,
    )
