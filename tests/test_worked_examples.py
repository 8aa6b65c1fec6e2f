"""Test metrics against hand-calculated values, covering ties and zero denominators where they can occur."""

from __future__ import annotations

from datetime import date

import pytest

from clickmill import schema
from clickmill.operators import (
    dashboard,
    funnel,
    gates,
    kpis,
    prices,
    profiles,
    retention,
    summaries,
)
from clickmill.operators.cleaning import with_date
from tests.comparing import assert_same_rows
from tests.made_up import NAN, make_event, profile_key, table

FIRST, SECOND, THIRD = (date(2019, 10, day) for day in (1, 2, 3))

# User 1 views twice, adds to cart and purchases in one session. User 2 only views.
# User 3 purchases two days later without a view event.
SHOP_EVENTS = [
    make_event(),
    make_event(product_id=2),
    make_event(event_type="cart"),
    make_event(event_type="purchase", price=10.1),
    make_event(user_id=2, user_session="s2"),
    make_event(
        day="2019-10-03",
        event_type="purchase",
        user_id=3,
        user_session="s3",
        brand="zed",
        price=0.2,
    ),
    make_event(
        day="2019-10-03",
        event_type="purchase",
        user_id=None,
        user_session=None,
        brand="zed",
        price=NAN,
    ),
]

# Session counts for view, cart and purchase. Brands a and b tie on purchases, and c has no views.
BRAND_METRICS = {
    "a": (100, 20, 10),
    "b": (50, None, 10),
    "c": (None, 4, 5),
    "d": (100, 30, None),
}

RETENTION_ROWS = [
    (FIRST, 0, 10, 10, 1.0),
    (FIRST, 1, 5, 10, 0.5),
    (FIRST, 2, 1, 10, 0.1),
]
RETENTION_ROWS += [
    (SECOND, 0, 30, 30, 1.0),
    (SECOND, 1, 9, 30, 0.3),
    (THIRD, 0, 4, 4, 1.0),
]


@pytest.fixture
def events(spark):
    return with_date(table(spark, SHOP_EVENTS))


@pytest.fixture
def brand_funnel(spark):
    rows = [
        (brand, *pair)
        for brand, counts in BRAND_METRICS.items()
        for pair in zip(schema.STAGES, counts)
    ]
    return table(
        spark,
        [(stage, n, 1, "brand", None, brand) for brand, stage, n in rows if n],
        schema.FUNNEL,
    )


def test_headline_kpis(events):
    assert_same_rows(kpis.headline_kpis(events), [(3, 3, 3, 2, 2, 2, 10.3, 1.0, 2 / 3)])
    assert_same_rows(
        kpis.headline_kpis(events.filter("user_id IS NULL")),
        [(0, 0, 0, 0, 0, 0, 0.0, None, None)],
    )


def test_overview_cards_sum_daily_counts(spark):
    rows = [
        ("view", 10, 6, "global", None),
        ("purchase", 4, 2, "global", None),
        ("view", 99, 99, "daily", None),
    ]
    rows += [
        ("view", 8, 5, "daily", FIRST),
        ("view", 8, 4, "daily", SECOND),
        ("cart", 1, 1, "daily", SECOND),
    ]
    rows += [("purchase", 4, 2, "daily", THIRD)]
    assert_same_rows(
        dashboard.overview_cards(table(spark, rows, schema.FUNNEL), THIRD, THIRD),
        [
            ("global", None, None, 10, 6, 0, 4, 40.0),
            ("all_days", FIRST, THIRD, 16, 9, 1, 4, 25.0),
            ("range", THIRD, THIRD, 0, 0, 0, 4, 0.0),
        ],
    )


def test_conversion_rates(events):
    assert_same_rows(
        funnel.conversion_rates(events).filter("basis = 'session'").drop("basis"),
        [
            ("global", None, 2, 1, 2, 0.5, 2.0, 1.0),
            ("category", "home.lamp", 2, 1, 2, 0.5, 2.0, 1.0),
            ("daily", "2019-10-01", 2, 1, 1, 0.5, 1.0, 0.5),
            ("daily", "2019-10-03", 0, 0, 1, None, None, None),
            ("brand", "acme", 2, 1, 1, 0.5, 1.0, 0.5),
            ("brand", "zed", 0, 0, 1, None, None, None),
        ],
    )


def test_brand_kpis_against_market_benchmark(brand_funnel):
    assert_same_rows(
        dashboard.brand_kpis(brand_funnel),
        [
            ("a", 100, 20, 10, 10.0, 10.0, 0.0, "up", 1),
            ("b", 50, 0, 10, 20.0, 10.0, 10.0, "up", 2),
            ("c", 0, 4, 5, 0.0, 10.0, -10.0, "down", 3),
            ("d", 100, 30, 0, 0.0, 10.0, -10.0, "down", 4),
        ],
    )


def test_brand_steps(brand_funnel):
    assert_same_rows(
        dashboard.brand_steps(brand_funnel).filter("brand IN ('b', 'c')"),
        [
            ("b", "view", 1, 50, 1.0, None, None),
            ("b", "cart", 2, 0, 0.0, 0.0, 1.0),
            ("b", "purchase", 3, 10, 0.2, None, None),
            ("c", "view", 1, 0, None, None, None),
            ("c", "cart", 2, 4, None, None, None),
            ("c", "purchase", 3, 5, None, 1.25, -0.25),
        ],
    )


def test_brand_outside_top_n_is_last_in_its_own_peer_list(brand_funnel):
    assert_same_rows(
        dashboard.brand_peers(brand_funnel, peers=2),
        [
            ("a", "a", 10, 1, True),
            ("a", "b", 10, 2, False),
            ("b", "a", 10, 1, False),
            ("b", "b", 10, 2, True),
            ("c", "a", 10, 1, False),
            ("c", "c", 5, 3, True),
        ],
    )


def test_heat_map_values_and_color_cap(spark):
    assert_same_rows(
        retention.heat_map(table(spark, RETENTION_ROWS, schema.RETENTION), days=2),
        [
            (FIRST, 10, 0.5, 0.1, 0.48),
            (SECOND, 30, 0.3, None, 0.48),
            (THIRD, 4, None, None, 0.48),
        ],
    )
    for rows, cap in ((RETENTION_ROWS[2:3], 0.15), (RETENTION_ROWS[:1], 1.0)):
        assert (
            retention.heat_map(table(spark, rows, schema.RETENTION)).first().color_cap
            == cap
        )


def test_pooled_retention_weights_cohorts_by_size(spark):
    pooled_df = retention.pooled_retention_curve(
        table(spark, RETENTION_ROWS, schema.RETENTION)
    )
    assert_same_rows(
        pooled_df, [(0, 3, 44, 44, 1.0), (1, 2, 14, 40, 0.35), (2, 1, 1, 10, 0.1)]
    )


def test_weekly_and_monthly_cohorts_across_year_boundary(spark):
    rows = [make_event(day=day) for day in ("2019-12-31", "2020-01-05", "2020-01-06")]
    rows += [
        make_event(day="2019-12-20", user_id=2, event_type="cart"),
        make_event(day="2020-01-01", user_id=2),
    ]
    assert_same_rows(
        retention.calendar_retention(with_date(table(spark, rows))),
        [
            ("week", date(2019, 12, 30), 0, 2, 2, 1.0),
            ("week", date(2019, 12, 30), 1, 1, 2, 0.5),
            ("month", date(2019, 12, 1), 0, 1, 1, 1.0),
            ("month", date(2019, 12, 1), 1, 1, 1, 1.0),
            ("month", date(2020, 1, 1), 0, 1, 1, 1.0),
        ],
    )


def test_funnel_per_stored_segment(spark):
    profile_rows = [
        {"row_key": profile_key(user_id), "rfm": {"segment": "Core Users"}}
        for user_id in (1, 2, 9)
    ]
    assert_same_rows(
        profiles.segment_funnel(
            table(spark, SHOP_EVENTS * 2),
            table(spark, profile_rows, schema.PROFILE_STORE),
        ),
        [
            (True, "Core Users", 2, 2, 1, 1, 10.1, 0.5),
            (False, None, 1, 0, 0, 1, 0.2, None),
        ],
    )


def test_missing_days_and_stages(events):
    missing_day = [(SECOND, stage, True) for stage in schema.STAGES]
    assert_same_rows(
        gates.missing_stage_days(events),
        [*missing_day, (THIRD, "view", False), (THIRD, "cart", False)],
    )


def test_daily_summaries(events):
    assert_same_rows(
        summaries.user_daily(events),
        [
            (FIRST, 1, 4, 2, 1, 1, 1, 10.1),
            (FIRST, 2, 1, 1, 0, 0, 1, 0.0),
            (THIRD, 3, 1, 0, 0, 1, 1, 0.2),
        ],
    )
    assert_same_rows(
        summaries.product_daily(events),
        [
            (FIRST, 1, 2, 1, 1, 2, 2, 1, 10.1),
            (FIRST, 2, 1, 0, 0, 1, 1, 0, 0.0),
            (THIRD, 1, 0, 0, 2, 1, 1, 1, 0.2),
        ],
    )


def test_zero_prices_are_classified_by_lower_median_of_distinct_events(spark):
    prices_by_product = {
        1: [0.0, 0.0, 4.0, 9.0, 9.0, 9.0, 1.0, 7.0],
        2: [-0.0, -1.0, NAN, None],
        3: [5.0],
        None: [0.0, 2.0],
    }
    rows = [
        make_event(product_id=product, price=price)
        for product, values in prices_by_product.items()
        for price in values
    ]
    assert_same_rows(
        prices.classify_zero_price_products(
            table(spark, [*rows, make_event(event_type="purchase", price=0.0)])
        ),
        [
            (1, 2, 1, 4, 4.0, "error"),
            (2, 1, 0, 0, None, "free"),
            (None, 1, 0, 1, None, "unknown"),
        ],
    )
