"""Price analyses on small hand-made observations (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import ts
from valorem.operators.series import next_period, running_total
from valorem.plans import prices as P

CATEGORIES = [(111301, "Bread", 1.0, "kg"), (114201, "Milk", 1.0, "l"),
              (999, "Bread", 1.0, "kg")]   # shares a name with 111301, so they merge


def obs(i, value, code, monday, region=None, loaded=None):
    start = ts(monday)
    return (i, value, code, start, start + dt.timedelta(days=6), region,
            loaded or start + dt.timedelta(days=7))


PRICES = [
    obs(1, 10.0, 111301, "2006-01-02"),
    obs(2, 20.0, 999, "2006-03-06"),
    obs(3, None, 111301, "2006-05-01"),          # NULL price adds weight only
    obs(4, 30.0, 114201, "2006-05-01"),
    obs(5, 12.0, 111301, "2007-01-01"),
    obs(6, 33.0, 114201, "2007-01-01"),
    obs(7, 15.0, 111301, "2009-12-21"),          # 2008 is missing
    obs(8, 36.0, 114201, "2009-12-21"),
]


@pytest.fixture(scope="module")
def root(make_root):
    return make_root({"price_obs": PRICES, "price_category": CATEGORIES})


def test_summary_counts_null_prices_as_weight(spark, root):
    s = {(r.product, r.year): r for r in P.run_price_product_year_summary(spark, root).collect()}
    bread = s[("Bread", 2006)]
    assert (bread.n_obs, bread.mean_price, bread.weighted_sum) == (3, 15.0, 45.0)


def test_level_is_observation_weighted(spark, root):
    levels = {r.year: r.price_level for r in P.run_price_level_by_year(spark, root).collect()}
    # 2006: (45 + 30) / 4 rows
    assert levels == {2006: Decimal("18.75"), 2007: Decimal("22.50"), 2009: Decimal("25.50")}


def test_yoy_and_running_total(spark, root):
    yoy = [tuple(r) for r in P.run_price_yoy_pct(spark, root).orderBy("year").collect()]
    assert yoy == [(2006, Decimal("18.75"), Decimal("20.00")),
                   (2007, Decimal("22.50"), None), (2009, Decimal("25.50"), None)]
    run = [r.running_total for r in P.run_price_running_total(spark, root).collect()]
    assert run == [Decimal("18.75"), Decimal("41.25"), Decimal("66.75")]


def test_growth_ranking_is_sorted_and_uses_the_span_in_years(spark, root):
    ranked = P.run_price_growth_ranking(spark, root).collect()
    # Snapshots are the table-wide first and last end dates: only Bread has a
    # price in the first week, and both have one in the last week.
    assert [r.product for r in ranked] == ["Bread"]
    assert ranked[0].total_change_pct == Decimal("50.00")


def test_basket_bounds_use_the_first_and_last_year_of_the_table(spark, root):
    out = sorted(tuple(r) for r in P.run_basket_price_data_bounds(spark, root).collect())
    # Code 999 shares the name Bread but is not in the basket.
    assert out == [("Bread", 2006, Decimal("10.00")), ("Bread", 2009, Decimal("15.00")),
                   ("Milk", 2006, Decimal("30.00")), ("Milk", 2009, Decimal("36.00"))]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(2000, 2012), st.integers(-50, 50)),
                min_size=1, max_size=12, unique_by=lambda t: t[0]))
def test_guarded_lead_equals_self_join(spark, series):
    df = spark.createDataFrame(series, "year int, v int")
    got = {r.year: r.next_value for r in next_period(df, "year", "v").collect()}
    by_year = dict(series)
    assert got == {y: by_year.get(y + 1) for y in by_year}
    totals = {r.year: r.running_total for r in running_total(df, "year", "v").collect()}
    assert totals == {y: sum(v for x, v in series if x <= y) for y in by_year}


def test_repartitioning_changes_no_result(spark, root):
    prices = spark.read.parquet(f"{root}/price_obs.parquet")
    cats = spark.read.parquet(f"{root}/price_category.parquet")
    a = P.price_level_by_year(P.price_product_year_summary(prices, cats))
    b = P.price_level_by_year(P.price_product_year_summary(prices.repartition(5, "id"), cats))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("year") == 2006).count() == 1
