"""The analyses behind the five questions, against answers worked out by hand.

The wages and prices are made up. They hold a missing year on either side, rounding
ties, wages on the floor, NULL values, unknown codes and a week that spans New Year.
"""

from decimal import Decimal

import pytest

from tests.conftest import ts
from valorem.plans import compare as C
from valorem.plans import prices as P
from valorem.plans import wages as W

INDUSTRIES = [("A", "Farming"), ("B", "Building")]
WAGES = [("A", 2005, 9000), ("A", 2006, 10000), ("A", 2006, 10001), ("B", 2006, 20000),
         ("B", 2006, 4000), ("B", 2006, None), (None, 2006, 16000), ("A", 2007, 9500),
         ("B", 2007, 22000), ("A", 2009, 12000), ("B", 2009, 24000), ("A", 2010, 13000),
         ("B", 2010, 25000)]
PRODUCTS = [(111301, "Bread"), (114201, "Milk"), (900001, "Sugar"), (900002, "Wine")]
PRICES = [(111301, "2006-01-02", "2006-01-08", 14.0), (111301, "2006-01-02", "2006-01-08", 16.0),
          (114201, "2006-01-02", "2006-01-08", 10.0), (900001, "2006-01-02", "2006-01-08", 20.0),
          (111301, "2006-12-28", "2007-01-03", 18.0), (114201, "2007-06-04", "2007-06-10", 12.0),
          (114201, "2007-06-04", "2007-06-10", None), (999999, "2007-06-04", "2007-06-10", 500.0),
          (111301, "2009-06-01", "2009-06-07", 15.0), (111301, "2010-06-07", "2010-06-13", 25.0),
          (114201, "2010-06-07", "2010-06-13", 15.0), (114201, "2010-06-07", "2010-06-13", 15.01),
          (111301, "2011-12-05", "2011-12-11", 30.0), (114201, "2011-12-05", "2011-12-11", 16.0),
          (900001, "2011-12-05", "2011-12-11", 18.0), (900002, "2011-12-05", "2011-12-11", 100.0)]


@pytest.fixture(scope="module")
def build(make_root):
    def tables(wages=WAGES, prices=PRICES) -> str:
        return make_root({
            "payroll": [(i, None if value is None else float(value), 1, 1, 1, code, year, 1)
                        for i, (code, year, value) in enumerate(wages)],
            "payroll_branch": INDUSTRIES,
            "price_obs": [(i, value, code, ts(start), end and ts(end), None, ts("2012-01-01"))
                          for i, (code, start, end, value) in enumerate(prices)],
            "price_category": [(code, name, 1.0, "kg") for code, name in PRODUCTS]})

    return tables


@pytest.fixture(scope="module")
def root(build):
    return build()


def answers(df, *columns: str) -> list[tuple]:
    """Rows in order of their first columns, decimals as text."""
    found = [tuple(str(v) if isinstance(v, Decimal) else v for v in row)
             for row in df.select(*columns).collect()]
    return sorted(found, key=lambda row: [(v is not None, v) for v in row])


def test_wages(spark, root):
    assert answers(W.run_wage_by_industry_year(spark, root), "industry", "year", "wage") == [
        ("Building", 2006, 20000), ("Building", 2007, 22000), ("Building", 2009, 24000),
        ("Building", 2010, 25000), ("Farming", 2005, 9000), ("Farming", 2006, 10001),
        ("Farming", 2007, 9500), ("Farming", 2009, 12000), ("Farming", 2010, 13000)]
    assert answers(W.run_wage_by_year_classified(spark, root), "year", "wage") == [
        (2005, 9000), (2006, 13334), (2007, 15750), (2009, 18000), (2010, 19000)]
    assert answers(W.run_wage_yoy_pct(spark, root), "year", "wage", "change_pct") == [
        (2005, 9000, "55.56"), (2006, 14000, "12.50"), (2007, 15750, None),
        (2009, 18000, "5.56"), (2010, 19000, None)]
    assert answers(W.run_wage_trend_literal(spark, root), "industry", "trend") == [
        ("Building", "RISING"), ("Farming", "RISING")]
    assert answers(W.run_wage_declines(spark, root), "industry", "n_declines") == [
        ("Building", 0), ("Farming", 1)]


def test_price_levels(spark, root):
    assert answers(P.run_price_running_total(spark, root), "year", "price_level", "running_total") == [
        (2006, "15.00", "15.00"), (2007, "14.00", "29.00"), (2009, "15.00", "44.00"),
        (2010, "18.34", "62.34"), (2011, "41.00", "103.34")]
    assert answers(P.run_price_yoy_pct(spark, root), "year", "change_pct") == [
        (2006, "-6.67"), (2007, None), (2009, "22.27"), (2010, "123.56"), (2011, None)]
    assert answers(P.run_price_yoy_diff(spark, root), "year", "change") == [
        (2006, "-1.00"), (2007, None), (2009, "3.34"), (2010, "22.66"), (2011, None)]


def test_years_and_bounds(spark, root):
    assert answers(P.run_price_years(spark, root), "year") == [
        (2006,), (2007,), (2009,), (2010,), (2011,)]
    assert answers(W.run_wage_years(spark, root), "year") == [
        (2005,), (2006,), (2007,), (2009,), (2010,)]
    assert answers(C.run_common_years(spark, root), "year") == [(2006,), (2007,), (2009,), (2010,)]
    assert [tuple(row) for row in C.run_common_year_bounds(spark, root).collect()] == [(2006, 2010)]
    assert answers(C.run_wage_at_common_bounds(spark, root), "year", "wage") == [
        (2006, 13334), (2010, 19000)]


def test_purchasing_power(spark, root):
    assert answers(C.run_purchasing_power(spark, root), "product", "year", "price", "wage",
                   "units_per_wage") == [
        ("Bread", 2006, "15.00", 13334, 889), ("Bread", 2010, "25.00", 19000, 760),
        ("Milk", 2006, "10.00", 13334, 1333), ("Milk", 2010, "15.01", 19000, 1266)]


def test_growth_ranking(spark, root):
    ranking = P.run_price_growth_ranking(spark, root)
    columns = ["product", "first_price", "first_date", "last_price", "last_date", "total_change_pct"]
    found = ranking.collect()
    assert [tuple(str(row[c]) for c in columns) for row in found] == [
        ("Sugar", "20.00", "2006 01 02", "18.00", "2011 12 05", "-10.00"),
        ("Milk", "10.00", "2006 01 02", "16.00", "2011 12 05", "60.00"),
        ("Bread", "15.00", "2006 01 02", "30.00", "2011 12 05", "100.00")]
    assert [row.cagr_pct for row in found] == pytest.approx([-2.085164, 9.856054, 14.869835], abs=1e-6)
    assert [row["product"] for row in P.run_slowest_growing_product(spark, root).collect()] == ["Sugar"]


def test_prices_against_wages(spark, root):
    assert answers(C.run_price_vs_wage_growth(spark, root), "year", "gap_label") == [
        (2005, "NO DATA"), (2006, "-19.17"), (2007, "NO DATA"), (2009, "16.71"), (2010, "NO DATA")]
    assert answers(C.run_price_outpaces_wage_years(spark, root), "year") == [(2009,)]


def test_real_wage_index(spark, root):
    # The base is 2006: wage 14000, level 15.00.
    found = {row.year: row for row in C.run_real_wage_index(spark, root).collect()}
    assert sorted(found) == [2006, 2007, 2009, 2010]
    assert tuple(found[2006]) == (2006, 100.0, 100.0, 100.0)
    assert found[2007].wage_index == pytest.approx(112.5)
    assert found[2007].price_index == pytest.approx(14 / 15 * 100)
    assert found[2007].real_wage_index == pytest.approx(112.5 * 15 / 14)


def test_one_common_year(spark, build):
    only = build([row for row in WAGES if row[1] == 2006], [row for row in PRICES if row[2][:4] == "2006"])
    assert answers(C.run_purchasing_power(spark, only), "product", "year") == [("Bread", 2006), ("Milk", 2006)]
    assert {row.cagr_pct for row in P.run_price_growth_ranking(spark, only).collect()} == {None}


def test_no_common_year(spark, build):
    apart = build([row for row in WAGES if row[1] == 2005])
    assert [tuple(row) for row in C.run_common_year_bounds(spark, apart).collect()] == [(None, None)]
    for run in (C.run_wage_at_common_bounds, C.run_basket_price_common_bounds, C.run_purchasing_power):
        assert run(spark, apart).isEmpty()


def test_first_year_without_valid_wages(spark, build):
    low = build([(code, year, 4000 if year == 2006 else value) for code, year, value in WAGES])
    assert answers(C.run_purchasing_power(spark, low), "product", "year") == [("Bread", 2010), ("Milk", 2010)]


def test_first_price_of_zero(spark, build):
    free = build(prices=[(*row[:3], 0.0 if row[0] == 900001 and row[3] == 20.0 else row[3]) for row in PRICES])
    sugar = P.run_price_growth_ranking(spark, free).where("product = 'Sugar'").first()
    assert (sugar.total_change_pct, sugar.cagr_pct) == (None, None)
