"""Parity, contributions, shares and backtests keep their laws on made-up figures."""

import math
import random

import pytest

from valorem.plans import backtest, decompose

MEANS = "product string, region string, year int, mean_price double"


def test_contributions_add_up_to_the_change(spark):
    rows = [("Bread", 2010, 3, 10.0), ("Milk", 2010, 1, 20.0), ("Gone", 2010, 2, 5.0), ("Bread", 2011, 1, 12.0),
            ("Milk", 2011, 3, 20.0), ("New", 2011, 1, 90.0), ("Bread", 2013, 1, 1.0), ("Bread", None, 5, 1.0)]
    summary = spark.createDataFrame([(p, y, n, m, n * m) for p, y, n, m in rows],
                                    "product string, year int, n_obs long, mean_price double, weighted_sum double")
    found = {(r.year, r.product): r.contribution_pp for r in decompose.price_change_contributions(summary).collect()}
    level, then = 60 / 6, 162 / 5
    assert found == {(2010, "Bread"): pytest.approx(3 / 6 * 2 / level * 100), (2010, "Milk"): 0,
                     (2010, None): pytest.approx((then / level - 1) * 100 - 10)}


def test_effects_add_up_to_wage_growth(spark):
    wages = spark.createDataFrame([("A", 2010, 100), ("B", 2010, 200), ("C", 2010, 900), ("A", 2011, 110), ("B", 2011, 190)],
                                  "industry string, year int, wage long")
    heads = spark.createDataFrame([("A", 2010, 5.0), ("B", 2010, 5.0), ("C", 2010, 5.0), ("A", 2011, 2.0), ("B", 2011, 8.0)],
                                  "industry string, year int, employees double")
    found = decompose.wage_growth_shift_share(wages, heads).collect()
    assert {r.industry for r in found} == {"A", "B"}
    assert sum(r.pay_effect_pp + r.move_effect_pp for r in found) == pytest.approx((174 / 150 - 1) * 100)


def test_later_years_never_change_a_forecast(spark):
    rows = [("price", "a", year, value) for year, value in
            [(2010, 1.0), (2011, 2.0), (2012, 4.0), (2013, 16.0), (2015, 5.0), (2016, 6.0)]]
    make = lambda rows: spark.createDataFrame(rows, "series string, name string, year int, value double")
    # 2013 would have been forecast as 8, half its value; 2015 has no year before it.
    first = backtest.forecast_backtest(make(rows[:5])).collect()
    assert [(r.n_years, round(r.forecast_error_pct, 9), r.naive_error_pct) for r in first] == [(1, 50.0, 75.0)]
    assert backtest.forecast_backtest(make(rows)).first().n_years == 2
    assert backtest.forecast_backtest(make(rows[:3])).collect() == []
