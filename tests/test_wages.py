"""Wage analyses on a small hand-made payroll table (made up for the test)."""

from decimal import Decimal

import pytest

from valorem.plans import wages as W

BRANCHES = [("A", "Farming"), ("B", "Mining")]
# (id, value, value_type, unit, calculation, industry, year, quarter)
PAYROLL = [
    (1, 5000.0, 1, 10, 100, "A", 2000, 1),
    (2, 6001.0, 1, 10, 100, "A", 2000, 2),
    (3, 4000.0, 1, 10, 100, "A", 2001, 1),   # at the floor: not a valid wage
    (4, 7000.0, 1, 10, 100, "A", 2001, 2),
    (5, 6000.0, 1, 10, 100, "A", 2003, 1),   # 2002 is missing
    (6, None, 1, 10, 100, "B", 2000, 1),     # NULL value
    (7, 9000.0, 1, 10, 100, "B", 2000, 2),
    (8, 8000.0, 1, 10, 100, "Z", 2000, 1),   # code missing from the code list
    (9, 5000.0, 1, 10, 100, None, 2001, 1),  # whole economy
]


@pytest.fixture(scope="module")
def root(make_root):
    return make_root({"payroll": PAYROLL, "payroll_branch": BRANCHES})


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_wage_by_industry_year_rounds_half_away(spark, root):
    out = rows(W.run_wage_by_industry_year(spark, root), "industry", "year")
    assert out == [("Farming", 2000, 5501), ("Farming", 2001, 7000),
                   ("Farming", 2003, 6000), ("Mining", 2000, 9000)]


def test_wage_by_year_pools_every_code(spark, root):
    # 2000: (5000 + 6001 + 9000 + 8000) / 4 = 7000.25
    assert rows(W.run_wage_by_year(spark, root), "year") == [
        (2000, 7000), (2001, 6000), (2003, 6000)]
    assert rows(W.run_wage_by_year_classified(spark, root), "year") == [
        (2000, 6667), (2001, 7000), (2003, 6000)]


def test_forward_change_is_null_across_a_gap(spark, root):
    out = rows(W.run_wage_yoy_pct(spark, root), "year")
    assert out == [(2000, 7000, Decimal("-14.29")), (2001, 6000, None), (2003, 6000, None)]


def test_trend_literal_is_always_rising_and_declines_answer_it(spark, root):
    assert {r.trend for r in W.run_wage_trend_literal(spark, root).collect()} == {"RISING"}
    out = rows(W.run_wage_declines(spark, root), "industry")
    assert out == [("Farming", 0, "RISING"), ("Mining", 0, "FLAT")]


def test_spread_and_ranking(spark, root):
    spread = W.run_wage_spread_by_year(spark, root).where("year = 2000").first()
    assert (spread.top_industry, spread.max_wage, spread.bottom_industry, spread.min_wage) == \
        ("Mining", 9000, "Farming", 5501)
    ranks = rows(W.run_industry_wage_ranking(spark, root).where("year = 2000"), "wage_rank")
    assert [(r[0], r[3], r[4]) for r in ranks] == [("Mining", 1, 2), ("Farming", 2, 2)]


def test_quarter_seasonality_uses_complete_years_only(spark, make_root):
    def wage(i, value, code, year, quarter):
        return (i, value, 1, 10, 100, code, year, quarter)

    payroll = [
        wage(1, 5000.0, "A", 2000, 1), wage(2, 5000.0, "A", 2000, 2), wage(3, 5000.0, "A", 2000, 3),
        wage(4, 9000.0, "A", 2000, 4), wage(4, 9000.0, "A", 2000, 4),   # bonus quarter, repeated
        wage(5, 6000.0, "A", 2001, 1), wage(6, 6000.0, "A", 2001, 2), wage(7, 6000.0, "A", 2001, 3),
        wage(8, 6000.0, "A", 2001, 4), wage(9, 3000.0, "A", 2001, 1),   # under the floor
        wage(10, 7000.0, "A", 2002, 1), wage(11, 7000.0, "A", 2002, 2),
        wage(12, 7000.0, "A", 2002, 3),                                # no fourth quarter
        wage(13, 9999.0, "Z", 2000, 1),                                # unknown industry code
        *[wage(20 + q, 8000.0, None, 2000, q) for q in (1, 2, 3, 4)],  # whole economy
    ]
    root = make_root({"payroll": payroll, "payroll_branch": BRANCHES})
    out = {(r.industry, r.quarter): (r.n_years, r.seasonal_index)
           for r in W.run_wage_quarter_seasonality(spark, root).collect()}
    assert out == {
        ("Farming", 1): (2, pytest.approx((5000 / 6000 * 100 + 100) / 2)),
        ("Farming", 2): (2, pytest.approx((5000 / 6000 * 100 + 100) / 2)),
        ("Farming", 3): (2, pytest.approx((5000 / 6000 * 100 + 100) / 2)),
        ("Farming", 4): (2, pytest.approx((9000 / 6000 * 100 + 100) / 2)),
        **{("Whole economy", q): (1, pytest.approx(100.0)) for q in (1, 2, 3, 4)},
    }
