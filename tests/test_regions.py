"""Basket affordability per region on small hand-made tables (made up for the test)."""

import datetime as dt
from decimal import Decimal

from tests.conftest import ts
from valorem.plans import compare as C

CATEGORIES = [(111301, "Bread", 1.0, "kg"), (114201, "Milk", 1.0, "l"), (200000, "Eggs", 10.0, "pc")]
REGIONS = [("R1", "North"), ("R2", "South")]
# (id, value, value_type, unit, calculation, industry, year, quarter)
PAYROLL = [(1, 30000.0, 1, 10, 100, "A", 2010, 1), (2, 30001.0, 1, 10, 100, None, 2010, 2),
           (3, 3000.0, 1, 10, 100, "A", 2010, 3),          # under the wage floor
           (4, 32000.0, 1, 10, 100, "A", 2011, 1)]


def price(i, value, code, region, year):
    start = ts(f"{year}-03-01")
    return (i, value, code, start, start + dt.timedelta(days=6), region,
            start + dt.timedelta(days=7))


PRICES = [
    price(1, 20.0, 111301, "R1", 2010), price(2, 20.01, 111301, "R1", 2010),  # mean 20.005
    price(3, 15.0, 114201, "R1", 2010), price(4, None, 114201, "R1", 2010),
    price(5, 25.0, 111301, "R2", 2010),                      # no milk in R2: no basket
    price(6, 40.0, 200000, "R2", 2010),                      # not in the basket
    price(7, 10.0, 111301, None, 2010), price(8, 10.0, 114201, None, 2010),  # national
    price(9, 30.0, 111301, "R9", 2011), price(10, 20.0, 114201, "R9", 2011),  # unknown region
    price(11, 30.0, 111301, "R1", 2012), price(12, 20.0, 114201, "R1", 2012),  # no wage year
]


def test_baskets_per_region_use_the_national_wage(spark, make_root):
    root = make_root({"price_obs": PRICES, "price_category": CATEGORIES,
                      "area_region": REGIONS, "payroll": PAYROLL})
    out = [tuple(r) for r in C.run_basket_affordability_by_region(spark, root)
           .orderBy("year", "region_code").collect()]
    assert out == [
        # 20.01 (bread, half a cent rounds up) + 15.00 (milk); wage round(60001 / 2) = 30001
        ("R1", "North", 2010, Decimal("35.01"), 30001, 857),
        ("R9", None, 2011, Decimal("50.00"), 32000, 640),
    ]


def test_real_wage_growth_is_weighted_by_the_share_of_employees(spark):
    gaps = spark.createDataFrame(
        [("A", 2010, Decimal("5.00"), Decimal("3.00")), ("B", 2010, Decimal("1.00"), Decimal("3.00")),
         ("C", 2010, Decimal("4.00"), Decimal("3.00")),          # no headcount for C
         ("A", 2011, Decimal("2.00"), None)],                      # no price growth in 2011
        "industry string, year int, wage_change_pct decimal(18,2), price_change_pct decimal(18,2)")
    headcount = spark.createDataFrame(
        [("A", 2010, 4, 30.0), ("B", 2010, 4, 10.0), ("A", 2011, 4, 5.0)],
        "industry string, year int, n_obs bigint, employees double")
    out = {(r.industry, r.year): (r.real_growth_pp, r.employee_share, r.weighted_real_growth_pp)
           for r in C.wage_real_growth_by_industry(gaps, headcount).collect()}
    assert out == {("A", 2010): (Decimal("2.00"), 0.75, 1.5),
                   ("B", 2010): (Decimal("-2.00"), 0.25, -0.5),
                   ("C", 2010): (Decimal("1.00"), None, None),
                   ("A", 2011): (None, 1.0, None)}
