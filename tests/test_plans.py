"""Plan checks: analyses stay in the JVM, never pair all rows, and push filters to the scan."""

import pytest

from valorem.plans import compare as C
from valorem.plans import economy as E
from valorem.plans import prices as P
from valorem.plans import wages as W

ANALYSES = [W.run_wage_by_industry_year, W.run_wage_yoy_pct, W.run_wage_declines,
            P.run_price_level_by_year, P.run_price_growth_ranking, P.run_price_outliers,
            C.run_purchasing_power, C.run_price_vs_wage_growth, C.run_real_wage_index,
            E.run_gdp_growth_association, E.run_country_gdp_top_k,
            C.run_basket_affordability_by_region, C.run_wage_real_growth_by_industry]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_no_python_and_no_pairing_of_all_rows(spark, root_sf001, run):
    text = plan_text(run(spark, root_sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text


def test_wage_floor_reaches_the_scan(spark, root_sf001):
    text = plan_text(W.run_wage_by_industry_year(spark, root_sf001))
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,4000.0)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_only_needed_columns_are_read(spark, root_sf001):
    text = plan_text(W.run_wage_by_year(spark, root_sf001))
    assert "ReadSchema: struct<value:double,payroll_year:int>" in text


def test_region_and_basket_filters_reach_the_scan(spark, root_sf001):
    text = plan_text(C.run_basket_affordability_by_region(spark, root_sf001))
    assert "PushedFilters: [IsNotNull(region_code), In(category_code, [111301,114201])" in text
    assert ("ReadSchema: struct<value:double,category_code:int,date_to:timestamp_ntz,"
            "region_code:string>") in text
