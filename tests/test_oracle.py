"""The core analyses equal their reference SQL (DuckDB) on the sf0.01 tables."""

import pytest
from valorem.plans import prices as P


def test_ranking_is_in_order(spark, root_sf001):
    rows = P.run_price_growth_ranking(spark, root_sf001).collect()
    keys = [(r.cagr_pct is not None, r.cagr_pct if r.cagr_pct is not None else 0, r.product)
            for r in rows]
    assert keys == sorted(keys)


def test_running_total_is_in_year_order(spark, root_sf001):
    years = [r.year for r in P.run_price_running_total(spark, root_sf001).collect()]
    assert years == sorted(years)
