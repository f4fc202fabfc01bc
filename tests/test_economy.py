"""Country analyses on a hand-made economy table (made up for the test)."""

import pytest

from valorem.plans import economy as E

ECONOMY = [
    ("Aland", 2000, 100.0, 10.0, None, None),
    ("Aland", 2001, 110.0, 10.0, None, None),
    ("Aland", 2003, 121.0, 11.0, None, None),   # 2002 missing
    ("Borea", 2000, 0.0, 5.0, None, None),      # zero GDP
    ("Borea", 2001, 50.0, 5.0, None, None),
    ("Corvo", 2000, 100.0, 20.0, None, None),   # ties Aland in 2000
    ("Corvo", 2001, None, 20.0, None, None),
]
COUNTRIES = [("Aland", "AL", None, "North", "ALC", 10, None),
             ("Borea", "BO", None, "North", "BOC", 5, None)]


@pytest.fixture(scope="module")
def root(make_root):
    return make_root({"economy": ECONOMY, "country_info": COUNTRIES})


def test_growth_is_null_across_gaps_and_zero(spark, root):
    g = {(r.country, r.year): r.growth_pct for r in E.run_gdp_growth_by_country(spark, root).collect()}
    assert g[("Aland", 2001)] == pytest.approx(10.0)
    assert g[("Aland", 2003)] is None
    assert g[("Borea", 2001)] is None
    assert g[("Corvo", 2001)] is None


def test_top_k_breaks_ties_by_name(spark, root):
    top = [(r.year, r.rank, r.country) for r in
           E.country_gdp_top_k(spark.read.parquet(f"{root}/economy.parquet"), k=2)
           .orderBy("year", "rank").collect()]
    assert top[:2] == [(2000, 1, "Aland"), (2000, 2, "Corvo")]
    assert [t for t in top if t[0] == 2001] == [(2001, 1, "Aland"), (2001, 2, "Borea")]


def test_gdp_per_capita_drops_unlisted_countries(spark, root):
    out = {r.year: (r.n_countries, r.gdp_per_capita)
           for r in E.run_gdp_per_capita_by_continent(spark, root).collect()}
    assert out[2000] == (2, pytest.approx(100.0 / 15.0))
