"""Latest versions, checks and quarantine on hand-made rows (made up for the test)."""

import datetime as dt

import pytest

from tests.conftest import ts
from valorem.plans import quality as Q

CATEGORIES = [(111301, "Bread", 1.0, "kg")]


def row(i, value, monday, loaded_day, code=111301, swap=False, date_to=True):
    start = ts(monday)
    end = start + dt.timedelta(days=6)
    if swap:
        start, end = end, start
    return (i, value, code, start, end if date_to else None, None, ts(loaded_day))


PRICES = [
    row(1, 10.0, "2010-01-04", "2010-01-11"),
    row(1, 11.0, "2010-01-04", "2010-02-01"),              # correction: later load wins
    row(2, 20.0, "2010-01-04", "2010-01-11"),
    row(2, 20.0, "2010-01-04", "2010-01-11"),              # exact repeat
    row(3, 30.0, "2010-01-04", "2010-01-11"),
    row(3, None, "2010-01-04", "2010-03-01"),              # latest version has no value
    row(4, 40.0, "2010-01-04", "2010-01-11", code=555),    # unknown category
    row(5, 50.0, "2010-01-04", "2010-01-11", swap=True),   # dates swapped
    row(6, 60.0, "2010-01-04", "2010-01-11", date_to=False),
    row(7, -1.0, "2010-01-04", "2010-01-11"),
]


@pytest.fixture(scope="module")
def root(make_root):
    return make_root({"price_obs": PRICES, "price_category": CATEGORIES})


def test_clean_prices_keep_the_latest_valid_version(spark, root):
    clean = {r.id: r.value for r in Q.run_clean_prices(spark, root).collect()}
    assert clean == {1: 11.0, 2: 20.0}


def test_quarantine_names_the_first_failed_check(spark, root):
    q = {r.id: r.reason for r in Q.run_price_quarantine(spark, root).collect()}
    assert q == {3: "null_value", 4: "unknown_category", 5: "bad_period",
                 6: "null_date_to", 7: "non_positive_value"}


def test_ingest_writes_and_reads_back_the_clean_table(spark, root):
    out = {r.id: (r.value, r.year) for r in Q.run_ingest_price_observations(spark, root).collect()}
    assert out == {1: (11.0, 2010), 2: (20.0, 2010)}


def test_code_list_integrity_counts_unknown_codes(spark, root):
    out = [tuple(r) for r in Q.run_code_list_integrity(spark, root).collect()]
    assert ("price_obs.category_code", "555", 1) in out
