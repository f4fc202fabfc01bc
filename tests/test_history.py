"""Versions over time: as-of reads, vintages and revisions of made-up observations."""

import datetime as dt
import os
import random
import tempfile

import pytest

from tests.conftest import ts
from valorem.plans import prices as P

CATEGORIES = [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l"), (3, "Bread", 0.5, "kg")]


@pytest.fixture(scope="module")
def tables(spark, make_root):
    """Random versions with ties, repeats, missing values and unknown codes."""
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        start = ts("2010-01-04") + dt.timedelta(weeks=rng.randint(0, 110))
        end = rng.choice([start + dt.timedelta(days=6)] * 8 + [None, start])
        rows.append((rng.randint(1, 120), rng.choice([None, -1.0, 5.0, 6.5, 7.25, 9.0]), rng.choice([1, 1, 2, 3, 99]),
                     start, end, rng.choice([None, "R1", "R2"]), ts(f"201{rng.choice([0, 1, 3])}-0{rng.randint(1, 4)}-01")))
    root = make_root({"price_obs": rows + rows[:30], "price_category": CATEGORIES})
    return rows, spark.read.parquet(f"{root}/price_obs.parquet"), spark.read.parquet(f"{root}/price_category.parquet")


def key(row):
    """The order of versions, nulls first."""
    return (row[6],) + tuple((v is not None, v) for v in row[1:6])


def test_a_value_that_appears_or_vanishes_is_a_revision(spark, make_root):
    week = (ts("2010-01-04"), ts("2010-01-10"), None)
    rows = [(1, None, 1, *week, ts("2010-02-01")), (1, 5.0, 1, *week, ts("2010-03-01")),
            (2, 5.0, 1, *week, ts("2010-02-01")), (2, None, 1, *week, ts("2010-03-01")),
            (3, 5.0, 1, *week, ts("2010-02-01")), (3, 6.0, 1, *week, ts("2010-03-01")),
            (4, None, 1, *week, ts("2010-02-01")), (4, None, 1, *week, ts("2010-03-01")),
            (5, 5.0, 1, *week, ts("2010-02-01")), (5, 5.0, 1, *week, ts("2010-03-01"))]
    root = make_root({"price_obs": rows})
    found = P.run_price_revision_report(spark, root).collect()
    assert [(r.category_code, r.year, r.n_revised) for r in found] == [(1, 2010, 3)]
    assert found[0].mean_abs_revision_pct == pytest.approx(20.0)
