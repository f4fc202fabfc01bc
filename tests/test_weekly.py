"""Weekly series, spells, affordability and quantile summaries on made-up prices."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from valorem.plans import repair, summaries

CATEGORIES = [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l")]
CLEAN = "id long, value double, category_code int, date_from date, date_to date, region_code string, " \
        "loaded_at timestamp_ntz, year int"
MONDAY = dt.date(2010, 12, 6)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame(CATEGORIES, "code int, name string, price_value double, price_unit string")


@pytest.fixture(scope="module")
def clean_rows(spark):
    def make(rows: list[tuple]):
        """Clean rows of ``(value, code, week, region)``, weeks counted from ``MONDAY``."""
        out = []
        for i, (value, code, week, region) in enumerate(rows):
            start = MONDAY + dt.timedelta(weeks=week)
            end = start + dt.timedelta(days=6)
            out.append((i, value, code, start, end, region, dt.datetime(2012, 1, 1), end.year))
        return spark.createDataFrame(out, CLEAN)
    return make


def test_quantiles_come_from_summaries(spark, clean_rows):
    rng = random.Random(8)
    rows = [(rng.lognormvariate(3, 1), code, week, None) for code, n in ((1, 150), (2, 1)) for week in range(70)
            for _ in range(n)]
    folder = tempfile.mkdtemp(prefix="summaries-") + "/months"
    clean = clean_rows(rows)
    first = clean.where("date_to < '2011-05-01'")
    summaries.add_price_summaries(first, folder)
    before = set(spark.read.parquet(folder).inputFiles())
    summaries.add_price_summaries(clean.where("date_to >= '2011-05-01'"), folder)
    stored = summaries.read_price_summaries(spark, folder)
    assert before < set(stored.inputFiles())
    months = {}
    for value, code, week, _ in rows:
        day = MONDAY + dt.timedelta(weeks=week, days=6)
        months.setdefault((code, day.year * 12 + day.month - 1), []).append(value)
    found = summaries.rolling_price_quantiles(stored).collect()
    assert len(found) == len(months)
    for r in found:
        last = r.month_start.year * 12 + r.month_start.month - 1
        values = sorted(v for m in range(last - 11, last + 1) for v in months.get((r.category_code, m), []))
        assert r.n_obs == len(values)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert abs(values.index(value) + 1 - share * len(values)) <= max(1, 0.01 * len(values)) + 1


def test_slipped_decimal_points_are_put_right(clean_rows):
    values = [10.0, 11.0, 9.0, 10.5, 1000.0, 0.1, 45.0, 5.2, 19.9]
    rows = [(v, 1, i, None) for i, v in enumerate(values)]
    rows += [(v, 2, 30, None) for v in (1.0, 100.0)]      # two values don't tell which is wrong
    clean = clean_rows([(v, c, 10 + i % 9 if c == 1 else w, r) for i, (v, c, w, r) in enumerate(rows)])
    found = {r.id: (r.value, r.original_value, r.decimal_shift) for r in repair.repair_slipped_prices(clean).collect()}
    assert found[4] == (10.0, 1000.0, 2) and found[5] == (10.0, 0.1, -2)
    assert all(found[i] == (v, v, 0) for i, (v, *_) in enumerate(rows) if i not in (4, 5))
