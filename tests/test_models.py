"""Clustering recovers made-up growth groups; the anomaly model flags held-out errors.

Every row here is made up for the test.
"""

import datetime as dt
import random

from valorem.plans import models as Mo


def test_clusters_separate_rising_from_falling_products(spark):
    rows = []
    for i in range(4):
        for y in range(2010, 2018):
            rows.append((f"up{i}", y, 10.0 * (1.10 + 0.005 * i) ** (y - 2010)))
            rows.append((f"down{i}", y, 10.0 * (0.95 - 0.005 * i) ** (y - 2010)))
    means = spark.createDataFrame(rows, "product string, year int, mean double")
    out = {r.product: r.cluster for r in Mo.product_growth_clusters(means, k=2).collect()}
    assert len({out[f"up{i}"] for i in range(4)}) == 1
    assert len({out[f"down{i}"] for i in range(4)}) == 1
    assert out["up0"] != out["down0"]


def test_anomaly_model_flags_errors_in_the_held_out_year(spark):
    rnd = random.Random(3)
    rows = []
    i = 0
    for year in range(2010, 2014):
        for week in range(0, 52, 2):
            day = dt.date(year, 1, 4) + dt.timedelta(weeks=week)
            for region in ("R1", "R2", None):
                base = 20.0 * (1.03 ** (year - 2010)) * (1.2 if region == "R1" else 1.0)
                season = 1.1 if day.month in (12, 1) else 1.0
                value = base * season * rnd.uniform(0.97, 1.03)
                rows.append((i, value, 111301, day, day + dt.timedelta(days=6), region,
                             dt.datetime(year, 12, 31), year))
                i += 1
    # Prices keyed 100 times too large, only in the year the model does not train on.
    bad = {5000, 5001, 5002}
    held_out = [(j, 2100.0 + j, 111301, dt.date(2013, 6, 3), dt.date(2013, 6, 9), "R2",
                 dt.datetime(2013, 12, 31), 2013) for j in bad]
    clean = spark.createDataFrame(
        rows + held_out,
        "id bigint, value double, category_code int, date_from date, date_to date, "
        "region_code string, loaded_at timestamp_ntz, year int")
    scored = Mo.price_anomaly_model(clean, train_until_year=2012)
    flagged = {r.id for r in scored.where("is_anomaly").collect()}
    assert bad <= flagged
    # Ordinary rows, seasonal and regional shifts included, are not flagged.
    assert len(flagged - bad) <= 0.01 * len(rows)


def test_no_join_of_the_anomaly_model_shuffles_its_rows(spark):
    day = dt.date(2012, 1, 2)
    clean = spark.newSession().createDataFrame(
        [(i, 20.0 + i, 111301, day, None, year) for i, year in enumerate((2012, 2013))],
        "id bigint, value double, category_code int, date_from date, region_code string, year int")
    clean.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scored = Mo.score_prices(clean, Mo.fit_anomaly_model(clean, 2012))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
