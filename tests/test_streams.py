"""Streaming jobs equal their batch definitions and do not double count on restart.

All rows are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import ts
from valorem.sources.schemas import SCHEMAS
from valorem.streaming.prices import (late_counts, stream_late_counts, stream_week_alerts,
                                      stream_weekly_means)
from valorem.streaming.wages import stream_wage_by_industry_year

BRANCHES = [("A", "Farming")]
CATEGORIES = [(111301, "Bread", 1.0, "kg")]


def folder_root(spark, tables: dict[str, list[list[tuple]]]) -> str:
    """Tables stored as folders; each inner list becomes its own file."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    for name, schema in SCHEMAS.items():
        for part in tables.get(name, [[]]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(
                os.path.join(root, f"{name}.parquet"))
    return root


def add_file(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
        os.path.join(root, f"{name}.parquet"))


def test_wage_stream_counts_copies_once_and_resumes(spark):
    first = [(1, 5000.0, 1, 10, 100, "A", 2000, 1), (1, 5000.0, 1, 10, 100, "A", 2000, 1),
             (2, 6001.0, 1, 10, 100, "A", 2000, 2)]
    root = folder_root(spark, {"payroll": [first], "payroll_branch": [BRANCHES]})
    job = tempfile.mkdtemp(prefix="wage-stream-")
    out = [tuple(r) for r in stream_wage_by_industry_year(spark, root, job).collect()]
    assert out == [("Farming", 2000, 2, 5501)]
    # A copy of id 2 and a new row arrive later; the job resumes from its checkpoint.
    add_file(spark, root, "payroll", [(2, 6001.0, 1, 10, 100, "A", 2000, 2),
                                      (3, 7000.0, 1, 10, 100, "A", 2000, 3)])
    out = [tuple(r) for r in stream_wage_by_industry_year(spark, root, job).collect()]
    assert out == [("Farming", 2000, 3, 6000)]


def obs(i, value, monday, loaded_days_after_end, region=None):
    start = ts(monday)
    end = start + dt.timedelta(days=6)
    return (i, value, 111301, start, end, region, end + dt.timedelta(days=loaded_days_after_end))


def test_weekly_means_apply_corrections_and_drop_late_rows(spark):
    first = [obs(1, 10.0, "2010-01-04", 1), obs(2, 20.0, "2010-01-04", 1),
             obs(3, 99.0, "2010-01-04", 40)]                  # late: dropped, counted
    later = [obs(1, 14.0, "2010-01-04", 5),                   # on-time correction of id 1
             obs(2, 50.0, "2010-01-04", 45)]                  # late correction: ignored
    root = folder_root(spark, {"price_obs": [first], "price_category": [CATEGORIES]})
    job = tempfile.mkdtemp(prefix="price-stream-")
    means = stream_weekly_means(spark, root, job).collect()
    assert [(r.n_obs, r.mean_price) for r in means] == [(2, 15.0)]
    add_file(spark, root, "price_obs", later)
    means = stream_weekly_means(spark, root, job).collect()
    assert [(r.n_obs, r.mean_price) for r in means] == [(2, 17.0)]
    late = {r.week_start: r.n_late for r in late_counts(spark, job).collect()}
    assert late == {dt.date(2010, 1, 4): 2}


def test_week_alerts_fire_once_per_week(spark):
    rows = [obs(1, 10.0, "2010-01-04", 1), obs(2, 13.0, "2010-01-11", 1),
            obs(3, 13.5, "2010-01-18", 1), obs(4, 20.0, "2010-01-25", 1, region="R1")]
    root = folder_root(spark, {"price_obs": [rows], "price_category": [CATEGORIES]})
    job = tempfile.mkdtemp(prefix="alert-stream-")
    alerts = [(r.week_start, round(r.change_pct, 6))
              for r in stream_week_alerts(spark, root, job).collect()]
    assert alerts == [(dt.date(2010, 1, 11), pytest.approx(30.0))]
    # Running again with nothing new repeats nothing.
    assert stream_week_alerts(spark, root, job).count() == 1


def test_a_row_that_moves_to_a_region_no_longer_counts_as_national(spark):
    rows = [obs(1, 10.0, "2010-01-04", 1), obs(2, 20.0, "2010-01-11", 1), obs(3, 10.0, "2010-01-11", 1),
            obs(2, 20.0, "2010-01-11", 2, region="R1")]
    for files in ([rows], [rows[:3], rows[3:]]):
        root = folder_root(spark, {"price_obs": files, "price_category": [CATEGORIES]})
        job = tempfile.mkdtemp(prefix="alert-stream-")
        assert stream_week_alerts(spark, root, job, batch_bytes=1).collect() == []


def test_version_merge_gives_the_same_result_when_a_batch_runs_again(spark):
    from valorem.streaming.prices import merge_versions, tag_rows

    categories = spark.createDataFrame(CATEGORIES, SCHEMAS["price_category"])
    schema = SCHEMAS["price_obs"]
    first = tag_rows(spark.createDataFrame(
        [obs(1, 10.0, "2010-01-04", 1), obs(2, 20.0, "2010-01-04", 1),
         obs(2, 20.0, "2010-01-04", 1)], schema), categories)          # exact repeat of id 2
    second = tag_rows(spark.createDataFrame(
        [obs(1, 12.0, "2010-01-04", 3), obs(1, 11.0, "2010-01-04", 3),  # tie: larger value wins
         obs(2, -1.0, "2010-01-04", 4),                                 # correction that fails
         obs(3, 30.0, "2010-01-04", 2), obs(4, 8.0, "2010-01-04", 50)], schema), categories)
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "ids")

    def changes(batch, batch_id):
        return sorted(tuple(r) for r in merge_versions(spark, path, batch, batch_id).collect())

    def table():
        return sorted((r.id, r.cur.value, r.set_batch) for r in spark.read.parquet(path).collect())

    assert changes(first, 0) == [("add", 111301, None, dt.date(2010, 1, 4), 10.0),
                                 ("add", 111301, None, dt.date(2010, 1, 4), 20.0)]
    expected = [("add", 111301, None, dt.date(2010, 1, 4), 12.0),
                ("add", 111301, None, dt.date(2010, 1, 4), 30.0),
                ("late", None, None, dt.date(2010, 1, 4), None),
                ("remove", 111301, None, dt.date(2010, 1, 4), 10.0),
                ("remove", 111301, None, dt.date(2010, 1, 4), 20.0)]
    assert changes(second, 1) == expected
    after = table()
    assert after == [(1, 12.0, 1), (2, -1.0, 1), (3, 30.0, 1)]
    # The same batch again, as after a stop before its commit: same changes, same table.
    assert changes(second, 1) == expected
    assert table() == after


def test_several_tasks_merge_the_ids_of_one_block(spark):
    from valorem.streaming.prices import merge_versions, tag_rows

    categories = spark.createDataFrame(CATEGORIES, SCHEMAS["price_category"])
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "ids")

    def merge(rows, batch_id):
        batch = tag_rows(spark.createDataFrame(rows, SCHEMAS["price_obs"]), categories)
        found = merge_versions(spark, path, batch, batch_id, block_size=8).collect()
        return sorted((r.kind, r.value) for r in found)

    assert merge([obs(i, 10.0 + i, "2010-01-04", 2) for i in range(12)], 0) == [
        ("add", 10.0 + i) for i in range(12)]
    assert len({r.f for r in spark.read.parquet(path).where("block = 0")
                .selectExpr("_metadata.file_path AS f").collect()}) > 1
    # Only id 3 gets a newer version; that of id 4 is older than the stored one.
    assert merge([obs(3, 50.0, "2010-01-04", 3), obs(4, 60.0, "2010-01-04", 1)], 1) == [
        ("add", 50.0), ("remove", 13.0)]
    stored = {r.id: (r.cur.value, r.set_batch) for r in spark.read.parquet(path).collect()}
    assert stored == {i: (50.0, 1) if i == 3 else (10.0 + i, 0) for i in range(12)}


def test_row_without_week_end_is_dropped_but_not_late(spark):
    first = [obs(1, 10.0, "2010-01-04", 1), obs(2, 30.0, "2010-01-04", 1)]
    undated = list(obs(1, 99.0, "2010-01-04", 9))
    undated[4] = None                                          # date_to missing
    root = folder_root(spark, {"price_obs": [first, [tuple(undated)]],
                               "price_category": [CATEGORIES]})
    job = tempfile.mkdtemp(prefix="price-stream-")
    means = stream_weekly_means(spark, root, job, batch_bytes=1).collect()
    assert [(r.n_obs, r.mean_price) for r in means] == [(2, 20.0)]
    assert stream_late_counts(spark, root, job).count() == 0


def test_conflicting_rows_of_one_id_resolve_as_in_the_batch_ingest(spark):
    from valorem.plans.quality import latest_price_versions

    # Same id, load time and value; only the region differs.
    rows = [obs(7, 12.0, "2010-01-04", 2), obs(7, 12.0, "2010-01-04", 2, region="R1")]
    root = folder_root(spark, {"price_obs": [rows], "price_category": [CATEGORIES]})
    job = tempfile.mkdtemp(prefix="price-stream-")
    means = [(r.region_code, r.n_obs) for r in stream_weekly_means(spark, root, job).collect()]
    batch = latest_price_versions(spark.createDataFrame(rows, SCHEMAS["price_obs"])).collect()
    assert means == [("R1", 1)]
    assert [r.region_code for r in batch] == ["R1"]


def test_an_alert_that_returns_is_emitted_once(spark):
    root = folder_root(spark, {"price_category": [CATEGORIES], "price_obs": [
        [obs(1, 10.0, "2010-01-04", 1), obs(2, 20.0, "2010-01-11", 1)]]})
    job = tempfile.mkdtemp(prefix="alert-stream-")
    stream_week_alerts(spark, root, job)
    for value, days in ((10.0, 2), (20.0, 3)):  # corrected away, then raised again
        add_file(spark, root, "price_obs", [obs(2, value, "2010-01-11", days)])
        current = stream_week_alerts(spark, root, job).count()
    assert current == 1
    assert spark.read.parquet(os.path.join(job, "emitted", "v=*")).count() == 1


def test_a_named_run_resumes(spark):
    from valorem.plans.streams import run_wage_stream_by_industry_year

    rows = [(1, 5000.0, 1, 10, 100, "A", 2000, 1)]
    root = folder_root(spark, {"payroll": [rows], "payroll_branch": [BRANCHES]})
    run_id = os.path.basename(root)
    for month in (2, 3):
        found = run_wage_stream_by_industry_year(spark, root, run_id).collect()
        assert [row[2] for row in found] == [month - 1]
        add_file(spark, root, "payroll", [(month, 5000.0, 1, 10, 100, "A", 2000, month)])


def batches_of(job: str) -> int:
    return sum(name.isdigit() for name in os.listdir(os.path.join(job, "checkpoint", "commits")))


def test_small_price_files_share_a_batch(spark):
    files = [[obs(i, 10.0 + i, "2010-01-04", 1), obs(0, 1.0 + i, "2010-01-04", 2 + i)] for i in range(1, 5)]
    root = folder_root(spark, {"price_obs": files, "price_category": [CATEGORIES]})
    for more, batches in (({}, 1), ({"batch_bytes": 1}, 4)):
        for stream in (stream_weekly_means, stream_week_alerts, stream_late_counts):
            job = tempfile.mkdtemp(prefix="price-stream-")
            found = stream(spark, root, job, **more).collect()
            assert batches_of(job) == batches
            if stream is stream_weekly_means:
                assert [(r.n_obs, r.mean_price) for r in found] == [(5, 11.0)]


def test_small_payroll_files_share_a_batch(spark):
    row = lambda i, value: (i, value, 1, 10, 100, "A", 2000, 1)
    root = folder_root(spark, {"payroll": [[row(i, 5000.0 + i), row(0, 9000.0)] for i in range(1, 4)],
                               "payroll_branch": [BRANCHES]})
    for more, batches in (({}, 1), ({"batch_bytes": 1}, 3)):
        job = tempfile.mkdtemp(prefix="wage-stream-")
        found = stream_wage_by_industry_year(spark, root, job, **more).collect()
        assert [tuple(r) for r in found] == [("Farming", 2000, 4, 6002)]
        assert batches_of(job) == batches
