"""Incremental merge by month equals the full clean table, also after restarts."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_quality import CATEGORIES, PRICES
from valorem.plans import merge as M
from valorem.plans import quality as Q
from valorem.session import list_names


@pytest.fixture(scope="module")
def tables(spark, make_root):
    root = make_root({"price_obs": PRICES, "price_category": CATEGORIES})
    return (spark.read.parquet(f"{root}/price_obs.parquet"),
            spark.read.parquet(f"{root}/price_category.parquet"))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_equals_full_ingest(spark, tables):
    prices, cats = tables
    folder = tempfile.mkdtemp(prefix="merge-")
    merged = M.incremental_price_merge(spark, prices, cats, folder)
    assert as_set(merged) == as_set(Q.clean_prices(prices, cats))
    # Months 2010-01, 2010-02 and 2010-03 were merged and marked; the staged copy is gone.
    assert list_names(spark, os.path.join(folder, "commits")) == ["2010-01", "2010-02", "2010-03"]
    assert list_names(spark, os.path.join(folder, "staged")) == []


def test_restart_resumes_and_rerun_changes_nothing(spark, tables):
    prices, cats = tables
    folder = tempfile.mkdtemp(prefix="merge-")
    # A first run that stopped after January ...
    first = M.merge_price_batches(spark, prices.where(F.month("loaded_at") == 1), folder)
    assert first == ["2010-01"]
    # ... resumes with the later months only.
    assert M.merge_price_batches(spark, prices, folder) == ["2010-02", "2010-03"]
    assert M.merge_price_batches(spark, prices, folder) == []
    assert as_set(M.merged_clean_prices(spark, folder, cats)) == \
        as_set(Q.clean_prices(prices, cats))


def test_a_month_touches_no_earlier_part(spark, tables):
    prices, _ = tables
    folder = tempfile.mkdtemp(prefix="merge-")

    def files() -> dict[str, int]:
        found = glob.glob(f"{folder}/versions/**/*.parquet", recursive=True)
        return {name: os.stat(name).st_mtime_ns for name in found}

    # Ids far apart, each with a correction in every later month.
    spread = prices.withColumn("id", F.col("id") * 1_000_003)
    M.merge_price_batches(spark, spread.where(F.month("loaded_at") == 1), folder)
    before = files()
    M.merge_price_batches(spark, spread, folder)
    after = files()
    assert before and before.items() <= after.items()
    added = spark.read.parquet(*(after.keys() - before.keys())).count()
    assert added <= spread.where(F.month("loaded_at") > 1).count()


def test_valid_id_whose_correction_fails_is_removed(spark, tables):
    prices, cats = tables
    folder = tempfile.mkdtemp(prefix="merge-")
    M.merge_price_batches(spark, prices.where(F.month("loaded_at") == 1), folder)
    # After January id 3 is valid; its March correction has no value.
    assert 3 in {r.id for r in M.merged_clean_prices(spark, folder, cats).collect()}
    M.merge_price_batches(spark, prices, folder)
    assert 3 not in {r.id for r in M.merged_clean_prices(spark, folder, cats).collect()}


def test_rows_loaded_after_a_run_in_the_same_month_are_merged(spark, tables):
    prices, cats = tables
    folder = tempfile.mkdtemp(prefix="merge-")
    early = prices.where((F.month("loaded_at") == 1) & (F.col("id") != 2))
    assert M.merge_price_batches(spark, early, folder) == ["2010-01"]
    assert M.merge_price_batches(spark, prices.where(F.month("loaded_at") == 1), folder) == ["2010-01"]
    assert M.merge_price_batches(spark, prices.where(F.month("loaded_at") == 1), folder) == []
    M.merge_price_batches(spark, prices, folder)
    assert as_set(M.merged_clean_prices(spark, folder, cats)) == as_set(Q.clean_prices(prices, cats))


def test_old_parts_are_gathered_in_a_base(spark, tables, monkeypatch):
    monkeypatch.setattr(M, "FIRST_BASE_MONTHS", 1)
    prices, cats = tables
    folder = tempfile.mkdtemp(prefix="merge-")
    M.merge_price_batches(spark, prices, folder)
    # The second base waits until it would be twice as large as the first.
    assert [name[:7] for name in list_names(spark, os.path.join(folder, "bases"))] == ["2010-01", "2010-02"]
    read = {file.split("/")[-2][:18] for file in M.stored_versions(spark, folder).inputFiles()}
    assert {name[:7] for name in read} == {"2010-02", "load_mo"} and read > {"load_month=2010-02", "load_month=2010-03"}
    assert as_set(M.merged_clean_prices(spark, folder, cats)) == as_set(Q.clean_prices(prices, cats))


def test_stored_versions_are_sorted_once(spark, tables):
    folder = tempfile.mkdtemp(prefix="merge-")
    M.merge_price_batches(spark, tables[0], folder)
    plan = M.latest_stored(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [id") == 1
