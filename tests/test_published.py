"""Published views answer in later sessions, follow their tables and equal the analyses."""

import tempfile

import pytest
from valorem.plans import published


def test_views_follow_their_tables(spark, make_root):
    """Two payroll rows made up for the test, one of them added after publishing."""
    row = lambda i, value, year: (i, value, 1, 10, 100, "A", year, 1)
    root = make_root({"payroll": [row(1, 5000.0, 2010)], "payroll_branch": [("A", "Farming")]})
    folder = tempfile.mkdtemp(prefix="views-")
    published.publish_views(spark, root, folder)
    later = spark.newSession()
    published.open_views(later, folder)
    read = lambda: [tuple(r) for r in later.sql("SELECT * FROM wage_yoy_pct ORDER BY year").collect()]
    assert read() == [(2010, 5000, None)]
    more = spark.createDataFrame([row(2, 5500.0, 2011)], spark.read.parquet(f"{root}/payroll.parquet").schema)
    more.write.mode("append").parquet(f"{root}/payroll.parquet")
    assert [(year, wage, change and float(change)) for year, wage, change in read()] == \
        [(2010, 5000, 10.0), (2011, 5500, None)]


def test_a_folder_without_views_is_refused(spark):
    with pytest.raises(FileNotFoundError):
        published.open_views(spark, tempfile.mkdtemp(prefix="views-"))


def test_tables_are_reduced_to_their_years_before_they_meet(spark, root_sf001):
    folder = tempfile.mkdtemp(prefix="views-")
    published.publish_views(spark, root_sf001, folder)
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    published.open_views(later, folder)
    plan = later.table("common_years")._jdf.queryExecution().optimizedPlan().toString()
    assert plan[plan.index("Join LeftSemi"):].count("Aggregate") == 2
