"""Every file of a table must hold the declared columns, and loading reads them all."""

import pytest
from pyspark.sql import functions as F

from valorem.plans.compare import real_wage_index
from valorem.sources.schemas import SCHEMAS
from valorem.sources.tables import SchemaMismatch, load_reference_tables, read_table, read_table_stream


@pytest.mark.parametrize("spoil", [lambda df: df.drop("gdp"),
                                   lambda df: df.withColumn("gdp", F.lit("much"))])
def test_second_file_with_another_schema_fails(spark, tmp_path, spoil):
    good = spark.createDataFrame([("X", 2000, 1.0, 2.0, None, None)], SCHEMAS["economy"])
    path = f"{tmp_path}/economy.parquet"
    good.write.parquet(path)
    assert read_table(spark, str(tmp_path), "economy").count() == 1
    spoil(good).write.mode("append").parquet(path)
    for read in (read_table, read_table_stream):
        with pytest.raises(SchemaMismatch):
            read(spark, str(tmp_path), "economy")


def test_loading_reads_every_column(spark, make_root, capsys):
    root = make_root({"area_region": [("R1", "North"), ("R2", None)]})
    loaded = load_reference_tables(spark, root)
    loaded.explain()
    assert "ReadSchema: struct<>" not in capsys.readouterr().out
    counts = {row.table_name: row.n_rows for row in loaded.collect()}
    assert counts.pop("area_region") == 2 and set(counts.values()) == {0}


def test_real_wages_with_a_price_level_of_zero(spark):
    wages = spark.createDataFrame([(2000, 100.0), (2001, 110.0)], "year int, wage double")
    levels = spark.createDataFrame([(2000, 10.0), (2001, 0.0)], "year int, price_level double")
    found = {row.year: row.real_wage_index for row in real_wage_index(wages, levels).collect()}
    assert found == {2000: 100.0, 2001: None}
