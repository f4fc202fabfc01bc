"""Distinct counts and order statistics per group against exact counts on made-up rows."""

from pyspark.sql import functions as F

from valorem.operators.quantiles import approx_quantiles, distinct_count, exact_median


def test_distinct_count_is_exact_for_small_groups_and_close_for_large(spark):
    # Group g holds ids 0 .. size-1, each id repeated three times; one group has a NULL key.
    sizes = {"a": 7, "b": 999, "c": 1500, "d": 20_000, "e": 120_000, None: 3000}
    parts = [spark.range(n * 3).select(F.lit(g).cast("string").alias("g"),
                                       (F.col("id") % n).alias("v"))
             for g, n in sizes.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.repartition(8)
    got = {r.g: r.n for r in distinct_count(rows, ["g"], "v", "n").collect()}
    assert set(got) == set(sizes)
    for g, n in sizes.items():
        if n < 2000:
            assert got[g] == n, g
        else:
            assert abs(got[g] - n) <= 0.02 * n, (g, got[g], n)


def test_exact_median_matches_sorting_with_ties_nulls_and_a_hot_group(spark):
    # A hot group with many ties and an even count, a one-row group, an all-NULL group.
    hot = spark.range(100_001).select(F.lit("hot").alias("g"),
                                      (F.col("id") % 97).cast("double").alias("v"))
    other = spark.createDataFrame([("one", 5.0), ("two", 1.0), ("two", 4.0), ("none", None),
                                   ("two", None)], "g string, v double")
    rows = hot.unionByName(other).repartition(8)
    got = {r.g: r.median_value for r in exact_median(rows, ["g"], "v").collect()}
    expect = {}
    for g, vals in {"hot": sorted(i % 97 for i in range(100_001)), "one": [5.0],
                    "two": [1.0, 4.0]}.items():
        n = len(vals)
        expect[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert {g: got[g] for g in expect} == expect
    assert got.get("none") is None


def test_approx_quantiles_stay_within_rank_error(spark):
    rows = spark.range(50_000).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("v"))
    out = approx_quantiles(rows, ["g"], "v", [0.1, 0.5, 0.9], ["p10", "p50", "p90"]).collect()[0]
    assert out.n_obs == 50_000
    for q, got in ((0.1, out.p10), (0.5, out.p50), (0.9, out.p90)):
        assert abs(got - q * 50_000) <= 50_000 / 1000
