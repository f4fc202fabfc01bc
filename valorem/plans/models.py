"""Models over prices: clusters of products by growth profile, and anomaly scores.

Both are trained with Spark: the features are aggregates computed on the
cluster, and the fits are either Spark ML estimators or sums of residuals,
so nothing is gathered on the driver beyond the fitted model.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.functions.numeric import pct_change
from valorem.operators.series import previous_period
from valorem.plans import prices as P
from valorem.session import stored_once

N_CLUSTERS = 4
SEED = 7
ANOMALY_THRESHOLD = 4.0
# Scale of a normal distribution relative to its median absolute deviation.
MAD_TO_SD = 1.4826
SKETCH_ACCURACY = 10_000


# ------------------------------------------------------------- growth clusters


def yearly_median_prices(clean: DataFrame, categories: DataFrame,
                         accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch median clean price per product and year; unlike a mean, a few
    mis-keyed prices (say 100 times too large) do not move it."""
    rows = P.clean_named(clean.select("category_code", "year", "value"), categories)
    return rows.groupBy("product", "year").agg(
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("mean"))


def growth_profiles(means: DataFrame) -> DataFrame:
    """Per product: the yearly percent change of its typical price, one column per year.

    A year without a change (first year, a gap) takes the product's own mean
    change, so the profile compares shapes over a common calendar.
    """
    changes = previous_period(means, "year", "mean", keys=["product"]).select(
        "product", "year", pct_change(F.col("mean"), F.col("previous_value")).alias("chg"))
    changes = changes.where(F.col("chg").isNotNull())
    wide = changes.groupBy("product").pivot("year").agg(F.first("chg"))
    years = [c for c in wide.columns if c != "product"]
    stats = changes.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_changes"), F.avg("chg").alias("mean_change_pct"),
        F.stddev_pop("chg").alias("sd_change_pct"))
    wide = wide.join(stats, "product")
    return wide.select(
        "product", "n_changes", "mean_change_pct", "sd_change_pct",
        *[F.coalesce(F.col(f"`{y}`"), F.col("mean_change_pct")).alias(f"y{y}") for y in years])


def product_growth_clusters(means: DataFrame, k: int = N_CLUSTERS,
                            seed: int = SEED) -> DataFrame:
    """K-means clusters of standardized growth profiles.

    ``means`` holds (product, year, mean): a typical price per product and year.

    Output per product: cluster id, the profile summary and the distance to
    its cluster centre in standardized units.
    """
    # One row per product; stored once so the several passes of the fit do
    # not aggregate the observations again.
    profiles = stored_once(growth_profiles(means))
    features = [c for c in profiles.columns if c.startswith("y")]
    if not features:
        return profiles.select("product", F.lit(None).cast("int").alias("cluster"),
                               "n_changes", "mean_change_pct", "sd_change_pct",
                               F.lit(None).cast("double").alias("distance"))
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    spark = out.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    out = out.withColumn("cluster", F.col("cluster").cast("int")).join(
        F.broadcast(centre_df), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select("product", "cluster", "n_changes", "mean_change_pct", "sd_change_pct",
                      dist.alias("distance"))


# ------------------------------------------------------------- anomaly model


def _season(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.month("date_from")) \
             .withColumn("area", F.coalesce(F.col("region_code"), F.lit("national"))) \
             .withColumn("lv", F.ln("value"))


def _with_effect(rows: DataFrame, effects: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join effects to the rows. They are bounded by code lists and the calendar, so the rows stay put."""
    return rows.join(F.broadcast(effects), keys, how)


def fit_anomaly_model(clean: DataFrame, train_until_year: int,
                      accuracy: int = SKETCH_ACCURACY) -> dict[str, DataFrame]:
    """Effects of season and region per category, learned from years up to ``train_until_year``.

    The log price is modelled as category-year level + category-month effect
    + category-region effect.  Levels are medians (robust to the errors the
    model should find); effects are medians of the remaining residual; the
    spread per category is the scaled median absolute residual.
    """
    rows = _season(clean.where((F.col("year") <= train_until_year) & (F.col("value") > 0)))
    level = rows.groupBy("category_code", "year").agg(
        F.percentile_approx("lv", 0.5, accuracy).alias("level"))
    r1 = _with_effect(rows, level, ["category_code", "year"]).withColumn(
        "r1", F.col("lv") - F.col("level"))
    season = r1.groupBy("category_code", "month").agg(
        F.percentile_approx("r1", 0.5, accuracy).alias("season"))
    r2 = _with_effect(r1, season, ["category_code", "month"]).withColumn(
        "r2", F.col("r1") - F.col("season"))
    region = r2.groupBy("category_code", "area").agg(
        F.percentile_approx("r2", 0.5, accuracy).alias("region"))
    r3 = _with_effect(r2, region, ["category_code", "area"]).withColumn(
        "r", F.abs(F.col("r2") - F.col("region")))
    spread = r3.groupBy("category_code").agg(
        (F.percentile_approx("r", 0.5, accuracy) * F.lit(MAD_TO_SD)).alias("spread"))
    return {"season": season, "region": region, "spread": spread}


def score_prices(clean: DataFrame, model: dict[str, DataFrame],
                 threshold: float = ANOMALY_THRESHOLD,
                 accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Robust z-score of every clean observation under the fitted model.

    The level of the observation's own category and year is its median log
    price, so the score is about the row, not about the year's inflation.
    Unknown seasons or regions fall back to a zero effect.
    """
    rows = _season(clean.where(F.col("value") > 0))
    level = rows.groupBy("category_code", "year").agg(
        F.percentile_approx("lv", 0.5, accuracy).alias("level"))
    j = _with_effect(rows, level, ["category_code", "year"])
    j = _with_effect(j, model["season"], ["category_code", "month"], "left")
    j = _with_effect(j, model["region"], ["category_code", "area"], "left")
    j = _with_effect(j, model["spread"], ["category_code"], "left")
    expected = F.col("level") + F.coalesce(F.col("season"), F.lit(0.0)) \
        + F.coalesce(F.col("region"), F.lit(0.0))
    score = F.try_divide(F.abs(F.col("lv") - expected), F.col("spread"))
    return j.select("id", "category_code", "region_code",
                    F.col("date_from").alias("week_start"), "value",
                    F.exp(expected).alias("expected_value"), score.alias("score"),
                    (F.coalesce(score, F.lit(0.0)) > threshold).alias("is_anomaly"))


def price_anomaly_model(clean: DataFrame, train_until_year: int | None = None,
                        threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Fit on history (by default all years before the last), then score every row."""
    # The fit and the scoring read the clean rows about eight times; the
    # columns they need are stored once so the clean table is built once.
    clean = stored_once(clean.select("id", "category_code", "region_code", "date_from", "value", "year"))
    if train_until_year is None:
        last = clean.agg(F.max("year")).first()[0]
        train_until_year = (last - 1) if last is not None else 0
    return score_prices(clean, fit_anomaly_model(clean, train_until_year), threshold)


# ---------------------------------------------------------------- entry points


def run_product_growth_clusters(spark: SparkSession, root: str) -> DataFrame:
    return product_growth_clusters(yearly_median_prices(*P._clean(spark, root)))


def run_price_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = P._clean(spark, root)
    return price_anomaly_model(clean)
