"""Cleaning of the raw facts: latest versions, checks, quarantine and integrity.

Price observations are versioned: a correction reuses the id of the row it
revises and arrives with a later ``loaded_at``.  The clean price table keeps
per id the latest version (a tie on ``loaded_at`` between different rows goes
to the larger value) if that version passes every check; otherwise the id goes
to quarantine with the first failed check.  Payroll rows are not versioned:
exact repeats count once and the codes are checked against their code lists.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from valorem.operators.versions import first_failure, latest_version
from valorem.session import job_folder
from valorem.sources.schemas import PAYROLL, PRICE_OBS
from valorem.sources.tables import read_table

PRICE_CHECKS = ("null_value", "non_positive_value", "unknown_category", "null_date_to",
                "bad_period")
PAYROLL_CHECKS = ("null_value", "unknown_value_type", "unknown_unit", "unknown_calculation",
                  "unknown_industry")

CLEAN_PRICE_SCHEMA = StructType(
    [f if f.name not in ("date_from", "date_to") else StructField(f.name, DateType(), True)
     for f in PRICE_OBS.fields] + [StructField("year", IntegerType(), True)])


def latest_price_versions(price_obs: DataFrame) -> DataFrame:
    """Per id the row with the latest ``loaded_at``; ties go to the larger value."""
    return latest_version(price_obs, "id", ["loaded_at", "value"])


def _known(df: DataFrame, codes: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: is ``column`` present in ``codes.code``."""
    dim = codes.select(F.col("code").alias("__code")).distinct()
    joined = df.join(dim, df[column] == F.col("__code"), "left")
    return joined.withColumn(flag, F.col("__code").isNotNull()).drop("__code")


def checked_price_versions(price_obs: DataFrame, categories: DataFrame) -> DataFrame:
    """Latest versions with ``reason``: the first failed check, or NULL if valid."""
    return with_price_reason(latest_price_versions(price_obs), categories)


def with_price_reason(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``reason`` to one-version-per-id rows: the first failed check, or NULL."""
    versions = _known(versions, categories, "category_code", "__cat")
    reason = first_failure([
        ("null_value", F.col("value").isNull()),
        ("non_positive_value", F.col("value") <= 0),
        ("unknown_category", ~F.col("__cat")),
        ("null_date_to", F.col("date_to").isNull()),
        ("bad_period", F.col("date_to") != F.col("date_from") + F.expr("INTERVAL 6 DAYS")),
    ])
    return versions.withColumn("reason", reason).drop("__cat")


def clean_price_columns(checked: DataFrame) -> DataFrame:
    """Valid checked rows in the clean table's layout: dates as dates, with year."""
    return checked.where(F.col("reason").isNull()).select(
        "id", "value", "category_code",
        F.to_date("date_from").alias("date_from"), F.to_date("date_to").alias("date_to"),
        "region_code", "loaded_at", F.year("date_to").cast("int").alias("year"))


def clean_prices(price_obs: DataFrame, categories: DataFrame) -> DataFrame:
    """The clean price table: one valid latest version per id, dates as dates, with year."""
    return clean_price_columns(checked_price_versions(price_obs, categories))


def price_quarantine(price_obs: DataFrame, categories: DataFrame) -> DataFrame:
    """Latest versions that fail a check, unchanged, with the first failed check."""
    return checked_price_versions(price_obs, categories).where(F.col("reason").isNotNull())


def checked_payroll(payroll: DataFrame, branches: DataFrame, value_types: DataFrame,
                    units: DataFrame, calculations: DataFrame) -> DataFrame:
    rows = payroll.dropDuplicates()
    rows = _known(rows, value_types, "value_type_code", "__vt")
    rows = _known(rows, units, "unit_code", "__unit")
    rows = _known(rows, calculations, "calculation_code", "__calc")
    rows = _known(rows, branches, "industry_branch_code", "__ind")
    reason = first_failure([
        ("null_value", F.col("value").isNull()),
        ("unknown_value_type", ~F.col("__vt")),
        ("unknown_unit", ~F.col("__unit")),
        ("unknown_calculation", ~F.col("__calc")),
        ("unknown_industry", F.col("industry_branch_code").isNotNull() & ~F.col("__ind")),
    ])
    return rows.withColumn("reason", reason).drop("__vt", "__unit", "__calc", "__ind")


def payroll_quarantine(payroll: DataFrame, branches: DataFrame, value_types: DataFrame,
                       units: DataFrame, calculations: DataFrame) -> DataFrame:
    checked = checked_payroll(payroll, branches, value_types, units, calculations)
    return checked.where(F.col("reason").isNotNull())


def write_table_pair(clean: DataFrame, rejected: DataFrame, folder: str,
                     partition_by: str | None = None) -> tuple[str, str]:
    """Write the clean table and its quarantine below ``folder``, replacing earlier runs.

    Both writes are whole-table overwrites of deterministic results, so a
    rerun after a stop produces the same tables.
    """
    clean_path = os.path.join(folder, "clean")
    rejected_path = os.path.join(folder, "quarantine")
    writer = clean.write
    if partition_by:
        # Few tasks then write each partition; a large one is split among several.
        writer = clean.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").parquet(clean_path)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return clean_path, rejected_path


def ingest_price_observations(spark: SparkSession, price_obs: DataFrame,
                              categories: DataFrame, folder: str) -> DataFrame:
    """Write the clean price table (partitioned by year) and its quarantine; read it back.

    The checked versions feed both writes, so they are kept (memory, then
    disk) between them instead of being aggregated twice; a lost block is
    recomputed from the input.
    """
    checked = checked_price_versions(price_obs, categories).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        clean = clean_price_columns(checked)
        rejected = checked.where(F.col("reason").isNotNull())
        clean_path, _ = write_table_pair(clean, rejected, folder, partition_by="year")
    finally:
        checked.unpersist()
    return spark.read.schema(CLEAN_PRICE_SCHEMA).parquet(clean_path)


def ingest_payroll(spark: SparkSession, payroll: DataFrame, branches: DataFrame,
                   value_types: DataFrame, units: DataFrame, calculations: DataFrame,
                   folder: str) -> DataFrame:
    checked = checked_payroll(payroll, branches, value_types, units, calculations).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        clean = checked.where(F.col("reason").isNull()).select(*PAYROLL.fieldNames())
        rejected = checked.where(F.col("reason").isNotNull())
        clean_path, _ = write_table_pair(clean, rejected, folder)
    finally:
        checked.unpersist()
    return spark.read.schema(PAYROLL).parquet(clean_path)


INTEGRITY_CHECKS = (
    ("price_obs", "category_code", "price_category"),
    ("price_obs", "region_code", "area_region"),
    ("payroll", "industry_branch_code", "payroll_branch"),
    ("payroll", "value_type_code", "payroll_value_type"),
    ("payroll", "unit_code", "payroll_unit"),
    ("payroll", "calculation_code", "payroll_calc"),
)


def code_list_integrity(facts: dict[str, DataFrame], codes: dict[str, DataFrame]) -> DataFrame:
    """Codes used in the facts that their code lists lack, with stored row counts.

    Each fact column is first counted per distinct code (combined map-side),
    so the anti-join runs on distinct codes only.
    """
    parts = []
    for table, column, code_list in INTEGRITY_CHECKS:
        used = (facts[table].where(F.col(column).isNotNull())
                .groupBy(F.col(column).cast("string").alias("code"))
                .agg(F.count(F.lit(1)).alias("n_rows")))
        known = codes[code_list].select(F.col("code").cast("string").alias("code"))
        missing = used.join(known, "code", "left_anti")
        parts.append(missing.select(F.lit(f"{table}.{column}").alias("check_name"),
                                    "code", "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- entry points


def _prices(spark, root):
    return read_table(spark, root, "price_obs"), read_table(spark, root, "price_category")


def _payroll_tables(spark, root):
    return [read_table(spark, root, n) for n in
            ("payroll", "payroll_branch", "payroll_value_type", "payroll_unit", "payroll_calc")]


def run_clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return clean_prices(*_prices(spark, root))


def run_ingest_price_observations(spark: SparkSession, root: str) -> DataFrame:
    return ingest_price_observations(spark, *_prices(spark, root),
                                     job_folder(spark, "ingest_price_observations"))


def run_price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return price_quarantine(*_prices(spark, root))


def run_ingest_payroll(spark: SparkSession, root: str) -> DataFrame:
    return ingest_payroll(spark, *_payroll_tables(spark, root),
                          job_folder(spark, "ingest_payroll"))


def run_payroll_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return payroll_quarantine(*_payroll_tables(spark, root))


def run_code_list_integrity(spark: SparkSession, root: str) -> DataFrame:
    facts = {n: read_table(spark, root, n) for n in ("price_obs", "payroll")}
    codes = {n: read_table(spark, root, n) for n in
             ("price_category", "area_region", "payroll_branch", "payroll_value_type",
              "payroll_unit", "payroll_calc")}
    return code_list_integrity(facts, codes)


# ------------------------------------------------------------ reference SQL

LATEST_PRICE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, value DESC NULLS LAST,
         category_code DESC NULLS LAST, date_from DESC NULLS LAST, date_to DESC NULLS LAST,
         region_code DESC NULLS LAST) AS rn
  FROM price_obs) WHERE rn = 1
"""

CHECKED_PRICE_VERSIONS_SQL = f"""
SELECT v.*, CASE
    WHEN v.value IS NULL THEN 'null_value'
    WHEN v.value <= 0 THEN 'non_positive_value'
    WHEN c.code IS NULL THEN 'unknown_category'
    WHEN v.date_to IS NULL THEN 'null_date_to'
    WHEN v.date_to <> v.date_from + INTERVAL 6 DAY THEN 'bad_period'
  END AS reason
FROM ({LATEST_PRICE_VERSIONS_SQL}) v
LEFT JOIN (SELECT DISTINCT code FROM price_category) c ON v.category_code = c.code
"""

CLEAN_PRICES_SQL = f"""
SELECT id, value, category_code, CAST(date_from AS DATE) AS date_from,
       CAST(date_to AS DATE) AS date_to, region_code, loaded_at,
       CAST(year(date_to) AS INTEGER) AS year
FROM ({CHECKED_PRICE_VERSIONS_SQL}) WHERE reason IS NULL
"""

INGEST_PRICE_OBSERVATIONS_SQL = CLEAN_PRICES_SQL

PRICE_QUARANTINE_SQL = f"""
SELECT id, value, category_code, date_from, date_to, region_code, loaded_at, reason
FROM ({CHECKED_PRICE_VERSIONS_SQL}) WHERE reason IS NOT NULL
"""

CHECKED_PAYROLL_SQL = """
SELECT d.*, CASE
    WHEN d.value IS NULL THEN 'null_value'
    WHEN vt.code IS NULL THEN 'unknown_value_type'
    WHEN u.code IS NULL THEN 'unknown_unit'
    WHEN c.code IS NULL THEN 'unknown_calculation'
    WHEN d.industry_branch_code IS NOT NULL AND b.code IS NULL THEN 'unknown_industry'
  END AS reason
FROM (SELECT DISTINCT * FROM payroll) d
LEFT JOIN payroll_value_type vt ON d.value_type_code = vt.code
LEFT JOIN payroll_unit u ON d.unit_code = u.code
LEFT JOIN payroll_calc c ON d.calculation_code = c.code
LEFT JOIN payroll_branch b ON d.industry_branch_code = b.code
"""

INGEST_PAYROLL_SQL = f"""
SELECT id, value, value_type_code, unit_code, calculation_code, industry_branch_code,
       payroll_year, payroll_quarter
FROM ({CHECKED_PAYROLL_SQL}) WHERE reason IS NULL
"""

PAYROLL_QUARANTINE_SQL = f"""
SELECT * FROM ({CHECKED_PAYROLL_SQL}) WHERE reason IS NOT NULL
"""

CODE_LIST_INTEGRITY_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}.{column}' AS check_name, CAST(f.{column} AS VARCHAR) AS code,
        CAST(count(*) AS BIGINT) AS n_rows
      FROM {table} f
      WHERE f.{column} IS NOT NULL
        AND CAST(f.{column} AS VARCHAR) NOT IN (SELECT CAST(code AS VARCHAR) FROM {code_list})
      GROUP BY 2)"""
    for table, column, code_list in INTEGRITY_CHECKS)
