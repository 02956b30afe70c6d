"""Profiling of the applications table: summaries, frequent values, calendar counts, quality report.

Frequent-value lists use ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-n merged at the end (never a full sort).  Quantiles are exact
and come from :func:`exact_quantiles` (global positions, no single-task
collection of a column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import week_from_jan1
from riskloom.operators.ranking import exact_quantiles
from riskloom.sources.base_sql import CLEAN_BASE_CTE
from riskloom.sources.tables import base_applications, dedupe_records, read_table
from riskloom.session import work_path

SUMMARY_COLUMNS = ("record", "ssn", "homephone", "fraud")
# field -> list length of the frequent-value report
TOP_FIELDS = {"ssn": 21, "firstname": 20, "lastname": 20, "zip5": 20, "homephone": 11, "date": 20, "dob": 10,
              "address": 20}
TRIMMED_FIELDS = {"ssn": 21, "homephone": 11}
RAW_COLUMNS = ("record", "date", "ssn", "firstname", "lastname", "address", "zip5", "dob", "homephone", "fraud")


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, quartiles, mean, max and null count of record, ssn, homephone and fraud."""
    base = base_applications(spark, data_dir)
    aggs = []
    for c in SUMMARY_COLUMNS:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    simple = base.agg(*aggs)
    simple = simple.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__nulls").alias("nulls"))
        for c in SUMMARY_COLUMNS])).alias("s")).select("s.*")
    long = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in SUMMARY_COLUMNS
    ])).alias("s")).select("s.*")
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
    q = q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "q1", "median", "q3")
    return simple.join(q, "column_name", "left").select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", F.col("nulls").cast("long"))


def _field_value(base: DataFrame, field: str):
    col = "app_date" if field == "date" else field
    return F.col(col)


def _top_values(base: DataFrame, fields: dict[str, int], first_rank: int = 1) -> DataFrame:
    parts = []
    for field, n in fields.items():
        v = _field_value(base, field)
        counts = base.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("count"))
        top = counts.orderBy(F.desc("count"), F.asc("_v")).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("_v"))))
        parts.append(ranked.where(F.col("rank") >= first_rank).select(
            F.lit(field).alias("field"), F.col("rank").cast("int"), F.col("_v").cast("string").alias("value"),
            F.col("count").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values of each identity field (ssn 21, names, zip and address 20, phone 11, dob 10)."""
    return _top_values(base_applications(spark, data_dir), TOP_FIELDS)


def top_values_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent ssn and phone values without the top one (a known placeholder), original ranks kept."""
    return _top_values(base_applications(spark, data_dir), TRIMMED_FIELDS, first_rank=2)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_applications(spark, data_dir).groupBy("fraud").agg(F.count(F.lit(1)).alias("count"))


def counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    base = base_applications(spark, data_dir)
    return base.groupBy(F.month("app_date").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("count"))


def counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    base = base_applications(spark, data_dir)
    return base.groupBy(F.col("app_date")).agg(F.count(F.lit(1)).alias("count"))


def counts_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    base = base_applications(spark, data_dir)
    return base.groupBy(week_from_jan1(F.col("app_date")).alias("week")).agg(F.count(F.lit(1)).alias("count"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, distinct values (null counted once), mode and its count.

    Mode ties go to the value whose smallest record is smallest.  Two
    aggregations, both with map-side combine: (column, value) then column.
    """
    long = raw.select("record", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in RAW_COLUMNS
    ])).alias("s")).select("record", "s.*")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"), F.min("record").alias("first"))
    nonnull = F.col("v").isNotNull()
    report = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~nonnull, F.col("n")).otherwise(0)).alias("null_count"),
        F.count(F.lit(1)).alias("unique_count"),
        F.max_by(F.when(nonnull, F.col("v")), F.when(nonnull, F.struct(F.col("n"), -F.col("first")))).alias("mode_value"),
        F.max(F.when(nonnull, F.col("n"))).alias("mode_count"))
    return report.select("column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
                         F.col("unique_count").cast("long"), "mode_value",
                         F.coalesce(F.col("mode_count"), F.lit(0)).cast("long").alias("mode_count"))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality report of the raw table as stored (copies included), written to ``out_dir``."""
    out_dir = out_dir or work_path(spark, "data-quality-report")
    quality_report(read_table(spark, data_dir, "applications")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def find_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent ssn and phone (ties: smallest), runner-up count, and whether it is listed."""
    apps = dedupe_records(read_table(spark, data_dir, "applications"))
    listed = read_table(spark, data_dir, "placeholder_values").select("field", "value").distinct()
    parts = []
    for field in ("ssn", "homephone"):
        counts = apps.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("n"))
        top2 = counts.orderBy(F.desc("n"), F.asc(field)).limit(2)
        parts.append(top2.agg(
            F.lit(field).alias("field"),
            F.max_by(F.col(field), F.struct(F.col("n"), -F.col(field))).cast("string").alias("value"),
            F.max("n").alias("value_count"),
            F.when(F.count(F.lit(1)) > 1, F.min("n")).otherwise(F.lit(0)).alias("runner_up_count")))
    top = parts[0].unionByName(parts[1])
    flagged = top.join(listed.withColumn("listed", F.lit(True)), ["field", "value"], "left")
    return flagged.select("field", "value", F.col("value_count").cast("long"), F.col("runner_up_count").cast("long"),
                          F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROFILE_SUMMARY_SQL = f"""WITH {CLEAN_BASE_CTE},
long AS (SELECT 'record' AS column_name, CAST(record AS DOUBLE) AS v FROM base
         UNION ALL SELECT 'ssn', CAST(ssn AS DOUBLE) FROM base
         UNION ALL SELECT 'homephone', CAST(homephone AS DOUBLE) FROM base
         UNION ALL SELECT 'fraud', CAST(fraud AS DOUBLE) FROM base)
SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max, CAST(count(*) - count(v) AS BIGINT) AS nulls
FROM long GROUP BY column_name"""


def _top_sql(fields: dict[str, int], first_rank: int) -> str:
    parts = []
    for field, n in fields.items():
        col = "app_date" if field == "date" else field
        parts.append(f"""SELECT '{field}' AS field, CAST(rank AS INTEGER) AS rank, CAST(v AS VARCHAR) AS value, count FROM (
  SELECT {col} AS v, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, {col}) AS rank
  FROM base WHERE {col} IS NOT NULL GROUP BY {col}) WHERE rank BETWEEN {first_rank} AND {n}""")
    return f"WITH {CLEAN_BASE_CTE}\n" + "\nUNION ALL\n".join(parts)


TOP_VALUES_SQL = _top_sql(TOP_FIELDS, 1)
TOP_VALUES_TRIMMED_SQL = _top_sql(TRIMMED_FIELDS, 2)
CLASS_COUNTS_SQL = f"WITH {CLEAN_BASE_CTE} SELECT fraud, count(*) AS count FROM base GROUP BY fraud"
COUNTS_BY_MONTH_SQL = (f"WITH {CLEAN_BASE_CTE} SELECT CAST(month(app_date) AS INTEGER) AS month, count(*) AS count "
                       "FROM base GROUP BY 1")
COUNTS_BY_DAY_SQL = f"WITH {CLEAN_BASE_CTE} SELECT app_date, count(*) AS count FROM base GROUP BY 1"
COUNTS_BY_WEEK_SQL = (f"WITH {CLEAN_BASE_CTE} SELECT CAST(floor((dayofyear(app_date) - 1) / 7) + 1 AS INTEGER) AS week, "
                      "count(*) AS count FROM base GROUP BY 1")

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM applications) AS row_count,
  (SELECT count(*) FROM applications WHERE {c} IS NULL) AS null_count,
  (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM applications) AS unique_count,
  (SELECT CAST(v AS VARCHAR) FROM (SELECT {c} AS v, count(*) AS n, min(record) AS f FROM applications
     WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, f LIMIT 1)) AS mode_value,
  coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM applications WHERE {c} IS NOT NULL GROUP BY {c})), 0)
    AS mode_count"""
    for c in RAW_COLUMNS)

def _placeholder_sql(f: str) -> str:
    top = f"(SELECT v FROM c_{f} ORDER BY n DESC, v LIMIT 1)"
    return (f"SELECT '{f}' AS field, CAST({top} AS VARCHAR) AS value, (SELECT max(n) FROM c_{f}) AS value_count, "
            f"coalesce((SELECT n FROM c_{f} ORDER BY n DESC, v LIMIT 1 OFFSET 1), 0) AS runner_up_count, "
            f"EXISTS (SELECT 1 FROM placeholder_values p WHERE p.field = '{f}' AND p.value = CAST({top} AS VARCHAR)) "
            "AS listed")


FIND_PLACEHOLDERS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM applications), "
    "c_ssn AS (SELECT ssn AS v, count(*) AS n FROM d WHERE ssn IS NOT NULL GROUP BY 1), "
    "c_homephone AS (SELECT homephone AS v, count(*) AS n FROM d WHERE homephone IS NOT NULL GROUP BY 1)\n"
    + _placeholder_sql("ssn") + "\nUNION ALL\n" + _placeholder_sql("homephone"))
