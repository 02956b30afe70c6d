"""Cleaning and data-quality jobs: the cleaned table with its quarantine, copies, late rows,
unreadable birth dates, and the label table merged with later verdicts."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_dob
from riskloom.session import path_exists, work_path
from riskloom.sources.base_sql import CLEAN_BASE_CTE, DOB_SQL
from riskloom.sources.tables import base_from_raw, dedupe_records, read_table, with_parsed_dates

CLEAN_COLUMNS = ("record", "app_date", "ssn", "firstname", "lastname", "address", "zip5", "dob", "homephone",
                 "fraud", "received_at")


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def clean_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw applications with the declared schema, write the cleaned table and its side tables.

    ``out_dir`` receives ``clean/`` (one row per record with a real m/d/yyyy
    date; rerunning overwrites it), ``quarantine/`` (raw rows with a null or
    invalid date, with their raw text) and ``dob_report/`` (count of null and
    of unreadable dob among clean rows).  Returns the cleaned table.
    """
    out_dir = out_dir or work_path(spark, "clean-applications")
    raw = read_table(spark, data_dir, "applications")
    parsed = with_parsed_dates(dedupe_records(raw))
    parsed.where(F.col("app_date").isNull()).select(*raw.columns).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    clean = base_from_raw(raw).select(*CLEAN_COLUMNS)
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    written = spark.read.parquet(os.path.join(out_dir, "clean"))
    (parsed.where(F.col("app_date").isNotNull())
           .agg(F.count_if(F.col("dob").isNull()).alias("dob_null"),
                F.count_if(F.col("dob").isNotNull() & F.col("dob_date").isNull()).alias("dob_invalid"))
           .write.mode("overwrite").parquet(os.path.join(out_dir, "dob_report")))
    return written


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived (UTC day of received_at) after their application date, with the delay."""
    base = base_from_raw(read_table(spark, data_dir, "applications"))
    rec = utc_date(F.col("received_at"))
    return base.where(rec > F.col("app_date")).select(
        "record", "app_date", rec.alias("received_date"), F.datediff(rec, F.col("app_date")).alias("lag_days"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    raw = read_table(spark, data_dir, "applications")
    return raw.groupBy("record").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def invalid_dob_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose dob text is present but is not a real m/d/yy date (19yy)."""
    apps = dedupe_records(read_table(spark, data_dir, "applications"))
    return apps.where(F.col("dob").isNotNull() & parse_dob(F.col("dob")).isNull()).select(
        "record", F.col("dob").alias("dob_text"))


def latest_verdicts(feedback: DataFrame) -> DataFrame:
    """Per record the latest verdict (latest reported_at, ties larger feedback_id)."""
    return feedback.groupBy("record").agg(
        F.max_by(F.struct("fraud", "reported_at"), F.struct("reported_at", "feedback_id")).alias("_v")
    ).select("record", F.col("_v.fraud").alias("fraud"), F.col("_v.reported_at").alias("reported_at"))


def merge_labels(applications: DataFrame, feedback: DataFrame) -> DataFrame:
    """Latest known label per record: the latest verdict, else the original label.

    Pure function of the verdict set, so applying the same verdicts again or in
    another order gives the same table.
    """
    labels = dedupe_records(applications.select("record", "fraud"))
    verdicts = latest_verdicts(feedback).withColumnRenamed("fraud", "_vf")
    merged = labels.join(verdicts, "record", "left")
    has = F.col("_vf").isNotNull()
    return merged.select(
        "record", F.when(has, F.col("_vf")).otherwise(F.col("fraud")).cast("int").alias("fraud"),
        F.when(has, F.lit("feedback")).otherwise(F.lit("original")).alias("label_source"),
        F.when(has, F.col("reported_at")).alias("label_updated_at"))


def label_feedback_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge later verdicts into the label table and keep the verdict history.

    ``table_dir`` holds ``history/``, to which each run adds the verdicts that it lacks and from which
    nothing is ever removed, and ``labels/`` with the labels of each run.  A run that was stopped is
    made good by the next.
    """
    table_dir = table_dir or work_path(spark, "labels")
    history = os.path.join(table_dir, "history")
    new = read_table(spark, data_dir, "label_feedback").dropDuplicates(["feedback_id"])
    if path_exists(spark, os.path.join(history, "_SUCCESS")):
        new = new.join(spark.read.parquet(history).select("feedback_id"), "feedback_id", "left_anti").select(*new.columns)
    new.write.mode("append").parquet(history)
    labels = os.path.join(table_dir, "labels", f"run={time.time_ns()}")
    merge_labels(read_table(spark, data_dir, "applications"), spark.read.schema(new.schema).parquet(history)).write.parquet(labels)
    return spark.read.parquet(labels)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_APPLICATIONS_SQL = f"WITH {CLEAN_BASE_CTE} SELECT {', '.join(CLEAN_COLUMNS)} FROM base"
LATE_ARRIVALS_SQL = f"""WITH {CLEAN_BASE_CTE}
SELECT record, app_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
       CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - app_date AS INTEGER) AS lag_days
FROM base WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) > app_date"""
DUPLICATE_RECORDS_SQL = "SELECT record, count(*) AS copies FROM applications GROUP BY record HAVING count(*) > 1"
INVALID_DOB_REPORT_SQL = (f"SELECT record, dob AS dob_text FROM (SELECT DISTINCT * FROM applications) "
                          f"WHERE dob IS NOT NULL AND ({DOB_SQL}) IS NULL")
LABEL_FEEDBACK_UPSERT_SQL = """WITH d AS (SELECT DISTINCT record, fraud FROM applications),
v AS (SELECT record, fraud AS vf, reported_at AS at FROM (
  SELECT *, row_number() OVER (PARTITION BY record ORDER BY reported_at DESC, feedback_id DESC) AS rn
  FROM label_feedback) WHERE rn = 1)
SELECT d.record, CAST(coalesce(v.vf, d.fraud) AS INTEGER) AS fraud,
       CASE WHEN v.vf IS NULL THEN 'original' ELSE 'feedback' END AS label_source, v.at AS label_updated_at
FROM d LEFT JOIN v USING (record)"""
