"""Declared schemas and readers for the project's tables.

Readers take a folder holding ``<name>.parquet`` tables; CSV input is read with
the same declared schema (no inference).  ``base_applications`` is the cleaned,
de-duplicated frame every feature job starts from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.dates import epoch_day, parse_app_date, parse_dob
from riskloom.session import path_exists, work_path, write_table

APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("record", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("ssn", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip5", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("homephone", T.LongType()),
    T.StructField("fraud", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

RISK_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("record", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LABEL_FEEDBACK_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("record", T.LongType()),
    T.StructField("fraud", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

PLACEHOLDER_SCHEMA = T.StructType([
    T.StructField("value_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

SCHEMAS = {
    "applications": APPLICATIONS_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "label_feedback": LABEL_FEEDBACK_SCHEMA,
    "placeholder_values": PLACEHOLDER_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema.

    Parquet is read as stored and projected onto the declared column order and
    types; a ``.csv`` file of the same name is read with the declared schema.
    """
    schema = SCHEMAS[name]
    parquet = os.path.join(data_dir, f"{name}.parquet")
    csv = os.path.join(data_dir, f"{name}.csv")
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return spark.read.schema(schema).option("header", True).csv(csv)
    df = spark.read.parquet(parquet)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per record.  Re-delivered copies are identical in every column, so a
    hash ``distinct`` (partial aggregation before the shuffle) removes them."""
    return raw.distinct()


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Add ``app_date`` (null when invalid), ``dob_date`` and ``day`` (epoch days)."""
    return (df.withColumn("app_date", parse_app_date(F.col("date")))
              .withColumn("dob_date", parse_dob(F.col("dob")))
              .withColumn("day", epoch_day(F.col("app_date"))))


def base_from_raw(raw: DataFrame) -> DataFrame:
    """Cleaned base rows: one per record, valid application date, ``dob`` as DATE.

    Columns: record, app_date, day, ssn, firstname, lastname, address, zip5, dob,
    homephone, fraud, received_at.
    """
    parsed = with_parsed_dates(dedupe_records(raw)).where(F.col("app_date").isNotNull())
    return parsed.select(
        "record", "app_date", "day", "ssn", "firstname", "lastname", "address", "zip5",
        F.col("dob_date").alias("dob"), "homephone", "fraud", "received_at",
    )


def table_version(spark: SparkSession, data_dir: str, name: str = "applications") -> str:
    """A text that changes when files of a table are added, removed or rewritten; keys what is kept for a session."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return data_dir
    files = [fs.getFileStatus(path), *fs.listStatus(path)]
    return f"{fs.resolvePath(path)} {[(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files]}"


_CLEAN_BASES: dict[tuple[str, str], str] = {}


def base_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned base of ``data_dir``, written once per session and state of the table to the shared
    checkpoint folder and read back (columnar, pruned) by every job after."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir))
    path = _CLEAN_BASES.get(key)
    if path is None:
        path = work_path(spark, "clean-base")
        write_table(base_from_raw(read_table(spark, data_dir, "applications")), path)
        _CLEAN_BASES[key] = path
    return spark.read.parquet(path)


def latest_scores(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Per (model, record) the latest score row (latest scored_at, ties larger score_id),
    keeping records whose latest score is non-null, with fraud of the record attached.

    Columns: model, record, score, fraud.  The latest row is chosen with
    ``max_by`` on a struct, an aggregate with map-side combine, not a window.
    """
    scores = read_table(spark, data_dir, "risk_scores")
    if model is not None:
        scores = scores.where(F.col("model") == model)
    latest = (scores.groupBy("model", "record")
              .agg(F.max_by("score", F.struct("scored_at", "score_id")).alias("score"))
              .where(F.col("score").isNotNull()))
    labels = dedupe_records(read_table(spark, data_dir, "applications").select("record", "fraud"))
    return latest.join(labels, "record", "inner").select("model", "record", "score", "fraud")
