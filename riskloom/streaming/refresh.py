"""Incremental refresh of the ssn velocity feature table from daily arrival batches.

A batch is the applications that arrived on one UTC day (``received_at``).
After every batch the table equals a full recompute over all rows seen so far:
one row per base record with same_ssn_w (rows in the trailing window minus 1)
and same_ssn_diff_address_w (distinct non-null addresses minus 1), w in 1, 3,
7, 14, 30, windows as in the batch velocity features.

A pass takes the pending batches (every day after the last committed one, up
to ``days_per_pass`` of them at a time when catching up) and

1. drops rows already in the history (re-delivered copies) and rows with an
   unreadable date, and writes the new rows as a history slice;
2. finds the days of each ssn that the windows of its new rows can reach: from
   the first one's day until 29 days after the last one's, so a late row also
   updates later days;
3. reads back only the history rows that windows on those days can see and
   recomputes the features of those days;
4. writes the recomputed rows as a feature slice and then the commit marker.

Slices are folders named by the pass's last day and written with overwrite,
so a pass repeated after a stop replaces what it left half done; only
committed slices are ever read.  The current table is the latest slice of
each record (:func:`read_features`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.velocity import WINDOWS, windowed_distinct
from riskloom.session import path_exists, work_path, written
from riskloom.sources.base_sql import CLEAN_BASE_CTE
from riskloom.sources.tables import base_from_raw, read_table

COUNT_COLUMNS = [f"same_ssn_{w}" for w in WINDOWS]
ADDRESS_COLUMNS = [f"same_ssn_diff_address_{w}" for w in WINDOWS]
FEATURE_COLUMNS = COUNT_COLUMNS + ADDRESS_COLUMNS
DAYS_PER_PASS = 31


def _arrival_day(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def _commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = os.path.join(state_dir, "commits")
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _committed(spark: SparkSession, state_dir: str) -> int | None:
    commits = _commits(spark, state_dir)
    return None if commits is None else commits.agg(F.max("last_day")).first()[0]


def _slices(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """The committed slices of ``name``; a slice left by a pass that stopped before its commit is ignored."""
    path = os.path.join(state_dir, name)
    commits = _commits(spark, state_dir)
    if commits is None or not path_exists(spark, path):
        return None
    done = [f"{path}/pass={r['last_day']}" for r in commits.select("last_day").collect()]   # one small row per pass
    return spark.read.option("basePath", path).parquet(*done)


def _features_of(rows: DataFrame) -> DataFrame:
    return windowed_distinct(rows, ["ssn"], {"address": F.col("address")}, {"address": ADDRESS_COLUMNS},
                             count_names=COUNT_COLUMNS)


def refresh_pass(spark: SparkSession, applications: DataFrame, state_dir: str, first_day: int,
                 last_day: int) -> None:
    """Fold the batches of arrival days first_day..last_day into the feature table and commit."""
    arrivals = applications.where(_arrival_day(F.col("received_at")).between(first_day, last_day))
    new = base_from_raw(arrivals).select("record", "ssn", "day", "address")
    history = _slices(spark, state_dir, "history")
    if history is not None:
        new = new.join(history.select("record"), "record", "left_anti")
    slice_dir = f"pass={last_day}"
    new.write.mode("overwrite").parquet(os.path.join(state_dir, "history", slice_dir))
    new = spark.read.parquet(os.path.join(state_dir, "history", slice_dir))
    seen = new if history is None else history.drop("pass").unionByName(new)

    span = max(WINDOWS) - 1
    reached = new.where(F.col("ssn").isNotNull()).groupBy("ssn").agg(
        F.min("day").alias("_from"), (F.max("day") + span).alias("_to"))
    context = seen.join(reached, "ssn").where(F.col("day").between(F.col("_from") - span, F.col("_to")))
    context = written(context.select("record", "ssn", "day", "address", (F.col("day") >= F.col("_from")).alias("_reached")),
                      "refresh-context")
    recomputed = _features_of(context).join(context.where("_reached").select("record"), "record", "left_semi")
    no_key = new.where(F.col("ssn").isNull()).select(
        "record", *[F.lit(None).cast("long").alias(c) for c in FEATURE_COLUMNS])
    recomputed.select("record", *FEATURE_COLUMNS).unionByName(no_key).write.mode("overwrite").parquet(
        os.path.join(state_dir, "features", slice_dir))
    spark.createDataFrame([(last_day,)], "last_day int").write.mode("overwrite").parquet(
        os.path.join(state_dir, "commits", slice_dir))


def read_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current feature table: per record, its row from the latest committed slice."""
    slices = _slices(spark, state_dir, "features")
    latest = slices.groupBy("record").agg(F.max_by(F.struct(*FEATURE_COLUMNS), "pass").alias("f"))
    return latest.select("record", *[F.col(f"f.{c}").cast("long").alias(c) for c in FEATURE_COLUMNS])


def refresh_features(spark: SparkSession, applications: DataFrame, state_dir: str,
                     days_per_pass: int = DAYS_PER_PASS, max_passes: int | None = None) -> DataFrame:
    """Run passes over the pending arrival days (resuming after the last commit) and return the table.

    ``max_passes`` stops early, as a scheduler stop would; calling again with the
    same ``state_dir`` resumes.  Arrival days without rows are skipped.
    """
    committed = _committed(spark, state_dir)
    pending = applications.select(_arrival_day(F.col("received_at")).alias("d"))
    if committed is not None:
        pending = pending.where(F.col("d") > committed)
    days = [r["d"] for r in pending.distinct().orderBy("d").collect()]   # one small row per arrival day
    passes = [days[i:i + days_per_pass] for i in range(0, len(days), days_per_pass)]
    for group in passes[:max_passes]:
        first = group[0] if committed is None else committed + 1
        refresh_pass(spark, applications, state_dir, first, group[-1])
        committed = group[-1]
    return read_features(spark, state_dir)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                days_per_pass: int = DAYS_PER_PASS, max_passes: int | None = None) -> DataFrame:
    """Keep the ssn velocity table of ``data_dir``'s applications current by arrival day."""
    state_dir = state_dir or work_path(spark, "ssn-feature-refresh")
    return refresh_features(spark, read_table(spark, data_dir, "applications"), state_dir, days_per_pass,
                            max_passes)


def _full_sql() -> str:
    cols = [f"count(*) FILTER (WHERE a.day - b.day <= {w - 1}) - 1 AS same_ssn_{w}" for w in WINDOWS]
    cols += [f"count(DISTINCT CASE WHEN a.day - b.day <= {w - 1} THEN b.address END) - 1 AS same_ssn_diff_address_{w}"
             for w in WINDOWS]
    nulls = ", ".join(f"NULL AS {c}" for c in FEATURE_COLUMNS)
    return f"""WITH {CLEAN_BASE_CTE}
SELECT a.record, {", ".join(cols)}
FROM base a JOIN base b ON a.ssn = b.ssn AND (b.day < a.day OR (b.day = a.day AND b.record <= a.record))
     AND a.day - b.day <= {max(WINDOWS) - 1}
GROUP BY a.record
UNION ALL
SELECT record, {nulls} FROM base WHERE ssn IS NULL"""


# the full recompute the refreshed table must equal, as a self-join over a view named applications
SSN_FEATURES_SQL = _full_sql()
