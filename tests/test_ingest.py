"""Reading and ingesting applications that arrive in any order; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.sources.tables import APPLICATIONS_SCHEMA, base_applications, parse_dob


def application(record, day, date=None):
    arrived = dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=day)
    return (record, date or f"{arrived.month}/{arrived.day}/2023", record % 7, "A", "B", "1 Road", "12345", "3/19/81", 5,
            record % 2, arrived)


def test_new_rows_are_seen_within_a_session(spark, tmp_path):
    table = str(tmp_path / "applications.parquet")
    for last in (10, 25):
        spark.createDataFrame([application(i, i) for i in range(last - 10, last)], APPLICATIONS_SCHEMA).write.mode("append").parquet(table)
        assert base_applications(spark, str(tmp_path)).count() == (10 if last == 10 else 20)


def test_a_date_with_a_newline_is_malformed(spark):
    rows = spark.createDataFrame([("3/19/81",), ("3/19/81\n",)], "dob string").select(parse_dob(F.col("dob")).alias("d")).collect()
    assert [r["d"] is None for r in rows] == [False, True]
