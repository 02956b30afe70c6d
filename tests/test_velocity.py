import datetime as dt

import pytest

from riskloom.operators.velocity import KEY_FAMILIES, velocity_counts, velocity_distinct, windowed_sums
from riskloom.plans import velocity as V
from riskloom.sources.tables import base_applications
from riskloom.testing import duckdb_frame, frames_differ

FAMILIES = list(KEY_FAMILIES)


@pytest.mark.parametrize("family", FAMILIES)
def test_counts_match_self_join(spark, sf0001, family):
    got = V.velocity_count(spark, sf0001, family)
    assert frames_differ(got, duckdb_frame(V.VELOCITY_COUNT_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("family", FAMILIES)
def test_distinct_match_self_join(spark, sf0001, family):
    got = V.velocity_distinct_job(spark, sf0001, family)
    assert frames_differ(got, duckdb_frame(V.VELOCITY_DISTINCT_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("family", ["ssn", "homephone", "address"])
def test_tiny_record_buckets_give_same_result(spark, sf0001, family):
    # buckets of 3 records split every (key, day) group: exercises the two-level sums
    base = base_applications(spark, sf0001)
    counts = velocity_counts(base, family, record_bucket=3)
    distinct = velocity_distinct(base, family, record_bucket=3)
    assert frames_differ(counts, duckdb_frame(V.VELOCITY_COUNT_SQL[family], sf0001), ["record"]) == []
    assert frames_differ(distinct, duckdb_frame(V.VELOCITY_DISTINCT_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("features", [velocity_counts, velocity_distinct])
def test_rows_are_shuffled_once(spark, sf0001, features):
    plan = features(base_applications(spark, sf0001), "address")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert not any(step in plan for step in ("Join", "Aggregate", "Window", "Generate"))


@pytest.mark.parametrize("family", ["ssn", "dbname"])
def test_label_sums_match_self_join(spark, sf0001, family):
    assert frames_differ(V.prior_fraud(spark, sf0001, family),
                         duckdb_frame(V.PRIOR_FRAUD_SQL[family], sf0001), ["record"]) == []
    assert frames_differ(V.fraud_per(spark, sf0001, family),
                         duckdb_frame(V.FRAUD_PER_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("family", ["address", "homephone", "zip"])
def test_fullname_match_self_join(spark, sf0001, family):
    assert frames_differ(V.fullname_per(spark, sf0001, family),
                         duckdb_frame(V.FULLNAME_PER_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("family", ["ssn", "address"])
def test_last_seen_match_lag(spark, sf0001, family):
    assert frames_differ(V.last_seen(spark, sf0001, family),
                         duckdb_frame(V.LAST_SEEN_SQL[family], sf0001), ["record"]) == []


@pytest.mark.parametrize("job, sql", [
    (V.velocity_count_address_zip, V.COUNT_ADDRESS_ZIP_SQL), (V.days_since_first_seen, V.DAYS_SINCE_FIRST_SEEN_SQL),
    (V.neutralised_recency_features, V.NEUTRALISED_RECENCY_SQL)])
def test_address_and_tenure_features_match_sql(spark, sf0001, job, sql):
    assert frames_differ(job(spark, sf0001), duckdb_frame(sql, sf0001), ["record"]) == []


def _edge_base(spark):
    d = dt.date
    rows = [
        # record, app_date, ssn, address: late row 5 is dated before rows 3 and 4
        (1, d(2023, 1, 1), 10, "A"),
        (2, d(2023, 1, 1), 10, None),    # same day, null attribute
        (3, d(2023, 1, 3), 10, "B"),
        (4, d(2023, 1, 3), None, "B"),   # null key
        (5, d(2023, 1, 2), 10, "A"),     # arrives later than its date
        (6, d(2023, 2, 2), 10, "C"),     # 30 days after row 3
        (7, d(2023, 2, 2), 11, None),    # key with one row, all attributes null
    ]
    df = spark.createDataFrame(rows, "record long, app_date date, ssn long, address string")
    from pyspark.sql import functions as F
    return df.withColumn("day", F.unix_date("app_date")).withColumn("fraud", F.lit(1))


def test_edge_rows(spark):
    from riskloom.functions.identity import attribute
    from riskloom.operators.velocity import windowed_distinct
    base = _edge_base(spark)
    counts = {r["record"]: r for r in windowed_sums(base, ["ssn"], None, ["c1", "c3", "c30"], windows=(1, 3, 30),
                                                     record_bucket=2).collect()}
    assert (counts[1]["c1"], counts[2]["c1"]) == (0, 1)
    assert (counts[5]["c1"], counts[5]["c3"]) == (0, 2)
    assert (counts[3]["c1"], counts[3]["c3"], counts[3]["c30"]) == (0, 3, 3)
    assert counts[4]["c1"] is None
    assert (counts[6]["c1"], counts[6]["c30"]) == (0, 0)
    assert counts[7]["c30"] == 0
    distinct = {r["record"]: r for r in windowed_distinct(
        base, ["ssn"], {"address": attribute("address")}, {"address": ["a1", "a3", "a30"]},
        windows=(1, 3, 30), record_bucket=2).collect()}
    assert distinct[2]["a1"] == 0          # only A so far on that day
    assert distinct[3]["a3"] == 1          # A (rows 1, 5) and B
    assert distinct[7]["a30"] == -1        # all values null
    assert distinct[6]["a30"] == 0         # row 3 lies 30 days back, just outside; only C


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_confirmed_prior_fraud_matches_self_join(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = V.prior_confirmed_fraud(spark, data_dir, "ssn", 30)
    assert frames_differ(got, duckdb_frame(V.PRIOR_CONFIRMED_FRAUD_SQL, data_dir), ["record"]) == []


def test_confirmed_prior_fraud_uses_only_known_verdicts(spark):
    from riskloom.operators.velocity import confirmed_label_counts

    ts = dt.datetime
    base = spark.createDataFrame([
        # record, day, ssn, received_at: rows 1 and 2 share a day, row 3 is a day later, row 4 is 31 days later
        (1, 100, 7, ts(2023, 4, 11, 9)),
        (2, 100, 7, ts(2023, 4, 11, 10)),
        (3, 101, 7, ts(2023, 4, 12, 9)),
        (4, 130, 7, ts(2023, 5, 11, 9)),
    ], "record long, day int, ssn long, received_at timestamp")
    verdicts = spark.createDataFrame([
        # feedback_id, record, fraud, reported_at: row 1 confirmed before row 2 arrived, then cleared
        # before row 4; row 2 confirmed after row 3 arrived
        (10, 1, 1, ts(2023, 4, 11, 9, 30)),
        (11, 1, 0, ts(2023, 5, 1)),
        (12, 2, 1, ts(2023, 4, 12, 12)),
    ], "feedback_id long, record long, fraud int, reported_at timestamp")
    got = {r["record"]: r["n"] for r in confirmed_label_counts(base, verdicts, ["ssn"], 30, "n").collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}
