"""Jobs that keep tables current: mergeable sketches, verdict history, drift of features, and CSV input."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators.evaluation import count_values
from riskloom.plans import cardinality, quality
from riskloom.plans.selection import feature_drift
from riskloom.sources.tables import base_applications, read_table


def test_sketches_of_two_halves_merge_to_those_of_the_whole(spark, sf0001):
    base = base_applications(spark, sf0001).select("record", "address", "ssn")
    many = spark.range(50_000).select(F.col("id").alias("record"), F.lit("common").alias("address"), F.col("id").alias("ssn"))
    base = base.union(many)

    def estimates(sketches):
        return {r[0]: r[1] for r in sketches.select("address", F.hll_sketch_estimate("ssns")).collect()}

    whole = estimates(cardinality.ssn_sketches(base))
    halves = [cardinality.ssn_sketches(base.where(F.col("record") % 2 == k)) for k in (0, 1)]
    merged = estimates(cardinality.merged_sketches(halves[0].union(halves[1])))
    assert merged.keys() == whole.keys() and all(abs(merged[k] - whole[k]) <= 0.02 * whole[k] for k in whole)
    exact = {r[0]: r[1] for r in base.groupBy("address").agg(F.count_distinct("ssn")).collect()}
    assert all(abs(whole[k] - n) <= 0.05 * n for k, n in exact.items())


def test_verdicts_stay_in_the_history(spark, sf0001, tmp_path):
    table, data = str(tmp_path / "table"), tmp_path / "data"
    read_table(spark, sf0001, "applications").write.parquet(str(data / "applications.parquet"))
    verdicts = read_table(spark, sf0001, "label_feedback")
    for k in (0, 1, 1):  # made-up deliveries: one half, the other, and that one again
        verdicts.where(F.col("feedback_id") % 2 == k).write.mode("overwrite").parquet(str(data / "label_feedback.parquet"))
        labels = quality.label_feedback_upsert(spark, str(data), table)
    history = spark.read.parquet(f"{table}/history")
    assert history.exceptAll(verdicts).count() == 0 and history.count() == verdicts.count()
    assert labels.exceptAll(quality.label_feedback_upsert(spark, sf0001)).count() == 0


def test_drift_matches_numpy(spark):
    rng, months = np.random.default_rng(4), [None, dt.date(2023, 10, 1), dt.date(2023, 11, 1)]
    rows = [(months[i % 3], int(rng.poisson(2 + i % 3)), None if i % 3 == 2 or i % 5 == 0 else 7) for i in range(900)]
    got = {(r["feature"], r["month"]): tuple(r)[2:] for r in feature_drift(
        spark.createDataFrame(rows, "month date, a int, b int"), ["a", "b"]).collect()}
    old = np.array([a for m, a, _ in rows if m is None])
    for month in months[1:]:
        new = np.array([a for m, a, _ in rows if m == month])
        ks = 100 * max(abs((new <= v).mean() - (old <= v).mean()) for v in range(20))
        assert got["a", month][:2] == (300, 300) and np.isclose(got["a", month][2], ks)
    assert got["b", months[1]] == (240, 240, 0.0) and got["b", months[2]] == (240, 0, None) and len(got) == 4


def test_csv_is_read_like_parquet(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "applications").where("address IS NOT NULL")
    table.coalesce(1).write.csv(str(tmp_path / "applications.csv"), header=True, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    again = read_table(spark, str(tmp_path), "applications")
    assert again.schema == table.schema
    assert sorted(again.collect(), key=str) == sorted(table.collect(), key=str)


def test_values_are_counted_before_they_are_shuffled(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("int(id % 2) AS fraud", "id % 4 AS a", "if(id < 10, null, 7L) AS b")
    counted = count_values(rows, ["a", "b"], "fraud")
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" not in plan and "MapInArrow" in plan
    assert {tuple(r) for r in counted.collect()} == {
        (0, "a", 0.0, 250), (0, "a", 2.0, 250), (1, "a", 1.0, 250), (1, "a", 3.0, 250), (0, "b", 7.0, 495), (1, "b", 7.0, 495)}
