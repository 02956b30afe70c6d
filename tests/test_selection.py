import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.velocity import velocity_family
from riskloom.plans import selection as SEL
from riskloom.plans import velocity as V
from riskloom.session import work_path, write_table
from riskloom.sources.tables import base_applications
from riskloom.testing import duckdb_frame, frames_differ


@pytest.mark.parametrize("family", ["ssn", "name"])
def test_family_pass_equals_separate_jobs(spark, sf0001, family):
    got = velocity_family(base_applications(spark, sf0001), family, record_bucket=5)
    counts = duckdb_frame(V.VELOCITY_COUNT_SQL[family], sf0001)
    distinct = duckdb_frame(V.VELOCITY_DISTINCT_SQL[family], sf0001)
    expected = counts.merge(distinct, on="record")
    assert frames_differ(got, expected, ["record"]) == []


def test_feature_table_shape(spark, sf0001):
    ft = SEL.feature_table(spark, sf0001)
    assert len(SEL.feature_names(ft)) == 130
    base = base_applications(spark, sf0001)
    assert ft.count() == base.where(F.col("dob").isNotNull()).count()
    assert ft.select("record").distinct().count() == ft.count()


def test_split_sizes_and_repeatability(spark, sf0001):
    ft = SEL.feature_table(spark, sf0001)
    a = {r["record"]: r["split"] for r in SEL.assign_splits(ft).collect()}
    b = {r["record"]: r["split"] for r in SEL.assign_splits(ft).collect()}
    assert a == b
    cut = int(np.floor(0.82 * max(a)))
    assert all((s == "oot") == (r >= cut) for r, s in a.items())
    m = sum(1 for r in a if r < cut)
    assert sum(1 for s in a.values() if s == "train") == round(0.8 * m)


def test_ks_rank_matches_brute_force(spark, sf0001):
    ranked = {r["feature"]: r for r in SEL.ks_rank(spark, sf0001).collect()}
    train = SEL.split_rows(spark, sf0001, "train").toPandas()
    for feat in ["same_ssn_1", "same_name_diff_address_30", "same_homephone_diff_ssnname_14", "same_zip_7"]:
        x = train[[feat, "fraud"]].dropna()
        a, b = np.sort(x[x.fraud == 1][feat].to_numpy()), np.sort(x[x.fraud == 0][feat].to_numpy())
        grid = np.unique(x[feat].to_numpy())
        d = np.max(np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b)))
        assert abs(ranked[feat]["ks"] - 100 * d) < 1e-9
    ranks = sorted(r["rank"] for r in ranked.values())
    assert ranks == list(range(1, 131))


def test_value_counts_sum_to_class_rows(spark, sf0001):
    vc = SEL.value_counts_by_class(spark, sf0001).where(F.col("feature") == "same_ssn_30")
    train = SEL.split_rows(spark, sf0001, "train").where(F.col("same_ssn_30").isNotNull())
    got = vc.agg(F.sum("n_good"), F.sum("n_bad")).first()
    assert got[0] == train.where("fraud = 0").count() and got[1] == train.where("fraud = 1").count()


def test_selection_keeps_45_marks_30(spark, sf0001, tmp_path):
    kept = SEL.ks_feature_selection(spark, sf0001, str(tmp_path / "sel")).collect()
    assert len(kept) == 45 and sum(r["selected"] for r in kept) == 30


def test_train_rows_are_the_first_in_the_seeded_order(spark):
    for n in (0, 1, 3, 5000):
        rows = spark.range(n).select((3 * F.col("id")).alias("record"))
        got = {r["record"]: r["split"] for r in SEL.assign_splits(rows).collect()}
        cut = int(np.floor(0.82 * max(got, default=0)))
        places = rows.where(F.col("record") < cut).select(F.xxhash64(F.lit(SEL.SPLIT_SEED), "record"), "record").collect()
        train = {record for _, record in sorted(map(tuple, places))[:round(0.8 * len(places))]}
        assert got == {3 * i: "oot" if 3 * i >= cut else "train" if 3 * i in train else "test" for i in range(n)}


def test_jobs_on_features_do_not_join_them_again(spark, sf0001):
    for frame, tables in ((SEL.split_rows(spark, sf0001, "train"), 1),
                          (SEL.neutralised_feature_table(spark, sf0001), 3)):  # the list of placeholders is read for each key
        assert frame._jdf.queryExecution().executedPlan().toString().count("FileScan") == tables


def test_shuffle_files_go_once_a_table_is_written(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, path = shuffles(), work_path(spark, "shuffled")
    write_table(spark.range(1000).repartition(4, "id"), path)
    for _ in range(50):  # they are removed in the background
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before and spark.read.parquet(path).count() == 1000
