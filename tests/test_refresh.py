import shutil

import pytest

from riskloom.session import work_path
from riskloom.streaming import refresh as R
from riskloom.testing import duckdb_frame, frames_differ


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_with_stops_equals_full_recompute(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    state = work_path(spark, "refresh-test")
    # three single-day batches, a stop, two catch-up passes, a stop, then the rest
    R.incremental_feature_refresh(spark, data_dir, state, days_per_pass=1, max_passes=3)
    R.incremental_feature_refresh(spark, data_dir, state, days_per_pass=60, max_passes=2)
    got = R.incremental_feature_refresh(spark, data_dir, state)
    assert frames_differ(got, duckdb_frame(R.SSN_FEATURES_SQL, data_dir), ["record"]) == []


def test_rerun_after_commit_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    state = work_path(spark, "refresh-rerun")
    first = R.incremental_feature_refresh(spark, data_dir, state, days_per_pass=400)
    n = first.count()
    again = R.incremental_feature_refresh(spark, data_dir, state, days_per_pass=400)
    assert again.count() == n and again.select("record").distinct().count() == n


def test_uncommitted_slice_is_ignored(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    state = work_path(spark, "refresh-crash")
    apps = R.read_table(spark, data_dir, "applications")
    days = sorted(r["d"] for r in apps.select(R._arrival_day(apps["received_at"]).alias("d")).distinct().collect())
    # a pass over the first 40 days that stopped after writing its slices, before its commit
    R.refresh_pass(spark, apps, state, days[0], days[39])
    shutil.rmtree(f"{state}/commits")
    got = R.refresh_features(spark, apps, state, days_per_pass=90)
    assert frames_differ(got, duckdb_frame(R.SSN_FEATURES_SQL, data_dir), ["record"]) == []


def test_second_pass_stopped_before_its_commit_is_done_again(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    state = work_path(spark, "refresh-second")
    apps = R.read_table(spark, data_dir, "applications")
    days = sorted(r["d"] for r in apps.select(R._arrival_day(apps["received_at"]).alias("d")).distinct().collect())
    R.refresh_pass(spark, apps, state, days[0], days[39])
    R.refresh_pass(spark, apps, state, days[39] + 1, days[79])
    shutil.rmtree(f"{state}/commits/pass={days[79]}")
    shutil.rmtree(f"{state}/features/pass={days[79]}")
    got = R.refresh_features(spark, apps, state, days_per_pass=40)
    assert frames_differ(got, duckdb_frame(R.SSN_FEATURES_SQL, data_dir), ["record"]) == []


def test_days_are_not_listed_for_every_row(spark, data_root, monkeypatch):
    def no_list(*columns):
        raise AssertionError("a refresh keeps the first and last day of an ssn, not every day between them")

    monkeypatch.setattr(R.F, "sequence", no_list)
    R.incremental_feature_refresh(spark, f"{data_root}/sf0.001", work_path(spark, "refresh-days"), days_per_pass=400)
