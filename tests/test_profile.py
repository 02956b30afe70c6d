import os

import pytest

from riskloom.plans import cardinality as C
from riskloom.plans import profile as P
from riskloom.plans import quality as Q
from riskloom.testing import duckdb_frame, frames_differ

CARD = [("ssn_per_add", ["address"]), ("ssn_per_pho", ["homephone"]), ("zip_per_ssn", ["ssn"]),
        ("zip_per_name", ["firstname", "lastname"]), ("zip_per_namedob", ["firstname", "lastname", "dob"]),
        ("ssn_per_namedob", ["firstname", "lastname", "dob"])]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip("no such folder")
    return path


@pytest.mark.parametrize("which,keys", CARD)
def test_entity_cardinality(spark, tables, which, keys):
    got = C.entity_cardinality(spark, tables, which)
    assert frames_differ(got, duckdb_frame(C.ENTITY_CARDINALITY_SQL[which], tables), keys) == []


def test_entity_cardinality_joined(spark, tables):
    got = C.entity_cardinality_joined(spark, tables)
    assert frames_differ(got, duckdb_frame(C.ENTITY_CARDINALITY_JOINED_SQL, tables), ["record"]) == []


def test_entity_cardinality_approx_within_bound(spark, tables):
    exact = {r["address"]: r["n_ssnPerAdd"] for r in C.entity_cardinality(spark, tables, "ssn_per_add").collect()}
    approx = {r["address"]: r["n_ssn_estimate"] for r in C.entity_cardinality_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert (approx[k] == 0) == (n == 0)
        assert abs(approx[k] - n) <= 0.05 * n


def test_heavy_hitters_against_exact_counts(spark, tables):
    import duckdb
    got = {(r["field"], r["value"]): r["est_count"] for r in C.heavy_hitter_identities(spark, tables).collect()}
    exact = duckdb_frame(
        "WITH " + C.CLEAN_BASE_CTE + ", n AS (SELECT count(*) AS n FROM base) "
        "SELECT 'ssn' AS field, CAST(ssn AS VARCHAR) AS value, count(*) AS c, any_value(n.n) AS n FROM base, n "
        "WHERE ssn IS NOT NULL GROUP BY 1, 2 UNION ALL "
        "SELECT 'homephone', CAST(homephone AS VARCHAR), count(*), any_value(n.n) FROM base, n "
        "WHERE homephone IS NOT NULL GROUP BY 1, 2 UNION ALL "
        "SELECT 'address', address, count(*), any_value(n.n) FROM base, n WHERE address IS NOT NULL GROUP BY 1, 2",
        tables)
    n = int(exact["n"].iloc[0])
    true = {(r.field, r.value): r.c for r in exact.itertuples()}
    for key, c in true.items():
        if c >= 0.006 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true[key]) <= 0.001 * n


@pytest.mark.parametrize("job,sql,keys", [
    (P.profile_summary, P.PROFILE_SUMMARY_SQL, ["column_name"]),
    (P.top_values, P.TOP_VALUES_SQL, ["field", "rank"]),
    (P.top_values_trimmed, P.TOP_VALUES_TRIMMED_SQL, ["field", "rank"]),
    (P.class_counts, P.CLASS_COUNTS_SQL, ["fraud"]),
    (P.counts_by_month, P.COUNTS_BY_MONTH_SQL, ["month"]),
    (P.counts_by_day, P.COUNTS_BY_DAY_SQL, ["app_date"]),
    (P.counts_by_week, P.COUNTS_BY_WEEK_SQL, ["week"]),
    (P.data_quality_report, P.DATA_QUALITY_REPORT_SQL, ["column_name"]),
    (P.find_placeholders, P.FIND_PLACEHOLDERS_SQL, ["field"]),
    (Q.clean_applications, Q.CLEAN_APPLICATIONS_SQL, ["record"]),
    (Q.late_arrivals, Q.LATE_ARRIVALS_SQL, ["record"]),
    (Q.duplicate_records, Q.DUPLICATE_RECORDS_SQL, ["record"]),
    (Q.invalid_dob_report, Q.INVALID_DOB_REPORT_SQL, ["record"]),
    (Q.label_feedback_upsert, Q.LABEL_FEEDBACK_UPSERT_SQL, ["record"]),
])
def test_profile_jobs(spark, tables, job, sql, keys):
    assert frames_differ(job(spark, tables), duckdb_frame(sql, tables), keys) == []


def test_label_upsert_is_idempotent(spark, sf0001, tmp_path):
    first = Q.label_feedback_upsert(spark, sf0001, str(tmp_path / "labels")).orderBy("record").collect()
    second = Q.label_feedback_upsert(spark, sf0001, str(tmp_path / "labels")).orderBy("record").collect()
    assert first == second
