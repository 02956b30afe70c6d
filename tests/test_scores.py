import os

import pytest

from riskloom.plans import scores as S
from riskloom.testing import duckdb_frame, frames_differ


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip("no such folder")
    return path


@pytest.mark.parametrize("job,sql,keys", [
    (S.confusion_at_half, S.CONFUSION_AT_HALF_SQL, ["predicted", "actual"]),
    (S.detection_rate_quantile, S.DETECTION_RATE_QUANTILE_SQL, ["model"]),
    (S.detection_at_top10, S.DETECTION_AT_TOP10_SQL, ["model"]),
    (S.performance_table, S.PERFORMANCE_TABLE_SQL, ["model", "period"]),
    (S.gains, S.GAINS_TABLE_SQL, ["bin"]),
    (S.final_gains_report, S.FINAL_GAINS_REPORT_SQL, ["bin"]),
    (S.score_histogram, S.SCORE_HISTOGRAM_SQL, ["model", "bin"]),
    (S.score_sse, S.SCORE_SSE_SQL, ["model"]),
    (S.score_ks_by_model, S.SCORE_KS_BY_MODEL_SQL, ["model"]),
    (S.model_comparison_by_month, S.MODEL_COMPARISON_BY_MONTH_SQL, ["model", "month"]),
    (S.daily_top_scored, S.DAILY_TOP_SCORED_SQL, ["app_date", "rank"]),
    (S.detection_with_feedback_labels, S.DETECTION_WITH_FEEDBACK_LABELS_SQL, ["model"]),
])
def test_score_jobs(spark, tables, job, sql, keys):
    assert frames_differ(job(spark, tables), duckdb_frame(sql, tables), keys) == []


def test_quantile_approx_rank_bound(spark, sf0001):
    import numpy as np
    scored = duckdb_frame("WITH " + S.SCORED_CTE + " SELECT model, score FROM scored", sf0001)
    for r in S.score_quantile_approx(spark, sf0001).collect():
        v = np.sort(scored[scored.model == r["model"]].score.to_numpy())
        n = len(v)
        assert r["value"] in set(v)
        lo, hi = np.searchsorted(v, r["value"], "left") + 1, np.searchsorted(v, r["value"], "right")
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_gains_laws(spark, sf0001):
    rows = S.gains(spark, sf0001).orderBy("bin").collect()
    assert len(rows) == 100
    assert sum(r["total_records"] for r in rows) == rows[-1]["cumulative_good"] + rows[-1]["cumulative_bad"]
    assert abs(rows[-1]["cumulative_percent_bad"] - 100) < 1e-9
