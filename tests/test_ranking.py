"""Quantiles and detection in the top share, on columns where one value is on most rows."""

import numpy as np
import pytest

from riskloom.operators.evaluation import detection_at_share
from riskloom.operators.ranking import exact_quantiles


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(9)
    rows = [(["a", "b"][i % 2], i, float(rng.integers(1, 40)) if rng.random() < 0.03 else 0.0, int(rng.random() < 0.2)) for i in range(4000)]
    rows += [("one", 9000, 0.5, 1), ("low", 9001, -1.0, 0), ("low", 9002, -3.0, 1)]
    return spark.createDataFrame(rows, "model string, record long, score double, fraud int")


def test_quantiles_match_numpy_where_one_value_is_on_97_percent(spark, scored):
    probs = [0.0, 0.1, 0.5, 0.975, 0.99, 0.9995, 1.0]
    frame = scored.toPandas()
    got = {(r["model"], r["p"]): r["value"] for r in exact_quantiles(scored, "score", probs, ["model"]).collect()}
    assert set(got) == {(m, p) for m in frame.model.unique() for p in probs}
    assert all(np.isclose(v, np.quantile(frame.score[frame.model == m], p)) for (m, p), v in got.items())
    whole = exact_quantiles(scored, "score", probs).collect()
    assert all(np.isclose(r["value"], np.quantile(frame.score, r["p"])) for r in whole) and len(whole) == len(probs)
    assert exact_quantiles(scored.where("fraud > 1"), "score", probs, ["model"]).count() == 0


def test_detection_counts_ties_by_record(spark, scored):
    frame = scored.toPandas()
    for share in (0.02, 0.1, 0.5, 1.0):
        for r in detection_at_share(scored, ["model"], share).collect():
            rows = frame[frame.model == r["model"]].sort_values(["score", "record"], ascending=[False, True])
            k = round(share * len(rows))
            assert (r["rows"], r["k"], r["frauds"], r["detected"]) == (len(rows), k, rows.fraud.sum(), rows.fraud[:k].sum())
