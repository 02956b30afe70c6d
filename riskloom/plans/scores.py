"""Evaluation of external model scores (``risk_scores``) against fraud labels.

Every job starts from the latest score per (model, record) - chosen with a
``max_by`` aggregate, not a window - joined to the record's label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.evaluation import detection_at_share, gains_table, safe_div, two_sample_ks
from riskloom.operators.ranking import exact_quantiles, top_k_per_group
from riskloom.plans.quality import latest_verdicts
from riskloom.session import work_path
from riskloom.sources.base_sql import CLEAN_BASE_CTE
from riskloom.sources.tables import base_applications, dedupe_records, latest_scores, read_table

DEFAULT_MODEL = "alpha_v3"


def confusion_at_half(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Counts of (predicted = score > 0.5, actual fraud), all four cells present."""
    s = latest_scores(spark, data_dir, model)
    pred = F.col("score") > 0.5
    cells = [(p, a) for p in (0, 1) for a in (0, 1)]
    one = s.agg(*[F.count_if((pred if p else ~pred) & (F.col("fraud") == a)).alias(f"c{p}{a}") for p, a in cells])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"), F.col(f"c{p}{a}").alias("count"))
        for p, a in cells])).alias("c")).select("c.predicted", "c.actual", F.col("c.count").cast("long").alias("count"))


def detection_rate_quantile(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Per model: flag scores above the exact p-quantile (linear interpolation), detection rate."""
    s = latest_scores(spark, data_dir)
    q = exact_quantiles(s, "score", [p], ["model"]).select("model", F.col("value").alias("threshold"))
    flagged = F.col("score") > F.col("threshold")
    agg = s.join(q, "model").groupBy("model", "threshold").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fraud").alias("frauds"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & (F.col("fraud") == 1)).alias("detected"))
    return agg.select("model", F.col("rows").cast("long"), F.col("frauds").cast("long"), "threshold",
                      F.col("flagged").cast("long"), F.col("detected").cast("long"),
                      safe_div(F.col("detected"), F.col("frauds")).alias("detection_rate"))


def detection_at_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection_at_share(latest_scores(spark, data_dir), ["model"], 0.1)


def out_of_time_cut(apps: DataFrame, share: float = 0.82):
    """floor(share * max(record)) as a scalar."""
    return int(apps.agg(F.floor(F.max("record") * F.lit(share))).first()[0])


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection at 10% per model, in-time and out-of-time (record >= floor(0.82 max record))."""
    cut = out_of_time_cut(read_table(spark, data_dir, "applications"))
    s = latest_scores(spark, data_dir).withColumn(
        "period", F.when(F.col("record") >= cut, F.lit("out_of_time")).otherwise(F.lit("in_time")))
    return detection_at_share(s, ["model", "period"], 0.1)


def gains(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return gains_table(latest_scores(spark, data_dir, model).select("record", "score", "fraud"))


def final_gains_report(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                       out_dir: str | None = None) -> DataFrame:
    """First 20 bins of the gains table, written as CSV with a header."""
    out_dir = out_dir or work_path(spark, "final-gains-report")
    report = gains(spark, data_dir, model).where(F.col("bin") <= 20)
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "csv"))
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "parquet"))
    return spark.read.parquet(os.path.join(out_dir, "parquet"))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width bins over [min, max] of each model's scores, with log10 counts."""
    s = latest_scores(spark, data_dir)
    rng = s.groupBy("model").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("score") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = s.join(rng, "model").groupBy("model", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("model", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["model", "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("model", F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                      (F.col("lo") + F.col("bin") * width).alias("upper"), cnt.alias("count"),
                      F.when(cnt > 0, F.log10(cnt)).alias("log10_count"))


def score_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    s = latest_scores(spark, data_dir)
    return s.groupBy("model").agg(F.count(F.lit(1)).alias("rows"),
                                  F.sum(F.pow(F.col("fraud") - F.col("score"), 2)).alias("sse"))


def score_ks_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    s = latest_scores(spark, data_dir)
    ks = two_sample_ks(s, ["model"], "score", "fraud")
    return ks.select("model", "ks", F.col("best_value").alias("best_score"))


def scores_with_dates(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    base = base_applications(spark, data_dir).select("record", "app_date")
    return latest_scores(spark, data_dir, model).join(base, "record", "inner")


def model_comparison_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scores_with_dates(spark, data_dir).withColumn("month", F.trunc("app_date", "month"))
    d = detection_at_share(s, ["model", "month"], 0.1)
    return d.select("model", "month", "rows", "k", "frauds", "detected", "detection_rate")


def daily_top_scored(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, k: int = 10) -> DataFrame:
    """The k highest scores of each application day (salted two-stage top-k)."""
    s = scores_with_dates(spark, data_dir, model)
    top = top_k_per_group(s, ["app_date"], [F.col("score").desc(), F.col("record").asc()], k, salt_col="record")
    return top.select("app_date", F.col("rank").cast("int"), "record", "score")


def detection_with_feedback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection at 10% per model against labels corrected by the latest later verdict."""
    apps = dedupe_records(read_table(spark, data_dir, "applications").select("record", "fraud"))
    verdicts = latest_verdicts(read_table(spark, data_dir, "label_feedback")).select(
        "record", F.col("fraud").alias("_vf"))
    labels = apps.join(verdicts, "record", "left").select(
        "record", F.coalesce("_vf", "fraud").alias("label"), F.col("fraud").alias("_orig"))
    s = latest_scores(spark, data_dir).drop("fraud").join(labels, "record", "inner")
    changed = s.groupBy("model").agg(F.count_if(~F.col("label").eqNullSafe(F.col("_orig"))).alias("changed_labels"))
    d = detection_at_share(s.withColumn("fraud", F.col("label")), ["model"], 0.1)
    return d.join(changed, "model").select("model", "rows", "k", "frauds", "detected", "detection_rate",
                                           F.col("changed_labels").cast("long"))


def score_quantile_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles 0.5, 0.9, 0.99 per model from Greenwald-Khanna summaries (rank error <= rows / accuracy)."""
    s = latest_scores(spark, data_dir)
    probs = [0.5, 0.9, 0.99]
    q = s.groupBy("model").agg(F.percentile_approx("score", probs, accuracy).alias("q"))
    return q.select("model", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                                     F.col("q").alias("value"))).alias("z")) \
            .select("model", F.col("z.p").alias("p"), F.col("z.value").alias("value"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORED_CTE = """latest AS (
  SELECT model, record, score FROM (
    SELECT *, row_number() OVER (PARTITION BY model, record ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM risk_scores) WHERE rn = 1),
labels AS (SELECT DISTINCT record, fraud FROM applications),
scored AS (SELECT l.model, l.record, l.score, a.fraud FROM latest l JOIN labels a USING (record)
           WHERE l.score IS NOT NULL)"""

CONFUSION_AT_HALF_SQL = f"""WITH {SCORED_CTE},
cells AS (SELECT p AS predicted, a AS actual FROM (VALUES (0), (1)) t(p), (VALUES (0), (1)) u(a))
SELECT c.predicted, c.actual, count(s.record) AS count
FROM cells c LEFT JOIN (SELECT * FROM scored WHERE model = '{DEFAULT_MODEL}') s
  ON (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = c.predicted AND s.fraud = c.actual
GROUP BY 1, 2"""

DETECTION_RATE_QUANTILE_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT model, quantile_cont(score, 0.9) AS threshold FROM scored GROUP BY model)
SELECT s.model, count(*) AS rows, sum(fraud) AS frauds, any_value(t.threshold) AS threshold,
       count(*) FILTER (WHERE score > t.threshold) AS flagged,
       count(*) FILTER (WHERE score > t.threshold AND fraud = 1) AS detected,
       CAST(count(*) FILTER (WHERE score > t.threshold AND fraud = 1) AS DOUBLE) / nullif(sum(fraud), 0)
         AS detection_rate
FROM scored s JOIN t USING (model) GROUP BY s.model"""


def _detection_sql(group: str, source: str, cols_extra: str = "") -> str:
    return f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY score DESC, record) AS pos,
         count(*) OVER (PARTITION BY {group}) AS n FROM {source}),
d AS (SELECT {group}, count(*) AS rows, CAST(round_even(0.1 * count(*), 0) AS BIGINT) AS k, sum(fraud) AS frauds,
             sum(CASE WHEN pos <= round_even(0.1 * n, 0) THEN fraud ELSE 0 END) AS detected{cols_extra}
      FROM ranked GROUP BY {group})
SELECT {group}, rows, k, frauds, detected, CAST(detected AS DOUBLE) / nullif(frauds, 0) AS detection_rate,
       CAST(k - detected AS DOUBLE) / nullif(detected, 0) AS false_positive_ratio,
       CAST(k - detected AS DOUBLE) / nullif(k, 0) AS false_positive_share FROM d"""


DETECTION_AT_TOP10_SQL = f"WITH {SCORED_CTE}, " + _detection_sql("model", "scored")

PERFORMANCE_TABLE_SQL = (f"WITH {SCORED_CTE}, cut AS (SELECT floor(0.82 * max(record)) AS c FROM applications), "
                         "p AS (SELECT s.*, CASE WHEN record >= (SELECT c FROM cut) THEN 'out_of_time' "
                         "ELSE 'in_time' END AS period FROM scored s), "
                         + _detection_sql("model, period", "p"))


def _gains_sql(model: str, limit_bins: int | None = None) -> str:
    where = f"WHERE bin <= {limit_bins}" if limit_bins else ""
    return f"""WITH {SCORED_CTE},
s AS (SELECT *, row_number() OVER (ORDER BY score DESC, record) AS pos FROM scored WHERE model = '{model}'),
n AS (SELECT count(*) AS n FROM s),
bins AS (SELECT b AS bin, round_even(CAST((b - 1) * n AS DOUBLE) / 100, 0) + 1 AS lo,
                round_even(CAST(b * n AS DOUBLE) / 100, 0) AS hi FROM range(1, 101) t(b), n),
per AS (SELECT bins.bin, count(s.pos) AS total_records, coalesce(sum(s.fraud), 0) AS num_bad
        FROM bins LEFT JOIN s ON s.pos BETWEEN bins.lo AND bins.hi GROUP BY bins.bin),
c AS (SELECT *, total_records - num_bad AS num_good,
             sum(total_records - num_bad) OVER (ORDER BY bin) AS cg, sum(num_bad) OVER (ORDER BY bin) AS cb,
             sum(total_records - num_bad) OVER () AS tg, sum(num_bad) OVER () AS tb FROM per)
SELECT CAST(bin AS INTEGER) AS bin, total_records, num_good, num_bad,
       100 * CAST(num_good AS DOUBLE) / nullif(total_records, 0) AS percent_good,
       100 * CAST(num_bad AS DOUBLE) / nullif(total_records, 0) AS percent_bad,
       CAST(cg AS BIGINT) AS cumulative_good, CAST(cb AS BIGINT) AS cumulative_bad,
       100 * CAST(cg AS DOUBLE) / nullif(tg, 0) AS cumulative_percent_good,
       100 * CAST(cb AS DOUBLE) / nullif(tb, 0) AS cumulative_percent_bad,
       100 * CAST(cb AS DOUBLE) / nullif(tb, 0) - 100 * CAST(cg AS DOUBLE) / nullif(tg, 0) AS ks,
       CAST(cg AS DOUBLE) / nullif(cb, 0) AS false_positive_ratio
FROM c {where}"""


GAINS_TABLE_SQL = _gains_sql(DEFAULT_MODEL)
FINAL_GAINS_REPORT_SQL = _gains_sql(DEFAULT_MODEL, 20)

SCORE_HISTOGRAM_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT model, min(score) AS lo, max(score) AS hi FROM scored GROUP BY model),
b AS (SELECT s.model, CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((s.score - r.lo) / ((r.hi - r.lo) / 100)) + 1, 100)
             END AS bin FROM scored s JOIN r USING (model)),
g AS (SELECT r.model, t.i AS bin, r.lo, r.hi FROM r, range(1, 101) t(i))
SELECT g.model, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 100) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 100) AS upper, count(b.bin) AS count,
       CASE WHEN count(b.bin) > 0 THEN log10(count(b.bin)) END AS log10_count
FROM g LEFT JOIN b ON b.model = g.model AND b.bin = g.bin GROUP BY g.model, g.bin, g.lo, g.hi"""

SCORE_SSE_SQL = (f"WITH {SCORED_CTE} SELECT model, count(*) AS rows, sum(pow(fraud - score, 2)) AS sse "
                 "FROM scored GROUP BY model")

SCORE_KS_BY_MODEL_SQL = f"""WITH {SCORED_CTE},
v AS (SELECT model, score, count(*) FILTER (WHERE fraud = 0) AS g, count(*) FILTER (WHERE fraud = 1) AS b
      FROM scored GROUP BY model, score),
c AS (SELECT model, score, sum(g) OVER (PARTITION BY model ORDER BY score) AS cg,
             sum(b) OVER (PARTITION BY model ORDER BY score) AS cb,
             sum(g) OVER (PARTITION BY model) AS tg, sum(b) OVER (PARTITION BY model) AS tb FROM v),
d AS (SELECT model, score, abs(CAST(cb AS DOUBLE) / nullif(tb, 0) - CAST(cg AS DOUBLE) / nullif(tg, 0)) AS d FROM c)
SELECT model, 100 * max(d) AS ks, CASE WHEN max(d) IS NOT NULL THEN arg_min(score, (-d, score)) END AS best_score
FROM d GROUP BY model"""

MODEL_COMPARISON_BY_MONTH_SQL = (
    f"WITH {CLEAN_BASE_CTE}, {SCORED_CTE}, "
    "m AS (SELECT s.*, date_trunc('month', b.app_date)::DATE AS month FROM scored s JOIN base b USING (record)), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY model, month ORDER BY score DESC, record) AS pos, "
    "count(*) OVER (PARTITION BY model, month) AS n FROM m) "
    "SELECT model, month, count(*) AS rows, CAST(round_even(0.1 * count(*), 0) AS BIGINT) AS k, sum(fraud) AS frauds, "
    "sum(CASE WHEN pos <= round_even(0.1 * n, 0) THEN fraud ELSE 0 END) AS detected, "
    "CAST(sum(CASE WHEN pos <= round_even(0.1 * n, 0) THEN fraud ELSE 0 END) AS DOUBLE) / nullif(sum(fraud), 0) "
    "AS detection_rate FROM ranked GROUP BY model, month")

DAILY_TOP_SCORED_SQL = (
    f"WITH {CLEAN_BASE_CTE}, {SCORED_CTE} "
    "SELECT app_date, CAST(rank AS INTEGER) AS rank, record, score FROM ("
    "SELECT b.app_date, s.record, s.score, row_number() OVER (PARTITION BY b.app_date ORDER BY s.score DESC, s.record) "
    f"AS rank FROM scored s JOIN base b USING (record) WHERE s.model = '{DEFAULT_MODEL}') WHERE rank <= 10")

DETECTION_WITH_FEEDBACK_LABELS_SQL = f"""WITH latest AS (
  SELECT model, record, score FROM (
    SELECT *, row_number() OVER (PARTITION BY model, record ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM risk_scores) WHERE rn = 1),
orig AS (SELECT DISTINCT record, fraud FROM applications),
v AS (SELECT record, fraud AS vf FROM (
  SELECT *, row_number() OVER (PARTITION BY record ORDER BY reported_at DESC, feedback_id DESC) AS rn
  FROM label_feedback) WHERE rn = 1),
lab AS (SELECT o.record, coalesce(v.vf, o.fraud) AS fraud, o.fraud AS orig FROM orig o LEFT JOIN v USING (record)),
s AS (SELECT l.model, l.record, l.score, lab.fraud, lab.orig FROM latest l JOIN lab USING (record)
      WHERE l.score IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, record) AS pos,
                  count(*) OVER (PARTITION BY model) AS n FROM s)
SELECT model, count(*) AS rows, CAST(round_even(0.1 * count(*), 0) AS BIGINT) AS k, sum(fraud) AS frauds,
       sum(CASE WHEN pos <= round_even(0.1 * n, 0) THEN fraud ELSE 0 END) AS detected,
       CAST(sum(CASE WHEN pos <= round_even(0.1 * n, 0) THEN fraud ELSE 0 END) AS DOUBLE) / nullif(sum(fraud), 0)
         AS detection_rate,
       count(*) FILTER (WHERE fraud IS DISTINCT FROM orig) AS changed_labels
FROM ranked GROUP BY model"""
