"""Velocity feature jobs: trailing-window counts, distinct counts, label sums, full names, recency.

Each job reads ``applications`` from a folder, builds the cleaned base frame and
returns one row per base record.  The ``*_SQL`` constants state the same result
as a DuckDB self-join over a view named ``applications`` (small data only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.identity import fullname
from riskloom.operators.imputation import neutralise_placeholders
from riskloom.operators.velocity import (
    DISTINCT_ATTRIBUTES, FULLNAME_WINDOWS, KEY_FAMILIES, WINDOWS, confirmed_label_counts, count_names,
    days_since_previous, distinct_attribute_names, velocity_counts, velocity_distinct, windowed_distinct, windowed_sums,
)
from riskloom.sources.base_sql import CLEAN_BASE_CTE
from riskloom.sources.tables import base_applications, read_table

# key family -> column-name stem used by the label-sum features
LABEL_STEMS = {"ssn": "ssn", "homephone": "phone", "dbname": "dbname", "address": "address"}
FIRST_SEEN_KEYS = ("ssn", "address", "homephone")
# key family -> column-name stem used by the full-name features
FULLNAME_STEMS = {"address": "Addr", "homephone": "Phone", "zip": "Zip"}


def velocity_count(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """same_<family>_w: earlier rows of the same key in each trailing window."""
    return velocity_counts(base_applications(spark, data_dir), family)


def velocity_distinct_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """same_<family>_diff_<attr>_w: distinct attribute values seen with the key, minus 1."""
    return velocity_distinct(base_applications(spark, data_dir), family)


def prior_fraud(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """prior_fraud_<stem>_w: fraud labels of the other rows of the key in the window."""
    stem = LABEL_STEMS[family]
    names = [f"prior_fraud_{stem}_{w}" for w in WINDOWS]
    return windowed_sums(base_applications(spark, data_dir), KEY_FAMILIES[family], F.col("fraud"), names)


def fraud_per(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """fraud_per_<stem>_w = own fraud label x same-key count (a literal feature that leaks the label)."""
    stem = LABEL_STEMS[family]
    base = base_applications(spark, data_dir)
    counts = velocity_counts(base, family)
    labels = base.select("record", "fraud")
    return counts.join(labels, "record").select(
        "record", *[(F.col("fraud").cast("long") * F.col(c)).alias(f"fraud_per_{stem}_{w}")
                    for c, w in zip(count_names(family), WINDOWS)])


def fullname_per(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """fullnamePer<Stem>_w: distinct other full names with the key, all rows of the same day counted."""
    stem = FULLNAME_STEMS[family]
    names = {"fullname": [f"fullnamePer{stem}_{w}" for w in FULLNAME_WINDOWS]}
    return windowed_distinct(base_applications(spark, data_dir), KEY_FAMILIES[family], {"fullname": fullname()},
                             names, windows=FULLNAME_WINDOWS, same_day_all=True)


def last_seen(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """last_<family>: days since the previous row of the same key."""
    return days_since_previous(base_applications(spark, data_dir), KEY_FAMILIES[family], f"last_{family}")


def prior_confirmed_fraud(spark: SparkSession, data_dir: str, family: str = "ssn", window: int = 30) -> DataFrame:
    """confirmed_prior_fraud_<family>_<window>: earlier window rows whose fraud had been confirmed
    by a verdict reported before this application arrived.  Unlike prior_fraud, it ignores the
    applications' own fraud column, so it uses only what was known at arrival."""
    verdicts = read_table(spark, data_dir, "label_feedback")
    return confirmed_label_counts(base_applications(spark, data_dir), verdicts, KEY_FAMILIES[family], window,
                                  f"confirmed_prior_fraud_{family}_{window}")


def velocity_count_address_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """same_address_zip_w: earlier rows of the same address in the same zip; streets repeat across towns."""
    return windowed_sums(base_applications(spark, data_dir), ["address", "zip5"], None,
                         [f"same_address_zip_{w}" for w in WINDOWS])


def days_since_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """days_since_first_<key>: days since the ssn, address and homephone each first appeared.

    The first days are aggregated before they are joined, so no task gathers the rows of a common value.
    """
    base = base_applications(spark, data_dir)
    out = base.select("record", "day", *FIRST_SEEN_KEYS)
    for key in FIRST_SEEN_KEYS:
        first = base.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("day").alias("first_day"))
        out = out.join(first, key, "left").withColumn(
            f"days_since_first_{key}", (F.col("day") - F.col("first_day")).cast("int")).drop("first_day")
    return out.select("record", *[f"days_since_first_{key}" for key in FIRST_SEEN_KEYS])


def neutralised_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """last_ssn and last_homephone, days since last seen, for rows with a readable dob.

    Rows with a listed placeholder get the mean of the others, as the days since anyone typed the same
    default say nothing about the applicant.
    """
    base = base_applications(spark, data_dir)
    rows = base.where("dob IS NOT NULL").select("record", "ssn", "homephone")
    for key in ("ssn", "homephone"):
        rows = rows.join(days_since_previous(base, [key], f"last_{key}"), "record", "left")
    listed = read_table(spark, data_dir, "placeholder_values").select("field", "value")
    neutral = neutralise_placeholders(rows, {"ssn": ["last_ssn"], "homephone": ["last_homephone"]}, listed)
    return neutral.select("record", "last_ssn", "last_homephone")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_KEYS = {fam: cols for fam, cols in KEY_FAMILIES.items()}
_SQL_ATTR = {
    "address": "{t}.address", "phone": "CAST({t}.homephone AS VARCHAR)", "zip": "{t}.zip5",
    "bd": "CAST({t}.dob AS VARCHAR)", "ssn": "CAST({t}.ssn AS VARCHAR)",
    "bdname": "{t}.firstname || CAST({t}.dob AS VARCHAR) || {t}.lastname",
    "zipname": "{t}.firstname || {t}.zip5 || {t}.lastname",
    "ssnname": "{t}.firstname || CAST({t}.ssn AS VARCHAR) || {t}.lastname",
    "fullname": "{t}.firstname || {t}.lastname",
}


def _pair_sql(family: str, select_list: str, out_cols: list[str], max_w: int, same_day_all: bool = False) -> str:
    keys = _SQL_KEYS[family]
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    order = ("b.day <= a.day" if same_day_all
             else "(b.day < a.day OR (b.day = a.day AND b.record <= a.record))")
    nulls = ", ".join(f"NULL AS {c}" for c in out_cols)
    return f"""WITH {CLEAN_BASE_CTE},
k AS (SELECT * FROM base WHERE {nonnull})
SELECT a.record, {select_list}
FROM k a JOIN k b ON {on} AND {order} AND a.day - b.day <= {max_w - 1}
GROUP BY a.record
UNION ALL
SELECT record, {nulls} FROM base WHERE NOT ({nonnull})"""


def velocity_count_sql(family: str) -> str:
    cols = count_names(family)
    sel = ", ".join(f"count(*) FILTER (WHERE a.day - b.day <= {w - 1}) - 1 AS {c}" for w, c in zip(WINDOWS, cols))
    return _pair_sql(family, sel, cols, max(WINDOWS))


def velocity_distinct_sql(family: str) -> str:
    names = distinct_attribute_names(family)
    parts, cols = [], []
    for a in DISTINCT_ATTRIBUTES[family]:
        expr = _SQL_ATTR[a].format(t="b")
        for w, c in zip(WINDOWS, names[a]):
            parts.append(f"count(DISTINCT CASE WHEN a.day - b.day <= {w - 1} THEN {expr} END) - 1 AS {c}")
            cols.append(c)
    return _pair_sql(family, ", ".join(parts), cols, max(WINDOWS))


def prior_fraud_sql(family: str) -> str:
    stem = LABEL_STEMS[family]
    cols = [f"prior_fraud_{stem}_{w}" for w in WINDOWS]
    sel = ", ".join(
        f"sum(CASE WHEN a.day - b.day <= {w - 1} AND b.record <> a.record THEN b.fraud ELSE 0 END) AS {c}"
        for w, c in zip(WINDOWS, cols))
    return _pair_sql(family, sel, cols, max(WINDOWS))


def fraud_per_sql(family: str) -> str:
    stem = LABEL_STEMS[family]
    cols = [f"fraud_per_{stem}_{w}" for w in WINDOWS]
    sel = ", ".join(f"any_value(a.fraud) * (count(*) FILTER (WHERE a.day - b.day <= {w - 1}) - 1) AS {c}"
                    for w, c in zip(WINDOWS, cols))
    return _pair_sql(family, sel, cols, max(WINDOWS))


def fullname_per_sql(family: str) -> str:
    stem = FULLNAME_STEMS[family]
    cols = [f"fullnamePer{stem}_{w}" for w in FULLNAME_WINDOWS]
    expr = _SQL_ATTR["fullname"].format(t="b")
    sel = ", ".join(f"count(DISTINCT CASE WHEN a.day - b.day <= {w - 1} THEN {expr} END) - 1 AS {c}"
                    for w, c in zip(FULLNAME_WINDOWS, cols))
    return _pair_sql(family, sel, cols, max(FULLNAME_WINDOWS), same_day_all=True)


def last_seen_sql(family: str) -> str:
    keys = KEY_FAMILIES[family]
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    return f"""WITH {CLEAN_BASE_CTE}
SELECT record, CAST(CASE WHEN {nonnull} THEN day - lag(day) OVER (PARTITION BY {part} ORDER BY day, record) END AS INTEGER)
       AS last_{family}
FROM base"""


def prior_confirmed_fraud_sql(family: str = "ssn", window: int = 30) -> str:
    keys = KEY_FAMILIES[family]
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    col = f"confirmed_prior_fraud_{family}_{window}"
    return f"""WITH {CLEAN_BASE_CTE},
k AS (SELECT * FROM base WHERE {nonnull}),
pairs AS (
  SELECT a.record AS ra, a.received_at AS ta, b.record AS rb
  FROM k a JOIN k b ON {on} AND (b.day < a.day OR (b.day = a.day AND b.record < a.record))
       AND a.day - b.day <= {window - 1}
),
known AS (
  SELECT p.ra, p.rb, f.fraud,
         row_number() OVER (PARTITION BY p.ra, p.rb ORDER BY f.reported_at DESC, f.feedback_id DESC) AS rn
  FROM pairs p JOIN label_feedback f ON f.record = p.rb AND f.reported_at <= p.ta
),
hits AS (SELECT ra, count(*) AS n FROM known WHERE rn = 1 AND fraud = 1 GROUP BY ra)
SELECT k.record, coalesce(hits.n, 0) AS {col} FROM k LEFT JOIN hits ON hits.ra = k.record
UNION ALL
SELECT record, NULL AS {col} FROM base WHERE NOT ({nonnull})"""


VELOCITY_COUNT_SQL = {fam: velocity_count_sql(fam) for fam in KEY_FAMILIES}
VELOCITY_DISTINCT_SQL = {fam: velocity_distinct_sql(fam) for fam in KEY_FAMILIES}
PRIOR_FRAUD_SQL = {fam: prior_fraud_sql(fam) for fam in LABEL_STEMS}
FRAUD_PER_SQL = {fam: fraud_per_sql(fam) for fam in LABEL_STEMS}
FULLNAME_PER_SQL = {fam: fullname_per_sql(fam) for fam in FULLNAME_STEMS}
COUNT_ADDRESS_ZIP_SQL = f"""WITH {CLEAN_BASE_CTE}
SELECT a.record, {", ".join(f"""CASE WHEN a.address IS NOT NULL AND a.zip5 IS NOT NULL
    THEN count(*) FILTER (WHERE a.day - b.day < {w}) - 1 END AS same_address_zip_{w}""" for w in WINDOWS)}
FROM base a LEFT JOIN base b ON a.address = b.address AND a.zip5 = b.zip5 AND (b.day, b.record) <= (a.day, a.record)
GROUP BY a.record, a.address, a.zip5"""
DAYS_SINCE_FIRST_SEEN_SQL = f"""WITH {CLEAN_BASE_CTE}
SELECT record, {", ".join(f"""CAST(CASE WHEN {k} IS NOT NULL THEN day - min(day) OVER (PARTITION BY {k}) END AS INTEGER)
    AS days_since_first_{k}""" for k in FIRST_SEEN_KEYS)} FROM base"""
NEUTRALISED_RECENCY_SQL = f"""WITH {CLEAN_BASE_CTE},
raw AS (SELECT *, {", ".join(f"""CASE WHEN {k} IS NOT NULL THEN day - lag(day) OVER (PARTITION BY {k} ORDER BY day, record) END
    AS days_{k}, coalesce(CAST({k} AS VARCHAR) IN (SELECT value FROM placeholder_values WHERE field = '{k}'), FALSE) AS listed_{k}"""
    for k in ("ssn", "homephone"))} FROM base),
kept AS (SELECT * FROM raw WHERE dob IS NOT NULL)
SELECT record, {", ".join(f"""CAST(CASE WHEN listed_{k}
    THEN (SELECT avg(days_{k}) FROM kept WHERE {k} IS NOT NULL AND NOT listed_{k}) ELSE days_{k} END AS DOUBLE) AS last_{k}"""
    for k in ("ssn", "homephone"))} FROM kept"""
LAST_SEEN_SQL = {fam: last_seen_sql(fam) for fam in ("ssn", "address")}
PRIOR_CONFIRMED_FRAUD_SQL = prior_confirmed_fraud_sql("ssn", 30)


# ---------------------------------------------------------------- one function per job


def velocity_count_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "ssn")


def velocity_count_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "name")


def velocity_count_dbname(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "dbname")


def velocity_count_homephone(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "homephone")


def velocity_count_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "zip")


def velocity_count_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_count(spark, data_dir, "address")


def velocity_distinct_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "ssn")


def velocity_distinct_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "name")


def velocity_distinct_dbname(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "dbname")


def velocity_distinct_homephone(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "homephone")


def velocity_distinct_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "zip")


def velocity_distinct_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_distinct_job(spark, data_dir, "address")


def prior_fraud_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_fraud(spark, data_dir, "ssn")


def prior_fraud_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_fraud(spark, data_dir, "homephone")


def prior_fraud_dbname(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_fraud(spark, data_dir, "dbname")


def prior_fraud_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_fraud(spark, data_dir, "address")


def fraud_per_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_per(spark, data_dir, "ssn")


def fraud_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_per(spark, data_dir, "homephone")


def fraud_per_dbname(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_per(spark, data_dir, "dbname")


def fraud_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_per(spark, data_dir, "address")


def fullname_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return fullname_per(spark, data_dir, "address")


def fullname_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return fullname_per(spark, data_dir, "homephone")


def fullname_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return fullname_per(spark, data_dir, "zip")


def last_seen_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_seen(spark, data_dir, "ssn")


def last_seen_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_seen(spark, data_dir, "address")


def prior_confirmed_fraud_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_confirmed_fraud(spark, data_dir, "ssn", 30)
