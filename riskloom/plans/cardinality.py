"""Whole-table identity cardinalities: how many distinct partners each identity value has.

Distinct counts are two explicit aggregations, (key, value) first and then key,
so a key with many partners is pre-aggregated on every partition before its
rows meet.  The approximate variant uses HyperLogLog++ sketches
(``approx_count_distinct``), and the heavy-hitter job uses mergeable
Misra-Gries summaries built per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.base_sql import CLEAN_BASE_CTE
from riskloom.sources.tables import base_applications

# name -> (key columns, counted column, output column)
CARDINALITIES = {
    "ssn_per_add": (["address"], "ssn", "n_ssnPerAdd"),
    "ssn_per_pho": (["homephone"], "ssn", "n_ssnPerPho"),
    "zip_per_ssn": (["ssn"], "zip5", "n_zipPerSSN"),
    "zip_per_name": (["firstname", "lastname"], "zip5", "n_zipPerName"),
    "zip_per_namedob": (["firstname", "lastname", "dob"], "zip5", "n_zipPerNameDob"),
    "ssn_per_namedob": (["firstname", "lastname", "dob"], "ssn", "n_ssnPerNameDob"),
}


def distinct_partners(base: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """One row per key (null key parts form their own group): distinct non-null ``value`` count."""
    pairs = base.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(value).alias(name))


def entity_cardinality(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    keys, value, name = CARDINALITIES[which]
    out = distinct_partners(base_applications(spark, data_dir), keys, value, name)
    return out.orderBy(F.desc(name), *[F.asc_nulls_last(k) for k in keys])


def entity_cardinality_ssn_per_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "ssn_per_add")


def entity_cardinality_ssn_per_pho(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "ssn_per_pho")


def entity_cardinality_zip_per_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "zip_per_ssn")


def entity_cardinality_zip_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "zip_per_name")


def entity_cardinality_zip_per_namedob(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "zip_per_namedob")


def entity_cardinality_ssn_per_namedob(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_cardinality(spark, data_dir, "ssn_per_namedob")


def entity_cardinality_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six cardinalities attached to every base row (null key part: no match, null)."""
    base = base_applications(spark, data_dir)
    out = base.select("record", "address", "homephone", "ssn", "firstname", "lastname", "dob")
    names = []
    for keys, value, name in CARDINALITIES.values():
        out = out.join(distinct_partners(base, keys, value, name), keys, "left")
        names.append(name)
    return out.select("record", *names)


def ssn_sketches(base: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct ssns of each address; a small group has a small sketch.

    Sketches of parts of a table, such as its days, can be kept and put together with ``merged_sketches``.
    """
    return base.groupBy("address").agg(F.hll_sketch_agg("ssn", SKETCH_SIZE).alias("ssns"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch for each address from those of several parts."""
    return sketches.groupBy("address").agg(F.hll_union_agg("ssns").alias("ssns"))


def entity_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ssns per address, estimated from sketches with a standard error below one per cent."""
    sketches = ssn_sketches(base_applications(spark, data_dir))
    return sketches.select("address", F.hll_sketch_estimate("ssns").cast("double").alias("n_ssn_estimate"))


SKETCH_SIZE = 14  # log2 of the most counters that a sketch has
HEAVY_FIELDS = ("ssn", "homephone", "address")


def _misra_gries(counters: int, fields: tuple[str, ...]):
    """Per-partition Misra-Gries summaries: keeps at most ``counters`` values per field,
    each undercounted by at most (partition rows) / (counters + 1); also emits the
    partition's row count under the field name ``""``."""
    import pandas as pd

    def summarise(batches):
        totals: dict[str, pd.Series] = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for f in fields:
                vc = pdf[f].dropna().astype(str).value_counts()
                totals[f] = vc if f not in totals else totals[f].add(vc, fill_value=0)
                if len(totals[f]) > 4 * counters:
                    totals[f] = _shrink(totals[f], counters)
        out = [pd.DataFrame({"field": [""], "value": [""], "cnt": [rows]})]
        for f, s in totals.items():
            s = _shrink(s, counters)
            out.append(pd.DataFrame({"field": f, "value": s.index.astype(str), "cnt": s.values.astype("int64")}))
        yield pd.concat(out, ignore_index=True)

    return summarise


def _shrink(s, counters):
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, keep positive counters."""
    if len(s) <= counters:
        return s
    s = s.sort_values(ascending=False)
    cut = s.iloc[counters]
    s = s.iloc[:counters] - cut
    return s[s > 0]


def heavy_hitter_identities(spark: SparkSession, data_dir: str, share: float = 0.005,
                            counters: int = 2000) -> DataFrame:
    """Values of ssn, homephone and address used by at least ``share`` of base rows, in one pass.

    Each partition builds a Misra-Gries summary with ``counters`` counters per
    field; the summaries are merged by summing counters (error adds up to at most
    n / (counters + 1) overall).  A value is reported when its estimate, lifted by
    half the error bound, reaches ``share * n``.
    """
    base = base_applications(spark, data_dir).select(*[F.col(f).cast("string").alias(f) for f in HEAVY_FIELDS])
    schema = T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType()),
                           T.StructField("cnt", T.LongType())])
    parts = base.mapInPandas(_misra_gries(counters, HEAVY_FIELDS), schema)
    merged = parts.groupBy("field", "value").agg(F.sum("cnt").alias("cnt")).persist()
    # the row count comes from the (small) merged summaries, not from a second scan
    n = merged.where(F.col("field") == "").agg(F.sum("cnt")).first()[0] or 0
    est = F.col("cnt") + F.lit(n / (2 * (counters + 1)))
    return (merged.where((F.col("field") != "") & (est >= F.lit(share * n)))
                  .select("field", "value", F.round(est).cast("long").alias("est_count")))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _cardinality_sql(which: str) -> str:
    keys, value, name = CARDINALITIES[which]
    k = ", ".join(keys)
    return f"""WITH {CLEAN_BASE_CTE}
SELECT {k}, count(DISTINCT {value}) AS {name} FROM base GROUP BY {k} ORDER BY {name} DESC, {k}"""


ENTITY_CARDINALITY_SQL = {which: _cardinality_sql(which) for which in CARDINALITIES}


def _joined_sql() -> str:
    ctes, joins, cols = [], [], []
    for i, (keys, value, name) in enumerate(CARDINALITIES.values()):
        k = ", ".join(keys)
        ctes.append(f"c{i} AS (SELECT {k}, count(DISTINCT {value}) AS {name} FROM base GROUP BY {k})")
        on = " AND ".join(f"b.{c} = c{i}.{c}" for c in keys)
        joins.append(f"LEFT JOIN c{i} ON {on}")
        cols.append(f"c{i}.{name}")
    return (f"WITH {CLEAN_BASE_CTE}, " + ", ".join(ctes) + f"\nSELECT b.record, {', '.join(cols)} FROM base b "
            + " ".join(joins))


ENTITY_CARDINALITY_JOINED_SQL = _joined_sql()
