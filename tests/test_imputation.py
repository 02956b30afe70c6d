import math

import pandas as pd
from pyspark.sql import functions as F


def _brute(rows, families, listed):
    """Pandas restatement: listed rows of a family take the clean-row mean of each feature."""
    pdf = pd.DataFrame(rows).astype({"ssn": "Int64", "phone": "Int64", "s1": float, "s2": float, "p1": float})
    out = pdf.copy()
    for key, cols in families.items():
        hits = pdf[key].astype("string").isin(listed.get(key, set())).fillna(False)
        clean = pdf[key].notna() & ~hits
        for c in cols:
            out.loc[hits, c] = pdf.loc[clean, c].astype(float).mean()
    return out


def test_neutralised_table_keeps_rows(spark, sf0001):
    from riskloom.plans import selection as SEL
    from riskloom.sources.tables import base_applications, read_table

    out = SEL.neutralised_feature_table(spark, sf0001)
    raw = SEL.feature_table(spark, sf0001)
    assert out.count() == raw.count()
    listed = [r["value"] for r in read_table(spark, sf0001, "placeholder_values")
              .where(F.col("field") == "ssn").collect()]
    keys = base_applications(spark, sf0001).select("record", "ssn")
    hit = out.join(keys, "record").where(F.col("ssn").cast("string").isin(listed))
    if hit.count():
        assert hit.select("same_ssn_30").distinct().count() == 1
