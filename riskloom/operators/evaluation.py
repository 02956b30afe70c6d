"""Model evaluation on any (group, record, score, fraud) frame: detection in the top k%,
gains tables, histograms and two-sample KS, all as distributed plans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from riskloom.operators.ranking import ordered_positions, running_sums


def safe_div(num, den):
    """num / den as double, null when den is 0 (never an error or infinity)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def score_positions(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Position 1..n per group by score descending, ties by record ascending."""
    return ordered_positions(scored, [F.col("score").desc(), F.col("record").asc()], group_cols, "pos")


def detection_at_share(scored: DataFrame, group_cols: Sequence[str], share: float = 0.1) -> DataFrame:
    """Per group: rows, k = round-half-even(share * rows), frauds, detected in the top k,
    detection_rate, false_positive_ratio and false_positive_share.

    The top k are the highest scores, ties by smaller record.  Rows are counted by score; only those
    with the one score that is partly inside are put in order.
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("group columns are required")
    counts = scored.groupBy(*group_cols, (-F.col("score")).alias("_below")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("fraud").alias("_bad"))
    upto = running_sums(counts, ["_below"], group_cols, ["_n", "_bad"])
    n = counts.groupBy(*group_cols).agg(F.sum("_n").alias("rows"), F.sum("_bad").alias("frauds"))
    n = n.withColumn("k", F.bround(F.col("rows") * F.lit(share), 0).cast("long"))
    inside = F.col("cum__n") <= F.col("k")
    whole = upto.join(n, group_cols).groupBy(*group_cols, "rows", "frauds", "k").agg(
        F.coalesce(F.max(F.when(inside, F.col("cum__n"))), F.lit(0)).alias("_whole"),
        F.coalesce(F.sum(F.when(inside, F.col("_bad"))), F.lit(0)).alias("_found"),
        F.min(F.when(~inside, F.col("_below"))).alias("_partly"))
    partly = whole.where("_whole < k").select(*group_cols, (F.col("k") - F.col("_whole")).alias("_room"), "_partly")
    ties = scored.select(*group_cols, "record", "fraud", (-F.col("score")).alias("_partly")).join(partly, [*group_cols, "_partly"])
    first = ordered_positions(ties, [F.col("record")], group_cols, "pos").where("pos <= _room").groupBy(*group_cols).agg(
        F.sum("fraud").alias("_more"))
    out = whole.join(first, group_cols, "left")
    det = (F.col("_found") + F.coalesce(F.col("_more"), F.lit(0))).cast("long")
    return out.select(
        *group_cols, F.col("rows").cast("long"), "k", F.col("frauds").cast("long"), det.alias("detected"),
        safe_div(det, F.col("frauds")).alias("detection_rate"),
        safe_div(F.col("k") - det, det).alias("false_positive_ratio"),
        safe_div(F.col("k") - det, F.col("k")).alias("false_positive_share"))


def _bin_bound(b, n: int, bins: int):
    """round-half-even(b * n / bins): last position of bin b."""
    return F.bround(F.lit(float(n)) * b.cast("double") / F.lit(float(bins)), 0)


def gains_table(scored: DataFrame, bins: int = 100) -> DataFrame:
    """Gains / KS table over ``bins`` score-ordered bins of one model's scores.

    Bin i holds positions round-half-even((i-1) n / bins) + 1 .. round-half-even(i n / bins).
    With n known, a row's bin is the one of its three candidates
    ceil(pos * bins / n) - 1 .. + 1 whose bounds contain it: an expression, no join.
    """
    n = scored.count()
    pos = score_positions(scored, [])
    c = F.ceil(F.col("pos") * F.lit(bins) / F.lit(max(n, 1))).cast("int")
    def holds(b):
        return (_bin_bound(b - 1, n, bins) < F.col("pos")) & (F.col("pos") <= _bin_bound(b, n, bins))
    bin_of = F.when(holds(c - 1), c - 1).when(holds(c), c).otherwise(c + 1)
    per_bin = pos.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("total_records"),
                                                   F.sum("fraud").alias("num_bad"))
    all_bins = scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    table = all_bins.join(per_bin, "bin", "left").select(
        "bin", F.coalesce("total_records", F.lit(0)).alias("total_records"),
        F.coalesce("num_bad", F.lit(0)).alias("num_bad"))
    table = table.withColumn("num_good", F.col("total_records") - F.col("num_bad"))
    # the table has ``bins`` rows: a single ordered window over it is cheap
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = (table.withColumn("cumulative_good", F.sum("num_good").over(upto))
                  .withColumn("cumulative_bad", F.sum("num_bad").over(upto))
                  .withColumn("_tg", F.sum("num_good").over(whole))
                  .withColumn("_tb", F.sum("num_bad").over(whole)))
    cpg = 100 * safe_div(F.col("cumulative_good"), F.col("_tg"))
    cpb = 100 * safe_div(F.col("cumulative_bad"), F.col("_tb"))
    return table.select(
        F.col("bin").cast("int"), F.col("total_records").cast("long"), F.col("num_good").cast("long"),
        F.col("num_bad").cast("long"),
        (100 * safe_div(F.col("num_good"), F.col("total_records"))).alias("percent_good"),
        (100 * safe_div(F.col("num_bad"), F.col("total_records"))).alias("percent_bad"),
        F.col("cumulative_good").cast("long"), F.col("cumulative_bad").cast("long"),
        cpg.alias("cumulative_percent_good"), cpb.alias("cumulative_percent_bad"),
        (cpb - cpg).alias("ks"),
        safe_div(F.col("cumulative_good"), F.col("cumulative_bad")).alias("false_positive_ratio"))


def count_values(rows: DataFrame, names: Sequence[str], by: str) -> DataFrame:
    """``by``, feature, value (as double) and n, the rows with that value of the feature; nulls are left out.

    Each Arrow batch is counted on its own, so that Spark adds up counts, not a row for every value.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for at, name in enumerate(names):
                found = table.group_by(["_by", name]).aggregate([([], "count_all")])
                found = found.filter(found[name].is_valid())
                yield from pa.table({"_by": found["_by"], "_at": np.full(len(found), at, dtype=np.int32),
                                     "value": found[name], "n": found["count_all"]}).to_batches()

    chosen = rows.select(F.col(by).alias("_by"), *[F.col(n).cast("double").alias(n) for n in names])
    schema = StructType([StructField("_by", chosen.schema["_by"].dataType), StructField("_at", IntegerType()),
                         StructField("value", DoubleType()), StructField("n", LongType())])
    counts = chosen.mapInArrow(count, schema).groupBy("_by", "_at", "value").agg(F.sum("n").alias("n"))
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_at") + 1)
    return counts.select(F.col("_by").alias(by), feature.alias("feature"), "value", "n")


def two_sample_ks(values: DataFrame, group_cols: Sequence[str], value_col: str = "value",
                  label_col: str = "fraud", rows_col: str | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance x 100 per group between label 1 and label 0 rows.

    Returns ``group_cols + [ks, best_value]`` (best_value = smallest value where
    the distance peaks); ks is null when a class has no rows.  Rows with a null
    value are ignored.  Values are first counted per (group, value), then running
    class shares are summed by :func:`running_sums`.  With ``rows_col``, a row of
    ``values`` stands for that many rows.
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("group columns are required")
    rows = F.lit(1) if rows_col is None else F.col(rows_col)
    counts = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).alias("_v")).agg(*[
        F.sum(F.when(F.col(label_col) == label, rows).otherwise(0)).alias(name) for label, name in ((0, "n_good"), (1, "n_bad"))])
    cum = running_sums(counts, ["_v"], group_cols, ["n_good", "n_bad"])
    totals = counts.groupBy(*group_cols).agg(F.sum("n_good").alias("_tg"), F.sum("n_bad").alias("_tb"))
    joined = cum.join(totals, group_cols, "inner")
    d = F.abs(safe_div(F.col("cum_n_bad"), F.col("_tb")) - safe_div(F.col("cum_n_good"), F.col("_tg")))
    per = joined.select(*group_cols, "_v", d.alias("_d"))
    best = per.groupBy(*group_cols).agg(
        F.max("_d").alias("_m"),
        F.min_by("_v", F.struct(-F.col("_d"), F.col("_v"))).alias("best_value"))
    return best.select(*group_cols, (F.col("_m") * 100).alias("ks"),
                       F.when(F.col("_m").isNotNull(), F.col("best_value")).alias("best_value"))
