"""Order statistics without funnelling a group through one task.

* :func:`ordered_positions` - exact 1-based position of every row in a total
  order (optionally per group).  Rows are range-partitioned and sorted, each row
  is tagged with its partition id and index inside the partition, the tagged
  frame is checkpointed (so the tags never change on recomputation), and one
  small table of per-(partition, group) counts gives every partition its
  offset.  No window sees more than one row per partition.
* :func:`exact_quantiles` - linear-interpolation quantiles (position
  1 + p (n - 1)) from running counts of rows by value.
* :func:`top_k_per_group` - the k first rows per group in two stages: first per
  (group, salt), then per group over at most k x salts candidates, so a hot group
  is cut down before it is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where null matches null (group keys may be null)."""
    if not cols:
        raise ValueError("a join column is required")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def ordered_positions(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                      name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within ``group_cols``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.
    """
    group_cols = list(group_cols)
    sort_cols = [F.col(c) for c in group_cols] + list(order)
    tagged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_idx", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    per = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    keyed = _null_safe_join(tagged, per, ["_pid", *group_cols])
    return keyed.withColumn(name, (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("long")) \
                .drop("_pid", "_idx", "_first", "_before")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position 1 + p (n - 1)).

    Returns ``group_cols + [p, value]``; nulls in ``value_col`` are ignored.  Rows are counted by value
    before anything is ordered, so a value on most rows is one row here.
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    upto = running_sums(counts, ["_v"], group_cols, ["_n"])
    if group_cols:
        upto = _null_safe_join(upto, upto.groupBy(*group_cols).agg(F.sum("_n").alias("_all")), group_cols)
    else:
        upto = upto.withColumn("_all", F.lit(upto.agg(F.sum("_n")).first()[0]))
    places = [1 + F.lit(float(p)) * (F.col("_all") - 1) for p in probs]

    def value_at(place: Column) -> Column:
        return F.min(F.when(F.col("cum__n") >= place, F.col("_v"))).cast("double")

    found = upto.groupBy(*group_cols).agg(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), value_at(F.floor(at)).alias("low"), value_at(F.ceil(at)).alias("high"),
                 F.max(at - F.floor(at)).alias("between")) for p, at in zip(probs, places)]).alias("_q"))
    return (found.select(*group_cols, F.inline("_q"))
            .select(*group_cols, "p", (F.col("low") + F.col("between") * (F.col("high") - F.col("low"))).alias("value"))
            .where("value IS NOT NULL"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salts: int = 64, salt_col: str | None = None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    Stage 1 keeps the top k per (group, salt) with salt a hash of ``salt_col``
    (or of the whole row); stage 2 ranks the at most k x ``salts`` survivors.
    """
    group_cols = list(group_cols)
    salt_src = F.col(salt_col) if salt_col else F.struct(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_src), F.lit(salts)))
    stage1 = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order))) \
                   .where(F.col("_r") <= k).drop("_r", "_salt")
    stage2 = stage1.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return stage2.where(F.col(rank_name) <= k)


def running_sums(df: DataFrame, order: Sequence[str], group_cols: Sequence[str], measures: Sequence[str],
                 prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``measures`` per group in ascending ``order`` (one row per order value).

    Range-partitioned like :func:`ordered_positions`: each partition learns the
    totals of the partitions before it from a small per-(partition, group)
    table, so a group never has to fit in one task.
    """
    group_cols, order, measures = list(group_cols), list(order), list(measures)
    sort_cols = group_cols + order
    tagged = cut_lineage(df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
                           .withColumn("_pid", F.spark_partition_id()))
    totals = tagged.groupBy("_pid", *group_cols).agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            *[F.coalesce(F.sum(f"_t_{m}").over(earlier), F.lit(0)).alias(f"_o_{m}") for m in measures])
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = tagged.select("*", *[F.sum(m).over(local).alias(f"_l_{m}") for m in measures])
    joined = _null_safe_join(with_local, offsets, ["_pid", *group_cols])
    return joined.select(*df.columns, *[(F.col(f"_o_{m}") + F.col(f"_l_{m}")).alias(f"{prefix}{m}")
                                        for m in measures])
