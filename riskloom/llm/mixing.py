"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, and each of its documents the same expected number of
copies.  The whole part is taken as it is.  The fractional parts meet in pairs: words move at
random from one to the other until one of the two is a whole copy or none.  The chances are such
that each document's expected copies stay what they were, while the words in the mix don't change.
Groups of documents do this independently; what is left of each group meets in the next round, up
a reduction tree, until at most one fraction is left for each source.  It goes to the nearer side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskloom.session import cut_lineage

GROUP = 1024  # documents that meet in one task
TINY = 1e-9


def pivot(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round ``chances`` (0 to 1) pairwise until at most one is fractional, keeping sum(sizes * chances).

    Larger documents come first, so the one left over tends to be small.
    """
    out = np.array(chances, dtype=float)
    held = -1
    draws = rng.random(len(out))
    for i in np.argsort(-sizes, kind="stable").tolist():
        if not TINY < out[i] < 1 - TINY:
            out[i] = round(out[i])
            continue
        if held < 0:
            held = i
            continue
        a, b, ratio = out[held], out[i], sizes[i] / sizes[held]
        up, down = min(1 - a, b * ratio), min(a, (1 - b) * ratio)  # how far the held one can rise and fall
        step = up if draws[i] * (up + down) < down else -down
        out[held], out[i] = a + step, b - step / ratio
        for j in (held, i):
            if not TINY < out[j] < 1 - TINY:
                out[j] = round(out[j])
        held = next((j for j in (held, i) if 0 < out[j] < 1), -1)
    return out


def settle(sizes: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Round the last fraction to the nearer side, and let smaller documents that fit make up for the words."""
    out = np.round(copies)
    missing = float(((copies - out) * sizes).sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        if copies[i] == out[i] and sizes[i] <= abs(missing) and out[i] == (missing < 0):
            out[i] = 1 - out[i]
            missing -= sizes[i] if out[i] else -sizes[i]
    return out


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add the target words of each source as ``target``.

    ``sizes`` has source and source_size, and may have more.  Sources in code-point order, null last, weigh ``weights``
    in turn and share ``share`` times all words.  A target stops at ``most`` times its source's
    words, and the others share the excess by weight.  Only this table of sources is ordered in one
    place, not their documents.
    """
    everything = W.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1).cast("double"))
    # sources reach their limit in the order of limit / weight; those before a source are full when it isn't
    by_limit = W.orderBy(F.col("source_size") * most / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum(F.col("source_size") * most).over(by_limit.rowsBetween(W.unboundedPreceding, -1))
    left = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy(F.lit(1)))
    rate = (total * share - F.coalesce(full, F.lit(0.0))) / left
    # the assumption holds up to the source with the highest rate, which is the rate for all that aren't full
    highest = F.max("rate").over(W.partitionBy(F.lit(1)))
    return weighed.withColumn("rate", rate).withColumn(
        "target", F.least(F.col("source_size") * most, highest * F.col("weight"))).drop("weight", "rate")


def _meet(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Round the chances of a group of documents of one source, on a level of the tree."""
    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id").reset_index(drop=True)
        rng = np.random.default_rng([level, abs(int(group["doc_id"].iloc[0]))])
        chance = pivot(group["size"].to_numpy(), group["chance"].to_numpy(), rng)
        if group["groups"].iloc[0] == 1:  # the root of this source's tree
            chance = settle(group["size"].to_numpy(), chance)
        return group.assign(chance=chance, groups=-(-group["groups"] // GROUP))

    return meet


def round_copies(docs: DataFrame) -> DataFrame:
    """Whole numbers of copies for ``docs``, near ``expected`` for each row and in words for each source.

    ``docs`` has a unique doc_id, source, source_rows, size and expected; ``copies`` is added.
    """
    whole = F.floor("expected")
    rows = cut_lineage(docs.withColumn("base", whole).withColumn("chance", F.col("expected") - whole)
                       .withColumn("groups", F.ceil(F.col("source_rows") / GROUP)))
    fractional = (F.col("size") > 0) & (F.col("chance") > TINY)
    settled = rows.where(~fractional).select("doc_id", F.lit(0).alias("extra"))
    left = rows.where(fractional).select("doc_id", "source", "size", "chance", "groups")
    schema, level = "doc_id long, source string, size long, chance double, groups long", 0
    most_groups = rows.agg(F.max("groups")).first()[0] or 0
    while most_groups:
        meeting = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("groups"))
        met = cut_lineage(left.groupBy("source", meeting.alias("meeting")).applyInPandas(_meet(level), schema))
        between = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = settled.union(met.where(~between).select("doc_id", F.col("chance").cast("int")))
        left, level = met.where(between), level + 1
        most_groups = 0 if most_groups == 1 else -(-most_groups // GROUP)
    return rows.join(settled, "doc_id").withColumn("copies", (F.col("base") + F.col("extra")).cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Choose how often each of ``docs`` (doc_id, source, text) enters a mix, so that sources meet their targets.

    Returns doc_id, source, size (words; 0 for null), source_size, target and copies.  Documents
    without words are taken once.  doc_id must be unique.  See ``source_targets`` for the rest.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sources, weights, share, most)
    # a null source joins itself; Spark broadcasts the table of sources if it is small
    placed = (sized.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
              .drop("own"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return round_copies(placed.withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(1.0))).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 3, 1, 2, repeating, to one and a half times their words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, (3, 1, 2)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
