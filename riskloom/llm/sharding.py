"""Sharding into nearly equal sizes that never separates equal texts.

Texts are hashed into a fixed number of ordered cells, so equal texts share one.  A cell is the
atomic group.  The cells' sizes, a list of fixed length whatever the corpus, go through a
binary search for the smallest shard capacity that a greedy left-to-right filling can keep to;
the shards are cut within it, as evenly as it allows.  Cells that alone exceed a fair share get a shard of their own first.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskloom.session import cut_lineage

CELLS = 1 << 17
SLOT_GROUPS = 256  # parts of a shard that are numbered independently


def greedy_cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """Start of each shard after the first, when each takes all that fits in ``capacity``."""
    ends, cuts, filled = np.cumsum(sizes), [], 0
    while (at := int(np.searchsorted(ends, filled + capacity, side="right"))) < len(sizes):
        cuts.append(at)
        filled = int(ends[at - 1]) if at else 0
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``sizes``, kept in order, fit in ``shards`` contiguous shards."""
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Starts of the shards after the first, as near to equal parts of the total as ``capacity`` allows.

    Greedy filling from the left would leave little for the last shard.  Filled from the right it gives
    the earliest place for each cut from which the rest still fits.
    """
    ends, cuts, start = np.concatenate(([0], np.cumsum(sizes))), [], 0
    earliest = sorted(len(sizes) - cut for cut in greedy_cuts(sizes[::-1], capacity))
    earliest = [0] * (shards - 1 - len(earliest)) + earliest
    for k, least in enumerate(earliest, 1):
        ideal = ends[-1] * k / shards
        at = int(np.searchsorted(ends, ideal))
        at -= at > 0 and ideal - ends[at - 1] < ends[at] - ideal
        most = int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1
        start = min(max(at, least, start), most)
        cuts.append(start)
    return cuts


def shard_of_cells(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell.  Cells above a fair share of what is left go first, each alone."""
    shard, order = np.zeros(len(sizes), dtype=np.int32), np.argsort(-sizes, kind="stable")
    alone, left = 0, int(sizes.sum())
    while alone < shards - 1 and sizes[order[alone]] * (shards - alone) > left:
        shard[order[alone]] = alone
        left -= int(sizes[order[alone]])
        alone += 1
    # in order of size, each cell joins the run that is filled least, of as many runs as there are shards
    # left; the runs follow each other, so they are even already where shards are cut
    filled, run = [(0, k) for k in range(shards - alone)], np.zeros(len(order) - alone, dtype=np.int64)
    for i, size in enumerate(sizes[order[alone:]].tolist()):
        least, run[i] = filled[0]
        heapq.heapreplace(filled, (least + size, int(run[i])))
    rest = order[alone:][np.argsort(run, kind="stable")]
    cuts = even_cuts(sizes[rest], smallest_capacity(sizes[rest], shards - alone), shards - alone)
    shard[rest] = alone + np.searchsorted(cuts, np.arange(len(rest)), side="right")
    return shard


def shard_texts(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` of nearly equal bytes: doc_id, size, text_crc32, shard, slot.

    A row's size is its text's UTF-8 bytes (null: none) plus ``overhead``.  Equal texts, null ones
    and empty ones among them, stay together.  ``slot`` numbers a shard's rows from 0 without gaps.
    Only ids, sizes and checksums are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("cell", F.pmod(F.xxhash64("text_crc32"), F.lit(CELLS)).cast("int")))
    sizes = np.zeros(CELLS, dtype=np.int64)
    for cell, size in rows.groupBy("cell").agg(F.sum("size")).toPandas().itertuples(index=False):
        sizes[cell] = size
    shard = shard_of_cells(sizes, shards)
    spark = docs.sparkSession
    # a row for each of the CELLS cells, and below one for each part of a shard: both of fixed size
    cells = spark.createDataFrame(list(enumerate(shard.tolist())), "cell int, shard int")
    placed = (rows.join(F.broadcast(cells), "cell")
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_GROUPS)).cast("int")))
    counts = placed.groupBy("shard", "part").count()
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return (placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_texts(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
