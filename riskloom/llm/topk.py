"""Exact top-k search by inner product, in three phases with a uniform threshold.

The rows are packed into blocks.  In a block, the coordinates are split into slices, and each
slice gives a list of partial scores for each query.

1. From the best entries of each list, each block resolves a few whole scores.  The k-th best of
   them over all blocks is a cutoff that no result can fall below.
2. With m slices, a row that reaches the cutoff has a partial score of at least cutoff / m in one
   of them.  Each block collects these rows.
3. Their remaining partial scores are added, and all that reach the cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riskloom.session import cut_lineage

BLOCK_ROWS = 2048
SLICES = 2


def quantise(vector: str, scale: int) -> F.Column:
    """``floor(scale * x)`` for each component of ``vector``; null if it or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _pack(rows: DataFrame, number: str) -> tuple[DataFrame, int]:
    """Deal ``rows`` (vec_id, vector) by hash into numbered blocks of about BLOCK_ROWS, and say how many.

    A block has a row for each dimension that occurs in it: size, ids and matrix.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        matrix = np.stack(part["vector"].to_list()) if key[1] else np.empty((len(part), 0))
        return pd.DataFrame({number: [key[0]], "size": [key[1]], "ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                             "matrix": [matrix.astype("<i8").tobytes()]})

    dealt = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(number),
                        F.size("vector").alias("size"))
    packed = dealt.groupBy(number, "size").applyInPandas(pack, f"{number} int, size int, ids binary, matrix binary")
    return cut_lineage(packed), blocks


def _scores(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, in the narrowest arithmetic that keeps them exact."""
    most = float(np.abs(first).max(initial=0)) * float(np.abs(second).max(initial=0)) * first.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return first.astype(kind) @ second.astype(kind).T


def _by_slice(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Query and candidate ids, their vectors, and a matrix of partial scores for each slice."""
    asked, known = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    q = np.frombuffer(row["queries"], "<i8").reshape(len(asked), row["size"])
    x = np.frombuffer(row["matrix"], "<i8").reshape(len(known), row["size"])
    parts = [_scores(a, b) for a, b in zip(np.array_split(q, SLICES, axis=1), np.array_split(x, SLICES, axis=1))]
    return asked, known, q, x, parts


def _local_lists(k: int) -> Callable:
    """Phase 1: whole scores of the rows that lead a slice's list, the k best for each query."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                asked, known, _, _, parts = _by_slice(row)
                total, own = sum(parts), asked[:, None] == known[None, :]
                take = min(2 * k, len(known))
                lead = np.concatenate([np.argpartition(-p, take - 1, axis=1)[:, :take] for p in parts], axis=1)
                lead.sort(axis=1)
                again = np.concatenate((np.zeros((len(asked), 1), bool), lead[:, 1:] == lead[:, :-1]), axis=1)
                score = np.take_along_axis(total, lead, axis=1).astype(float)
                score[again | np.take_along_axis(own, lead, axis=1)] = -np.inf
                best = -np.sort(-score, axis=1)[:, :k]
                there = np.isfinite(best)
                yield pd.DataFrame({"query_id": np.repeat(asked, there.sum(axis=1)),
                                    "score": best[there].astype(np.int64)})
    return run


def _sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phases 2 and 3: rows with a partial score of cutoff / m or more, then their whole scores."""
    for batch in batches:
        for _, row in batch.iterrows():
            asked, known, q, x, parts = _by_slice(row)
            cutoff = np.asarray(row["cutoffs"], dtype=float)
            enough = np.zeros(parts[0].shape, dtype=bool)
            for part in parts:
                enough |= part >= (cutoff / SLICES)[:, None]
            at, of = np.nonzero(enough)
            score = sum(part[at, of] for part in parts).astype(float)
            keep = (score >= cutoff[at]) & (asked[at] != known[of])
            yield pd.DataFrame({"query_id": asked[at[keep]], "vec_id": known[of[keep]],
                                "score": score[keep].astype(np.int64)})


def top_k(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (integers); null vectors take no part, and only vectors of equal
    dimension are compared.  A query is never its own result; ties go to the smaller vec_id.  With
    fewer than ``k`` candidates all are returned.
    """
    vectors = vectors.where(F.col("vector").isNotNull())
    rows, row_blocks = _pack(vectors, "block")
    asked, query_blocks = _pack(vectors.where(is_query), "asked")
    asked = asked.withColumnsRenamed({"ids": "query_ids", "matrix": "queries"})
    # each query block meets each row block once, every pair of blocks in a group of its own
    pairs = (rows.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
             .join(asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))),
                   ["asked", "block", "size"]))
    leading = pairs.mapInPandas(_local_lists(k), "query_id long, score long")
    order = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score")))
    # fewer than k scores: every candidate is a result
    cutoffs = (leading.withColumn("at", order).where(F.col("at") <= k).groupBy("query_id")
               .agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))
    ids = asked.mapInPandas(_query_places, "asked int, size int, place int, query_id long")
    by_block = (ids.join(cutoffs, "query_id", "left").groupBy("asked", "size")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "place", F.coalesce(F.col("cutoff").cast("double"), F.lit(float("-inf"))).alias("cutoff"))))["cutoff"]
                    .alias("cutoffs")))
    found = pairs.join(by_block, ["asked", "size"]).mapInPandas(_sufficient, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block, size, ids in zip(batch["asked"], batch["size"], batch["query_ids"]):
            ids = np.frombuffer(ids, "<i8")
            yield pd.DataFrame({"asked": block, "size": size, "place": np.arange(len(ids), dtype=np.int32), "query_id": ids})


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows most like each embedding whose id is divisible by 20, by product of components in 64ths."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, 20)
