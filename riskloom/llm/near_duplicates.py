"""Exact similarity join of documents on word shingles, with an R-tree over count vectors.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold.  No pair of similar texts is missed:

1. Equal sets become one point, so exact copies cost nothing further.
2. Similar sets share several shingles among the first of each, in any order that all texts agree
   on.  The order puts shingles first that are not repeated often in the corpus, so that common
   passages don't bring unrelated texts together.  Points that share such a shingle share a cell,
   and points that share too few of them with any others are done.
3. Each point is compared with the most central point of its cells; that settles most of a group
   of near copies with one comparison for each.
4. For what is left, shingles are hashed into groups and a point is the vector of its counts.
   Points with the same centre are packed into the leaves of an R-tree.  Leaves that share a cell
   meet: the sum of the smaller coordinates of their upper corners bounds the overlap of any two
   points in them.  Where leaves pass this bound, their points that aren't connected yet are held
   against the same bound, and the pairs that pass are compared exactly.
5. That connects all similar texts, but leaves out most links of large groups.  To count them, each
   set of a component is stored as its difference from one of them, the component's core.  These few
   shingles are packed into pages, and the pages are compared as matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hashing import mix, shingle_sets
from riskloom.operators.components import connected_components
from riskloom.session import cut_lineage, written

PERCENT = 75  # least similarity of linked texts
GROUPS = 512  # coordinates of a count vector
LEAF_POINTS = 32
SHARED = 12  # first shingles that a set has in common with each similar one, unless it is small
MANY = 255  # largest count that is told from larger ones
HEAT_CELLS = 1 << 21  # counters for repeated shingles: one byte each, whatever the corpus
BUCKET_KEYS = 2_000_000  # shingles compared in one task
MEMBER_BITS = 1 << 24  # a table of so many bits says which documents to read again
PAGE_POINTS = 1024
PAGE_SHINGLES = 1 << 16  # a page ends before its differences have more, unless it has a single one
SLICE_ROWS = 500  # texts that are taken out of a batch at once
BATCH_BYTES = 8 << 20  # texts and sets that Spark hands to Python at once
COLUMNS = 1 << 13  # shingles that are compared at a time


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside get rows in batches of BATCH_BYTES, since a task holds several batches of long rows."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap with which two sets whose sizes sum to ``sizes`` are similar."""
    return -(-percent * sizes // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    """How many shingles of a set must be looked at to meet every similar set SHARED times.

    Sets with a smaller overlap meet as often as they have shingles in common.
    """
    return size + (-percent * size // 100) + SHARED


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit name for a set, equal for equal sets."""
    spread = mix(shingles + np.uint64(0x9E3779B97F4A7C15))
    return int(mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0] >> np.uint64(1))


def _heat_cell(halves: np.ndarray) -> np.ndarray:
    """The counter for each shingle, by the upper half of its hash."""
    return (halves % HEAT_CELLS).astype(np.int32)


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of an Arrow batch, of which few are taken out at a time."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        yield from batch.column("text").slice(start, SLICE_ROWS).to_pylist()


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and size of each document's set; on a batch's first row, shingles that several of its sets have."""
    for batch in batches:
        if not batch.num_rows:
            continue
        distinct, names, sizes = {}, [], []
        for shingles in shingle_sets(_texts(batch)):
            names.append(set_id(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            # half of a hash is enough to tell roughly how common a shingle is
            distinct.setdefault(names[-1], (shingles >> np.uint64(32)).astype(np.uint32))
        keys = np.concatenate(list(distinct.values()))
        distinct.clear()
        keys.sort()
        repeated, seen = np.unique(keys[1:][keys[1:] == keys[:-1]], return_counts=True)
        nothing, counts = [np.empty(0, np.int32)] * (batch.num_rows - 1), pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
            pa.array([_heat_cell(repeated), *nothing], counts), pa.array([seen.astype(np.int32) + 1, *nothing], counts),
        ], ["doc_id", "set_id", "size", "cells", "seen"])


def _byte_table(values: DataFrame, length: int) -> np.ndarray:
    """``values`` (place, value: 0 to 255) as an array of ``length`` bytes, put together in blocks by the workers."""
    block = 1 << 12

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(block, dtype=np.uint8)
        part[rows["place"].to_numpy() % block] = rows["value"]
        return pd.DataFrame({"block": [key[0]], "part": [part.tobytes()]})

    table = np.zeros((length // block, block), dtype=np.uint8)
    blocks = values.groupBy(F.expr(f"CAST(place DIV {block} AS INT)").alias("block")).applyInPandas(fill, "block int, part binary")
    for number, part in blocks.collect():
        table[number] = np.frombuffer(part, np.uint8)
    return table.ravel()


def _heat(profiles: DataFrame) -> np.ndarray:
    """For each of HEAT_CELLS groups of shingles, the number of bits of its count of repeated shingles."""
    counts = (profiles.where(F.size("cells") > 0).select(F.explode(F.arrays_zip("cells", "seen")).alias("x"))
              .groupBy(F.col("x.cells").alias("place")).agg(F.ceil(F.log2(F.sum("x.seen"))).cast("int").alias("value")))
    return _byte_table(counts, HEAT_CELLS)


def _first_shingles(shingles: np.ndarray, heat: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that every similar set must share SHARED of: its least common ones."""
    length = prefix_length(len(shingles), percent)
    warm = heat[_heat_cell(shingles >> np.uint64(32))]
    return shingles[np.argsort(warm, kind="stable")[:length]] if warm.any() else shingles[:length]


def _shared_cells(docs: DataFrame, sizes: DataFrame, heat: np.ndarray, buckets: int, percent: int) -> DataFrame:
    """Cells that several points share, of points that share enough to be similar to any: cell, set_id.

    Shingles go to ``buckets`` by their hash, as arrays; only those that two points or more have go on.
    ``sizes`` has the size of each set_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(heat)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, keys, names = set(), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for shingles in shingle_sets(_texts(batch)):
                name = set_id(shingles)
                if len(shingles) and name not in done:
                    done.add(name)
                    keys.append(_first_shingles(shingles, shared.value, percent))
                    names.append(np.full(len(keys[-1]), name))
            keys, names = mix(np.concatenate(keys)), np.concatenate(names)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            keys, names = (keys[order] >> np.uint64(32)).astype("<u4"), names[order].astype("<i8")
            there = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([
                pa.array(there, pa.int64()), pa.array([keys[edges[b]:edges[b + 1]].tobytes() for b in there], pa.binary()),
                pa.array([names[edges[b]:edges[b + 1]].tobytes() for b in there], pa.binary())], ["bucket", "keys", "names"])

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), "<u4")
        names = np.frombuffer(b"".join(rows["names"]), "<i8")
        order = np.lexsort((names, keys))
        keys, names = keys[order], names[order]
        new = np.ones(len(keys), dtype=bool)  # a point may come from several batches
        new[1:] = (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])
        keys, names = keys[new], names[new]
        alike = keys[1:] == keys[:-1]
        several = np.concatenate((alike, [False])) | np.concatenate(([False], alike))
        return pd.DataFrame({"cell": keys[several].astype(np.int64) * buckets + key[0], "set_id": names[several]})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, keys binary, names binary")
    cells = written(dealt.groupBy("bucket").applyInPandas(meet, "cell long, set_id long"), "cells")
    enough = F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100))
    able = cells.groupBy("set_id").agg(F.count("*").alias("met")).join(sizes, "set_id").where(F.col("met") >= enough)
    return written(cells.join(able.select("set_id"), "set_id").select("cell", "set_id"), "cells")


def _sets_of(docs: DataFrame, wanted: DataFrame, name: str, content: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The points of the documents in ``wanted`` (doc_id): set_id, size and what ``content`` makes of the shingles.

    A table of MEMBER_BITS bits tells the workers which texts to read, so that texts aren't shuffled.  A few
    others come along, and a point may come twice; neither changes which texts are linked.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_BITS)).cast("int")
    members = _byte_table(wanted.select(place.alias("place"), F.lit(1).alias("value")), MEMBER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(members))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            member = shared.value[place >> 3] >> (7 - (place & 7)) & 1 == 1
            sets = [(set_id(s), len(s), content(s).tobytes()) for s in shingle_sets(_texts(batch.filter(pa.array(member)))) if len(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array([s[k] for s in sets], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                ["set_id", "size", "content"])

    found = docs.select("doc_id", "text", place.alias("place")).mapInArrow(read, "set_id long, size long, content binary")
    return written(found.withColumnRenamed("content", name), name)


def _counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group; MANY stands for that many or more."""
    groups = (shingles >> np.uint64(40)).astype(np.int64) % GROUPS
    return np.minimum(np.bincount(groups, minlength=GROUPS), MANY).astype(np.uint8)


def _leaves(points: DataFrame) -> DataFrame:
    """Pack ``points`` (centre, component, set_id, size, corner) into leaves: neighbours with one centre.

    A leaf (node) has its points' smallest size, upper corner and lowest and highest component, and the
    points themselves.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, rows, start = batch["centre"].to_numpy(), [], 0
            for i in range(1, len(batch) + 1):
                if i == len(batch) or centres[i] != centres[start] or i - start == LEAF_POINTS:
                    page = batch.iloc[start:i]
                    corners = b"".join(page["corner"])
                    upper = np.frombuffer(corners, np.uint8).reshape(-1, GROUPS).max(axis=0)
                    rows.append((int(page["set_id"].min()), int(page["size"].min()), upper.tobytes(),
                                 int(page["component"].min()), int(page["component"].max()), page["set_id"].to_numpy(),
                                 page["component"].to_numpy(), page["size"].to_numpy(), corners))
                    start = i
            yield pd.DataFrame(rows, columns=["node", "size", "corner", "low", "high", "names", "owners", "sizes", "corners"])

    order = ("centre", "component", "size", "set_id")
    return written(points.select(*order, "corner").dropDuplicates(["set_id"]).repartitionByRange(*order)
                   .sortWithinPartitions(*order).mapInPandas(
        pack, "node long, size long, corner binary, low long, high long, names array<long>, owners array<long>, "
              "sizes array<long>, corners binary"), "leaves")


def _most_common(corners: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The largest overlap that sets with these counts can have: the sum of the smaller coordinates."""
    least = np.minimum(corners, others)
    return np.where((least == MANY).any(axis=-1), np.inf, least.sum(axis=-1))


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (one, other: node) that could hold similar points, by the bound on their overlap."""
    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                most = _most_common(*(np.stack([np.frombuffer(x, np.uint8) for x in batch[c]]) for c in ("corner1", "corner2")))
                needed = least_overlap(batch["size1"].to_numpy() + batch["size2"].to_numpy(), percent)
                yield batch.loc[most >= needed, ["one", "other"]]

    one, other = (nodes.select(F.col("node").alias(name), F.col("size").alias(f"size{k}"), F.col("corner").alias(f"corner{k}"))
                  for k, name in ((1, "one"), (2, "other")))
    return pairs.join(one, "one").join(other, "other").mapInPandas(bound, "one long, other long")


def _linked(pairs: DataFrame, points: DataFrame, docs: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (one, other: set_id) that are similar, by the bound and then exactly: a, b.

    ``first`` has a doc_id for each set_id; the texts of pairs that pass the bound are read again.
    """
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for one, other in zip(batch["shingles1"], batch["shingles2"]):
                s, t = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                common = np.count_nonzero(t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s)
                similar.append(common >= least_overlap(len(s) + len(t), percent))
            yield batch.loc[np.array(similar, dtype=bool), ["a", "b"]]

    close = cut_lineage(_close(pairs, points.withColumnRenamed("set_id", "node"), percent).toDF("a", "b").distinct())
    needed = close.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _sets_of(docs, first.join(needed, "set_id").select("doc_id"), "shingles", lambda s: s)
    one, other = (sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"shingles{k}"))
                  for k, name in ((1, "a"), (2, "b")))
    return cut_lineage(close.join(one, "a").join(other, "b").mapInPandas(verify, "a long, b long"))


def _centres(cells: DataFrame) -> DataFrame:
    """The most central point among those that share a cell with each point: set_id, centre.

    Central is a point that shares most cells; among a point's cells, the one named most often counts.
    """
    share = cells.groupBy("set_id").agg(F.count("*").alias("cells"))
    centres = cells.join(share, "set_id").groupBy("cell").agg(F.max(F.struct("cells", "set_id"))["set_id"].alias("centre"))
    votes = cells.join(centres, "cell").groupBy("set_id", "centre").count()
    return cut_lineage(votes.groupBy("set_id").agg(F.max(F.struct("count", "centre"))["centre"].alias("centre")))


def _unlike_cells(held: DataFrame) -> DataFrame:
    """One cell for each set of leaves in ``held`` (cell, node, low, high) that has several components: cell.

    Two sums of hashes and the number of leaves stand for the set.
    """
    one, other = (F.sum(F.xxhash64("node", *seed) % (1 << 40)) for seed in ((), (F.lit(1),)))
    return (held.groupBy("cell").agg(one.alias("one"), other.alias("other"), F.count("*").alias("leaves"),
                                     F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
            .groupBy("one", "other", "leaves").agg(F.min("cell").alias("cell")).select("cell"))


def _open_pairs(cells: DataFrame, points: DataFrame, centres: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of points that share a cell, aren't connected by ``links``, and pass the bound: one, other."""
    owners = connected_components(links).select(F.col("node").alias("set_id"), "component")
    placed = centres.join(owners, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    leaves = _leaves(points.join(placed, "set_id"))
    leaf_of = leaves.select("node", "low", "high", F.explode("names").alias("set_id"))
    held = cells.join(leaf_of, "set_id").select("cell", "node", "low", "high").distinct()
    held = cut_lineage(held.join(_unlike_cells(held), "cell"))
    one, other = held.toDF("cell", "one", "low1", "high1"), held.toDF("cell", "other", "low2", "high2")
    meeting = (one.join(other, "cell").where("one <= other and (low1 < high1 or low2 < high2 or low1 != low2)")
               .select("one", "other").distinct())

    def open_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for row in batch.itertuples(index=False):
                first, second = (np.frombuffer(c, np.uint8).reshape(-1, GROUPS) for c in (row.corners1, row.corners2))
                needed = least_overlap(row.sizes1[:, None] + row.sizes2[None, :], percent)
                fits = np.minimum(row.sizes1[:, None], row.sizes2[None, :]) >= needed
                fits &= row.owners1[:, None] != row.owners2[None, :]
                for i in np.flatnonzero(fits.any(axis=1)):
                    j = np.flatnonzero(fits[i])
                    j = j[_most_common(first[i], second[j]) >= needed[i, j]]
                    found.append(np.stack((np.full(len(j), row.names1[i]), row.names2[j])))
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["one", "other"])

    def inside(name: str, k: int) -> DataFrame:
        return leaves.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}{k}") for c in ("names", "owners", "sizes", "corners")])

    return (_close(meeting, leaves, percent).join(inside("one", 1), "one").join(inside("other", 2), "other")
            .mapInPandas(open_leaves, "one long, other long"))


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` (component, size, set_id, copies) with their sets' differences from the component's core.

    The core is the set with most copies.  ``shingles`` has those that are in one of both sets only, ``kept``
    is how many of the core's a set has, and ``core_size`` how many the core has.
    """
    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(np.frombuffer(one, np.uint64), np.frombuffer(core, np.uint64)) for one, core in zip(batch["shingles"], batch["core"])]
            apart = [np.setxor1d(one, core, assume_unique=True) for one, core in pairs]
            yield batch.drop(columns=["core"]).assign(
                shingles=[d.tobytes() for d in apart], apart=[len(d) for d in apart], core_size=[len(core) for _, core in pairs],
                kept=[(len(one) + len(core) - len(d)) // 2 for (one, core), d in zip(pairs, apart)])

    points = members.join(sets, "set_id").dropDuplicates(["set_id"]).select("component", "size", "set_id", "copies", "shingles")
    cores = members.groupBy("component").agg(F.max(F.struct("copies", "set_id"))["set_id"].alias("set_id"))
    cores = cores.join(sets, "set_id").dropDuplicates(["set_id"]).select("component", F.col("shingles").alias("core"))
    return points.join(cores, "component").mapInPandas(
        differ, "component long, size long, set_id long, copies long, shingles binary, apart long, core_size long, kept long")


def _pages(points: DataFrame) -> DataFrame:
    """Pack the rows of ``_differences`` into pages: neighbours by size in one component."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            component, size, names, copies, apart, kept, core = (
                batch[c].to_numpy() for c in ("component", "size", "set_id", "copies", "apart", "kept", "core_size"))
            shingles, rows, start, held = batch["shingles"].to_numpy(), [], 0, 0
            for i in range(len(batch) + 1):
                if i > start and (i == len(batch) or component[i] != component[start] or i - start == PAGE_POINTS
                                  or held + apart[i] > PAGE_SHINGLES):
                    rows.append((names[start], component[start], core[start], size[start], size[i - 1], names[start:i],
                                 copies[start:i], size[start:i], apart[start:i], kept[start:i], b"".join(shingles[start:i])))
                    start, held = i, 0
                held += apart[i] if i < len(batch) else 0
            yield pd.DataFrame(rows, columns=["page", "component", "core", "least", "most", "names", "copies", "sizes", "apart",
                                              "kept", "shingles"])

    order = ("component", "size", "set_id")
    return written(points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack, "page long, component long, core long, least long, most long, names array<long>, copies array<long>, "
              "sizes array<long>, apart array<long>, kept array<long>, shingles binary"), "pages")


def _overlaps(one: np.ndarray, sizes1: np.ndarray, other: np.ndarray, sizes2: np.ndarray) -> np.ndarray:
    """How many shingles each set of a page shares with each of another; a page has its sets' shingles in a row."""
    def held(shingles: np.ndarray, sizes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(columns, shingles), len(columns) - 1)
        there = columns[at] == shingles
        matrix = np.zeros((len(sizes), len(columns)), dtype=np.float32)
        matrix[np.repeat(np.arange(len(sizes)), sizes)[there], at[there]] = 1
        return matrix

    common, total = np.intersect1d(one, other), np.zeros((len(sizes1), len(sizes2)), dtype=np.int64)
    for start in range(0, len(common), COLUMNS):
        columns = common[start:start + COLUMNS]
        total += (held(one, sizes1, columns) @ held(other, sizes2, columns).T).astype(np.int64)
    return total


def _link_counts(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The number of documents with another set that each point is linked with: set_id, links.

    ``members`` (set_id, doc_id, size, copies, component) has all points that are linked with any.
    Links are summed where they are found, so that a large group doesn't make a row for each pair.
    """
    sets = _sets_of(docs, members.select("doc_id"), "shingles", lambda s: s).select("set_id", "shingles")
    pages = _pages(_differences(members, sets))
    one, other = (pages.select("component", F.col("page").alias(name), F.col("least").alias(f"least{k}"), F.col("most").alias(f"most{k}"))
                  for k, name in ((1, "one"), (2, "other")))
    meeting = one.join(other, "component").where(
        f"one <= other and 100 * most1 >= {percent} * least2 and 100 * most2 >= {percent} * least1").select("one", "other")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, links = {}, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                # what both have of the core, and what they have in common beside it
                common = row.kept1[:, None] + row.kept2[None, :] - row.core1 + _overlaps(
                    np.frombuffer(row.shingles1, np.uint64), row.apart1, np.frombuffer(row.shingles2, np.uint64), row.apart2)
                linked = common >= least_overlap(row.sizes1[:, None] + row.sizes2[None, :], percent)
                if row.one == row.other:
                    np.fill_diagonal(linked, False)
                else:
                    names[row.other] = row.names2
                    links[row.other] = links.get(row.other, 0) + row.copies1 @ linked
                names[row.one] = row.names1
                links[row.one] = links.get(row.one, 0) + linked @ row.copies2
        if names:
            yield pd.DataFrame({"set_id": np.concatenate(list(names.values())),
                                "links": np.concatenate([links[page] for page in names])})

    def inside(name: str, k: int) -> DataFrame:
        return pages.select(F.col("page").alias(name), *[F.col(c).alias(f"{c}{k}") for c in (
            "core", "names", "copies", "sizes", "apart", "kept", "shingles")])

    counted = meeting.join(inside("one", 1), "one").join(inside("other", 2), "other").mapInPandas(count, "set_id long, links long")
    return cut_lineage(counted.groupBy("set_id").agg(F.sum("links").alias("links")))


def similar_documents(docs: DataFrame, percent: int = PERCENT, count_links: bool = True) -> DataFrame:
    """Components of similar texts among ``docs`` (doc_id, text): doc_id, n_shingles, component_id, n_links.

    Texts are linked when 100 * intersection >= ``percent`` * union of their shingle sets.  A text of
    fewer than five words has one shingle, the whole sequence.  Null texts and texts without words
    have none and are linked with nothing.  ``component_id`` is the smallest doc_id reachable by
    links, and ``n_links`` the number of other documents that a text is linked with directly, exact
    copies among them; without ``count_links`` it is null, which saves comparing all members of a group.
    Repeated rows give repeated results but count as one document; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = cut_lineage(docs.mapInArrow(
        _profile, "doc_id long, set_id long, size long, cells array<int>, seen array<int>"))
    first = cut_lineage(profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.count_distinct("doc_id").alias("copies")))
    with _small_batches(docs.sparkSession):
        keys = profiles.agg(F.sum(F.floor(F.col("size") * (100 - percent) / 100) + SHARED)).first()[0] or 0
        cells = _shared_cells(docs, first.select("set_id", "size"), _heat(profiles), 1 + keys // BUCKET_KEYS, percent)
        points = _sets_of(docs, first.join(cells.select("set_id").distinct(), "set_id").select("doc_id"), "corner", _counts)
        centres = _centres(cells)
        links = _linked(centres.where("set_id != centre").toDF("one", "other"), points, docs, first, percent)
        links = links.union(_linked(_open_pairs(cells, points, centres, links, percent), points, docs, first, percent))

    owners = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = first.join(owners, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = named.join(smallest, "component")
    linked = F.lit(None)
    if count_links:
        with _small_batches(docs.sparkSession):
            counted = _link_counts(docs, first.join(owners, "set_id"), percent)
        result = result.join(counted, "set_id", "left").select(
            "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        linked = F.coalesce("n_links", F.lit(0))
    return profiles.select("doc_id", "set_id", "size").join(result.drop("size", "doc_id"), "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        linked.cast("long").alias("n_links"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or by steps."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
