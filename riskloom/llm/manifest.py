"""A Merkle manifest of a table: one digest for all rows, and for every row the proof that it belongs.

Each row's digest is a leaf.  The leaves of one group (here: one language) form a tree in which eight
neighbours become the digest of their joined hexadecimal digests.  The groups' roots form one more
tree, whose root stands for the whole table.

A tree is worked on in aligned blocks of 512 nodes.  A block keeps each of its levels as one string of
digests, 64 characters each.  Fixed-width substrings of a level are hashed to give the next one, and
the substrings on both sides of a node are its siblings.  The blocks' roots are the nodes of the next
round, until each tree has one block left, so no task ever holds more than a block of any tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import ordered_positions
from riskloom.session import written

HEX = 64  # characters of a digest
RUN = 8  # neighbours that share a parent
LEVELS = 3  # levels that one block covers
BLOCK = RUN ** LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and the value; null is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its siblings on the way up."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _parents(level: Column) -> Column:
    """The digests of each run of neighbours in ``level``, again as one string."""
    runs = F.ceil(F.length(level) / (RUN * HEX)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda run: F.sha2(
        F.substr(level, run * RUN * HEX + 1, F.lit(RUN * HEX)), 256)), "").cast("binary")


def _run(level: Column, at: Column) -> Column:
    """The siblings of node ``at`` of a level: those before it in its run and those after it."""
    within = at % RUN
    return F.struct(F.substr(level, (at - within) * HEX + 1, within * HEX).cast("string").alias("before"),
                    F.substr(level, (at + 1) * HEX + 1, (RUN - 1 - within) * HEX).cast("string").alias("after"))


def _climb(nodes: DataFrame) -> DataFrame:
    """The blocks of ``nodes`` (tree, place, digest and any others), each with its tree's ``root`` and its ``path``.

    ``place`` counts from 0 in each tree without gaps.  A lone node is its tree's root.
    """
    kept = [c for c in nodes.columns if c != "tree"]
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct(*kept))).alias("members")))
    level = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    blocks = blocks.withColumn("level0", level)
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    blocks = written(blocks.drop("level0"), "manifest-blocks").withColumn("level0", level)
    # a tree of one block ends where one node is left; all blocks of a larger tree are equally high
    needed = sum(((F.col("size") > RUN ** k).cast("int") for k in range(LEVELS)), F.lit(0))
    levels = F.array(*[F.col(f"level{k}") for k in range(LEVELS + 1)])
    blocks = (blocks.join(sizes, "tree").withColumn("height", needed)
              .withColumn("top", F.element_at(levels, F.col("height") + 1).cast("string")))
    if (sizes.agg(F.max("size")).first()[0] or 0) > BLOCK:
        above = _nodes(_climb(blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"))))
        return blocks.join(above.select("tree", F.col("place").alias("block"), "root", "path"), ["tree", "block"])
    return blocks.withColumn("root", F.col("top")).withColumn(
        "path", F.array().cast("array<struct<before:string,after:string>>"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks``, each with all siblings on its way up; columns that blocks were given are kept."""
    def proved(member: Column) -> Column:
        at = (member["place"] % BLOCK).cast("int")
        runs = F.array(*[_run(F.col(f"level{k}"), F.floor(at / RUN ** k).cast("int")) for k in range(LEVELS)])
        own = F.slice(runs, F.lit(1), F.col("height"))
        return F.struct(member.alias("node"), F.concat(own, F.col("path")).alias("path"))

    used = {"members", "path", "block", "size", "height", "top", *[f"level{k}" for k in range(LEVELS + 1)]}
    return (blocks.select(*[c for c in blocks.columns if c not in used], F.inline(F.transform("members", proved)))
            .select("*", "node.*").drop("node"))


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``leaves`` (the columns ``group``, ``order``, leaf and any others).

    The leaves of a group are in ascending ``order``, equal ones by their digest; repeated rows are
    leaves of their own.  Groups are ordered by their UTF-8 bytes, the null group first.  ``path``
    holds a leaf's siblings, level by level up to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = ordered_positions(written(leaves.withColumn("tree", tree), "manifest-leaves"),
                               [F.col(order).asc_nulls_first(), F.col("leaf")], ["tree"], "place")
    others = F.struct(*[c for c in leaves.columns if c != "leaf"]).alias("row")
    nodes = placed.select("tree", (F.col("place") - 1).alias("place"), F.col("leaf").alias("digest"), others)
    blocks = _climb(nodes).withColumnRenamed("root", "subroot")
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"),
                                              F.col("subroot").alias("digest"))
    groups = ordered_positions(groups, [F.col("of")], (), "place").withColumn("place", F.col("place") - 1)
    above = _nodes(_climb(groups)).select(F.col("of").alias("tree"), "root", F.col("path").alias("rest"))
    # joined while there is a row for each block, not for each leaf
    blocks = blocks.join(above, "tree").withColumn("path", F.concat("path", "rest"))
    return _nodes(blocks).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def check_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check a later copy of each text against it.

    ``docs`` has the columns in ``COLUMNS`` and ``later_text``, the text as found in the copy.
    Returns for each row its leaf, the roots, a digest of its siblings, the root that follows from the
    later text and those siblings, and whether it is the manifest's.  Nulls are values like others.
    """
    leaf = row_digest(*[F.col(c) for c in COLUMNS])
    later = row_digest(*[F.col(c) for c in COLUMNS[:-1]], F.col("later_text"))
    changed = ~F.col("text").eqNullSafe(F.col("later_text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, later).alias("later_leaf"))
    proved = prove_rows(leaves, "lang", "doc_id").withColumn(
        "folded_root", fold(F.coalesce("later_leaf", "leaf"), F.col("path")))
    return proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
