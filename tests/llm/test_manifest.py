"""The manifest of small made-up tables against trees built node by node with hashlib."""

import hashlib

from pyspark.sql import functions as F
from riskloom.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and, for each, its siblings level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            path.append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        places = [place // 8 for place in places]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_proofs_match_trees_built_node_by_node(spark):
    sizes = {None: 1, "": 9, "big": 8 ** 3 + 1, "é": 70}
    rows = [(1000 * g + i, digest(str(lang), str(i)), lang) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows.append(rows[-1])  # a repeated row is a leaf of its own
    leaves = spark.createDataFrame(rows, "id long, leaf string, lang string").withColumn("block", F.lit("extra"))
    got = sorted((r["id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]])
                 for r in manifest.prove_rows(leaves, "lang", "id").collect())
    groups = [sorted((i, leaf) for i, leaf, of in rows if of == lang) for lang in sizes]
    trees = [tree([leaf for _, leaf in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    assert got == sorted((i, leaf, subroot, root, path + rest) for group, (subroot, paths), rest in zip(groups, trees, above)
                         for (i, leaf), path in zip(group, paths))


def test_changed_texts_fail_and_others_pass(spark, odd_docs):
    docs = odd_docs.withColumn("later_text", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    texts = {r["doc_id"]: (r["text"], r["later_text"]) for r in docs.collect()}
    rows = manifest.check_documents(docs).collect()
    assert len(rows) == docs.count() and len({r["root"] for r in rows}) == 1
    assert all(r["verified"] == (texts[r["doc_id"]][0] == texts[r["doc_id"]][1]) for r in rows)
    assert manifest.check_documents(docs.where("1 = 0")).count() == 0
    alone = manifest.check_documents(docs.where("doc_id = 7")).first()
    assert alone["leaf"] == alone["root"] == alone["folded_root"] and alone["proof_sha256"] == digest("")


def test_a_row_is_encoded_with_lengths_and_dashes(spark):
    row = spark.createDataFrame([(12, None, "é:")], "a long, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("2:12-3:é:")
