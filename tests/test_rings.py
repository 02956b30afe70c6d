"""Connected components and identity rings against union-find in plain Python."""

import random

from riskloom.operators.components import connected_components
from riskloom.plans import rings
from riskloom.sources.tables import read_table


def smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(100, 400)]
    rng.shuffle(chain)
    edges = [*chain, *((1000, 1001 + i) for i in range(500)), *((rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)),
             (7, 7), (-5, 3), (3, -5), (-5, 3)]
    odd = spark.createDataFrame([*edges, (None, 4), (4, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(odd).collect()}
    assert got == smallest_reachable([(a, b) for a, b in edges if a != b])
    assert connected_components(odd.where("a = 7")).count() == 0


def expected_rings(rows):
    """{record: ring}, from rows with placeholders already taken out."""
    holders = {}
    for r in rows:
        for keys in rings.LINKS:
            value = tuple(r[k] for k in keys)
            if None not in value:
                holders.setdefault((keys, value), []).append(r["record"])
    found = smallest_reachable([(records[0], other) for records in holders.values() for other in records])
    members = {}
    for r in rows:
        members.setdefault(found.get(r["record"], r["record"]), []).append(r)
    return {r["record"]: (ring, len(of), len({m["ssn"] for m in of} - {None}), sum(m["fraud"] for m in of))
            for ring, of in members.items() for r in of}


def test_rings_with_a_common_value_and_a_long_chain(spark):
    # made-up identities: a third of the records share a phone; 60 others form a chain, alternately by ssn and address
    rows = [(i, 5000 + i, 1 if i % 3 == 0 else None, None, "1", i % 2) for i in range(300)]
    rows += [(1000 - i, 9000 + i // 2, None, f"street {(i + 1) // 2}", "2", 0) for i in range(60)]
    rows += [(2000, None, None, None, None, 1), (2001, None, None, "street 1", None, 1), (2002, None, None, "street 1", "3", 1)]
    frame = spark.createDataFrame(rows, "record long, ssn long, homephone long, address string, zip5 string, fraud int")
    got = {r["record"]: tuple(r)[1:] for r in rings.identity_rings(frame).collect()}
    assert got == expected_rings([r.asDict() for r in frame.collect()])
    assert got[0][:2] == (0, 100) and got[1000][:2] == (941, 60) and got[2001][1] == 1
    assert rings.identity_rings(frame.where("record < 0")).count() == 0


def test_rings_of_all_applications(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        listed = {(r["field"], r["value"]) for r in read_table(spark, data_dir, "placeholder_values").collect()}
        rows = [r.asDict() for r in read_table(spark, data_dir, "applications").dropDuplicates(["record"]).collect()]
        for r in rows:
            r.update({k: None for k in ("ssn", "homephone") if (k, str(r[k])) in listed})
        got = {r["record"]: tuple(r)[1:] for r in rings.link_identity_rings(spark, data_dir).collect()}
        assert got == expected_rings(rows)
