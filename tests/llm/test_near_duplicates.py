import random

from pyspark.sql import functions as F
from riskloom.llm import near_duplicates as N

from .conftest import made_up_text


def components(rows):
    """Brute force: compare all pairs of shingle sets, join what is linked and count the links."""
    sets = []
    for doc_id, text in rows:
        words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").split()]
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    owner = {doc_id: doc_id for doc_id, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets:
            for b, t in sets:
                if s and t and 100 * len(s & t) >= 75 * len(s | t) and owner[a] != owner[b]:
                    owner[a] = owner[b] = min(owner[a], owner[b])
                    changed = True
    links = {a: sum(a != b and bool(s and t) and 100 * len(s & t) >= 75 * len(s | t) for b, t in dict(sets).items())
             for a, s in sets}
    return {doc_id: (len(s), owner[doc_id], links[doc_id]) for doc_id, s in sets}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in N.similar_documents(docs).collect()}


def test_odd_documents_match_brute_force(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(odd_docs) == components(rows)
    groups = N.similar_documents(odd_docs, count_links=False).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups} == {k: v[:2] for k, v in components(rows).items()}


def test_edited_copies_and_common_passages_match_brute_force(spark):
    rng, rows, common = random.Random(5), [], made_up_text(99, 40)
    for i in range(120):
        words = made_up_text(i % 6, 120).split() if i < 90 else (common + " " + made_up_text(i, 60)).split()
        for _ in range(rng.randint(0, 6)):  # close to the threshold for some
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(1000))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == components(rows)


def test_links_of_large_groups_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(N, "PAGE_POINTS", 7)  # so that groups take several pages
    rng, rows = random.Random(8), []
    for i in range(90):
        words = made_up_text(i % 2, 100).split()[:rng.choice((80, 90, 100))]
        words[rng.randrange(len(words))] = f"edit{i // 4}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, rows[i][1]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(docs) == components(rows)


def test_short_texts_at_the_threshold_match_brute_force(spark):
    # sets of 1 to 24 shingles, some of which share exactly three quarters and fewer than the shingles looked at
    rows, words = [], made_up_text(3, 60).split()
    for start in range(0, 6):
        for length in range(3, 29, 2):
            rows.append((len(rows), " ".join(words[start:start + length])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(docs) == components(rows)


def test_cells_with_different_leaves_are_all_kept(spark):
    # hashes of the first two and of the next two nodes have the same sum in 40 bits
    leaves = {1: (1550, 2666), 2: (3068, 3673), 3: (1550, 2666)}
    held = spark.createDataFrame([(cell, n, n, n) for cell, nodes in leaves.items() for n in nodes],
                                 "cell long, node long, low long, high long")
    assert sorted(r["cell"] for r in N._unlike_cells(held).collect()) == [1, 2]


def test_empty_table(odd_docs):
    assert found(odd_docs.where(F.lit(False))) == {}
