"""Phrases of small made-up texts against counts of every phrase in a plain dictionary."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from riskloom.llm import collocations

WORDS = ["new", "york", "the", "THE", "of", "a", "é", "big", "apple", "is", "en", "und", "x" * 100]


def counted_phrases(rows, longest, least, top):
    """The same result from all phrases of all texts, counted one by one."""
    counts = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, of in counts.items():
        n = sum(c for phrase, c in of.items() if len(phrase) == 1)
        frequent = {phrase: c for phrase, c in of.items() if len(phrase) > 1 and c >= least}
        covered = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                   if j - i < len(p) and of[p[i:j]] <= c}
        scored = []
        for phrase in frequent.keys() - covered:
            parts = [(of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * of[phrase] * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -of[phrase], " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counts(spark, odd_docs):
    rng = random.Random(5)
    # made-up word salad with pieces, tabs and repeats
    texts = ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for _ in range(60)) for _ in range(150)]
    rows = [(t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate([*texts, "new york new york new york " * 40])]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for top in (2000, 7):
        got = collocations.find_collocations(docs, longest=4, least=5, top=top)
        assert sorted(tuple(r) for r in got.collect()) == counted_phrases(rows, 4, 5, top)
    rows = [(r["text"], r["lang"]) for r in odd_docs.collect()]
    got = collocations.find_collocations(odd_docs.withColumn("word", F.lit("extra")), least=2)
    assert sorted(tuple(r) for r in got.collect()) == counted_phrases(rows, 5, 2, 2000)
    assert collocations.find_collocations(odd_docs.where("1 = 0")).count() == 0


def test_full_tiles_and_thin_ones_count_alike():
    rng = np.random.default_rng(6)
    ids = np.sort(rng.integers(0, 2 ** 63, 3 * collocations.TILE, dtype=np.uint64))
    ranks = rng.permutation(len(ids[::2]))
    known = collocations.Known(np.full(1 << 12, 255, np.uint8), ids[::2], ranks, ids[::2][np.argsort(ranks)])
    common = known.by_rank[rng.integers(0, 100, (2, 200_000))]  # all in the first tile
    pairs = np.concatenate((common, ids[rng.integers(0, len(ids), (2, 5000))]), axis=1)
    got = Counter()
    for left, right, counts in collocations.count_pairs(*pairs, known):
        for pair, count in zip(zip(left.tolist(), right.tolist()), counts.tolist()):
            got[pair] += count
    assert got == Counter(zip(*pairs.tolist()))
