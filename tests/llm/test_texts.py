"""Language, fingerprints, grades, shards, mixes, sequences and top-k on small made-up tables."""

import itertools
import os
import random

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from riskloom.llm import fingerprints, language_id, mixing, packing, quality, sharding, topk

from .conftest import made_up_text

NONE = "1 = 0"


def test_languages_are_told_apart_on_held_out_texts(spark, odd_docs):
    words = {"xx": ["kala", "mira", "tulo"], "yy": ["schwer", "pfund", "trotz"], "zz": ["oué", "leau", "très"]}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 90"))
    told = language_id.identify_languages(docs.where("doc_id >= 90"), model).join(docs, "doc_id")
    assert told.where("lang_pred != lang").count() == 0
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (4, 5, 6, 14)) and odd[13]["score"] > 0
    none = language_id.fit_language_model(odd_docs.where(NONE))
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_docs, none).collect()} == {"und"}


def test_fingerprints_follow_similarity_and_the_search_misses_none(spark, odd_docs):
    prints = odd_docs.select("doc_id", fingerprints.fingerprint("text").alias("fp"))
    by_id = {r["doc_id"]: tuple(r["fp"]) for r in prints.collect()}
    far = lambda a, b: sum((x ^ y).bit_count() if x ^ y >= 0 else ((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    assert by_id[0] == by_id[1] and by_id[4] == by_id[5] == (0, 0) and far(by_id[0], by_id[2]) < 30 < far(by_id[0], by_id[11])
    found = fingerprints.within_radius(prints, prints.select(F.col("doc_id").alias("query_id"), "fp").distinct(), radius=30)
    got = {(r["query_id"], tuple(r["fp"])) for r in found.collect()}
    assert got == {(a, p) for a, x in by_id.items() for p in set(by_id.values()) if far(x, p) <= 30}


def test_each_document_meets_the_next_and_is_counted_among_its_copies(spark, odd_docs, monkeypatch):
    rows = sorted({(r["doc_id"], r["text"] or "") for r in odd_docs.collect()})
    for size in (4, 5000):  # many ranges and one
        monkeypatch.setattr(fingerprints, "ROWS_A_RANGE", size)
        got = fingerprints.with_next(odd_docs.dropDuplicates(["doc_id"])).toPandas().sort_values("doc_id")
        texts, after = fingerprints.unpack(got["packed"]), fingerprints.unpack([n["packed"] for n in got["next"]])
        assert list(zip(got["doc_id"], texts)) == rows and after == [t for _, t in rows[1:] + rows[:1]]
        assert got["n_chars"].tolist() == [len(t) for _, t in rows]
        assert [tuple(n["fp"]) for n in got["next"]] == [tuple(p) for p in [*got["fp"]][1:] + [*got["fp"]][:1]]
        assert fingerprints.with_next(odd_docs).count() == odd_docs.count()
        assert fingerprints.with_next(odd_docs.where(NONE)).count() == 0
    prints = odd_docs.select("doc_id", fingerprints.fingerprint("text").alias("fp"))
    near = {r["query_id"]: r["n_near"] for r in fingerprints.count_near(prints, prints.select(F.col("doc_id").alias("query_id"), "fp").distinct()).collect()}
    assert near[0] == near[1] == 2 and near[4] == 3 and near[9] == 2  # two copies; null, empty and blank; a repeated row


def test_grades_are_ordered(spark, odd_docs):
    texts = {0: "bad noise", 1: "plain words here", 2: "fine prose indeed"}
    rows = [(i, f"{texts[i % 3]} {made_up_text(i, 15)}", i % 3) for i in range(300)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality_model(rated.where("doc_id < 240"))
    means = {r["grade"]: r["m"] for r in quality.grade_texts(rated.where("doc_id >= 240"), model)
             .groupBy("grade").agg(F.avg("expected_grade").alias("m")).collect()}
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    graded = quality.grade_texts(odd_docs, model)
    assert graded.count() == odd_docs.count() and graded.where("top_probability is null").count() == 0


def test_smallest_capacity_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        sizes, shards = np.array([rng.choice([0, 1, 5, 9]) for _ in range(rng.randint(0, 12))], dtype=np.int64), rng.randint(1, 5)
        capacity = sharding.smallest_capacity(sizes, shards)
        ways = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert capacity == min(max(int(p.sum()) for p in np.split(sizes, cuts)) for cuts in ways)
        parts = np.split(sizes, sharding.even_cuts(sizes, capacity, shards))
        assert len(parts) == shards and max(p.sum() for p in parts) <= capacity


def test_shards_of_a_thousand_texts_differ_by_less_than_one_in_a_hundred():
    rng = np.random.default_rng(5)
    sizes = np.zeros(sharding.CELLS, dtype=np.int64)
    sizes[rng.choice(len(sizes), 1000, replace=False)] = 16 + rng.lognormal(7, 1, 1000).clip(0, 20_000).astype(np.int64)
    filled = np.bincount(sharding.shard_of_cells(sizes, 40), weights=sizes, minlength=40)
    assert filled.sum() == sizes.sum() and np.abs(filled / filled.mean() - 1).max() < 0.01


def test_shards_keep_copies_together(odd_docs):
    rows = sharding.shard_texts(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    assert all(len({r["shard"] for r in rows if r["text_crc32"] == c}) == 1 for c in {r["text_crc32"] for r in rows})
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_texts(odd_docs.where(NONE), 3).count() == 0


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, f"s{i % 4}" if i % 4 else None, made_up_text(i, 10 + i % 50)) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, (3, 1, 2))
    sums = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.01 for r in sums.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 2 and mixed.exceptAll(mixing.mix_sources(docs, (3, 1, 2))).count() == 0
    assert mixing.mix_sources(odd_docs.dropDuplicates(["doc_id"]), (3, 1, 2)).count() == 15
    assert mixing.mix_sources(odd_docs.where(NONE), (3, 1, 2)).count() == 0


def test_sequences_are_full_and_give_back_every_token(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, path, 256).toPandas()
    ids = {k: b"".join(g.sort_values("piece")["ids"]) for k, g in rows.groupby("doc_id")}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs.select("doc_id", "text").collect():
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all() and ends.iloc[-1] <= 256


def test_top_k_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) for _ in range(8)] if i % 11 else None) for i in range(400)]  # many ties
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    known = {i: np.array(v) for i, v in rows if v}
    for q in (i for i in known if i % 20 == 0):
        assert got[q] == sorted(((i, int(v @ known[q])) for i, v in known.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert topk.top_k(vectors.where(NONE), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_pipeline_mixes_to_one_and_a_half_times_the_words(spark):
    rows = [(i, made_up_text(i, 20 + i % 30), "en", f"s{i % 3}", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    words = F.sum(F.size(F.split("text", " ")))
    assert abs(mixed.agg(words).first()[0] / docs.agg(words).first()[0] - 1.5) < 0.01


def test_each_different_word_is_tokenised_once():
    from tokenizers import Tokenizer

    from riskloom.llm.tokens import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, exact, seen = WordTokenizer(path), Tokenizer.from_file(path), []
    encode = tokenizer._encode
    tokenizer._encode = lambda texts: seen.extend(texts) or encode(texts)
    texts = ["harbour rain, rain! x2,y. é", "rain. harbour's\n\n rain?!", None, "", " ", "...", "harbour, (rain) \t rain"]
    ids = [np.frombuffer(found, "<u4").tolist() for found in tokenizer.id_bytes(texts)]
    assert ids == [exact.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert " ".join(seen).split().count("rain") == 1 and " ".join(seen).split().count("harbour") == 1
