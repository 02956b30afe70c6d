"""Quality grades of texts by ordinal cumulative-link regression on hashed text.

A text's score is a sum of weights, shared by all grades.  Ordered thresholds turn it into the
chance that the grade is at least 1, at least 2 and so on, which give the expected grade and the
tail probability used to select texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hashing import mix, word_hashes_of

SAMPLE_ROWS = 6000  # rated texts used to fit
WIDTH = 1 << 18
RARE = 5  # features seen in fewer texts of the sample are ignored

#: Character kinds for word shapes: lower-case and non-ASCII letters, capitals, digits; others stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")


def word_shapes(text: str) -> str:
    """``text`` with each run of one kind of character shortened to one: ``Hello, 12%%`` gives ``Aa, 0%``."""
    kinds = _KIND[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    return kinds[np.concatenate((kinds[:1] == kinds[:1], kinds[1:] != kinds[:-1]))].tobytes().decode("ascii")


def features_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Hashed features of each text: its words, and how common each word shape and repetition are in it."""
    texts = [text or "" for text in texts]
    # capitals are told from small letters by a sign that lower-casing keeps
    shapes_of = word_hashes_of(word_shapes(text).replace("A", "^") for text in texts)
    for words, shapes in zip(word_hashes_of(texts), shapes_of):
        if not len(words):
            yield np.zeros(1, dtype=np.int64)
            continue
        shapes, counts = np.unique(shapes, return_counts=True)
        repeats = np.array([np.count_nonzero(words[1:] == words[:-1])])
        level = np.floor(np.log2(np.concatenate((counts, repeats + 0.5)) / len(words))).astype(np.int64)
        common = np.concatenate((shapes, np.ones(1, np.uint64)))[level >= -5] ^ level[level >= -5].astype(np.uint64)
        yield np.unique((mix(np.concatenate((words, mix(common)))) >> np.uint64(30)).astype(np.int64) % WIDTH)


@dataclass
class OrdinalModel:
    """Weight of each hashed feature, and the threshold below each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Chance that the grade of a text with these features is at least 1, at least 2, ..."""
        score = self.weights[features].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, steps: int = 300, ridge: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood of a cumulative logit model by gradient steps with momentum.

    Grades are 0 to their maximum.  Each grade has the same total weight.
    """
    top = int(grades.max(initial=0))
    if not top:
        return OrdinalModel(np.zeros(WIDTH), np.zeros(1))
    lengths = np.array([len(f) for f in features])
    seen, at = np.unique(np.concatenate(features), return_inverse=True)
    common = np.bincount(at) >= RARE
    row = np.repeat(np.arange(len(features)), lengths)[common[at]]
    at = (np.cumsum(common) - 1)[at[common[at]]]
    balance = 1 / np.maximum(np.bincount(grades, minlength=top + 1), 1)[grades]
    balance /= balance.sum()
    scale = 1 / np.sqrt(np.maximum(np.bincount(at), 1) / len(features))  # rare features move as fast as common ones
    w, t = np.zeros(common.sum()), np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    dw, dt = np.zeros_like(w), np.zeros_like(t)
    for _ in range(steps):
        score = np.bincount(row, w[at], minlength=len(features))
        cdf = 1 / (1 + np.exp(np.clip(score[:, None] - t, -30, 30)))  # chance of a grade at most k
        cdf = np.concatenate((np.zeros((len(score), 1)), cdf, np.ones((len(score), 1))), axis=1)
        slope, i = cdf * (1 - cdf), np.arange(len(score))
        chance = np.maximum(cdf[i, grades + 1] - cdf[i, grades], 1e-12)
        pull = balance * (slope[i, grades] - slope[i, grades + 1]) / chance
        upper = np.bincount(grades, balance * slope[i, grades + 1] / chance, minlength=top + 1)[:top]
        lower = np.bincount(grades, balance * slope[i, grades] / chance, minlength=top + 1)[1:]
        dw = 0.9 * dw + 0.3 * scale * (scale * np.bincount(at, pull[row], minlength=len(w)) - ridge * w)
        dt = 0.9 * dt + 0.3 * (upper - lower)
        w, t = w + dw, np.sort(t + dt)
    weights = np.zeros(WIDTH)
    weights[seen[common]] = w
    return OrdinalModel(weights, t)


def fit_quality_model(rated: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on about ``sample_rows`` of ``rated`` (doc_id, text, grade), chosen by a hash of doc_id.

    Rows without a grade are left out.  The features of the sample are all that reaches the driver.
    """
    rated = rated.select("doc_id", "text", "grade").where("grade is not null")
    share = min(1.0, sample_rows / max(rated.count(), 1))
    sample = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"],
                                "features": [f.astype("<i4").tobytes() for f in features_of(batch["text"])]})

    rows = sample.mapInPandas(features, "doc_id long, grade int, features binary").toPandas().sort_values("doc_id")
    return fit_ordinal([np.frombuffer(f, "<i4").astype(np.int64) for f in rows["features"]],
                       rows["grade"].to_numpy(dtype=np.int64))


def grade_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_grade and top_probability, the chance of the highest grade, to ``docs``.

    Null and empty texts are graded like each other, as texts without any word.  Columns of these names
    in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = [shared.value.tails(f) for f in features_of(texts)]
        return pd.DataFrame({"expected_grade": [t.sum() for t in tails], "top_probability": [t[-1] for t in tails]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "top_probability")]
    return docs.select(F.struct(*kept).alias("row"), grade("text").alias("grade")).select("row.*", "grade.*")


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their ratings: grade 0 to 2 counts the checks passed, good quality and not toxic.

    Labels with a null are left out.  Only sampled texts are joined, see ``fit_quality_model``.
    """
    grade = (F.col("quality") + 1 - F.col("toxic")).cast("int")
    grades = labels.select("doc_id", grade.alias("grade")).where("grade is not null").groupBy("doc_id").agg(
        F.min("grade").alias("grade"))
    return docs.select("doc_id", "text").join(grades, "doc_id")


def sampled_labels(labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` of ``labels`` without nulls, chosen by a hash of doc_id."""
    whole = labels.where("quality is not null and toxic is not null")
    share = min(1.0, sample_rows / max(whole.count(), 1))
    return whole.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)


def document_grades(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Grade every document with a model fitted on the labelled ones; ``keep`` marks those worth training on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    labels = sampled_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = fit_quality_model(rated_documents(docs, labels))
    return grade_texts(docs, model).withColumn("keep", F.col("top_probability") >= 0.5)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, chance of the highest grade and selection of every document."""
    return document_grades(spark, data_dir).select("doc_id", "expected_grade", "top_probability", "keep")
