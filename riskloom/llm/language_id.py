"""Language identification with error-correcting output codes.

Each language gets a codeword of +1/-1 bits.  For each bit a logistic classifier on hashed
letter n-grams learns which side a text is on.  A text is given the language whose codeword
has the smallest loss against the predicted bits, each bit weighted by how well it was learned.
A small lead over the second-best codeword marks the prediction as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hashing import mix

SAMPLE_ROWS = 3000  # labelled texts used to fit, spread evenly over the languages
WIDTH = 4096  # hashed n-gram features
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.frombuffer(bytes(map(str.isalpha, map(chr, range(0x110000)))), dtype=bool)


def letter_ngrams(text: str | None) -> np.ndarray | None:
    """Unit-length hashed counts of the 1 to 3-grams of letters and word edges; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    edge_or_letter = letter | np.concatenate(([True], letter[:-1]))
    seq = np.where(letter, codes, 0)[edge_or_letter].astype(np.uint64)
    seq = np.concatenate((np.zeros(1, np.uint64), seq, np.zeros(1, np.uint64)))
    pairs = (seq[:-1] << np.uint64(21)) | seq[1:]
    triples = (pairs[:-1] << np.uint64(21)) | seq[2:]
    grams = np.concatenate((seq[seq > 0], pairs, triples))
    counts = np.bincount((mix(grams) >> np.uint64(20)).astype(np.int64) % WIDTH, minlength=WIDTH)
    counts = np.sqrt(counts).astype(np.float32)
    return counts / np.linalg.norm(counts)


def codewords(n_classes: int) -> np.ndarray:
    """A +1/-1 matrix of a row for each class: every split of up to 6 classes, else random splits."""
    if n_classes < 2:
        return np.ones((n_classes, 1), dtype=np.float32)
    if n_classes <= 6:
        bits = np.array([(1, *rest) for rest in product((1, -1), repeat=n_classes - 1)][1:])
        return bits.T.astype(np.float32)
    rng = np.random.default_rng(n_classes)
    length = int(np.ceil(12 * np.log2(n_classes)))
    tries = [rng.choice([-1, 1], size=(n_classes, length)) for _ in range(50)]
    closest = [np.max(m @ m.T - 2 * length * np.eye(n_classes)) for m in tries]
    return tries[int(np.argmin(closest))].astype(np.float32)


@dataclass
class LanguageModel:
    """languages; their codewords; a column of feature weights and a bias for each bit; each bit's weight."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence between 0 and 1, and whether the second-best language is close."""
        x = letter_ngrams(text)
        if x is None or not self.languages:
            return UNKNOWN, 0.0, True
        margin = x @ self.weights + self.bias
        loss = np.logaddexp(0, -self.code * margin) @ self.trust
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(np.argmin(loss))
        second = float(np.sort(chance)[-2]) if len(chance) > 1 else 0.0
        return self.languages[best], float(chance[best]), bool(chance[best] < 2 * second)


def _fit_bits(x: np.ndarray, signs: np.ndarray, steps: int = 150, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all bits at once, by gradient steps with momentum."""
    w, b = np.zeros((x.shape[1], signs.shape[1]), np.float32), np.zeros(signs.shape[1], np.float32)
    dw, db, rate = np.zeros_like(w), np.zeros_like(b), 4.0
    for _ in range(steps):
        pull = signs / (1 + np.exp(signs * (x @ w + b))) / len(x)
        dw = 0.9 * dw + rate * (x.T @ pull - ridge * w)
        db = 0.9 * db + rate * pull.sum(axis=0)
        w, b = w + dw, b + db
    return w, b


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` of ``labelled`` (doc_id, text, lang), the same number for each language.

    Rows without text, letters or lang are left out.  The sample is chosen by a hash of doc_id, so
    reruns agree; its n-gram vectors are all that reaches the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.ones((0, 1)), np.zeros((WIDTH, 1)), np.zeros(1), np.ones(1))
    quota = sample_rows / len(counts)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, quota / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < F.element_at(share, F.col("lang")))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [letter_ngrams(t) for t in batch["text"]]
            kept = [g is not None for g in grams]
            yield pd.DataFrame({"doc_id": batch["doc_id"][kept], "lang": batch["lang"][kept],
                                "grams": [g.astype(np.float16).tobytes() for g in grams if g is not None]})

    rows = sample.mapInPandas(vectors, "doc_id long, lang string, grams binary").toPandas().sort_values("doc_id")
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((WIDTH, 1)), np.zeros(1), np.ones(1))
    x = np.stack([np.frombuffer(g, dtype=np.float16) for g in rows["grams"]]).astype(np.float32)
    code = codewords(len(languages))
    signs = code[[languages.index(lang) for lang in rows["lang"]]]
    weights, bias = _fit_bits(x, signs)
    right = ((x @ weights + bias) * signs > 0).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, weights, bias, trust * len(trust) / trust.sum() / max(1, len(trust) / 4))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each row's whole ``text``: doc_id, lang_pred, score, ambiguous.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; one in five, by a checksum of its id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
