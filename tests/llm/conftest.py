import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ter", "un", "ve", "sha", "ro", "pin", "dol"]


def made_up_text(seed: int, words: int) -> str:
    """Invented prose, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, blanks, copies, near copies, a repeated row, a long text and extra columns."""
    base = made_up_text(1, 80)
    texts = [base, base, base.replace(base.split()[40], "other", 1), base + " " + made_up_text(2, 8), None, "", " \n\t ",
             "one two", "One  two", "a b c d e", made_up_text(3, 30_000), made_up_text(4, 60), "x" * 5000, "é ß ñ", "!?"]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("size", "spans", "set_id", "place", "shard", "found"):
        docs = docs.withColumn(name, F.lit("extra"))
    return docs
