import random
import re

import pytest
from pyspark.sql import functions as F
from riskloom.llm import personal_data as P


def plain_rules(text):
    """The rules as plain patterns, too slow for long texts."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and P.passes_luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], P.KINDS.index(s[0])))


@pytest.mark.parametrize("letters", ["a1@@..-+ 5(%4)é", "1234567890 -"])
def test_rules_match_plain_patterns(letters):
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        assert P.rule_spans(text) == plain_rules(text), text


@pytest.fixture(scope="module")
def found(spark):
    # invented contact data, from ranges reserved for examples
    rows = [(i, f"Write to user{i}@mail{i % 9}.example.com or call +1 (555) 555-{1000 + i} from 192.0.2.{i % 250} .")
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return P.learn_spans(docs)


def test_field_finds_what_rules_miss_and_leaves_clean_text_alone(found):
    spans = lambda text: [(k, text[s:e]) for k, s, e in found.spans(text)]
    assert spans("Please call (555) 555-0100 today") == [("phone", "(555) 555-0100")]
    assert spans("Write to jo7 (at) mail2.example.org today") == [("email", "jo7 (at) mail2.example.org")]
    assert spans("On 2023-06-30 we sold 12 boxes, version 4.0.") == []


def test_odd_documents(odd_docs, found):
    rows = P.find_personal_data(odd_docs, found)
    assert rows.count() == odd_docs.count() and set(rows.columns) == {*odd_docs.columns, "rule_spans"}
    assert rows.where(F.size("spans") > 0).count() == 0
    assert P.find_personal_data(odd_docs.where(F.lit(False)), found).count() == 0


def test_redaction(spark, found):
    docs = spark.createDataFrame([(1, "é user1@mail1.example.com!"), (2, None)], "doc_id long, text string")
    assert [r["text"] for r in P.redact(P.find_personal_data(docs, found)).orderBy("doc_id").collect()] == ["é [email]!", None]
