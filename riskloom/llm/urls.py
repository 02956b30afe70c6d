"""Which web pages to take, judged by their URLs.

Rules name hosts and the beginning of paths; the longest rule that fits decides.  Where none fits, a
logistic regression on hashed character n-grams of host and path does.  It is trained from a small
table of labelled URLs.  Everything runs on built-in functions and Spark's own ML stages.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
SIZES = (3, 4, 5)  # characters of an n-gram
WIDTH = 1 << 14  # hashed n-grams of each size
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(rows: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty without ``://`` or without a url."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract("url", _PARTS, k), F.lit(""))

    return rows.withColumn("host", F.translate(part(1), ascii_uppercase, ascii_lowercase)).withColumn("path", part(2))


def longest_rule(rules: Mapping[str, str]) -> Column:
    """The longest key of ``rules``, such as ``example.net/en/``, that fits ``host`` and ``path``; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    parts = {rule: rule.partition("/") for rule in sorted(rules, key=len, reverse=True)}
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(slash + path), rule)
        for rule, (host, slash, path) in parts.items()])


def _characters(rows: DataFrame) -> DataFrame:
    # the number of a page says nothing about it, so all digits count as one character
    return rows.withColumn("characters", F.split(F.translate(F.concat(F.lit("/"), "host", "path"), "123456789", "0" * 9), ""))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on ``labelled`` (url, verdict: ``block`` or ``allow``); rows without a url or verdict are left out."""
    rows = _characters(with_host_and_path(labelled.where("url is not null and verdict is not null")))
    grams = [stage for n in SIZES for stage in (
        NGram(n=n, inputCol="characters", outputCol=f"grams{n}"),
        HashingTF(numFeatures=WIDTH, binary=True, inputCol=f"grams{n}", outputCol=f"counts{n}"))]
    joined = VectorAssembler(inputCols=[f"counts{n}" for n in SIZES], outputCol="features")
    regression = LogisticRegression(labelCol="blocked", regParam=0.01)
    return Pipeline(stages=[*grams, joined, regression]).fit(
        rows.withColumn("blocked", (F.col("verdict") == BLOCK).cast("double")))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Mapping[str, str]) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, block_probability.

    ``rules`` maps hosts with the beginning of a path to a verdict.  Rows without a url have no rule and
    are judged by the model, as an empty host and path.
    """
    scored = model.transform(_characters(with_host_and_path(pages.select("page_id", "url"))))
    blocked = vector_to_array("probability")[1]
    by_rule = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r, v) for r, v in rules.items()])
    return (scored.withColumn("rule", longest_rule(rules)).withColumn("block_probability", blocked)
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)))
            .select("page_id", "host", "path", "rule", "verdict", "block_probability"))
