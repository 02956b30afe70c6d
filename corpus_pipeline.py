"""From raw documents to training sequences: five stages, each on all that the one before kept.

Every stage takes (spark, docs, data_dir).  All but the last return the columns of ``documents``.
``run`` writes each stage's result under the session's checkpoint folder before the next begins,
so a lost executor or a stopped job costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import mixing, near_duplicates, packing, personal_data, quality
from riskloom.session import work_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SOURCE_WEIGHTS = (3, 1, 2)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic."""
    return quality.document_grades(spark, data_dir, docs).where("keep").select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones."""
    groups = near_duplicates.similar_documents(docs, count_links=False)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    return personal_data.redact(found).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights at one and a half times the words."""
    copies = mixing.mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0").select("doc_id", "copies")
    return (docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
