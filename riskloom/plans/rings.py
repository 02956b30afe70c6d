"""Fraud rings: applications connected through shared identity values, directly or through others.

Every identity value is a hub.  Its records are linked to the smallest of them, so a value on n records
makes n - 1 links, never n squared.  Connected components of these links are the rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.components import connected_components
from riskloom.session import written
from riskloom.sources.tables import read_table

#: Identity values that link two records when all columns of one entry are equal.
LINKS = (("ssn",), ("homephone",), ("address", "zip5"))


def without_placeholders(rows: DataFrame, listed: DataFrame, keys: tuple[str, ...] = ("ssn", "homephone")) -> DataFrame:
    """``rows`` with null where a key's decimal digits are ``listed`` (field, value) for it."""
    for key in keys:
        values = listed.where(F.col("field") == key).select(F.col("value").alias("listed_value")).distinct()
        rows = (rows.join(values, F.col(key).cast("string") == F.col("listed_value"), "left")
                .withColumn(key, F.when(F.col("listed_value").isNull(), F.col(key))).drop("listed_value"))
    return rows


def shared_value_links(rows: DataFrame) -> DataFrame:
    """Links a, b between each record of ``rows`` and the smallest record with the same identity value."""
    links = None
    for keys in LINKS:
        known = rows.select("record", *keys).na.drop()
        hubs = known.groupBy(*keys).agg(F.min("record").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        found = known.join(hubs, list(keys)).where("record != hub").select(F.col("record").alias("a"), F.col("hub").alias("b"))
        links = found if links is None else links.union(found)
    return links


def identity_rings(rows: DataFrame) -> DataFrame:
    """The ring of each record of ``rows`` (record, ssn, homephone, address, zip5, fraud; one row for each record).

    Returns record, ring_id (the smallest record of the ring), and the ring's number of records, of
    distinct ssns and of frauds.  Nulls never link; a record without links is a ring of one.
    """
    rings = connected_components(shared_value_links(rows)).select(F.col("node").alias("record"), "component")
    placed = written(rows.join(rings, "record", "left").select(
        "record", F.coalesce("component", "record").alias("ring_id"), "ssn", "fraud"), "rings")
    # a large ring is counted by ssn first, so that no task gathers its records
    by_ssn = placed.groupBy("ring_id", "ssn").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("bad"))
    totals = by_ssn.groupBy("ring_id").agg(F.sum("n").alias("ring_records"), F.count("ssn").alias("ring_ssns"),
                                           F.sum("bad").alias("ring_frauds"))
    return placed.select("record", "ring_id").join(totals, "ring_id").select(
        "record", "ring_id", "ring_records", "ring_ssns", "ring_frauds")


def link_identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of all applications, whatever their date; copies of a record count once and placeholders never link."""
    rows = read_table(spark, data_dir, "applications").select(
        "record", "ssn", "homephone", "address", "zip5", "fraud").dropDuplicates(["record"])
    listed = read_table(spark, data_dir, "placeholder_values").select("field", "value")
    return identity_rings(written(without_placeholders(rows, listed), "ring-values"))
