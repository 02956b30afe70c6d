"""The velocity feature table, the exact-size train / test / out-of-time split, and
feature ranking by two-sample Kolmogorov-Smirnov distance.

The feature table (130 velocity columns for base rows with a readable dob) is
built once per session and data folder and written to the shared checkpoint
folder; later jobs read it back.  It is wide, so jobs on it avoid moving its rows: the columns
of the base that they need are stored with the features, and a row's split is told from its record.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.evaluation import count_values, safe_div, two_sample_ks
from riskloom.operators.imputation import neutralise_placeholders
from riskloom.operators.ranking import running_sums
from riskloom.operators.velocity import velocity_family
from riskloom.session import work_path, write_table, written
from riskloom.sources.tables import base_applications, read_table, table_version

# key families bound into the feature table, in column order
FEATURE_FAMILIES = ("ssn", "name", "address", "zip", "homephone")
SPLIT_SEED = 1
OOT_SHARE = 0.82
TRAIN_SHARE = 0.8
BASE_COLUMNS = ("app_date", "ssn", "homephone")  # stored with the features

_FEATURE_TABLES: dict[tuple[str, str], str] = {}


def build_feature_table(base: DataFrame) -> DataFrame:
    """record, fraud, ``BASE_COLUMNS`` and the 130 velocity features for base rows whose dob is readable.

    Families are written one after the other, so the disks hold the shuffle of one at a time.
    """
    out = base.where(F.col("dob").isNotNull()).select("record", "fraud", *BASE_COLUMNS)
    for fam in FEATURE_FAMILIES:
        family = written(velocity_family(base, fam), f"velocity-{fam}")
        out = out.join(family.hint("merge"), "record", "left")  # small as a file, but too large in memory to broadcast
    return out


def features_with_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with ``BASE_COLUMNS``."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir))
    path = _FEATURE_TABLES.get(key)
    if path is None:
        path = work_path(spark, "velocity-features")
        write_table(build_feature_table(base_applications(spark, data_dir)), path)
        _FEATURE_TABLES[key] = path
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_with_base(spark, data_dir).drop(*BASE_COLUMNS)


def feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("record", "fraud", *BASE_COLUMNS)]


def velocity_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir)


def neutralised_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with placeholder identities neutralised, for model inputs.

    Rows whose ssn (homephone) is listed in ``placeholder_values`` get every
    same_ssn_* (same_homephone_*) feature replaced by that feature's mean over
    rows with a present, unlisted ssn (homephone); other columns are unchanged.
    Columns: record, fraud and the 130 features as double.
    """
    features = features_with_base(spark, data_dir)
    names = feature_names(features)
    families = {key: [c for c in names if c.startswith(f"same_{key}_")] for key in ("ssn", "homephone")}
    listed = read_table(spark, data_dir, "placeholder_values").select("field", "value")
    neutral = neutralise_placeholders(features, families, listed)
    return neutral.select("record", "fraud", *[F.col(c).cast("double") for c in names])


class SplitBounds(NamedTuple):
    """Where the out-of-time records begin, and the last train row in the seeded order (None: no train rows)."""

    cut: int | None
    last_place: int | None
    last_record: int | None


def _place(seed: int) -> Column:
    """A row's place in a uniform order that is the same on every run."""
    return F.xxhash64(F.lit(seed), F.col("record"))


def split_bounds(features: DataFrame, seed: int = SPLIT_SEED) -> SplitBounds:
    """Bounds of an exact split: oot for record >= floor(0.82 max record); of the other m rows exactly
    round-half-even(0.8 m) are train.

    Rows are counted by the first bits of their place, and only those with the bits of the last train
    row are put in order.
    """
    cut = features.agg(F.floor(F.max("record") * F.lit(OOT_SHARE))).first()[0]
    slot = F.shiftright("_place", 48)
    in_time = features.where(F.col("record") < cut).select("record", _place(seed).alias("_place"))
    slots = in_time.groupBy(slot.alias("slot")).count().orderBy("slot").collect()  # at most 65,536
    left = round(TRAIN_SHARE * sum(n for _, n in slots))   # Python rounds half to even
    for at, n in slots:
        if 0 < left <= n:
            last = in_time.where(slot == at).orderBy("_place", "record").offset(left - 1).first()
            return SplitBounds(cut, last["_place"], last["record"])
        left -= n
    return SplitBounds(cut, None, None)


def split_column(bounds: SplitBounds, seed: int = SPLIT_SEED) -> Column:
    """train, test or oot, told from the record alone."""
    place = _place(seed)
    train = (place < bounds.last_place) | ((place == bounds.last_place) & (F.col("record") <= bounds.last_record))
    return F.when(F.col("record") >= bounds.cut, "oot").when(train, "train").otherwise("test")


def assign_splits(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """record -> split, by :func:`split_bounds`."""
    return features.select("record", split_column(split_bounds(features, seed), seed).alias("split"))


_SPLITS: dict[tuple[str, str], SplitBounds] = {}


def features_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with a ``split`` column."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir))
    features = feature_table(spark, data_dir)
    if key not in _SPLITS:
        _SPLITS[key] = split_bounds(features)
    return features.withColumn("split", split_column(_SPLITS[key]))


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_by_split(spark, data_dir).select("record", "split")


def split_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train, test, oot and train+test feature tables; return (record, split)."""
    out_dir = out_dir or work_path(spark, "split-datasets")
    for name, splits in {"train": ["train"], "test": ["test"], "oot": ["oot"], "train_test": ["train", "test"]}.items():
        write_table(split_rows(spark, data_dir, *splits).drop("split"), os.path.join(out_dir, name), "overwrite")
    return split_table(spark, data_dir)


def split_rows(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Feature rows of the given splits, with a ``split`` column."""
    return features_by_split(spark, data_dir).where(F.col("split").isin(*names))


def value_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir, "train")
    counts = count_values(train, feature_names(feature_table(spark, data_dir)), "fraud")
    return counts.groupBy("feature", "value").agg(*[
        F.sum(F.when(F.col("fraud") == label, F.col("n")).otherwise(0)).alias(name) for label, name in ((0, "n_good"), (1, "n_bad"))])


def ks_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features ranked by two-sample KS distance (x 100) between fraud and non-fraud train rows."""
    train = split_rows(spark, data_dir, "train")
    names = feature_names(feature_table(spark, data_dir))
    ks = two_sample_ks(count_values(train, names, "fraud"), ["feature"], "value", "fraud", "n")
    all_features = spark.createDataFrame([(n,) for n in names], "feature string")
    ks = all_features.join(ks, "feature", "left")
    order = Window.orderBy(F.desc_nulls_last("ks"), F.asc("feature"))   # one row per feature
    return ks.select("feature", "ks", F.row_number().over(order).cast("int").alias("rank"))


def feature_drift(rows: DataFrame, names: list[str]) -> DataFrame:
    """How far each feature's values of each month are from those of the baseline.

    ``rows`` has the features and ``month``, null for the baseline.  Returns feature, month,
    baseline_rows and recent_rows (where the feature is known), and the Kolmogorov-Smirnov distance in
    per cent; null if either has none.  Rows are counted by value first; the counts of the baseline are
    then compared with every month's.
    """
    months = [r["month"] for r in rows.where("month IS NOT NULL").select("month").distinct().collect()]
    counts = count_values(rows, names, "month")
    every = F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>"))
    none = F.lit(0).cast("long")
    both = (counts.where("month IS NULL").select("feature", every.alias("month"), "value", F.col("n").alias("old"), none.alias("new"))
            .union(counts.where("month IS NOT NULL").select("feature", "month", "value", none, "n")))
    upto = running_sums(both.groupBy("feature", "month", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")),
                        ["value"], ["feature", "month"], ["old", "new"])
    totals = upto.groupBy("feature", "month").agg(F.sum("old").alias("baseline_rows"), F.sum("new").alias("recent_rows"))
    apart = F.abs(safe_div(F.col("cum_new"), F.col("recent_rows")) - safe_div(F.col("cum_old"), F.col("baseline_rows")))
    found = upto.join(totals, ["feature", "month"]).groupBy("feature", "month", "baseline_rows", "recent_rows").agg(
        F.max(100 * apart).alias("ks"))
    grid = rows.sparkSession.createDataFrame([(n, m) for n in names for m in months], "feature string, month date")
    return grid.join(found, ["feature", "month"], "left").select(
        "feature", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("baseline_rows", "recent_rows")], "ks")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every velocity feature, in each month after those the model was fitted on, from the rows it was fitted on."""
    features = features_with_base(spark, data_dir)
    cut = features.agg(F.floor(F.max("record") * F.lit(OOT_SHARE))).first()[0]
    month = F.when(F.col("record") >= cut, F.trunc("app_date", "month"))
    return feature_drift(features.withColumn("month", month), feature_names(features))


def ks_feature_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         drop_top: int = 5, keep: int = 45, select: int = 30) -> DataFrame:
    """Drop the ``drop_top`` strongest features, keep the next ``keep`` (renumbered), mark the top ``select``.

    Writes ``names/`` (the kept names with rank) and ``training/`` (record,
    fraud and the kept features of train rows).
    """
    out_dir = out_dir or work_path(spark, "ks-selection")
    ranked = ks_rank(spark, data_dir)
    kept = ranked.where((F.col("rank") > drop_top) & (F.col("rank") <= drop_top + keep)).select(
        "feature", "ks", (F.col("rank") - drop_top).cast("int").alias("rank"))
    kept = kept.withColumn("selected", F.col("rank") <= select)
    write_table(kept, os.path.join(out_dir, "names"), "overwrite")
    kept = spark.read.parquet(os.path.join(out_dir, "names"))
    names = [r["feature"] for r in kept.orderBy("rank").collect()]
    write_table(split_rows(spark, data_dir, "train").select("record", "fraud", *names), os.path.join(out_dir, "training"),
                "overwrite")
    return kept


_SELECTED: dict[tuple[str, str], list[str]] = {}


def selected_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The 30 selected feature names in rank order (a short name list held on the driver)."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir))
    if key not in _SELECTED:
        kept = ks_feature_selection(spark, data_dir)
        _SELECTED[key] = [r["feature"] for r in kept.where("selected").orderBy("rank").collect()]
    return _SELECTED[key]
