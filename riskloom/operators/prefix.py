"""Keyed prefix sums over a (day, phase, position) order, safe for hot keys.

Every trailing-window feature in this library reduces to one question: for a
query point, what is the sum of some event deltas over all points of the same
key that come at or before it?  A plain window ``partitionBy(key).orderBy(...)``
answers it but sends every row of a key to one task, and one placeholder ssn may
hold a third of all rows.  This operator splits the order into groups of bounded
size and sums in two levels:

1. Points are grouped by (key, day, phase, bucket) with bucket = position div
   ``record_bucket``; no group holds more than ``record_bucket`` record
   positions, whatever the key's size.
2. Group totals (partial aggregation before the shuffle, one row per group) get
   an exclusive running sum per key ordered by (day, phase, bucket).  Even the
   hottest key contributes only one row per (day, bucket) to this window.
3. Points at record positions are hash-partitioned by their group, and inside
   each group a running sum ordered by position (RANGE frame: points at the same
   position see each other) is added to the group's offset.

Only step 3 moves full rows through a shuffle; start-of-day events take part
in the offsets only, since no query shares their group.  Position ties are peers: an event at the same position as a
query counts for that query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RECORD_BUCKET = 1 << 20
START_OF_DAY = 0   # phase of events that apply from the start of a day
AT_RECORD = 1      # phase of points located at a record position


def keyed_prefix_sums(
    points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    payload: Sequence[str] = ("record",),
    record_bucket: int = DEFAULT_RECORD_BUCKET,
) -> DataFrame:
    """Inclusive prefix sums of ``measures`` per key for the query points.

    ``points`` must hold ``keys``, ``day`` (int), ``phase`` (0/1), ``pos``
    (non-negative long), ``is_query`` (boolean), ``measures`` and ``payload``.
    Returns the query points as ``keys + payload + measures`` where each measure
    is the sum over points with the same key and (day, phase, pos) <= the
    query's.
    """
    keys, measures, payload = list(keys), list(measures), list(payload)
    grp = keys + ["day", "phase", "_bkt"]
    pts = points.withColumn("_bkt", F.expr(f"pos div {int(record_bucket)}"))

    # group totals with map-side partial aggregation: only one row per group is shuffled
    group_totals = pts.groupBy(*grp).agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy(*keys).orderBy("day", "phase", "_bkt").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = group_totals.select(
        *grp, *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in measures])

    # start-of-day events never share a group with a query, they only move offsets;
    # full rows are shuffled once, by the bounded group
    at_records = pts.where(F.col("phase") == AT_RECORD).repartition(*grp)
    within = Window.partitionBy(*grp).orderBy("pos")
    local = (at_records.select(*grp, "is_query", *payload,
                               *[F.sum(m).over(within).alias(f"_loc_{m}") for m in measures])
                       .where(F.col("is_query")))

    joined = local.join(offsets, grp, "inner")
    return joined.select(
        *keys, *payload,
        *[(F.col(f"_off_{m}") + F.col(f"_loc_{m}")).cast("long").alias(m) for m in measures])
