"""Identity-velocity features over trailing day windows, without self-joins.

For an application a and window w, the window holds the rows b with the same
non-null key and (b.day, b.record) <= (a.day, a.record) and a.day - b.day <= w-1
(a included).  Keys are dealt to groups of about ``GROUP_ROWS`` rows, and one shuffle
of the few columns needed brings a group's rows together (see
:mod:`riskloom.operators.trailing`).  Keys with more than ``record_bucket`` rows, such
as a default ssn, are too large for one task.  Their features are built on
:func:`keyed_prefix_sums`:

* counts / sums: every row adds its value at its own position and the per-day
  total is taken away again at the start of day + w;
* distinct counts (event sweep): occurrences of an attribute value are first
  collapsed to one row per (key, value, day) holding the first record of that
  day; the value is "present" from its first record on a day until the start of
  day + w, and overlapping presence intervals of consecutive days are merged, so
  the running sum of +1/-1 events is the number of distinct values in the window;
* ``same_day_all`` distinct counts (full names): presence starts at the start of
  the day, so later records of the same day count too.

Rows with a null key part get null features.  All windows of a family are built
in one pass (one measure column per window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.identity import attribute
from riskloom.operators.prefix import AT_RECORD, DEFAULT_RECORD_BUCKET, START_OF_DAY, keyed_prefix_sums
from riskloom.operators.trailing import window_features

WINDOWS = (1, 3, 7, 14, 30)
FULLNAME_WINDOWS = (3, 7, 14, 21, 28)
GROUP_ROWS = 1 << 17  # rows of many keys that a task handles at once
KEY_SLOTS = 1 << 16  # keys are first counted together in so many slots

# key family -> key columns
KEY_FAMILIES = {
    "ssn": ["ssn"],
    "name": ["firstname", "lastname"],
    "dbname": ["firstname", "lastname", "dob"],
    "homephone": ["homephone"],
    "zip": ["zip5"],
    "address": ["address"],
}

# key family -> attributes whose distinct values are counted
DISTINCT_ATTRIBUTES = {
    "ssn": ["address", "phone", "bdname", "zipname"],
    "name": ["address", "zip", "bd", "ssn", "phone"],
    "dbname": ["address", "zip", "ssn", "phone"],
    "homephone": ["address", "zip", "bdname", "ssnname"],
    "zip": ["address", "phone", "bdname", "ssnname"],
    "address": ["zip", "phone", "bdname", "ssnname"],
}


def _key_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _with_null_keys(base: DataFrame, keys: Sequence[str], result: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Append the rows whose key has a null part, with null features."""
    missing = base.where(~_key_present(keys)).select(
        "record", *[F.lit(None).cast("long").alias(c) for c in cols])
    return result.select("record", *cols).unionByName(missing)


def _split_by_size(keyed: DataFrame, keys: Sequence[str], most: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Rows of keys with at most ``most`` rows, those of larger keys (None without any), and the number of all rows.

    Only keys in slots with more than ``most`` rows are counted one by one, so few counts are shuffled.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))
    sizes = keyed.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    full, rows = sizes.agg(F.collect_list(F.when(F.col("n") > most, F.col("slot"))), F.sum("n")).first()
    if not full:
        return keyed, None, rows or 0
    large = keyed.where(slot.isin(full)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select(*keys)
    found = large.collect()  # fewer than rows / most
    if not found:
        return keyed, None, rows
    large = F.broadcast(keyed.sparkSession.createDataFrame(found, large.schema))
    return keyed.join(large, list(keys), "left_anti"), keyed.join(large, list(keys), "left_semi"), rows


def _in_groups(keyed: DataFrame, keys: Sequence[str], rows: int, columns: Sequence[Column], features, schema: str) -> DataFrame:
    """Apply ``features`` to all rows of some keys at a time."""
    group = F.pmod(F.xxhash64(*keys), F.lit(1 + rows // GROUP_ROWS)).cast("int")
    return keyed.select(*keys, "day", "record", *columns, group.alias("_group")).groupBy("_group").applyInArrow(features, schema)


def windowed_sums(
    base: DataFrame,
    keys: Sequence[str],
    value: Column | None,
    names: Sequence[str],
    windows: Sequence[int] = WINDOWS,
    subtract_own: bool = True,
    record_bucket: int = DEFAULT_RECORD_BUCKET,
) -> DataFrame:
    """Per row, the sum of ``value`` (count when ``value`` is None) over each trailing window.

    With ``subtract_own`` the row's own value is taken away (``count - 1``).
    Returns ``record`` + one long column per window named by ``names``.
    """
    keys, names = list(keys), list(names)
    keyed = base.where(_key_present(keys))
    own = F.lit(1).cast("long") if value is None else value.cast("long")
    small, large, rows = _split_by_size(keyed, keys, record_bucket)
    features = window_features(keys, windows, None if value is None else "_own", names, {}, False, ["record", "_own"])
    sums = _in_groups(small, keys, rows, [own.alias("_own")], features,
                      ", ".join(["record long", "_own long", *[f"`{n}` long" for n in names]]))
    if large is not None:
        sums = sums.unionByName(_large_key_sums(large, keys, own, names, windows, record_bucket))
    taken = F.col("_own") if subtract_own else F.lit(0)
    return _with_null_keys(base, keys, sums.select("record", *[(F.col(n) - taken).alias(n) for n in names]), names)


def _large_key_sums(keyed: DataFrame, keys: list[str], value: Column, names: Sequence[str], windows: Sequence[int],
                    record_bucket: int) -> DataFrame:
    """record, _own and the sums over each window, for keys too large for one task."""
    keyed = keyed.select(*keys, "day", "record", value.alias("_v"))
    ms = [f"_m{i}" for i in range(len(windows))]

    rows = keyed.select(
        *keys, "day", F.lit(AT_RECORD).alias("phase"), F.col("record").alias("pos"),
        F.lit(True).alias("is_query"), "record", F.col("_v").alias("_own"),
        *[F.col("_v").alias(m) for m in ms])

    per_day = keyed.groupBy(*keys, "day").agg(F.sum("_v").alias("_t"))
    ends = per_day.select(*keys, F.explode(F.array(*[
        F.struct((F.col("day") + w).alias("d"), F.lit(i).alias("i")) for i, w in enumerate(windows)
    ])).alias("_e"), "_t")
    ends = ends.select(
        *keys, F.col("_e.d").alias("day"), F.lit(START_OF_DAY).alias("phase"), F.lit(0).cast("long").alias("pos"),
        F.lit(False).alias("is_query"), F.lit(None).cast("long").alias("record"), F.lit(None).cast("long").alias("_own"),
        *[F.when(F.col("_e.i") == i, -F.col("_t")).otherwise(F.lit(0)).cast("long").alias(m) for i, m in enumerate(ms)])

    sums = keyed_prefix_sums(rows.unionByName(ends), keys, ms, payload=["record", "_own"],
                             record_bucket=record_bucket)
    return sums.select("record", "_own", *[F.col(m).alias(n) for m, n in zip(ms, names)])


def windowed_distinct(
    base: DataFrame,
    keys: Sequence[str],
    attributes: dict[str, Column],
    names: dict[str, Sequence[str]],
    windows: Sequence[int] = WINDOWS,
    same_day_all: bool = False,
    record_bucket: int = DEFAULT_RECORD_BUCKET,
    count_names: Sequence[str] | None = None,
) -> DataFrame:
    """Per row and attribute, distinct non-null attribute values in each trailing window, minus 1.

    ``attributes`` maps an attribute label to its value expression (cast to text);
    ``names[label]`` gives the output column per window.  With ``same_day_all``
    every row of the query's day counts (later records too).  With
    ``count_names`` the same pass also returns the same-key row counts minus 1
    (one name per window), sharing the shuffle and sorts.
    """
    keys = list(keys)
    keyed = base.where(_key_present(keys))
    columns = [*(count_names or []), *[n for label in attributes for n in names[label]]]
    small, large, rows = _split_by_size(keyed, keys, record_bucket)
    values = {f"_v_{label}": value.cast("string") for label, value in attributes.items()}
    features = window_features(keys, windows, None, count_names or [], {f"_v_{label}": names[label] for label in attributes},
                               same_day_all, ["record"])
    found = _in_groups(small, keys, rows, [v.alias(n) for n, v in values.items()], features,
                       ", ".join(["record long", *[f"`{n}` long" for n in columns]]))
    if large is not None:
        found = found.unionByName(_large_key_distinct(large, keys, attributes, names, windows, same_day_all, record_bucket,
                                                      count_names))
    return _with_null_keys(base, keys, found.select("record", *[(F.col(n) - 1).alias(n) for n in columns]), columns)


def _large_key_distinct(keyed: DataFrame, keys: list[str], attributes: dict[str, Column], names: dict[str, Sequence[str]],
                        windows: Sequence[int], same_day_all: bool, record_bucket: int,
                        count_names: Sequence[str] | None) -> DataFrame:
    """record and the numbers of distinct values (and of rows), for keys too large for one task."""
    labels = list(attributes)
    occurrences = keyed.select(*keys, "day", "record", F.explode(F.array(*[
        F.struct(F.lit(lab).alias("a"), attributes[lab].cast("string").alias("v")) for lab in labels
    ])).alias("_av")).select(*keys, "day", "record", F.col("_av.a").alias("_a"), F.col("_av.v").alias("_val"))
    occurrences = occurrences.where(F.col("_val").isNotNull())
    first_of_day = occurrences.groupBy(*keys, "_a", "_val", "day").agg(F.min("record").alias("_r0"))

    by_value = Window.partitionBy(*keys, "_a", "_val").orderBy("day")
    runs = (first_of_day.withColumn("_prev", F.lag("day").over(by_value))
                        .withColumn("_next", F.lead("day").over(by_value)))

    start_phase = START_OF_DAY if same_day_all else AT_RECORD
    start_pos = F.lit(0).cast("long") if same_day_all else F.col("_r0")
    starts = F.struct(
        F.col("day").alias("d"), F.lit(start_phase).alias("ph"), start_pos.alias("p"),
        *[F.when(F.col("_prev").isNull() | (F.col("_prev") + w <= F.col("day")), 1).otherwise(0).alias(f"s{i}")
          for i, w in enumerate(windows)])
    ends = [F.struct(
        (F.col("day") + w).alias("d"), F.lit(START_OF_DAY).alias("ph"), F.lit(0).cast("long").alias("p"),
        *[(F.when(F.col("_next").isNull() | (F.col("_next") >= F.col("day") + w), -1).otherwise(0)
           if j == i else F.lit(0)).alias(f"s{j}") for j in range(len(windows))])
        for i, w in enumerate(windows)]
    ev = runs.select(*keys, "_a", F.explode(F.array(starts, *ends)).alias("_e"))
    ms = [f"_m_{lab}_{i}" for lab in labels for i in range(len(windows))]
    nonzero = F.lit(False)
    for i in range(len(windows)):
        nonzero = nonzero | (F.col(f"_e.s{i}") != 0)
    events = ev.where(nonzero).select(
        *keys, F.col("_e.d").alias("day"), F.col("_e.ph").alias("phase"), F.col("_e.p").alias("pos"),
        F.lit(False).alias("is_query"), F.lit(None).cast("long").alias("record"),
        *[F.when(F.col("_a") == lab, F.col(f"_e.s{i}")).otherwise(0).cast("long").alias(f"_m_{lab}_{i}")
          for lab in labels for i in range(len(windows))])

    cs = [f"_c{i}" for i in range(len(windows))] if count_names else []
    events = events.select("*", *[F.lit(0).cast("long").alias(c) for c in cs])
    queries = keyed.select(
        *keys, "day", F.lit(AT_RECORD).alias("phase"), F.col("record").alias("pos"),
        F.lit(True).alias("is_query"), "record", *[F.lit(0).cast("long").alias(m) for m in ms],
        *[F.lit(1).cast("long").alias(c) for c in cs])
    points = queries.unionByName(events)
    if count_names:
        per_day = keyed.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("_t"))
        ends = per_day.select(*keys, "_t", F.explode(F.array(*[
            F.struct((F.col("day") + w).alias("d"), F.lit(i).alias("i")) for i, w in enumerate(windows)
        ])).alias("_e"))
        ends = ends.select(
            *keys, F.col("_e.d").alias("day"), F.lit(START_OF_DAY).alias("phase"), F.lit(0).cast("long").alias("pos"),
            F.lit(False).alias("is_query"), F.lit(None).cast("long").alias("record"),
            *[F.lit(0).cast("long").alias(m) for m in ms],
            *[F.when(F.col("_e.i") == i, -F.col("_t")).otherwise(F.lit(0)).cast("long").alias(c)
              for i, c in enumerate(cs)])
        points = points.unionByName(ends)

    sums = keyed_prefix_sums(points, keys, ms + cs, payload=["record"], record_bucket=record_bucket)
    return sums.select("record", *[F.col(c).alias(n) for c, n in zip(cs, count_names or [])],
                       *[F.col(f"_m_{lab}_{i}").alias(name) for lab in labels for i, name in enumerate(names[lab])])


def days_since_previous(base: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Days since the previous row of the same key in (day, record) order; 0 for a same-day
    earlier record, null for the first row of a key or a null key.

    Built from a per-(key, day) table (first record of the day, previous day with
    rows) joined back on (key, day): a key contributes one row per day to the
    window, and the join's skew is split by AQE.
    """
    keys = list(keys)
    keyed = base.where(_key_present(keys)).select(*keys, "day", "record")
    per_day = keyed.groupBy(*keys, "day").agg(F.min("record").alias("_first"))
    per_day = per_day.withColumn("_prev_day", F.lag("day").over(Window.partitionBy(*keys).orderBy("day")))
    joined = keyed.join(per_day, keys + ["day"], "inner")
    value = F.when(F.col("record") > F.col("_first"), F.lit(0)).otherwise(F.col("day") - F.col("_prev_day"))
    result = joined.select("record", value.cast("int").alias(name))
    missing = base.where(~_key_present(keys)).select("record", F.lit(None).cast("int").alias(name))
    return result.unionByName(missing)


def distinct_attribute_names(family: str, windows: Sequence[int] = WINDOWS) -> dict[str, list[str]]:
    return {a: [f"same_{family}_diff_{a}_{w}" for w in windows] for a in DISTINCT_ATTRIBUTES[family]}


def count_names(family: str, windows: Sequence[int] = WINDOWS) -> list[str]:
    return [f"same_{family}_{w}" for w in windows]


def velocity_counts(base: DataFrame, family: str, record_bucket: int = DEFAULT_RECORD_BUCKET) -> DataFrame:
    return windowed_sums(base, KEY_FAMILIES[family], None, count_names(family), record_bucket=record_bucket)


def velocity_distinct(base: DataFrame, family: str, record_bucket: int = DEFAULT_RECORD_BUCKET) -> DataFrame:
    attrs = {a: attribute(a) for a in DISTINCT_ATTRIBUTES[family]}
    return windowed_distinct(base, KEY_FAMILIES[family], attrs, distinct_attribute_names(family),
                             record_bucket=record_bucket)


def velocity_family(base: DataFrame, family: str, record_bucket: int = DEFAULT_RECORD_BUCKET) -> DataFrame:
    """Counts and distinct counts of one key family in a single pass: record + 25 or 30 columns."""
    attrs = {a: attribute(a) for a in DISTINCT_ATTRIBUTES[family]}
    return windowed_distinct(base, KEY_FAMILIES[family], attrs, distinct_attribute_names(family),
                             record_bucket=record_bucket, count_names=count_names(family))


def confirmed_label_counts(
    base: DataFrame,
    verdicts: DataFrame,
    keys: Sequence[str],
    window: int,
    name: str,
    time_bucket_micros: int = 1 << 26,
) -> DataFrame:
    """Per row a, window rows b != a whose latest verdict known when a arrived says fraud.

    ``verdicts`` holds (feedback_id, record, fraud, reported_at); b's status at
    time t is the fraud flag of its latest verdict with reported_at <= t (ties by
    larger feedback_id), 0 without one.  Each status change of b becomes an event
    at its report time, copied to every query day it can reach: b.day itself
    (for rows that arrived after b, i.e. later records of the same day, because
    record numbers follow arrival) and b.day + 1 .. b.day + window - 1.  A sweep
    per (key, query day) ordered by arrival time then sums the events at or
    before each query's arrival.  Events grow by ``window`` copies per verdict
    change, never by pairs of applications; hot keys are split into
    (key, day, arrival-time bucket) groups by :func:`keyed_prefix_sums`.
    """
    keys = list(keys)
    keyed = base.where(_key_present(keys)).select(
        *keys, "day", "record", F.unix_micros(F.col("received_at")).alias("_t"))
    latest_first = Window.partitionBy("record").orderBy("reported_at", "feedback_id")
    changes = (verdicts.select("record", "feedback_id", "reported_at", F.col("fraud").cast("long").alias("_f"))
               .withColumn("_d", F.col("_f") - F.coalesce(F.lag("_f").over(latest_first), F.lit(0)))
               .where(F.col("_d") != 0)
               .select("record", F.unix_micros(F.col("reported_at")).alias("_te"), "_d"))
    ev = changes.join(keyed, "record", "inner")
    same_day = ev.select(*keys, F.col("day").alias("_qday"),
                         F.greatest(F.col("_te"), F.col("_t") + 1).alias("pos"), "_d")
    later_days = ev.where(F.lit(window) > 1).select(
        *keys, F.explode(F.sequence(F.col("day") + 1, F.col("day") + (window - 1))).alias("_qday"),
        F.col("_te").alias("pos"), "_d")
    events = same_day.unionByName(later_days).select(
        *keys, "_qday", F.lit(0).alias("day"), F.lit(AT_RECORD).alias("phase"), "pos",
        F.lit(False).alias("is_query"), F.lit(None).cast("long").alias("record"), F.col("_d").alias("_m"))
    queries = keyed.select(
        *keys, F.col("day").alias("_qday"), F.lit(0).alias("day"), F.lit(AT_RECORD).alias("phase"),
        F.col("_t").alias("pos"), F.lit(True).alias("is_query"), "record", F.lit(0).cast("long").alias("_m"))
    sums = keyed_prefix_sums(queries.unionByName(events), keys + ["_qday"], ["_m"], payload=["record"],
                             record_bucket=time_bucket_micros)
    return _with_null_keys(base, keys, sums.select("record", F.col("_m").alias(name)), [name])
