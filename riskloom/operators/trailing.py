"""Trailing-window counts, sums and distinct counts of many keys at once, in one sort.

A task gets all rows of the keys dealt to it, ordered by (key, day, record).  The window of a row is
then a run of neighbouring rows, and neither end of it ever moves back:

* a count is the length of the run, a sum the difference of two running sums;
* a row brings a new value into a window if the row before it with that value lies outside.  The
  windows for which this holds are again neighbours, so a +1 at the first and a -1 after the last
  give all distinct counts by one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each different value, -1 for null."""
    codes = column.combine_chunks().dictionary_encode()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    return codes.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _first_of_run(*columns: np.ndarray) -> np.ndarray:
    """For each row, the first row of its run of rows that are equal in ``columns``."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(changed)[np.cumsum(changed) - 1]


def _distinct(key: np.ndarray, value: np.ndarray, seen_from: np.ndarray, starts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Distinct values in the windows of all rows; ``seen_from`` is the first row whose window reaches each row."""
    n = len(key)
    known = np.flatnonzero(value >= 0)
    pair = key[known] * (value.max(initial=0) + 1) + value[known]
    by_pair = np.argsort(pair, kind="stable")
    rows, pair = known[by_pair], pair[by_pair]
    again = np.flatnonzero(pair[1:] == pair[:-1]) + 1
    found = []
    for start in starts:
        left_by = np.cumsum(np.bincount(start, minlength=n))  # the first row whose window starts after each row
        first = seen_from[rows]
        first[again] = np.maximum(first[again], left_by[rows[again - 1]])
        last = np.maximum(left_by[rows], first)
        found.append(np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1))[:n])
    return found


def window_features(keys: Sequence[str], windows: Sequence[int], total: str | None, total_names: Sequence[str],
                    distinct_names: dict[str, Sequence[str]], same_day_all: bool,
                    kept: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """A function from all rows of some keys to their features.

    Rows have ``keys``, ``day``, ``record``, the column ``total`` to sum over each window (None: count
    rows) and a column for each name in ``distinct_names``.  Columns in ``kept`` are passed on.
    """

    def features(rows: pa.Table) -> pa.Table:
        key = np.zeros(rows.num_rows, dtype=np.int64)
        for name in keys:
            part = _codes(rows[name])
            key = np.unique(key * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
        day, record = (rows[c].to_numpy().astype(np.int64) for c in ("day", "record"))
        order = np.lexsort((record, day, key))
        key, day, record = key[order], day[order], record[order]
        # a row sees those at its own position, or all of its day
        seen_from = _first_of_run(key, day) if same_day_all else _first_of_run(key, day, record)
        end = np.searchsorted(seen_from, seen_from, side="right")
        day = day - day.min()
        span = int(day.max()) + 1
        at = key * span + day
        starts = [np.searchsorted(at, key * span + np.maximum(day - (w - 1), 0)) for w in windows]

        out = {c: rows[c].take(pa.array(order)) for c in kept}
        if total_names:
            if total is None:
                upto = np.arange(len(key) + 1)
            else:
                value = rows[total].fill_null(0).to_numpy().astype(np.int64)[order]
                upto = np.concatenate(([0], np.cumsum(value)))
            out |= {name: upto[end] - upto[start] for name, start in zip(total_names, starts)}
        for label, names in distinct_names.items():
            value = _codes(rows[label])[order]
            out |= dict(zip(names, _distinct(key, value, seen_from, starts)))
        return pa.table(out)

    return features
