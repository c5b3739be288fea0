"""Type-2 (system-time) history of slowly changing rows.

A snapshot run compares the current state of each key with its open version:
a new key opens a version, a change in a tracked column closes the open
version and opens another, other columns never trigger one, and vanished
keys stay open.  :func:`scd2_snapshot` applies one run to a stored history;
:func:`replay_history` derives the history of a whole series of periodic runs
in one pass, without iterating over the runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audra.functions.columns import utc_timestamp
from audra.operators.dedup import dedup_latest


def state_at(bronze: DataFrame, key: Sequence[str], at: dt.datetime, ts: str = "_ingested_at") -> DataFrame:
    """Per key, the latest row ingested strictly before ``at`` (NULL stamps never count)."""
    return dedup_latest(bronze.where(F.col(ts) < utc_timestamp(at)), key)


def _changed(a: str, b: str, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def scd2_snapshot(history: DataFrame, current: DataFrame, key: str, check_cols: Sequence[str], at: dt.datetime) -> DataFrame:
    """Apply one snapshot run at ``at`` to ``history`` (columns of ``current`` plus valid_from, valid_to).

    Closed versions pass through untouched; open versions are fully outer
    joined to the current state on the key.  Rerunning the same snapshot
    changes nothing.
    """
    cols = [c for c in current.columns]
    at_col = utc_timestamp(at)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    j = open_.alias("h").join(current.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "full_outer")
    has_h = F.col(f"h.{key}").isNotNull()
    has_c = F.col(f"c.{key}").isNotNull()
    changed = has_h & has_c & _changed("h", "c", check_cols)
    keep_open = j.where(has_h & ~changed).select(*[F.col(f"h.{c}").alias(c) for c in cols], F.col("h.valid_from"), F.col("h.valid_to"))
    close = j.where(changed).select(*[F.col(f"h.{c}").alias(c) for c in cols], F.col("h.valid_from"), at_col.alias("valid_to"))
    opened = j.where(has_c & (~has_h | changed)).select(
        *[F.col(f"c.{c}").alias(c) for c in cols], at_col.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    return closed.select(*cols, "valid_from", "valid_to").unionByName(keep_open).unionByName(close).unionByName(opened)


def open_history(current: DataFrame, at: dt.datetime) -> DataFrame:
    """A history holding one open version per row of ``current``, valid from ``at``."""
    return current.withColumn("valid_from", utc_timestamp(at)).withColumn("valid_to", F.lit(None).cast("timestamp"))


def replay_history(
    bronze: DataFrame,
    key: str,
    check_cols: Sequence[str],
    carried_cols: Sequence[str],
    first_run: dt.datetime,
    last_run: dt.datetime,
    every_hours: int = 4,
    ts: str = "_ingested_at",
) -> DataFrame:
    """History produced by snapshot runs every ``every_hours`` from ``first_run`` to ``last_run``.

    A row becomes visible at the first run strictly after its stamp (runs
    before ``first_run`` are folded into it).  Because versions are ranked by
    stamp first, the state of a key at a run is the greatest row among those
    that became visible at the latest run that saw any; so states are computed
    per (key, run) with one aggregation, and versions open where the tracked
    columns differ from the previous state (window per key, ordered by run).
    Carried columns keep the value they had when their version opened.
    """
    step = every_hours * 3600
    lo = int(first_run.timestamp())
    hi = int(last_run.timestamp())
    secs = F.unix_seconds(F.col(ts))
    run = F.greatest(F.floor(secs / step) * step + step, F.lit(lo))
    rows = bronze.where(F.col(ts).isNotNull()).withColumn("_run", run).where(F.col("_run") <= hi)
    rest = [c for c in bronze.columns if c not in (key, ts, "_batch_id")]
    state = rows.groupBy(key, "_run").agg(F.max(F.struct(F.col(ts), F.col("_batch_id"), *[F.col(c) for c in rest])).alias("_s"))
    state = state.select(key, "_run", *[F.col(f"_s.{c}").alias(c) for c in list(check_cols) + [c for c in carried_cols if c not in check_cols]])
    w = Window.partitionBy(key).orderBy("_run")
    prev = [F.lag(c).over(w).alias(f"_prev_{c}") for c in check_cols]
    first = F.row_number().over(w) == 1
    flagged = state.select("*", first.alias("_first"), *prev)
    change = F.col("_first")
    for c in check_cols:
        change = change | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    versions = flagged.where(change).withColumn("valid_from", F.timestamp_seconds("_run"))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
    out = [key] + [c for c in carried_cols if c != key] + [c for c in check_cols if c not in carried_cols]
    return versions.select(*out, "valid_from", "valid_to")


def transitions(history: DataFrame, key: str, col: str, carried: str) -> DataFrame:
    """Each change of ``col`` between consecutive versions of a key (NULL counts as a value)."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = history.select(key, carried, col, "valid_from", F.lag(col).over(w).alias("_from"), (F.row_number().over(w) > 1).alias("_has_prev"))
    return prev.where(F.col("_has_prev") & ~F.col("_from").eqNullSafe(F.col(col))).select(
        key, carried, F.col("_from").alias(f"from_{col}"), F.col(col).alias(f"to_{col}"), F.col("valid_from").alias("changed_at")
    )
