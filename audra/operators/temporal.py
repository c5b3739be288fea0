"""Temporal joins: periods that contain a day, and periods that overlap.

Payments meet periods (memberships, permits, coverage) through a range
condition on a person key.  Joining every payment to the periods would send all
payments of a heavily paid person (a collective placeholder account can hold a
large share of them) to one task.  Instead, :func:`day_profile` works on the
distinct (person, day) points, which are bounded by the number of calendar
days per person; callers join the result back on the composite (person, day)
key, which spreads a hot person over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_points(facts: DataFrame, key: str, at: str) -> DataFrame:
    """Distinct (key, day) pairs of ``facts``; de-duplicated map-side before the shuffle."""
    return facts.select(key, at).distinct()


def day_profile(
    points: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    aggs: Sequence[Column],
    point_cols: Sequence[str] = (),
) -> DataFrame:
    """For each (key, day) point, aggregates over the periods of that key containing the day.

    ``points`` must hold each (key, day) once.  ``periods`` columns other than
    ``key`` are prefixed with ``p_`` for the aggregates.  Points without any
    containing period keep one row whose aggregates see only NULL period
    columns (``count`` gives 0).  A NULL key or day contains nothing.
    """
    renamed = periods.select(F.col(key).alias("_p_key"), *[F.col(c).alias(f"p_{c}") for c in periods.columns if c != key])
    ps, pe = F.col(f"p_{start}"), F.col(f"p_{end}")
    in_period = F.col(at).between(ps, pe)
    joined = points.join(renamed, (F.col(key) == F.col("_p_key")) & in_period, "left")
    return joined.groupBy(key, at, *point_cols).agg(*aggs)


def latest_before(points: DataFrame, starts: DataFrame, key: str, at: str, start: str, value: str) -> DataFrame:
    """For each (key, day) point, the ``value`` of the key's latest start on or before the day; ties go to the greatest.

    One ordered pass per key over its days and distinct starts, both bounded by
    the calendar.  Points before every start, and a latest start without a value, give NULL.
    """
    begun = starts.where(F.col(key).isNotNull() & F.col(start).isNotNull()).groupBy(key, F.col(start).alias(at)).agg(F.struct(F.max(value).alias(value)).alias("_begun"))
    days = points.select(key, at, F.lit(None).cast(begun.schema["_begun"].dataType).alias("_begun"), F.lit(True).alias("_asked"))
    passed = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = days.unionByName(begun.withColumn("_asked", F.lit(False)))
    return both.withColumn("_last", F.last("_begun", ignorenulls=True).over(passed)).where("_asked").select(key, at, F.col(f"_last.{value}").alias(value))


def attach_profile(facts: DataFrame, profile: DataFrame, key: str, at: str) -> DataFrame:
    """Left-join a (key, day) profile back to the facts, NULL keys matching NULL keys."""
    prof = profile.withColumnRenamed(key, "_k").withColumnRenamed(at, "_d")
    cond = F.col(key).eqNullSafe(F.col("_k")) & F.col(at).eqNullSafe(F.col("_d"))
    return facts.join(prof, cond, "left").drop("_k", "_d")


def attribute_period(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    value: str,
    out: str,
    points_from: DataFrame | None = None,
) -> DataFrame:
    """As-of attribution: the ``value`` of the period containing ``at`` with the latest start.

    Ties on the start go to the greatest ``value``; no period gives NULL, and a
    fact never fans out.  ``points_from`` may be any cheaper superset of the
    facts' (key, day) pairs.
    """
    pts = distinct_points(facts if points_from is None else points_from, key, at)
    # Unmatched points carry a struct of NULLs, which every real match outranks.
    best = F.max(F.struct(F.col(f"p_{start}"), F.col(f"p_{value}")))
    prof = day_profile(pts, periods.select(key, start, end, value), key, at, start, end, [best.getField(f"p_{value}").alias(out)])
    return attach_profile(facts, prof, key, at)


def flag_covered(facts: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str, out: str) -> DataFrame:
    """Range semi-join as a boolean: some period of the key contains ``at``; never NULL."""
    pts = distinct_points(facts, key, at)
    prof = day_profile(pts, periods.select(key, start, end), key, at, start, end, [(F.count(f"p_{start}") > 0).alias(out)])
    return attach_profile(facts, prof, key, at).withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def overlapping_periods(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Ordered pairs of rows with one key whose periods overlap.

    Pairs (a, b) with ``a.start < b.start <= a.end``: a shared day overlaps,
    equal starts are never paired, nested periods pair, and identical-looking
    pairs are all returned.  Output columns: key, periode_a_debut,
    periode_a_fin, periode_b_debut, periode_b_fin.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(start).isNotNull())
    a = rows.select(key, F.col(start).alias("periode_a_debut"), F.col(end).alias("periode_a_fin"))
    b = rows.select(F.col(key).alias("_k"), F.col(start).alias("periode_b_debut"), F.col(end).alias("periode_b_fin"))
    overlap = (F.col("periode_a_debut") < F.col("periode_b_debut")) & (F.col("periode_a_fin") >= F.col("periode_b_debut"))
    return a.join(b, (F.col(key) == F.col("_k")) & overlap).drop("_k")


def count_overlapping(df: DataFrame, key: str, start: str, end: str, out: str) -> DataFrame:
    """One row: the number of pairs that :func:`overlapping_periods` would return, counted without making them.

    Each start meets the periods of its key that began on an earlier day and have not
    ended before it; running sums over the key's days tell how many these are.
    """
    lasting = F.coalesce(F.col(start) <= F.col(end), F.lit(False)).cast("long")
    zero = F.lit(0).cast("long")
    marks = F.array(
        F.struct(F.col(start).alias("_day"), F.lit(1).cast("long").alias("_starts"), lasting.alias("_begun"), zero.alias("_ended")),
        F.struct(F.col(end).alias("_day"), zero.alias("_starts"), zero.alias("_begun"), lasting.alias("_ended")),
    )
    days = df.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(key, F.inline(marks)).where(F.col("_day").isNotNull())
    days = days.groupBy(key, "_day").agg(*(F.sum(c).alias(c) for c in ("_starts", "_begun", "_ended")))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    open_periods = F.sum(F.col("_begun") - F.col("_ended")).over(before)
    return days.select((F.col("_starts") * open_periods).alias("_pairs")).agg(F.coalesce(F.sum("_pairs"), zero).alias(out))


def overlap_counts(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Add how many other periods of the same keys each period overlaps, and where its chain of overlaps begins.

    A shared day overlaps; equal periods do too.  Rows with a null key or bound, or a
    reversed period, are left out.  No pairs are made: starts and ends are
    counted per day, and running sums over the days tell how many periods have begun
    by one's end and ended before its start.  A key brings as many days to its
    window as the calendar has, however many periods it holds.
    """
    rows = df.where(F.col(start) <= F.col(end)).dropna(subset=list(keys))
    marks = F.array(*(F.struct(F.col(day).alias("_day"), F.lit(s).alias("_s"), F.lit(1 - s).alias("_e")) for day, s in ((start, 1), (end, 0))))
    days = rows.select(*keys, F.inline(marks)).groupBy(*keys, "_day").agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    along = Window.partitionBy(*keys).orderBy("_day")
    begun, ended = F.sum("_s").over(along), F.sum("_e").over(along) - F.col("_e")
    days = days.select(*keys, "_day", "_s", begun.alias("_begun"), ended.alias("_ended"))
    # A chain begins where no earlier period reaches.
    first = F.when((F.col("_s") > 0) & (F.col("_begun") - F.col("_s") == F.col("_ended")), F.col("_day"))
    days = days.withColumn("chain_start", F.last(first, ignorenulls=True).over(along))
    at_start = days.select(*keys, F.col("_day").alias(start), "_ended", "chain_start")
    at_end = days.select(*keys, F.col("_day").alias(end), "_begun")
    joined = rows.join(at_start, [*keys, start]).join(at_end, [*keys, end])
    return joined.select(*df.columns, (F.col("_begun") - F.col("_ended") - 1).alias("overlaps"), "chain_start")


def covered_gaps(periods: DataFrame, key: str, start: str, end: str, first: str, last: str) -> DataFrame:
    """Longest runs of days between a key's periods that none of them covers: key, ``first`` and ``last`` day.

    Reversed periods and those with a null bound or key cover nothing.  Of periods
    that start on one day only the longest counts, so a key brings at most one row per day.
    """
    rows = periods.where(F.col(key).isNotNull() & (F.col(start) <= F.col(end))).groupBy(key, start).agg(F.max(end).alias(end))
    before = F.max(end).over(Window.partitionBy(key).orderBy(start).rowsBetween(Window.unboundedPreceding, -1))
    gaps = rows.withColumn("_reached", before).where(F.datediff(start, "_reached") > 1)
    return gaps.select(key, F.date_add("_reached", 1).alias(first), F.date_sub(start, 1).alias(last))
