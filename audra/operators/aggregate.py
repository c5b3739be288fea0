"""Grouped aggregates and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audra.functions.columns import first_of_month


def repeated_in_month(df: DataFrame, key: str, at: str, out: str) -> DataFrame:
    """(key, month) groups holding more than one row, with the row count; NULLs form groups."""
    counted = df.groupBy(key, first_of_month(at).alias("mois")).agg(F.count(F.lit(1)).alias(out))
    return counted.where(F.col(out) > 1)


def largest_groups(df: DataFrame, group: str, member: str, k: int, out: str = "nb_membres") -> DataFrame:
    """The ``k`` groups with the most distinct non-NULL members; ties by group ascending.

    The distinct count is a two-level aggregation and the top-k is taken per
    partition before the final merge (``TakeOrderedAndProject``), so only
    ``k`` rows per partition ever meet.
    """
    counted = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.countDistinct(member).alias(out))
    top = counted.orderBy(F.desc(out), F.asc(group)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(out), F.asc(group)))
    return top.select(rank.alias("rang"), group, out)


def next_point(points: DataFrame, key: str, at: str, out: str) -> DataFrame:
    """For each distinct (key, day), the next later day of the same key (NULL if none).

    Works on distinct points, whose number per key is bounded by the calendar,
    so the per-key window never holds all rows of a heavily used key.
    """
    pts = points.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at).distinct()
    w = Window.partitionBy(key).orderBy(at)
    return pts.withColumn(out, F.lead(at).over(w))
