"""Data-quality checks.  Each returns its violations as a DataFrame; no rows means pass.

Checks over several tables are built as one conditional aggregation per input
table (one scan each), then unioned; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audra.functions.columns import utc_date


def _as_text(c: Column) -> Column:
    """Value as text: dates as YYYY-MM-DD, booleans as true/false."""
    return c.cast("string")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zeros included, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("r")
    ).select("r.*")


def check_unique(df: DataFrame, col: str, table: str) -> DataFrame:
    """Non-NULL values seen more than once: (table_name, column_name, value, occurrences)."""
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), _as_text(F.col(col)).alias("value"), "occurrences"
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str], table: str, width: int = 3) -> DataFrame:
    """Repeated key combinations (NULLs equal): table_name, key_1..key_<width>, occurrences."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    keys = [_as_text(F.col(c)).alias(f"key_{i + 1}") for i, c in enumerate(cols)]
    keys += [F.lit(None).cast("string").alias(f"key_{i + 1}") for i in range(len(cols), width)]
    return counted.select(F.lit(table).alias("table_name"), *keys, "occurrences")


def check_accepted_values(df: DataFrame, col: str, values: Iterable, table: str) -> DataFrame:
    """One row per offending non-NULL value with its row count."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    counted = bad.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), _as_text(F.col(col)).alias("value"), "row_count"
    )


def unexpected_flags(df: DataFrame, expected: dict[str, bool], table: str) -> DataFrame:
    """As :func:`check_accepted_values` for boolean columns with one accepted value each, all in one scan."""
    counts = df.agg(*(F.count_if(F.col(c) != F.lit(v)).alias(c) for c, v in expected.items()))
    rows = (F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(str(not v).lower()).alias("value"), F.col(c).alias("row_count")) for c, v in expected.items())
    return counts.select(F.inline(F.array(*rows))).where("row_count > 0")


def check_in_domain(df: DataFrame, col: str, domain: Iterable[str]) -> DataFrame:
    """Rows whose non-NULL value lies outside the domain (exact, case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(domain)))


def check_range(df: DataFrame, col: str, lo, strict: bool = True) -> DataFrame:
    """Rows whose non-NULL value is not above ``lo`` (or below it when not strict)."""
    c = F.col(col)
    ok = (c > F.lit(lo)) if strict else (c >= F.lit(lo))
    return df.where(c.isNotNull() & ~ok)


def row_count_check(counts: dict[str, DataFrame], minimums: dict[str, int]) -> DataFrame:
    """(table_name, row_count, minimum, is_failing) per table; an empty table fails."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(minimums[name]).cast("bigint").alias("minimum")
        )
        for name, df in counts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_failing", F.col("row_count") < F.col("minimum"))


def freshness(tables: dict[str, DataFrame], ts: str, as_of: dt.datetime, warn_hours: float, error_hours: float) -> DataFrame:
    """Age of the newest stamp per table, graded pass / warn / error; no stamp is an error."""
    parts = [df.agg(F.max(ts).alias("max_ingested_at")).select(F.lit(name).alias("table_name"), "max_ingested_at") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("max_ingested_at")) / F.lit(3_600_000_000.0)
    out = out.withColumn("age_hours", age.cast("double"))
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error")
    )
    return out.withColumn("status", status)


def volume_anomalies(df: DataFrame, ts: str, dims: Sequence[str] = (), history: int = 14, z: float = 3.0) -> DataFrame:
    """Days whose row count departs from the previous ``history`` days, per ``dims``.

    Daily counts per UTC day (NULL stamps ignored) over the whole range from
    the first to the last day with rows, the same range for every dimension
    value, missing days counting 0.  A day is judged when ``history`` earlier
    days exist.  Anomalous when the sample standard deviation is positive and
    ``|count - mean| > z * sd``, or when it is zero and the count differs from
    the mean.  The day grid is generated per dimension value with
    ``sequence``; its size is bounded by the calendar, not by the data.
    """
    dims = list(dims)
    daily = df.where(F.col(ts).isNotNull()).groupBy(*dims, utc_date(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    keys = daily.select(*dims).distinct() if dims else daily.agg(F.count(F.lit(1)))
    grid = keys.select(*dims, F.explode(F.sequence(first, last)).alias("day"))
    counts = daily.select(*[F.col(d).alias(f"_c_{d}") for d in dims], F.col("day").alias("_c_day"), "n")
    cond = F.col("day") == F.col("_c_day")
    for d in dims:
        cond = cond & F.col(d).eqNullSafe(F.col(f"_c_{d}"))
    filled = grid.join(counts, cond, "left").select(*dims, "day", F.coalesce(F.col("n"), F.lit(0)).alias("row_count"))
    w = Window.partitionBy(*dims).orderBy("day").rowsBetween(-history, -1)
    stats = filled.select(
        *dims,
        "day",
        "row_count",
        F.count(F.lit(1)).over(w).alias("_n_prev"),
        F.avg("row_count").over(w).alias("mean_prev"),
        F.stddev_samp("row_count").over(w).alias("stddev_prev"),
    ).where(F.col("_n_prev") == history)
    anomalous = F.when(F.col("stddev_prev") > 0, F.abs(F.col("row_count") - F.col("mean_prev")) > F.lit(z) * F.col("stddev_prev")).otherwise(
        F.col("row_count") != F.col("mean_prev")
    )
    zcol = F.when(F.col("stddev_prev") > 0, (F.col("row_count") - F.col("mean_prev")) / F.col("stddev_prev"))
    return stats.where(anomalous).select(*dims, "day", F.col("row_count").cast("bigint"), "mean_prev", "stddev_prev", zcol.alias("z"))


def distinct_captures(inventory: DataFrame) -> DataFrame:
    """One row per (run, layer, table, column); a capture stored twice counts once."""
    return inventory.groupBy("run_id", "layer", "table_name", "column_name").agg(
        F.min("captured_at").alias("captured_at"), F.max("data_type").alias("data_type")
    )


def schema_drift(inventory: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive captures (ordered by time).

    Each capture is compared with the one just before it; the comparison is a
    full outer join keyed by (later run, layer, table, column).
    """
    cols = distinct_captures(inventory)
    runs = inventory.groupBy("run_id").agg(F.min("captured_at").alias("captured_at"))
    w = Window.orderBy("captured_at", "run_id")
    runs = runs.withColumn("prev_run", F.lag("run_id").over(w))
    now = cols.join(runs.select("run_id", "prev_run", F.col("captured_at").alias("_at")), "run_id").where(F.col("prev_run").isNotNull())
    now = now.select("run_id", "_at", "layer", "table_name", "column_name", F.col("data_type").alias("new_type"))
    nxt = runs.where(F.col("prev_run").isNotNull()).select(F.col("prev_run").alias("_prev"), F.col("run_id").alias("_next"), F.col("captured_at").alias("_next_at"))
    before = cols.join(nxt, cols["run_id"] == nxt["_prev"]).select(
        F.col("_next").alias("run_id"), F.col("_next_at").alias("_at"), "layer", "table_name", "column_name", F.col("data_type").alias("old_type")
    )
    keys = ["run_id", "layer", "table_name", "column_name"]
    j = now.alias("n").join(before.alias("b"), keys, "full_outer")
    change = F.when(F.col("b.old_type").isNull(), "added").when(F.col("n.new_type").isNull(), "removed").when(
        F.col("n.new_type") != F.col("b.old_type"), "retyped"
    )
    return j.select(
        "run_id",
        F.coalesce(F.col("n._at"), F.col("b._at")).alias("captured_at"),
        "layer",
        "table_name",
        "column_name",
        change.alias("change"),
        F.col("b.old_type").alias("old_type"),
        F.col("n.new_type").alias("new_type"),
    ).where(F.col("change").isNotNull())


def schema_contract(inventory: DataFrame, layer: str, table: str, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Per capture of one table, each column that departs from the declared (name, type) list.

    The declaration is attached to every capture with ``explode`` (bounded by
    the declaration size), then fully outer-joined with the captured columns.
    """
    rows = distinct_captures(inventory.where((F.col("layer") == layer) & (F.col("table_name") == table)))
    runs = rows.groupBy("run_id").agg(F.min("captured_at").alias("captured_at"))
    decl = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("expected_type")) for n, t in declared])
    expected = runs.select("run_id", F.explode(decl).alias("d")).select("run_id", "d.*")
    actual = rows.select("run_id", "column_name", F.col("data_type").alias("actual_type"))
    j = expected.join(actual, ["run_id", "column_name"], "full_outer").join(runs, "run_id")
    diff = ~F.col("expected_type").eqNullSafe(F.col("actual_type"))
    return j.where(diff).select("run_id", "captured_at", "column_name", "expected_type", "actual_type")


def forbidden_columns(inventory: DataFrame, layer: str, names: Iterable[str]) -> DataFrame:
    """(run_id, captured_at, table_name, column_name) of forbidden names, ignoring case."""
    lowered = [n.lower() for n in names]
    rows = inventory.where((F.col("layer") == layer) & F.lower("column_name").isin(lowered))
    return rows.groupBy("run_id", "table_name", "column_name").agg(F.min("captured_at").alias("captured_at")).select(
        "run_id", "captured_at", "table_name", "column_name"
    )


def orphans(child: DataFrame, parent: DataFrame, key: str, out: str = "nb_prestations") -> DataFrame:
    """Count of child rows per key unknown to the parent; a NULL key counts as unknown.

    Children are counted per key first (combined map-side), so a key holding
    many rows is one row by the time it meets the parent.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    known = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, per_key[key] == known[key], "left_anti")


def reconcile_counts(source: DataFrame, target: DataFrame, tolerance: float) -> DataFrame:
    """One row: both counts, the loss and whether it exceeds ``tolerance`` of the source."""
    # Both counts come from one aggregation over a union of markers: no join.
    marks = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    both = marks.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("nb_bronze"), F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("nb_gold"))
    lost = F.col("nb_bronze") - F.col("nb_gold")
    return both.select(
        "nb_bronze",
        "nb_gold",
        lost.alias("lignes_perdues"),
        F.when(F.col("nb_bronze") > 0, lost / F.col("nb_bronze")).cast("double").alias("loss_ratio"),
        (lost > F.lit(tolerance) * F.col("nb_bronze")).alias("is_failing"),
    )
