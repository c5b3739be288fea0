"""Latest version per business key.

Bronze tables receive the same key several times (batch copy and change
stream, updates, replays, retried batches).  Silver keeps one whole row per key:
the greatest by ``order_by`` and then by every remaining column left to right,
NULLs lowest, so the choice is a total order and does not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audra.functions.columns import surrogate_key
from audra.sources.bronze import POSITION

TRACE_ORDER = ("_ingested_at", "_batch_id")


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = TRACE_ORDER) -> DataFrame:
    """One row per ``keys`` (NULLs equal each other): the greatest version.

    A ranked window keeps the first row per key; Spark drops lower ranks before
    the shuffle as well, so a key with many versions shrinks on the map side.
    """
    keys = list(keys)
    ranked = [*order_by, *(c for c in df.columns if c not in keys and c not in order_by)]
    newest = Window.partitionBy(*keys).orderBy(*(F.desc_nulls_last(c) for c in ranked))
    return df.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").select(*df.columns)


def standardize_entity(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = TRACE_ORDER,
    sk_cols: Sequence[str] | None = None,
    marker: str = "_dbt_utils_surrogate_key_null_",
) -> DataFrame:
    """Latest row per key with its surrogate key ``sk_id`` as first column.

    Rows of the change stream carry their place in the topic and rank above
    all batch copies, among each other by that place.
    """
    if POSITION in df.columns:
        order_by = (POSITION, *order_by)
    latest = dedup_latest(df, keys, order_by)
    sk = surrogate_key(*(sk_cols or keys), marker=marker)
    return latest.select(sk.alias("sk_id"), *latest.columns)
