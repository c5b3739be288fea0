"""Privacy: access logging, erasure of data subjects and proof of erasure.

A subject key is a requested person key trimmed of spaces and upper-cased;
rows of any table belong to the subject when their own key, normalised the
same way, equals it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.functions.columns import utc_timestamp
from audra.sources import cdc

ACCESS_LOG_DDL = "invocation_id string, executed_at timestamp, commande string, role_courant string, pii_exposees boolean, nb_noeuds int"


def normalised_key(c: str = "numero_individu") -> Column:
    return F.upper(F.trim(F.col(c)))


def subjects(requests: DataFrame) -> DataFrame:
    """One row per subject key with its earliest request time."""
    return requests.groupBy(normalised_key().alias("numero_individu")).agg(F.min("requested_at").alias("requested_at"))


def rows_per_subject(table: DataFrame, subject_keys: DataFrame) -> DataFrame:
    """(numero_individu, row_count) of a table's rows belonging to each subject.

    Rows are counted per normalised key first (combined map-side), so a key
    that holds a large share of the table is a single row before the join.
    """
    per_key = table.groupBy(normalised_key().alias("numero_individu")).agg(F.count(F.lit(1)).alias("row_count"))
    return per_key.join(subject_keys.select("numero_individu"), "numero_individu", "inner")


def residue(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """(table_name, numero_individu, row_count) of rows still referring to a requested person."""
    keys = subjects(requests)
    out = None
    for name, df in tables.items():
        part = rows_per_subject(df, keys).select(F.lit(name).alias("table_name"), "numero_individu", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def without_subjects(table: DataFrame, subject_keys: DataFrame) -> DataFrame:
    """The table minus every row belonging to a subject (anti-join on the normalised key)."""
    keys = subject_keys.select(F.col("numero_individu").alias("_erased"))
    return table.join(keys, normalised_key() == F.col("_erased"), "left_anti")


def erasure_log(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """One row per subject: key, earliest request and rows removed across the tables (0 if none)."""
    keys = subjects(requests)
    removed = residue(tables, requests).groupBy("numero_individu").agg(F.sum("row_count").alias("rows_removed"))
    return keys.join(removed, "numero_individu", "left").select(
        "numero_individu", "requested_at", F.coalesce(F.col("rows_removed"), F.lit(0)).cast("bigint").alias("rows_removed")
    )


def replays_of_erased(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Change messages that would bring an erased subject back after the request."""
    env = cdc.envelope(cdc.parse(messages)).where(F.col("_after").isNotNull())
    person = F.try_variant_get(F.col("_after"), "$.numero_individu", "string")
    rows = env.select("topic", "partition", "offset", "timestamp", F.upper(F.trim(person)).alias("_key")).where(F.col("_key").isNotNull())
    keys = subjects(requests)
    j = rows.join(keys, rows["_key"] == keys["numero_individu"], "inner").where(F.col("timestamp") > F.col("requested_at"))
    return j.select("topic", "partition", "offset", F.col("_key").alias("numero_individu"))


def access_row(spark: SparkSession, invocation_id: str, executed_at: dt.datetime, command: str, role: str, nodes: int, pii_roles) -> DataFrame:
    """One access-log row; personal data count as exposed exactly for the allowed roles."""
    exposed = role in tuple(pii_roles)
    row = spark.createDataFrame([(invocation_id, command, role, exposed, nodes)], "invocation_id string, commande string, role_courant string, pii_exposees boolean, nb_noeuds int")
    return row.select("invocation_id", utc_timestamp(executed_at).alias("executed_at"), "commande", "role_courant", "pii_exposees", "nb_noeuds")


def log_access(log_path: str, row: DataFrame) -> None:
    """Append to the access log; the log is never updated or truncated."""
    row.write.mode("append").parquet(log_path)


def recent(log: DataFrame, k: int = 5, only_exposed: bool = False) -> DataFrame:
    """The ``k`` latest log entries (executed_at, then invocation_id, descending)."""
    rows = log.where(F.col("pii_exposees")) if only_exposed else log
    return rows.orderBy(F.desc("executed_at"), F.desc("invocation_id")).limit(k)
