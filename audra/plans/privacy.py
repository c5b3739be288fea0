"""Privacy jobs: erasure, proof of erasure, replays of erased subjects, access-log reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT
from audra.functions.columns import utc_date
from audra.operators import privacy as P
from audra.sources.bronze import QUARANTINE, BronzeStore
from audra.sources.tables import BRONZE_TABLES, read_table


def forget_subjects(spark: SparkSession, store: BronzeStore, requests: DataFrame, log_path: str, invocation_id: str) -> tuple[DataFrame, list[str]]:
    """Erase the requested subjects from bronze and from the quarantine, and append the erasure log.

    The log holds the subject key, the earliest request, the rows removed from the
    bronze tables and the run id, and no other personal data.  A second run removes
    nothing more.  Returns this run's log, and earlier versions that another process
    made and that must still be deleted.
    """
    log = P.erasure_log(store.read_all(), requests).withColumn("invocation_id", F.lit(invocation_id))
    log.write.mode("append").parquet(log_path)  # from here on, the stream keeps the subjects out
    left = []
    for name in (*BRONZE_TABLES, QUARANTINE):
        old = store.rewrite(name, lambda rows: P.without_subjects(rows, P.subjects(requests)))
        left += [f"{store.table(name).path}/versions/{version}" for version in old]
    return spark.read.parquet(log_path).where(F.col("invocation_id") == invocation_id).drop("invocation_id"), left


def erasure_residue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each bronze table that still refer to a requested person (empty after erasure)."""
    tables = {t: read_table(spark, data_dir, t) for t in BRONZE_TABLES}
    return P.residue(tables, read_table(spark, data_dir, "erasure_requests"))


def erased_subject_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that would bring an erased person back after the request."""
    return P.replays_of_erased(read_table(spark, data_dir, "cdc_messages"), read_table(spark, data_dir, "erasure_requests"))


def recent_access_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest entries of the build access log."""
    return P.recent(read_table(spark, data_dir, "access_log"), 5)


def recent_pii_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest build runs that exposed personal data."""
    return P.recent(read_table(spark, data_dir, "access_log"), 5, only_exposed=True)


def access_review(log: DataFrame, pii_roles: Collection[str]) -> DataFrame:
    """Per month and role, the runs that exposed personal data, contradicted the role's rights, or do not say.

    Entries stored twice count once; roles are compared exactly, and a null role has no rights.
    """
    exposed, allowed = F.col("pii_exposees"), F.coalesce(F.col("role_courant").isin(list(pii_roles)), F.lit(False))
    month = F.trunc(utc_date("executed_at"), "month").alias("mois")
    return log.distinct().groupBy(month, "role_courant").agg(
        F.count(F.lit(1)).alias("nb_executions"),
        F.count_if(exposed).alias("nb_pii_exposees"),
        F.count_if(exposed != allowed).alias("nb_incoherences"),
        F.count_if(exposed.isNull()).alias("nb_inconnues"),
    )


def pii_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who saw personal data in each month, and which runs exposed them against the rules."""
    return access_review(read_table(spark, data_dir, "access_log"), DEFAULT_CONTRACT.pii_roles)


def append_access(spark: SparkSession, log_path: str, invocation_id: str, executed_at: dt.datetime, command: str, role: str, nodes: int, pii_roles) -> DataFrame:
    """Append one run to the access log at ``log_path`` and return the log as read after."""
    P.log_access(log_path, P.access_row(spark, invocation_id, executed_at, command, role, nodes, pii_roles))
    return spark.read.schema(P.ACCESS_LOG_DDL).parquet(log_path)


# Reference SQL (DuckDB dialect) for the privacy reports.
ERASURE_RESIDUE_CHECK_SQL = """
WITH k AS (SELECT DISTINCT upper(trim(numero_individu, ' ')) AS key FROM erasure_requests),
rows AS (
  SELECT 'bronze_person' AS table_name, upper(trim(numero_individu, ' ')) AS key FROM bronze_person
  UNION ALL SELECT 'bronze_membership', upper(trim(numero_individu, ' ')) FROM bronze_membership
  UNION ALL SELECT 'bronze_permit', upper(trim(numero_individu, ' ')) FROM bronze_permit
  UNION ALL SELECT 'bronze_payment', upper(trim(numero_individu, ' ')) FROM bronze_payment)
SELECT table_name, key AS numero_individu, count(*) AS row_count FROM rows JOIN k USING (key) GROUP BY ALL
"""

RECENT_ACCESS_ENTRIES_SQL = """
SELECT * FROM access_log ORDER BY executed_at DESC, invocation_id DESC LIMIT 5
"""

RECENT_PII_EXPOSURES_SQL = """
SELECT * FROM access_log WHERE pii_exposees ORDER BY executed_at DESC, invocation_id DESC LIMIT 5
"""

PII_ACCESS_REVIEW_SQL = """
WITH l AS (SELECT DISTINCT *, coalesce(role_courant IN ('gestionnaire_dossier', 'dpo', 'auditeur'), false) AS allowed FROM access_log)
SELECT CAST(date_trunc('month', executed_at) AS DATE) AS mois, role_courant, count(*) AS nb_executions,
       count(*) FILTER (WHERE pii_exposees) AS nb_pii_exposees,
       count(*) FILTER (WHERE pii_exposees <> allowed) AS nb_incoherences,
       count(*) FILTER (WHERE pii_exposees IS NULL) AS nb_inconnues
FROM l GROUP BY ALL
"""
