"""Permit history jobs: replayed snapshots, status transitions and as-of lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, UTC
from audra.functions.columns import utc_midnight
from audra.operators.history import replay_history, transitions
from audra.operators.temporal import attach_profile, distinct_points
from audra.plans.silver import stage_payments
from audra.sources.tables import read_table

PERMIT_TRACKED = ("permis", "date_debut", "date_fin")
PERMIT_CARRIED = ("numero_individu",)
# Snapshot schedule: every four hours from here to the contract's ``as_of``.
FIRST_RUN = dt.datetime(2025, 1, 1, 4, 0, tzinfo=UTC)


def permit_history(bronze_permit: DataFrame, first_run: dt.datetime = FIRST_RUN, last_run: dt.datetime = DEFAULT_CONTRACT.as_of_ts) -> DataFrame:
    """Full type-2 permit history (id, numero_individu, permis, date_debut, date_fin, valid_from, valid_to)."""
    return replay_history(bronze_permit, "id", PERMIT_TRACKED, PERMIT_CARRIED, first_run, last_run, 4)


def permit_transitions(history: DataFrame) -> DataFrame:
    """Each change of permit type along a permit's history."""
    return transitions(history, "id", "permis", "numero_individu")


def permit_as_of_payment(payments: DataFrame, history: DataFrame, points_from: DataFrame | None = None) -> DataFrame:
    """For each payment, the permit version on record at midnight UTC of its payment day.

    Among matching versions of the person, the greatest ``date_debut`` (NULLs
    lowest) then the greatest id wins.  Resolved per distinct (person, day)
    and joined back, so a heavily paid person does not land in one task;
    ``points_from`` may be any superset of the payments' (person, day) pairs.
    """
    pts = distinct_points(payments if points_from is None else points_from, "numero_individu", "date_prestation").where(
        F.col("numero_individu").isNotNull() & F.col("date_prestation").isNotNull()
    )
    h = history.select(
        F.col("numero_individu").alias("_p"),
        F.col("id").alias("_id"),
        "permis",
        "date_debut",
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    moment = utc_midnight("date_prestation")
    cond = (F.col("numero_individu") == F.col("_p")) & (F.col("_from") <= moment) & (F.col("_to").isNull() | (moment < F.col("_to")))
    best = pts.join(h, cond, "inner").groupBy("numero_individu", "date_prestation").agg(
        F.max(F.struct("date_debut", "_id", "permis", "_from")).alias("_b")
    )
    prof = best.select(
        "numero_individu",
        "date_prestation",
        F.col("_b._id").alias("permit_id"),
        F.col("_b.permis").alias("permis"),
        F.col("_b._from").alias("permit_valid_from"),
    )
    joined = attach_profile(payments.select("id", "numero_individu", "date_prestation"), prof, "numero_individu", "date_prestation")
    return joined.select("id", "numero_individu", "date_prestation", "permit_id", "permis", "permit_valid_from")


# ---- jobs over a data folder -------------------------------------------------


def permit_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 permit history replayed over every 4-hourly snapshot run of the ingestion period."""
    return permit_history(read_table(spark, data_dir, "bronze_permit"))


def permit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of permit type between consecutive versions of the replayed history."""
    return permit_transitions(permit_history(read_table(spark, data_dir, "bronze_permit")))


def permit_at_payment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each silver payment, the permit version on record at midnight UTC of its payment day."""
    raw = read_table(spark, data_dir, "bronze_payment")
    return permit_as_of_payment(stage_payments(raw), permit_history(read_table(spark, data_dir, "bronze_permit")), points_from=raw)
