"""Readers for the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BRONZE_TABLES = ("bronze_person", "bronze_membership", "bronze_permit", "bronze_payment")

# Source columns of each bronze table, in order, without the trace columns.
SOURCE_COLUMNS = {
    "bronze_person": ("id", "numero_individu", "nom", "prenom", "email", "navs", "sexe", "date_naissance", "date_deces"),
    "bronze_membership": ("id", "numero_dossier", "numero_individu", "date_debut", "date_fin"),
    "bronze_permit": ("id", "numero_individu", "permis", "date_debut", "date_fin"),
    "bronze_payment": (
        "id",
        "numero_individu",
        "type_prestation",
        "montant_prestation",
        "date_debut_prestation",
        "date_fin_prestation",
        "date_prestation",
    ),
}
TRACE_COLUMNS = ("_ingested_at", "_source_system", "_batch_id")

# Declared types of the bronze tables, used for CSV loads and stream decoding.
BRONZE_DDL = {
    "bronze_person": "id BIGINT, numero_individu STRING, nom STRING, prenom STRING, email STRING, navs STRING, "
    "sexe STRING, date_naissance DATE, date_deces DATE",
    "bronze_membership": "id BIGINT, numero_dossier STRING, numero_individu STRING, date_debut DATE, date_fin DATE",
    "bronze_permit": "id BIGINT, numero_individu STRING, permis STRING, date_debut DATE, date_fin DATE",
    "bronze_payment": "id STRING, numero_individu STRING, type_prestation STRING, montant_prestation DECIMAL(12,2), "
    "date_debut_prestation DATE, date_fin_prestation DATE, date_prestation DATE",
}
TRACE_DDL = "_ingested_at TIMESTAMP, _source_system STRING, _batch_id STRING"


def bronze_ddl(table: str) -> str:
    return f"{BRONZE_DDL[table]}, {TRACE_DDL}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Bronze:
    """The four raw tables as both ingestion channels append them."""

    person: DataFrame
    membership: DataFrame
    permit: DataFrame
    payment: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "bronze_person": self.person,
            "bronze_membership": self.membership,
            "bronze_permit": self.permit,
            "bronze_payment": self.payment,
        }


def read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """The four bronze tables of a folder."""
    return Bronze(*(read_table(spark, data_dir, t) for t in BRONZE_TABLES))
