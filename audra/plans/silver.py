"""Silver layer: one row per business key, standardised, flagged and masked.

Each ``stage_*`` function takes a bronze DataFrame and the contract and returns
the silver DataFrame lazily; the ``*_table`` functions read the bronze tables
of a data folder first.  Invalid values are flagged, never dropped.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.functions import columns as C
from audra.operators.dedup import standardize_entity
from audra.sources.tables import read_table

PERSON_KEY = ("numero_individu",)
MEMBERSHIP_KEY = ("numero_dossier", "numero_individu", "date_debut")
PERMIT_KEY = ("numero_individu", "permis", "date_debut")
PAYMENT_KEY = ("id",)

# Table and column descriptions stored with the silver layer.
DESCRIPTIONS = {
    "silver_persons": (
        "Silver person: latest version per person key, personal columns masked for the default role.",
        {
            "sk_id": "MD5 surrogate key of numero_individu",
            "sexe_normalise": "Sex label recoded from the raw code",
            "age_calcule": "Completed years at the build date",
            "is_dates_coherentes": "False when death precedes birth, birth is in the future or before the floor",
            "is_navs_valide": "National id matches the contract pattern (checked before masking)",
        },
    ),
    "silver_memberships": (
        "Silver membership: latest version per (household, person, start).",
        {
            "sk_id": "MD5 surrogate key of the household, person and start",
            "date_fin_normalisee": "End date, open periods closed at the far-future sentinel",
            "is_actif": "No end, or an end on or after the build date",
        },
    ),
    "silver_permits": (
        "Silver permit: latest version per (person, permit, start); invalid permits are kept and flagged.",
        {
            "sk_id": "MD5 surrogate key of the person, permit and start",
            "date_fin_normalisee": "End date, open periods closed at the far-future sentinel",
            "is_actif": "No end, or an end on or after the build date",
            "is_permis_valide": "Permit type in the contract domain (exact case)",
        },
    ),
    "silver_payments": (
        "Silver payment: latest version per payment id with type-domain and cap flags.",
        {
            "sk_id": "MD5 surrogate key of the payment id",
            "is_type_valide": "Payment type in the contract domain (exact case)",
            "is_montant_suspect": "Amount strictly above the cap of its type",
        },
    ),
    "coverage_periods": (
        "Coverage: every membership period plus every valid permit period.",
        {"source_couverture": "dossier or permis", "reference_couverture": "Household number or permit type"},
    ),
}


def stage_persons(bronze: DataFrame, contract: Contract = DEFAULT_CONTRACT, role: str | None = None) -> DataFrame:
    """Silver person: 16 columns; the raw sex code is replaced by its label.

    Personal columns are masked unless ``role`` is one of the contract's
    personal-data roles; the choice is made while building the plan.
    """
    role = role or contract.default_role
    p = standardize_entity(bronze, PERSON_KEY, marker=contract.null_key_marker)
    reveal = role in contract.pii_roles
    personal = {c: (F.col(c) if reveal else C.masked(c, contract.mask_value)) for c in contract.masked_columns}
    return p.select(
        "sk_id",
        "id",
        "numero_individu",
        personal["nom"].alias("nom"),
        personal["prenom"].alias("prenom"),
        personal["email"].alias("email"),
        personal["navs"].alias("navs"),
        "date_naissance",
        "date_deces",
        C.recode("sexe").alias("sexe_normalise"),
        C.age_in_years("date_naissance", contract.as_of).alias("age_calcule"),
        C.dates_coherent("date_naissance", "date_deces", contract.earliest_birth, contract.as_of).alias("is_dates_coherentes"),
        C.matches_pattern("navs", contract.navs_pattern).alias("is_navs_valide"),
        "_ingested_at",
        "_source_system",
        "_batch_id",
    )


def stage_memberships(bronze: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Silver membership: open end normalised, activity flag; reversed periods kept."""
    m = standardize_entity(bronze, MEMBERSHIP_KEY, marker=contract.null_key_marker)
    return m.select(
        "sk_id",
        "id",
        "numero_dossier",
        "numero_individu",
        "date_debut",
        "date_fin",
        C.close_open_period("date_fin", contract.open_end).alias("date_fin_normalisee"),
        C.is_active("date_fin", contract.as_of).alias("is_actif"),
        "_ingested_at",
        "_source_system",
        "_batch_id",
    )


def stage_permits(bronze: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Silver permit: open end normalised, activity and validity flags; invalid permits kept."""
    p = standardize_entity(bronze, PERMIT_KEY, marker=contract.null_key_marker)
    return p.select(
        "sk_id",
        "id",
        "numero_individu",
        "permis",
        "date_debut",
        "date_fin",
        C.close_open_period("date_fin", contract.open_end).alias("date_fin_normalisee"),
        C.is_active("date_fin", contract.as_of).alias("is_actif"),
        C.in_domain("permis", contract.permit_types).alias("is_permis_valide"),
        "_ingested_at",
        "_source_system",
        "_batch_id",
    )


def stage_payments(bronze: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Silver payment: type-domain and per-type cap flags; all amounts kept."""
    p = standardize_entity(bronze.where(F.col("id").isNotNull()), PAYMENT_KEY, marker=contract.null_key_marker)
    return p.select(
        "sk_id",
        "id",
        "numero_individu",
        "type_prestation",
        "montant_prestation",
        "date_debut_prestation",
        "date_fin_prestation",
        "date_prestation",
        C.in_domain("type_prestation", contract.payment_types).alias("is_type_valide"),
        C.exceeds_cap("type_prestation", "montant_prestation", contract.caps).alias("is_montant_suspect"),
        "_ingested_at",
        "_source_system",
        "_batch_id",
    )


def unify_periods(memberships: DataFrame, permits: DataFrame) -> DataFrame:
    """Coverage: every membership period plus every valid permit period.

    Periods are neither merged nor trimmed; a NULL or false validity leaves the
    permit out.
    """
    from_memberships = memberships.select(
        "numero_individu",
        F.lit("dossier").alias("source_couverture"),
        F.col("numero_dossier").alias("reference_couverture"),
        "date_debut",
        "date_fin_normalisee",
    )
    from_permits = permits.where(F.col("is_permis_valide")).select(
        "numero_individu",
        F.lit("permis").alias("source_couverture"),
        F.col("permis").alias("reference_couverture"),
        "date_debut",
        "date_fin_normalisee",
    )
    return from_memberships.unionByName(from_permits)


class Silver:
    """The silver DataFrames of one build, derived lazily from bronze.

    Each layer is built on first use, so a job that needs only payments
    neither reads nor plans the other tables.
    """

    def __init__(self, person, membership, permit, payment, contract: Contract):
        self.contract = contract
        self._bronze = {"person": person, "membership": membership, "permit": permit, "payment": payment}

    def _raw(self, name: str) -> DataFrame:
        value = self._bronze[name]
        if callable(value):
            value = value()
            self._bronze[name] = value
        return value

    @cached_property
    def persons(self) -> DataFrame:
        return stage_persons(self._raw("person"), self.contract)

    @cached_property
    def memberships(self) -> DataFrame:
        return stage_memberships(self._raw("membership"), self.contract)

    @cached_property
    def permits(self) -> DataFrame:
        return stage_permits(self._raw("permit"), self.contract)

    @cached_property
    def payments(self) -> DataFrame:
        return stage_payments(self._raw("payment"), self.contract)

    @cached_property
    def raw_payments(self) -> DataFrame:
        """Raw payment versions: a superset of the silver (person, day) pairs."""
        return self._raw("payment")

    @cached_property
    def coverage(self) -> DataFrame:
        return unify_periods(self.memberships, self.permits)

    @classmethod
    def from_stored(
        cls, persons: DataFrame, memberships: DataFrame, permits: DataFrame, payments: DataFrame, coverage: DataFrame, contract: Contract
    ) -> "Silver":
        """Silver read back from stored tables, so later steps do not recompute the lineage."""
        s = cls.__new__(cls)
        s.contract = contract
        s.__dict__.update(persons=persons, memberships=memberships, permits=permits, payments=payments, coverage=coverage, raw_payments=payments)
        return s

    def with_raw_payments(self, raw: DataFrame) -> "Silver":
        """Use ``raw`` (a superset of the payments' person-day pairs) as the cheap source of fact points."""
        self.__dict__["raw_payments"] = raw
        return self

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT) -> "Silver":
        """Silver over the bronze tables of a folder; each table is read when first needed."""

        def reader(name: str):
            return lambda: read_table(spark, data_dir, name)

        return cls(reader("bronze_person"), reader("bronze_membership"), reader("bronze_permit"), reader("bronze_payment"), contract)


def silver_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver person: latest version per person key, recoded, flagged and masked for the default role."""
    return stage_persons(read_table(spark, data_dir, "bronze_person"))


def silver_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver membership: latest version per (household, person, start) with normalised end and activity."""
    return stage_memberships(read_table(spark, data_dir, "bronze_membership"))


def silver_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver permit: latest version per (person, permit, start) with activity and validity flags."""
    return stage_permits(read_table(spark, data_dir, "bronze_permit"))


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payment: latest version per payment id with type-domain and cap flags."""
    return stage_payments(read_table(spark, data_dir, "bronze_payment"))


def coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership period plus every valid permit period, the periods that entitle a person to aid."""
    return unify_periods(
        stage_memberships(read_table(spark, data_dir, "bronze_membership")),
        stage_permits(read_table(spark, data_dir, "bronze_permit")),
    )


# Reference SQL (DuckDB dialect) stating what each silver query returns, over
# views named like the bronze tables.  Used by the tests as an independent
# formulation: window ranking instead of the struct aggregate.
def _latest_sql(table: str, keys: str, order_cols: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in order_cols.split(", "))
    return f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1"


LATEST_PERSON_SQL = _latest_sql(
    "bronze_person", "numero_individu",
    "_ingested_at, _batch_id, id, nom, prenom, email, navs, sexe, date_naissance, date_deces, _source_system",
)
LATEST_MEMBERSHIP_SQL = _latest_sql(
    "bronze_membership", "numero_dossier, numero_individu, date_debut",
    "_ingested_at, _batch_id, id, date_fin, _source_system",
)
LATEST_PERMIT_SQL = _latest_sql(
    "bronze_permit", "numero_individu, permis, date_debut",
    "_ingested_at, _batch_id, id, date_fin, _source_system",
)
LATEST_PAYMENT_SQL = _latest_sql(
    "(SELECT * FROM bronze_payment WHERE id IS NOT NULL)", "id",
    "_ingested_at, _batch_id, numero_individu, type_prestation, montant_prestation, "
    "date_debut_prestation, date_fin_prestation, date_prestation, _source_system",
)
_NULL_PART = "'_dbt_utils_surrogate_key_null_'"

SILVER_PERSONS_SQL = f"""
SELECT md5(numero_individu) AS sk_id, id, numero_individu,
  'MASQUÉ' AS nom, 'MASQUÉ' AS prenom, 'MASQUÉ' AS email, 'MASQUÉ' AS navs,
  date_naissance, date_deces,
  CASE WHEN sexe = 'H' THEN 'Homme' WHEN sexe = 'F' THEN 'Femme' WHEN sexe = 'X' THEN 'Non binaire'
       ELSE 'Non spécifié' END AS sexe_normalise,
  CAST(date_part('year', age(DATE '2026-07-01', date_naissance)) AS INTEGER) AS age_calcule,
  NOT (coalesce(date_deces < date_naissance, false) OR coalesce(date_naissance > DATE '2026-07-01', false)
       OR coalesce(date_naissance < DATE '1900-01-01', false)) AS is_dates_coherentes,
  coalesce(regexp_full_match(navs, '756\\.[0-9]{{4}}\\.[0-9]{{4}}\\.[0-9]{{2}}'), false) AS is_navs_valide,
  _ingested_at, _source_system, _batch_id
FROM ({LATEST_PERSON_SQL})
"""

SILVER_MEMBERSHIPS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(numero_dossier, {_NULL_PART}), coalesce(numero_individu, {_NULL_PART}),
                          coalesce(strftime(date_debut, '%Y-%m-%d'), {_NULL_PART}))) AS sk_id,
  id, numero_dossier, numero_individu, date_debut, date_fin,
  coalesce(date_fin, DATE '9999-12-31') AS date_fin_normalisee,
  (date_fin IS NULL OR date_fin >= DATE '2026-07-01') AS is_actif,
  _ingested_at, _source_system, _batch_id
FROM ({LATEST_MEMBERSHIP_SQL})
"""

SILVER_PERMITS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(numero_individu, {_NULL_PART}), coalesce(permis, {_NULL_PART}),
                          coalesce(strftime(date_debut, '%Y-%m-%d'), {_NULL_PART}))) AS sk_id,
  id, numero_individu, permis, date_debut, date_fin,
  coalesce(date_fin, DATE '9999-12-31') AS date_fin_normalisee,
  (date_fin IS NULL OR date_fin >= DATE '2026-07-01') AS is_actif,
  permis IN ('B', 'C', 'F', 'N', 'S', 'L') AS is_permis_valide,
  _ingested_at, _source_system, _batch_id
FROM ({LATEST_PERMIT_SQL})
"""

SILVER_PAYMENTS_SQL = f"""
SELECT md5(id) AS sk_id, id, numero_individu, type_prestation, montant_prestation,
  date_debut_prestation, date_fin_prestation, date_prestation,
  type_prestation IN ('FORFAIT_ENTRETIEN', 'FORFAIT_INTEGRATION', 'LOYER', 'PRIME_LAMAL', 'AIDE_URGENCE',
                      'AVANCE_RENTE', 'AIDE_EXCEPTIONNELLE', 'AIDE_MATERIELLE', 'FORFAIT_ETSP') AS is_type_valide,
  coalesce(CASE type_prestation WHEN 'LOYER' THEN montant_prestation > 2500
                                WHEN 'FORFAIT_ENTRETIEN' THEN montant_prestation > 1800
                                WHEN 'AVANCE_RENTE' THEN montant_prestation > 3500
                                WHEN 'AIDE_URGENCE' THEN montant_prestation > 100 END, false) AS is_montant_suspect,
  _ingested_at, _source_system, _batch_id
FROM ({LATEST_PAYMENT_SQL})
"""

COVERAGE_PERIODS_SQL = f"""
SELECT numero_individu, 'dossier' AS source_couverture, numero_dossier AS reference_couverture,
       date_debut, date_fin_normalisee FROM ({SILVER_MEMBERSHIPS_SQL})
UNION ALL
SELECT numero_individu, 'permis', permis, date_debut, date_fin_normalisee
FROM ({SILVER_PERMITS_SQL}) WHERE is_permis_valide
"""
