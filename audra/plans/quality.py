"""The declared data-quality suite of the payment pipeline.

Each builder returns the violations of one declared check over the layers of
one build.  :func:`run_checks` runs them all with their severities, stores
the failing rows and one history row per check, and raises on an error.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.operators import checks as K
from audra.operators.aggregate import repeated_in_month
from audra.operators.temporal import overlapping_periods
from audra.plans.gold import Gold, build_calendar, keys_only
from audra.plans.silver import Silver, stage_memberships, stage_payments, stage_permits, unify_periods
from audra.session import cut_lineage, run_folder
from audra.sources.storage import VersionedTable
from audra.sources.tables import BRONZE_TABLES, read_table

# Declared column types of the gold fact, as the catalog names them.
FACT_DECLARED_TYPES = (
    ("pk_prestation", "text"),
    ("numero_individu", "text"),
    ("type_prestation", "text"),
    ("montant_prestation", "numeric"),
    ("date_debut_prestation", "date"),
    ("date_fin_prestation", "date"),
    ("date_prestation", "date"),
    ("numero_dossier", "text"),
    ("montant_par_jour", "numeric"),
    ("is_conforme_couverture", "boolean"),
    ("is_alerte_senior", "boolean"),
    ("is_alerte_lamal_age", "boolean"),
    ("is_verse_apres_deces", "boolean"),
    ("is_migrant_sans_permis", "boolean"),
    ("is_type_valide", "boolean"),
    ("is_montant_suspect", "boolean"),
)


def membership_overlap_pairs(silver: Silver) -> DataFrame:
    return overlapping_periods(silver.memberships, "numero_individu", "date_debut", "date_fin_normalisee")


def permit_overlap_pairs(silver: Silver) -> DataFrame:
    return overlapping_periods(silver.permits, "numero_individu", "date_debut", "date_fin_normalisee")


def allowance_repeats(gold: Gold) -> DataFrame:
    c = gold.contract
    allowances = gold.fact.where(F.col("type_prestation") == F.lit(c.allowance_type))
    return repeated_in_month(allowances, "numero_individu", "date_prestation", "nb_forfaits")


def null_violations(bronze_payment: DataFrame, silver: Silver, gold: Gold, calendar: DataFrame) -> DataFrame:
    parts = [
        K.null_counts(bronze_payment, "bronze_payment", ["montant_prestation"]),
        K.null_counts(silver.persons, "silver_persons", ["sk_id"]),
        K.null_counts(silver.memberships, "silver_memberships", ["sk_id", "date_fin_normalisee"]),
        K.null_counts(silver.permits, "silver_permits", ["sk_id"]),
        K.null_counts(silver.payments, "silver_payments", ["sk_id"]),
        K.null_counts(silver.coverage, "coverage_periods", ["numero_individu"]),
        K.null_counts(gold.fact, "payment_fact", ["pk_prestation"]),
        K.null_counts(calendar, "calendar_dimension", ["date_jour"]),
    ]
    return _union(parts)


def unique_violations(bronze_person: DataFrame, bronze_payment: DataFrame, silver: Silver, gold: Gold, calendar: DataFrame) -> DataFrame:
    parts = [
        K.check_unique(silver.persons, "sk_id", "silver_persons"),
        K.check_unique(silver.memberships, "sk_id", "silver_memberships"),
        K.check_unique(silver.permits, "sk_id", "silver_permits"),
        K.check_unique(silver.payments, "sk_id", "silver_payments"),
        K.check_unique(gold.fact, "pk_prestation", "payment_fact"),
        K.check_unique(calendar, "date_jour", "calendar_dimension"),
        K.check_unique(bronze_person, "numero_individu", "bronze_person"),
        K.check_unique(bronze_payment, "id", "bronze_payment"),
    ]
    return _union(parts)


def composite_violations(bronze_membership: DataFrame, bronze_permit: DataFrame, gold: Gold) -> DataFrame:
    parts = [
        K.check_unique_combination(gold.monthly, ["numero_individu", "mois"], "monthly_person_mart"),
        K.check_unique_combination(gold.rents, ["numero_dossier", "mois"], "household_rent_monthly"),
        K.check_unique_combination(bronze_membership, ["numero_dossier", "numero_individu", "date_debut"], "bronze_membership"),
        K.check_unique_combination(bronze_permit, ["numero_individu", "permis", "date_debut"], "bronze_permit"),
    ]
    return _union(parts)


def accepted_value_violations_of(silver: Silver, gold: Gold) -> DataFrame:
    flags = ("is_alerte_senior", "is_alerte_lamal_age", "is_verse_apres_deces", "is_migrant_sans_permis", "is_montant_suspect")
    return _union(
        [
            K.unexpected_flags(silver.persons, {"is_dates_coherentes": True, "is_navs_valide": True}, "silver_persons"),
            K.check_accepted_values(silver.coverage, "source_couverture", ["dossier", "permis"], "coverage_periods"),
            K.unexpected_flags(gold.fact, {"is_conforme_couverture": True, **dict.fromkeys(flags, False)}, "payment_fact"),
            K.unexpected_flags(gold.monthly, {"is_plafond_mensuel_depasse": False}, "monthly_person_mart"),
            K.unexpected_flags(gold.rents, {"is_doublon_loyer": False}, "household_rent_monthly"),
        ]
    )


def domain_rows(permits: DataFrame, payments: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    bad_permits = K.check_in_domain(permits, "permis", contract.permit_types).select(
        F.lit("silver_permits").alias("table_name"), "sk_id", F.col("permis").alias("value")
    )
    bad_payments = K.check_in_domain(payments, "type_prestation", contract.payment_types).select(
        F.lit("silver_payments").alias("table_name"), "sk_id", F.col("type_prestation").alias("value")
    )
    return bad_permits.unionByName(bad_payments)


def non_positive(payments: DataFrame) -> DataFrame:
    return K.check_range(payments, "montant_prestation", 0, strict=True).select(
        "id", "numero_individu", "type_prestation", "montant_prestation", "date_prestation"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- the suite with severities -------------------------------------------------


@dataclass(frozen=True)
class Check:
    name: str
    severity: str  # "error", "warn", or "switch" (warn, error in strict mode)
    failures: DataFrame
    # Optional column of ``failures`` that holds a per-row failing flag; rows
    # where it is false do not count as failures.
    flag: str | None = None
    # Optional column of ``failures`` whose sum counts as failures, instead of rows.
    amount: str | None = None

    @property
    def rows(self) -> DataFrame:
        return self.failures.where(F.col(self.flag)) if self.flag else self.failures


def strict_checks(spark: SparkSession, bronze: dict[str, DataFrame], contract: Contract, silver: Silver, gold: Gold) -> list[Check]:
    """The blocking rules alone, each at error severity, for a build that publishes only clean tables."""
    calendar = build_calendar(spark, contract.calendar_start, contract.as_of)
    tables = {"payment_fact": gold.fact, "monthly_person_mart": gold.monthly, "household_rent_monthly": gold.rents}
    columns = spark.createDataFrame([(table, column) for table, df in tables.items() for column in df.columns], "table_name string, column_name string")
    stored = ~F.col("table_name").startswith("bronze_")
    checks = {
        "RG_06": silver.persons.where(~F.col("is_dates_coherentes")),
        "RG_09": K.check_in_domain(silver.permits, "permis", contract.permit_types),
        "RG_10": K.check_in_domain(silver.payments, "type_prestation", contract.payment_types),
        "RG_13": membership_overlap_pairs(silver),
        "RG_14": non_positive(silver.payments),
        "RG_16": allowance_repeats(gold),
        "RG_17": gold.rents.where(F.col("is_doublon_loyer")),
        "RG_23": K.orphans(silver.payments, silver.persons, "numero_individu"),
        "RG_26": gold.fact.where(F.col("is_verse_apres_deces")),
        "RG_28": silver.persons.where(~F.col("is_navs_valide")),
        "RG_29": permit_overlap_pairs(silver),
        "RG_33": columns.where(F.lower("column_name").isin(list(contract.forbidden_gold_columns))),
        "UNIQUE": unique_violations(bronze["bronze_person"], bronze["bronze_payment"], silver, gold, calendar).where(stored),
        "UNIQUE_COMBINATION": composite_violations(bronze["bronze_membership"], bronze["bronze_permit"], gold).where(stored),
        "ACCEPTED_VALUES": K.check_accepted_values(silver.coverage, "source_couverture", ["dossier", "permis"], "coverage_periods"),
    }
    return [
        *(Check(code, "error", rows) for code, rows in checks.items()),
        Check("RG_24", "error", K.reconcile_counts(bronze["bronze_payment"], gold.fact, contract.reconciliation_tolerance), flag="is_failing"),
        Check("RG_30", "error", K.row_count_check(bronze, contract.minimums), flag="is_failing"),
        Check("NOT_NULL", "error", null_violations(bronze["bronze_payment"], silver, gold, calendar).where("null_rows > 0"), amount="null_rows"),
    ]


def declared_checks(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    inventory: DataFrame | None,
    contract: Contract = DEFAULT_CONTRACT,
    silver: Silver | None = None,
    gold: Gold | None = None,
) -> list[Check]:
    """Every declared check of one build, with its severity.

    Pass the ``silver`` and ``gold`` layers a build has stored so the checks
    read them instead of deriving them again from bronze.
    """
    if silver is None:
        # Each silver layer feeds several checks: write each once and read it back.
        derived = Silver(bronze["bronze_person"], bronze["bronze_membership"], bronze["bronze_permit"], bronze["bronze_payment"], contract)
        memberships, permits = cut_lineage(derived.memberships), cut_lineage(derived.permits)
        silver = Silver.from_stored(
            cut_lineage(derived.persons), memberships, permits, cut_lineage(derived.payments), unify_periods(memberships, permits), contract
        ).with_raw_payments(bronze["bronze_payment"])
    if gold is None:
        gold = Gold(silver, shared=True)
    calendar = build_calendar(spark, contract.calendar_start, contract.as_of)
    checks = [
        Check("rg02_source_freshness", "warn", K.freshness(bronze, "_ingested_at", contract.as_of_ts, contract.freshness_warn_hours, contract.freshness_error_hours).where(F.col("status") != "pass")),
        Check("rg06_dates_coherentes", "switch", silver.persons.where(~F.col("is_dates_coherentes"))),
        Check("rg09_permis_domaine", "switch", K.check_in_domain(silver.permits, "permis", contract.permit_types)),
        Check("rg10_type_domaine", "switch", K.check_in_domain(silver.payments, "type_prestation", contract.payment_types)),
        Check("rg13_chevauchement_dossiers", "switch", membership_overlap_pairs(silver)),
        Check("rg14_montant_positif", "switch", non_positive(silver.payments)),
        Check("rg15_montant_suspect", "warn", silver.payments.where(F.col("is_montant_suspect"))),
        Check("rg16_forfait_mensuel", "switch", allowance_repeats(gold)),
        Check("rg17_doublon_loyer", "switch", gold.rents.where(F.col("is_doublon_loyer"))),
        Check("rg18_couverture", "warn", gold.fact.where(~F.col("is_conforme_couverture"))),
        Check("rg19_plafond_mensuel", "warn", gold.monthly.where(F.col("is_plafond_mensuel_depasse"))),
        Check("rg20_senior", "warn", gold.fact.where(F.col("is_alerte_senior"))),
        Check("rg23_orphelins", "switch", K.orphans(silver.payments, silver.persons, "numero_individu")),
        Check("rg24_reconciliation", "error", K.reconcile_counts(bronze["bronze_payment"], gold.fact, contract.reconciliation_tolerance), flag="is_failing"),
        Check("rg25_lamal_age", "warn", gold.fact.where(F.col("is_alerte_lamal_age"))),
        Check("rg26_apres_deces", "switch", gold.fact.where(F.col("is_verse_apres_deces"))),
        Check("rg27_sans_permis", "warn", gold.fact.where(F.col("is_migrant_sans_permis"))),
        Check("rg28_navs", "switch", silver.persons.where(~F.col("is_navs_valide"))),
        Check("rg29_chevauchement_permis", "switch", permit_overlap_pairs(silver)),
        Check("rg30_volume_minimum", "error", K.row_count_check(bronze, contract.minimums), flag="is_failing"),
        Check("rg31_volume_anomalie", "warn", K.volume_anomalies(bronze["bronze_payment"], "_ingested_at", (), contract.volume_history_days, contract.volume_z)),
        Check("pk_prestation_not_null", "error", gold.fact.where(F.col("pk_prestation").isNull())),
        Check("pk_prestation_unique", "error", K.check_unique(gold.fact, "pk_prestation", "payment_fact")),
        Check("montant_not_null", "switch", K.check_not_null(bronze["bronze_payment"], "montant_prestation").select("id", "numero_individu", "_batch_id")),
        Check("date_fin_not_null", "error", K.check_not_null(silver.memberships, "date_fin_normalisee")),
        Check("mois_personne_unique", "error", K.check_unique_combination(gold.monthly, ["numero_individu", "mois"], "monthly_person_mart")),
        Check("mois_dossier_unique", "error", K.check_unique_combination(gold.rents, ["numero_dossier", "mois"], "household_rent_monthly")),
        *(
            Check(f"{name}_cle_unique", "error", K.check_unique(df, "sk_id", name))
            for name, df in (("personnes", silver.persons), ("dossiers", silver.memberships), ("permis", silver.permits), ("prestations", silver.payments))
        ),
    ]
    if inventory is not None:
        checks.append(Check("rg32_schema_drift", "warn", K.schema_drift(inventory)))
        checks.append(Check("rg33_minimisation_gold", "error", K.forbidden_columns(inventory, "gold", contract.forbidden_gold_columns)))
    return checks


class QualityGateError(RuntimeError):
    """An error-severity check failed; the run stops.  ``results`` has one row per check."""

    def __init__(self, message: str, results: DataFrame):
        super().__init__(message)
        self.results = results


def run_checks(spark: SparkSession, checks: list[Check], strict: bool, run_id: str, store: str | None = None, stop_on_error: bool = True) -> DataFrame:
    """Run every check; return (run_id, check_name, severity, failures, status) rows.

    Failure counts of all checks come from one Spark job (a union of per-check
    counts); the result has one row per check, so it is collected.  When
    ``store`` is given, the failing rows of this run replace those of the last one
    (``<store>/failures``, one part per check), and the results are appended
    to ``<store>/history``.  An error (or, in strict mode, a switchable
    failure) raises :class:`QualityGateError` after storing, unless
    ``stop_on_error`` is false.
    """
    counts = None
    for c in checks:
        number = F.coalesce(F.sum(c.amount), F.lit(0)) if c.amount else F.count(F.lit(1))
        part = c.rows.agg(number.alias("failures")).select(F.lit(c.name).alias("check_name"), "failures")
        counts = part if counts is None else counts.unionByName(part)
    failures = {r["check_name"]: r["failures"] for r in counts.collect()}
    result_rows = []
    for c in checks:
        severity = "error" if c.severity == "error" or (c.severity == "switch" and strict) else "warn"
        n = failures[c.name]
        result_rows.append((run_id, c.name, severity, n, "pass" if n == 0 else severity))
    results = spark.createDataFrame(result_rows, RESULT_SCHEMA)
    if store:
        table = VersionedTable(spark, f"{store}/failures")
        version = table.stage(results, part="results")
        for c in checks:
            if failures[c.name] > 0:
                table.stage(c.rows, version, part=c.name)
        table.publish(version)
        results.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/history")
    errors = sorted(r[1] for r in result_rows if r[4] == "error")
    if errors and stop_on_error:
        raise QualityGateError(f"blocking checks failed: {errors}", results)
    return results


RESULT_SCHEMA = "run_id string, check_name string, severity string, failures bigint, status string"


# ---- jobs over a data folder -------------------------------------------------


def _layers(spark: SparkSession, data_dir: str, shared: bool = False) -> tuple[Silver, Gold]:
    s = Silver.from_folder(spark, data_dir)
    return s, Gold(s, shared=shared)


def membership_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping membership periods of one person (a shared day overlaps)."""
    m = stage_memberships(read_table(spark, data_dir, "bronze_membership"))
    return overlapping_periods(m, "numero_individu", "date_debut", "date_fin_normalisee")


def permit_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping permit periods of one person, valid or not."""
    p = stage_permits(read_table(spark, data_dir, "bronze_permit"))
    return overlapping_periods(p, "numero_individu", "date_debut", "date_fin_normalisee")


def payment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per beneficiary key unknown to the silver persons; a NULL key counts as unknown."""
    s = Silver.from_folder(spark, data_dir)
    return K.orphans(s.payments, s.persons, "numero_individu")


def bronze_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bronze payment rows against fact rows; fails when more than the tolerated share is lost."""
    g = keys_only(Silver.from_folder(spark, data_dir))
    return K.reconcile_counts(read_table(spark, data_dir, "bronze_payment"), g.fact, DEFAULT_CONTRACT.reconciliation_tolerance)


def monthly_allowance_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads only columns the fact copies from the silver payments, so it groups the payments directly."""
    payments = Silver.from_folder(spark, data_dir).payments
    allowances = payments.where(F.col("type_prestation") == F.lit(DEFAULT_CONTRACT.allowance_type))
    return repeated_in_month(allowances, "numero_individu", "date_prestation", "nb_forfaits")


def _calendar(spark: SparkSession) -> DataFrame:
    c = DEFAULT_CONTRACT
    return build_calendar(spark, c.calendar_start, c.as_of)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column declared not null across bronze, silver and gold."""
    s = Silver.from_folder(spark, data_dir)
    return null_violations(read_table(spark, data_dir, "bronze_payment"), s, keys_only(s), _calendar(spark))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values seen more than once in columns declared unique."""
    s = Silver.from_folder(spark, data_dir)
    return unique_violations(read_table(spark, data_dir, "bronze_person"), read_table(spark, data_dir, "bronze_payment"), s, keys_only(s), _calendar(spark))


def composite_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated combinations of columns declared unique together."""
    g = keys_only(Silver.from_folder(spark, data_dir))
    return composite_violations(read_table(spark, data_dir, "bronze_membership"), read_table(spark, data_dir, "bronze_permit"), g)


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each flag's or category's accepted set, with their row counts."""
    s, g = _layers(spark, data_dir, shared=True)
    return accepted_value_violations_of(s, g)


def domain_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver permits and payments whose type lies outside the contract domain."""
    return domain_rows(stage_permits(read_table(spark, data_dir, "bronze_permit")), stage_payments(read_table(spark, data_dir, "bronze_payment")))


def non_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments whose amount is zero or negative."""
    return non_positive(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def minimum_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each bronze table against its contractual minimum."""
    tables = {t: read_table(spark, data_dir, t) for t in BRONZE_TABLES}
    return K.row_count_check(tables, DEFAULT_CONTRACT.minimums)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each bronze table's newest ingestion stamp, graded pass, warn or error."""
    c = DEFAULT_CONTRACT
    tables = {t: read_table(spark, data_dir, t) for t in BRONZE_TABLES}
    return K.freshness(tables, "_ingested_at", c.as_of_ts, c.freshness_warn_hours, c.freshness_error_hours)


def ingestion_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose ingested payment rows depart from the two previous weeks."""
    c = DEFAULT_CONTRACT
    return K.volume_anomalies(read_table(spark, data_dir, "bronze_payment"), "_ingested_at", (), c.volume_history_days, c.volume_z)


def payment_type_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume anomalies of ingested payment rows per payment type."""
    c = DEFAULT_CONTRACT
    return K.volume_anomalies(read_table(spark, data_dir, "bronze_payment"), "_ingested_at", ("type_prestation",), c.volume_history_days, c.volume_z)


def learned_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume anomalies of bronze payments per ingestion channel (``_source_system``)."""
    c = DEFAULT_CONTRACT
    return K.volume_anomalies(read_table(spark, data_dir, "bronze_payment"), "_ingested_at", ("_source_system",), c.volume_history_days, c.volume_z)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive schema captures."""
    return K.schema_drift(read_table(spark, data_dir, "column_inventory"))


def gold_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between each captured schema of the gold fact and its declaration."""
    return K.schema_contract(read_table(spark, data_dir, "column_inventory"), "gold", "payment_fact", FACT_DECLARED_TYPES)


def forbidden_gold_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data column names found in gold tables, ignoring case."""
    return K.forbidden_columns(read_table(spark, data_dir, "column_inventory"), "gold", DEFAULT_CONTRACT.forbidden_gold_columns)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared suite in warn mode; one result row per check.

    Failing rows and the run's history are stored below the checkpoint folder.
    An error stops the run behind the gate; here it ends in the results.
    """
    bronze = {t: read_table(spark, data_dir, t) for t in BRONZE_TABLES}
    checks = declared_checks(spark, bronze, read_table(spark, data_dir, "column_inventory"))
    try:
        return run_checks(spark, checks, strict=False, run_id=uuid.uuid4().hex, store=run_folder(spark, "quality_gate"))
    except QualityGateError as stopped:
        return stopped.results


# Reference SQL (DuckDB dialect) for checks whose result can be stated exactly.
def _sql_ctes() -> str:
    from audra.plans import gold as G
    from audra.plans import silver as S

    return (
        f"sp AS ({S.SILVER_PAYMENTS_SQL}), si AS ({S.SILVER_PERSONS_SQL}), sd AS ({S.SILVER_MEMBERSHIPS_SQL}), "
        f"sv AS ({S.SILVER_PERMITS_SQL}), f AS ({G.PAYMENT_FACT_SQL})"
    )


def _overlap_sql(table: str) -> str:
    return f"""
WITH {_sql_ctes()}
SELECT a.numero_individu, a.date_debut AS periode_a_debut, a.date_fin_normalisee AS periode_a_fin,
       b.date_debut AS periode_b_debut, b.date_fin_normalisee AS periode_b_fin
FROM {table} a JOIN {table} b ON a.numero_individu = b.numero_individu
 AND a.date_debut < b.date_debut AND a.date_fin_normalisee >= b.date_debut
"""


MEMBERSHIP_OVERLAPS_SQL = _overlap_sql("sd")
PERMIT_OVERLAPS_SQL = _overlap_sql("sv")

PAYMENT_ORPHANS_SQL = f"""
WITH {_sql_ctes()}
SELECT numero_individu, count(*) AS nb_prestations FROM sp
WHERE numero_individu IS NULL OR numero_individu NOT IN (SELECT numero_individu FROM si)
GROUP BY numero_individu
"""

NON_POSITIVE_AMOUNTS_SQL = f"""
WITH {_sql_ctes()}
SELECT id, numero_individu, type_prestation, montant_prestation, date_prestation FROM sp WHERE montant_prestation <= 0
"""

DOMAIN_VIOLATION_ROWS_SQL = f"""
WITH {_sql_ctes()}
SELECT 'silver_permits' AS table_name, sk_id, permis AS value FROM sv WHERE NOT is_permis_valide
UNION ALL
SELECT 'silver_payments', sk_id, type_prestation FROM sp WHERE NOT is_type_valide
"""

MINIMUM_ROW_COUNTS_SQL = """
SELECT table_name, row_count, minimum, row_count < minimum AS is_failing FROM (
  SELECT 'bronze_person' AS table_name, count(*) AS row_count, 5 AS minimum FROM bronze_person
  UNION ALL SELECT 'bronze_membership', count(*), 5 FROM bronze_membership
  UNION ALL SELECT 'bronze_permit', count(*), 3 FROM bronze_permit
  UNION ALL SELECT 'bronze_payment', count(*), 10 FROM bronze_payment)
"""

MONTHLY_ALLOWANCE_REPEATS_SQL = f"""
WITH {_sql_ctes()}
SELECT numero_individu, CAST(date_trunc('month', date_prestation) AS DATE) AS mois, count(*) AS nb_forfaits
FROM f WHERE type_prestation = 'FORFAIT_ENTRETIEN' GROUP BY ALL HAVING count(*) > 1
"""

BRONZE_GOLD_RECONCILIATION_SQL = f"""
WITH {_sql_ctes()}, c AS (SELECT (SELECT count(*) FROM bronze_payment) AS nb_bronze, (SELECT count(*) FROM f) AS nb_gold)
SELECT nb_bronze, nb_gold, nb_bronze - nb_gold AS lignes_perdues,
       CAST(nb_bronze - nb_gold AS DOUBLE) / nb_bronze AS loss_ratio,
       (nb_bronze - nb_gold) > 0.10 * nb_bronze AS is_failing
FROM c
"""

FORBIDDEN_GOLD_COLUMNS_SQL = """
SELECT run_id, min(captured_at) AS captured_at, table_name, column_name FROM column_inventory
WHERE layer = 'gold' AND lower(column_name) IN ('nom', 'prenom', 'email', 'navs')
GROUP BY run_id, table_name, column_name
"""


def _all_ctes() -> str:
    from audra.plans import gold as G
    from audra.plans import silver as S

    return (
        f"{_sql_ctes()}, sc AS ({S.COVERAGE_PERIODS_SQL}), m AS ({G.MONTHLY_PERSON_MART_SQL}), "
        f"r AS ({G.HOUSEHOLD_RENT_MONTHLY_SQL}), "
        "cal AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS date_jour)"
    )


NOT_NULL_VIOLATIONS_SQL = f"""
WITH {_all_ctes()}
SELECT 'bronze_payment' AS table_name, 'montant_prestation' AS column_name, count(*) FILTER (WHERE montant_prestation IS NULL) AS null_rows FROM bronze_payment
UNION ALL SELECT 'silver_persons', 'sk_id', count(*) FILTER (WHERE sk_id IS NULL) FROM si
UNION ALL SELECT 'silver_memberships', 'sk_id', count(*) FILTER (WHERE sk_id IS NULL) FROM sd
UNION ALL SELECT 'silver_memberships', 'date_fin_normalisee', count(*) FILTER (WHERE date_fin_normalisee IS NULL) FROM sd
UNION ALL SELECT 'silver_permits', 'sk_id', count(*) FILTER (WHERE sk_id IS NULL) FROM sv
UNION ALL SELECT 'silver_payments', 'sk_id', count(*) FILTER (WHERE sk_id IS NULL) FROM sp
UNION ALL SELECT 'coverage_periods', 'numero_individu', count(*) FILTER (WHERE numero_individu IS NULL) FROM sc
UNION ALL SELECT 'payment_fact', 'pk_prestation', count(*) FILTER (WHERE pk_prestation IS NULL) FROM f
UNION ALL SELECT 'calendar_dimension', 'date_jour', count(*) FILTER (WHERE date_jour IS NULL) FROM cal
"""


def _dup_sql(table: str, rel: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


UNIQUE_KEY_VIOLATIONS_SQL = f"""
WITH {_all_ctes()}
{_dup_sql("silver_persons", "si", "sk_id")}
UNION ALL {_dup_sql("silver_memberships", "sd", "sk_id")}
UNION ALL {_dup_sql("silver_permits", "sv", "sk_id")}
UNION ALL {_dup_sql("silver_payments", "sp", "sk_id")}
UNION ALL {_dup_sql("payment_fact", "f", "pk_prestation")}
UNION ALL {_dup_sql("calendar_dimension", "cal", "date_jour")}
UNION ALL {_dup_sql("bronze_person", "bronze_person", "numero_individu")}
UNION ALL {_dup_sql("bronze_payment", "bronze_payment", "id")}
"""


def _combo_sql(table: str, rel: str, cols: list[str]) -> str:
    keys = [f"CAST({c} AS VARCHAR)" for c in cols] + ["NULL"] * (3 - len(cols))
    return (
        f"SELECT '{table}' AS table_name, {keys[0]} AS key_1, {keys[1]} AS key_2, {keys[2]} AS key_3, count(*) AS occurrences "
        f"FROM {rel} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    )


COMPOSITE_KEY_VIOLATIONS_SQL = f"""
WITH {_all_ctes()}
{_combo_sql("monthly_person_mart", "m", ["numero_individu", "mois"])}
UNION ALL {_combo_sql("household_rent_monthly", "r", ["numero_dossier", "mois"])}
UNION ALL {_combo_sql("bronze_membership", "bronze_membership", ["numero_dossier", "numero_individu", "date_debut"])}
UNION ALL {_combo_sql("bronze_permit", "bronze_permit", ["numero_individu", "permis", "date_debut"])}
"""


def _accepted_sql(table: str, rel: str, col: str, accepted: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS row_count "
        f"FROM {rel} WHERE {col} IS NOT NULL AND {col} NOT IN ({accepted}) GROUP BY {col}"
    )


ACCEPTED_VALUE_VIOLATIONS_SQL = f"""
WITH {_all_ctes()}
{_accepted_sql("silver_persons", "si", "is_dates_coherentes", "true")}
UNION ALL {_accepted_sql("silver_persons", "si", "is_navs_valide", "true")}
UNION ALL {_accepted_sql("coverage_periods", "sc", "source_couverture", "'dossier', 'permis'")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_conforme_couverture", "true")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_alerte_senior", "false")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_alerte_lamal_age", "false")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_verse_apres_deces", "false")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_migrant_sans_permis", "false")}
UNION ALL {_accepted_sql("payment_fact", "f", "is_montant_suspect", "false")}
UNION ALL {_accepted_sql("monthly_person_mart", "m", "is_plafond_mensuel_depasse", "false")}
UNION ALL {_accepted_sql("household_rent_monthly", "r", "is_doublon_loyer", "false")}
"""

SOURCE_FRESHNESS_SQL = """
WITH t AS (
  SELECT 'bronze_person' AS table_name, max(_ingested_at) AS max_ingested_at FROM bronze_person
  UNION ALL SELECT 'bronze_membership', max(_ingested_at) FROM bronze_membership
  UNION ALL SELECT 'bronze_permit', max(_ingested_at) FROM bronze_permit
  UNION ALL SELECT 'bronze_payment', max(_ingested_at) FROM bronze_payment),
a AS (SELECT *, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max_ingested_at)) / 3600000000.0 AS age_hours FROM t)
SELECT table_name, max_ingested_at, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM a
"""


def _volume_sql(dim: str | None) -> str:
    d = f"{dim}, " if dim else ""
    part = f"PARTITION BY {dim} " if dim else ""
    grid_dims = f"(SELECT DISTINCT {dim} FROM daily) k, " if dim else ""
    join_dims = f" AND d.{dim} IS NOT DISTINCT FROM k.{dim}" if dim else ""
    sel_dims = f"k.{dim}, " if dim else ""
    return f"""
WITH daily AS (SELECT {d}CAST(_ingested_at AS DATE) AS day, count(*) AS n FROM bronze_payment
               WHERE _ingested_at IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day),
filled AS (SELECT {sel_dims}g.day, coalesce(d.n, 0) AS row_count FROM {grid_dims}days g
           LEFT JOIN daily d ON d.day = g.day{join_dims}),
s AS (SELECT *, count(*) OVER w AS np, avg(row_count) OVER w AS mean_prev, stddev_samp(row_count) OVER w AS sd
      FROM filled WINDOW w AS ({part}ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT {d}day, row_count, mean_prev, sd AS stddev_prev, CASE WHEN sd > 0 THEN (row_count - mean_prev) / sd END AS z
FROM s WHERE np = 14 AND ((sd > 0 AND abs(row_count - mean_prev) > 3 * sd) OR (sd = 0 AND row_count <> mean_prev))
"""


INGESTION_VOLUME_ANOMALIES_SQL = _volume_sql(None)
PAYMENT_TYPE_VOLUME_ANOMALIES_SQL = _volume_sql("type_prestation")
LEARNED_VOLUME_BASELINE_SQL = _volume_sql("_source_system")

SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT run_id, layer, table_name, column_name, max(data_type) AS data_type FROM column_inventory GROUP BY ALL),
runs AS (SELECT run_id, min(captured_at) AS cap_at FROM column_inventory GROUP BY run_id),
pairs AS (SELECT * FROM (SELECT run_id, cap_at, lag(run_id) OVER (ORDER BY cap_at, run_id) AS prev FROM runs) WHERE prev IS NOT NULL),
now AS (SELECT p.run_id, p.cap_at, c.layer, c.table_name, c.column_name, c.data_type FROM pairs p JOIN c ON c.run_id = p.run_id),
bef AS (SELECT p.run_id, p.cap_at, c.layer, c.table_name, c.column_name, c.data_type FROM pairs p JOIN c ON c.run_id = p.prev)
SELECT coalesce(n.run_id, b.run_id) AS run_id, coalesce(n.cap_at, b.cap_at) AS captured_at, coalesce(n.layer, b.layer) AS layer,
       coalesce(n.table_name, b.table_name) AS table_name, coalesce(n.column_name, b.column_name) AS column_name,
       CASE WHEN b.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       b.data_type AS old_type, n.data_type AS new_type
FROM now n FULL OUTER JOIN bef b ON n.run_id = b.run_id AND n.layer = b.layer AND n.table_name = b.table_name AND n.column_name = b.column_name
WHERE b.data_type IS NULL OR n.data_type IS NULL OR n.data_type <> b.data_type
"""

GOLD_SCHEMA_CONTRACT_SQL = f"""
WITH decl AS (SELECT * FROM (VALUES {", ".join(f"('{n}', '{t}')" for n, t in FACT_DECLARED_TYPES)}) AS t(column_name, expected_type)),
cap AS (SELECT DISTINCT run_id, column_name, data_type FROM column_inventory WHERE layer = 'gold' AND table_name = 'payment_fact'),
runs AS (SELECT run_id, min(captured_at) AS captured_at FROM column_inventory WHERE layer = 'gold' AND table_name = 'payment_fact' GROUP BY run_id),
expected AS (SELECT runs.run_id, decl.column_name, decl.expected_type FROM runs CROSS JOIN decl)
SELECT coalesce(e.run_id, c.run_id) AS run_id, runs.captured_at, coalesce(e.column_name, c.column_name) AS column_name,
       e.expected_type, c.data_type AS actual_type
FROM expected e FULL OUTER JOIN cap c ON e.run_id = c.run_id AND e.column_name = c.column_name
JOIN runs ON runs.run_id = coalesce(e.run_id, c.run_id)
WHERE e.expected_type IS DISTINCT FROM c.data_type
"""
