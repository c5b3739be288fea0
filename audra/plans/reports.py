"""Reports over the silver and gold layers: review lists, key figures and alerts.

Builders take DataFrames; the functions of ``(spark, data_dir)`` at the end
read the bronze tables of a folder and build the layers they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.functions.columns import exact_sum, first_of_month
from audra.operators.aggregate import largest_groups, next_point, repeated_in_month
from audra.operators.temporal import attach_profile, count_overlapping, distinct_points, latest_before
from audra.plans.gold import Gold, build_household_rent, build_monthly_mart, keys_only, rent_payments
from audra.plans.silver import Silver, stage_memberships, stage_payments
from audra.sources.tables import read_table

ALERT_FLAGS = ("is_alerte_senior", "is_alerte_lamal_age", "is_verse_apres_deces", "is_migrant_sans_permis")


def uncovered_payments(fact: DataFrame) -> DataFrame:
    """Payments made without coverage on the payment day, with the household attributed."""
    return fact.where(~F.col("is_conforme_couverture")).select(
        "pk_prestation", "numero_individu", "type_prestation", "montant_prestation", "date_prestation", "numero_dossier"
    )


def flagged(fact: DataFrame) -> DataFrame:
    """Payments uncovered or carrying a senior, age-band, after-death or permit alert, by person."""
    raised = ~F.col("is_conforme_couverture")
    for f in ALERT_FLAGS:
        raised = raised | F.coalesce(F.col(f), F.lit(False))
    return (
        fact.where(raised)
        .select("pk_prestation", "numero_individu", "type_prestation", "montant_prestation", "date_prestation", "is_conforme_couverture", *ALERT_FLAGS)
        .orderBy("numero_individu", "pk_prestation")
    )


def kpis(monthly: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Total paid per month, overall and per contract type."""
    return monthly.groupBy("mois").agg(
        F.sum("total_mensuel").alias("total_verse"), *[F.sum(f"mnt_{t}").alias(f"mnt_{t}") for t in contract.payment_types]
    )


def compliance(fact: DataFrame) -> DataFrame:
    """Share of payments made while covered; NULL without payments."""
    agg = fact.agg(F.count(F.lit(1)).alias("nb_payments"), F.count_if(F.col("is_conforme_couverture")).alias("nb_covered"))
    rate = F.when(F.col("nb_payments") > 0, F.col("nb_covered") / F.col("nb_payments")).cast("double")
    return agg.select("nb_payments", "nb_covered", rate.alias("compliance_rate"))


# Alert families of the board: rule code and the fact flag that raises it.
PAYMENT_ALERTS = (
    ("RG_15", "is_montant_suspect"),
    ("RG_20", "is_alerte_senior"),
    ("RG_25", "is_alerte_lamal_age"),
    ("RG_26", "is_verse_apres_deces"),
    ("RG_27", "is_migrant_sans_permis"),
)


def alerts(fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every raised alert: one row per payment and flag, plus one per person-month over the cap.

    Payment flags are unpivoted in one pass with ``explode`` of the raised
    rule codes; no union per flag.
    """
    codes = F.filter(F.array(*[F.when(F.coalesce(F.col(f), F.lit(False)), F.lit(code)) for code, f in PAYMENT_ALERTS]), lambda x: x.isNotNull())
    per_payment = fact.select(
        F.explode(codes).alias("rule"),
        "pk_prestation",
        "numero_individu",
        first_of_month("date_prestation").alias("mois"),
        F.col("montant_prestation").cast("decimal(22,2)").alias("montant"),
    )
    per_month = monthly.where(F.col("is_plafond_mensuel_depasse")).select(
        F.lit("RG_19").alias("rule"),
        F.lit(None).cast("string").alias("pk_prestation"),
        "numero_individu",
        "mois",
        F.col("total_mensuel").cast("decimal(22,2)").alias("montant"),
    )
    return per_payment.unionByName(per_month)


def duplicate_rent_months(rents: DataFrame) -> DataFrame:
    return rents.where(F.col("is_doublon_loyer")).select("numero_dossier", "mois", "nb_loyers_du_mois", "total_loyer")


def heatmap(monthly: DataFrame) -> DataFrame:
    """One row per person and year with twelve monthly totals (conditional aggregation, no pivot pass)."""
    rows = monthly.where(F.col("mois").isNotNull())
    months = [F.max(F.when(F.month("mois") == m, F.col("total_mensuel"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("numero_individu", F.year("mois").alias("annee")).agg(*months)


def after_death(fact: DataFrame, persons: DataFrame) -> DataFrame:
    """Per deceased person paid after death: count, total and first and last such payment."""
    paid = fact.where(F.col("is_verse_apres_deces")).groupBy("numero_individu").agg(
        F.count(F.lit(1)).alias("nb_payments"),
        exact_sum("montant_prestation").alias("total_after_death"),
        F.min("date_prestation").alias("first_payment"),
        F.max("date_prestation").alias("last_payment"),
    )
    deaths = persons.select("numero_individu", "date_deces")
    return paid.join(deaths, "numero_individu", "left").select(
        "numero_individu", "date_deces", "nb_payments", "total_after_death", "first_payment", "last_payment"
    )


def cap_breaches(payments: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per capped type: payments above the cap, their total and total excess."""
    cap = None
    for t, v in contract.caps.items():
        cond = F.col("type_prestation") == F.lit(t)
        cap = F.when(cond, F.lit(v)) if cap is None else cap.when(cond, F.lit(v))
    over = payments.where(F.col("is_montant_suspect")).withColumn("cap", cap.cast("decimal(12,2)"))
    return over.groupBy("type_prestation", "cap").agg(
        F.count(F.lit(1)).alias("nb_over"),
        exact_sum("montant_prestation").alias("total_amount"),
        exact_sum(F.col("montant_prestation") - F.col("cap")).alias("total_excess"),
    )


def retention(fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Flag (not filter) payments older than the retention period."""
    limit = F.add_months(F.lit(contract.as_of), -12 * contract.retention_years)
    return fact.select("pk_prestation", "date_prestation", (F.col("date_prestation") < limit).alias("is_hors_retention"))


def monthly_beneficiaries(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact payment count and HyperLogLog++ estimate of distinct beneficiaries per month."""
    rows = payments.where(F.col("date_prestation").isNotNull())
    return rows.groupBy(first_of_month("date_prestation").alias("mois")).agg(
        F.count(F.lit(1)).alias("nb_payments"),
        F.approx_count_distinct("numero_individu", rsd).cast("double").alias("approx_beneficiaries"),
    )


def amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per valid type (rank error 1/accuracy)."""
    rows = payments.where(F.col("is_type_valide") & F.col("montant_prestation").isNotNull())
    q = F.percentile_approx("montant_prestation", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("type_prestation").agg(F.count(F.lit(1)).alias("n_payments"), q.alias("_q"))
    return agg.select(
        "type_prestation",
        "n_payments",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def advances_without_follow_up(payments: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Pension advances with no later payment to the same person within the follow-up months.

    Only advances whose whole follow-up window lies on or before ``as_of`` are
    judged.  The next payment day per person is found on distinct (person,
    day) points, so a heavily paid person does not concentrate in one task.
    """
    months = contract.follow_up_months
    cand = payments.where(
        (F.col("type_prestation") == F.lit(contract.advance_type))
        & F.col("numero_individu").isNotNull()
        & F.col("date_prestation").isNotNull()
        & (F.add_months("date_prestation", months) <= F.lit(contract.as_of))
    )
    nxt = next_point(payments, "numero_individu", "date_prestation", "_next")
    j = cand.join(nxt, ["numero_individu", "date_prestation"], "left")
    lonely = F.col("_next").isNull() | (F.col("_next") > F.add_months("date_prestation", months))
    return j.where(lonely).select("id", "numero_individu", "date_prestation", "montant_prestation")


def ghost_household_rents(payments: DataFrame, memberships: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Rent paid while every membership of the payer's last household had ended.

    The payer's last household (latest start on or before the payment day,
    ties to the greatest household) is resolved per distinct (person, day),
    then compared with the household's latest normalised end.
    """
    rents = payments.where(
        (F.col("type_prestation") == F.lit(contract.rent_type)) & F.col("numero_individu").isNotNull() & F.col("date_prestation").isNotNull()
    )
    pts = distinct_points(rents, "numero_individu", "date_prestation")
    last = latest_before(pts, memberships, "numero_individu", "date_prestation", "date_debut", "numero_dossier")
    last = last.where(F.col("numero_dossier").isNotNull())
    ends = memberships.where(F.col("numero_dossier").isNotNull()).groupBy("numero_dossier").agg(F.max("date_fin_normalisee").alias("household_end"))
    ghosts = last.join(ends, "numero_dossier").where(F.col("household_end") < F.col("date_prestation"))
    out = attach_profile(rents, ghosts, "numero_individu", "date_prestation")
    return out.where(F.col("numero_dossier").isNotNull()).select("id", "numero_individu", "date_prestation", "numero_dossier", "household_end")


# Rule codes and labels of the compliance dashboard, in display order.
DASHBOARD_RULES = (
    ("RG_06", "RG_06 Dates de naissance ou de décès incohérentes"),
    ("RG_09", "RG_09 Permis hors domaine"),
    ("RG_10", "RG_10 Type de prestation hors domaine"),
    ("RG_14", "RG_14 Montant nul ou négatif"),
    ("RG_15", "RG_15 Montant au-dessus du plafond"),
    ("RG_16", "RG_16 Forfait d'entretien versé plusieurs fois dans le mois"),
    ("RG_17", "RG_17 Loyer versé plusieurs fois au même dossier dans le mois"),
    ("RG_18", "RG_18 Versement sans couverture"),
    ("RG_19", "RG_19 Plafond mensuel dépassé"),
    ("RG_20", "RG_20 Forfait d'entretien à un senior"),
    ("RG_25", "RG_25 Prime LAMal hors tranche d'âge"),
    ("RG_26", "RG_26 Versement après décès"),
    ("RG_27", "RG_27 Prestation sans permis valide"),
    ("RG_28", "RG_28 Numéro AVS mal formé"),
    ("RG_29", "RG_29 Permis qui se chevauchent"),
)


def dashboard(silver: Silver, gold: Gold, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Fifteen rows of (code, regle, nb_anomalies), zeros included.

    One conditional aggregation per input (each input scanned once), the
    counts unpivoted with ``stack`` semantics through ``explode``.
    """

    def true(c: str):
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    def false(c: str):
        return F.count_if(~F.coalesce(F.col(c), F.lit(True)))

    parts = [
        silver.persons.agg(false("is_dates_coherentes").alias("RG_06"), false("is_navs_valide").alias("RG_28")),
        silver.permits.agg(false("is_permis_valide").alias("RG_09")),
        repeated_in_month(gold.fact.where(F.col("type_prestation") == F.lit(contract.allowance_type)), "numero_individu", "date_prestation", "n").agg(
            F.count(F.lit(1)).alias("RG_16")
        ),
        gold.rents.agg(true("is_doublon_loyer").alias("RG_17")),
        # The fact has one row per payment, with the payment's own columns.
        gold.fact.agg(
            false("is_type_valide").alias("RG_10"),
            F.count_if(F.col("montant_prestation") <= 0).alias("RG_14"),
            true("is_montant_suspect").alias("RG_15"),
            false("is_conforme_couverture").alias("RG_18"),
            true("is_alerte_senior").alias("RG_20"),
            true("is_alerte_lamal_age").alias("RG_25"),
            true("is_verse_apres_deces").alias("RG_26"),
            true("is_migrant_sans_permis").alias("RG_27"),
        ),
        gold.monthly.agg(true("is_plafond_mensuel_depasse").alias("RG_19")),
        count_overlapping(silver.permits, "numero_individu", "date_debut", "date_fin_normalisee", "RG_29"),
    ]
    labels = dict(DASHBOARD_RULES)
    rows = None
    for part in parts:
        unpivoted = part.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("code"), F.lit(labels[c]).alias("regle"), F.col(c).cast("bigint").alias("nb_anomalies")) for c in part.columns])).alias("r")
        ).select("r.*")
        rows = unpivoted if rows is None else rows.unionByName(unpivoted)
    return rows.orderBy("code")


# ---- jobs over a data folder -------------------------------------------------


def _layers(spark: SparkSession, data_dir: str, shared: bool = False) -> tuple[Silver, Gold]:
    s = Silver.from_folder(spark, data_dir)
    return s, Gold(s, shared=shared)


def uncovered_payments_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments made without coverage on the payment day, with the household attributed."""
    return uncovered_payments(_layers(spark, data_dir)[1].fact)


def flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review list of payments that are uncovered or carry a senior, age-band, after-death or permit alert."""
    return flagged(_layers(spark, data_dir)[1].fact)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid per month, overall and per contract payment type."""
    return kpis(build_monthly_mart(Silver.from_folder(spark, data_dir).payments))


def coverage_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments made while the beneficiary had coverage."""
    return compliance(_layers(spark, data_dir)[1].fact)


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raised alert of six families, per payment or per person-month over the cap."""
    g = _layers(spark, data_dir, shared=True)[1]
    return alerts(g.fact, g.monthly)


def duplicate_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households paid rent more than once in the same month."""
    return duplicate_rent_months(build_household_rent(rent_payments(Silver.from_folder(spark, data_dir))))


def spend_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per person and year, one column per month."""
    return heatmap(build_monthly_mart(Silver.from_folder(spark, data_dir).payments))


def largest_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten households with the most distinct members."""
    return largest_groups(stage_memberships(read_table(spark, data_dir, "bronze_membership")), "numero_dossier", "numero_individu", 10)


def post_death_overpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts paid after death, per deceased beneficiary."""
    s, g = _layers(spark, data_dir)
    return after_death(g.fact, s.persons)


def cap_breaches_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capped payment type, the payments above the cap and the total excess."""
    return cap_breaches(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def retention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags payments older than the legal retention period; no row is removed."""
    return retention(keys_only(Silver.from_folder(spark, data_dir)).fact)


def approx_monthly_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payments and an approximate count of distinct beneficiaries per month."""
    return monthly_beneficiaries(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per valid payment type."""
    return amount_quantiles(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def advance_without_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pension advances not followed by another payment to the person within six months."""
    return advances_without_follow_up(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def ghost_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent paid while every membership of the payer's last household had ended."""
    return ghost_household_rents(
        stage_payments(read_table(spark, data_dir, "bronze_payment")), stage_memberships(read_table(spark, data_dir, "bronze_membership"))
    )


def rule_audit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One anomaly count per audited business rule, fifteen rows, zeros included."""
    s, g = _layers(spark, data_dir, shared=True)
    return dashboard(s, g)


# Reference SQL (DuckDB dialect) for reports whose result can be stated exactly.
def _sql_ctes() -> str:
    from audra.plans import gold as G
    from audra.plans import silver as S

    return f"sp AS ({S.SILVER_PAYMENTS_SQL}), sd AS ({S.SILVER_MEMBERSHIPS_SQL}), f AS ({G.PAYMENT_FACT_SQL})"


UNCOVERED_PAYMENTS_BY_HOUSEHOLD_SQL = f"""
WITH {_sql_ctes()}
SELECT pk_prestation, numero_individu, type_prestation, montant_prestation, date_prestation, numero_dossier
FROM f WHERE NOT is_conforme_couverture
"""

COVERAGE_COMPLIANCE_RATE_SQL = f"""
WITH {_sql_ctes()}
SELECT count(*) AS nb_payments, count(*) FILTER (WHERE is_conforme_couverture) AS nb_covered,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE is_conforme_couverture) AS DOUBLE) / count(*) END AS compliance_rate
FROM f
"""

RETENTION_FLAGS_SQL = f"""
WITH {_sql_ctes()}
SELECT pk_prestation, date_prestation, date_prestation < DATE '2016-07-01' AS is_hors_retention FROM f
"""

LARGEST_HOUSEHOLDS_SQL = f"""
WITH {_sql_ctes()}
SELECT CAST(row_number() OVER (ORDER BY nb_membres DESC, numero_dossier) AS INTEGER) AS rang, numero_dossier, nb_membres
FROM (SELECT numero_dossier, count(DISTINCT numero_individu) AS nb_membres FROM sd
      WHERE numero_dossier IS NOT NULL GROUP BY numero_dossier)
ORDER BY nb_membres DESC, numero_dossier LIMIT 10
"""

ADVANCE_WITHOUT_FOLLOW_UP_SQL = f"""
WITH {_sql_ctes()}
SELECT a.id, a.numero_individu, a.date_prestation, a.montant_prestation FROM sp a
WHERE a.type_prestation = 'AVANCE_RENTE' AND a.numero_individu IS NOT NULL AND a.date_prestation IS NOT NULL
  AND a.date_prestation + INTERVAL 6 MONTH <= DATE '2026-07-01'
  AND NOT EXISTS (SELECT 1 FROM sp o WHERE o.numero_individu = a.numero_individu AND o.id <> a.id
                  AND o.date_prestation > a.date_prestation AND o.date_prestation <= a.date_prestation + INTERVAL 6 MONTH)
"""


def _gold_ctes() -> str:
    from audra.plans import gold as G
    from audra.plans import silver as S

    return (
        f"sp AS ({S.SILVER_PAYMENTS_SQL}), si AS ({S.SILVER_PERSONS_SQL}), sd AS ({S.SILVER_MEMBERSHIPS_SQL}), "
        f"sv AS ({S.SILVER_PERMITS_SQL}), f AS ({G.PAYMENT_FACT_SQL}), m AS ({G.MONTHLY_PERSON_MART_SQL}), "
        f"r AS ({G.HOUSEHOLD_RENT_MONTHLY_SQL})"
    )


FLAGGED_PAYMENTS_SQL = f"""
WITH {_gold_ctes()}
SELECT pk_prestation, numero_individu, type_prestation, montant_prestation, date_prestation, is_conforme_couverture,
       is_alerte_senior, is_alerte_lamal_age, is_verse_apres_deces, is_migrant_sans_permis
FROM f WHERE NOT is_conforme_couverture OR is_alerte_senior OR is_alerte_lamal_age OR is_verse_apres_deces
          OR coalesce(is_migrant_sans_permis, false)
"""

MONTHLY_KPIS_SQL = f"""
WITH {_gold_ctes()}
SELECT mois, CAST(sum(total_mensuel) AS DECIMAL(32, 2)) AS total_verse,
  {", ".join(f"CAST(sum(mnt_{t}) AS DECIMAL(32, 2)) AS mnt_{t}" for t in DEFAULT_CONTRACT.payment_types)}
FROM m GROUP BY mois
"""

ALERT_BOARD_SQL = f"""
WITH {_gold_ctes()}
{" UNION ALL ".join(
    f"SELECT '{code}' AS rule, pk_prestation, numero_individu, CAST(date_trunc('month', date_prestation) AS DATE) AS mois, "
    f"CAST(montant_prestation AS DECIMAL(22, 2)) AS montant FROM f WHERE {flag}"
    for code, flag in PAYMENT_ALERTS)}
UNION ALL
SELECT 'RG_19', NULL, numero_individu, mois, total_mensuel FROM m WHERE is_plafond_mensuel_depasse
"""

DUPLICATE_RENTS_SQL = f"""
WITH {_gold_ctes()}
SELECT numero_dossier, mois, nb_loyers_du_mois, total_loyer FROM r WHERE nb_loyers_du_mois > 1
"""

SPEND_HEATMAP_SQL = f"""
WITH {_gold_ctes()}
SELECT numero_individu, CAST(year(mois) AS INTEGER) AS annee,
  {", ".join(f"sum(total_mensuel) FILTER (WHERE month(mois) = {k}) AS m{k:02d}" for k in range(1, 13))}
FROM m WHERE mois IS NOT NULL GROUP BY ALL
"""

POST_DEATH_OVERPAYMENTS_SQL = f"""
WITH {_gold_ctes()}
SELECT f.numero_individu, i.date_deces, count(*) AS nb_payments, CAST(sum(f.montant_prestation) AS DECIMAL(22, 2)) AS total_after_death,
       min(f.date_prestation) AS first_payment, max(f.date_prestation) AS last_payment
FROM f LEFT JOIN si i ON i.numero_individu = f.numero_individu
WHERE f.is_verse_apres_deces GROUP BY f.numero_individu, i.date_deces
"""

CAP_BREACHES_BY_TYPE_SQL = f"""
WITH {_gold_ctes()},
c AS (SELECT * FROM (VALUES {", ".join(f"('{t}', {v})" for t, v in DEFAULT_CONTRACT.payment_caps)}) AS t(type_prestation, cap))
SELECT sp.type_prestation, CAST(c.cap AS DECIMAL(12, 2)) AS cap, count(*) AS nb_over,
       CAST(sum(montant_prestation) AS DECIMAL(22, 2)) AS total_amount, CAST(sum(montant_prestation - c.cap) AS DECIMAL(22, 2)) AS total_excess
FROM sp JOIN c ON c.type_prestation = sp.type_prestation WHERE montant_prestation > c.cap GROUP BY ALL
"""

GHOST_HOUSEHOLDS_SQL = f"""
WITH {_gold_ctes()},
rent AS (SELECT * FROM sp WHERE type_prestation = 'LOYER' AND numero_individu IS NOT NULL AND date_prestation IS NOT NULL),
last AS (SELECT rent.id, d.numero_dossier,
                row_number() OVER (PARTITION BY rent.id ORDER BY d.date_debut DESC, d.numero_dossier DESC) AS rn
         FROM rent JOIN sd d ON d.numero_individu = rent.numero_individu AND d.date_debut <= rent.date_prestation),
ends AS (SELECT numero_dossier, max(date_fin_normalisee) AS household_end FROM sd GROUP BY numero_dossier)
SELECT rent.id, rent.numero_individu, rent.date_prestation, last.numero_dossier, ends.household_end
FROM rent JOIN last ON last.id = rent.id AND last.rn = 1 JOIN ends ON ends.numero_dossier = last.numero_dossier
WHERE ends.household_end < rent.date_prestation
"""

RULE_AUDIT_DASHBOARD_SQL = f"""
WITH {_gold_ctes()},
counts AS (
  SELECT 'RG_06' AS code, (SELECT count(*) FROM si WHERE is_dates_coherentes = false) AS n
  UNION ALL SELECT 'RG_09', (SELECT count(*) FROM sv WHERE is_permis_valide = false)
  UNION ALL SELECT 'RG_10', (SELECT count(*) FROM sp WHERE is_type_valide = false)
  UNION ALL SELECT 'RG_14', (SELECT count(*) FROM sp WHERE montant_prestation <= 0)
  UNION ALL SELECT 'RG_15', (SELECT count(*) FROM sp WHERE is_montant_suspect)
  UNION ALL SELECT 'RG_16', (SELECT count(*) FROM (SELECT 1 FROM f WHERE type_prestation = 'FORFAIT_ENTRETIEN'
                             GROUP BY numero_individu, date_trunc('month', date_prestation) HAVING count(*) > 1))
  UNION ALL SELECT 'RG_17', (SELECT count(*) FROM r WHERE is_doublon_loyer)
  UNION ALL SELECT 'RG_18', (SELECT count(*) FROM f WHERE NOT is_conforme_couverture)
  UNION ALL SELECT 'RG_19', (SELECT count(*) FROM m WHERE is_plafond_mensuel_depasse)
  UNION ALL SELECT 'RG_20', (SELECT count(*) FROM f WHERE is_alerte_senior)
  UNION ALL SELECT 'RG_25', (SELECT count(*) FROM f WHERE is_alerte_lamal_age)
  UNION ALL SELECT 'RG_26', (SELECT count(*) FROM f WHERE is_verse_apres_deces)
  UNION ALL SELECT 'RG_27', (SELECT count(*) FROM f WHERE is_migrant_sans_permis)
  UNION ALL SELECT 'RG_28', (SELECT count(*) FROM si WHERE is_navs_valide = false)
  UNION ALL SELECT 'RG_29', (SELECT count(*) FROM sv a JOIN sv b ON a.numero_individu = b.numero_individu
                             AND a.date_debut < b.date_debut AND a.date_fin_normalisee >= b.date_debut)),
labels AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{label.replace(chr(39), chr(39) * 2)}')" for c, label in DASHBOARD_RULES)}) AS t(code, regle))
SELECT counts.code, labels.regle, counts.n AS nb_anomalies FROM counts JOIN labels USING (code)
"""
