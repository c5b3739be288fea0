"""Case reviews: double payments, interrupted coverage, restated months, and the effect of a changed contract."""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.functions.columns import exact_sum, exceeds_cap, in_domain, surrogate_key, utc_midnight
from audra.operators.dedup import TRACE_ORDER
from audra.operators.temporal import covered_gaps, overlap_counts
from audra.plans.gold import Gold
from audra.plans.silver import PAYMENT_KEY, Silver, stage_payments
from audra.sources.tables import BRONZE_TABLES, read_bronze, read_table

COPIED = ("id", "numero_individu", "type_prestation", "montant_prestation", "date_debut_prestation", "date_fin_prestation")
# First month that closed after ingestion began.
FIRST_CLOSED_MONTH = dt.date(2025, 1, 1)


def double_payments(payments: DataFrame) -> DataFrame:
    """Payments whose covered period overlaps that of another payment of the same type to the same person."""
    found = overlap_counts(payments.select(*COPIED), ("numero_individu", "type_prestation"), "date_debut_prestation", "date_fin_prestation")
    return found.where("overlaps > 0").select(*COPIED, F.col("overlaps").alias("nb_chevauchements"), F.col("chain_start").alias("groupe_debut"))


def gaps_with_payments(coverage: DataFrame, payments: DataFrame) -> DataFrame:
    """Interruptions of each person's coverage, with the payments made during them.

    Payments are summed per person and day before they meet the gaps, so an
    account with very many payments brings at most one row per day.
    """
    gaps = covered_gaps(coverage, "numero_individu", "date_debut", "date_fin_normalisee", "debut_interruption", "fin_interruption")
    amount = F.coalesce("montant_prestation", F.lit(0).cast("decimal(12,2)"))
    days = payments.groupBy(F.col("numero_individu").alias("paid_to"), "date_prestation").agg(F.count("*").alias("n"), exact_sum(amount).alias("total"))
    inside = (F.col("numero_individu") == F.col("paid_to")) & F.col("date_prestation").between(F.col("debut_interruption"), F.col("fin_interruption"))
    length = F.datediff("fin_interruption", "debut_interruption") + 1
    return gaps.join(days, inside, "left").groupBy("numero_individu", "debut_interruption", "fin_interruption", length.alias("nb_jours")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("nb_versements"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total_versements")
    )


def restated_months(bronze_payment: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Each month's payments as known when it closed and as known now, for months from ``first`` that closed by ``as_of``.

    A version counts at a month's close if it was the latest ingested before.  Its
    own date says which month that is, so one pass over the ranked versions
    settles every closing time.
    """
    rows = bronze_payment.where(F.col("id").isNotNull())
    ranked = [*TRACE_ORDER, *(c for c in rows.columns if c not in PAYMENT_KEY and c not in TRACE_ORDER)]
    versions = Window.partitionBy(*PAYMENT_KEY).orderBy(*(F.asc_nulls_first(c) for c in ranked))
    month = F.trunc("date_prestation", "month")
    closes = utc_midnight(F.add_months(month, 1))
    rows = rows.select(
        "id",
        month.alias("mois"),
        F.col("montant_prestation").alias("amount"),
        (F.coalesce(F.col("_ingested_at") < closes, F.lit(False)) & F.coalesce(F.lead("_ingested_at").over(versions) >= closes, F.lit(True))).alias("closed"),
        F.lead(F.lit(1)).over(versions).isNull().alias("current"),
    )
    amount = lambda state: F.max(F.when(F.col(state), F.col("amount"))).alias(f"{state}_amount")
    states = rows.where("closed OR current").groupBy("id", "mois").agg(F.max("closed").alias("closed"), F.max("current").alias("current"), amount("closed"), amount("current"))
    both = F.col("closed") & F.col("current")
    total = lambda state: F.coalesce(exact_sum(f"{state}_amount"), F.lit(0)).cast("decimal(22,2)")
    found = states.groupBy("mois").agg(
        total("closed").alias("total_cloture"),
        total("current").alias("total_actuel"),
        F.count_if("closed").alias("nb_cloture"),
        F.count_if("current").alias("nb_actuel"),
        F.count_if(F.col("current") & ~F.col("closed")).alias("nb_ajoutes"),
        F.count_if(F.col("closed") & ~F.col("current")).alias("nb_retires"),
        F.count_if(both & ~F.col("closed_amount").eqNullSafe(F.col("current_amount"))).alias("nb_corriges"),
    )
    last = as_of.replace(day=1)
    months = bronze_payment.sparkSession.range((last.year - first.year) * 12 + last.month - first.month)
    months = months.select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("mois"))
    out = months.join(found, "mois", "left").fillna(0, [c for c in found.columns if c.startswith("nb_")])
    zero = F.lit(0).cast("decimal(22,2)")
    closed, now = F.coalesce("total_cloture", zero), F.coalesce("total_actuel", zero)
    return out.select(
        "mois", closed.alias("total_cloture"), now.alias("total_actuel"), (now - closed).cast("decimal(22,2)").alias("ecart"),
        "nb_cloture", "nb_actuel", "nb_ajoutes", "nb_retires", "nb_corriges",
    )


# What only the payment's own flags depend on; a contract that changes nothing else shares the rest of the fact.
PAYMENT_RULES = ("payment_types", "payment_caps")


def changed_values(both: DataFrame, columns: list[str]) -> DataFrame:
    """One row per pk_prestation and column whose value differs between ``b`` and ``a`` (null equals null), values as text."""
    text = lambda side, c: F.col(f"{side}.{c}").cast("string")
    pairs = F.array(*(F.struct(F.lit(c).alias("colonne"), text("b", c).alias("valeur_avant"), text("a", c).alias("valeur_apres")) for c in columns))
    return both.select("pk_prestation", F.inline(F.filter(pairs, lambda x: ~x["valeur_avant"].eqNullSafe(x["valeur_apres"]))))


def contract_impact(bronze: dict[str, DataFrame], present: Contract, proposed: Contract) -> DataFrame:
    """Every value of the payment fact that another contract would change: pk_prestation, colonne, valeur_avant, valeur_apres.

    Where the contracts differ only in PAYMENT_RULES, both versions of the flags
    that depend on these are computed side by side in one pass over the payments.
    """
    changed = {f.name for f in fields(Contract) if getattr(present, f.name) != getattr(proposed, f.name)}
    if not changed <= set(PAYMENT_RULES):
        before, after = (Gold(Silver(*(bronze[t] for t in BRONZE_TABLES), contract)).fact for contract in (present, proposed))
        return changed_values(before.alias("b").join(after.alias("a"), "pk_prestation", "full"), before.columns[1:])
    payments = stage_payments(bronze["bronze_payment"], present)
    flags = lambda c: F.struct(in_domain("type_prestation", c.payment_types).alias("is_type_valide"), exceeds_cap("type_prestation", "montant_prestation", c.caps).alias("is_montant_suspect"))
    key = surrogate_key("id", "numero_individu", marker=present.null_key_marker)
    return changed_values(payments.select(key.alias("pk_prestation"), flags(present).alias("b"), flags(proposed).alias("a")), ["is_type_valide", "is_montant_suspect"])


def payment_overlap_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of one person and type that cover the same days, with the start of their chain of overlaps."""
    return double_payments(stage_payments(read_table(spark, data_dir, "bronze_payment")))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions in each person's coverage, with the payments made during them."""
    silver = Silver.from_folder(spark, data_dir)
    return gaps_with_payments(silver.coverage, silver.payments)


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's total paid has moved since the month closed."""
    return restated_months(read_table(spark, data_dir, "bronze_payment"), FIRST_CLOSED_MONTH, DEFAULT_CONTRACT.as_of)


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact values that change if rents are capped at 2800, integration allowances at 1000, and transport aid becomes a type."""
    present = DEFAULT_CONTRACT
    caps = present.caps | {"LOYER": 2800, "FORFAIT_INTEGRATION": 1000}
    proposed = present.with_(payment_caps=tuple(caps.items()), payment_types=(*present.payment_types, "AIDE_TRANSPORT"))
    return contract_impact(read_bronze(spark, data_dir).by_name(), present, proposed)
