"""The scheduled build: freshness, silver, coverage, gold, permit history, checks, publication, access log.

:func:`publish_audited` implements write-audit-publish on a
:class:`~audra.sources.storage.VersionedTable`: a build is staged, its
blocking checks run on the staged files, and readers switch only when they
pass.  :func:`run_build` chains the whole pipeline in dependency order and
writes each layer once, so later steps read stored tables instead of
recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.operators import checks as K
from audra.operators.history import scd2_snapshot, state_at
from audra.operators.privacy import access_row, log_access, residue, subjects
from audra.plans.gold import FACT_SCHEMA, Gold, build_household_rent, build_monthly_mart, enforce_schema
from audra.plans.history import PERMIT_CARRIED, PERMIT_TRACKED, permit_history
from audra.plans.privacy import forget_subjects
from audra.plans.quality import RESULT_SCHEMA, QualityGateError, declared_checks, run_checks, strict_checks
from audra.plans.silver import DESCRIPTIONS, Silver, unify_periods
from audra.session import run_folder
from audra.sources.bronze import BronzeStore
from audra.sources.storage import VersionedTable, with_comments
from audra.sources.tables import BRONZE_TABLES, read_bronze, read_table
from audra.streaming.changes import read_changes, stream_to_bronze


class PublishRejected(RuntimeError):
    """The staged build failed a blocking check; the published table is unchanged."""


def blocking_checks(staged: DataFrame, bronze: dict[str, DataFrame], contract: Contract) -> DataFrame:
    """(check, failures) of the blocking checks of a staged fact, in one job."""
    parts = [
        K.reconcile_counts(bronze["bronze_payment"], staged, contract.reconciliation_tolerance).select(
            F.lit("reconciliation").alias("check_name"), F.col("is_failing").cast("bigint").alias("failures")
        ),
        K.row_count_check(bronze, contract.minimums).agg(F.count_if("is_failing").alias("failures")).select(
            F.lit("minimum_rows").alias("check_name"), "failures"
        ),
        staged.agg(F.count_if(F.col("pk_prestation").isNull()).alias("failures")).select(F.lit("pk_not_null").alias("check_name"), "failures"),
        K.check_unique(staged, "pk_prestation", "payment_fact").agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("pk_unique").alias("check_name"), "failures"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_audited(spark: SparkSession, fact: DataFrame, table: VersionedTable, bronze: dict[str, DataFrame], contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Stage ``fact``, audit the staged files, and switch readers only when every blocking check passes.

    Returns the published table as read after the run; on a failed audit it
    raises :class:`PublishRejected` and the previous version stays published.
    """
    fact = enforce_schema(fact, FACT_SCHEMA)
    version = table.stage(fact)
    staged = spark.read.schema(FACT_SCHEMA).parquet(f"{table.path}/versions/{version}")
    failed = [r["check_name"] for r in blocking_checks(staged, bronze, contract).where(F.col("failures") > 0).collect()]
    if failed:
        table.discard(version)
        raise PublishRejected(f"blocking checks failed on the staged build: {failed}")
    table.publish(version)
    return table.read(FACT_SCHEMA)


GOLD_PARTS = ("payment_fact", "monthly_person_mart", "household_rent_monthly", "permit_history")
SILVER_TABLES = ("silver_persons", "silver_memberships", "silver_permits", "silver_payments", "coverage_periods")


def store_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str, contract: Contract = DEFAULT_CONTRACT) -> Silver:
    """Write the silver tables and the coverage periods below ``root``, each once, and read them back."""
    silver = Silver(*(bronze[t] for t in BRONZE_TABLES), contract)
    stored: list[DataFrame] = []
    for name in SILVER_TABLES:
        # Coverage is derived from the stored memberships and permits.
        df = unify_periods(stored[1], stored[2]) if name == "coverage_periods" else getattr(silver, name.removeprefix("silver_"))
        table = VersionedTable(spark, f"{root}/silver/{name}")
        text, comments = DESCRIPTIONS[name]
        table.replace(with_comments(df, comments))
        table.describe(text)
        stored.append(table.read())
    return Silver.from_stored(*stored, contract)


def stage_gold(spark: SparkSession, silver: Silver, bronze: dict[str, DataFrame], root: str, contract: Contract = DEFAULT_CONTRACT, replay: bool = False) -> tuple[VersionedTable, str, Gold]:
    """Write the fact, both monthly aggregates and the permit history as one version, not yet visible.

    The permit history goes on from the published one by a snapshot of the present
    permits; without one, or with ``replay``, it is replayed from all of bronze.
    """
    table = VersionedTable(spark, f"{root}/gold")
    version = table.stage(enforce_schema(Gold(silver).fact, FACT_SCHEMA), part="payment_fact")
    try:
        fact = table.read_version(version, FACT_SCHEMA, "payment_fact")
        parts = {"monthly_person_mart": build_monthly_mart(fact, contract), "household_rent_monthly": build_household_rent(fact, contract)}
        for name, df in parts.items():
            table.stage(df, version, ("mois",), name)
            parts[name] = table.read_version(version, part=name).select(*df.columns)
        earlier = None if replay else table.read(part="permit_history")
        if earlier is None:
            history = permit_history(bronze["bronze_permit"], last_run=contract.as_of_ts)
        else:
            current = state_at(bronze["bronze_permit"], ["id"], contract.as_of_ts).select("id", *PERMIT_CARRIED, *PERMIT_TRACKED)
            history = scd2_snapshot(earlier, current, "id", PERMIT_TRACKED, contract.as_of_ts)
        table.stage(history, version, part="permit_history")
    except Exception:
        table.discard(version)
        raise
    return table, version, Gold.from_stored(fact, *parts.values(), contract)


def build_tables(spark: SparkSession, bronze: dict[str, DataFrame], root: str, contract: Contract = DEFAULT_CONTRACT, replay: bool = False) -> VersionedTable:
    """Rebuild silver and gold from bronze and publish gold, without the check suite."""
    table, version, _ = stage_gold(spark, store_silver(spark, bronze, root, contract), bronze, root, contract, replay)
    table.publish(version)
    return table


def run_build(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    root: str,
    contract: Contract = DEFAULT_CONTRACT,
    role: str | None = None,
    strict: bool = False,
    invocation_id: str | None = None,
) -> DataFrame:
    """Run the pipeline in dependency order; returns one row per step with its status, rows and seconds.

    Steps: freshness, silver (written once), staged gold (fact, aggregates and
    permit history), the checks with severities (failing rows and history stored),
    publication of all gold tables at once, then an access-log row, appended also
    when a step fails.  Every check is judged before an error stops the run, which
    leaves published gold as it was.  A strict run judges the blocking rules alone,
    all of them as errors.
    """
    invocation_id = invocation_id or uuid.uuid4().hex
    role = role or contract.default_role
    steps: list[tuple[str, str, int, float]] = []
    clock = [time.perf_counter()]

    def done(step: str, status: str, rows: int) -> None:
        now = time.perf_counter()
        steps.append((step, status, rows, round(now - clock[0], 3)))
        clock[0] = now

    try:
        fresh = K.freshness(bronze, "_ingested_at", contract.as_of_ts, contract.freshness_warn_hours, contract.freshness_error_hours)
        stale = fresh.where(F.col("status") == "error").count()
        done("source_freshness", "warn" if stale else "pass", stale)

        silver = store_silver(spark, bronze, root, contract)
        layers = (silver.persons, silver.memberships, silver.permits, silver.payments, silver.coverage)
        for name, df in zip(SILVER_TABLES, layers, strict=True):
            done(name, "pass", df.count())

        table, version, gold = stage_gold(spark, silver, bronze, root, contract)
        for name in GOLD_PARTS:
            done(name, "pass", table.read_version(version, part=name).count())
        try:
            checks = strict_checks(spark, bronze, contract, silver, gold) if strict else declared_checks(spark, bronze, None, contract, silver=silver, gold=gold)
            results = run_checks(spark, checks, strict=strict, run_id=invocation_id, store=f"{root}/checks")
        except Exception:
            table.discard(version)
            raise
        alerts = results.where(F.col("status") != "pass").count()
        done("checks", "warn" if alerts else "pass", alerts)
        table.publish(version)
        done("publication", "pass", len(GOLD_PARTS))
    except Exception:
        done("failed", "error", 0)
        raise
    finally:
        log_access(f"{root}/access_log", access_row(spark, invocation_id, dt.datetime.now(dt.timezone.utc), "build", role, len(steps), contract.pii_roles))
    return spark.createDataFrame(
        [(invocation_id, s, st, n, sec) for s, st, n, sec in steps], "invocation_id string, step string, status string, rows bigint, seconds double"
    )


def erase(spark: SparkSession, store: BronzeStore, root: str, requests: DataFrame, invocation_id: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Erase the requested persons from every layer; returns this run's part of the erasure log (``<root>/erasure_log``).

    Bronze and the quarantine are rewritten, stored check failures purged, silver,
    gold and the permit history rebuilt, and earlier versions deleted.  Versions
    that another process made are not deleted but raise a RuntimeError that names
    them, after everything else is done: they still hold the persons.
    """
    log, left = forget_subjects(spark, store, requests, f"{root}/erasure_log", invocation_id)
    failures = VersionedTable(spark, f"{root}/checks/failures")
    if failures.current_version():
        failures.replace(spark.createDataFrame([], RESULT_SCHEMA))
    gold = build_tables(spark, store.read_all(), root, contract, replay=True)
    for table in (failures, gold, *(VersionedTable(spark, f"{root}/silver/{name}") for name in SILVER_TABLES)):
        left += [f"{table.path}/versions/{name}" for name in table.drop_old_versions()]
    if left:
        raise RuntimeError(f"earlier versions still hold erased persons; delete {left}")
    return log


def held_rows(store: BronzeStore, root: str, requests: DataFrame) -> DataFrame:
    """Rows of every stored table that belong to a requested person: table_name, numero_individu, row_count."""
    gold = VersionedTable(store.spark, f"{root}/gold")
    tables = store.read_all() | {name: VersionedTable(store.spark, f"{root}/silver/{name}").read() for name in SILVER_TABLES}
    tables |= {"permit_history_replay": gold.read(part="permit_history")} | {name: gold.read(part=name) for name in ("payment_fact", "monthly_person_mart")}
    return residue(tables, requests)


def certify_erasure(spark: SparkSession, store: BronzeStore, root: str, requests: DataFrame, invocation_id: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Erase the requested persons and certify, per person and table, the rows held before and after.

    The certificate is stored below ``<root>/erasure_certificate`` and has no other personal data.
    """
    before = held_rows(store, root, requests).withColumnRenamed("row_count", "rows_before")
    before = spark.createDataFrame(before.toArrow(), before.schema)  # one row per requested person and table
    erase(spark, store, root, requests, invocation_id, contract)
    after = held_rows(store, root, requests).withColumnRenamed("row_count", "rows_after")
    names = [*BRONZE_TABLES, "permit_history_replay", *SILVER_TABLES, "payment_fact", "monthly_person_mart"]
    lines = subjects(requests).withColumn("table_name", F.explode(F.array(*map(F.lit, names))))
    keys = ["numero_individu", "table_name"]
    lines = lines.join(before, keys, "left").join(after, keys, "left").fillna(0, ["rows_before", "rows_after"])
    table = VersionedTable(spark, f"{root}/erasure_certificate")
    table.append(lines.select("numero_individu", "requested_at", "table_name", "rows_before", "rows_after"), invocation_id)
    return table.read(part=f"load={invocation_id}")


# ---- jobs over a data folder -------------------------------------------------


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and publish it through write-audit-publish into a fresh table."""
    bronze = {t: read_table(spark, data_dir, t) for t in BRONZE_TABLES}
    gold = Gold(Silver.from_folder(spark, data_dir))
    table = VersionedTable(spark, run_folder(spark, "audited_publish"))
    return publish_audited(spark, gold.fact, table, bronze)


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled build into a fresh folder below the checkpoint directory."""
    return run_build(spark, read_bronze(spark, data_dir).by_name(), run_folder(spark, "full_build"))


def strict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every blocking rule on a strict build, which publishes gold only if none has an anomaly."""
    root, run = run_folder(spark, "strict_build"), uuid.uuid4().hex
    try:
        run_build(spark, read_bronze(spark, data_dir).by_name(), root, strict=True, invocation_id=run)
    except QualityGateError:
        pass  # the failed run's verdicts are stored
    verdicts = spark.read.parquet(f"{root}/checks/history")
    return verdicts.select(F.col("check_name").alias("code"), F.col("failures").alias("nb_anomalies"), F.col("status").alias("statut"))


def dual_channel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment fact built from what the batch copy and the change stream appended to one bronze store."""
    root = run_folder(spark, "dual_channel_build")
    store = BronzeStore(spark, f"{root}/bronze")
    store.append_tables(data_dir, "batch-copy")
    messages = read_changes(spark, f"{data_dir.rstrip('/')}/cdc_messages.parquet")
    stream_to_bronze(messages, store.root, f"{root}/checkpoint", available_now=True).awaitTermination()
    return build_tables(spark, store.read_all(), root).read(FACT_SCHEMA, "payment_fact")


def erasure_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held of each requested person in every table, before their erasure and after the rebuild."""
    root = run_folder(spark, "erasure_certificate")
    store = BronzeStore(spark, f"{root}/bronze")
    store.append_tables(data_dir, "batch-copy")
    build_tables(spark, store.read_all(), root)
    return certify_erasure(spark, store, root, read_table(spark, data_dir, "erasure_requests"), "certified-run")
