"""Ingestion jobs: change decoding, current state, batch loads and extracts.

Both channels (a periodic batch copy and the change stream) append to the
same bronze tables; the current state of a key is resolved downstream by
ranking versions, never by mutating bronze.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.functions.columns import utc_timestamp
from audra.operators.dedup import dedup_latest
from audra.session import run_folder
from audra.sources import cdc
from audra.sources.bronze import QUARANTINE, BronzeStore
from audra.sources.storage import VersionedTable
from audra.sources.tables import SOURCE_COLUMNS, read_table

PAYMENT_COLUMNS = SOURCE_COLUMNS["bronze_payment"]
PAYMENT_VALUES = PAYMENT_COLUMNS[1:]
# Fields of a version's rank that come before its values.
RANK_PLACE = ("channel", "at", "batch", "partition", "offset")


def payment_versions(bronze_payment: DataFrame, messages: DataFrame) -> DataFrame:
    """Every version of every payment with one comparable rank struct ``_rank``.

    Rank: change messages above every bronze row; messages by (timestamp,
    partition, offset); bronze rows by ``_ingested_at``, ``_batch_id``, then
    their remaining columns left to right (NULLs lowest).
    """
    bronze = bronze_payment.select(
        *PAYMENT_COLUMNS,
        F.struct(
            F.lit(0).alias("channel"),
            F.col("_ingested_at").alias("at"),
            F.col("_batch_id").alias("batch"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            *[F.col(c).alias(f"v_{c}") for c in PAYMENT_VALUES],
            F.col("_source_system").alias("v_source"),
        ).alias("_rank"),
    )
    changes = cdc.row_images(messages, "bronze_payment").select(
        *PAYMENT_COLUMNS,
        F.struct(
            F.lit(1).alias("channel"),
            F.col("timestamp").alias("at"),
            F.lit(None).cast("string").alias("batch"),
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            *[F.lit(None).cast(dict(bronze_payment.dtypes)[c]).alias(f"v_{c}") for c in PAYMENT_VALUES],
            F.lit(None).cast("string").alias("v_source"),
        ).alias("_rank"),
    )
    return bronze.unionByName(changes)


def merge_current_state(bronze_payment: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per non-NULL payment id: the seven source columns of its highest-ranked version.

    Deletes, tombstones and unreadable messages carry no row image and never
    remove a key.
    """
    return newest_versions(payment_versions(bronze_payment, messages)).select(*PAYMENT_COLUMNS)


def newest_versions(versions: DataFrame) -> DataFrame:
    """The highest-ranked of :func:`payment_versions` per non-NULL id, with the fields of its rank that are not values.

    Each value is held once, at its place in the rank.  Versions are dealt by id before
    they are compared, so a task sorts its share of the ids and not a whole input split.
    """
    place = [F.col(f"_rank.{c}").alias(c) for c in RANK_PLACE]
    ranked = F.struct(*place, *PAYMENT_VALUES, F.col("_rank.v_source").alias("v_source"))
    dealt = versions.where(F.col("id").isNotNull()).select("id", ranked.alias("_version")).repartition("id")
    return dealt.groupBy("id").agg(F.max("_version").alias("_version")).select("id", "_version.*")


def high_water_mark(bronze: DataFrame, cursor: str, channel: str, before: dt.datetime) -> DataFrame:
    """One row: the greatest ``cursor`` loaded by ``channel`` before ``before``."""
    loaded = bronze.where((F.col("_source_system") == F.lit(channel)) & (F.col("_ingested_at") < utc_timestamp(before)))
    return loaded.agg(F.max(cursor).alias("last_seen"))


def extract_incremental(source: DataFrame, cursor: str, last_seen) -> DataFrame:
    """Source rows strictly above the high-water mark ``last_seen``; sees inserts only.

    The mark is one scalar, so it becomes a literal predicate that a JDBC or
    Parquet source can push down.  With no mark yet (None), every row is new.
    """
    if last_seen is None:
        return source
    return source.where(F.col(cursor) > F.lit(last_seen))


def current_mark(mark: DataFrame):
    """The scalar value of a one-row high-water-mark DataFrame (None when unset)."""
    row = mark.first()
    return None if row is None else row["last_seen"]


def store_high_water_mark(spark: SparkSession, loaded: DataFrame, cursor: str, previous, path: str) -> None:
    """After a successful load, store max(previous mark, loaded cursor values) as the new mark."""
    new = loaded.agg(F.max(cursor).alias("last_seen"))
    if previous is not None:
        new = new.select(F.greatest(F.col("last_seen"), F.lit(previous)).alias("last_seen"))
    VersionedTable(spark, path).replace(new)


def withdraw_batch(bronze: DataFrame, batch_id: str, keys: tuple[str, ...]) -> DataFrame:
    """Remove one whole ingestion batch, then keep the latest remaining version per key."""
    kept = bronze.where(~F.col("_batch_id").eqNullSafe(F.lit(batch_id)))
    return dedup_latest(kept, keys)


def record_withdrawal(spark: SparkSession, log_path: str, table: str, batch_id: str, at: dt.datetime) -> None:
    """Append (table, batch, time) to the withdrawal log."""
    row = spark.createDataFrame([(table, batch_id)], "table_name string, batch_id string").withColumn("withdrawn_at", utc_timestamp(at))
    row.write.mode("append").parquet(log_path)


def load_typed_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed, comma-separated file with a declared schema; malformed values and other column names or orders fail the load.

    Quoted fields may hold commas, doubled quotes and line breaks; empty
    unquoted fields are NULL; text is kept byte for byte.
    """
    return (
        spark.read.schema(ddl)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def replace_load(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Replace the previous load in full; a failing read leaves the previous load visible."""
    table = VersionedTable(spark, target)
    table.replace(df)
    return table.read()


# ---- jobs over a data folder -------------------------------------------------


def change_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows (operation, source commit time, row image) of every readable payment message."""
    return cdc.decode_payment_changes(read_table(spark, data_dir, "cdc_messages"))


def unparsable_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages whose value is not one complete JSON object, as the quarantine of this run keeps them beside their count."""
    root = run_folder(spark, "unparsable_change_messages")
    store = BronzeStore(spark, root)
    store.quarantine(cdc.unparsable(read_table(spark, data_dir, "cdc_messages")), root.rsplit("/", 1)[1])
    return store.read(QUARANTINE).select("topic", "partition", "offset", "timestamp", "value")


def current_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment id: the newest version across batch-loaded bronze rows and change messages."""
    return merge_current_state(read_table(spark, data_dir, "bronze_payment"), read_table(spark, data_dir, "cdc_messages"))
