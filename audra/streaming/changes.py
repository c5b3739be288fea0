"""Structured Streaming over the change topic.

Three continuous jobs share the decoding of :mod:`audra.sources.cdc`:

* :func:`stream_to_bronze` appends every row image to the bronze table of its
  topic, stamped with one batch id per micro-batch;
* :func:`stream_payment_flags` flags each payment change against the
  contract as it arrives;
* :func:`upsert_current_state` keeps a one-row-per-id payment table current.

Restarts resume from the checkpoint.  Writes are idempotent per micro-batch
(the batch id is made of the query's id, which the checkpoint keeps, and the
epoch, and a retried epoch replaces its own partition), so a replayed epoch
neither loses nor repeats rows.  A fresh checkpoint begins a query with a new
id, whose batches never replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.contract import DEFAULT_CONTRACT, Contract
from audra.functions import columns as C
from audra.operators.privacy import normalised_key
from audra.plans.ingest import PAYMENT_COLUMNS, PAYMENT_VALUES, RANK_PLACE, newest_versions, payment_versions
from audra.sources import cdc
from audra.session import run_folder
from audra.sources.bronze import POSITION, BronzeStore
from audra.sources.storage import BucketedTable, VersionedTable, buckets_for
from audra.sources.tables import BRONZE_TABLES, SOURCE_COLUMNS, TRACE_COLUMNS, read_table


def read_changes(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change topic as a stream, from the earliest offset.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` or
    ``subscribePattern`` ...) it reads Kafka; otherwise it reads Parquet files
    of messages with the same columns from ``path`` with a declared schema.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").option("failOnDataLoss", "true")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(cdc.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file source watches a folder; a single file is watched through its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def bronze_batch(parsed: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Row images of ``table``'s topic, typed and stamped as change-stream rows."""
    rows = parsed.where((F.col("topic") == cdc.topic_of(table)) & F.col("_after").isNotNull())
    return rows.select(
        *cdc.image_columns(table),
        F.current_timestamp().alias("_ingested_at"),
        F.lit("redpanda_cdc").alias("_source_system"),
        F.lit(batch_id).alias("_batch_id"),
        F.struct("timestamp", "partition", "offset").alias(POSITION),
    )


def stream_to_bronze(
    stream: DataFrame,
    target_root: str,
    checkpoint: str,
    available_now: bool = False,
    erasure_log: str | None = None,
):
    """Continuously append row images to the :class:`BronzeStore` at ``target_root``.

    Deletes and tombstones append nothing; unreadable messages go to the store's
    quarantine with their count per batch.  With ``erasure_log`` (a table of
    erased subject keys, read at every micro-batch), messages about erased
    persons are dropped before anything is written; a log that cannot be read
    stops the stream.  Returns the started query.
    """
    spark = stream.sparkSession
    store = BronzeStore(spark, target_root)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = micro_batch_id(spark, epoch_id)
        parsed = cdc.envelope(cdc.parse(batch))
        if erasure_log:
            person = F.when(F.col("_json").isNull(), cdc.person_in_text()).otherwise(image_person())
            parsed = without_erased(parsed, spark.read.parquet(erasure_log), person)
        parsed = parsed.persist()
        try:
            for table in BRONZE_TABLES:
                store.append(table, bronze_batch(parsed, table, batch_id), batch_id)
            store.quarantine(parsed.where(F.col("value").isNotNull() & F.col("_json").isNull()), batch_id)
        finally:
            parsed.unpersist()

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def micro_batch_id(spark: SparkSession, epoch_id: int) -> str:
    """Name of the running micro-batch, the same when it is retried."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query_id:
        raise RuntimeError("the micro-batch names no streaming query")
    return f"cdc-{query_id}-{epoch_id:010d}"


def image_person() -> Column:
    """The person key in a parsed message's row image."""
    return F.try_variant_get(F.col("_after"), "$.numero_individu", "string")


def without_erased(parsed: DataFrame, erased: DataFrame, person: Column) -> DataFrame:
    """Parsed messages but those whose ``person`` was erased."""
    keys = erased.select(normalised_key().alias("_erased")).distinct()
    return parsed.join(keys, F.upper(F.trim(person)) == F.col("_erased"), "left_anti")


def stream_without_erased(stream: DataFrame, requests_path: str, sink: str, checkpoint: str, available_now: bool = False):
    """Pass on the messages of the topic, unchanged, but those about persons whose erasure was requested.

    The requests are read at every micro-batch; if they cannot be read, the stream stops.
    """
    spark = stream.sparkSession
    passed = VersionedTable(spark, sink)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        kept = without_erased(cdc.envelope(cdc.parse(batch)), spark.read.parquet(requests_path), image_person())
        passed.append(kept.select(*batch.columns), micro_batch_id(spark, epoch_id))

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


LAG_DDL = "topic string, heure timestamp, messages bigint, total_s double, greatest_s double"


def stream_lag(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = False):
    """Measure how long changes take from source commit to ingestion.

    Every micro-batch adds sums per topic and clock hour of the broker's time to
    part ``hours`` of ``sink``, and the same figures by its own processing time to
    ``batches``.
    """
    spark = stream.sparkSession
    hours, batches = VersionedTable(spark, f"{sink}/hours"), VersionedTable(spark, f"{sink}/batches")

    def sums(delay) -> list:
        return [F.count(F.lit(1)).alias("messages"), F.sum(delay).alias("total_s"), F.max(delay).alias("greatest_s")]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        changes = cdc.envelope(cdc.parse(batch)).where(F.col("_after").isNotNull() & F.col("_source_ts").isNotNull())
        seconds = lambda at: (F.unix_micros(at) - F.unix_micros("_source_ts")) / 1e6
        name = micro_batch_id(spark, epoch_id)
        hours.append(changes.groupBy("topic", F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("heure")).agg(*sums(seconds(F.col("timestamp")))), name)
        batches.append(changes.groupBy("topic").agg(F.current_timestamp().alias("heure"), *sums(seconds(F.current_timestamp()))), name)

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def lag_report(spark: SparkSession, sink: str, part: str = "hours", contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Mean and greatest delay per topic and hour (or micro-batch), graded by the contract's freshness limits."""
    rows = VersionedTable(spark, f"{sink}/{part}").read(f"{LAG_DDL}, load string")
    rows = spark.createDataFrame([], LAG_DDL) if rows is None else rows
    greatest = F.max("greatest_s")
    status = F.when(greatest <= 3600 * contract.freshness_warn_hours, "pass").when(greatest <= 3600 * contract.freshness_error_hours, "warn").otherwise("error")
    return rows.groupBy("topic", "heure").agg(
        F.sum("messages").alias("nb_messages"), (F.sum("total_s") / F.sum("messages")).alias("delai_moyen_s"), greatest.alias("delai_max_s"), status.alias("statut")
    )


def payment_flags(changes: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Type-domain, per-type cap and positivity flags of decoded payment changes."""
    amount = F.col("montant_prestation")
    return changes.select(
        "partition",
        "offset",
        "id",
        "type_prestation",
        "montant_prestation",
        C.in_domain("type_prestation", contract.payment_types).alias("is_type_valide"),
        C.exceeds_cap("type_prestation", "montant_prestation", contract.caps).alias("is_montant_suspect"),
        (amount > 0).alias("is_montant_positif"),
    )


def stream_payment_flags(stream: DataFrame, sink: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT, available_now: bool = False):
    """Flag each payment change with a row image into a Parquet sink (exactly once via its log)."""
    images = cdc.row_images(stream, "bronze_payment")
    flagged = payment_flags(images, contract)
    writer = flagged.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STATE_RANK = "_rank"


def initial_state(bronze_payment: DataFrame) -> DataFrame:
    """Latest bronze version per payment id, with a rank below every change message."""
    versions = payment_versions(bronze_payment, bronze_payment.sparkSession.createDataFrame([], cdc.MESSAGE_SCHEMA))
    values = [F.col(c).alias(f"v_{c}") for c in PAYMENT_VALUES]
    return newest_versions(versions).select(*PAYMENT_COLUMNS, F.struct(*RANK_PLACE, *values, "v_source").alias(STATE_RANK))


def upsert_current_state(stream: DataFrame, state: BucketedTable, checkpoint: str, available_now: bool = False):
    """Merge each micro-batch of payment changes into the state table, which has one row per payment id.

    A change replaces a row only when it ranks higher (timestamp, partition,
    offset); the merge is a max per id, so replays and duplicates leave the
    state unchanged and late messages never overwrite newer ones.  A micro-batch
    rewrites only the buckets that hold its ids; readers see all of it at once.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        images = cdc.row_images(batch, "bronze_payment")
        changes = images.select(
            *PAYMENT_COLUMNS,
            F.struct(
                F.lit(1).alias("channel"),
                F.col("timestamp").alias("at"),
                F.lit(None).cast("string").alias("batch"),
                F.col("partition").alias("partition"),
                F.col("offset").alias("offset"),
                *[F.lit(None).cast(t).alias(f"v_{c}") for c, t in images.select(*PAYMENT_VALUES).dtypes],
                F.lit(None).cast("string").alias("v_source"),
            ).alias(STATE_RANK),
        )
        state.upsert(changes, STATE_RANK)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- jobs over a data folder -------------------------------------------------
# Each job runs its stream until the topic is drained (trigger availableNow)
# into a fresh folder below the session's checkpoint directory and returns
# what it wrote.


def _messages_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/cdc_messages.parquet"


def cdc_stream_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows the change stream appended to bronze."""
    root = run_folder(spark, "cdc_stream_to_bronze")
    q = stream_to_bronze(read_changes(spark, _messages_path(data_dir)), f"{root}/bronze", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return BronzeStore(spark, f"{root}/bronze").read("bronze_payment").select(*SOURCE_COLUMNS["bronze_payment"], *TRACE_COLUMNS)


def stream_payment_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of every payment change, as the stream wrote them."""
    root = run_folder(spark, "stream_payment_flags")
    q = stream_payment_flags(read_changes(spark, _messages_path(data_dir)), f"{root}/sink", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    ddl = (
        "partition int, offset bigint, id string, type_prestation string, montant_prestation decimal(12,2), "
        "is_type_valide boolean, is_montant_suspect boolean, is_montant_positif boolean"
    )
    return spark.read.schema(ddl).parquet(f"{root}/sink")


def cdc_upsert_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payment state after the whole topic was merged into the bronze initial state."""
    root = run_folder(spark, "cdc_upsert_current_state")
    bronze = read_table(spark, data_dir, "bronze_payment")
    state = BucketedTable(spark, f"{root}/state", "id")
    state.replace(initial_state(bronze), buckets_for(bronze.count()))
    q = upsert_current_state(read_changes(spark, _messages_path(data_dir)), state, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return state.read().select(*PAYMENT_COLUMNS)


def erased_subject_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic without messages that would bring erased persons back."""
    root = run_folder(spark, "erased_subject_stream_filter")
    requests = f"{data_dir.rstrip('/')}/erasure_requests.parquet"
    stream_without_erased(read_changes(spark, _messages_path(data_dir)), requests, f"{root}/passed", f"{root}/checkpoint", available_now=True).awaitTermination()
    passed = VersionedTable(spark, f"{root}/passed").read()
    return spark.createDataFrame([], cdc.MESSAGE_SCHEMA) if passed is None else passed.drop("load")


def stream_current_state_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from source commit to ingestion per topic and hour, as the running stream measured it."""
    root = run_folder(spark, "stream_current_state_lag")
    stream_lag(read_changes(spark, _messages_path(data_dir)), f"{root}/lag", f"{root}/checkpoint", available_now=True).awaitTermination()
    return lag_report(spark, f"{root}/lag")
