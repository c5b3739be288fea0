"""The change stream survives a stop and restart: same rows as one uninterrupted run.

Messages are made up for the test and written as several Parquet files.
"""

import os
import tempfile

from audra.sources import cdc
from audra.sources.bronze import QUARANTINE, BronzeStore
from audra.streaming.changes import read_changes, stream_to_bronze
from tests.test_changes import image, msg


def write_files(spark, folder, start, count):
    for i in range(start, start + count):
        rows = [msg(i * 10 + j, {"before": None, "after": image(f"P-{i}-{j}", 100 + j), "op": "c"}) for j in range(3)]
        rows.append(msg(i * 10 + 9, "heartbeat"))
        spark.createDataFrame(rows, cdc.MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i}")


def rows_of(spark, root):
    return sorted((r["id"], r["montant_prestation"]) for r in BronzeStore(spark, root).read("bronze_payment").collect())


def run(spark, source, root, checkpoint):
    stream = spark.readStream.schema(cdc.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(source)
    stream_to_bronze(stream, root, checkpoint, available_now=True).awaitTermination()


def test_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src = f"{base}/topic"
    write_files(spark, src, 0, 2)
    run(spark, src, f"{base}/a", f"{base}/a_ck")
    write_files(spark, src, 2, 2)
    run(spark, src, f"{base}/a", f"{base}/a_ck")  # restart from the checkpoint
    run(spark, src, f"{base}/a", f"{base}/a_ck")  # nothing new: nothing appended
    run(spark, src, f"{base}/b", f"{base}/b_ck")  # one uninterrupted run
    restarted, single = rows_of(spark, f"{base}/a"), rows_of(spark, f"{base}/b")
    assert restarted == single
    assert len(single) == 12
    quarantined = BronzeStore(spark, f"{base}/a").read(QUARANTINE).count()
    assert quarantined == 4


def test_fresh_checkpoint_keeps_earlier_batches(spark):
    base = tempfile.mkdtemp(prefix="run-")
    write_files(spark, f"{base}/first", 0, 2)
    run(spark, f"{base}/first", f"{base}/out", f"{base}/ck")
    os.rename(f"{base}/ck", f"{base}/old_ck")  # the next stream begins anew at the same path
    write_files(spark, f"{base}/second", 2, 1)
    run(spark, f"{base}/second", f"{base}/out", f"{base}/ck")
    assert len(rows_of(spark, f"{base}/out")) == 9


def test_read_changes_accepts_a_single_file(spark):
    base = tempfile.mkdtemp(prefix="run-")
    write_files(spark, f"{base}/topic", 0, 1)
    import glob

    one = glob.glob(f"{base}/topic/f0/*.parquet")[0]
    q = read_changes(spark, one).writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("one_file").count() == 4


def test_erased_subjects_are_kept_out_of_bronze(spark):
    base = tempfile.mkdtemp(prefix="run-")
    write_files(spark, f"{base}/topic", 0, 2)
    # made-up erasure log: the subject of every test image
    spark.createDataFrame([("IND-1", None, 0)], "numero_individu string, requested_at timestamp, rows_removed bigint").write.parquet(f"{base}/log")
    stream = spark.readStream.schema(cdc.MESSAGE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{base}/topic")
    stream_to_bronze(stream, f"{base}/out", f"{base}/ck", available_now=True, erasure_log=f"{base}/log").awaitTermination()
    assert BronzeStore(spark, f"{base}/out").read("bronze_payment").count() == 0


def test_stream_upsert_equals_batch_merge_after_restart(spark, sf001):
    from pyspark.sql import functions as F

    from audra.plans.ingest import merge_current_state
    from audra.sources.storage import BucketedTable
    from audra.sources.tables import read_table
    from audra.streaming.changes import initial_state, upsert_current_state

    base = tempfile.mkdtemp(prefix="run-")
    messages = read_table(spark, sf001, "cdc_messages")
    bronze = read_table(spark, sf001, "bronze_payment")
    state = BucketedTable(spark, f"{base}/state", "id")
    state.replace(initial_state(bronze), buckets=7)

    def run():
        stream = spark.readStream.schema(cdc.MESSAGE_SCHEMA).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1)
        upsert_current_state(stream.parquet(f"{base}/topic"), state, f"{base}/ck", available_now=True).awaitTermination()

    messages.where(F.col("partition") == 0).write.parquet(f"{base}/topic/p0")
    run()
    for part in (1, 2):
        messages.where(F.col("partition") == part).write.parquet(f"{base}/topic/p{part}")
    run()  # restart from the checkpoint: only the new files are read
    messages.where(F.col("partition") == 0).write.parquet(f"{base}/topic/p0-again")
    run()  # a replay of already applied messages changes nothing
    got = sorted(map(tuple, state.read().drop("_rank").collect()), key=repr)
    want = sorted(map(tuple, merge_current_state(bronze, messages).collect()), key=repr)
    assert got == want
