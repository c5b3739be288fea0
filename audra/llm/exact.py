"""Exact deduplication through an extendible-hash index on shared files.

The directory maps the leading bits of a text's 64-bit hash to a bucket.  It
starts with one entry and doubles while a bucket holds more bytes than it may;
only overfull buckets split.  Each bucket belongs to one owner task, which gets
the bucket's texts sorted by hash, chains texts whose hashes collide, compares
their bytes and writes the bucket's part of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.words import slices
from audra.session import run_folder
from audra.sources.tables import read_table

# Leading hash bits the directory may use; bounds it to 65,536 entries.  Fuller buckets only take longer.
MAX_DEPTH = 16
BUCKET_BYTES = 32 << 20


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every hash prefix.

    ``sizes`` has the bytes under each of 2**MAX_DEPTH prefixes.  A bucket is
    named by the first prefix it covers.
    """
    full = int(np.log2(len(sizes)))
    directory, overfull = np.zeros(1, np.int64), np.array([sizes.sum() > capacity])
    for depth in range(1, full + 1):
        if not overfull.any():
            break
        directory, split = np.repeat(directory, 2), np.repeat(overfull, 2)
        here = sizes.reshape(1 << depth, -1).sum(axis=1)
        right = np.arange(1 << depth) % 2 == 1
        directory[right & split] = np.flatnonzero(right & split) << (full - depth)
        overfull = split & (here > capacity)
    return np.repeat(directory, len(sizes) // len(directory))


def combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of each slice, so that copies meet before the shuffle."""
    for rows, _ in slices(batches):
        codes = rows.column("text").dictionary_encode()
        table = pa.table({"code": codes.indices, "doc_id": rows.column("doc_id"), "key": rows.column("key")})
        found = table.group_by("code").aggregate([("doc_id", "max"), ("key", "min"), ("code", "count")])
        texts = codes.dictionary.take(found.column("code").combine_chunks())
        yield pa.RecordBatch.from_arrays([found.column(c).combine_chunks() for c in ("key_min", "doc_id_max", "code_count")] + [texts], ["key", "keep_id", "group_size", "text"])


def own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts among rows sorted by hash; rows of one hash form a chain that is compared byte by byte."""
    key, chain, out = None, [], []

    def rows(done: list) -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["key", "link", "keep_id", "group_size", "text"])

    for part, _ in slices(batches):
        for now, keep_id, size, text in zip(*(part.column(c).to_pylist() for c in ("key", "keep_id", "group_size", "text")), strict=True):
            if now != key:
                out += [(key, link, *entry) for link, entry in enumerate(chain)]
                key, chain = now, []
            same = next((entry for entry in chain if entry[2] == text), None)
            if same is None:
                chain.append([keep_id, size, text])
            else:
                same[0] = max((x for x in (same[0], keep_id) if x is not None), default=None)
                same[1] += size
        if out:
            yield rows(out)
            out = []
    if chain:
        yield rows([(key, link, *entry) for link, entry in enumerate(chain)])


def build_index(docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all texts to ``folder`` and read it back.

    One row per distinct text: key, link (place in its chain), keep_id (the
    largest doc_id), group_size, text and text_sha256.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in keyed.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text") + 16).alias("size")).collect():
        sizes[row.prefix] = row.size
    directory = grow_directory(sizes, bucket_bytes)
    buckets = keyed.sparkSession.createDataFrame(
        pa.table({"prefix": pa.array(np.arange(len(sizes)), pa.int32()), "bucket": pa.array(directory, pa.int32())})
    )
    entries = keyed.withColumn("text", F.col("text").cast("binary")).mapInArrow(combine_copies, "key long, keep_id long, group_size long, text binary")
    owned = (
        entries.withColumn("prefix", prefix)
        .join(F.broadcast(buckets), "prefix")
        .drop("prefix")
        .repartition("bucket")
        .sortWithinPartitions("key")
        .select("key", "keep_id", "group_size", "text")
        .mapInArrow(own_bucket, "key long, link int, keep_id long, group_size long, text binary")
    )
    owned.withColumn("text_sha256", F.sha2("text", 256)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, which row of its equal texts stays.

    Texts are equal when identical; null counts as empty.  The largest doc_id
    stays (null only where a group has no other id); repeated rows share one
    answer.  Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    index = build_index(docs, run_folder(docs.sparkSession, "exact_index")).select("text_sha256", "keep_id", "group_size")
    rows = docs.select(F.col("doc_id").cast("long"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return rows.join(index, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for every document, by exact text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
