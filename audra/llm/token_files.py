"""Token ids in files of patched frame-of-reference blocks.

``write_token_files`` encodes documents in ascending id order.  Each record holds
the ids of some whole documents as one byte string of blocks:

    u32 count of ids, u32 count of blocks B
    u32 x B   where each block's packed bits begin (an index for single blocks)
    u32 x B   block minimum
    u8  x B   bit width
    u16 x B   count of exceptions
    packed bits of every block: value - minimum, the low ``width`` bits of each
    u8 x E    positions of the exceptions, by block
    u32 x E   their values less the minimum

All numbers are little-endian.  The width fits a chosen share of a block's
values; wider ones are exceptions.  Records lie in Parquet files, so that the
write is atomic on any shared storage and a reader can skip by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audra.llm.tokens import encoder, tokenizer_path
from audra.llm.words import slices
from audra.session import run_folder
from audra.sources.tables import read_table

BLOCK = 256
FITTING_SHARE = 0.9
RECORD_IDS = 1 << 18
FILE_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>, blocks binary"


def bit_width(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(32, dtype=np.int64), values, "right").astype(np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as a byte string of blocks; see the module's text."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if count else 0, np.int64)
    values[:count] = ids
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1, initial=1 << 32) if blocks else np.zeros(0, np.int64)
    values = values - least[:, None]
    rank = int(FITTING_SHARE * (BLOCK - 1))
    widths = bit_width(np.partition(values, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    over = bit_width(values.ravel()).reshape(values.shape) > widths[:, None]
    begins = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(begins[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(values[rows].astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
        packed[begins[rows][:, None] + np.arange(int(width) * (BLOCK // 8))] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    return b"".join(
        (
            np.array([count, blocks], "<u4").tobytes(),
            begins[:-1].astype("<u4").tobytes(),
            least.astype("<u4").tobytes(),
            widths.tobytes(),
            over.sum(axis=1).astype("<u2").tobytes(),
            packed.tobytes(),
            np.nonzero(over)[1].astype(np.uint8).tobytes(),
            values[over].astype("<u4").tobytes(),
        )
    )


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids of a byte string that :func:`pack_ids` made."""
    count, blocks = (int(x) for x in np.frombuffer(data, "<u4", 2))
    at = 8
    fields = []
    for kind in ("<u4", "<u4", "u1", "<u2"):
        fields.append(np.frombuffer(data, kind, blocks, at).astype(np.int64))
        at += blocks * np.dtype(kind).itemsize
    begins, least, widths, exceptions = fields
    size = int(widths.sum()) * (BLOCK // 8)
    packed = np.frombuffer(data, np.uint8, size, at)
    at += size
    values = np.zeros((blocks, BLOCK), np.int64)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.zeros((len(rows) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed[begins[rows][:, None] + np.arange(width * (BLOCK // 8))], axis=1, bitorder="little").reshape(-1, width)
        values[rows] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(len(rows), BLOCK)
    total = int(exceptions.sum())
    values[np.repeat(np.arange(blocks), exceptions), np.frombuffer(data, np.uint8, total, at)] = np.frombuffer(data, "<u4", total, at + total)
    return (values + least[:, None]).ravel()[:count].astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Write every document's ids and ``end_id`` to ``folder``, in ascending ``doc_id`` order (null first).

    A null text counts as empty.  Repeated rows are written each; rows of one id lie in the order of their texts.
    """
    path = tokenizer_path(tokenizer)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        names, lengths, held = [], [], []

        def record() -> pa.RecordBatch:
            row = {"part": part, "start": start, "doc_ids": names, "lengths": lengths, "blocks": pack_ids(np.concatenate(held))}
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], list(row))

        for rows, texts in slices(batches):
            ids, offsets = encoder(path).encode(texts)
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                held += [ids[offsets[k] : offsets[k + 1]], np.array([end_id], np.uint32)]
                names.append(doc_id)
                lengths.append(int(offsets[k + 1] - offsets[k]) + 1)
                if sum(lengths[-1:]) >= RECORD_IDS or len(names) % 64 == 0 and sum(lengths) >= RECORD_IDS:
                    yield record()
                    start += sum(lengths)
                    names, lengths, held = [], [], []
        if names:
            yield record()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(records, FILE_SCHEMA).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack_ids(row["blocks"]).astype("<u4"), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "part": pa.array([row["part"]] * len(lengths), pa.int32()),
                    "start": pa.array(row["start"] + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row per written file, so a single ordered window is enough.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    found = files.mapInArrow(documents, "doc_id long, part int, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and describe each document's ids."""
    folder = run_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
