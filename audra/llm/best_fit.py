"""Pack documents into as few sequences as possible by best-fit decreasing.

Longest first, each piece goes into the fullest sequence that still has room for
it.  Only lengths decide where a piece goes, and there are no more of them than a
sequence has tokens, so the whole corpus is planned from its counts of lengths.  A
segment tree over remaining capacities finds the tightest open sequence; equal
sequences are kept as one run of numbers and take equal pieces together, which
gives the same sequences as one piece at a time.  Tasks then look up each piece's
place by its number among the pieces of its length.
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
from audra.session import cut_lineage
from audra.sources.tables import read_table

LIMIT = 1024
END_ID = 2


class OpenSequences:
    """Runs of sequences (first number, how many) by remaining capacity, under a segment tree that knows which capacities occur."""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]

    def _update(self, room: int) -> None:
        node = self.leaves + room
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count:
            self.runs[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._update(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open sequence that is at least ``length``."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves


def plan_sequences(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, as runs: (length, first piece of that length, pieces, pieces in each sequence, first sequence, offset there)."""
    open_, plan, opened = OpenSequences(limit), [], 0
    for length in sorted(counts, reverse=True):
        piece, left = 0, counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room, count = limit, -(-left // (limit // length))
                open_.add(room, opened, count)
                opened += count
            sequence, count = open_.take(room)
            most = room // length
            # All sequences of the run get as many pieces as fit, but for the one where the pieces end.
            for each, number in ((most, min(count, left // most)), (left % most, int(left // most < count and left % most > 0))):
                if number:
                    plan.append((length, piece, each * number, each, sequence, limit - room))
                    open_.add(room - each * length, sequence, number)
                    piece, left, sequence, count = piece + each * number, left - each * number, sequence + number, count - number
            open_.add(room, sequence, count)
    return plan


def cut_pieces(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, number and start of every piece; all pieces but a document's first have ``limit`` tokens."""
    pieces = -(-sizes // limit)
    document = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return document, number, np.where(number > 0, sizes[document] - (pieces[document] - number) * limit, 0)


def count_off(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length, going on from ``seen``, which is updated."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    out = np.empty(len(lengths), np.int64)
    out[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    seen += np.bincount(lengths, minlength=len(seen))
    return out


def pack_best_fit(docs: DataFrame, limit: int = LIMIT, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids (little-endian, 4 bytes each), ids_crc32, sequence_id and offset.

    A document is its text's ids and then ``end_id``; null texts count as empty and
    have the end id alone.  Documents of more than ``limit`` tokens are cut, others
    never.  Repeated rows are packed each on their own; other columns are ignored;
    no rows give no pieces.  Sequences are numbered from 0.
    """
    if limit < 1:
        raise ValueError("a sequence must hold at least one token")
    path = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(limit + 1, np.int64), TaskContext.get().partitionId()
        for rows, texts in slices(batches):
            ids, offsets = encoder(path).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            document, number, start = cut_pieces(np.diff(offsets), limit)
            begins = np.append(offsets[document] + start, len(ids))
            lengths = np.diff(begins)
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * begins).astype(np.int32)), pa.py_buffer(ids)])
            columns = [number.astype(np.int32), start, lengths, count_off(lengths, seen), np.full(len(lengths), task, np.int32)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(document)), *map(pa.array, columns), data], ["doc_id", "piece", "start", "length", "nth", "task", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    pieces = texts.mapInArrow(encode, "doc_id long, piece int, start long, length long, nth long, task int, ids binary")
    pieces = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")))

    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = cut_lineage(counts.withColumn("before", before))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length at most
    fields = "length long, from long, pieces long, each long, sequence long, used long"
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan_sequences(totals, limit), fields))  # depends on lengths only, however many pieces there are

    nth = F.col("nth") + F.col("before") - F.col("from")
    placed = pieces.join(counts.drop("n"), ["length", "task"]).join(plan, "length").filter((nth >= 0) & (nth < F.col("pieces")))
    sequence = F.col("sequence") + F.floor(nth / F.col("each"))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", sequence.alias("sequence_id"), (F.col("used") + nth % F.col("each") * F.col("length")).alias("offset"))


def best_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of at most 1,024 tokens, with a checksum of their ids."""
    return pack_best_fit(read_table(spark, data_dir, "documents")).drop("ids")
