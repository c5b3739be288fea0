"""Pack tokenised examples into training sequences under several limits at once.

Vector bin packing with the dot-product heuristic: a sequence has room in three
dimensions (tokens, segments, loss-bearing tokens), each example a demand in
the same three.  Of the waiting examples that fit, the one whose demand has the
largest dot product with the room left goes in next.  When none fits, one is cut
to fill the sequence, so padding is rare.  Every partition packs its own rows,
which needs no shuffle, and holds a bounded number of waiting examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.tokens import encoder, tokenizer_path
from audra.llm.words import slices, texts_of
from audra.sources.tables import read_table

WAITING = 256
PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"


class Limits(NamedTuple):
    """Room of one sequence."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Example(NamedTuple):
    """Part of a document not yet placed; tokens from ``loss_from`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    loss_from: int

    @property
    def demand(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, min(left, len(self.ids) - self.loss_from)


def place(examples: Iterator[Example], limits: Limits) -> Iterator[list[tuple[Example, int, int]]]:
    """Sequences as lists of (example, from, to); each token is placed exactly once."""
    scale = 1 / np.array(limits, float)
    waiting: list[Example | None] = []
    demands = np.zeros((WAITING, 3), np.int64)
    more = True
    while True:
        while more and len(waiting) < WAITING:
            example = next(examples, None)
            more = example is not None
            if more:
                waiting.append(example)
                demands[len(waiting) - 1] = example.demand
        if not waiting:
            return
        room, sequence = np.array(limits, np.int64), []
        while waiting and room[0] > 0:
            now = demands[: len(waiting)]
            fits = (now <= room).all(axis=1)
            if fits.any():
                k = int(np.argmax(np.where(fits, (now * scale) @ (room * scale), -1)))
                size = int(now[k, 0])
            else:
                # Tokens of a first piece that stays within the room: those without loss come first.
                sizes = np.minimum(np.minimum(now[:, 0], room[0]), now[:, 0] - now[:, 2] + room[2])
                k = int(np.argmax(sizes))
                size = int(sizes[k])
                if size == 0 or room[1] == 0:
                    break
            example = waiting[k]
            piece = (example, example.start, example.start + size)
            used = (size, 1, max(0, piece[2] - max(piece[1], example.loss_from)))
            room -= used
            sequence.append(piece)
            if piece[2] < len(example.ids):
                waiting[k] = example._replace(start=piece[2])
                demands[k] = waiting[k].demand
            else:
                last = waiting.pop()
                if k < len(waiting):
                    waiting[k], demands[k] = last, demands[len(waiting)]
        # Only the end of a partition leaves a sequence short of tokens while nothing waits.
        yield from [sequence] if waiting or room[0] == 0 else powers_of_two(sequence)


def powers_of_two(sequence: list[tuple[Example, int, int]]) -> Iterator[list[tuple[Example, int, int]]]:
    """Cut a short sequence into sequences whose lengths are powers of two, which need no padding."""
    left = sum(to - begin for _, begin, to in sequence)
    pieces = list(reversed(sequence))
    while left:
        size = room = 1 << (left.bit_length() - 1)
        out = []
        while room:
            example, begin, to = pieces.pop()
            cut = min(to, begin + room)
            out.append((example, begin, cut))
            room -= cut - begin
            if cut < to:
                pieces.append((example, cut, to))
        left -= size
        yield out


def pack_documents(docs: DataFrame, limits: Limits = Limits(), end_id: int = 0, tokenizer: str | None = None, prompt: str | None = None) -> DataFrame:
    """One row per piece of a document: its ids, and its place in a sequence.

    Each document is its text's ids and then ``end_id``; a null text counts as
    empty and so has the end id alone.  ``prompt`` may name a text column whose
    ids come first and bear no loss; without it, all tokens of a document do.
    Repeated rows are packed each on their own; other columns of ``docs`` are
    ignored; no rows give no pieces.  ``sequence_id`` is unique over all partitions, ``offset`` gapless
    from 0 within a sequence.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    path = tokenizer_path(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples() -> Iterator[Example]:
            for rows, texts in slices(batches):
                ids, offsets = encoder(path).encode(texts)
                first, cuts = encoder(path).encode(texts_of(rows.column("prompt")))
                for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.concatenate([first[cuts[k] : cuts[k + 1]], ids[offsets[k] : offsets[k + 1]], [end_id]]).astype(np.uint32)
                    yield Example(doc_id, own, 0, int(cuts[k + 1] - cuts[k]))

        sequence_id, out = TaskContext.get().partitionId() << 33, []
        for sequence in place(examples(), limits):
            offset = 0
            for example, begin, to in sequence:
                loss = max(0, to - max(begin, example.loss_from))
                out.append((example.doc_id, begin, to - begin, loss, example.ids[begin:to].tobytes(), len(example.ids), sequence_id, offset))
                offset += to - begin
            sequence_id += 1
            if len(out) >= 4096:
                yield pieces_batch(out)
                out = []
        if out:
            yield pieces_batch(out)

    first = F.col(prompt) if prompt else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), first.cast("binary").alias("prompt")).mapInArrow(pack, PIECE_SCHEMA)


def pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 4 else pa.int64()) for k, c in enumerate(columns)], ["doc_id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")
