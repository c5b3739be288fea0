"""Remove passages that an earlier document already has, by winnowed fingerprints of runs of lines.

From every line on, the fewest whole lines that have MIN_WORDS words are hashed
together, so that a fingerprint stands for a whole passage wherever it occurred
first.  Long lines are wrapped before, after words that their content picks, so that
passages set inside a paragraph are found as well.  Of every WINDOW neighbouring
hashes the smallest is kept: documents that share a long enough passage keep the
same ones, whatever surrounds it.  Positions of equal fingerprints are joined with
the first one in the corpus, each match is extended both ways as far as the words
agree, and the later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audra.llm.words import Texts, hash_spans, hash_stretches, slices, split_words, text_function
from audra.sources.tables import read_table

WRAP = 2  # a line goes on for this many words on average
# Words that a run of whole wrapped lines must have.  A repeated passage of more than
# 50 words has room for a window of such runs, and so for a common fingerprint.
MIN_WORDS = 25
WINDOW = 12
# Words around a fingerprint that a match may be extended by; the next fingerprint of a longer passage lies nearer.
REACH = 20


def wrapped_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and next word, first and next byte of every wrapped line that has a word; the hashes of all words, and where each text's words begin."""
    data, offsets = texts
    begins, ends, of_text = split_words(texts)
    hashes = hash_spans(data, begins, ends)
    if not len(begins):
        return begins, ends, begins, ends, hashes, of_text
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.ones(len(begins), bool)
    last[:-1] = feeds[begins[1:]] > feeds[ends[:-1]]
    last |= hashes % np.uint64(WRAP) == 0
    last[of_text[1:][of_text[1:] > 0] - 1] = True
    stops = np.flatnonzero(last)
    starts = np.concatenate([[0], stops[:-1] + 1])
    return starts, stops + 1, begins[starts], ends[stops], hashes, of_text


def window_minima(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every WINDOW neighbours in one text, and of all hashes of a text with fewer."""
    n = max(0, len(hashes) - WINDOW + 1)
    whole = np.flatnonzero(row[:n] == row[len(row) - n :]) if n else np.zeros(0, np.int64)
    at = whole + np.argmin(np.stack([hashes[k : k + n] for k in range(WINDOW)])[:, whole], axis=0) if len(whole) else whole
    few = np.bincount(row, minlength=1)[row] < WINDOW
    return np.union1d(at, np.flatnonzero(few))


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept fingerprints: hash, words before them in the text, words in them, and one byte for each of the REACH words before and behind them (0 for none)."""
    for rows, texts in slices(batches):
        starts, ends, first_byte, next_byte, hashes, of_text = wrapped_lines(texts)
        row = np.searchsorted(of_text, starts, "right") - 1
        # The line that completes MIN_WORDS words from each line on, where the text has it.
        last = np.searchsorted(ends, starts + MIN_WORDS)
        at = np.flatnonzero(last < len(ends))
        at = at[row[last[at]] == row[at]]
        prints = hash_stretches(hash_spans(texts.data, first_byte, next_byte), at, last[at] + 1)
        kept = window_minima(prints, row[at])
        at, prints = at[kept], prints[kept]
        begin, end, text = starts[at], ends[last[at]], row[at]
        # A zero lies between texts, which ends every comparison.
        signs = np.insert((hashes >> np.uint64(40)).astype(np.uint8) | 1, of_text, 0)
        spans = np.lib.stride_tricks.sliding_window_view(np.pad(signs, REACH), REACH)
        around = np.hstack([spans[begin + text + 1][:, ::-1], spans[end + text + 1 + REACH]])
        around = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REACH), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))])
        fields = {"print": prints.view(np.int64), "start": (begin - of_text[text]).astype(np.int32), "n": (end - begin).astype(np.int32)}
        columns = [rows.column("doc_id").take(pa.array(text)), *map(pa.array, fields.values()), around.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *fields, "around"])


def agreeing(a: str, b: str, begin: int) -> Column:
    """How many of the REACH words whose bytes begin at ``begin`` agree without a gap."""
    byte = lambda c, k: F.substring(c, begin + k, 1)
    ends = F.array(*(F.when((byte(a, k) == byte(b, k)) & (byte(a, k) != F.lit(b"\0")), None).otherwise(k) for k in range(REACH)))
    # Inside a long passage all of them agree, which one comparison tells.
    whole = F.substring(a, begin, REACH)
    same = (whole == F.substring(b, begin, REACH)) & ~F.contains(whole, F.lit(b"\0"))
    return F.when(same, F.lit(REACH)).otherwise(F.coalesce(F.array_min(ends), F.lit(REACH)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of at least MIN_WORDS words that occur earlier in the corpus: doc_id, first_id, start_word, n_words.

    "Earlier" is by doc_id (null first) and place in the text.  Null and empty texts
    have no runs.  Rows that share an id count as one document, so neither copy is the
    later one.  A run may take in one more word at either end, in one of 128 cases, as
    the words around fingerprints are compared by seven bits.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(fingerprints, "doc_id long, print long, start int, n int, around binary")
    first = F.first_value(F.struct("doc_id", "start", "around")).over(Window.partitionBy("print").orderBy("doc_id", "start"))
    later = found.withColumn("first", first).filter(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))))
    matches = later.select(
        "doc_id",
        F.col("first.doc_id").alias("first_id"),
        (F.col("start") - F.col("first.start")).alias("shift"),
        (F.col("start") - agreeing("around", "first.around", 1)).alias("begin"),
        (F.col("start") + F.col("n") + agreeing("around", "first.around", 1 + REACH)).alias("end"),
    )
    # Matches with one earlier document, at one distance, form a run where they touch.
    along = Window.partitionBy("doc_id", "first_id", "shift").orderBy("begin", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parts = matches.withColumn("new", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(along))
    runs = parts.groupBy("doc_id", "first_id", "shift", "run").agg(F.min("begin").alias("start_word"), (F.max("end") - F.min("begin")).alias("n_words"))
    return runs.select("doc_id", "first_id", F.col("start_word").cast("long"), F.col("n_words").cast("long"))


def delete_runs(rows: pa.RecordBatch, texts: Texts) -> pa.Array:
    """Texts without the words of their runs; null where there are none."""
    begins, _, offsets = split_words(texts)
    kept = np.ones(len(texts.data), bool)
    runs = rows.column("1").to_pylist()
    for k, found in enumerate(runs):
        stops = np.append(begins[offsets[k] : offsets[k + 1]], texts.offsets[k + 1])
        for run in found or ():
            kept[stops[run["start_word"]] : stops[min(run["start_word"] + run["n_words"], len(stops) - 1)]] = False
    left = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
    data = texts.data[kept].tobytes()
    return pa.array([data[a:b] if found else None for a, b, found in zip(left[:-1], left[1:], runs, strict=True)], pa.binary())


def shorten(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``document``, the text left without its repeated runs, and these runs (both null where there are none)."""
    run = F.struct(F.col("first_id").alias("kept_doc_id"), "start_word", "n_words")
    runs = repeated_runs(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(run).alias("runs"))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"))
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("of")), "left")
    text = F.when(F.col("runs").isNotNull(), F.col("document.text")).cast("binary")
    return joined.select("document", text_function(delete_runs, "binary")(text, "runs").cast("string").alias("left"), "runs")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the runs that :func:`repeated_runs` finds.

    Documents that lose all their words to earlier ones are dropped; texts without runs stay as they are.
    """
    kept = shorten(docs).filter(F.col("left").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*(F.coalesce("left", "document.text").alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and these passages with the document that keeps each.

    A document that loses all its words stays in the list, without words.
    """
    done = shorten(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("document.doc_id", F.coalesce("left", "document.text").alias("text"), "runs")
