"""Quality rules: base rules on words, lines and repeats, and a log-likelihood ratio.

Two multinomials over hashed character n-grams are counted, one over trusted
documents and one over the whole raw corpus.  A document's score is the mean,
over its n-grams, of the logarithm of the ratio of their probabilities, so it
does not depend on length.  The threshold is the one that best separates
labelled good documents from labelled bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.words import SOLID, Texts, hash_runs, hash_spans, mix, slices, split_words, text_function
from audra.sources.tables import read_table

NGRAM = 4  # bytes
BUCKETS = 1 << 16
SMOOTHING = 0.5
# Labelled documents used at most, those with the smallest hashed ids.
LABELLED = 200_000
SCORE_STEP = 0.005
# A good document rejected weighs as much as so many bad ones kept.
GOOD_WEIGHT = 5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


class Model(NamedTuple):
    """Log ratio of every n-gram bucket, and the least mean score of a kept document."""

    ratios: np.ndarray
    threshold: float


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte, and which of them lie within one text."""
    data, offsets = texts
    n = max(0, len(data) - NGRAM + 1)
    codes = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        codes |= data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    within = np.ones(n, bool)
    for k in range(1, NGRAM):
        cut = offsets[1:-1] - k
        within[cut[(cut >= 0) & (cut < n)]] = False
    return (codes * np.uint32(2654435761)) >> np.uint32(16), within


def mean_scores(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    """Length-normalised log ratio of each text; 0 without n-grams."""
    buckets, within = ngram_buckets(texts)
    sums = np.concatenate([[0.0], np.cumsum(np.where(within, ratios[buckets], 0.0))])
    counts = np.concatenate([[0], np.cumsum(within)])
    at = np.minimum(texts.offsets, len(buckets))
    number = counts[at[1:]] - counts[at[:-1]]
    return np.where(number > 0, (sums[at[1:]] - sums[at[:-1]]) / np.maximum(number, 1), 0.0)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket in this task's documents: all, and those of trusted documents."""
    every, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, texts in slices(batches):
        buckets, within = ngram_buckets(texts)
        good = np.repeat(rows.column("good").fill_null(False).to_numpy(zero_copy_only=False), np.diff(texts.offsets))[: len(buckets)]
        every += np.bincount(buckets[within], minlength=BUCKETS)
        trusted += np.bincount(buckets[within & good], minlength=BUCKETS)
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(every[seen]), pa.array(trusted[seen])], ["bucket", "every", "trusted"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Count both multinomials over all of ``docs`` and choose the threshold.

    ``labels`` has doc_id, quality (1 good, 0 bad) and toxic; good documents that
    are not toxic are trusted.  At most LABELLED labels are used.  Without
    trusted documents nothing is rejected; without bad ones no score is too low.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("of"))
    known = known.agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"), F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("of"), "of").limit(LABELLED)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("of"), "left")
    counts = texts.select("text", "good").mapInArrow(count_ngrams, "bucket int, every long, trusted long")
    every, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.groupBy("bucket").agg(F.sum("every"), F.sum("trusted")).collect():
        every[row[0]], trusted[row[0]] = row[1], row[2]
    if not trusted.any():
        return Model(np.zeros(BUCKETS), -np.inf)
    share = lambda counts: (counts + SMOOTHING) / (counts.sum() + SMOOTHING * BUCKETS)
    ratios = np.log(share(trusted) / share(every))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_ in slices(batches):
            steps = np.round(mean_scores(slice_, ratios) / SCORE_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(steps), rows.column("quality")], ["step", "quality"])

    labelled = texts.filter("quality IS NOT NULL").select("text", F.col("quality").cast("int").alias("quality"))
    steps = labelled.mapInArrow(score, "step int, quality int").groupBy("step").agg(F.sum(F.expr("int(quality = 1)")), F.sum(F.expr("int(quality = 0)")))
    return Model(ratios, best_threshold(sorted(map(tuple, steps.collect()))))


def best_threshold(steps: list[tuple[int, int, int]]) -> float:
    """The score between the best cut's neighbours; ``steps`` has, by score, how many good and bad documents."""
    good, bad = (max(1, sum(s[k] for s in steps)) for k in (1, 2))
    if not any(s[2] for s in steps):
        return -np.inf
    best, cut, rejected_good, rejected_bad = 0.0, -np.inf, 0, 0
    for (step, n_good, n_bad), after in zip(steps, [*steps[1:], (steps[-1][0] + 1, 0, 0)], strict=True):
        rejected_good, rejected_bad = rejected_good + n_good, rejected_bad + n_bad
        gain = rejected_bad / bad - GOOD_WEIGHT * rejected_good / good
        if gain > best:
            best, cut = gain, (step + after[0]) / 2 * SCORE_STEP
    return cut


def repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text in windows of REPEAT_WINDOW words that it holds twice or more."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = hash_runs(hashes, REPEAT_WINDOW)
    n = len(windows)
    at = np.flatnonzero(row[:n] == row[len(row) - n :]) if n else np.zeros(0, np.int64)
    _, inverse, counts = np.unique(windows[at] ^ mix(row[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    steps = np.zeros(len(hashes) + 1, np.int64)
    found = at[counts[inverse] > 1]
    steps[found] += 1
    np.subtract.at(steps, found + REPEAT_WINDOW, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])
    return covered[offsets[1:]] - covered[offsets[:-1]]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    data, offsets = texts
    feeds = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = ends - ((data[ends - 1] == 10) if len(ends) else 0)
    solid = np.concatenate([[0], np.cumsum(SOLID[data])])
    worded = solid[ends] > solid[begins]
    begins, ends = begins[worded], ends[worded]
    row = np.searchsorted(offsets, begins, "right") - 1
    keys = hash_spans(data, begins, ends) ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return np.bincount(row[later], minlength=len(offsets) - 1)


def judge(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as a struct ``document`` with its measures, score and verdict.

    A null text has no words.  base_failed: fewer than LEAST_WORDS words, or more
    than MOST_REPEATED_PERCENT of them in repeated windows.  kept: neither that
    nor a score below the threshold.  Every row is judged on its own.
    """

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

    def measure(_: pa.RecordBatch, texts: Texts) -> pa.Array:
        begins, ends, offsets = split_words(texts)
        points = np.concatenate([[0], np.cumsum(SOLID[texts.data] & (texts.data & 0xC0 != 0x80))])[texts.offsets]
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[texts.data])])[texts.offsets]
        columns = (np.diff(offsets), np.diff(points), np.diff(symbols), repeated_lines(texts), repeated_words(hash_spans(texts.data, begins, ends), offsets), mean_scores(texts, model.ratios))
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), names)

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
    measures = text_function(measure, fields)(F.col("text").cast("binary"))
    measured = docs.select(F.struct("*").alias("document"), measures.alias("measures")).select("document", *(f"measures.{n}" for n in names))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= model.threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
