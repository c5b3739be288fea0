"""Score texts with a probabilistic suffix tree over words.

The tree's root is the smoothed word distribution of the training documents.  A
state is a context of up to DEPTH words.  A context is a candidate if some word
follows it LEAST times, and stays if its next-word distribution diverges from that
of its suffix by more than its own parameters cost.  A word is scored in the
longest kept suffix of what precedes it; words that a state does not list get the
rest of its probability, in proportion to the next shorter state.

The tree is a table that grows with the corpus: each run of words has a weight,
and a text's score is the sum of the weights of all its runs.  Tasks hold the
weights of runs that make up HELD_SHARE of all tokens, at most 1/HELD_SHARE for each
length, and look up all others by a join.  Bitmaps of fixed size tell most runs
that the table lacks, so these are not sent; neither changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.words import Texts, hash_spans, in_bitmap, make_bitmap, mix, slices, split_words
from audra.session import cut_lineage
from audra.sources.tables import read_table

DEPTH = 2
LEAST = 4  # occurrences of a listed transition
HELD_SHARE = 2.0**-22
PSEUDO_COUNT = 0.1  # of every word in the root
PRIOR = 4.0  # tokens' weight of the shorter state in a listed probability
END = np.uint64(1)  # stands for the end of a text
HELD_KEYS = 2_000_000
BITMAP_BITS = 27  # leading bits of a run's hash that number its bit


class Tree(NamedTuple):
    """What every task holds of the tree: weights of common runs by hash (ascending), and a bitmap of all listed runs per length."""

    keys: np.ndarray
    base: np.ndarray  # log10 probability in the root; 0 for longer runs
    gain: np.ndarray  # what the run adds to its text's score beside that
    bitmaps: list[np.ndarray]
    tokens: int
    distinct: int


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, END after each text, and where each text begins."""
    begins, ends, offsets = split_words(texts)
    hashes = np.insert(hash_spans(texts.data, begins, ends, lower=True), offsets[1:], END)
    return hashes, offsets + np.arange(len(offsets))


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the ascending ``values``, -1 where missing."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def join_runs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs that consist of a context and the word after it; a single word's is its own."""
    with np.errstate(over="ignore"):
        return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


def longer_runs(hashes: np.ndarray, offsets: np.ndarray, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of two words, three words and so on: where they begin, hash, context and last word.

    A run is left out where the bitmap of the next shorter length lacks one of its two parts, as it is then rarer than LEAST.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at, keys = np.arange(len(hashes)), hashes
    for length, bitmap in enumerate(bitmaps, 1):
        use = in_bitmap(bitmap, keys)
        at, keys = at[use], keys[use]
        both = np.flatnonzero(at[1:] == at[:-1] + 1)
        both = both[text[at[both]] == text[at[both] + length]]
        at, contexts = at[both], keys[both]
        words = hashes[at + length]
        keys = join_runs(contexts, words)
        yield at, keys, contexts, words


def learn(docs: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree of all ``docs`` (column text): what tasks hold, and the weights of every run.

    The weights have key, seen (a word's count, null for longer runs), times, base and gain; a run's rows add up.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed((np.unique(tokens_of(texts)[0], return_counts=True) for _, texts in slices(batches)), "word")

    counts = docs.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    root = F.log10((F.col("n") + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (distinct + 1)))
    # The root's transitions: every word after the empty context, 0.
    level = counts.select(F.lit(0).cast("long").alias("context"), "word", F.col("word").alias("key"), F.lit(0).cast("long").alias("suffix"), "n", root.alias("score"))
    no_gain = F.lit(0.0).alias("gain")
    weights = [level.select("key", F.col("n").alias("seen"), F.col("n").alias("times"), F.col("score").alias("base"), no_gain)]
    none = F.lit(None).cast("long")
    bitmaps = [make_bitmap(level.filter(F.col("n") >= LEAST), BITMAP_BITS)]
    for _ in range(DEPTH):
        found = cut_lineage(_transitions(docs, level, bitmaps))
        bitmaps.append(make_bitmap(found, BITMAP_BITS))
        states = cut_lineage(_diverging(found))
        own = F.log10((F.col("n") + PRIOR * F.pow(F.lit(10.0), "shorter")) / (F.col("size") + PRIOR))
        level = found.join(states.select(F.col("context").alias("state"), "rest"), F.col("context") == F.col("state"), "left")
        level = level.withColumn("score", F.when(F.col("rest").isNull(), F.col("shorter")).otherwise(own))
        level = cut_lineage(level.select("context", "word", "key", "suffix", "n", "score", F.coalesce(F.col("score") - F.col("shorter") - F.col("rest"), F.lit(0.0)).alias("gain")))
        weights.append(level.filter("gain != 0").select("key", none.alias("seen"), F.col("n").alias("times"), F.lit(0.0).alias("base"), "gain"))
        weights.append(states.select(F.col("context").alias("key"), none.alias("seen"), F.col("size").alias("times"), F.lit(0.0).alias("base"), F.col("rest").alias("gain")))
    table = weights[0]
    for more in weights[1:]:
        table = table.unionByName(more)
    held = table.filter(F.col("times") >= tokens * HELD_SHARE).select("key", "base", "gain").toArrow()
    keys, place = np.unique(held.column("key").to_numpy().view(np.uint64), return_inverse=True)
    base, gain = (np.bincount(place, held.column(c).to_numpy(), len(keys)) for c in ("base", "gain"))
    return Tree(keys, base, gain, bitmaps, tokens, distinct), table


def _summed(parts: Iterator[tuple[np.ndarray, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
    """Add up (keys, counts) over a task's slices, sending them on when many keys are held."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    send = lambda: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], [name, "n"])
    for more, times in parts:
        both = np.concatenate([keys, more])
        keys, inverse = np.unique(both, return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        if len(keys) > HELD_KEYS:
            yield send()
            keys, counts = keys[:0], counts[:0]
    yield send()


def _transitions(docs: DataFrame, shorter: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """Words that follow a context LEAST times or more, for contexts one word longer than those of ``shorter``.

    Has context, word, key and n, the context's own count (size), the key of the
    run without its first word (suffix) and that run's score (shorter).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            *_, (_, keys, contexts, words) = longer_runs(*tokens_of(texts), bitmaps)
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(contexts[first].view(np.int64)), pa.array(words[first].view(np.int64)), pa.array(n)], ["context", "word", "n"])

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            yield batch.append_column("key", pa.array(join_runs(context, word).view(np.int64)))

    found = docs.mapInArrow(count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST)
    found = found.mapInArrow(add_keys, "context long, word long, n long, key long")
    # All parts of a run are at least as frequent as the run, so both joins find them.
    shorter = shorter.filter(F.col("n") >= LEAST)
    contexts = shorter.select(F.col("key").alias("context"), F.col("n").alias("size"), F.col("suffix").alias("after"))
    ends = shorter.select(F.col("context").alias("after"), "word", F.col("key").alias("suffix"), F.col("score").alias("shorter"))
    return found.join(contexts, "context").join(ends, ["after", "word"]).drop("after")


def _diverging(found: DataFrame) -> DataFrame:
    """The contexts that pass the divergence test, with the log10 weight of words they do not list (rest).

    A context passes if its own distribution saves more nats over its occurrences than half the logarithm of their number for each listed word.
    """
    n, size, shorter = F.col("n"), F.col("size"), F.pow(F.lit(10.0), "shorter")
    own = (n + PRIOR * shorter) / (size + PRIOR)
    sums = found.groupBy("context").agg(
        F.max("size").alias("size"),
        F.count("*").alias("listed"),
        F.sum("n").alias("n"),
        F.sum(own).alias("own"),
        F.sum(shorter).alias("shorter"),
        F.sum(n * F.ln(own / shorter)).alias("saved"),
    )
    left = lambda part: F.greatest(1 - F.col(part), F.lit(1e-9))
    rest = F.ln(left("own") / left("shorter"))
    cost = 0.5 * F.ln(F.greatest(size, F.lit(2))) * (F.col("listed") + 1)
    return sums.filter(F.col("saved") + (size - n) * rest > cost).select("context", "size", (rest / float(np.log(10))).alias("rest"))


def is_held_out(doc_id: str) -> Column:
    """One document in ten, by the checksum of its id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def score_texts(docs: DataFrame, tree: Tree, weights: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, held_out, text) with its tokens and log10 probabilities.

    A null or empty text is its end alone.  Rows are scored each on their own.
    n_known counts tokens seen in training; base_score is the root's log10 probability, score the tree's.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for rows, texts in slices(batches):
            hashes, offsets = tokens_of(texts)
            text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
            base, gain = np.zeros(rows.num_rows), np.zeros(rows.num_rows)
            others = []
            runs = [(text, hashes)]
            for bitmap, (at, keys, _, _) in zip(tree.bitmaps[1:], longer_runs(hashes, offsets, tree.bitmaps[:-1]), strict=True):
                use = in_bitmap(bitmap, keys)
                runs.append((text[at[use]], keys[use]))
            for own, keys in runs:
                place = find(tree.keys, keys)
                held = place >= 0
                base += np.bincount(own[held], tree.base[place[held]], rows.num_rows)
                gain += np.bincount(own[held], tree.gain[place[held]], rows.num_rows)
                others.append((own[~held], keys[~held]))
            rare = np.bincount(others[0][0], minlength=rows.num_rows)
            own, keys = (np.concatenate(x) for x in zip(*others, strict=True))
            order = np.argsort(own, kind="stable")
            ends = np.searchsorted(own[order], np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))
            columns = [rows.column("doc_id"), rows.column("held_out"), pa.array(first + np.arange(rows.num_rows)), pa.array(np.diff(offsets)), pa.array(rare), pa.array(base), pa.array(gain), lists]
            first += rows.num_rows
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "row", "n_tokens", "rare", "base", "gain", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, held_out boolean, row long, n_tokens long, rare long, base double, gain double, others array<long>"
    partly = cut_lineage(docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text")).mapInArrow(score, fields))
    others = partly.select("row", F.explode("others").alias("key")).join(weights.filter(F.col("times") < tree.tokens * HELD_SHARE), "key")
    others = others.groupBy("row").agg(F.count("seen").alias("known"), F.sum("base").alias("more_base"), F.sum("gain").alias("more_gain"))
    known = F.coalesce("known", F.lit(0))
    unseen = float(np.log10(PSEUDO_COUNT / (tree.tokens + PSEUDO_COUNT * (tree.distinct + 1))))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) + (F.col("rare") - known) * unseen
    return partly.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("rare") + known).alias("n_known"),
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, by a tree learnt from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", is_held_out("doc_id").alias("held_out"), "text")
    tree, weights = learn(docs.filter(~F.col("held_out")).select(F.col("text").cast("binary").alias("text")))
    return score_texts(docs, tree, weights)
