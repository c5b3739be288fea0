"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Each document's shingles are ordered from rare to common.  If two documents are
similar, the first ``n - t + 1`` shingles of both share one, where ``t`` is the
least overlap a document of ``n`` shingles needs; with a prefix that is ``k - 1``
longer they share ``k``.  ``k`` follows the number of shingles that a prefix is
expected to share with other documents by chance.  Requiring ``k`` matches lets a
document leave out its ``k - 1`` commonest shingles when it looks for others, so
chance matches rarely lead to a candidate, and no similar pair is lost.

Groups of copies are not expanded into pairs.  Of documents with the same set of
shingles, only the first takes part in the search.  In each group of documents that
share a shingle, all are verified against one central document at a time, in a
few rounds.  Those still apart are then searched by the shingles that are rare
among them, so that copies meet only where they share a difference from the others.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audra.llm.words import Texts, hash_runs, hash_spans, in_bitmap, make_bitmap, slices, split_words
from audra.session import cut_lineage
from audra.sources.tables import read_table

WORDS = 4
PERCENT = 85
# Share of a prefix expected to recur elsewhere by chance, per doubling of the corpus.
CHANCE = 1 / 128
# Rounds in which groups are compared with one of their documents.
ROUNDS = 2
# Counters of the frequency sketch, which orders shingles; its size does not depend on the corpus.
SKETCH_BITS = 22
SKETCH_PARTS = 64
# Leading bits of a document's hash that number its bit among those whose texts are needed.
WANTED_BITS = 24
# Documents verified in one go against one copy of a central document.
MEMBERS = 500


def shingle_sets(texts: Texts, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text in lower case; a text with fewer words has one shingle, without words none."""
    begins, ends, offsets = split_words(texts)
    hashes = hash_spans(texts.data, begins, ends, lower=True)
    runs = hash_runs(hashes, words)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(runs[a : b - words + 1]) if b - a >= words else hash_runs(hashes[a:b], b - a) if b > a else runs[:0]


def shingle_grades(texts: DataFrame, words: int = WORDS) -> tuple[np.ndarray, float]:
    """For each leading SKETCH_BITS of a shingle hash, the bit length of how far its count exceeds the usual load.

    Also the share of a prefix that is expected to recur by chance.
    """
    part_size = (1 << SKETCH_BITS) // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for _, part in slices(batches):
            sets = list(shingle_sets(part, words))
            np.add(counts, np.bincount((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts)), out=counts, casting="unsafe")
        parts = [zlib.compress(x.tobytes(), 1) for x in counts.reshape(SKETCH_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums.setdefault(part, np.zeros(part_size, np.uint64))
                sums[part] += np.frombuffer(zlib.decompress(counts), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    sums = np.zeros((SKETCH_PARTS, part_size), np.uint64)
    for row in texts.mapInArrow(count, schema).repartition(SKETCH_PARTS, "part").mapInArrow(add, schema).toLocalIterator():
        sums[row.part] = np.frombuffer(row.counts, np.uint64)
    over = np.maximum(sums.ravel().astype(np.int64) - int(2 * sums.mean()), 0)
    return np.ceil(np.log2(over + 1)).astype(np.uint8), CHANCE * float(np.log2(sums.sum() + 1))


def required(n: int, chance: float, percent: int = PERCENT) -> int:
    """How many prefix shingles a similar document must share; never falls as ``n`` grows."""
    return min(1 + int(chance * (n - least_overlap(n, percent) + 1)), least_overlap(n, percent))


def least_overlap(n: int, percent: int = PERCENT) -> int:
    return -(-percent * n // 100)


def prefix(shingles: np.ndarray, grades: np.ndarray, chance: float, percent: int = PERCENT) -> np.ndarray:
    """The shingles by which a document looks for others, rare ones first."""
    n = len(shingles)
    if not n:
        return shingles
    grade = grades[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    order = np.sort((grade.astype(np.uint64) << np.uint64(58)) | (shingles >> np.uint64(6)))
    return order[: n - least_overlap(n, percent) + required(n, chance, percent)]


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets' Jaccard similarity is at least ``percent`` / 100."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def verify(pairs: DataFrame, texts: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Of ``pairs`` (center, doc), those whose texts (doc, text) are similar."""
    spread = pairs.withColumn("part", F.floor(F.row_number().over(Window.partitionBy("center").orderBy("doc")) / MEMBERS).cast("int"))
    spread = cut_lineage(spread)
    members = spread.join(texts, "doc").select("center", "part", F.lit(1).alias("role"), "doc", "text")
    centers = spread.select("center", "part").distinct().join(texts, F.col("center") == F.col("doc"))
    rows = members.unionByName(centers.select("center", "part", F.lit(0).alias("role"), "doc", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, found = None, [], []
        for part, slice_ in slices(batches):
            names = zip(*(part.column(c).to_pylist() for c in ("center", "part", "role", "doc")), strict=True)
            for (center, share, role, doc), shingles in zip(names, shingle_sets(slice_, words), strict=True):
                if (center, share) != key:
                    key, own = (center, share), []
                if role == 0:
                    own.append(shingles)
                elif any(similar(x, shingles, percent) for x in own):
                    found.append((center, doc))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["center", "doc"])

    return rows.repartition("center", "part").sortWithinPartitions("center", "part", "role").mapInArrow(compare, "center long, doc long")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Alternates large-star and small-star steps, each stored, until the edges stay the same.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").union(least.select("a", F.col("m").alias("b")))
        edges = cut_lineage(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100; component_id is the smallest doc_id
    reachable by links.  Null and empty texts have no shingles and no links.
    Rows that share an id are one node; a null id has no links and component null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    grades, chance = shingle_grades(texts.select("text"), words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in slices(batches):
            sets = list(shingle_sets(part, words))
            sizes = [len(x) for x in sets]
            sent = [prefix(x, grades, chance, percent) for x in sets]
            shared = [required(n, chance, percent) for n in sizes]
            # Similar documents may be smaller and then require fewer matches.
            spare = [max(0, required(least_overlap(n, percent), chance, percent) - 1) for n in sizes]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in sent])]).astype(np.int32)
            same = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sent).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(sizes, pa.int64()), pa.array(shared, pa.int32()), pa.array(spare, pa.int32()), pa.array(same, pa.binary()), keys], ["doc", "n", "shared", "spare", "same", "keys"])

    sent = cut_lineage(texts.mapInArrow(send, "doc long, n long, shared int, spare int, same binary, keys array<long>"))
    filled = sent.filter("doc IS NOT NULL AND n > 0")
    # One row per set that several documents have; a set's size does not depend on how many do.
    copied = cut_lineage(filled.groupBy("same").agg(F.min("doc").alias("original"), F.max("doc").alias("last")).filter("original < last").drop("last"))
    copies = filled.select("doc", "same").join(copied, "same").filter("doc > original").select(F.col("original").alias("a"), F.col("doc").alias("b"))
    originals = filled.join(copied, "same", "left").filter("original IS NULL OR original = doc").drop("same", "original")
    found = components(find_links(originals, texts, words, percent).union(copies))
    return sent.join(found, F.col("doc") == F.col("node"), "left").select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def find_links(sent: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links (a, b) to connect every two documents that links connect."""
    spark = sent.sparkSession
    close = lambda a, b: (100 * a >= percent * b) & (100 * b >= percent * a)
    by_key = Window.partitionBy("key")

    def met_by_like_size(rows: DataFrame) -> DataFrame:
        """Rows whose shingle another document of like size has too; if any has, so does a neighbour in order of size."""
        by_size = by_key.orderBy("n", "doc")
        rows = rows.withColumn("smaller", F.lag("n").over(by_size)).withColumn("larger", F.lead("n").over(by_size))
        return rows.withColumn("times", F.count("*").over(by_key)).filter(close(F.col("n"), F.col("smaller")) | close(F.col("n"), F.col("larger"))).drop("smaller", "larger")

    met = met_by_like_size(sent.select(F.explode("keys").alias("key"), "doc", "n", "shared", "spare"))
    commonest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("times"), "key"))
    met = cut_lineage(met.withColumn("rank", commonest))
    lists = cut_lineage(met.groupBy("doc").agg(F.collect_list("key").alias("keys"), F.max("n").alias("n"), F.max("shared").alias("shared")))
    used = met.filter("rank > spare").select("key", "doc", "n", F.count("*").over(Window.partitionBy("doc")).alias("hits"))
    used = cut_lineage(met_by_like_size(used).drop("times"))
    wanted = used.select("doc").distinct()
    held = cut_lineage(likely_among(texts, wanted).join(wanted, "doc", "left_semi"))

    def candidates(pairs: DataFrame) -> DataFrame:
        """Of ``pairs`` (center, doc), those of like size that share as many prefix shingles as they must."""
        of = lists.select(F.col("doc").alias("center"), F.col("keys").alias("keys2"), F.col("n").alias("n2"), F.col("shared").alias("shared2"))
        both = pairs.distinct().join(lists, "doc").join(of, "center").filter(close(F.col("n"), F.col("n2")))
        return both.filter(F.size(F.array_intersect("keys", "keys2")) >= F.least("shared", "shared2")).select("center", "doc")

    links = spark.createDataFrame([], "a long, b long")
    component = spark.createDataFrame([], "node long, component long")
    for number in range(ROUNDS + 1):
        placed = used.join(component, F.col("doc") == F.col("node"), "left").select("key", "doc", "n", "hits", F.coalesce("component", "doc").alias("component"))
        # First the document with most matches, likely the original of its copies; then one at random.
        rank = F.struct("hits", (-F.col("doc")).alias("tie")) if number == 0 else F.struct(F.xxhash64("key", "doc", F.lit(number)).alias("hits"), F.col("doc").alias("tie"))
        center = F.max(F.struct(rank.alias("rank"), "doc", "component", "n")).over(by_key)
        if number < ROUNDS:
            apart = placed.withColumn("center", center).filter("center.component <> component")
            pairs = apart.filter(close(F.col("n"), F.col("center.n"))).select(F.col("center.doc").alias("center"), "doc")
        else:
            open_keys = F.min("component").over(by_key) < F.max("component").over(by_key)
            left = cut_lineage(placed.withColumn("open", open_keys).filter("open").select("doc", "component").distinct())
            pairs = met_apart(held.join(left, "doc"), words, percent)
        found = cut_lineage(verify(candidates(pairs), held, words, percent).select(F.col("center").alias("a"), F.col("doc").alias("b")))
        if not found.isEmpty():
            links = links.union(found)
            if number < ROUNDS:
                component = components(links)
    return links


def likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``texts`` whose doc ``wanted`` has, and few others.

    Told by a bitmap of fixed size where the texts are read, so that a join need not send those that it drops.
    """
    bitmap = make_bitmap(wanted.select(F.xxhash64("doc").alias("key")), WANTED_BITS)

    def is_likely(keys: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(bitmap, keys.to_numpy().view(np.uint64)))

    return texts.filter(F.arrow_udf(is_likely, "boolean")(F.xxhash64("doc")))


def met_apart(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (center, doc) of ``texts`` (doc, component, text) from different components that may be similar.

    Shingles are ordered anew, by how common they are among these documents alone.  In a
    group of near copies the rare ones are those in which a copy differs.  The first shingle that two sets of
    ``n`` and ``m`` share can only stand at ``at`` if ``n - at`` are enough for the overlap that these two sizes need,
    so each entry has a largest size of partner.  Copies with too many differences of their own meet nobody.
    """
    texts = cut_lineage(texts)
    grades, _ = shingle_grades(texts.select("text"), words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in slices(batches):
            sets = list(shingle_sets(part, words))
            sent = [prefix(x, grades, 0, percent) for x in sets]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in sent])]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sent).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc"), rows.column("component"), pa.array([len(x) for x in sets], pa.int64()), keys], ["doc", "component", "n", "keys"])

    entries = texts.mapInArrow(send, "doc long, component long, n long, keys array<long>").select("doc", "component", "n", F.posexplode("keys").alias("at", "key"))
    by_key = Window.partitionBy("key")
    entries = entries.withColumn("met", F.min("component").over(by_key) < F.max("component").over(by_key)).filter("met")
    entries = cut_lineage(entries.select("key", "doc", "component", "n", F.expr(f"(100 * n - {100 + percent} * at) div {percent}").alias("largest")))
    # Sizes first: most entries have no partner of a size within their reach.
    sizes = entries.groupBy("key", F.col("n").alias("n2")).agg(F.max("largest").alias("largest2"), F.max("component").alias("last"))
    reach = entries.join(sizes, "key").filter("n2 <= largest AND n <= largest2 AND component < last").select("key", "n2", F.col("doc").alias("center"), "component", "n")
    others = entries.select("key", F.col("n").alias("n2"), "doc", F.col("component").alias("component2"), "largest")
    return reach.join(others, ["key", "n2"]).filter("component < component2 AND n <= largest").select("center", "doc")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
