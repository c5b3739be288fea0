"""Mix document sources to target weights.

Every source's documents fall into blocks by a keyed hash, whose order is a
random permutation.  A source's target is an exact quota of blocks: whole passes
over all blocks, then the leading blocks of one more pass, the last of them in part.
A splitting tree hands the quotas to output shards: each node draws from the
multivariate hypergeometric distribution how many blocks of every source go to
its left half.  A shard's blocks are thus a random draw without replacement,
disjoint from the other shards', and rows are shuffled within the shard.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.words import count_words
from audra.session import cut_lineage
from audra.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_ROWS = 64
# Output shards are sorted in one task each.
LEAST_SHARDS = 64
SHARD_WORDS = 1 << 25
# Documents number their places in the permutation by so many bits of a hash.
DRAW_BITS = 60
STRETCH = 4096


def targets(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        each = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if each * weights[k] > most * sizes[k]}
        for k in full or open_:
            out[k] = float(most * sizes[k]) if full else each * weights[k]
        if not full:
            break
        left -= sum(out[k] for k in full)
        open_ -= full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source (columns) for every shard (rows); each column sums to its quota."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draw = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(draw, left, rng), split_quotas(quotas - draw, shards - left, rng)])


def fill(sizes: np.ndarray, words: int) -> np.ndarray:
    """Which documents of the last stretch to take: in order while they fit, then one more if that comes nearer to ``words``."""
    taken = np.zeros(len(sizes), bool)
    for k, size in enumerate(sizes.tolist()):
        if size <= words:
            taken[k] = True
            words -= size
    rest = np.flatnonzero(~taken)
    if len(rest) and sizes[(k := rest[np.argmin(sizes[rest])])] < 2 * words:
        taken[k] = True
    return taken


def find_cuts(rows: DataFrame, wanted: list[int]) -> list[tuple[int, int, list[int]]]:
    """Where each source's last, partial pass ends: all draws below the first number are taken, and those listed before the second.

    ``rows`` has number (of the source), draw and size.  Each round sums the sizes in
    4,096 parts of the range of draws where a source's pass ends, until at most STRETCH
    documents are left in it.
    """
    low, shift, left, found = [0] * len(wanted), [DRAW_BITS] * len(wanted), list(wanted), {}
    open_ = {k for k, words in enumerate(wanted) if words > 0}
    while open_:
        plan = rows.sparkSession.createDataFrame([(k, low[k], low[k] + (1 << shift[k]), shift[k] - 12) for k in open_], "number int, low long, high long, bits int")
        within = rows.join(F.broadcast(plan), "number").filter("draw >= low AND draw < high")
        part = F.expr("shiftright(draw - low, bits)").alias("part")
        sums: dict[int, list] = {k: [] for k in open_}
        for r in within.groupBy("number", part).agg(F.sum("size").alias("words"), F.count("*").alias("n")).orderBy("number", "part").collect():
            sums[r.number].append(r)
        for k in list(open_):
            end = None
            for r in sums[k]:
                if r.words > left[k]:
                    end = r
                    break
                left[k] -= r.words
            if end is None:  # rounding of the target alone asks for more than there is
                low[k] += 1 << shift[k]
                open_.remove(k)
                continue
            shift[k] -= 12
            low[k] += end.part << shift[k]
            if end.n <= STRETCH or shift[k] < 12:
                found[k] = (low[k], low[k] + (1 << shift[k]))
                open_.remove(k)
    out = [(low[k], low[k], []) for k in range(len(wanted))]
    if found:
        ends = rows.sparkSession.createDataFrame([(k, *v) for k, v in found.items()], "number int, low long, high long")
        last = rows.join(F.broadcast(ends), "number").filter("draw >= low AND draw < high").select("number", "draw", "size").orderBy("number", "draw", "size").toArrow()
        number, draw, size = (last.column(c).to_numpy() for c in last.column_names)
        for k, (start, end) in found.items():
            own = number == k
            out[k] = (start, end, draw[own][fill(size[own], left[k])].tolist())
    return out


def draw_counts(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each row, and into which output shards.

    ``rows`` has doc_id, source and size (words); the result has all its columns
    in the struct ``document``, so their names cannot clash, and source_size,
    target, copies (0 to MAX_REPEATS) and shards (one entry per copy).  Sources
    take ``weights`` in turn, by code point with null last.  Null sizes count as
    0; a source without words has target 0 and is not taken.  Rows that share an id
    are drawn together.  The driver holds the list of sources; the plan made for
    them is small and joined without moving the rows.
    """
    spark = rows.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), 64 - DRAW_BITS)
    rows = rows.select(F.struct("*").alias("document"), F.col("source").cast("string").alias("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
    narrow = cut_lineage(rows.drop("document"))
    found = narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    names = spark.createDataFrame([(k, r.source) for k, r in enumerate(found)], "number int, of string")
    numbered = lambda df, plan: df.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")

    wanted = targets([r["size"] for r in found], [w for _, w in zip(found, cycle(weights), strict=False)])
    passes = [min(MAX_REPEATS, int(t // r["size"])) if r["size"] else 0 for r, t in zip(found, wanted, strict=True)]
    cuts = find_cuts(numbered(narrow, names), [round(t) - n * r["size"] for r, t, n in zip(found, wanted, passes, strict=True)])
    # The draws of the splitting tree take up to a billion blocks.
    block_rows = max(BLOCK_ROWS, MAX_REPEATS * sum(r["rows"] for r in found) >> 29)
    blocks = [max(1, r["rows"] // block_rows) for r in found]
    # Whole passes take all blocks, the last one those up to its end.
    quotas = [n * b + -(-b * cut[1] >> DRAW_BITS) for n, b, cut in zip(passes, blocks, cuts, strict=True)]
    shards = shards or max(LEAST_SHARDS, sum(r["size"] for r in found) // SHARD_WORDS)
    tree = split_quotas(np.array(quotas, np.int64), shards, np.random.default_rng(seed)) if found else np.zeros((shards, 0), np.int64)
    far = max(quotas, default=0) + 1
    bounds = (np.cumsum(tree, axis=0) + far * np.arange(len(found))).T.ravel()  # of all sources end to end

    def shards_of(number: pa.Array, copies: pa.Array, blocks: pa.Array, block: pa.Array) -> pa.Array:
        number, copies, blocks, block = (x.to_numpy(zero_copy_only=False) for x in (number, copies, blocks, block))
        ends = np.concatenate([[0], np.cumsum(copies)])
        copy = np.arange(ends[-1]) - np.repeat(ends[:-1], copies)
        source = np.repeat(number, copies).astype(np.int64)
        index = copy * np.repeat(blocks, copies) + np.repeat(block, copies) + far * source
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((np.searchsorted(bounds, index, "right") - source * shards).astype(np.int32)))

    plan = [(k, r.source, r["size"], t, n, b, *cut) for k, (r, t, n, b, cut) in enumerate(zip(found, wanted, passes, blocks, cuts, strict=True))]
    plan = spark.createDataFrame(plan, "number int, of string, source_size long, target double, passes int, blocks long, below long, before long, listed array<long>")
    last = (F.col("draw") < F.col("below")) | ((F.col("draw") < F.col("before")) & F.array_contains("listed", F.col("draw")))
    drawn = numbered(rows, plan).withColumn("copies", F.col("passes") + last.cast("int"))
    block = F.expr(f"cast((draw * cast(blocks AS decimal(20, 0))) div {1 << DRAW_BITS} AS long)")
    return drawn.select("document", "size", "source_size", "target", "copies", F.arrow_udf(shards_of, "array<int>")("number", "copies", "blocks", block).alias("shards"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: every copy that the mix takes, with the columns of ``docs``, shuffled within its shard."""
    return take_copies(draw_documents(docs, weights, shards, seed), seed)


def draw_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int | None = None, seed: int = 0) -> DataFrame:
    """:func:`draw_counts` for whole documents, which are in ``document.row``."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"))
    return draw_counts(sized, weights, shards, seed)


def take_copies(drawn: DataFrame, seed: int = 0) -> DataFrame:
    """Every copy of the drawn documents, shuffled within its shard."""
    copies = drawn.select(F.col("document.row").alias("row"), F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id").cast("string"), "copy")
    mixed = copies.withColumn("order", order).repartition("shard").sortWithinPartitions("shard", "order")
    return mixed.select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the written mix has of each document, beside its source's size and target."""
    drawn = draw_documents(read_table(spark, data_dir, "documents"))
    mixed = cut_lineage(take_copies(drawn))
    taken = mixed.select(F.col("doc_id").alias("id"), count_words(F.col("text")).alias("words")).groupBy("id").agg(F.sum("words").alias("taken"))
    sizes = drawn.select("document.doc_id", "size", "source_size", "target")
    return sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
