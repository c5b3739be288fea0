"""Merkle manifest: one root digest vouches for every row of a dataset, and a short proof for a single row.

Rows are the leaves of trees (one for each value of a column), whose roots are
the leaves of a last tree.  Every FANOUT nodes in a row have the digest of their
concatenation as parent.  Only one level in LEVELS is stored.  Between two stored
levels lie aligned subtrees of at most SPAN nodes each.  To extract proofs, a
subtree's missing nodes are recomputed from the stored ones below, give the
siblings on the way up, and are dropped again, so neither storage nor memory
holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audra.session import cut_lineage
from audra.sources.tables import read_table

FANOUT = 8
LEVELS = 3
SPAN = FANOUT**LEVELS
PATH = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """Stored levels (leaves first) of the trees, and of the tree over their roots; ``root`` is null without rows."""

    trees: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def interior(digests: list[str], total: int) -> list[list[str]]:
    """The levels of one subtree from its stored nodes up to the next stored one; the whole tree has ``total`` nodes on the lowest."""
    levels = [digests]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def sibling_paths(levels: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each lowest node, its siblings to the left and right on every level, ending with those above the subtree."""
    paths = [above]
    for level in reversed(levels[:-1]):
        first = [k - k % FANOUT for k in range(len(level))]
        paths = [[("".join(level[a:k]), "".join(level[k + 1 : a + FANOUT])), *paths[k // FANOUT]] for k, a in enumerate(first)]
    return paths


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree by ``rank`` and digest, and the tree's ``total``, without gathering a tree in one task."""
    spread = cut_lineage(leaves.withColumn("tie", F.monotonically_increasing_id()))
    order = ("tree", "rank", "digest", "tie")
    ranged = spread.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    ranged = cut_lineage(ranged.withColumns({"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}))
    parts = ranged.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = cut_lineage(parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")))
    return ranged.join(parts, ["tree", "task"]).select("tree", "total", (F.col("number") + F.col("shift")).alias("place"), "digest", "row")


def subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree of at most SPAN nodes."""
    node = F.struct("place", "digest", "row")
    place = F.shiftright("place", SPAN.bit_length() - 1).alias("place")
    return nodes.groupBy("tree", place).agg(F.max("total").alias("total"), F.array_sort(F.collect_list(node)).alias("nodes"))


def store_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every LEVELS-th level, up to the one where each tree has a single node."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, totals = batch.column("nodes"), batch.column("total").to_pylist()
            tops = [interior(nodes[k].values.field("digest").to_pylist(), total)[-1][0] for k, total in enumerate(totals)]
            rest = pa.array([-(-total // SPAN) for total in totals], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("tree"), rest, batch.column("place"), pa.array(tops, pa.string())], ["tree", "total", "place", "digest"])

    levels = [leaves]
    while not levels[-1].filter("total > 1").isEmpty():
        above = subtrees(levels[-1]).mapInArrow(climb, "tree string, total long, place long, digest string")
        levels.append(cut_lineage(above.withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType))))
    return levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: tree (string), rank (place by it), digest, and row (a struct that proofs carry along).

    A null tree comes first, then trees by their UTF-8 bytes.  Leaves of equal rank
    are ordered by digest; null ranks come first.  Repeated rows are leaves of their own.
    """
    key = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    trees = store_levels(cut_lineage(number_leaves(leaves.select(key.alias("tree"), "rank", "digest", "row"))))
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("row"))
    top = store_levels(cut_lineage(number_leaves(roots)))
    root = top[-1].first()
    return Manifest(trees, top, root and root.digest)


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of all leaves from those of the highest level (tree, place, digest, row, top, path)."""
    kind = levels[0].schema["row"].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (total, above) in enumerate(zip(batch.column("total").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                nodes = batch.column("nodes")[k].values
                found = sibling_paths(interior(nodes.field("digest").to_pylist(), total), [(x["left"], x["right"]) for x in above])
                pairs = pa.StructArray.from_arrays([pa.array([x[side] for path in found for x in path], pa.string()) for side in (0, 1)], ["left", "right"])
                ends = np.arange(len(found) + 1, dtype=np.int32) * len(found[0])
                same = [pa.repeat(batch.column(c)[k], len(found)) for c in ("tree", "top")]
                columns = [same[0], nodes.field("place"), nodes.field("digest"), nodes.field("row"), same[1], pa.ListArray.from_arrays(pa.array(ends), pairs)]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "digest", "row", "top", "path"])

    for nodes in reversed(levels[:-1]):
        above = subtrees(nodes).join(paths.select("tree", "place", "top", "path"), ["tree", "place"])
        paths = above.mapInArrow(emit, f"tree string, place long, digest string, row {kind}, top string, path {PATH}")
    return paths


def extract_proofs(manifest: Manifest) -> DataFrame:
    """One row for each leaf: row, digest, subroot (of its tree) and path, the siblings from the leaf up to the root."""
    start = manifest.top[-1].select("tree", "place", "digest", "row", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    roots = _descend(manifest.top, start).select(F.col("row.tree").alias("tree"), "path")
    subroots = manifest.trees[-1].withColumn("top", F.col("digest")).join(roots, "tree")
    leaves = _descend(manifest.trees, subroots.select("tree", "place", "digest", "row", "top", "path"))
    return leaves.select("row", "digest", F.col("top").alias("subroot"), "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path; the proof holds if it is the manifest's."""
    return F.aggregate(path, digest, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document under the manifest of its table, tried on texts of which one in three was changed.

    The change puts A-Z in lower case, in documents whose id has a checksum that 3
    divides; proofs of changed texts must fail.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(changed)).otherwise(digest(F.col("text")))
    leaves = docs.select(F.col("lang").cast("string").alias("tree"), F.col("doc_id").alias("rank"), digest(F.col("text")).alias("digest"), F.struct("doc_id", shown.alias("shown")).alias("row"))
    manifest = build_manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    proofs = extract_proofs(manifest).select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("row.shown"), F.col("path")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
